from collections import Counter
from itertools import accumulate, pairwise

import pytest
from tokenizers import Tokenizer

from mostrador.llm import jobs
from mostrador.llm import training_rows as padding
from mostrador.llm.best_two_fit import pack_best_two_fit
from mostrador.llm.byte_bpe import get_tokenizer_path
from mostrador.llm.training_rows import summarize_packing, build_training_rows
from tests.helpers import LazyTables, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.WORD_TOKENIZER))
    pieces = Counter()
    for doc_id, text in docs:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        pieces.update(
            (doc_id, ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
    return pieces


def extract_pieces(rows, capacity, pad_id):
    pieces = Counter()
    for row in rows:
        ids, pad_length = row["input_ids"], capacity - sum(row["lengths"])
        assert ids[capacity - pad_length :] == [pad_id] * pad_length
        assert (
            row["position_ids"]
            == [position for length in row["lengths"] for position in range(length)]
            + [0] * pad_length
        )
        bounds = pairwise(accumulate(row["lengths"], initial=0))
        pieces.update(
            zip(
                row["doc_ids"],
                (tuple(ids[start:end]) for start, end in bounds),
                strict=True,
            )
        )
    return pieces


@pytest.mark.parametrize("capacity", [1, 64])
def test_training_rows_preserve_all_pieces_of_edge_case_documents(
    spark, monkeypatch, capacity
):
    monkeypatch.setattr(padding, "_TOKENS_AT_ONCE", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 3000),
        *(generate_text(i, i) for i in range(60)),
    ]
    docs = [*enumerate(texts), (None, "twice"), (None, "twice")]
    pieces_df = pack_best_two_fit(
        documents(spark, docs), get_tokenizer_path(jobs.WORD_TOKENIZER), capacity
    )
    rows = collect_records(
        build_training_rows(
            with_conflicting_columns(pieces_df, "parts", "lengths"), capacity, pad_id=7
        )
    )
    assert extract_pieces(rows, capacity, pad_id=7) == (
        expected := reference_pieces(docs, capacity)
    )
    token_count = sum(len(ids) for _, ids in expected.elements())
    expected_summary = (
        expected.total(),
        token_count,
        len(rows),
        len(rows) * capacity - token_count,
        -(-token_count // capacity),
    )
    assert summarize_packing(pieces_df, capacity).collect() == [expected_summary]


def test_packed_sequences_contain_all_documents_in_table(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in LazyTables(sample_dir)["documents"]]
    assert extract_pieces(
        collect_records(jobs.tightly_packed_sequences(spark, sample_dir)), 2048, 0
    ) == reference_pieces(docs, 2048)


def test_empty_input_returns_no_rows_and_zeroed_summary(spark):
    pieces_df = pack_best_two_fit(
        documents(spark, []), get_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    assert build_training_rows(pieces_df).collect() == [] and summarize_packing(
        pieces_df
    ).collect() == [(0, 0, 0, 0, 0)]
