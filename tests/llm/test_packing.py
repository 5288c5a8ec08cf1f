import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mostrador.llm.byte_bpe import BatchTokenizer, get_tokenizer_path
from mostrador.llm.packing import (
    assemble_sequences,
    attention_cost,
    balance,
    pack_documents,
)
from tests.helpers import assert_same_rows, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"


def encode_with_library(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(0)
    fragments = [*" \n\t\r\v\x1c\x85\xa0\u2003\u3000\u180e'sT1٣².<«“éЖω漢🙂\u0301"]
    fragments += [" ", "\n", "'ll", "the", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(20_000)),
    ]
    texts += [
        f"a{chr(code_point)}1 {chr(code_point)}." for code_point in range(1, 0x2100)
    ]
    ids, offsets = BatchTokenizer(get_tokenizer_path(name)).encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == encode_with_library(name, texts)


def test_assigns_each_document_to_lowest_cost_sequence_with_capacity():
    # With sequences [7] and [4, 4], the second is longer but has the lower attention cost, so it gets the 2.
    assert [
        piece[3]
        for piece in balance(np.array([7, 4, 4, 2, 1]), capacity=10, break_even=1)
    ] == [0, 1, 1, 1, 0]
    # The third document fits in neither sequence, so it is split.
    assert list(balance(np.array([6, 6, 6]), 10, 1))[2:] == [
        (2, 0, 4, 0, 6),
        (2, 4, 2, 1, 6),
    ]


def test_costs_are_better_balanced_than_sequential_packing():
    sizes = np.random.default_rng(0).integers(10, 500, 400)
    _, _, lengths, sequence_ids, _ = np.array(list(balance(sizes, 1024, 512))).T
    sizes_desc = np.sort(sizes)[::-1]
    sequential_costs = np.bincount(
        np.cumsum(sizes_desc) // 1024, attention_cost(sizes_desc, 512)
    )
    assert (
        np.bincount(sequence_ids, attention_cost(lengths, 512)).std()
        < sequential_costs.std() / 4
    )


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed * 7 % 300) for seed in range(150)),
        " a" * 127,
        generate_text(0, 30_000),
        "z" * 60_000,
    ]
    expected = [[*ids, 0] for ids in encode_with_library(BYTE_BPE, texts)]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "pool", "length", "ids"
    )
    packed_df = pack_documents(
        docs, get_tokenizer_path(BYTE_BPE), capacity=128, pool_bytes=100_000
    )
    pieces = collect_records(packed_df)

    by_document = defaultdict(list)
    by_sequence = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(by_document[piece["doc_id"]])
        assert piece["doc_tokens"] == len(expected[piece["doc_id"]])
        by_document[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (4 * piece["offset"], 4 * piece["length"]) == (
            len(by_sequence[piece["sequence_id"]]),
            len(piece["ids"]),
        )
        by_sequence[piece["sequence_id"]] += piece["ids"]
    assert by_document == dict(enumerate(expected))
    padding = [128 - len(ids) // 4 for ids in by_sequence.values()]
    assert min(padding) == 0 and sum(padding) < 4 * 128
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    } == by_sequence
    repacked_df = pack_documents(
        docs.repartition(3),
        get_tokenizer_path(BYTE_BPE),
        capacity=128,
        pool_bytes=100_000,
    )
    assert_same_rows(collect_records(repacked_df), pieces)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    def pack_and_collect(rows):
        pieces_df = pack_documents(documents(spark, rows), get_tokenizer_path(BYTE_BPE))
        return pieces_df.orderBy("offset").select("doc_id", "offset").collect()

    assert pack_and_collect([(None, None), (1, ""), (1, "")]) == [
        (1, 0),
        (1, 1),
        (None, 2),
    ]
    assert pack_and_collect([]) == []
