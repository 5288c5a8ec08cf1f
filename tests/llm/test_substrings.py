import random

import numpy as np
import pyarrow as pa
import pytest

from mostrador.llm.jobs import repeated_passages
from mostrador.llm.substrings import (
    _WindowBlock,
    _merge_sketches,
    choose_block_size,
    count_min_estimates,
    remove_repeated_passages,
)
from mostrador.plans.statements import get_equivalent_sql
from tests.helpers import assert_same_rows, get_executed_plan, query, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def reference_substring_removal(rows, window_words):
    def get_windows(words):
        return [
            tuple(words[start : start + window_words])
            for start in range(len(words) - window_words + 1)
        ]

    min_doc_id_by_window = {}
    for doc_id, text in rows:
        for window in get_windows(split_words(text)):
            min_doc_id_by_window[window] = min(
                doc_id, min_doc_id_by_window.get(window, doc_id)
            )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate(get_windows(words))
            if min_doc_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_words)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield {
            "doc_id": doc_id,
            "text": " ".join(remaining_words),
            "n_words": len(words),
            "n_removed": len(removed_positions),
        }


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(50, 4 << 20), (50, 4000), (3, 20_000), (1, 50_000)]
)
def test_removal_matches_brute_force(spark, length, block_bytes):
    shared_passages = [generate_text(size, size) for size in (49, 50, 51, 120)]
    mixed_texts = [
        f"{generate_text(i, i)}\n{shared_passages[i % 4]}  {generate_text(f'end{i}', i % 5)}"
        for i in range(1, 48)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        shared_passages[1].upper(),
        shared_passages[1].replace(" ", "\t"),
        "x " * 200,
        "x " * 60,
    ]
    texts += [
        f"{generate_text('own', 60)} " * 2,
        f"{generate_text('long', 30_000)} {shared_passages[3]}",
    ]
    rows = list(
        zip(random.Random(0).sample(range(-50, 1 << 40, 1 << 30), len(texts)), texts)
    )
    actual = collect_records(
        remove_repeated_passages(documents(spark, rows), length, block_bytes)
    )
    assert_same_rows(
        [row | {"text": " ".join(split_words(row["text"]))} for row in actual],
        reference_substring_removal(rows, length),
    )


def test_removal_on_repetitive_texts_matches_brute_force(spark):
    texts = [
        f"{generate_text(i, i % 9)} " + f"{generate_text(i % 3, 1 + i % 4)} " * 60
        for i in range(40)
    ]
    rows = [*enumerate(texts), *[(20, texts[20])] * 30, *[(-1, texts[5])] * 12]
    actual = collect_records(
        remove_repeated_passages(documents(spark, rows), block_bytes=3000)
    )
    assert_same_rows(
        [row | {"text": " ".join(split_words(row["text"]))} for row in actual],
        reference_substring_removal(rows, 50),
    )


def test_block_deduplicates_candidate_windows_before_shuffle():
    block = _WindowBlock(
        pa.table({"block": [0, 0], "doc_id": [1, 2], "text": ["x " * 5000] * 2}), 50
    )
    candidates = block.candidates(_merge_sketches(block.sketch(shards=1)), shards=1)
    assert [
        len(digests) for digests in candidates["digest"].drop_null().to_pylist()
    ] == [16]


def test_shuffle_message_count_scales_linearly_for_large_corpora():
    small_count, large_count = (
        (corpus_bytes / choose_block_size(corpus_bytes)) ** 2
        for corpus_bytes in (10**11, 10**13)
    )
    assert large_count / small_count == pytest.approx(100, rel=0.01)


def test_count_min_sketch_never_underestimates_under_collisions():
    rng = np.random.default_rng(0)
    hashes = rng.choice(rng.integers(1 << 32, size=3000, dtype=np.uint32), 4000)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    increments = np.ones(len(hashes), np.uint32)
    assert (count_min_estimates(hashes, increments, width=64) >= counts[inverse]).all()
    assert (
        count_min_estimates(hashes, increments, width=16_000) == counts[inverse]
    ).mean() > 0.98


def test_preserves_whitespace_and_columns_with_null_or_duplicate_ids(spark):
    rows = [
        (1, " a b\n"),
        (1, " a b\n"),
        (2, "x\n\na  b y\tz\n"),
        (None, "a b c"),
        (3, None),
        (4, "a b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "block", "row", "n_words", "receiver"
    )
    result_df = remove_repeated_passages(docs, window_words=2)
    assert result_df.columns == [*docs.columns, "n_removed"]
    actual = result_df.orderBy("doc_id").select("text", "n_removed").collect()
    assert actual == [
        ("c", 2),
        (" a b\n", 0),
        (" a b\n", 0),
        ("x\n\ny\tz", 2),
        (None, 0),
        ("", 2),
    ]
    assert result_df.select("block", "row").distinct().collect() == [("mine", "mine")]


def test_report_matches_equivalent_sql(spark, sample_dir):
    expected = query(sample_dir, get_equivalent_sql(repeated_passages))
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(collect_records(repeated_passages(spark, sample_dir)), expected)


def test_texts_are_shuffled_once(spark, sample_dir):
    plan = get_executed_plan(
        remove_repeated_passages(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
