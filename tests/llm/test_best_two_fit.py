import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mostrador.llm import jobs, word_bpe
from mostrador.llm.best_two_fit import best_two_fit, pack_best_two_fit
from mostrador.llm.byte_bpe import get_tokenizer_path
from tests.helpers import LazyTables, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic fragments that exercise edge cases in normalisation and pre-tokenization.
FRAGMENTS = [
    *"aZéÿßİΣ漢7²×.,!?'<|> \t\n\x1c\x85\xa0 ̸́̌\x00🙂",
    *("J", "Word", "'s", "'LL", "é", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"),
]


@pytest.fixture(scope="module")
def word_file():
    return get_tokenizer_path(jobs.WORD_TOKENIZER)


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_pack_bins(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        available_space = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= available_space
        ]
        if pairs and len(current_bin) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            for length in pair:
                remaining.remove(length)
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            current_bin += pair
        bins.append(sorted(current_bin))
    return bins


def pack_from_histogram(lengths, capacity):
    patterns = best_two_fit(np.bincount(lengths, minlength=capacity + 1))
    return [
        sorted(pattern.elements())
        for pattern, repeats in patterns
        for _ in range(repeats)
    ]


def get_sequence_lengths(pieces, capacity):
    """Return the sorted piece lengths of each sequence, asserting that pieces are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (
            piece["offset"]
            == sum(sequences[piece["sequence_id"]])
            <= capacity - piece["length"]
        )
        sequences[piece["sequence_id"]].append(piece["length"])
    assert list(sequences) == list(range(len(sequences)))
    return [sorted(lengths) for lengths in sequences.values()]


def expected_pieces(rows, encode, capacity):
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array([*encode(text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces[doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes()] += 1
    return pieces


def test_replaces_smallest_piece_with_tighter_fitting_pair():
    assert pack_from_histogram([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), min_size=1)
        )
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_histogram_packing_matches_reference(case):
    capacity, lengths = case
    for copies in (1, 5):
        assert pack_from_histogram(lengths * copies, capacity) == reference_pack_bins(
            lengths * copies, capacity
        )


def test_packing_plan_size_is_bounded_regardless_of_document_count():
    histogram = np.append(0, np.random.default_rng(0).integers(10**9, size=2048))
    patterns = list(best_two_fit(histogram))
    packed_counts = Counter()
    for pattern, repeats in patterns:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert (
        len(patterns) < 2 * 2048
        and [packed_counts[length] for length in range(2049)] == histogram.tolist()
    )


def test_cached_word_tokenizer_matches_tokenizers_library(word_file, monkeypatch):
    monkeypatch.setattr(word_bpe, "_MOST_KNOWN_WORDS", 2000)
    rng = random.Random(0)
    tokenizer = word_bpe.load_tokenizer(word_file)
    encode = make_reference_encoder(word_file)
    assert isinstance(tokenizer, word_bpe.WordTokenizer)
    codepoint_texts = [
        f"a{chr(codepoint)}b {chr(codepoint)}. {chr(codepoint)}"
        for codepoint in range(0x250)
    ]
    fuzz_batches = (
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(1500)]
        for _ in range(5)
    )
    for texts in (
        EDGE_CASE_TEXTS,
        [None],
        codepoint_texts,
        *fuzz_batches,
        [generate_text(1, 20_000), "x" * 50_000],
    ):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        expected = list(map(encode, texts))
        assert offsets.tolist() == list(accumulate(map(len, expected), initial=0))
        assert ids.tolist() == [token for tokens in expected for token in tokens]


@pytest.mark.parametrize("vocabulary", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_packs_edge_case_long_and_duplicate_rows_globally(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 5000),
        *(generate_text(seed, seed % 30) for seed in range(150)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(7, "the same row again")] * 80]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "length", "task", "piece", "ids"
    )
    pieces = collect_records(
        pack_best_two_fit(docs_df, get_tokenizer_path(vocabulary), capacity=64)
    )
    expected = expected_pieces(
        rows, make_reference_encoder(get_tokenizer_path(vocabulary)), 64
    )
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected
    assert get_sequence_lengths(pieces, 64) == reference_pack_bins(
        [piece["length"] for piece in pieces], 64
    )


def test_empty_input_returns_no_pieces(spark, word_file):
    assert pack_best_two_fit(documents(spark, []), word_file).collect() == []


def test_report_packs_full_corpus_with_near_optimal_sequence_count(
    spark, sample_dir, word_file
):
    report_df = jobs.tightly_packed_pieces(spark, sample_dir)
    pieces = collect_records(report_df)
    rows = [(row["doc_id"], row["text"]) for row in LazyTables(sample_dir)["documents"]]
    assert report_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, make_reference_encoder(word_file), 2048)
    ]
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == sorted(expected)
    assert (
        len(get_sequence_lengths(pieces, 2048))
        <= 1.01 * sum(piece["length"] for piece in pieces) / 2048
    )
