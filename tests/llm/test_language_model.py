import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mostrador.llm.byte_bpe import get_tokenizer_path
from mostrador.llm.jobs import lattice_scores
from mostrador.llm.language_model import fit_language_model, score_documents
from mostrador.llm.subwords import likelihood
from mostrador.llm.subwords.likelihood import PieceModel
from mostrador.llm.subwords.vocabulary import Vocabulary
from tests.helpers import column, query, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def prior():
    return PieceModel.from_scores(Vocabulary(get_tokenizer_path(SENTENCEPIECE_MODEL)))


def enumerate_segmentations(model, word):
    """Return every segmentation of a word as a (piece IDs, probability) pair."""
    vocabulary = model.vocabulary
    piece_to_id = {
        vocabulary.pieces[piece_id]: piece_id for piece_id in vocabulary.ordinary
    }

    def segment(suffix):
        if not suffix:
            yield [], 1.0
        for size in range(1, len(suffix) + 1):
            if suffix[:size] in piece_to_id or size == 1:
                piece_id = piece_to_id.get(suffix[:size], vocabulary.unknown)
                prob = math.exp(model.log_probabilities[piece_id]) / (
                    0x110000 if piece_id == vocabulary.unknown else 1
                )
                yield from (
                    ([piece_id, *tail_ids], prob * tail_prob)
                    for tail_ids, tail_prob in segment(suffix[size:])
                )

    return list(segment("▁" + word))


@pytest.mark.parametrize("section", [1 << 16, 3, 4])
def test_forward_backward_sums_over_all_segmentations(prior, monkeypatch, section):
    monkeypatch.setattr(likelihood, "_SECTION", section)
    monkeypatch.setattr(likelihood, "_LATTICE_BYTES", 2 * section)
    words = ["a", "nation", "aaaaaaa", "é漢\U000e0101x"]
    counts = np.array([1, 2, 3, 4])
    word_probs = []
    expected = np.zeros(len(prior.log_probabilities))
    for word, count in zip(words, counts):
        segmentations = enumerate_segmentations(prior, word)
        word_probs.append(sum(prob for _, prob in segmentations))
        for ids, prob in segmentations:
            np.add.at(expected, ids, count * prob / word_probs[-1])
    assert np.exp(prior.log_probabilities).sum() == pytest.approx(1)
    np.testing.assert_allclose(
        prior.log_likelihoods(pa.array(words)), np.log(word_probs)
    )
    np.testing.assert_allclose(prior.expected_counts(pa.array(words), counts), expected)


def test_scores_match_reference_counts(spark):
    train_texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 40) for seed in range(30))]
    texts = [*train_texts, "ONE unseen", generate_text("long", 30_000), "q" * 70_000]
    model = fit_language_model(
        documents(spark, enumerate(train_texts)),
        get_tokenizer_path(SENTENCEPIECE_MODEL),
    )
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(ascii_lower(text)), None]
    )
    assert model.tokens == counts.total() and np.exp(
        model.pieces.log_probabilities
    ).sum() == pytest.approx(1)

    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "row", "word", "score"
    )
    for common_words in (0, 20, 10_000):
        rows = collect_records(
            score_documents(docs_df, model, common_words=common_words).orderBy("doc_id")
        )
        for text, row in zip(texts, rows, strict=True):
            words = split_words(ascii_lower(text))
            train_counts = np.array([counts[token] for token in [*words, None]])
            probs = (train_counts + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            log_prob = (
                model.pieces.log_likelihoods(pa.array(words, pa.string())).sum()
                + model.pieces.log_probabilities[-1]
            )
            assert (row["n_tokens"], row["n_known"]) == (
                len(train_counts),
                (train_counts > 0).sum(),
            )
            assert (row["base_score"], row["score"]) == pytest.approx(
                (np.log10(probs).sum(), log_prob / math.log(10))
            )


def test_report_on_full_corpus_matches_reference_counts(spark, sample_dir):
    docs = query(sample_dir, "SELECT doc_id, text FROM documents")
    tokens = {
        doc["doc_id"]: [*split_words(ascii_lower(doc["text"])), None] for doc in docs
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()
    rows = collect_records(lattice_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(tokens)
    for row in rows:
        train_counts = np.array([counts[token] for token in tokens[row["doc_id"]]])
        assert row["held_out"] == (row["doc_id"] in held_out_ids) and row["score"] < 0
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(train_counts),
            (train_counts > 0).sum(),
            total,
        )
        assert row["base_score"] == pytest.approx(
            np.log10((train_counts + 0.1) / (total + 0.1 * (len(counts) + 1))).sum()
        )


def test_adaptation_scores_held_out_text_higher_than_noise(spark):
    train_df = documents(
        spark, ((doc_id, generate_text(doc_id, 300)) for doc_id in range(100))
    )
    held_out_df = documents(
        spark, [(0, generate_text("new", 100)), (1, generate_text("new", 100)[::-1])]
    )
    models = [
        fit_language_model(train_df, get_tokenizer_path(SENTENCEPIECE_MODEL), steps)
        for steps in (0, 2)
    ]
    scored_dfs = [
        score_documents(held_out_df, model).orderBy("doc_id") for model in models
    ]
    (prior_score, _), (adapted_score, noise_score) = (
        column(df, "score") for df in scored_dfs
    )
    assert adapted_score > 0.6 * prior_score and adapted_score > 0.6 * noise_score


def test_handles_empty_input_null_ids_and_duplicate_rows(spark):
    empty_df = documents(spark, [])
    edge_case_df = documents(spark, [(None, "a b"), (1, "a b"), (1, "a b")])
    untrained = fit_language_model(empty_df, get_tokenizer_path(SENTENCEPIECE_MODEL))
    assert score_documents(empty_df, untrained).collect() == []
    assert (
        score_documents(edge_case_df, untrained)
        .select("n_tokens", "n_known", "base_score")
        .collect()
        == [(3, 0, 0.0)] * 3
    )
    trained = fit_language_model(
        edge_case_df, get_tokenizer_path(SENTENCEPIECE_MODEL), adaptation_steps=0
    )
    assert column(
        score_documents(edge_case_df, trained, common_words=1), "n_known"
    ) == [3, 3, 3]
