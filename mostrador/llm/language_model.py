"""Score documents by their subword lattice likelihood, alongside a word-frequency baseline.

Pieces never cross word boundaries, so a document's lattice is a chain of word lattices and its marginal probability
is the product of theirs. Each distinct word in a batch is therefore scored only once.

The word counts grow with the corpus, so they are kept in a DataFrame. Only a bounded number of the most frequent
words are shipped with the tasks, which removes the hot keys from the join that looks up the remaining words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.arrays import TokenizedWords, sizes_to_offsets, split_by_bytes
from mostrador.llm.frames import stored
from mostrador.llm.subwords.likelihood import PieceModel
from mostrador.llm.subwords.vocabulary import Vocabulary
from mostrador.operators.joins import skew_join

_MAX_BUFFERED_WORDS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: piece weights, a (``word``, ``count``) table of training words, and training set totals."""

    pieces: PieceModel
    words: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    adaptation_steps: int = 2,
    prior_weight: float = 10_000.0,
) -> LanguageModel:
    """Count the words in ``docs`` and adapt the scores of an existing SentencePiece vocabulary to them.

    Each step is one expectation maximisation (EM) iteration, with the file's scores as a prior worth ``prior_weight``
    pseudo-counts. The set of pieces is fixed, and zero steps leaves the scores unchanged too. Every row is counted,
    with null text treated as empty. Empty input yields the prior.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_docs = docs.count()
    num_distinct_words, num_words = word_counts.agg(
        F.count("*"), F.sum("count")
    ).first()
    piece_model = prior = PieceModel.from_scores(Vocabulary(vocabulary_path))
    for _ in range(adaptation_steps):
        expected_counts = _compute_expected_counts(piece_model, word_counts)
        expected_counts[-1] = num_docs
        piece_model = prior.adapted(expected_counts, prior_weight)
    return LanguageModel(
        piece_model,
        word_counts,
        num_docs,
        (num_words or 0) + num_docs,
        num_distinct_words + (num_docs > 0),
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: float = 0.1,
    common_words: int = 1 << 17,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row of ``docs``.

    Tokens are the words, with A-Z lowercased, plus one end-of-document token. ``score`` is their log10 probability
    marginalised over all segmentations. ``base_score`` is their unigram log10 probability with additive
    ``smoothing``, and ``n_known`` counts the tokens seen in training. Null or blank text has only the end token.
    Null and duplicate ids are passed through. Other columns are ignored, and empty input returns no rows.
    """
    piece_model = model.pieces
    top_words = (
        model.words.orderBy(F.desc("count"), "word")
        .filter(F.octet_length("word") <= 64)
        .limit(common_words)
    )
    top_words = top_words.toArrow().combine_chunks()
    top_gains = np.append(np.log10(top_words["count"].to_numpy() / smoothing + 1), 0)
    top_log_probs = np.append(
        piece_model.log_likelihoods(top_words["word"].combine_chunks()), 0
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_word_batches(batches):
            distinct_words, inverse_indices = words.distinct()
            top_indices = (
                pc.index_in(distinct_words, top_words["word"]).fill_null(-1).to_numpy()
            )
            log_probs = top_log_probs[top_indices]
            log_probs[top_indices < 0] = piece_model.log_likelihoods(
                distinct_words.filter(top_indices < 0)
            )
            is_rare = (top_indices < 0)[inverse_indices]
            rare_words = pa.ListArray.from_arrays(
                sizes_to_offsets(is_rare)[words.bounds], words.values.filter(is_rare)
            )
            doc_totals = [
                words.totals(values[inverse_indices])
                for values in (log_probs, top_gains[top_indices])
            ]
            columns = [batch["doc_id"], words.counts, *doc_totals, rare_words]
            yield pa.record_batch(columns, ["doc_id", "words", "log", "gain", "rare"])

    schema = "doc_id long, words long, log double, gain double, rare array<string>"
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, schema
    )
    scored = stored(
        scored.withColumns(
            {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
        )
    )
    known_rare_words = skew_join(
        scored.select("row", F.explode("rare").alias("word")),
        model.words,
        "word",
        "inner",
    )
    rare_gain = F.sum(F.log10(F.col("count") / smoothing + 1)).alias("rare_gain")
    rare_totals = known_rare_words.groupBy("row").agg(
        F.count("*").alias("rare_known"), rare_gain
    )

    # Each token's score is the out-of-vocabulary (OOV) log probability plus a gain that depends only on its count.
    oov_log_prob = math.log10(
        smoothing / (model.tokens + smoothing * (model.distinct_tokens + 1))
    )
    end_gain = math.log10(model.documents / smoothing + 1)
    num_tokens = F.col("words") + 1
    joined = scored.join(rare_totals, "row", "left").fillna(
        0, ["rare_known", "rare_gain"]
    )
    return joined.select(
        "doc_id",
        num_tokens.alias("n_tokens"),
        (
            F.col("words")
            - F.col("n_rare")
            + F.col("rare_known")
            + int(model.documents > 0)
        ).alias("n_known"),
        (
            num_tokens * oov_log_prob + F.col("gain") + F.col("rare_gain") + end_gain
        ).alias("base_score"),
        (
            (F.col("log") + float(piece_model.log_probabilities[-1])) / math.log(10)
        ).alias("score"),
    )


def _iter_word_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedWords]]:
    for batch in batches:
        for chunk in split_by_bytes(batch["text"]):
            yield batch[chunk], TokenizedWords(pc.ascii_lower(batch["text"][chunk]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words in a partition, flushing partial counts whenever the buffer holds too many distinct words."""
    empty_table = buffer = pa.table(
        {"word": pa.array([], pa.string()), "count": pa.array([], pa.int64())}
    )
    for _, words in _iter_word_batches(batches):
        combined = pa.concat_tables(
            [
                buffer,
                pa.table(words.values.value_counts().flatten(), buffer.column_names),
            ]
        )
        buffer = (
            combined.group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
            .rename_columns(buffer.column_names)
        )
        if len(buffer) > _MAX_BUFFERED_WORDS:
            yield from buffer.to_batches()
            buffer = empty_table
    yield from buffer.to_batches()


def _compute_expected_counts(
    piece_model: PieceModel, word_counts: DataFrame
) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(piece_model.log_probabilities))
        for batch in batches:
            expected += piece_model.expected_counts(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "expected": expected[expected != 0]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "piece long, expected double"
    )
    totals = (
        partial_counts.groupBy("piece")
        .agg(F.sum("expected").alias("expected"))
        .toArrow()
    )
    return np.bincount(
        totals["piece"], totals["expected"], len(piece_model.log_probabilities)
    )
