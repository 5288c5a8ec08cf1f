"""Pairwise chi-squared divergence between the term distributions of a language's sources, in exact integer arithmetic.

Smoothing gives every term missing from a source the same small share. A pair's divergence is therefore the vocabulary
size times the cost of a term missing from both, plus a correction for each term present in either. Corrections are
streamed from the term frequencies into a matrix, which avoids materializing a row per term and source pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.arrays import release_memory, equal_key_slices
from mostrador.llm.divergence.indexing import BLOCK_BYTES, compute_term_frequencies
from mostrador.llm.frames import stored
from mostrador.operators.joins import skew_join
from mostrador.operators.layout import ensure_parallelism

# Shares are fixed-point values in parts per billion, so their squares and all divergence sums fit in 64 bits.
SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_CORRECTIONS_SCHEMA = (
    "lang string, source string, item string, unused long, correction long"
)
_CELLS_AT_ONCE = 1 << 19


def audit_sources(
    docs: DataFrame,
    min_docs: int = 3,
    top_terms: int = 200,
    block_bytes: int = BLOCK_BYTES,
    postings_per_task: int = 65_536,
    sources_per_band: int = 256,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources by divergence and its own terms by overuse.

    A language's vocabulary is the V terms found in at least ``min_docs`` of its documents. Within a source or the whole
    language, a term's smoothed share is ``1 + SCALE * (uses + 1) // (all uses + V)``. A term with source share p and
    reference share q costs ``(p - q)² // q``. If ``part`` is ``pair``, ``item`` is another source and ``value`` is the
    total cost over all terms. If it is ``term``, ``item`` is one of the ``top_terms`` highest-cost terms overrepresented
    in the source relative to its language. ``rank`` is 1-based by descending value, with ties in UTF-8 order of item.

    A null text, language or source is treated as empty, and long texts are not truncated. A source with no terms still
    gets pair rows, with value 0 if the vocabulary is empty. Duplicate rows count as separate documents. Extra columns
    are ignored, and empty input returns no rows. The last three parameters bound memory and do not affect results.
    """
    cleaned_docs = docs.select(*_GROUP_KEYS, "text").fillna("")
    frequencies = stored(
        compute_term_frequencies(
            ensure_parallelism(cleaned_docs), min_docs, block_bytes
        )
    )
    source_stats = stored(
        _groups(cleaned_docs, frequencies, postings_per_task, sources_per_band)
    )
    postings = skew_join(frequencies, source_stats, _GROUP_KEYS, "inner").withColumn(
        "p", _smoothed_share("uses", "total")
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item"))
        .alias("rank")
    )
    pairs = _compute_pair_divergences(postings, source_stats).select(
        *_GROUP_KEYS, F.lit("pair").alias("part"), "item", "value", rank
    )
    terms = _compute_term_overuse(postings).select(
        *_GROUP_KEYS, F.lit("term").alias("part"), "item", "value", rank
    )
    return pairs.union(terms.filter(F.col("rank") <= top_terms))


def _smoothed_share(uses: str, total: str) -> Column:
    return F.expr(
        f"1 + CAST({uses} + 1 AS decimal(19)) * {SCALE} div nullif({total} + vocabulary, 0)"
    )


def _groups(
    docs: DataFrame,
    frequencies: DataFrame,
    postings_per_task: int,
    sources_per_band: int,
) -> DataFrame:
    """Compute the ``total`` term count per source and per language, and how to partition each language's source pairs.

    Sources are hashed into ``bands`` and terms into ``slices``, to limit the postings of any two bands in one slice.
    """
    source_totals = frequencies.groupBy(*_GROUP_KEYS).agg(
        F.sum("uses").alias("total"),
        F.count("*").alias("postings"),
        F.count_if("leading").alias("terms"),
    )
    lang_window = Window.partitionBy("lang")
    band_window = Window.partitionBy("lang", "band")
    max_tile_postings = F.max("band_postings").over(lang_window) * F.least(
        "bands", F.lit(2)
    )
    return (
        docs.select(*_GROUP_KEYS)
        .distinct()
        .join(source_totals, _GROUP_KEYS, "left")
        .fillna(0)
        .withColumn("bands", F.ceil(F.count("*").over(lang_window) / sources_per_band))
        .withColumn("band", F.pmod(F.xxhash64("source"), F.col("bands")))
        .withColumn("band_postings", F.sum("postings").over(band_window))
        .select(
            *_GROUP_KEYS,
            "total",
            F.sum("total").over(lang_window).alias("lang_total"),
            F.sum("terms").over(lang_window).alias("vocabulary"),
            "band",
            "bands",
            (F.floor(max_tile_postings / postings_per_task) + 1).alias("slices"),
        )
    )


def _compute_term_overuse(postings: DataFrame) -> DataFrame:
    overused = postings.withColumn(
        "q", _smoothed_share("lang_uses", "lang_total")
    ).filter("p > q")
    return overused.selectExpr(
        *_GROUP_KEYS, "term AS item", "(p - q) * (p - q) div q AS value"
    )


def _compute_pair_divergences(
    postings: DataFrame, source_stats: DataFrame
) -> DataFrame:
    """Compute divergences in tiles of one slice and two bands. Null-term rows carry each source's unused-term share."""
    used_shares = postings.withColumn(
        "slice", F.pmod(F.xxhash64("term"), F.col("slices"))
    )
    unused_shares = source_stats.withColumn(
        "slice", F.expr("explode(sequence(0, slices - 1))")
    )
    unused_shares = unused_shares.withColumn(
        "p", F.coalesce(_smoothed_share("0", "total"), F.lit(1))
    )
    shares = used_shares.unionByName(unused_shares, allowMissingColumns=True)
    replicated = shares.withColumn(
        "facing", F.expr("explode(sequence(0, bands - 1))")
    ).selectExpr(
        *_GROUP_KEYS,
        "term",
        "p",
        "slice",
        "least(band, facing) AS low",
        "greatest(band, facing) AS high",
        "band",
    )
    corrections = replicated.groupBy("lang", "slice", "low", "high").applyInArrow(
        _compute_tile_corrections, _CORRECTIONS_SCHEMA
    )
    pair_totals = corrections.groupBy(*_GROUP_KEYS, "item", "unused").agg(
        F.sum("correction").alias("correction")
    )
    return skew_join(pair_totals, source_stats, _GROUP_KEYS, "inner").withColumn(
        "value", F.expr("vocabulary * unused + correction")
    )


def _compute_tile_corrections(tile: pa.Table) -> pa.Table:
    """Return the unused-term cost and correction for each source pair across a tile's two bands, or within its only band."""
    release_memory()
    sources = tile.filter(pc.is_null(tile["term"]))
    postings = tile.select(["term", "source", "p"]).drop_null()
    unused_shares = sources["p"].to_numpy()
    bands = sources["band"].to_numpy()
    term_ids = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    source_ids = pc.index_in(postings["source"], sources["source"]).to_numpy()
    corrections = compute_pair_corrections(
        unused_shares, term_ids, source_ids, postings["p"].to_numpy()
    )
    group_ids = np.arange(len(sources)) if tile["low"][0] == tile["high"][0] else bands
    left, right = np.nonzero(group_ids[:, None] != group_ids)
    return pa.table(
        {
            "lang": sources["lang"].take(left),
            "source": sources["source"].take(left),
            "item": sources["source"].take(right),
            "unused": _chi_square_cost(unused_shares[left], unused_shares[right]),
            "correction": corrections[left, right],
        }
    )


def compute_pair_corrections(
    unused: np.ndarray, terms: np.ndarray, source_ids: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Return, per ordered source pair, the cost of the term ids in ``terms`` minus their cost if neither used them.

    Each posting updates its source's row for all sources, and its source's column for sources that lack the term.
    """
    baseline = _chi_square_cost(unused[:, None], unused)
    corrections = np.zeros_like(baseline)
    terms_per_chunk = _CELLS_AT_ONCE // len(unused) + 1
    order = np.argsort(terms)
    for chunk in equal_key_slices(terms[order] // terms_per_chunk):
        indices = order[chunk]
        share_matrix = np.zeros((terms_per_chunk, len(unused)), np.int64)
        share_matrix[terms[indices] % terms_per_chunk, source_ids[indices]] = shares[
            indices
        ]
        for source_id in np.unique(source_ids[indices]):
            rows = share_matrix[share_matrix[:, source_id] > 0]
            source_shares = rows[:, source_id, None]
            corrections[source_id] += (
                _chi_square_cost(source_shares, np.where(rows, rows, unused))
                - baseline[source_id]
            ).sum(axis=0)
            corrections[:, source_id] += (
                _chi_square_cost(unused, source_shares) - baseline[:, source_id]
            ).sum(axis=0, where=rows == 0)
    return corrections


def _chi_square_cost(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
