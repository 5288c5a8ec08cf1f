"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within a small Hamming distance are even closer in at least one of their segments. Each segment
therefore keys a hash table, every fingerprint probes a small Hamming ball around each of its segments, and the
candidates are verified on all 64 bits. No pair is missed. Exact duplicates share a fingerprint and are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.arrays import (
    TokenizedWords,
    sizes_to_segment_ids,
    concat_ranges,
    release_memory,
    split_by_bytes,
)
from mostrador.llm.frames import (
    pack_passthrough_columns,
    restore_passthrough_columns,
    stored,
)
from mostrador.operators.components import connected_components, min_component_labels
from mostrador.operators.joins import skew_join, union_all

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for every row of ``docs``.

    Fingerprints are linked if at most ``max_distance`` bits differ, and ``component_id`` is the smallest id in the
    connected component. Shingles cover the whole text after ASCII lowercasing; a text with fewer than
    ``shingle_words`` words is a single shingle. A bit is set if over half of the shingle hashes have it set. Null
    and blank texts have fingerprint 0 and so form one group. Duplicate rows are preserved, null ids are skipped when
    choosing ``component_id``, and other columns are ignored. Empty input produces empty output.
    """
    fingerprints = stored(docs.select("doc_id", _fingerprint_column(shingle_words)))
    labelled = _label_fingerprints(fingerprints, "doc_id", max_distance, segments)
    component_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return skew_join(
        fingerprints,
        skew_join(labelled, component_ids, "label").select(
            "fingerprint", "component_id"
        ),
        "fingerprint",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 2
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per SimHash group, keeping all columns of the row with the smallest id.

    Null ids sort last, and rows that share an id are grouped by their own text, so no group is ever lost. Ties are
    broken by a hash of the text and then by the other columns. Null and blank texts form one group.
    """
    key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    ).alias("key")
    fingerprints = stored(docs.select(key, _fingerprint_column(shingle_words)))
    representatives = (
        _label_fingerprints(fingerprints, "key", max_distance, segments)
        .groupBy("label")
        .agg(F.min("key").alias("key"))
    )
    # Spark prunes duplicate rows before the window's shuffle, and the join reuses that shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.col("row").cast("string"))
    )
    rows = docs.select(
        key.cast(representatives.schema["key"].dataType).alias("key"),
        "text",
        pack_passthrough_columns(),
    )
    return restore_passthrough_columns(
        rows.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(representatives, "key"),
        "text",
    )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, segments: int = 2, page_size: int = 512
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect distinct ``fingerprint`` values within ``max_distance`` bits.

    Oversized buckets are split into pages of about ``page_size`` fingerprints, all of which are checked.
    Each task emits only a spanning forest of its verified pairs, which preserves the connected components.
    """
    if not 2 <= segments <= 64:
        raise ValueError("A fingerprint has 2 to 64 segments.")
    entries, probes = [], []
    for segment in range(min(segments, max_distance + 1)):
        low = 64 * segment // segments
        high = 64 * (segment + 1) // segments
        bits = F.shiftrightunsigned("fingerprint", low).bitwiseAND(
            (1 << high - low) - 1
        )
        entries.append(fingerprints.select("fingerprint", _bucket_key(segment, bits)))
        # Pigeonhole principle: if every segment differed by more than its radius, the total would exceed max_distance.
        flip_masks = _hamming_ball(
            high - low, radius=(max_distance - segment) // segments
        )
        probe_bits = bits.bitwiseXOR(F.col("flips"))
        flipped = fingerprints.select(
            "fingerprint", F.explode(F.lit(flip_masks)).alias("flips")
        ).filter(probe_bits <= bits)
        probes.append(flipped.select("fingerprint", _bucket_key(segment, probe_bits)))

    hash_table = union_all(entries)
    page_counts = (
        hash_table.groupBy("slot")
        .agg(F.ceil(F.count("*") / page_size).alias("pages"))
        .filter("pages > 1")
    )
    page = F.pmod(F.xxhash64("fingerprint"), F.col("pages")).alias("page")
    pages = (
        skew_join(hash_table, page_counts, "slot")
        .groupBy("slot", page)
        .agg(F.collect_list("fingerprint").alias("found"))
    )
    query = F.col("fingerprint")
    neighbours = F.filter(
        "found",
        lambda candidate: F.bit_count(candidate.bitwiseXOR(query)).between(
            1, max_distance
        ),
    )
    matches = skew_join(union_all(probes), pages, "slot", "inner").select(
        query, neighbours.alias("close")
    )
    return matches.mapInArrow(_build_spanning_forests, "a bigint, b bigint")


def _label_fingerprints(
    fingerprints: DataFrame, order_col: str, max_distance: int, segments: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``order_col`` value and its component ``label``."""
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(order_col).alias(order_col))
    )
    labels = connected_components(
        find_hamming_links(distinct, max_distance, segments)
    ).toDF("fingerprint", "label")
    return distinct.join(labels, "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )


def _bucket_key(segment: int, bits: Column) -> Column:
    return bits.bitwiseOR(segment << 32).alias("slot")


def _hamming_ball(width: int, radius: int) -> np.ndarray:
    flips = (
        positions
        for distance in range(radius + 1)
        for positions in combinations(range(width), distance)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in flips], np.int64
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources = batch["fingerprint"].take(pc.list_parent_indices(batch["close"]))
        nodes, endpoints = np.unique(
            np.concatenate([sources, batch["close"].flatten()]), return_inverse=True
        )
        roots = nodes[min_component_labels(*endpoints.reshape(2, -1), len(nodes))]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _fingerprint_column(shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(texts[batch_slice], shingle_words)
                    for batch_slice in split_by_bytes(texts)
                ]
            )
        )

    return fingerprint_udf("text").alias("fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedWords(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], shingle_counts),
        np.repeat(shingle_lengths, shingle_counts),
    )
    shingle_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        "<u8",
        shingle_counts.sum(),
    )
    histogram_offsets = sizes_to_segment_ids(shingle_counts) * 256
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in shingle_hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )
