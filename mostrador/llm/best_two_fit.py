"""Pack documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Documents that fit in a sequence are never split. Each sequence is filled greedily with the longest chunks that fit.
Its smallest chunk is then swapped for two unpacked chunks if that leaves less unused space.

The algorithm depends only on chunk lengths, and reuses a packing pattern while enough chunks of those lengths remain.
The whole corpus can therefore be packed globally from a length histogram. Chunks are then numbered within each
length and joined to the slots that the patterns allocate for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    release_memory,
    split_by_bytes,
)
from mostrador.llm.frames import stored
from mostrador.llm.word_bpe import load_tokenizer
from mostrador.operators.layout import ensure_parallelism

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, nth long"
_SLOT_COLUMNS = (
    "length",
    "first",
    "slots",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_best_two_fit(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and pack the documents into sequences using best-two-fit.

    Only documents longer than ``capacity`` are split, into full chunks plus a remainder. Returns one row per chunk:
    ``doc_id``, the zero-based chunk index ``piece``, its ``start`` and ``length`` in the document, its token ``ids``
    as little-endian uint32 values, its ``sequence_id`` (consecutive from 0) and its ``offset`` in that sequence.

    Null or empty text produces only ``end_id``, and long texts are not truncated. Every row is packed, including
    duplicates, and null ids are preserved. Chunks of equal length are assigned slots in input order; the lengths in
    each sequence are independent of that order. Other columns are ignored. Empty input returns no rows.
    """
    chunks_df = stored(
        _cut(docs, tokenizer_path, capacity, end_id).withColumn(
            "task", F.spark_partition_id()
        )
    )
    counts_df = stored(chunks_df.groupBy("length", "task").count())
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts_df.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count

    # Chunks are already numbered per partition, so even the most common length is never shuffled to a single task.
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    partition_offsets_df = counts_df.withColumn(
        "before", running_count - F.col("count")
    )
    slot_ranges_df = partition_offsets_df.join(
        docs.sparkSession.createDataFrame(_slots(histogram)), "length"
    )
    slot_ranges_df = stored(
        slot_ranges_df.filter("first < before + count AND before < first + slots").drop(
            "count"
        )
    )
    assigned_df = chunks_df.join(slot_ranges_df, ["length", "task"]).withColumn(
        "slot", F.expr("before + nth - first")
    )
    return assigned_df.filter("slot >= 0 AND slot < slots").selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "first_sequence + slot div per_sequence AS sequence_id",
        "first_offset + slot % per_sequence * length AS offset",
    )


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Pack ``histogram[length]`` chunks of each length. The histogram's last index is the sequence capacity.

    Yields each packing pattern (chunk counts by length) and the number of consecutive sequences that use it.
    """
    unpacked = histogram.copy()
    while unpacked.any():
        pattern, free_space = _fill_greedily(unpacked)
        required = pattern
        if free_space and pattern.total() > 1:
            smallest = min(pattern)
            available = unpacked.copy()
            available[list(pattern)] -= list(pattern.values())
            pair = _find_best_pair(available, free_space + smallest)
            if sum(pair) > smallest:
                required = pattern + Counter(pair)
                pattern = required - Counter([smallest])
        # Removing chunks cannot produce a better choice, so reuse the pattern until a required length runs short.
        repeats = 1 + min(
            int(unpacked[length] - required[length]) // count
            for length, count in pattern.items()
        )
        unpacked[list(pattern)] -= [repeats * count for count in pattern.values()]
        yield pattern, repeats


def _fill_greedily(unpacked: np.ndarray) -> tuple[Counter, int]:
    pattern = Counter()
    lengths = np.flatnonzero(unpacked)
    free_space = len(unpacked) - 1
    while len(lengths := lengths[: np.searchsorted(lengths, free_space, "right")]):
        longest, lengths = int(lengths[-1]), lengths[:-1]
        pattern[longest] = min(int(unpacked[longest]), free_space // longest)
        free_space -= pattern[longest] * longest
    return pattern, free_space


def _find_best_pair(unpacked: np.ndarray, free_space: int) -> list[int]:
    """Return the two lengths that best fill ``free_space``. Ties go to the most balanced pair, to save small chunks."""
    lengths = np.flatnonzero(unpacked[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    pairs = np.column_stack([longer, shorter])[
        (longer > shorter) | (unpacked[shorter] > 1)
    ]
    return pairs[pairs.sum(axis=1).argmax()].tolist() if len(pairs) else []


def _slots(histogram: np.ndarray) -> pa.Table:
    """Build the slot table: one row per pattern and length with its ``first`` chunk index, slot count and placement."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, repeats in best_two_fit(histogram):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    repeats * count,
                    sequence_id,
                    count,
                    offset,
                )
            )
            assigned_counts[length] += repeats * count
            offset += length * count
        sequence_id += repeats
    return pa.table(
        dict(
            zip(
                _SLOT_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T,
            )
        )
    )


def _cut(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise and split documents into chunks. ``nth`` numbers the chunks of each length within a partition."""
    tokenizer = load_tokenizer(tokenizer_path)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(capacity + 1, np.int64)
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in split_by_bytes(batch["text"])
        ):
            token_ids, offsets = tokenizer.encode(sub_batch["text"])
            token_ids = np.insert(token_ids.astype("<u4"), offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            num_chunks = -(-doc_lengths // capacity)
            row_idx = sizes_to_segment_ids(num_chunks)
            chunk_idx = concat_ranges(np.zeros_like(num_chunks), num_chunks)
            lengths = np.minimum(doc_lengths[row_idx] - chunk_idx * capacity, capacity)
            counts = np.bincount(lengths, minlength=capacity + 1)
            ordinals = np.empty_like(lengths)
            ordinals[np.argsort(lengths, kind="stable")] = concat_ranges(
                running_counts, counts
            )
            running_counts += counts
            buffers = [
                None,
                pa.py_buffer(sizes_to_offsets(lengths) * token_ids.itemsize),
                pa.py_buffer(token_ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                    "nth": ordinals,
                }
            )
            release_memory()

    return ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), "text")
    ).mapInArrow(chunk_partition, _PIECES_SCHEMA)
