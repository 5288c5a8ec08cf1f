"""Build fixed-length training rows from packed pieces, and summarise packing efficiency."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.arrays import concat_ranges

_TRAINING_ROWS_SCHEMA = "sequence_id long, doc_ids array<long>, lengths array<long>, input_ids array<int>, position_ids array<int>"
_TOKENS_AT_ONCE = 1 << 20


def build_training_rows(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``. Pieces must be packed to ``capacity``, which bounds the size of each group.

    ``input_ids`` concatenates the pieces' token ids in order, padded with ``pad_id``. ``position_ids`` restart at 0
    for each piece and are 0 for padding. ``doc_ids`` and ``lengths`` list the pieces, so that attention can be masked
    at their boundaries; null document ids are preserved. Other columns are ignored, and empty input gives no rows.
    """
    batch_size = max(1, _TOKENS_AT_ONCE // capacity)

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, batch_size)
            for batch in batches
            for start in range(0, len(batch), batch_size)
        ):
            lengths, offsets = (
                pc.list_flatten(rows[name]).to_numpy()
                for name in ("lengths", "offsets")
            )
            indices = concat_ranges(
                pc.list_parent_indices(rows["lengths"]).to_numpy() * capacity + offsets,
                lengths,
            )
            ids, positions = np.full(len(rows) * capacity, pad_id, np.int32), np.zeros(
                len(rows) * capacity, np.int32
            )
            ids[indices] = np.frombuffer(
                b"".join(pc.list_flatten(rows["ids"]).to_pylist()), "<u4"
            )
            positions[indices] = concat_ranges(np.zeros_like(lengths), lengths)
            padded = (
                pa.ListArray.from_arrays(np.arange(len(rows) + 1) * capacity, flat)
                for flat in (ids, positions)
            )
            yield pa.record_batch(
                [*rows.columns[:3], *padded],
                [*rows.column_names[:3], "input_ids", "position_ids"],
            )

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    ).alias("parts")
    # Repartition first: map-side partial aggregation would not shrink the data and would make the shuffle costlier.
    sequences = (
        pieces.repartition("sequence_id").groupBy("sequence_id").agg(sorted_pieces)
    )
    array_exprs = (
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        "parts.offset AS offsets",
        "parts.ids AS ids",
    )
    return sequences.selectExpr("sequence_id", *array_exprs).mapInArrow(
        pad_sequences, _TRAINING_ROWS_SCHEMA
    )


def summarize_packing(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Return one row with the counts of ``pieces``, ``tokens``, ``sequences``, ``padding`` and ``fewest_sequences``.

    ``fewest_sequences`` is the lower bound reached if pieces could be split anywhere. All values are 0 for empty
    input. The token ids are not read.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.count("*").alias("pieces"), F.sum("length").alias("tokens")
    )
    totals = sequences.selectExpr(
        "sum(pieces) AS pieces", "sum(tokens) AS tokens", "count(*) AS sequences"
    ).fillna(0)
    min_sequences_expr = f"(tokens + {capacity - 1}) div {capacity} AS fewest_sequences"
    return totals.selectExpr(
        "*", f"sequences * {capacity} - tokens AS padding", min_sequences_expr
    )
