"""Skew-tolerant operations that depend on the order of rows within each key.

A window or a grouped function processes all rows of a key in one task. Here a key with more than
``spark.mostrador.rowsPerTask`` rows is a *hot key*: it is range-partitioned into consecutive *slices* that are
processed in parallel, and only one summary row per slice is needed to carry state across slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, islice, tee
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mostrador.operators.joins import broadcast_if_small, skew_join
from mostrador.session import checkpoint, checkpoint_with_metric, get_rows_per_task

SLICE = "_slice"

ScanFunction = Callable[[Iterable[tuple[int, ...]]], Iterator[tuple[int, ...]]]


class HotKeys(NamedTuple):
    """The hashes of the hot keys and their combined row count."""

    hashes: DataFrame | None
    rows: int


NO_HOT_KEYS = HotKeys(None, 0)


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Eagerly find the hot keys. The result can be reused for any operation on ``rows`` or a subset of them."""
    counts = (
        rows.groupBy(_crowd(key))
        .count()
        .filter(F.col("count") > get_rows_per_task(rows.sparkSession))
    )
    counts, hot_row_count = checkpoint_with_metric(counts, F.sum("count"))
    return (
        HotKeys(broadcast_if_small(counts), hot_row_count)
        if hot_row_count
        else NO_HOT_KEYS
    )


def _crowd(key: str) -> Column:
    """Hash the key so that null can be a hot key too. A collision only causes an extra key to be sliced."""
    return F.xxhash64(key).alias("_crowd")


def join_with_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, crowds: HotKeys | None = None
) -> DataFrame:
    """Left join with ``skew_join``, or with a plain join if ``crowds`` shows that there are no hot keys.

    The plain join lets downstream joins and windows on ``key`` reuse its shuffle.
    """
    if crowds is None or crowds.rows:
        return skew_join(rows, lookup_df, key)
    return rows.join(lookup_df, key, "left").select(
        *rows.columns, *lookup_df.drop(key).columns
    )


def split_hot_keys(
    rows: DataFrame, key: str, order: Sequence[str], crowds: HotKeys | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular-key rows and hot-key rows (``None`` if there are no hot keys).

    Hot-key rows get a ``SLICE`` number that increases with ``order``; rows that tie on ``order`` share a slice.
    ``rows`` is checkpointed unless ``crowds`` shows that there are no hot keys. If ``crowds`` is omitted, the hot
    keys are detected here.
    """
    rows_per_task = get_rows_per_task(rows.sparkSession)
    if crowds is None or crowds.rows:
        rows, row_count = checkpoint_with_metric(rows, F.count("*"))
        crowds = (
            (crowds or find_hot_keys(rows, key))
            if row_count > rows_per_task
            else NO_HOT_KEYS
        )
    if not crowds.rows:
        return rows, None
    hashed_df = rows.select("*", _crowd(key))
    sliced_df = (
        skew_join(hashed_df, crowds.hashes, "_crowd", "left_semi")
        .repartitionByRange(math.ceil(crowds.rows / rows_per_task), key, *order)
        .withColumn(SLICE, F.spark_partition_id())
    )
    return skew_join(hashed_df, crowds.hashes, "_crowd", "left_anti").drop(
        "_crowd"
    ), checkpoint(sliced_df.drop("_crowd"))


def concat_ordered_by_key(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    text_col: str,
    separator: str,
    crowds: HotKeys | None = None,
) -> DataFrame:
    """Concatenate the ``text_col`` values of each key, sorted by ``order``.

    Hot keys are sorted and concatenated per slice first, so the final task only merges a few partial results.
    """

    def concat_groups(
        df: DataFrame, group: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        sorted_texts = F.sort_array(F.collect_list(F.struct(*sort_cols, text_col)))[
            text_col
        ]
        # Repartition first: partially aggregated lists are no smaller than the rows and cost more to shuffle.
        return (
            df.repartition(*group)
            .groupBy(*group)
            .agg(F.array_join(sorted_texts, separator).alias(text_col))
        )

    regular_df, hot_df = split_hot_keys(rows, key, order, crowds)
    result = concat_groups(regular_df, [key], order)
    return (
        result
        if hot_df is None
        else result.union(
            concat_groups(concat_groups(hot_df, [key, SLICE], order), [key], [SLICE])
        )
    )


def preceding_rows_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window over the rows of a group that strictly precede the current row."""
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregates(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    last: Mapping[str, Column] | None = None,
    total: Mapping[str, Column] | None = None,
    crowds: HotKeys | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, null where no non-null value precedes.

    Both mappings go from output column name to expression: ``last`` takes the latest non-null value, ``total`` the sum.
    """
    last, total = last or {}, total or {}

    def aggregate_over(
        window: WindowSpec, exprs: Mapping[str, Column]
    ) -> dict[str, Column]:
        return {
            name: (
                F.last(expr, ignorenulls=True) if name in last else F.sum(expr)
            ).over(window)
            for name, expr in exprs.items()
        }

    all_exprs = {**last, **total}
    regular_df, hot_df = split_hot_keys(rows, key, order, crowds)
    result = regular_df.withColumns(
        aggregate_over(preceding_rows_window([key], order), all_exprs)
    )
    if hot_df is None:
        return result

    slice_summaries = hot_df.groupBy(key, SLICE).agg(
        *(
            F.max_by(expr, F.when(expr.isNotNull(), F.struct(*order))).alias(name)
            for name, expr in last.items()
        ),
        *(F.sum(expr).alias(name) for name, expr in total.items()),
    )
    carry_exprs = aggregate_over(
        preceding_rows_window([key], [SLICE]), {name: F.col(name) for name in all_exprs}
    )
    slice_key = F.struct(key, SLICE).alias("_run")
    carry_df = slice_summaries.select(
        slice_key,
        F.struct(*(expr.alias(name) for name, expr in carry_exprs.items())).alias(
            "_carry"
        ),
    )
    carry = F.col("_carry")
    within_slice = hot_df.withColumns(
        aggregate_over(preceding_rows_window([key, SLICE], order), all_exprs)
    )
    across_slices = skew_join(
        within_slice.select("*", slice_key), broadcast_if_small(carry_df), "_run"
    ).withColumns(
        {name: F.coalesce(name, carry[name]) for name in last}
        | {
            name: F.coalesce(F.col(name) + carry[name], name, carry[name])
            for name in total
        }
    )
    return result.unionByName(across_slices.select(*result.columns))


def walk(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    inputs: Sequence[Column | str],
    step: ScanFunction,
    outputs: Sequence[str],
) -> DataFrame:
    """Run a stateful scan over each group's sorted rows, for logic that window functions cannot express.

    ``step`` takes one group's ``inputs`` as tuples and yields one tuple of ``outputs`` per row. The group
    columns, inputs and outputs must be non-null integers. Only one or two Arrow batches are in memory at a time.
    """
    input_cols = [f"_input{index}" for index in range(len(inputs))]
    sorted_df = (
        rows.repartition(*group)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {
                name: F.col(expr) if isinstance(expr, str) else expr
                for name, expr in zip(input_cols, inputs)
            }
        )
    )

    def iter_tuples(
        batch: pa.RecordBatch, names: Sequence[str]
    ) -> Iterator[tuple[int, ...]]:
        return zip(*(batch.column(name).to_numpy().tolist() for name in names))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_batches, input_batches = tee(batches)
        keyed_inputs = chain.from_iterable(
            zip(iter_tuples(batch, group), iter_tuples(batch, input_cols))
            for batch in input_batches
        )
        results = chain.from_iterable(
            step(map(itemgetter(1), group_rows))
            for _, group_rows in groupby(keyed_inputs, itemgetter(0))
        )
        for batch in output_batches:
            values = np.fromiter(
                chain.from_iterable(islice(results, batch.num_rows)), np.int64
            )
            batch = batch.drop_columns(input_cols)
            for index, name in enumerate(outputs):
                batch = batch.append_column(
                    name, pa.array(values[index :: len(outputs)])
                )
            yield batch

    original_fields = [StructField(field.name, field.dataType) for field in rows.schema]
    return sorted_df.mapInArrow(
        scan_partition,
        StructType(
            [*original_fields, *(StructField(name, LongType()) for name in outputs)]
        ),
    )
