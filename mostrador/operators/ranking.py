"""Ranking without shuffling all rows to a single partition: top-k, first row per key and consecutive row numbers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.operators.joins import skew_join
from mostrador.operators.layout import clustered
from mostrador.session import checkpoint

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def top(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the top ``k`` rows with their 1-based rank in ``place``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def highest_id(df: DataFrame, column: str) -> int:
    """Return the maximum stored id, or 0 for an empty table. New ids continue from this value."""
    return df.agg(F.max(column)).first()[0] or 0


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order`` should have no ties.

    Rows are range-partitioned and sorted, and each partition is offset by the sizes of the preceding ones, so only
    one count per partition is collected. The checkpoint pins the partition boundaries, which Spark picks by sampling.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned_df = checkpoint(
        clustered(df, *order).withColumns(
            {"_range": F.spark_partition_id(), output_col: position}
        )
    )
    num_partitions = partitioned_df.rdd.getNumPartitions()
    partition_sizes = (
        dict(partitioned_df.groupBy("_range").count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(num_partitions - 1)),
        initial=after + 1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned_df.withColumn(
        output_col, partition_offset + F.col(output_col)
    ).drop("_range")


def with_group_row_number(
    df: DataFrame, group_col: str, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each non-null ``group_col`` value. Scales to groups of any size."""
    numbered_df = with_global_row_number(df, [group_col, *order], output_col)
    offsets_df = numbered_df.groupBy(group_col).agg(F.min(output_col).alias("_first"))
    return (
        skew_join(numbered_df, offsets_df, group_col)
        .withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
        .drop("_first")
    )
