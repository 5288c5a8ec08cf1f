"""Helpers for date-partitioned tables, so that a batch reads and rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.session import checkpoint
from mostrador.sources.shop import Revision


def day_partition(timestamp_col: Column | str) -> Column:
    return F.unix_date(F.to_date(timestamp_col))


def get_affected_partitions(df: DataFrame, partition_expr: Column) -> set[int]:
    return {
        partition for (partition,) in df.select(partition_expr).distinct().collect()
    }


def merge_into_partitions(
    revision: Revision,
    table: str,
    df: DataFrame,
    partition_expr: Column,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by ``df`` with the result of ``merge_fn`` on their existing rows and ``df``."""
    if table not in revision:
        revision.write_parts(table, df, partition_expr)
        return
    df = checkpoint(df)
    affected_partitions = get_affected_partitions(df, partition_expr)
    revision.write_parts(
        table,
        merge_fn(revision.parts(table, affected_partitions), df),
        partition_expr,
        replacing=affected_partitions,
    )
