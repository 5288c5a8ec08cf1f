"""Key-range filters for data skipping on tables that are stored roughly in key order.

A single outlier, such as a late request for an old order, would make a plain min/max filter ineffective, so the
widest gaps between keys are excluded as well. Only the bounds of these few ranges are collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from mostrador.functions.logic import all_of
from mostrador.operators.joins import broadcast_if_small, skew_join

# Limits the size of the predicate. Gaps that are not excluded only cost extra reads.
MAX_GAPS = 32


def build_key_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a predicate on ``column`` that matches all non-null keys and can be pushed down to Parquet statistics.

    ``keys_df`` is evaluated several times. Gaps are excluded only for integer keys.
    """
    keys_df = keys_df.select(column).dropna()
    key = F.col(column)
    min_key, max_key, key_count = keys_df.agg(
        F.min(key), F.max(key), F.count(key)
    ).first()
    if key_count <= 2:
        return key.isin(min_key, max_key) if key_count else F.lit(False)
    gaps = (
        _find_widest_gaps(keys_df.toDF("low"))
        if isinstance(keys_df.schema[column].dataType, IntegralType)
        else []
    )
    return key.between(min_key, max_key) & all_of(
        (key <= low) | (key >= high) for low, high in gaps
    )


def filter_by_keys(df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Semi-join ``df`` to ``lookup_df`` on ``column``. ``df`` is not shuffled if there are few distinct keys."""
    keys_df = broadcast_if_small(lookup_df.select(column).distinct())
    return skew_join(
        df.filter(build_key_range_filter(keys_df, column)), keys_df, column, "left_semi"
    )


def _find_widest_gaps(keys_df: DataFrame) -> list[tuple[int, int]]:
    """Return the widest gaps between consecutive keys. The few gaps at range partition boundaries are missed."""
    partitioned_df = keys_df.repartitionByRange("low").withColumn(
        "range", F.spark_partition_id()
    )
    gaps_df = partitioned_df.select(
        "low",
        F.lead("low").over(Window.partitionBy("range").orderBy("low")).alias("high"),
    )
    width = F.col("high").cast("decimal(20)") - F.col("low")
    return gaps_df.filter(width > 1).orderBy(width.desc(), "low").take(MAX_GAPS)
