"""Join helpers for skewed data, where one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from mostrador.session import checkpoint_with_metric

_ROUTING_KEY = "_route"
_FIELD_BYTES = 16


def skew_join(
    left_df: DataFrame, right_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left_df`` to ``right_df`` so that a hot key in ``left_df`` is split across many tasks.

    Spark broadcasts ``right_df`` if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only when both sides are shuffled specifically for this join and no later operator relies on
    that partitioning. An adjacent aggregation on the same key breaks this. Joining on a one-to-one encoding of the
    key guarantees both conditions. As in a regular join, null keys never match.
    """
    first_key, *other_keys = [on] if isinstance(on, str) else on
    encoded_key = _encode_join_key(first_key, left_df.schema[first_key].dataType)
    encoded_right_df = (
        right_df.dropna(subset=first_key)
        .withColumn(_ROUTING_KEY, encoded_key)
        .drop(first_key)
    )
    joined_df = (
        left_df.withColumn(_ROUTING_KEY, encoded_key)
        .join(encoded_right_df, [_ROUTING_KEY, *other_keys], how)
        .drop(_ROUTING_KEY)
    )
    return (
        joined_df.select(*dict.fromkeys(left_df.columns + joined_df.columns))
        if other_keys
        else joined_df
    )


def _encode_join_key(key: str, data_type: DataType) -> Column:
    """Return a one-to-one encoding of ``key`` that is as cheap to hash and sort as the key itself."""
    if isinstance(data_type, IntegralType):
        return F.bitwise_not(key)
    return (
        F.col(key).cast("binary")
        if isinstance(data_type, StringType)
        else F.struct(key)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, and mark them for broadcast if they fit ``spark.sql.autoBroadcastJoinThreshold``.

    Spark grossly overestimates anything derived from a join, and would shuffle a whole table before noticing
    that the few changes to it could have been broadcast. The size is taken while the checkpoint is written.
    """
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampNTZType)
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    variable_bytes = F.octet_length(
        F.concat_ws("", *(F.col(name).cast("string") for name in variable_width_cols))
    )
    df, size_bytes = checkpoint_with_metric(
        df, F.sum(variable_bytes + _FIELD_BYTES * len(df.columns))
    )
    if not size_bytes:
        return df.limit(0)
    return F.broadcast(df) if size_bytes <= _get_broadcast_threshold(df) else df


def has_broadcast_hint(df: DataFrame) -> bool:
    """Return whether ``df`` has a broadcast hint, either directly or beneath projections and filters."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "ResolvedHint" and "broadcast" in plan.hints().toString()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` in the initial plan, based on a hint or its estimated size."""
    if has_broadcast_hint(df):
        return True
    return int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def with_exists_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's ``key`` exists in ``lookup_df``, which must be unique on ``key``."""
    joined_df = skew_join(df, lookup_df.select(key, F.lit(True).alias(flag_col)), key)
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def anti_join_children(
    parents_df: DataFrame, children_df: DataFrame, key: str
) -> DataFrame:
    """Return parent rows that no child references. Each key is shuffled at most once per input partition."""
    return parents_df.join(children_df.select(key).distinct(), key, "left_anti")


def semi_join_children(
    parents_df: DataFrame, children_df: DataFrame, key: str
) -> DataFrame:
    """Return parent rows that at least one child references."""
    return parents_df.join(children_df.select(key).distinct(), key, "left_semi")


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
