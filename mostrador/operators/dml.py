"""Inserts, updates and deletes as pure DataFrame transformations.

Nothing here commits changes. ``mostrador.operators.edits`` applies them to only the affected files of a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.logic import is_true
from mostrador.sources.shop import Shop
from mostrador.sources.tables import Rule


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str, *aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key, plus any aggregates over all rows of that key.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    return _select_one_per_key(df, key, F.min_by, order_by, aggs)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str, *aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key; see ``first_per_key``."""
    return _select_one_per_key(df, key, F.max_by, order_by, aggs)


def _select_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    select_fn: Callable,
    order_by: Column | str,
    aggs: Sequence[Column],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(select_fn(payload, order_by).alias("_row"), *aggs)
        .select("*", "_row.*")
        .drop("_row")
    )


def filter_new_rows(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, as in ``INSERT ... ON CONFLICT DO NOTHING``."""
    return source_df.join(target_df, list(key), "left_anti")


def update_where(df: DataFrame, condition: Column, **values: Column) -> DataFrame:
    """Set columns in the rows where ``condition`` is true. All expressions are evaluated against the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def update_from(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Update matching rows with the non-key columns of ``changes``, including nulls. Its keys must be unique."""
    columns = [name for name in changes.columns if name != key]
    joined_df = df.join(
        changes.select(key, F.struct(*columns).alias("_new")), key, "left"
    )
    new = F.col("_new")
    return update_where(
        joined_df, new.isNotNull(), **{name: new[name] for name in columns}
    ).select(*df.columns)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where ``condition`` is true; rows where it is null are kept."""
    return df.filter(~is_true(condition))


def find_referencing_tables(shop: Shop, parent: str) -> Iterator[tuple[str, Rule]]:
    """Yield the table name and rule of each foreign key that references ``parent``."""
    return (
        (name, rule)
        for name in shop
        for rule in shop.declared(name).rules
        if rule.parent == parent
    )
