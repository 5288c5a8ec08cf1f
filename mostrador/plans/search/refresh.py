"""Refresh the read-optimised copies after their source tables change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.joins import union_all
from mostrador.plans.catalog.searches import TYPED_COPY
from mostrador.plans.search import emails, inventory, layouts, partial
from mostrador.sources.shop import Shop

COPIES = {
    copy.name: copy
    for copy in (
        *layouts.FILTER_COPIES,
        *layouts.JOIN_COPIES,
        layouts.LINES_BY_DATE,
        layouts.PRODUCTS_BY_ID,
        layouts.PRODUCTS_BY_PRICE_RANK,
        *(history.layout for history in layouts.HISTORY_LAYOUTS.values()),
        inventory.PRODUCTS_BY_STOCK_AND_PRICE,
        emails.CUSTOMERS_BY_EMAIL,
        *(copy.layout for copy in partial.PARTIAL_COPIES.values()),
        TYPED_COPY,
    )
}


def refresh_copies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    copies: Sequence[str] = tuple(COPIES),
) -> DataFrame:
    """Incrementally refresh the named copies, writing only the rows that changed since each was last up to date.

    Returns each copy's row count and action: ``current`` if already up to date, ``patched`` if updated for
    ``changed_rows`` source rows, or ``built`` if written in full because the copy did not exist, the source schema
    changed or the baseline files no longer exist.
    """
    with Shop(spark, data_dir).revise(out_dir) as revision:
        results = {name: COPIES[name].refresh(revision) for name in copies}
    return union_all(
        revision[name].agg(
            F.lit(name).alias("copy_name"),
            F.lit(COPIES[name].source).alias("table_name"),
            F.lit(action).alias("action"),
            F.lit(changed_rows).cast("bigint").alias("changed_rows"),
            F.count("*").alias("row_count"),
        )
        for name, (action, changed_rows) in results.items()
    )
