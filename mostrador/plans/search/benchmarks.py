"""Benchmark the shop's standard queries on the base tables and on tuned copies, and report metrics for both."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import LAPTOPS_CATEGORY_ID, TODAY
from mostrador.operators.joins import union_all
from mostrador.operators.ranking import with_group_row_number
from mostrador.operators.scans import checkpoint_with_scan_metrics
from mostrador.operators.validation import require_same_rows
from mostrador.plans.search import filters, layouts
from mostrador.sources.files import Folder
from mostrador.sources.shop import Revision, Shop

COUNT_READINGS = "benchmark_timings"
COUNT_SIZES = "benchmark_sizes"
RANKING_READINGS = "ranking_timings"
RANKING_SIZES = "ranking_sizes"

Query = Callable[[Shop], DataFrame]


def benchmark_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the standard filters' matches on the base tables and on tuned copies; fail if the results differ.

    Writes each query's run time and files and rows scanned per layout to ``benchmark_timings``, and the size
    of each copy and its source table to ``benchmark_sizes``.
    """
    copies = {copy.source: copy for copy in layouts.FILTER_COPIES}

    def make_count_query(
        table: str, apply_filter: Callable[[DataFrame], DataFrame]
    ) -> Query:
        return lambda shop: apply_filter(copies[table].read(shop)).agg(
            F.count("*").alias("matches")
        )

    count_queries = {
        name: make_count_query(*filter_spec)
        for name, filter_spec in filters.STANDARD_FILTERS.items()
    }
    with Shop(spark, data_dir).revise(out_dir) as revision:
        for copy in copies.values():
            copy.store(revision)
        _report_sizes(
            revision, list(layouts.FILTER_COPY_BY_SOURCE.values()), COUNT_SIZES
        )
        return compare_layouts(revision, count_queries, COUNT_READINGS)


def benchmark_rankings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the top-k and join queries on the base tables and on tuned copies; fail if the results differ.

    Returns the four rankings, with ties broken by lowest id. Writes each query's run time and files and rows scanned
    per layout to ``ranking_timings``, and the size of each copy and its source table to ``ranking_sizes``.
    """
    by_customer = layouts.HISTORY_LAYOUTS["customer"]
    with Shop(spark, data_dir).revise(out_dir) as revision:
        by_customer.layout.store(revision)
        layouts.LINES_BY_DATE.store(revision)
        layouts.PRODUCTS_BY_PRICE_RANK.store(revision)
        _report_sizes(
            revision,
            [filters.PRODUCTS_BY_PLACE, by_customer.copy, filters.LINES_BY_DATE],
            RANKING_SIZES,
        )
        results = compare_layouts(revision, RANKING_QUERIES, RANKING_READINGS)
    ranked = with_group_row_number(
        results, "query_name", ["precio", F.desc("row_count"), "row_id"], "place"
    )
    return ranked.select(
        "query_name", "place", "row_id", "nombre", "precio", "row_count"
    )


def compare_layouts(
    revision: Revision, queries: Mapping[str, Query], metrics_table: str
) -> DataFrame:
    """Run each query without and with the tuned copies, write scan metrics, and return the rows with ``query_name``."""
    shops = {"plain": revision.without_copies(), "tuned": revision}
    results = {layout: [] for layout in shops}
    metrics = []
    for name, query in queries.items():
        for layout, shop in shops.items():
            df, scan_metrics = checkpoint_with_scan_metrics(
                query(shop).select(F.lit(name).alias("query_name"), "*")
            )
            results[layout].append(df)
            metrics.append(
                dict(query_name=name, layout=layout, **scan_metrics._asdict())
            )
    baseline_results, tuned_results = map(union_all, results.values())
    require_same_rows(baseline_results, tuned_results, "The layouts disagree")
    _write_metrics(revision, metrics_table, metrics)
    return tuned_results


def _make_cheapest_query(count: int, **criteria: int | bool) -> Query:
    return lambda shop: filters.get_cheapest_products(
        shop, count, **criteria
    ).selectExpr("producto_id AS row_id", "nombre", "precio")


def _top_customers_query(shop: Shop) -> DataFrame:
    order_counts = (
        layouts.HISTORY_LAYOUTS["customer"]
        .layout.read(shop)
        .groupBy("cliente_id")
        .count()
    )
    customers = shop["clientes"].join(order_counts, "cliente_id", "left")
    customer_counts = customers.selectExpr(
        "cliente_id AS row_id", "nombre", "coalesce(count, 0) AS row_count"
    )
    return customer_counts.orderBy(F.desc("row_count"), "row_id").limit(10)


def _recent_sales_query(shop: Shop) -> DataFrame:
    sales_counts = (
        filters.get_recent_lines(shop, 30, TODAY)
        .groupBy("producto_id")
        .count()
        .filter("count > 10")
    )
    return sales_counts.join(shop["productos"], "producto_id").selectExpr(
        "producto_id row_id", "nombre", "count row_count"
    )


RANKING_QUERIES: dict[str, Query] = {
    "cheapest_active": _make_cheapest_query(20, activo=True),
    "category_cheapest": _make_cheapest_query(100, categoria_id=LAPTOPS_CATEGORY_ID),
    "busiest_customers": _top_customers_query,
    "recent_sales": _recent_sales_query,
}


def _report_sizes(
    revision: Revision, copy_names: Sequence[str], metrics_table: str
) -> None:
    def get_size_bytes(table: str) -> int:
        return sum(
            Folder(revision.spark, path).size() for path in revision.paths(table)
        )

    source_by_copy = {copy: revision.declared(copy).source for copy in copy_names}
    sizes = [
        dict(
            copy_name=copy,
            table_name=table,
            copy_bytes=get_size_bytes(copy),
            table_bytes=get_size_bytes(table),
        )
        for copy, table in source_by_copy.items()
    ]
    _write_metrics(revision, metrics_table, sizes)


def _write_metrics(revision: Revision, metrics_table: str, metrics: list[dict]) -> None:
    revision.replace(
        metrics_table,
        revision.spark.createDataFrame(pa.Table.from_pylist(metrics)).coalesce(1),
    )
