"""Register a shop's tables, views and functions for ad-hoc SQL queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mostrador.domain import NOW
from mostrador.plans.reports import customers, orders, products, sales, sql_functions
from mostrador.sources.schemas import NORMALIZED_TABLES
from mostrador.sources.shop import Shop

_REPORTS_WITH_VIEWS = (
    customers.customer_stats,
    orders.simple_orders,
    orders.order_summaries,
    orders.open_orders_by_customer,
    products.product_availability,
    sales.category_sales,
)


def register_sql(spark: SparkSession, data_dir: str, *, now: datetime = NOW) -> None:
    """Make the shop's tables, views and functions available to ``spark.sql``. No data is read yet.

    The views and functions are skipped if any of the six normalized tables is missing from ``data_dir``.
    """
    shop = Shop(spark, data_dir)
    shop.expose(*shop)
    if not set(NORMALIZED_TABLES) <= set(shop):
        return
    for report in _REPORTS_WITH_VIEWS:
        report(spark, data_dir)
    orders.register_product_lists(shop)
    sql_functions.register_customer_metrics(shop, now)
    sql_functions.register_product_lookups(shop)
    sql_functions.register_discount(spark)


def run_sql(
    spark: SparkSession, data_dir: str, *, statement: str, now: datetime = NOW
) -> DataFrame:
    """Run a Spark SQL query against the shop's tables, views and functions."""
    register_sql(spark, data_dir, now=now)
    return spark.sql(statement)
