"""Common listing queries that read the source tables directly, using predicate pushdown."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import LAPTOPS_CATEGORY_ID, NOW
from mostrador.plans.common import with_customer
from mostrador.plans.search import filters
from mostrador.plans.search.substring import SubstringSearch
from mostrador.sources.shop import Shop

_LISTING_COLUMNS = ("producto_id", "nombre", "precio", "stock")


def products_mentioning(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "laptop",
    ignore_case: bool = False,
) -> DataFrame:
    """Return the products whose name or description contains ``text``, without using an index."""
    search = SubstringSearch(text, ignore_case=ignore_case)
    return (
        Shop(spark, data_dir)["productos"]
        .filter(search.condition())
        .select(*_LISTING_COLUMNS)
    )


def products_in_price_range(
    spark: SparkSession,
    data_dir: str,
    *,
    low: Decimal = Decimal(100),
    high: Decimal = Decimal(500),
) -> DataFrame:
    """Return the products priced between ``low`` and ``high``, cheapest first."""
    products = Shop(spark, data_dir)["productos"]
    return (
        products.filter(filters.in_price_range(low, high))
        .select(*_LISTING_COLUMNS)
        .orderBy(*filters.PRICE_SORT_COLUMNS)
    )


def category_products_in_stock(
    spark: SparkSession, data_dir: str, *, category_id: int = LAPTOPS_CATEGORY_ID
) -> DataFrame:
    """Return the in-stock products of a category, cheapest first."""
    products = Shop(spark, data_dir)["productos"]
    return (
        products.filter(filters.in_stock_in_category(category_id))
        .select(*_LISTING_COLUMNS)
        .orderBy(*filters.PRICE_SORT_COLUMNS)
    )


def affordable_products(
    spark: SparkSession, data_dir: str, *, below: Decimal = Decimal(200)
) -> DataFrame:
    """Return the active, in-stock products that cost less than ``below``, cheapest first."""
    available_products = Shop(spark, data_dir)["productos"].filter(
        "activo AND stock > 0"
    )
    return (
        available_products.filter(F.col("precio") < below)
        .select(*_LISTING_COLUMNS)
        .orderBy(*filters.PRICE_SORT_COLUMNS)
    )


def cheapest_active_products(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the ``count`` cheapest active products, for the first page of the storefront."""
    return filters.get_cheapest_products(
        Shop(spark, data_dir), count, activo=True
    ).select(*_LISTING_COLUMNS)


def recent_orders(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW, days: int = 30
) -> DataFrame:
    """Return the orders placed in the ``days`` 24-hour periods before ``now``, plus any placed later."""
    return filters.filter_recent_orders(Shop(spark, data_dir)["pedidos"], days, now)


def latest_orders(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the latest orders of known customers, with customer name and email. Null dates sort last."""
    shop = Shop(spark, data_dir)
    orders = with_customer(shop["pedidos"], shop).select(
        "pedido_id", "cliente", "email", "fecha_pedido", "total", "estado"
    )
    return orders.orderBy(F.desc_nulls_last("fecha_pedido"), F.desc("pedido_id")).limit(
        count
    )
