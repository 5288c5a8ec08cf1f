"""Sales reports by product and category, and product co-occurrence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import TODAY
from mostrador.functions.logic import coalesce_zero
from mostrador.operators.cooccurrence import count_repeated_pairs
from mostrador.operators.joins import with_exists_flag, skew_join
from mostrador.operators.ranking import top
from mostrador.operators.views import register_temp_view
from mostrador.plans.common import (
    aggregate_line_totals,
    line_totals_rollup,
    with_category,
)
from mostrador.plans.search.filters import get_recent_lines
from mostrador.sources.shop import Shop


def top_products(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """Return the top categorised products by units sold, with their revenue. Ties go to the lower id."""
    shop = Shop(spark, data_dir)
    product_sales = aggregate_line_totals(shop["items_pedido"], "producto_id").join(
        shop["productos"], "producto_id"
    )
    ranked = top(
        with_category(product_sales, shop, "inner"),
        count,
        F.desc("unidades"),
        "producto_id",
    )
    return ranked.select(
        "place",
        "producto_id",
        "nombre",
        "categoria",
        F.col("unidades").alias("unidades_vendidas"),
        F.col("ingresos").alias("ingresos_totales"),
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue of every category, sold or not; view ``v_ingresos_por_categoria``.

    Lines of unknown orders add to units and revenue but not to the number of orders.
    """
    shop = Shop(spark, data_dir)
    products = shop["productos"].select("producto_id", "categoria_id")
    lines = skew_join(shop["items_pedido"], products, "producto_id", "inner")
    per_order = with_exists_flag(
        aggregate_line_totals(lines, "pedido_id", "categoria_id"),
        shop["pedidos"],
        "pedido_id",
        "known",
    )
    per_category = per_order.groupBy("categoria_id").agg(
        F.count_if("known").alias("orders"), *line_totals_rollup()
    )
    sales = (
        shop["categorias"]
        .join(per_category, "categoria_id", "left")
        .select(
            "categoria_id",
            F.col("nombre").alias("categoria"),
            coalesce_zero("orders").alias("pedidos_con_esta_categoria"),
            F.col("unidades").alias("unidades_vendidas"),
            "ingresos",
        )
    )
    return register_temp_view(sales, "v_ingresos_por_categoria")


def refresh_hot_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    days: int = 30,
    more_than: int = 10,
) -> DataFrame:
    """Rebuild and return ``productos_populares``, the materialized report of products with many recent sales.

    The previous report stays readable until the new one is complete. Once ``recent_sales_layout`` has run, the lines
    of older months are not scanned.
    """
    shop = Shop(spark, data_dir)
    sales = aggregate_line_totals(get_recent_lines(shop, days, today), "producto_id")
    report = (
        sales.filter(F.col("line_count") > more_than)
        .join(shop["productos"], "producto_id")
        .select(
            "producto_id",
            "nombre",
            F.col("line_count").alias("num_ventas"),
            F.col("unidades").alias("total_unidades"),
        )
    )
    with shop.revise(out_dir) as revision:
        revision.replace("productos_populares", report)
    return revision["productos_populares"]


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with exact counts, for cross-selling."""
    lines = Shop(spark, data_dir)["items_pedido"]
    pairs = count_repeated_pairs(lines.select("pedido_id", "producto_id"))
    return pairs.toDF("producto_a", "producto_b", "orders_both", "orders_a", "orders_b")
