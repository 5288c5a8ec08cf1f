"""Approximate reports based on fixed-size sketches, for when exact distinct counts and percentiles are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.dates import month_start
from mostrador.functions.sketches import distinct_estimate
from mostrador.operators.joins import skew_join
from mostrador.sources.shop import Shop

# A percentile's rank error is at most the number of prices divided by this value.
_RANK_ACCURACY = 1000


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact line count and approximate distinct order and buyer counts per category and month."""
    shop = Shop(spark, data_dir)
    products = shop["productos"].select("producto_id", "categoria_id").dropna()
    orders = (
        shop["pedidos"]
        .select(
            "pedido_id", "cliente_id", month_start("fecha_pedido").alias("order_month")
        )
        .dropna()
    )
    lines = skew_join(
        skew_join(shop["items_pedido"], products, "producto_id", "inner"),
        orders,
        "pedido_id",
        "inner",
    )
    return lines.groupBy("categoria_id", "order_month").agg(
        F.count("*").alias("line_count"),
        distinct_estimate("pedido_id").alias("orders_estimate"),
        distinct_estimate("cliente_id").alias("buyers_estimate"),
    )


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Return approximate price percentiles per category, for choosing price bands. Each is an actual product price."""
    products = Shop(spark, data_dir)["productos"].filter(
        F.col("categoria_id").isNotNull()
    )
    quantiles = products.groupBy("categoria_id").agg(
        F.count("*").alias("product_count"),
        F.percentile_approx(
            "precio", [pct / 100 for pct in percentiles], _RANK_ACCURACY
        ).alias("prices"),
    )
    exploded = quantiles.select("*", F.posexplode("prices").alias("position", "precio"))
    return exploded.select(
        "categoria_id",
        F.get(F.lit(list(percentiles)), "position").alias("pct"),
        "product_count",
        "precio",
    )
