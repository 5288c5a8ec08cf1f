"""Product reports on pricing and availability."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.logic import first_matching_name
from mostrador.functions.money import (
    MONEY_TYPE,
    apply_discount,
    exact_mean,
    scale_price,
)
from mostrador.operators.joins import anti_join_children
from mostrador.operators.views import register_temp_view
from mostrador.plans.common import with_category
from mostrador.plans.reports import sql_functions
from mostrador.sources import feed
from mostrador.sources.shop import Shop


def products_never_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that have no order lines, with their stock."""
    shop = Shop(spark, data_dir)
    unsold = anti_join_children(shop["productos"], shop["items_pedido"], "producto_id")
    return unsold.select("producto_id", "nombre", "stock", "activo")


def products_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products priced above the exact mean price of all products."""
    products = Shop(spark, data_dir)["productos"]
    mean_price = products.agg(exact_mean("precio")).scalar()
    return products.filter(F.col("precio") > mean_price).select(
        "producto_id", "nombre", "precio"
    )


def category_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that have products with a stock of exactly 0, flagging those that are entirely sold out."""
    shop = Shop(spark, data_dir)
    counts = (
        shop["productos"]
        .groupBy("categoria_id")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(F.col("stock") == 0).alias("sold_out"),
        )
    )
    return with_category(counts.filter("sold_out > 0"), shop, "inner").select(
        "categoria_id",
        "categoria",
        "product_count",
        "sold_out",
        (F.col("sold_out") == F.col("product_count")).alias("all_sold_out"),
    )


def product_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorised products that are active and in stock (``disponible``) or sold out (``agotado``).

    Registers the views ``v_productos_disponibles`` and ``v_productos_agotados``.
    """
    shop = Shop(spark, data_dir)
    is_available = F.col("activo") & (F.col("stock") > 0)
    is_sold_out = F.col("stock") == 0
    products = with_category(
        shop["productos"].filter(is_available | is_sold_out), shop, "inner"
    ).select(
        "producto_id",
        first_matching_name(disponible=is_available, agotado=is_sold_out).alias(
            "availability"
        ),
        "nombre",
        "categoria",
        "precio",
        "stock",
        "descripcion",
    )
    register_temp_view(
        products.filter("availability = 'disponible'").drop("availability"),
        "v_productos_disponibles",
    )
    register_temp_view(
        products.filter("availability = 'agotado'").drop("availability"),
        "v_productos_agotados",
    )
    return products


def stock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose stock does not cover the pending requests for new lines, with the shortfall in units."""
    shop = Shop(spark, data_dir)
    requests = feed.pending(shop, "agregar_item", "insertar_item").filter(
        "cantidad > 0"
    )
    demand = requests.groupBy("producto_id").agg(
        F.count("*").alias("requests"), F.sum("cantidad").alias("units_wanted")
    )
    shortfalls = demand.join(shop["productos"], "producto_id").withColumn(
        "units_short", F.col("units_wanted") - F.col("stock")
    )
    return shortfalls.filter("units_short > 0").select(
        "producto_id", "nombre", "stock", "requests", "units_wanted", "units_short"
    )


def discounted_prices(
    spark: SparkSession, data_dir: str, *, percent: Decimal = Decimal(15)
) -> DataFrame:
    """Return every active product with its discounted price, and register the SQL function ``precio_con_descuento``."""
    shop = Shop(spark, data_dir)
    sql_functions.register_discount(spark)
    return with_category(shop["productos"].filter("activo"), shop).select(
        "producto_id",
        "nombre",
        "categoria",
        F.col("precio").alias("precio_original"),
        apply_discount(F.col("precio"), percent).alias("precio_con_descuento"),
    )


def price_what_if(
    spark: SparkSession, data_dir: str, *, factor: Decimal = Decimal("0.01")
) -> DataFrame:
    """Simulate multiplying all active prices by ``factor``.

    Returns the mean price before and after, and the number of prices that would be zero or negative.
    """
    active_products = Shop(spark, data_dir)["productos"].filter("activo")
    scaled_price = scale_price(F.col("precio"), factor)
    return active_products.agg(
        F.count("*").alias("product_count"),
        F.round(exact_mean("precio"), 2).cast(MONEY_TYPE).alias("avg_before"),
        F.round(exact_mean(scaled_price), 4).cast("decimal(12,4)").alias("avg_trial"),
        F.count_if(scaled_price <= 0).alias("rule_breaks"),
    )
