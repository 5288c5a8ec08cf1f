"""Reports on orders and order lines, enriched with customer, product and category names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import CANCELLED, DELIVERED
from mostrador.functions.text import fill
from mostrador.operators.joins import skew_join
from mostrador.operators.sequences import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    concat_ordered_by_key,
)
from mostrador.operators.views import register_temp_view
from mostrador.plans.common import with_category, with_customer, with_line_totals
from mostrador.plans.reports import sql_functions
from mostrador.sources.shop import Shop


def simple_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order headers without the delivery address, and register the updatable view ``v_pedidos_simples``."""
    orders = Shop(spark, data_dir)["pedidos"]
    return register_temp_view(
        orders.select("pedido_id", "cliente_id", "fecha_pedido", "total", "estado"),
        "v_pedidos_simples",
    )


def order_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its customer, product and category names.

    Lines with no matching order, customer or product are dropped; an unmatched category is null.
    """
    shop = Shop(spark, data_dir)
    orders = with_customer(shop["pedidos"], shop).select("pedido_id", "cliente")
    products = with_category(shop["productos"], shop).select(
        "producto_id", "categoria", F.col("nombre").alias("producto")
    )
    lines = skew_join(
        skew_join(shop["items_pedido"], orders, "pedido_id", "inner"),
        products,
        "producto_id",
        "inner",
    )
    return lines.select(
        "item_id",
        "pedido_id",
        "cliente",
        "categoria",
        "producto",
        "cantidad",
        "precio_unitario",
        "subtotal",
    )


def order_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order that has a matching customer, with its line count and a one-line summary.

    Registers the view ``v_resumen_pedidos`` and the SQL function ``resumen_pedido``, which takes an order id.
    """
    shop = Shop(spark, data_dir)
    orders = with_customer(
        with_line_totals(shop["pedidos"], shop["items_pedido"]), shop
    )
    summaries = orders.select(
        "pedido_id",
        "cliente",
        "email",
        "fecha_pedido",
        "total",
        "estado",
        F.col("line_count").alias("total_items"),
        fill(
            "Cliente: {} | Items: {} | Total: ${}", "cliente", "line_count", "total"
        ).alias("resumen"),
    )
    register_temp_view(summaries, "v_resumen_pedidos")
    sql_functions.register_order_summary(spark)
    return summaries


def order_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's products as one string, like ``Cable x2, Monitor x1``, sorted by product name.

    Registers the view ``v_pedido_detalle`` and the table function ``reporte_cliente``, which takes a customer id.
    """
    shop = Shop(spark, data_dir)
    return register_product_lists(
        shop, find_hot_keys(shop["items_pedido"], "pedido_id")
    )


def register_product_lists(shop: Shop, hot_keys: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """Register the view and table function without reading data. Lists for orders in ``hot_keys`` are built in chunks."""
    lines = skew_join(
        shop["items_pedido"],
        shop["productos"].select("producto_id", "nombre"),
        "producto_id",
        "inner",
    )
    entries = lines.select(
        "pedido_id",
        "nombre",
        "item_id",
        fill("{} x{}", "nombre", "cantidad").alias("productos"),
    )
    product_lists = concat_ordered_by_key(
        entries, "pedido_id", ["nombre", "item_id"], "productos", ", ", hot_keys
    )
    orders = with_customer(shop["pedidos"], shop).join(product_lists, "pedido_id")
    report = orders.select(
        "pedido_id",
        "cliente_id",
        "cliente",
        "fecha_pedido",
        "estado",
        "total",
        "productos",
    )
    register_temp_view(report, "v_pedido_detalle")
    sql_functions.register_customer_report(
        shop.spark, "reporte_cliente", "v_pedido_detalle", "fecha_pedido"
    )
    return report


def open_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose state is not null, delivered or cancelled, with their line counts.

    Registers the view ``v_pedidos_activos`` and the table function ``pedidos_activos_cliente``, which takes a customer id.
    """
    shop = Shop(spark, data_dir)
    open_orders = shop["pedidos"].filter(~F.col("estado").isin(CANCELLED, DELIVERED))
    orders = with_line_totals(open_orders, shop["items_pedido"]).select(
        "pedido_id",
        "cliente_id",
        F.col("fecha_pedido").alias("fecha"),
        "total",
        "estado",
        F.col("line_count").alias("total_items"),
    )
    register_temp_view(orders, "v_pedidos_activos")
    sql_functions.register_customer_report(
        spark, "pedidos_activos_cliente", "v_pedidos_activos", "fecha"
    )
    return orders
