"""The shop's SQL user-defined functions.

They are SQL UDFs rather than Python UDFs, so Spark inlines each call and rewrites its subquery as a join: calling one
for every row of a table costs one aggregation, not one scan per row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from mostrador.functions.money import AMOUNT_TYPE, DISCOUNT_RANGE_ERROR
from mostrador.sources.shop import Shop

# Minimum lifetime spend per segment, in descending order; all other customers are classified as new.
SEGMENT_THRESHOLDS = {"VIP": 1000, "Regular": 200}
NEW_CUSTOMER_SEGMENT = "Nuevo"


def customer_segment_sql(spend_expr: str) -> str:
    """Build a SQL CASE expression that maps the SQL expression ``spend_expr`` to a customer segment."""
    cases = " ".join(
        f"WHEN {spend_expr} >= {min_spend} THEN '{name}'"
        for name, min_spend in SEGMENT_THRESHOLDS.items()
    )
    return f"CASE {cases} ELSE '{NEW_CUSTOMER_SEGMENT}' END"


def _register_function(
    spark: SparkSession, signature: str, return_type: str, body: str
) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {return_type} RETURN {body}"
    )


def register_customer_metrics(shop: Shop, now: datetime) -> None:
    """Register functions that look up order count, spend, segment and full days since sign-up by customer id."""
    shop.expose("clientes", "pedidos")
    spend_expr = "coalesce(sum(total), 0)"
    days_expr = (
        f"timestampdiff(DAY, min(fecha_registro), TIMESTAMP_NTZ '{now.isoformat()}')"
    )
    for name, return_type, metric_expr, table in (
        ("total_pedidos_cliente", "BIGINT", "count(*)", "pedidos"),
        ("gasto_total_cliente", AMOUNT_TYPE, spend_expr, "pedidos"),
        ("clasificar_cliente", "STRING", customer_segment_sql(spend_expr), "pedidos"),
        ("dias_desde_registro", "INT", days_expr, "clientes"),
    ):
        _register_function(
            shop.spark,
            f"{name}(id BIGINT)",
            return_type,
            f"SELECT {metric_expr} FROM {table} WHERE cliente_id = id",
        )


def register_discount(spark: SparkSession) -> None:
    """Register ``precio_con_descuento(price, percent)``, which raises an error for a percentage outside 0 to 100."""
    _register_function(
        spark,
        "precio_con_descuento(price DECIMAL(20,4), percent DECIMAL(12,4))",
        AMOUNT_TYPE,
        f"if(percent NOT BETWEEN 0 AND 100, raise_error('{DISCOUNT_RANGE_ERROR}'),"
        " round(price * (100 - percent) * 0.01, 2))",
    )


def register_product_lookups(shop: Shop) -> None:
    """Register ``nombre_categoria(id)`` and ``stock_suficiente(id, units)``; both return null for an unknown id."""
    shop.expose("categorias", "productos")
    _register_function(
        shop.spark,
        "nombre_categoria(id BIGINT)",
        "STRING",
        "SELECT any_value(nombre) FROM categorias WHERE categoria_id = id",
    )
    _register_function(
        shop.spark,
        "stock_suficiente(id BIGINT, units BIGINT)",
        "BOOLEAN",
        "units <= (SELECT any_value(stock) FROM productos WHERE producto_id = id)",
    )


def register_order_summary(spark: SparkSession) -> None:
    """Register ``resumen_pedido(id)``, which returns an order's one-line summary from ``v_resumen_pedidos``."""
    body = "SELECT any_value(resumen) FROM v_resumen_pedidos WHERE pedido_id = id"
    _register_function(spark, "resumen_pedido(id BIGINT)", "STRING", body)


def register_customer_report(
    spark: SparkSession, name: str, view: str, date_column: str
) -> None:
    """Register the table function ``name(id)``, which returns one customer's rows from an order view, newest first."""
    body = f"SELECT * FROM {view} WHERE cliente_id = id ORDER BY {date_column} DESC NULLS LAST, pedido_id DESC"
    _register_function(spark, f"{name}(id BIGINT)", "TABLE", body)
