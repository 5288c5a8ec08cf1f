"""Customer reports on order activity, spend and recency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import NOW, SHIPPED
from mostrador.functions.dates import moment, full_days_between
from mostrador.functions.logic import coalesce_zero
from mostrador.functions.money import exact_mean, sum_amount
from mostrador.operators.dml import last_per_key
from mostrador.operators.joins import skew_join, anti_join_children
from mostrador.operators.ranking import top
from mostrador.operators.views import register_temp_view
from mostrador.plans.common import with_customer
from mostrador.plans.reports import sql_functions
from mostrador.sources.shop import Shop


def _with_order_metrics(shop: Shop) -> DataFrame:
    """Return every customer with their order metrics. Orders are aggregated before the join to avoid skew from resellers."""
    orders = shop["pedidos"]
    metrics = orders.groupBy("cliente_id").agg(
        F.count("*").alias("total_pedidos"),
        sum_amount("total").alias("total_gastado"),
        F.round(exact_mean("total"), 2)
        .cast(orders.schema["total"].dataType)
        .alias("ticket_promedio"),
        F.max("fecha_pedido").alias("ultimo_pedido"),
    )
    return (
        shop["clientes"]
        .join(metrics, "cliente_id", "left")
        .withColumn("total_pedidos", coalesce_zero("total_pedidos"))
    )


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend, average order value and last order date.

    Orders in every state are included. Without orders the count is 0 and the other metrics are null.
    Registers the view ``v_clientes_stats``.
    """
    stats = _with_order_metrics(Shop(spark, data_dir)).select(
        "cliente_id",
        "nombre",
        "email",
        "total_pedidos",
        "total_gastado",
        "ticket_promedio",
        "ultimo_pedido",
    )
    return register_temp_view(stats, "v_clientes_stats")


def spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers sorted by descending spend, with those who never ordered last."""
    customers = _with_order_metrics(Shop(spark, data_dir))
    ranking = customers.select(
        "cliente_id", "nombre", "total_pedidos", "total_gastado", "ticket_promedio"
    )
    return ranking.orderBy(F.desc_nulls_last("total_gastado"), "cliente_id")


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who have never placed an order."""
    shop = Shop(spark, data_dir)
    unmatched_customers = anti_join_children(
        shop["clientes"], shop["pedidos"], "cliente_id"
    )
    return unmatched_customers.select("cliente_id", "nombre", "email", "fecha_registro")


def top_customers(
    spark: SparkSession, data_dir: str, *, by_orders: int = 10, by_ticket: int = 1
) -> DataFrame:
    """Return leaderboards by order count (``orders``) and average order value (``ticket``). Ties go to the lower id."""
    columns = ["cliente_id", "nombre", "total_pedidos", "ticket_promedio"]
    customers = _with_order_metrics(Shop(spark, data_dir)).select(*columns)

    def build_leaderboard(name: str, metric: str, limit: int) -> DataFrame:
        ranked = top(customers, limit, F.desc_nulls_last(metric), "cliente_id").filter(
            F.col(metric).isNotNull()
        )
        return ranked.select(F.lit(name).alias("board"), "place", *columns)

    return build_leaderboard("orders", "total_pedidos", by_orders).union(
        build_leaderboard("ticket", "ticket_promedio", by_ticket)
    )


def customer_segments(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Classify every customer as VIP, Regular or Nuevo by spend, with order count and days since sign-up.

    Also registers the SQL functions that look up these four metrics by customer id.
    """
    shop = Shop(spark, data_dir)
    sql_functions.register_customer_metrics(shop, now)
    customers = _with_order_metrics(shop).withColumn(
        "total_gastado", coalesce_zero("total_gastado")
    )
    return customers.select(
        "cliente_id",
        "nombre",
        "total_pedidos",
        "total_gastado",
        F.expr(sql_functions.customer_segment_sql("total_gastado")).alias("segmento"),
        full_days_between(F.col("fecha_registro"), moment(now)).alias(
            "dias_desde_registro"
        ),
    )


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most recent order. Null dates sort as the oldest; ties go to the higher id."""
    shop = Shop(spark, data_dir)
    order_columns = ["pedido_id", "fecha_pedido", "total", "estado"]
    orders = shop["pedidos"].select("cliente_id", *order_columns)
    latest_orders = last_per_key(
        orders, ["cliente_id"], F.struct("fecha_pedido", "pedido_id")
    )
    return latest_orders.join(shop["clientes"], "cliente_id").select(
        "cliente_id", "email", *order_columns
    )


def shipped_addresses(
    spark: SparkSession, data_dir: str, *, state: str = SHIPPED
) -> DataFrame:
    """Return the distinct customer names and delivery addresses of the orders in ``state`` (shipped by default)."""
    shop = Shop(spark, data_dir)
    orders = shop["pedidos"].filter(F.col("estado") == state)
    deliveries = orders.select(
        "cliente_id", F.col("direccion_entrega_id").alias("direccion_id")
    ).distinct()
    addresses = shop["direcciones"].select("direccion_id", "calle", "ciudad")
    delivery_addresses = skew_join(
        with_customer(deliveries, shop), addresses, "direccion_id", "inner"
    )
    return delivery_addresses.select(
        F.col("cliente").alias("nombre"), "calle", "ciudad"
    ).distinct()
