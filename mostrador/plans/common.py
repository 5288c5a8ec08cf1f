"""Filters, joins and aggregations on the shop's data model that are shared across jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.domain import DELIVERED, ORDER_STATES
from mostrador.functions.dates import days_before
from mostrador.functions.logic import is_true, coalesce_zero
from mostrador.functions.money import sum_amount
from mostrador.operators.joins import skew_join
from mostrador.sources.shop import Shop


def has_invalid_state() -> Column:
    """Return whether ``estado`` is non-null and not a valid order state."""
    return is_true(~F.col("estado").isin(*ORDER_STATES))


def placed_within(days: int, reference_date: date) -> Column:
    """Return whether the order was placed after the cutoff, which is ``days`` days before ``reference_date``."""
    return F.col("fecha_pedido") > days_before(reference_date, days)


def is_old_delivered_order(days: int, today: date) -> Column:
    """Return whether the order is delivered and was placed more than ``days`` days before ``today``."""
    return (F.col("estado") == DELIVERED) & (
        F.col("fecha_pedido") < days_before(today, days)
    )


def with_customer(orders: DataFrame, shop: Shop) -> DataFrame:
    """Inner join orders to customers, adding the customer's name as ``cliente`` and their ``email``."""
    customers = shop["clientes"].select(
        "cliente_id", F.col("nombre").alias("cliente"), "email"
    )
    return skew_join(orders, customers, "cliente_id", "inner")


def with_category(df: DataFrame, shop: Shop, how: str = "left") -> DataFrame:
    """Add the category name as ``categoria`` by joining on ``categoria_id``."""
    categories = shop["categorias"].select(
        "categoria_id", F.col("nombre").alias("categoria")
    )
    return skew_join(df, categories, "categoria_id", how)


def aggregate_line_totals(lines: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Aggregate order lines by ``group_keys`` into ``line_count``, ``unidades`` and ``ingresos``."""
    return lines.groupBy(*group_keys).agg(
        F.count("*").alias("line_count"),
        F.sum("cantidad").alias("unidades"),
        sum_amount("subtotal").alias("ingresos"),
    )


def line_totals_rollup() -> list[Column]:
    """Return the aggregate expressions that roll up ``aggregate_line_totals`` output to a coarser grain."""
    return [
        F.sum("line_count").alias("line_count"),
        F.sum("unidades").alias("unidades"),
        sum_amount("ingresos").alias("ingresos"),
    ]


def with_line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the ``aggregate_line_totals`` columns to each order, defaulting to 0 for orders without lines.

    Lines are aggregated before the join, so very large orders do not cause skew.
    """
    joined_df = orders.join(
        aggregate_line_totals(lines, "pedido_id"), "pedido_id", "left"
    )
    return joined_df.withColumns(
        {name: coalesce_zero(name) for name in ("line_count", "unidades", "ingresos")}
    )
