"""The shop's standard filters, used to tune and benchmark its table layouts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.domain import LAPTOPS_CATEGORY_ID, NOW, TODAY
from mostrador.functions.dates import days_before
from mostrador.functions.logic import all_of
from mostrador.operators.joins import skew_join
from mostrador.plans.common import placed_within
from mostrador.plans.search.substring import GAMING_IN_NAME, LAPTOP_ANYWHERE
from mostrador.sources.shop import Shop

LINES_BY_DATE = "items_por_fecha"
MONTH = "order_month"
PRODUCTS_BY_PLACE = "productos_por_puesto"
PRICE_PLACE = "price_place"
PRICE_SORT_COLUMNS = ("precio", "producto_id")


def in_price_range(
    min_price: Decimal = Decimal(100), max_price: Decimal = Decimal(500)
) -> Column:
    return F.col("precio").between(min_price, max_price)


def in_stock_in_category(category_id: int = LAPTOPS_CATEGORY_ID) -> Column:
    return (F.col("categoria_id") == category_id) & (F.col("stock") > 0)


def filter_recent_orders(orders: DataFrame, days: int, until: date) -> DataFrame:
    """Return the orders of the last ``days`` days. On a copy partitioned by month, older partitions are pruned."""
    if MONTH in orders.columns:
        orders = orders.filter(
            F.col(MONTH) >= F.trunc(days_before(until, days).cast("date"), "month")
        )
    return orders.filter(placed_within(days, until))


def get_recent_lines(shop: Shop, days: int, until: date) -> DataFrame:
    """Return the lines of recent orders. The date-partitioned copy avoids joining orders and scanning older months.

    Without that copy, filtering on the minimum recent order id drops most old lines before the join and skips files
    that contain only old lines.
    """
    if LINES_BY_DATE in shop:
        return filter_recent_orders(shop[LINES_BY_DATE], days, until).drop(
            "fecha_pedido", MONTH
        )
    order_ids = filter_recent_orders(shop["pedidos"], days, until).select("pedido_id")
    candidate_lines = shop["items_pedido"].filter(
        F.col("pedido_id") >= order_ids.agg(F.min("pedido_id")).scalar()
    )
    return skew_join(candidate_lines, order_ids, "pedido_id", "left_semi")


def get_cheapest_products(
    shop: Shop,
    count: int,
    *,
    categoria_id: int | None = None,
    activo: bool | None = None,
) -> DataFrame:
    """Return the ``count`` cheapest products matching the given filters, with ties broken by lowest id.

    Each result is also among the ``count`` cheapest in its own category and ``activo`` group. The copy that stores this
    rank is sorted by it, so only the first row groups of each category are read. Patches do not recompute the stored
    ranks, so the cutoff is raised by one per changed product, as each can move the others up by at most one rank.
    """
    products = shop["productos"]
    if PRODUCTS_BY_PLACE in shop:
        changed_count = sum(
            segment.size for segment in shop.declared(PRODUCTS_BY_PLACE).segments[1:]
        )
        products = (
            shop[PRODUCTS_BY_PLACE]
            .filter(F.col(PRICE_PLACE) <= count + changed_count)
            .drop(PRICE_PLACE)
        )
    criteria = dict(categoria_id=categoria_id, activo=activo)
    predicate = all_of(
        F.col(name) == value for name, value in criteria.items() if value is not None
    )
    return products.filter(predicate).orderBy(*PRICE_SORT_COLUMNS).limit(count)


# Maps each filter name to its source table and a function that filters that table or a copy of it.
STANDARD_FILTERS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "text_search": ("productos", lambda df: df.filter(LAPTOP_ANYWHERE.condition())),
    "name_search": ("productos", lambda df: df.filter(GAMING_IN_NAME.condition())),
    "price_range": ("productos", lambda df: df.filter(in_price_range())),
    "category_stock": ("productos", lambda df: df.filter(in_stock_in_category())),
    "recent_legacy_orders": (
        "pedidos_completos",
        lambda df: filter_recent_orders(df, 30, TODAY),
    ),
    "recent_orders": ("pedidos", lambda df: filter_recent_orders(df, 30, NOW)),
}
