"""Partial copies of frequently queried rows, used for any search whose predicate implies the copy's predicate."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import PENDING, PROCESSING, TODAY
from mostrador.functions.conditions import Condition, Field
from mostrador.functions.logic import coalesce_zero
from mostrador.functions.money import sum_amount
from mostrador.operators.copies import DerivedTable
from mostrador.operators.joins import union_all
from mostrador.operators.layout import small_row_groups
from mostrador.sources.shop import Shop

FULL_TABLE = "full"

_AMOUNT_COLUMNS = {"productos": "precio", "pedidos": "total"}
_STOCK = Field("stock")
_PRICE = Field("precio")
_STATE = Field("estado")
_IS_ACTIVE = Field("activo").isin(True)


class Selection(NamedTuple):
    """The rows of ``table`` that match ``condition``."""

    table: str
    condition: Condition


class PartialCopy(NamedTuple):
    """A table ``name`` that materialises the selection ``holds``, sorted by the ``order`` columns."""

    name: str
    holds: Selection
    order: tuple[str, ...]

    @property
    def layout(self) -> DerivedTable:
        table, condition = self.holds
        return DerivedTable(
            self.name,
            table,
            self.order,
            lambda df: df.filter(condition.column()),
            options=small_row_groups,
        )

    def covers(self, search: Selection, shop: Shop) -> bool:
        column_types = shop.declared(search.table).columns
        return search.table == self.holds.table and search.condition.implies(
            self.holds.condition, column_types
        )


PARTIAL_COPIES = {
    "available": PartialCopy(
        "productos_disponibles",
        Selection("productos", _IS_ACTIVE & (_STOCK > 0)),
        ("precio", "producto_id"),
    ),
    "pending": PartialCopy(
        "pedidos_pendientes",
        Selection("pedidos", _STATE == PENDING),
        ("cliente_id", "fecha_pedido", "pedido_id"),
    ),
}

STANDARD_SEARCHES = (
    Selection("productos", _IS_ACTIVE & (_STOCK > 5)),
    Selection("productos", _IS_ACTIVE & (_STOCK >= 0)),
    Selection("productos", _IS_ACTIVE & (_STOCK >= 1) & (_PRICE < 200)),
    Selection("productos", _IS_ACTIVE & ((_STOCK > 5) | _STOCK.is_null())),
    Selection("productos", _IS_ACTIVE & _STOCK.isin(1, 2, 3)),
    Selection("productos", _STOCK > 5),
    Selection(
        "pedidos",
        (_STATE == PENDING) & (Field("fecha_pedido") > TODAY - timedelta(days=30)),
    ),
    Selection("pedidos", _STATE.isin(PENDING, PROCESSING)),
    Selection("pedidos", (_STATE == PENDING) | _STATE.is_null()),
)


def with_partial_copies(shop: Shop, out_dir: str | None = None) -> Shop:
    """Write the partial copies, each sorted by its search columns."""
    with shop.revise(out_dir) as revision:
        for copy in PARTIAL_COPIES.values():
            copy.layout.store(revision)
    return revision


def route_search(shop: Shop, search: Selection) -> str:
    """Return the key of the first stored partial copy that covers ``search``, or ``FULL_TABLE``. Reads no rows."""
    covering_sources = (
        source
        for source, copy in PARTIAL_COPIES.items()
        if copy.name in shop and copy.covers(search, shop)
    )
    return next(covering_sources, FULL_TABLE)


def select_rows(shop: Shop, search: Selection) -> DataFrame:
    """Return the matching rows from the source chosen by ``route_search``."""
    copy = PARTIAL_COPIES.get(route_search(shop, search))
    return shop[copy.name if copy else search.table].filter(search.condition.column())


def partial_copy_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write partial copies of available products and pending orders, and run three searches, using them if possible."""
    shop = with_partial_copies(Shop(spark, data_dir), out_dir)
    searches = {
        "available_under_200": Selection(
            "productos", _IS_ACTIVE & (_STOCK > 0) & (_PRICE < 200)
        ),
        "all_under_200": Selection("productos", _PRICE < 200),
        "pending_orders": PARTIAL_COPIES["pending"].holds,
    }
    return union_all(
        select_rows(shop, search)
        .select(
            F.lit(name),
            shop.declared(search.table).id_column,
            _AMOUNT_COLUMNS[search.table],
        )
        .toDF("search_name", "row_id", "amount")
        for name, search in searches.items()
    )


def route_partial_searches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    searches: Sequence[Selection] = STANDARD_SEARCHES,
) -> DataFrame:
    """Route each search to a partial copy if its predicate implies the copy's, and otherwise to the full table.

    Returns one row per search, numbered from 1, with its ``source``, number of ``matches`` and summed price or total.
    """
    shop = with_partial_copies(Shop(spark, data_dir), out_dir)
    return union_all(
        select_rows(shop, search).agg(
            F.lit(search_no).alias("search_no"),
            F.lit(route_search(shop, search)).alias("source"),
            F.count("*").alias("matches"),
            coalesce_zero(sum_amount(_AMOUNT_COLUMNS[search.table])).alias("amount"),
        )
        for search_no, search in enumerate(searches, 1)
    )
