"""A single clustered copy of the products table for range queries on stock, price or both."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.conditions import Field
from mostrador.operators.copies import DerivedTable
from mostrador.operators.joins import union_all
from mostrador.operators.layout import small_row_groups
from mostrador.sources.shop import Shop

PRODUCTS_BY_STOCK_AND_PRICE = DerivedTable(
    "productos_por_stock_y_precio",
    "productos",
    ("stock", "precio"),
    curve=True,
    options=small_row_groups,
)

Range = tuple[int | Decimal | None, int | Decimal | None]

_UNBOUNDED = None, None
STANDARD_RANGES: dict[str, dict[str, Range]] = {
    "sold_out": dict(stock=(0, 0)),
    "low_stock": dict(stock=(1, 9)),
    "costly": dict(price=(1000, None)),
    "low_stock_mid_price": dict(stock=(1, 9), price=(100, 500)),
}


def filter_products_by_ranges(
    shop: Shop, stock: Range = _UNBOUNDED, price: Range = _UNBOUNDED
) -> DataFrame:
    """Return the products within both inclusive ranges, reading from the clustered copy if it exists.

    A bound of None is unbounded. Null stock matches only a fully unbounded range.
    """
    predicate = Field("stock").between(*stock) & Field("precio").between(*price)
    return PRODUCTS_BY_STOCK_AND_PRICE.read(shop).filter(predicate.column())


def stock_price_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster all products by a Hilbert curve on stock and price, and run the inventory searches against that copy."""
    with Shop(spark, data_dir).revise(out_dir) as revision:
        PRODUCTS_BY_STOCK_AND_PRICE.store(revision)
    return union_all(
        filter_products_by_ranges(revision, **ranges).select(
            F.lit(name).alias("search_name"), "producto_id", "nombre", "precio", "stock"
        )
        for name, ranges in STANDARD_RANGES.items()
    )
