"""Table copies partitioned, sorted or bucketed for specific access patterns, similar to database indexes.

A copy is never stale: any version that changes its source table drops it until ``refresh_copies`` or its job is run.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import TODAY
from mostrador.functions.dates import month_start
from mostrador.functions.logic import fill_nulls_with_zero
from mostrador.functions.money import sum_amount
from mostrador.operators.copies import BucketedTable, DerivedTable
from mostrador.operators.joins import union_all
from mostrador.operators.key_ranges import filter_by_keys
from mostrador.operators.layout import (
    join_sharded_copy,
    estimate_shard_count,
    shard_id,
    small_row_groups,
)
from mostrador.operators.ranking import with_group_row_number, top
from mostrador.plans.common import (
    aggregate_line_totals,
    line_totals_rollup,
    with_customer,
    with_line_totals,
)
from mostrador.plans.search import filters
from mostrador.sources import feed
from mostrador.sources.shop import Shop

BUCKETED_ORDERS = "pedidos_por_id"
BUCKETED_LINES = "items_por_pedido"


def _monthly_partitioned_copy(name: str, source: str, **kwargs) -> DerivedTable:
    """Define a copy partitioned by month and sorted by date within each partition. Null dates share one partition."""

    def with_month(df: DataFrame) -> DataFrame:
        return df.withColumn(filters.MONTH, month_start("fecha_pedido"))

    return DerivedTable(
        name,
        source,
        ("fecha_pedido",),
        with_month,
        partition_by=(filters.MONTH,),
        **kwargs,
    )


def _with_price_rank(products: DataFrame) -> DataFrame:
    """Add each product's price rank within its category and ``activo`` group."""
    grouped = products.drop(filters.PRICE_PLACE).withColumn(
        "_group", F.struct("categoria_id", "activo")
    )
    return with_group_row_number(
        grouped, "_group", filters.PRICE_SORT_COLUMNS, filters.PRICE_PLACE
    ).drop("_group")


PRODUCTS_BY_ID = DerivedTable(
    "productos_por_id", "productos", ("producto_id",), shards_per_split=4
)
PRODUCTS_BY_PRICE = DerivedTable(
    "productos_por_precio",
    "productos",
    ("precio",),
    partition_by=("categoria_id",),
    options=small_row_groups,
)
PRODUCTS_BY_PRICE_RANK = replace(
    PRODUCTS_BY_PRICE,
    name=filters.PRODUCTS_BY_PLACE,
    order=(filters.PRICE_PLACE,),
    per_segment=_with_price_rank,
)
ORDERS_BY_DATE = _monthly_partitioned_copy("pedidos_por_fecha", "pedidos")
LINES_BY_DATE = _monthly_partitioned_copy(
    filters.LINES_BY_DATE, "items_pedido", parent="pedidos", inherited=("fecha_pedido",)
)
# Order lines come first because the larger table determines the bucket count.
JOIN_COPIES = (
    BucketedTable(BUCKETED_LINES, "items_pedido", ("pedido_id",)),
    BucketedTable(BUCKETED_ORDERS, "pedidos", ("pedido_id",)),
)

# Copies used by the standard filters, and a mapping from source table to copy name.
FILTER_COPIES = (
    PRODUCTS_BY_PRICE,
    ORDERS_BY_DATE,
    _monthly_partitioned_copy("pedidos_completos_por_fecha", "pedidos_completos"),
)
FILTER_COPY_BY_SOURCE = {copy.source: copy.name for copy in FILTER_COPIES}


def product_price_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the products partitioned by category and sorted by price, and return two price-ordered listings."""
    with Shop(spark, data_dir).revise(out_dir) as revision:
        PRODUCTS_BY_PRICE.store(revision)
    products = PRODUCTS_BY_PRICE.read(revision)
    output_columns = ["nombre", "precio", "stock"]
    listings = union_all(
        products.filter(condition).select(
            F.lit(name).alias("search_name"), "producto_id", *output_columns
        )
        for name, condition in (
            ("price_range", filters.in_price_range()),
            ("category_stock", filters.in_stock_in_category()),
        )
    )
    ranked = with_group_row_number(
        listings, "search_name", ["precio", "producto_id"], "place"
    )
    return ranked.select("search_name", "producto_id", "place", *output_columns)


def recent_orders_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    days: int = 30,
    count: int = 100,
) -> DataFrame:
    """Write the orders partitioned by month, and return the latest recent ones from that copy with their customers."""
    with Shop(spark, data_dir).revise(out_dir) as revision:
        ORDERS_BY_DATE.store(revision)
    orders = with_customer(
        filters.filter_recent_orders(ORDERS_BY_DATE.read(revision), days, today),
        revision,
    )
    latest = top(orders, count, F.desc("fecha_pedido"), F.desc("pedido_id"))
    return latest.select(
        "place", "pedido_id", "cliente", "email", "fecha_pedido", "total", "estado"
    )


def recent_sales_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    days: int = 30,
) -> DataFrame:
    """Write the order lines partitioned by order month, and aggregate recent sales per product from that copy.

    While the copy is up to date, ``refresh_hot_products`` also reads only the recent partitions.
    """
    with Shop(spark, data_dir).revise(out_dir) as revision:
        LINES_BY_DATE.store(revision)
    return aggregate_line_totals(
        filters.get_recent_lines(revision, days, today), "producto_id"
    )


def join_products_by_id(shop: Shop, df: DataFrame) -> DataFrame:
    """Join ``df`` to the products on ``producto_id``. If the sharded copy exists, only matching shards are read."""
    if PRODUCTS_BY_ID.name in shop:
        return join_sharded_copy(shop, PRODUCTS_BY_ID.name, df, "producto_id")
    return shop["productos"].join(df, "producto_id")


def product_id_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the products sharded by id, and return those with pending price changes from that copy.

    Full-text searches then also fetch their hits from the copy instead of scanning the products table.
    """
    shop = Shop(spark, data_dir)
    with shop.revise(out_dir) as revision:
        PRODUCTS_BY_ID.store(revision)
    offers = feed.pending(shop, "precio").groupBy("producto_id")
    offers = offers.agg(
        F.count("*").alias("requests"), F.min("importe").alias("lowest_offer")
    )
    return join_products_by_id(revision, offers).select(
        "producto_id", "nombre", "precio", "requests", "lowest_offer"
    )


def order_join_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket orders and order lines identically by order id, and report monthly sales per status from these copies.

    Joining them then needs no shuffle. Each bucket is read by a single task, so the lines of an order too large for
    one task are stored in unbucketed overflow files of the same copy, which can be read in parallel.
    """
    shop = Shop(spark, data_dir)
    buckets = buckets or estimate_shard_count(shop["items_pedido"])
    with shop.revise(out_dir) as revision:
        for copy in JOIN_COPIES:
            copy.store(revision, buckets)
    return aggregate_monthly_sales(revision)


def aggregate_monthly_sales(bucketed_shop: Shop) -> DataFrame:
    """Aggregate orders, lines, units and revenue by month and status from the copies written by ``order_join_layout``.

    Only unbucketed rows are shuffled, provided the set of patched ids is small enough to broadcast.
    """
    orders, patched_orders = bucketed_shop.buckets_and_overflow(BUCKETED_ORDERS)
    lines, overflow_lines = bucketed_shop.buckets_and_overflow(BUCKETED_LINES)
    order_totals = with_line_totals(orders, lines)
    if len(bucketed_shop.paths(BUCKETED_ORDERS)) > 1:
        order_totals = order_totals.unionByName(
            with_line_totals(
                patched_orders, filter_by_keys(lines, patched_orders, "pedido_id")
            )
        )
    overflow_totals = bucketed_shop[BUCKETED_ORDERS].join(
        aggregate_line_totals(overflow_lines, "pedido_id"), "pedido_id"
    )
    sales = union_all(
        [order_totals.withColumn("counted", F.lit(True)), overflow_totals]
    )
    sales = sales.withColumn(filters.MONTH, month_start("fecha_pedido"))
    return sales.groupBy(filters.MONTH, "estado").agg(
        F.count("counted").alias("order_count"), *line_totals_rollup()
    )


class HistoryLayout(NamedTuple):
    """A ``copy`` of ``table`` sharded and sorted by ``key``, a foreign key to the ``owners`` table."""

    copy: str
    table: str
    key: str
    owners: str
    amount: str

    @property
    def layout(self) -> DerivedTable:
        return DerivedTable(self.copy, self.table, (self.key,), shards_per_split=1)

    def of(self, shop: Shop, owner_id: int) -> DataFrame:
        """Return the rows for ``owner_id``, pruning the scan to the relevant row groups of a single shard."""
        shard = shard_id(
            F.lit(owner_id).cast("bigint"), shop.declared(self.copy).shards
        )
        return (
            shop[self.copy]
            .filter((F.col("shard") == shard) & (F.col(self.key) == owner_id))
            .drop("shard")
        )


HISTORY_LAYOUTS = {
    "customer": HistoryLayout(
        "pedidos_por_cliente", "pedidos", "cliente_id", "clientes", "total"
    ),
    "product": HistoryLayout(
        "items_por_producto", "items_pedido", "producto_id", "productos", "subtotal"
    ),
}


def customer_product_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write orders sharded by customer and lines sharded by product, and summarise each owner's history from them.

    The copies contain every row, and a hot key spans several files. The summary includes customers and products
    with no history, as well as unknown ids.
    """
    shop = Shop(spark, data_dir)
    with shop.revise(out_dir) as revision:
        for history in HISTORY_LAYOUTS.values():
            history.layout.store(revision)

    def summarize_history(access_by: str, history: HistoryLayout) -> DataFrame:
        metrics = (
            revision[history.copy]
            .groupBy(history.key)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("pedido_id").alias("order_count"),
                sum_amount(history.amount).alias("amount"),
                F.max("pedido_id").alias("last_pedido_id"),
            )
        )
        return (
            shop[history.owners]
            .select(history.key, "nombre")
            .join(metrics, history.key, "full")
            .select(
                F.lit(access_by).alias("access_by"),
                F.col(history.key).alias("owner_id"),
                "nombre",
                *fill_nulls_with_zero("row_count", "order_count", "amount"),
                "last_pedido_id",
            )
        )

    return union_all(summarize_history(*entry) for entry in HISTORY_LAYOUTS.items())
