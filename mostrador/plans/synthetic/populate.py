"""Populate a new shop with synthetic data.

Every value is a deterministic function of the seed and the row ID. An order line can therefore derive its
product's price without a join, and the output does not depend on cluster size. Row counts default to those of
the shop in ``data_dir``, so the result can substitute for it without containing any personal data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import (
    CANCELLED,
    DELIVERED,
    NOW,
    ORDER_STATES,
    PENDING,
    PROCESSING,
    SHIPPED,
)
from mostrador.functions.dates import days_before
from mostrador.functions.draws import DeterministicRandom
from mostrador.functions.logic import coalesce_zero
from mostrador.functions.money import AMOUNT_TYPE, MONEY_TYPE, line_amount, sum_amount
from mostrador.operators.joins import skew_join, union_all
from mostrador.plans.synthetic.vocabulary import (
    get_categories,
    generate_products,
    generate_ids,
    generate_customer_columns,
)
from mostrador.sources.schemas import BUYER_COLUMNS
from mostrador.sources.shop import Shop, revise_output

# Percentage of orders by state and by number of order lines.
STATE_WEIGHTS = {PENDING: 15, PROCESSING: 10, SHIPPED: 15, DELIVERED: 50, CANCELLED: 10}
LINE_COUNT_WEIGHTS = {1: 30, 2: 35, 3: 20, 4: 10, 5: 5}
HISTORY_DAYS = 730

# Wide-order product slot -> (percentage of orders that populate it, maximum quantity).
SLOT_FILL_PARAMS = {1: (100, 5), 2: (70, 3), 3: (30, 2)}
LEGACY_HISTORY_DAYS = 365
WIDE_ORDERS_PER_BUYER = 10

_REVENUE_COLUMNS = ("total", "subtotal")


def populate_normalized_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    products: int | None = None,
    customers: int | None = None,
    orders: int | None = None,
    seed: int = 42,
    now: datetime = NOW,
) -> DataFrame:
    """Generate the six normalized tables from the category list, with all constraints met and consistent totals."""
    shop = Shop(spark, data_dir)
    products = _resolve_row_count(shop, "productos", products)
    customers = _resolve_row_count(shop, "clientes", customers)
    orders = _resolve_row_count(shop, "pedidos", orders)
    history_start = days_before(now, HISTORY_DAYS)

    categories_df = get_categories(shop)
    product_rng = DeterministicRandom(seed, "producto_id")
    products_df = generate_products(
        generate_ids(shop, products, "producto_id"), categories_df, seed
    ).withColumns(
        {
            "precio": _random_list_price(seed),
            "stock": product_rng.between("stock", 0, 500),
            "fecha_creacion": history_start,
            "activo": product_rng.chance("active", 92),
        }
    )
    customers_df = generate_ids(shop, customers, "cliente_id").withColumns(
        generate_customer_columns(F.col("cliente_id"), seed)
        | {
            "fecha_registro": history_start,
            "direccion_id": F.col("cliente_id"),
            "es_principal": F.lit(True),
            "fecha_creacion": history_start,
        }
    )
    lines_df = _generate_order_lines(
        generate_ids(shop, orders, "pedido_id"), products, seed
    )
    order_rng = DeterministicRandom(seed, "pedido_id")
    customer_id = order_rng.below("customer", customers) + 1
    orders_df = (
        lines_df.groupBy("pedido_id")
        .agg(F.sum("subtotal").cast(MONEY_TYPE).alias("total"))
        .withColumns(
            {
                "cliente_id": customer_id,
                "direccion_entrega_id": customer_id,
                "fecha_pedido": order_rng.time_before("placed", now, HISTORY_DAYS),
                "estado": order_rng.weighted("state", STATE_WEIGHTS),
            }
        )
    )
    tables = dict(
        categorias=categories_df,
        clientes=customers_df,
        direcciones=customers_df,
        productos=products_df,
        pedidos=orders_df,
        items_pedido=lines_df,
    )
    with revise_output(spark, out_dir) as revision:
        for table_name, df in tables.items():
            revision.fill(table_name, df)
    return _summarize_tables(revision, *tables)


def populate_legacy_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    products: int | None = None,
    orders: int | None = None,
    seed: int = 42,
    now: datetime = NOW,
) -> DataFrame:
    """Generate denormalized products, wide orders and simple orders from the category list.

    Wide orders repeat the customer's details and reference generated products by name, so they can be migrated.
    """
    shop = Shop(spark, data_dir)
    products = _resolve_row_count(shop, "productos_bad", products)
    orders = _resolve_row_count(shop, "pedidos_completos", orders)
    product_rng = DeterministicRandom(seed, "producto_id")
    order_rng = DeterministicRandom(seed, "pedido_id")
    products_df = generate_products(
        generate_ids(shop, products, "producto_id"), get_categories(shop), seed
    ).withColumns(
        {
            "precio": product_rng.price("price", 10, 2000),
            "stock": product_rng.between("stock", 0, 500),
            "fecha_creacion": days_before(now, LEGACY_HISTORY_DAYS),
            "activo": product_rng.chance("active", 75),
        }
    )
    headers_df = generate_ids(shop, orders, "pedido_id").withColumns(
        {
            "cliente_id": order_rng.below(
                "customer", max(1, orders // WIDE_ORDERS_PER_BUYER)
            )
            + 1,
            "fecha_pedido": order_rng.time_before("placed", now, LEGACY_HISTORY_DAYS),
        }
    )
    simple_orders_df = headers_df.withColumns(
        {
            "total": order_rng.price("total", 20, 2000),
            "estado": order_rng.pick("state", ORDER_STATES),
        }
    )
    with revise_output(spark, out_dir) as revision:
        revision.fill("productos_bad", products_df)
        revision.fill("pedidos_bad", simple_orders_df)
        revision.fill(
            "pedidos_completos",
            _generate_wide_orders(
                headers_df, revision["productos_bad"], products, seed
            ),
        )
    return _summarize_tables(
        revision, "productos_bad", "pedidos_completos", "pedidos_bad"
    )


def _resolve_row_count(shop: Shop, table_name: str, requested_count: int | None) -> int:
    row_count = (
        shop.get(table_name).count() if requested_count is None else requested_count
    )
    if row_count < 1:
        raise ValueError(
            f"A synthetic shop needs at least one row in {table_name}; choose its size."
        )
    return row_count


def _random_list_price(seed: int) -> Column:
    return DeterministicRandom(seed, "producto_id").price("price", 9.99, 2499.99)


def _generate_order_lines(orders: DataFrame, products: int, seed: int) -> DataFrame:
    """Generate one to five lines per order, each for a distinct product and priced within 10% of its list price."""
    max_lines = max(LINE_COUNT_WEIGHTS)
    order_rng = DeterministicRandom(seed, "pedido_id")
    line_rng = DeterministicRandom(seed, "pedido_id", "position")
    position = F.col("position")
    line_count = F.least(
        order_rng.weighted("lines", LINE_COUNT_WEIGHTS), F.lit(products)
    )
    # Cap the stride so that product IDs cannot repeat within an order.
    stride = order_rng.below("stride", max(1, products // max_lines)) + 1
    unit_price = F.round(
        _random_list_price(seed)
        * line_rng.between("price per mille", 900, 1100)
        / 1000,
        2,
    )
    return (
        orders.withColumn("position", F.explode(F.sequence(F.lit(1), line_count)))
        .withColumn(
            "producto_id",
            (order_rng.below("first product", products) + position * stride) % products
            + 1,
        )
        .withColumns(
            {
                "item_id": (F.col("pedido_id") - 1) * max_lines + position,
                "cantidad": line_rng.between("quantity", 1, 5),
                "precio_unitario": unit_price.cast(MONEY_TYPE),
            }
        )
        .withColumn(
            "subtotal", line_amount("cantidad", "precio_unitario").cast(MONEY_TYPE)
        )
    )


def _generate_wide_orders(
    headers_df: DataFrame, products_df: DataFrame, products: int, seed: int
) -> DataFrame:
    order_rng = DeterministicRandom(seed, "pedido_id")
    wide_df, line_amounts = headers_df, []
    for slot, (fill_percent, max_quantity) in SLOT_FILL_PARAMS.items():
        is_filled, prefix = (
            order_rng.chance(f"slot {slot}", fill_percent),
            f"producto{slot}",
        )
        wide_df = wide_df.withColumns(
            {
                "producto_id": F.when(
                    is_filled, order_rng.below(f"product {slot}", products) + 1
                ),
                f"{prefix}_cantidad": F.when(
                    is_filled, order_rng.between(f"quantity {slot}", 1, max_quantity)
                ),
            }
        )
        product_columns = (
            F.col(name).alias(f"{prefix}_{name}")
            for name in ("nombre", "descripcion", "precio")
        )
        wide_df = skew_join(
            wide_df, products_df.select("producto_id", *product_columns), "producto_id"
        )
        line_amounts.append(
            coalesce_zero(line_amount(f"{prefix}_cantidad", f"{prefix}_precio"))
        )
    buyer_columns = dict(
        zip(
            BUYER_COLUMNS, generate_customer_columns(F.col("cliente_id"), seed).values()
        )
    )
    order_state = order_rng.pick(
        "wide state", [state for state in ORDER_STATES if state != CANCELLED]
    )
    return wide_df.withColumns(
        buyer_columns
        | {"total": sum(line_amounts).cast(MONEY_TYPE), "estado": order_state}
    )


def _summarize_tables(shop: Shop, *table_names: str) -> DataFrame:
    """Return the row count and, where applicable, the revenue of each written table."""

    def summarize_table(table_name: str) -> DataFrame:
        df = shop[table_name]
        amount = next(
            (F.col(name) for name in _REVENUE_COLUMNS if name in df.columns),
            F.lit(None).cast(AMOUNT_TYPE),
        )
        return df.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_amount(amount).alias("revenue"),
        )

    return union_all(map(summarize_table, table_names))
