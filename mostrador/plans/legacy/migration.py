"""Normalise the two wide legacy tables into six related tables.

Each stage can run independently and replaces only its own tables in ``out_dir``; ``migrate_legacy_store`` runs them
all. Orders and products keep their legacy ids, so lines join to their order by id rather than by date and total,
which may not be unique. Strings are compared exactly. Rows that violate the new rules are quarantined in
``*_rechazados`` tables with a rejection reason.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import NOW
from mostrador.functions.dates import moment
from mostrador.functions.logic import first_matching_name, is_true, coalesce_zero
from mostrador.functions.money import line_amount, sum_amount
from mostrador.operators.dml import first_per_key
from mostrador.operators.joins import skew_join, union_all
from mostrador.operators.ranking import with_global_row_number
from mostrador.operators.validation import require_empty
from mostrador.plans.common import with_category
from mostrador.plans.legacy import extraction
from mostrador.plans.legacy.extraction import MIGRATED
from mostrador.session import checkpoint
from mostrador.sources.schemas import NORMALIZED_TABLES
from mostrador.sources.shop import Revision, Shop, revise_output

QUARANTINE_TABLES = {
    "productos": "productos_rechazados",
    "pedidos": "pedidos_rechazados",
    "items_pedido": "items_rechazados",
}

# Reserve three line ids per order to avoid a sort. Ids wrap at 64 bits and are unique while order ids span under 6e18.
_LINE_ID_SQL = f"bigint(pmod(pedido_id * 3BD - 3 + slot + {2**63}, {2**64}) - {2**63})"


def migrate_legacy_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Run the full migration, publish the six tables together, and report row counts, rejected rows and revenue.

    Nothing is published unless written plus rejected orders reconcile with the source in row count and revenue.
    """
    shop = Shop(spark, data_dir)
    wide_orders = shop["pedidos_completos"]
    legacy_products = shop["productos_bad"]
    with revise_output(spark, out_dir) as revision:
        _write_products(revision, legacy_products)
        customers = _build_customers_with_ids(wide_orders)
        _write_customers(revision, customers, now)
        addresses = _write_addresses(revision, wide_orders, customers, now)
        _write_orders(
            revision, _with_delivery_address(wide_orders, addresses), customers
        )
        _write_lines(revision, wide_orders, legacy_products)
        _reconcile_order_totals(revision, wide_orders)
    return _build_migration_report(revision, wide_orders)


def migrate_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to the legacy category names and migrate the valid products using those keys."""
    shop = Shop(spark, data_dir)
    legacy_products = shop["productos_bad"]
    with revise_output(spark, out_dir) as revision:
        _write_products(revision, legacy_products)
    products = with_category(revision["productos"], revision).withColumnRenamed(
        "categoria", "categoria_nombre"
    )
    return products.select(*legacy_products.columns)


def migrate_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Create one customer per email, with a surrogate key and the name and phone from their earliest order."""
    shop = Shop(spark, data_dir)
    customers = _build_customers_with_ids(shop["pedidos_completos"])
    with revise_output(spark, out_dir) as revision:
        _write_customers(revision, customers, now)
    return customers.select(
        "cliente_id",
        "email",
        "nombre",
        "telefono",
        F.col("pedido_id").alias("source_pedido_id"),
    )


def migrate_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Extract each customer's distinct addresses, marking only the first one used as primary."""
    shop = Shop(spark, data_dir)
    wide_orders = shop["pedidos_completos"]
    with revise_output(spark, out_dir) as revision:
        addresses = _write_addresses(
            revision, wide_orders, _build_customers_with_ids(wide_orders), now
        )
    return addresses.select(
        F.col("direccion_id").alias("source_pedido_id"),
        "email",
        "address.*",
        "es_principal",
        "times_used",
    )


def migrate_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert wide orders to headers that reference the migrated customers and return each order's outcome."""
    shop = Shop(spark, data_dir)
    wide_orders = shop["pedidos_completos"]
    with revise_output(spark, out_dir) as revision:
        _write_orders(revision, wide_orders, _build_customers_with_ids(wide_orders))
    orders = union_all(
        [
            revision["pedidos"].withColumn("outcome", F.lit(MIGRATED)),
            revision[QUARANTINE_TABLES["pedidos"]],
        ]
    )
    return orders.select(
        "pedido_id", "outcome", "cliente_id", "fecha_pedido", "total", "estado"
    )


def migrate_order_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the three product slots into order lines and return the outcome of each slot with a product name.

    A name shared by several products resolves to the lowest product id, so the join never duplicates a line.
    """
    shop = Shop(spark, data_dir)
    with revise_output(spark, out_dir) as revision:
        slots = _write_lines(revision, shop["pedidos_completos"], shop["productos_bad"])
    return slots.select(
        "pedido_id",
        "slot",
        "outcome",
        "producto_id",
        "cantidad",
        "precio_unitario",
        "subtotal",
    )


def _write_products(revision: Revision, legacy_products: DataFrame) -> None:
    revision.replace(
        QUARANTINE_TABLES["productos"],
        extraction.get_rejected_products(legacy_products),
    )
    category_names = legacy_products.select("categoria_nombre").dropna().distinct()
    categories = with_global_row_number(
        category_names, ["categoria_nombre"], "categoria_id"
    )
    revision.fill(
        "categorias", categories.withColumnRenamed("categoria_nombre", "nombre")
    )
    category_ids = revision["categorias"].selectExpr(
        "categoria_id", "nombre AS categoria_nombre"
    )
    products = extraction.get_valid_products(legacy_products).drop("categoria_id")
    revision.fill("productos", skew_join(products, category_ids, "categoria_nombre"))


def _build_customers_with_ids(wide_orders: DataFrame) -> DataFrame:
    unique_buyers = first_per_key(
        extraction.extract_buyer_details(wide_orders),
        ["email"],
        extraction.chronological_sort_key(),
    )
    return with_global_row_number(unique_buyers, ["email"], "cliente_id")


def _write_customers(revision: Revision, customers: DataFrame, now: datetime) -> None:
    revision.fill("clientes", customers.withColumn("fecha_registro", moment(now)))


def _write_addresses(
    revision: Revision, wide_orders: DataFrame, customers: DataFrame, now: datetime
) -> DataFrame:
    """Write and return the addresses. Each reuses its first order's id, which is unique and needs no row numbering."""
    address_usage = (
        wide_orders.filter(
            extraction.has_customer_identity() & extraction.has_delivery_address()
        )
        .groupBy(
            F.col("cliente_email").alias("email"), extraction.address().alias("address")
        )
        .agg(
            F.min(extraction.chronological_sort_key()).alias("first_use"),
            F.count("*").alias("times_used"),
        )
    )
    first_orders = address_usage.groupBy("email").agg(
        F.min("first_use").alias("first_order")
    )
    customer_lookup = first_orders.join(
        customers.select("email", "cliente_id"), "email"
    )
    addresses = checkpoint(
        skew_join(address_usage, customer_lookup, "email").select(
            F.col("first_use.pedido_id").alias("direccion_id"),
            "cliente_id",
            "email",
            "address",
            (F.col("first_use") == F.col("first_order")).alias("es_principal"),
            "times_used",
        )
    )
    revision.fill(
        "direcciones",
        addresses.select("*", "address.*", moment(now).alias("fecha_creacion")),
    )
    return addresses


def _with_delivery_address(wide_orders: DataFrame, addresses: DataFrame) -> DataFrame:
    address_ids = addresses.select("email", "address", "direccion_id").toDF(
        "cliente_email", "address", "direccion_entrega_id"
    )
    return skew_join(
        wide_orders.withColumn("address", extraction.address()),
        address_ids,
        ["cliente_email", "address"],
    )


def _write_orders(
    revision: Revision, wide_orders: DataFrame, customers: DataFrame
) -> None:
    validated = wide_orders.withColumn("outcome", extraction.order_outcome())
    source_columns = revision.declared("pedidos_completos").columns
    revision.replace(
        QUARANTINE_TABLES["pedidos"],
        validated.filter(F.col("outcome") != MIGRATED).select(
            *source_columns, "outcome"
        ),
    )
    customer_ids = customers.select(F.col("email").alias("cliente_email"), "cliente_id")
    revision.fill(
        "pedidos",
        skew_join(
            validated.filter(F.col("outcome") == MIGRATED),
            customer_ids,
            "cliente_email",
        ),
    )


def _write_lines(
    revision: Revision, wide_orders: DataFrame, legacy_products: DataFrame
) -> DataFrame:
    product_ids = (
        extraction.get_valid_products(legacy_products)
        .groupBy("nombre")
        .agg(F.min("producto_id").alias("producto_id"))
    )
    slots = extraction.unpivot_product_slots(
        wide_orders, extraction.order_outcome().alias("outcome")
    )
    outcome = first_matching_name(
        MIGRATED,
        order_rejected=F.col("outcome") != MIGRATED,
        unknown_product=F.col("producto_id").isNull(),
        bad_value=~is_true((F.col("cantidad") > 0) & (F.col("precio_unitario") >= 0)),
    )
    is_migrated = F.col("outcome") == MIGRATED
    validated = checkpoint(
        skew_join(slots, product_ids, "nombre")
        .withColumn("outcome", outcome)
        .withColumn("producto_id", F.when(is_migrated, F.col("producto_id")))
        .withColumn(
            "subtotal", F.when(is_migrated, line_amount("cantidad", "precio_unitario"))
        )
    )
    revision.replace(
        QUARANTINE_TABLES["items_pedido"],
        validated.filter(~is_migrated).drop("producto_id", "subtotal"),
    )
    revision.fill(
        "items_pedido",
        validated.filter(is_migrated).withColumn("item_id", F.expr(_LINE_ID_SQL)),
    )
    return validated


def _reconcile_order_totals(revision: Revision, wide_orders: DataFrame) -> None:
    signed_inputs = (
        (wide_orders, -1),
        (revision["pedidos"], 1),
        (revision[QUARANTINE_TABLES["pedidos"]], 1),
    )
    signed_totals = union_all(
        df.select(F.lit(sign).alias("sign"), "total") for df, sign in signed_inputs
    )
    difference = signed_totals.selectExpr(
        "sum(sign) AS orders", "sum(sign * total) AS revenue"
    )
    require_empty(
        difference.filter("orders != 0 OR revenue != 0"),
        "The migrated orders do not add up to the source",
    )


def _build_migration_report(revision: Revision, wide_orders: DataFrame) -> DataFrame:
    parts = [(table, "written", revision[table]) for table in NORMALIZED_TABLES]
    parts += [
        (table, "rejected", revision[quarantine_table])
        for table, quarantine_table in QUARANTINE_TABLES.items()
    ]
    parts.append(("pedidos", "source", wide_orders))
    labelled_dfs = [
        df.selectExpr(
            f"'{table}' AS table_name",
            f"'{part}' AS part",
            *["total"] * (table == "pedidos"),
        )
        for table, part, df in parts
    ]
    table_names = revision.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(NORMALIZED_TABLES))).alias("table_name")
    )
    part = F.col("part")

    def sum_revenue(part_name: str) -> Column:
        return F.when(
            F.col("table_name") == "pedidos",
            coalesce_zero(sum_amount(F.when(part == part_name, F.col("total")))),
        )

    return (
        union_all([table_names, *labelled_dfs])
        .groupBy("table_name")
        .agg(
            F.count_if(part == "written").alias("row_count"),
            F.count_if(part == "rejected").alias("rejected"),
            sum_revenue("written").alias("revenue"),
            sum_revenue("source").alias("source_revenue"),
        )
    )
