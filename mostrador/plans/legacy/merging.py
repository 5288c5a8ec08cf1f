"""Merge legacy buyers, products and orders into the live tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import NOW
from mostrador.functions.dates import moment
from mostrador.functions.logic import first_matching_name, is_true, coalesce_zero
from mostrador.functions.money import line_amount, sum_amount
from mostrador.operators.dml import first_per_key, last_per_key, filter_new_rows
from mostrador.operators.edits import edit_table, setting_from
from mostrador.operators.ids import with_new_ids
from mostrador.operators.joins import (
    broadcast_if_small,
    skew_join,
    union_all,
    semi_join_children,
    anti_join_children,
)
from mostrador.operators.ranking import highest_id, with_global_row_number
from mostrador.plans.legacy import extraction
from mostrador.session import checkpoint
from mostrador.sources.shop import Revision, Shop

LOADED = "loaded"


def _get_customers_by_email(shop: Shop) -> DataFrame:
    """Return the live customer with the lowest id for each lower-cased email."""
    customers = shop["clientes"].select(
        F.lower("email").alias("email_key"), "cliente_id", "email", "nombre", "telefono"
    )
    return first_per_key(customers, ["email_key"], "cliente_id")


def merge_legacy_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Insert the legacy buyers whose email is new (case-insensitive) and return every buyer's live customer id."""
    shop = Shop(spark, data_dir)
    buyers = extraction.deduplicate_buyers(shop["pedidos_completos"])
    live_customers = _get_customers_by_email(shop)
    max_id = highest_id(shop["clientes"], "cliente_id")
    inserted = with_global_row_number(
        filter_new_rows(live_customers, buyers, ["email_key"]),
        ["email_key"],
        "cliente_id",
        after=max_id,
    )
    with shop.revise(out_dir) as revision:
        revision.append("clientes", inserted.withColumn("fecha_registro", moment(now)))
    matched = semi_join_children(live_customers, buyers, "email_key")
    return union_all([matched, inserted]).select(
        "email_key",
        (F.col("cliente_id") > max_id).alias("inserted"),
        "cliente_id",
        "email",
        "nombre",
        "telefono",
    )


def upsert_legacy_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert legacy products into the live table by name and return the matched and inserted products.

    Valid legacy rows are deduplicated by name, keeping the highest id. Matching live products are updated with that
    row's price and, if not null, its stock. Unmatched rows are inserted with their category looked up by name.
    Invalid legacy rows are written to ``productos_no_fusionados``.
    """
    shop = Shop(spark, data_dir)
    live_products = shop["productos"]
    legacy_products = shop["productos_bad"]
    source = last_per_key(
        extraction.get_valid_products(legacy_products), ["nombre"], "producto_id"
    )
    new_values = source.select(
        "nombre", F.col("precio").alias("new_price"), F.col("stock").alias("new_stock")
    )
    updated = skew_join(live_products, new_values, "nombre", "inner").withColumn(
        "new_stock", F.coalesce("new_stock", "stock")
    )
    updated = updated.filter("NOT (precio <=> new_price AND stock <=> new_stock)")
    changes = updated.selectExpr(
        "producto_id", "new_price AS precio", "new_stock AS stock"
    )

    category_ids = (
        shop["categorias"]
        .groupBy(F.col("nombre").alias("categoria_nombre"))
        .agg(F.min("categoria_id").alias("categoria_id"))
    )
    unmatched = skew_join(
        anti_join_children(source, live_products, "nombre").drop("categoria_id"),
        category_ids,
        "categoria_nombre",
    )
    max_id = highest_id(live_products, "producto_id")
    inserted = with_global_row_number(
        unmatched.fillna({"stock": 0, "activo": True}),
        ["producto_id"],
        "producto_id",
        after=max_id,
    )

    with shop.revise(out_dir) as revision:
        edit_table(revision, "productos", setting_from(changes, "producto_id"))
        revision.append("productos", inserted)
        revision.replace(
            "productos_no_fusionados", extraction.get_rejected_products(legacy_products)
        )
    return skew_join(revision["productos"], new_values, "nombre", "left_semi").select(
        "producto_id",
        (F.col("producto_id") > max_id).alias("inserted"),
        "nombre",
        "precio",
        "stock",
        "categoria_id",
        "activo",
    )


def import_orders_atomic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Import each wide order atomically: its customer, address, header and lines are all loaded, or none are.

    Orders are validated first and only valid ones produce rows, so a rejected order is written only to
    ``pedidos_no_importados``. Lines use the current product price. ``pedidos_importados`` maps legacy ids to new
    ids and prevents later runs from importing an order again.
    """
    shop = Shop(spark, data_dir)
    imported_ids = shop.get("pedidos_importados").select(
        F.col("source_pedido_id").alias("pedido_id")
    )
    wide_orders = shop["pedidos_completos"].join(imported_ids, "pedido_id", "left_anti")
    lines = checkpoint(_build_priced_lines(shop, wide_orders))
    validated = checkpoint(_validate_wide_orders(shop, wide_orders, lines))
    is_loaded = F.col("outcome") == LOADED

    with shop.revise(out_dir) as revision:
        rejected = broadcast_if_small(
            validated.filter(~is_loaded).select("pedido_id", "outcome")
        )
        revision.replace(
            "pedidos_no_importados", wide_orders.join(rejected, "pedido_id")
        )
        orders = _insert_customers(shop, revision, validated.filter(is_loaded), now)
        orders = _insert_addresses(shop, revision, orders, now).select(
            F.col("pedido_id").alias("source_pedido_id"),
            "cliente_id",
            F.col("direccion_id").alias("direccion_entrega_id"),
            F.coalesce("fecha_pedido", moment(now)).alias("fecha_pedido"),
            "total",
        )
        orders = with_new_ids(orders, shop, "pedidos", ["source_pedido_id"])
        revision.append("pedidos", orders)
        revision.append("pedidos_importados", orders)
        id_mapping = orders.select("source_pedido_id", "pedido_id")
        new_lines = lines.withColumnRenamed("pedido_id", "source_pedido_id").join(
            id_mapping, "source_pedido_id"
        )
        revision.append(
            "items_pedido",
            with_new_ids(new_lines, shop, "items_pedido", ["pedido_id", "slot"]),
        )
    report_columns = (
        F.when(is_loaded, F.col(name)).alias(name)
        for name in ("existing_cliente_id", "line_count", "total")
    )
    return validated.select("pedido_id", "outcome", *report_columns)


def _build_priced_lines(shop: Shop, wide_orders: DataFrame) -> DataFrame:
    product_lookup = (
        shop["productos"]
        .groupBy("nombre")
        .agg(
            F.min("producto_id").alias("producto_id"),
            F.min_by("precio", "producto_id").alias("precio_unitario"),
        )
    )
    return skew_join(
        extraction.unpivot_product_slots(wide_orders).drop("precio_unitario"),
        product_lookup,
        "nombre",
    ).drop("nombre")


def _validate_wide_orders(
    shop: Shop, wide_orders: DataFrame, lines: DataFrame
) -> DataFrame:
    order_stats = lines.groupBy("pedido_id").agg(
        F.bool_or(F.col("producto_id").isNull()).alias("unknown_product"),
        F.bool_or(~is_true(F.col("cantidad") > 0)).alias("bad_quantity"),
        F.count("*").cast("int").alias("line_count"),
        sum_amount(line_amount("cantidad", "precio_unitario")).alias("amount"),
    )
    outcome = first_matching_name(
        LOADED,
        bad_customer=~extraction.has_customer_identity(),
        bad_address=~extraction.has_delivery_address(),
        unknown_product=F.col("unknown_product"),
        bad_quantity=F.col("bad_quantity"),
    )
    validated = wide_orders.join(order_stats, "pedido_id", "left").select(
        "pedido_id",
        "fecha_pedido",
        "cliente_email",
        "cliente_nombre",
        "cliente_telefono",
        F.lower("cliente_email").alias("email_key"),
        extraction.address().alias("address"),
        outcome.alias("outcome"),
        coalesce_zero("line_count").alias("line_count"),
        coalesce_zero("amount").alias("total"),
    )
    existing_customers = (
        shop["clientes"]
        .groupBy(F.lower("email").alias("email_key"))
        .agg(F.min("cliente_id").alias("existing_cliente_id"))
    )
    return skew_join(validated, existing_customers, "email_key")


def _insert_customers(
    shop: Shop, revision: Revision, orders: DataFrame, now: datetime
) -> DataFrame:
    """Insert new customers and return the orders with ``cliente_id`` and an ``opens_account`` flag."""
    buyers = extraction.deduplicate_buyers(
        orders.filter(F.col("existing_cliente_id").isNull())
    )
    new_customers = with_new_ids(buyers, shop, "clientes", ["email_key"])
    revision.append("clientes", new_customers.withColumn("fecha_registro", moment(now)))
    customer_ids = new_customers.select(
        "email_key", "cliente_id", F.col("pedido_id").alias("first_order")
    )
    return skew_join(orders, customer_ids, "email_key").withColumns(
        {
            "cliente_id": F.coalesce("existing_cliente_id", "cliente_id"),
            "opens_account": F.col("pedido_id").eqNullSafe(F.col("first_order")),
        }
    )


def _insert_addresses(
    shop: Shop, revision: Revision, orders: DataFrame, now: datetime
) -> DataFrame:
    """Insert new customer addresses and return the orders with ``direccion_id``."""
    join_keys = ["cliente_id", "address"]
    existing_addresses = (
        shop["direcciones"]
        .groupBy(
            "cliente_id", F.struct("calle", "ciudad", "codigo_postal").alias("address")
        )
        .agg(F.min("direccion_id").alias("direccion_id"))
    )
    order_addresses = orders.groupBy(*join_keys).agg(
        F.min("pedido_id").alias("first_use"),
        F.bool_or("opens_account").alias("es_principal"),
    )
    new_addresses = with_new_ids(
        filter_new_rows(existing_addresses, order_addresses, join_keys),
        shop,
        "direcciones",
        ["first_use"],
    )
    revision.append(
        "direcciones",
        new_addresses.select("*", "address.*", moment(now).alias("fecha_creacion")),
    )
    return skew_join(
        orders,
        existing_addresses.union(new_addresses.select(*existing_addresses.columns)),
        join_keys,
    )
