"""Extract buyers, addresses, product slots and valid products from the legacy tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.logic import first_matching_name, is_true
from mostrador.operators.dml import first_per_key
from mostrador.plans.common import has_invalid_state
from mostrador.sources.schemas import SLOTS

MIGRATED = "migrated"


def has_customer_identity() -> Column:
    """Return whether a wide order has a non-null customer email and name."""
    return F.col("cliente_email").isNotNull() & F.col("cliente_nombre").isNotNull()


def has_delivery_address() -> Column:
    """Return whether a wide order has a non-null street and city."""
    return F.col("cliente_direccion").isNotNull() & F.col("cliente_ciudad").isNotNull()


def address() -> Column:
    """Return a wide order's address as a struct, so addresses with a null postcode can still compare equal."""
    return F.struct(
        F.col("cliente_direccion").alias("calle"),
        F.col("cliente_ciudad").alias("ciudad"),
        F.col("cliente_codigo_postal").alias("codigo_postal"),
    )


def chronological_sort_key() -> Column:
    """Return a sort key that orders wide orders by date (nulls last), then by id."""
    return F.struct(
        F.col("fecha_pedido").isNull().alias("undated"), "fecha_pedido", "pedido_id"
    )


def extract_buyer_details(wide_orders: DataFrame) -> DataFrame:
    """Select the buyer's ``email``, ``nombre`` and ``telefono`` from each order that has an email and a name."""
    return wide_orders.filter(has_customer_identity()).select(
        F.col("cliente_email").alias("email"),
        F.col("cliente_nombre").alias("nombre"),
        F.col("cliente_telefono").alias("telefono"),
        "fecha_pedido",
        "pedido_id",
    )


def deduplicate_buyers(wide_orders: DataFrame) -> DataFrame:
    """Deduplicate buyers by ``email_key`` (the lower-cased email), keeping the details from their earliest order."""
    buyer_details = extract_buyer_details(wide_orders).withColumn(
        "email_key", F.lower("email")
    )
    return first_per_key(buyer_details, ["email_key"], chronological_sort_key())


def unpivot_product_slots(
    wide_orders: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Unpivot the product slots into one row per slot with a non-null product name.

    Returns ``pedido_id``, any ``extra_columns``, ``slot``, ``nombre``, ``cantidad`` and ``precio_unitario``.
    """
    slot_structs = (
        F.struct(
            F.lit(slot).alias("slot"),
            F.col(f"producto{slot}_nombre").alias("nombre"),
            F.col(f"producto{slot}_cantidad").alias("cantidad"),
            F.col(f"producto{slot}_precio").alias("precio_unitario"),
        )
        for slot in SLOTS
    )
    return wide_orders.select(
        "pedido_id", *extra_columns, F.inline(F.array(*slot_structs))
    ).filter(F.col("nombre").isNotNull())


def product_outcome() -> Column:
    """Return a legacy product's rejection reason, or ``migrated`` if it is valid for the normalised table."""
    return first_matching_name(
        MIGRATED,
        no_name=F.col("nombre").isNull(),
        bad_price=~is_true(F.col("precio") > 0),
        bad_stock=F.col("stock") < 0,
    )


def get_valid_products(legacy_products: DataFrame) -> DataFrame:
    return legacy_products.filter(product_outcome() == MIGRATED)


def get_rejected_products(legacy_products: DataFrame) -> DataFrame:
    return legacy_products.withColumn("outcome", product_outcome()).filter(
        F.col("outcome") != MIGRATED
    )


def order_outcome() -> Column:
    """Return a wide order's rejection reason, or ``migrated`` if it is valid for the normalised table."""
    return first_matching_name(
        MIGRATED,
        no_customer=~has_customer_identity(),
        bad_total=~is_true(F.col("total") >= 0),
        bad_state=has_invalid_state(),
    )
