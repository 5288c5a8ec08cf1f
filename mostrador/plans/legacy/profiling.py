"""Profile the data quality of the legacy tables before migrating them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import ORDER_STATES, TODAY
from mostrador.functions.sketches import distinct_estimate
from mostrador.operators.components import connected_components
from mostrador.operators.joins import skew_join, union_all
from mostrador.operators.ranking import top
from mostrador.operators.validation import find_dependency_violations, violations
from mostrador.plans.common import is_old_delivered_order
from mostrador.session import checkpoint
from mostrador.sources.exchange import FULL_PRECISION_OPTIONS
from mostrador.sources.schemas import BUYER_COLUMNS, SLOTS
from mostrador.sources.shop import Shop
from mostrador.sources.tables import Rule, check, max_length, one_of, required

_MIN_PHONE_DIGITS = 7

# (table, determinant, dependent): dependencies that must hold to decompose the legacy tables without losing values.
FUNCTIONAL_DEPENDENCIES = (
    ("pedidos_completos", "cliente_email", "cliente_nombre"),
    ("pedidos_completos", "cliente_email", "cliente_telefono"),
    ("pedidos_completos", "cliente_codigo_postal", "cliente_ciudad"),
    ("productos_bad", "categoria_id", "categoria_nombre"),
)


def _build_slot_rules(slot: int, field: str, range_condition: str) -> tuple[Rule, Rule]:
    column = f"producto{slot}_{field}"
    slot_is_empty = f"producto{slot}_nombre IS NULL"
    return (
        check(column, f"{slot_is_empty} OR {column} IS NOT NULL", "required"),
        check(column, f"{slot_is_empty} OR {column} {range_condition}", "range"),
    )


# Constraints of the normalised schema, expressed on the corresponding legacy source columns.
TARGET_RULES = {
    "pedidos_completos": (
        *map(
            required,
            (
                "cliente_nombre",
                "cliente_email",
                "cliente_direccion",
                "cliente_ciudad",
                "total",
            ),
        ),
        check("total", "total >= 0", "range"),
        one_of("estado", ORDER_STATES, "allowed"),
        max_length("cliente_nombre", 100),
        max_length("cliente_email", 100),
        max_length("cliente_telefono", 20),
        max_length("cliente_ciudad", 50),
        max_length("cliente_codigo_postal", 10),
        *(rule for slot in SLOTS for rule in _build_slot_rules(slot, "precio", ">= 0")),
        *(
            rule
            for slot in SLOTS
            for rule in _build_slot_rules(slot, "cantidad", "> 0")
        ),
    ),
    "productos_bad": (
        required("nombre"),
        required("precio"),
        check("precio", "precio > 0", "range"),
        check("stock", "stock >= 0", "range"),
        max_length("nombre", 200),
        max_length("categoria_nombre", 100),
    ),
}


def legacy_redundancy(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the most frequent emails, with table-wide counts of rows, distinct emails and redundant rows."""
    email_counts = (
        Shop(spark, data_dir)["pedidos_completos"]
        .groupBy("cliente_email")
        .agg(F.count("*").alias("num_pedidos"))
    )
    row_count = F.sum("num_pedidos")
    email_count = F.count("cliente_email")
    table_stats = F.struct(
        row_count.alias("total_filas"),
        email_count.alias("clientes_unicos"),
        (row_count - email_count).alias("filas_redundantes"),
    )
    top_emails = top(
        email_counts.dropna(), count, F.desc("num_pedidos"), "cliente_email"
    )
    return top_emails.withColumn(
        "table", email_counts.agg(table_stats).scalar()
    ).select("place", "cliente_email", "num_pedidos", "table.*")


def approx_legacy_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute non-null and approximate distinct counts for each buyer and product name column in a single scan."""
    column_names = (*BUYER_COLUMNS, *(f"producto{slot}_nombre" for slot in SLOTS))
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled"),
            distinct_estimate(name).alias("distinct_estimate"),
        )
        for name in column_names
    )
    return (
        Shop(spark, data_dir)["pedidos_completos"]
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )


def legacy_anomaly_impact(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, days: int = 90
) -> DataFrame:
    """Measure update and deletion anomalies for each email.

    Reports how many rows an email change would update and whether purging old orders would also delete the buyer.
    """
    wide_orders = Shop(spark, data_dir)["pedidos_completos"].filter(
        F.col("cliente_email").isNotNull()
    )
    impact = wide_orders.groupBy("cliente_email").agg(
        F.count("*").alias("rows_to_update"),
        F.count_if(is_old_delivered_order(days, today)).alias("rows_purged"),
    )
    return impact.withColumn("lost", F.col("rows_purged") == F.col("rows_to_update"))


def legacy_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wide orders that duplicate an earlier one in every column but the id; migration would double-count them."""
    wide_orders = Shop(spark, data_dir)["pedidos_completos"]
    content_hash = F.sha2(
        F.to_json(
            F.struct(*wide_orders.drop("pedido_id").columns), FULL_PRECISION_OPTIONS
        ),
        256,
    )
    orders = wide_orders.select(
        "pedido_id",
        "cliente_email",
        "fecha_pedido",
        "total",
        F.unhex(content_hash).alias("content"),
    )
    orders = checkpoint(orders)
    hash_counts = orders.groupBy("content").agg(
        F.min("pedido_id").alias("first_pedido_id"), F.count("*").alias("copies")
    )
    duplicates = skew_join(
        orders, hash_counts.filter("copies > 1"), "content", "inner"
    ).filter("pedido_id != first_pedido_id")
    return duplicates.select(
        "pedido_id", "first_pedido_id", "cliente_email", "fecha_pedido", "total"
    )


def legacy_dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate a functional dependency, such as an email that appears with several names."""
    shop = Shop(spark, data_dir)
    return union_all(
        find_dependency_violations(shop[table], *columns)
        for table, *columns in FUNCTIONAL_DEPENDENCIES
    )


def legacy_rule_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every legacy value that violates the normalised schema and write counts to ``legacy_violation_counts``."""
    shop = Shop(spark, data_dir)
    all_violations = union_all(
        violations(shop[table], rules, shop).select(
            F.lit(table).alias("table_name"),
            F.col(shop.declared(table).id_column).alias("row_id"),
            "column_name",
            "rule_name",
        )
        for table, rules in TARGET_RULES.items()
    )
    with shop.revise(out_dir) as revision:
        revision.replace("legacy_violations", all_violations)
        written_violations = revision["legacy_violations"]
        counts = written_violations.groupBy(
            "table_name", "column_name", "rule_name"
        ).agg(F.count("*").alias("violations"))
        revision.replace("legacy_violation_counts", counts)
    return written_violations


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the legacy emails that are linked, directly or transitively, by a shared phone number.

    Emails are lower-cased and trimmed. Phone numbers are compared by their digits only and must have at least seven.
    """
    wide_orders = Shop(spark, data_dir)["pedidos_completos"]
    contacts = wide_orders.select(
        F.trim(F.lower("cliente_email")).alias("email_key"),
        F.regexp_replace("cliente_telefono", "[^0-9]+", "").alias("phone"),
    )
    contacts = checkpoint(
        contacts.groupBy("email_key", "phone").count().filter("email_key != ''")
    )
    phone_contacts = contacts.filter(F.length("phone") >= _MIN_PHONE_DIGITS)
    # Link each email to one representative email per phone, which connects them all without generating every pair.
    representatives = phone_contacts.groupBy("phone").agg(
        F.min("email_key").alias("holder")
    )
    edges = (
        skew_join(phone_contacts, representatives, "phone")
        .filter("email_key != holder")
        .select("email_key", "holder")
    )
    components = connected_components(edges).toDF("email_key", "component")

    emails = (
        contacts.groupBy("email_key")
        .agg(F.sum("count").alias("orders"))
        .join(components, "email_key", "left")
    )
    emails = emails.withColumn("component", F.coalesce("component", "email_key"))
    groups = emails.groupBy("component").agg(
        F.min("email_key").alias("group_email"),
        F.count("*").alias("group_size"),
        F.sum("orders").alias("group_orders"),
    )
    return skew_join(emails, groups, "component").select(
        "email_key", "group_email", "group_size", "group_orders"
    )
