"""Validate candidate customers against the customer table's constraints and insert the valid ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import NOW
from mostrador.functions.dates import moment
from mostrador.functions.logic import first_matching_name
from mostrador.operators.joins import skew_join, union_all
from mostrador.operators.ranking import highest_id, with_global_row_number
from mostrador.operators.validation import violates_rules, require_empty
from mostrador.session import checkpoint
from mostrador.sources.shop import Shop

HANDLED_OFFERS = "clientes_ofrecidos"
REFUSED_OFFERS = "clientes_rechazados"
_CONTACT_COLUMNS = ("nombre", "email", "telefono")


def insert_customers_checked(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    now: datetime = NOW,
) -> DataFrame:
    """Try to insert each wide order's buyer as a new customer, in id order, and return each outcome and new id.

    A candidate is rejected if it is missing a required value, exceeds a length limit, or duplicates the email
    (case-insensitive) of an existing customer or an earlier inserted candidate. Rejected candidates are appended to
    ``clientes_rechazados`` unless a previous run already processed an identical record. With ``strict``, any
    rejection fails the whole batch.
    """
    shop = Shop(spark, data_dir)
    table_def = shop.declared("clientes")
    customers = shop["clientes"]
    candidates = shop["pedidos_completos"].select(
        "pedido_id",
        *(F.col(f"cliente_{name}").alias(name) for name in _CONTACT_COLUMNS),
    )
    rejection_reason = first_matching_name(
        missing_value=violates_rules(table_def, "required"),
        too_long=violates_rules(table_def, "length"),
    )
    validated = candidates.withColumns(
        {"flaw": rejection_reason, "email_key": F.lower("email")}
    )

    all_emails = union_all(
        [
            validated.filter("flaw IS NULL"),
            customers.selectExpr("lower(email) AS email_key", "cliente_id"),
        ]
    )
    first_candidates = all_emails.groupBy("email_key").agg(
        F.when(F.count("cliente_id") == 0, F.min("pedido_id")).alias("winner")
    )
    outcome = F.coalesce(
        "flaw",
        first_matching_name(
            "duplicate_email", inserted=F.col("pedido_id") == F.col("winner")
        ),
    )
    classified = checkpoint(
        skew_join(validated, first_candidates, "email_key").select(
            *candidates.columns, outcome.alias("outcome")
        )
    )
    rejected = classified.filter("outcome != 'inserted'")
    if strict:
        require_empty(
            rejected.select("pedido_id", "outcome"), "The batch has refused customers"
        )

    accepted = classified.filter("outcome = 'inserted'").withColumn(
        "fecha_registro", moment(now)
    )
    inserted = with_global_row_number(
        accepted, ["pedido_id"], "cliente_id", after=highest_id(customers, "cliente_id")
    )
    candidate_struct = F.struct(*candidates.columns).alias("offer")
    newly_rejected = rejected.select("*", candidate_struct)
    if HANDLED_OFFERS in shop:
        newly_rejected = newly_rejected.join(shop[HANDLED_OFFERS], "offer", "left_anti")
    with shop.revise(out_dir) as revision:
        revision.append("clientes", inserted)
        revision.append(REFUSED_OFFERS, newly_rejected.drop("offer"))
        revision.append(
            HANDLED_OFFERS,
            inserted.select(candidate_struct).union(newly_rejected.select("offer")),
        )
    return union_all([inserted, rejected]).select(
        "pedido_id", "outcome", "cliente_id", *_CONTACT_COLUMNS, "fecha_registro"
    )
