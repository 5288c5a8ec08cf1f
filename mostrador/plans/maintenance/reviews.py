"""Validate, deduplicate and load submitted product reviews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import NOW
from mostrador.functions.dates import moment
from mostrador.functions.logic import first_matching_name
from mostrador.operators.dml import filter_new_rows, update_where
from mostrador.operators.joins import with_exists_flag, skew_join, union_all
from mostrador.session import checkpoint
from mostrador.sources.shop import Shop

_REVIEW_KEY = ["producto_id", "cliente_id"]


def load_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Append valid reviews to ``resenas`` and rejected ones, with the reason, to ``resenas_rechazadas``.

    Reviews are deduplicated by product and customer: an existing review takes precedence, otherwise the valid one
    with the lowest id is kept. Reviews loaded or rejected by an earlier run are skipped.
    """
    shop = Shop(spark, data_dir)
    existing_df = shop.get("resenas")
    processed_df = union_all([existing_df, shop.get("resenas_rechazadas")])
    pending_df = filter_new_rows(
        processed_df, shop["resenas_recibidas"].distinct(), ["resena_id"]
    )
    checked_df = with_exists_flag(
        pending_df, shop["productos"], "producto_id", "product_known"
    )
    checked_df = with_exists_flag(
        checked_df, shop["clientes"], "cliente_id", "customer_known"
    )
    rejection_reason = first_matching_name(
        missing_value=F.expr(
            "producto_id IS NULL OR cliente_id IS NULL OR puntuacion IS NULL"
        ),
        bad_score=~F.col("puntuacion").between(1, 5),
        unknown_product=~F.col("product_known"),
        unknown_customer=~F.col("customer_known"),
    )
    checked_df = checked_df.select(
        *pending_df.columns, rejection_reason.alias("outcome")
    )

    candidates_df = union_all(
        [
            existing_df.withColumnRenamed("resena_id", "stored_id"),
            checked_df.filter("outcome IS NULL"),
        ]
    )
    retained_ids_df = candidates_df.groupBy(*_REVIEW_KEY).agg(
        F.coalesce(F.min("stored_id"), F.min("resena_id")).alias("winner")
    )
    outcome = F.coalesce(
        "outcome",
        first_matching_name(
            "accepted", duplicate=F.col("resena_id") != F.col("winner")
        ),
    )
    is_accepted = F.col("outcome") == "accepted"
    results_df = skew_join(checked_df, retained_ids_df, _REVIEW_KEY).withColumn(
        "outcome", outcome
    )
    results_df = checkpoint(
        update_where(
            results_df, is_accepted & F.col("fecha").isNull(), fecha=moment(now)
        )
    )
    with shop.revise(out_dir) as revision:
        revision.append("resenas", results_df.filter(is_accepted))
        revision.append("resenas_rechazadas", results_df.filter(~is_accepted))
    return results_df.select(
        "resena_id", "outcome", "producto_id", "cliente_id", "puntuacion", "fecha"
    )
