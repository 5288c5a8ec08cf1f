"""Routine bulk maintenance jobs that keep the live tables small and consistent."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import CANCELLED, NOW, TODAY
from mostrador.functions.dates import moment
from mostrador.operators.edits import (
    make_delete_edit,
    make_delete_keys_edit,
    edit_table,
    make_update_edit,
    setting_from,
)
from mostrador.operators.joins import broadcast_if_small, skew_join, anti_join_children
from mostrador.plans import audit
from mostrador.plans.common import is_old_delivered_order, with_line_totals
from mostrador.session import checkpoint
from mostrador.sources.shop import Shop


def recompute_order_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    zero_empty: bool = True,
    now: datetime = NOW,
) -> DataFrame:
    """Correct stored order totals that differ from the sum of their lines, and log each correction.

    An order with no lines is set to 0 (``total_zeroing``), or keeps its total (``total_matched``) if
    ``zero_empty`` is false. The report includes both values.
    """
    shop = Shop(spark, data_dir)
    orders_df = shop["pedidos"]
    mismatched_df = with_line_totals(orders_df, shop["items_pedido"]).filter(
        "total != ingresos"
    )
    corrections_df = checkpoint(
        mismatched_df.select(
            "pedido_id",
            "line_count",
            F.col("total").alias("total_anterior"),
            F.col("ingresos").alias("total_zeroing"),
            F.expr("if(line_count > 0, ingresos, total)").alias("total_matched"),
            "estado",
        )
    )
    new_total = F.col("total_zeroing" if zero_empty else "total_matched")
    with shop.revise(out_dir) as revision:
        edit_table(
            revision,
            "pedidos",
            setting_from(
                corrections_df.select("pedido_id", new_total.alias("total")),
                "pedido_id",
            ),
        )
        changes_df = corrections_df.withColumns(
            {
                "estado_anterior": F.col("estado"),
                "estado_nuevo": F.col("estado"),
                "total_nuevo": new_total,
            }
        )
        audit.log_changes(revision, changes_df, at=moment(now), order=["pedido_id"])
    return corrections_df.drop("estado")


def deactivate_sold_out(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deactivate products whose stock is exactly 0, and return all products that are inactive after the update."""
    shop = Shop(spark, data_dir)
    deactivate_edit = make_update_edit(F.col("stock") == 0, activo=F.lit(False))
    with shop.revise(out_dir) as revision:
        edit_table(revision, "productos", deactivate_edit)
    updated_df = deactivate_edit.apply(
        shop["productos"].withColumn("activo_anterior", F.col("activo"))
    )
    is_changed = F.coalesce("activo_anterior", F.lit(True))
    return updated_df.filter("NOT activo").select(
        "producto_id", "stock", "activo_anterior", is_changed.alias("changed")
    )


def purge_empty_cancelled_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the cancelled orders that have no lines, and return them."""
    shop = Shop(spark, data_dir)
    orders_df = shop["pedidos"]
    cancelled_df = orders_df.filter(F.col("estado") == CANCELLED).select(
        "pedido_id", "cliente_id", "fecha_pedido", "total"
    )
    purged_df = broadcast_if_small(
        anti_join_children(cancelled_df, shop["items_pedido"], "pedido_id")
    )
    with shop.revise(out_dir) as revision:
        edit_table(revision, "pedidos", make_delete_keys_edit(purged_df, "pedido_id"))
    return purged_df


def archive_delivered_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    days: int = 90,
) -> DataFrame:
    """Move old delivered orders and their lines to the history tables, and return the archived orders.

    All four tables are committed atomically, so an order is always either live or archived, never both.
    """
    shop = Shop(spark, data_dir)
    orders_df = shop["pedidos"]
    lines_df = shop["items_pedido"]
    should_archive = is_old_delivered_order(days, today)
    archived_orders_df = orders_df.filter(should_archive)
    archived_ids_df = broadcast_if_small(archived_orders_df.select("pedido_id"))
    archived_lines_df = skew_join(lines_df, archived_ids_df, "pedido_id", "left_semi")
    with shop.revise(out_dir) as revision:
        revision.append("pedidos_historico", archived_orders_df)
        revision.append("items_pedido_historico", archived_lines_df)
        edit_table(revision, "pedidos", make_delete_edit(should_archive))
        edit_table(
            revision,
            "items_pedido",
            make_delete_keys_edit(archived_ids_df, "pedido_id"),
        )
    report_df = with_line_totals(archived_orders_df, archived_lines_df)
    return report_df.select(
        "pedido_id", "cliente_id", "fecha_pedido", "total", "line_count"
    )
