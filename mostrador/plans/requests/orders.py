"""Requests that change an order's state or total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import CANCELLED, DELIVERED
from mostrador.functions.logic import first_matching_name, fill_nulls_with_zero
from mostrador.operators.dml import last_per_key
from mostrador.operators.edits import edit_table, restocking, setting_from
from mostrador.operators.joins import broadcast_if_small, skew_join
from mostrador.operators.sequences import with_preceding_aggregates
from mostrador.operators.views import resolve_updatable_view
from mostrador.plans import audit
from mostrador.plans.common import has_invalid_state, with_customer
from mostrador.plans.requests import rules
from mostrador.plans.requests.rules import APPLIED
from mostrador.session import checkpoint
from mostrador.sources import feed
from mostrador.sources.feed import REQUEST_SORT_COLUMNS
from mostrador.sources.shop import Shop


def _with_stored_order(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``stored``, a struct of the order's state and total, which is null if the order does not exist."""
    return skew_join(
        requests,
        orders.select("pedido_id", F.struct("estado", "total").alias("stored")),
        "pedido_id",
    )


def _edit_rejection_reason(state: Column | None = None) -> Column:
    return rules.edit_rejection_reason(F.col("stored").isNotNull(), state)


def _get_latest_per_order(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``columns`` from the latest request for each order."""
    latest = last_per_key(
        requests.select("pedido_id", *REQUEST_SORT_COLUMNS, *columns),
        ["pedido_id"],
        F.struct(*REQUEST_SORT_COLUMNS),
    )
    return latest.drop(*REQUEST_SORT_COLUMNS)


def change_order_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the requested state changes in order, rejecting unknown orders, cancelled orders and invalid states.

    Cancellation is terminal, so the state before a request can be derived without the earlier requests' outcomes:
    it is cancelled if any of them requested that, otherwise the state from the last valid one.
    """
    shop = Shop(spark, data_dir)
    orders = shop["pedidos"]
    requests = _with_stored_order(
        feed.pending(shop, "estado"), with_customer(orders, shop)
    )
    requested_state = F.col("estado")
    order_exists = F.col("stored").isNotNull()
    history_columns = {
        "last_valid": F.when(~has_invalid_state(), F.struct("estado")),
        "was_cancelled": F.when(requested_state == CANCELLED, True),
    }
    previous_state = (
        F.when(
            F.col("was_cancelled") | (F.col("stored.estado") == CANCELLED), CANCELLED
        )
        .when(F.col("last_valid").isNotNull(), F.col("last_valid.estado"))
        .otherwise(F.col("stored.estado"))
    )
    outcome = rules.outcome(rules.state_rejection_reason(order_exists, previous_state))
    with_history = with_preceding_aggregates(
        requests, "pedido_id", REQUEST_SORT_COLUMNS, last=history_columns
    )
    results = checkpoint(
        with_history.withColumns(
            {
                "outcome": outcome,
                "estado_anterior": F.when(order_exists, previous_state),
            }
        )
    )

    is_applied = F.col("outcome") == APPLIED
    with shop.revise(out_dir) as revision:
        edit_table(
            revision,
            "pedidos",
            setting_from(
                _get_latest_per_order(results.filter(is_applied), "estado"), "pedido_id"
            ),
        )
        feed.record_outcomes(revision, results, APPLIED)
    new_state = F.when(is_applied, requested_state).otherwise(F.col("estado_anterior"))
    return results.select(
        "solicitud_id",
        "pedido_id",
        "outcome",
        "estado_anterior",
        new_state.alias("estado_nuevo"),
    )


def evaluate_edits(edits: DataFrame) -> DataFrame:
    """Evaluate direct edits in order, adding ``outcome`` and the order's state and total before and after each.

    Each edit must include its order's ``stored`` state and total. Valid edits to a cancelled or null state always
    apply, so the latest of them determines whether the order is cancelled. If it is, no later edit has applied;
    otherwise, the last valid edit has.
    """
    new_values = F.struct("estado", F.col("importe").alias("total"))
    is_valid = _edit_rejection_reason().isNull()
    is_unconditional = F.coalesce("estado", F.lit(CANCELLED)) == CANCELLED
    history_columns = {
        "last_valid": F.when(is_valid, new_values),
        "last_unblockable": F.when(is_valid & is_unconditional, new_values),
    }
    with_history = with_preceding_aggregates(
        edits, "pedido_id", REQUEST_SORT_COLUMNS, last=history_columns
    )

    baseline = F.coalesce("last_unblockable", "stored")
    previous_values = F.when(baseline["estado"] == CANCELLED, baseline).otherwise(
        F.coalesce("last_valid", "stored")
    )
    return (
        with_history.withColumn(
            "before", F.when(F.col("stored").isNotNull(), previous_values)
        )
        .withColumn(
            "outcome", rules.outcome(_edit_rejection_reason(F.col("before.estado")))
        )
        .withColumn(
            "after",
            F.when(F.col("outcome") == APPLIED, new_values).otherwise(F.col("before")),
        )
        .select(
            *edits.columns,
            "outcome",
            F.col("before.estado").alias("estado_anterior"),
            F.col("after.estado").alias("estado_nuevo"),
            F.col("before.total").alias("total_anterior"),
            F.col("after.total").alias("total_nuevo"),
        )
    )


def audit_order_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    through_view: str | None = None,
) -> DataFrame:
    """Apply direct order edits in order, rejecting reactivation of cancelled orders, and return the new audit entries.

    With ``through_view``, only the orders visible in that single-table view can be edited.
    """
    shop = Shop(spark, data_dir)
    orders = editable_orders = shop["pedidos"]
    if through_view:
        editable_orders = resolve_updatable_view(through_view, orders)
    results = checkpoint(
        evaluate_edits(
            _with_stored_order(feed.pending(shop, "editar_pedido"), editable_orders)
        )
    )
    applied = results.filter(F.col("outcome") == APPLIED)
    with shop.revise(out_dir) as revision:
        final_values = _get_latest_per_order(
            applied, "estado", F.col("importe").alias("total")
        )
        edit_table(revision, "pedidos", setting_from(final_values, "pedido_id"))
        feed.record_outcomes(revision, results, APPLIED)
        audit_entries = audit.log_changes(revision, applied)
    return audit_entries.select(
        "solicitud_id", "pedido_id", *audit.CHANGE_COLUMNS, "modificado_en"
    )


def merge_order_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge only each order's latest valid edit, and return how it differs from the stored order.

    An edit that would reactivate a cancelled order is reported as ``blocked`` and neither applied nor logged.
    """
    shop = Shop(spark, data_dir)
    orders = shop["pedidos"]
    edits = _with_stored_order(feed.pending(shop, "editar_pedido"), orders).withColumn(
        "refusal", _edit_rejection_reason()
    )
    latest_edits = _get_latest_per_order(
        edits.filter(F.col("refusal").isNull()), F.col("solicitud_id").alias("winner")
    )
    merge_outcome = first_matching_name(
        APPLIED,
        superseded=F.col("solicitud_id") != F.col("winner"),
        order_cancelled=audit.is_reactivation(F.col("stored.estado"), F.col("estado")),
    )
    source_columns = map(F.col, ("stored.estado", "estado", "stored.total", "importe"))
    results = checkpoint(
        skew_join(edits, latest_edits, "pedido_id")
        .withColumn("outcome", F.coalesce("refusal", merge_outcome))
        .withColumns(dict(zip(audit.CHANGE_COLUMNS, source_columns)))
    )

    is_applied = F.col("outcome") == APPLIED
    is_blocked = F.col("outcome") == "order_cancelled"
    with shop.revise(out_dir) as revision:
        changes = results.filter(is_applied).select(
            "pedido_id", "estado", F.col("importe").alias("total")
        )
        edit_table(revision, "pedidos", setting_from(changes, "pedido_id"))
        feed.record_outcomes(revision, results, APPLIED, "superseded")
        audit.log_changes(revision, results.filter(is_applied))
    differences = results.filter(
        (is_applied | is_blocked) & audit.is_auditable_change()
    )
    return differences.select(
        "pedido_id", "solicitud_id", *audit.CHANGE_COLUMNS, is_blocked.alias("blocked")
    )


def cancel_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cancel the requested orders unless delivered, and restock the units of their lines.

    Only an order's first request can cancel it, so stock is never restored twice. Totals and lines are unchanged.
    """
    shop = Shop(spark, data_dir)
    orders = shop["pedidos"]
    products = shop["productos"]
    requests = feed.pending(shop, "cancelar")
    first_requests = requests.groupBy("pedido_id").agg(
        F.min_by("solicitud_id", F.struct(*REQUEST_SORT_COLUMNS)).alias("first_request")
    )
    targets = first_requests.join(
        orders.select("pedido_id", F.col("estado").alias("stored_state")), "pedido_id"
    )
    stored_state = F.col("stored_state")
    is_first = F.col("solicitud_id") == F.col("first_request")
    previous_state = F.when(
        is_first | (stored_state == DELIVERED), stored_state
    ).otherwise(CANCELLED)
    outcome = rules.outcome(
        rules.cancellation_rejection_reason(
            F.col("first_request").isNotNull(), previous_state
        ),
        "cancelled",
    )
    results = checkpoint(
        skew_join(requests, targets, "pedido_id").withColumn("outcome", outcome)
    )
    cancelled = results.filter("outcome = 'cancelled'").select(
        "pedido_id", "solicitud_id"
    )
    lines = skew_join(
        shop["items_pedido"], broadcast_if_small(cancelled), "pedido_id", "inner"
    )
    tracked_products = products.filter(F.col("stock").isNotNull())
    restocked_lines = checkpoint(
        skew_join(
            lines.select("solicitud_id", "producto_id", "cantidad"),
            tracked_products,
            "producto_id",
            "left_semi",
        )
    )

    with shop.revise(out_dir) as revision:
        new_states = cancelled.select("pedido_id", F.lit(CANCELLED).alias("estado"))
        edit_table(revision, "pedidos", setting_from(new_states, "pedido_id"))
        edit_table(
            revision, "productos", restocking(restocked_lines, F.col("cantidad"))
        )
        feed.record_outcomes(revision, results, "cancelled")
    restock_totals = restocked_lines.groupBy("solicitud_id").agg(
        F.count("*").alias("lines_restored"), F.sum("cantidad").alias("units_restored")
    )
    return results.join(restock_totals, "solicitud_id", "left").select(
        "solicitud_id",
        "pedido_id",
        "outcome",
        *fill_nulls_with_zero("lines_restored", "units_restored"),
    )
