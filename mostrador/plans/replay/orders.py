"""Replay the requests that affect orders: deletions, state transitions and totals."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.domain import CANCELLED, DELIVERED
from mostrador.functions.logic import coalesce_zero
from mostrador.functions.money import AMOUNT_TYPE, line_amount
from mostrador.operators.joins import (
    broadcast_if_small,
    with_exists_flag,
    skew_join,
    union_all,
)
from mostrador.operators.sequences import (
    HotKeys,
    join_with_hot_keys,
    find_hot_keys,
    with_preceding_aggregates,
)
from mostrador.operators.sieves import prefilter_by_keys
from mostrador.plans import audit
from mostrador.plans.replay.turns import (
    LINE_REQUEST_TYPES,
    STATE_REQUEST_TYPES,
    applied,
    has_request_type,
    is_at_or_before,
)
from mostrador.plans.requests import rules
from mostrador.plans.requests.lines import with_line_sum
from mostrador.session import checkpoint
from mostrador.sources.feed import REQUEST_SORT_COLUMNS
from mostrador.sources.shop import Shop

_REQUEST_HEADER_COLUMNS = ("turn", *REQUEST_SORT_COLUMNS, "tipo")


class Deletions(NamedTuple):
    """Deleted customers and individually removed lines with their ``turn``, and deleted orders with ``order_gone_at``."""

    customers: DataFrame
    orders: DataFrame
    lines: DataFrame

    def verdicts(self) -> DataFrame:
        """Return ``turn`` and ``outcome`` of the applied deletion requests, with one row per deleted record."""
        orders = self.orders.withColumnRenamed("order_gone_at", "turn")
        turns = union_all(
            df.select("turn") for df in (self.customers, orders, self.lines)
        )
        return turns.withColumn("outcome", F.lit(rules.APPLIED))


def find_deletions(shop: Shop, requests: DataFrame) -> Deletions:
    """Find the deleted rows and the earliest request that deletes each one, directly or by cascade from its parent."""

    def get_first_turns(request_type: str, key: str) -> DataFrame:
        return (
            requests.filter(has_request_type(request_type))
            .groupBy(key)
            .agg(F.min("turn").alias("turn"))
        )

    def find_matching_rows(table: str, turns: DataFrame, *columns: str) -> DataFrame:
        key = turns.columns[0]
        return skew_join(
            prefilter_by_keys(shop[table], turns, key), turns, key, "inner"
        ).select(*columns, "turn")

    customers = broadcast_if_small(
        find_matching_rows(
            "clientes", get_first_turns("borrar_cliente", "cliente_id"), "cliente_id"
        )
    )
    deletion_sources = get_first_turns("borrar_pedido", "pedido_id"), customers
    orders = union_all(
        find_matching_rows("pedidos", turns, "pedido_id") for turns in deletion_sources
    )
    orders = broadcast_if_small(
        orders.groupBy("pedido_id").agg(F.min("turn").alias("order_gone_at"))
    )
    lines = find_matching_rows(
        "items_pedido",
        get_first_turns("quitar_item", "item_id"),
        *shop.declared("items_pedido").columns,
    )
    lines = (
        skew_join(lines, orders, "pedido_id")
        .filter(is_at_or_before("order_gone_at"))
        .drop("order_gone_at")
    )
    return Deletions(customers, orders, broadcast_if_small(lines))


def evaluate_state_requests(
    shop: Shop, requests: DataFrame, deletions: Deletions
) -> tuple[DataFrame, HotKeys]:
    """Return the evaluated order requests and the hot keys (orders with too many requests for one task).

    Each request has ``order_found`` and the order's state before and after it. ``outcome`` is not yet final for new lines.
    """
    order_requests = requests.filter(
        has_request_type(*STATE_REQUEST_TYPES, *LINE_REQUEST_TYPES)
    )
    removals = (
        requests.filter(has_request_type("quitar_item"))
        .select(*_REQUEST_HEADER_COLUMNS)
        .join(deletions.lines, "turn")
    )
    steps = union_all(
        [
            order_requests.select(
                *_REQUEST_HEADER_COLUMNS,
                "pedido_id",
                "estado",
                "importe",
                "producto_id",
                "cantidad",
            ),
            removals.select(
                *_REQUEST_HEADER_COLUMNS,
                "pedido_id",
                (-F.col("subtotal")).alias("amount"),
            ),
        ]
    )
    hot_keys = find_hot_keys(steps, "pedido_id")
    order_ids = union_all(
        df.select("pedido_id") for df in (order_requests, deletions.lines)
    )
    orders = with_exists_flag(
        prefilter_by_keys(shop["pedidos"], order_ids, "pedido_id"),
        shop["clientes"],
        "cliente_id",
        "has_customer",
    )
    stored_orders = orders.select(
        "pedido_id", F.struct("estado", "total", "has_customer").alias("stored")
    )
    steps = join_with_hot_keys(
        join_with_hot_keys(steps, stored_orders, "pedido_id", hot_keys),
        deletions.orders,
        "pedido_id",
        hot_keys,
    )

    requested_state = F.col("estado")
    is_edit = has_request_type("editar_pedido")
    is_cancellation = has_request_type("cancelar")
    order_found = F.col("order_found")
    steps = steps.withColumn(
        "order_found", F.col("stored").isNotNull() & is_at_or_before("order_gone_at")
    )

    def rejection_reason(state: Column) -> Column:
        return (
            F.when(
                has_request_type("estado"),
                rules.state_rejection_reason(
                    order_found & F.col("stored.has_customer"), state
                ),
            )
            .when(is_edit, rules.edit_rejection_reason(order_found, state))
            .when(
                is_cancellation, rules.cancellation_rejection_reason(order_found, state)
            )
        )

    # While an order is not cancelled, every valid request applies, so its state is the last one requested.
    sets_state = (
        has_request_type("estado", "editar_pedido")
        & rejection_reason(F.lit(None)).isNull()
    )
    steps = _with_order_history(
        steps, hot_keys, last={"last_set": F.when(sets_state, F.struct("estado"))}
    )
    state_if_not_cancelled = F.when(
        F.col("last_set").isNull(), F.col("stored.estado")
    ).otherwise(F.col("last_set.estado"))
    cancels_order = (sets_state & (requested_state == CANCELLED)) | (
        is_cancellation & ~state_if_not_cancelled.eqNullSafe(DELIVERED)
    )
    reopens_order = sets_state & is_edit & requested_state.isNull()
    steps = _with_order_history(
        steps,
        hot_keys,
        last={"cancelled": F.when(cancels_order, True).when(reopens_order, False)},
    )

    is_cancelled = F.coalesce("cancelled", F.col("stored.estado") == CANCELLED)
    steps = steps.withColumn(
        "estado_anterior",
        F.when(is_cancelled, CANCELLED).otherwise(state_if_not_cancelled),
    )
    steps = steps.withColumn(
        "outcome", rules.outcome(rejection_reason(F.col("estado_anterior")))
    ).drop("last_set", "cancelled")
    new_state = F.when(applied("cancelar"), CANCELLED).when(
        applied("estado", "editar_pedido"), requested_state
    )
    return (
        checkpoint(
            steps.withColumn(
                "estado_nuevo", new_state.otherwise(F.col("estado_anterior"))
            )
        ),
        hot_keys,
    )


def track_order_totals(
    shop: Shop, steps: DataFrame, hot_keys: HotKeys, new_lines: DataFrame
) -> DataFrame:
    """Return every applied order request with the order's state and total before and after it.

    An edit overwrites the total. Adding a line at the current price, or removing one, recomputes it as the sum of
    the order's lines; a line inserted at an explicit price is only included from the next recomputation onward.
    """
    columns = [
        *_REQUEST_HEADER_COLUMNS,
        "pedido_id",
        "stored.total",
        "importe",
        "amount",
        "estado_anterior",
        "estado_nuevo",
    ]
    amounts = new_lines.select(
        "turn", line_amount("cantidad", "precio_unitario").alias("amount")
    )
    additions = (
        steps.filter(has_request_type(*LINE_REQUEST_TYPES))
        .drop("amount")
        .join(amounts, "turn")
    )
    other_changes = steps.filter(
        applied(*STATE_REQUEST_TYPES, "quitar_item") & F.col("order_found")
    )
    recompute_steps = steps.filter(has_request_type("agregar_item", "quitar_item"))
    changes = other_changes.select(*columns).union(additions.select(*columns))
    changes = with_line_sum(changes, shop["items_pedido"], recompute_steps, hot_keys)

    changes = _with_order_history(
        changes, hot_keys, total={"earlier_amounts": F.col("amount")}
    )
    recomputed_total = (
        F.col("ingresos") + coalesce_zero("earlier_amounts") + F.col("amount")
    ).cast(AMOUNT_TYPE)
    new_total = F.when(has_request_type("editar_pedido"), F.col("importe")).when(
        has_request_type("agregar_item", "quitar_item"), recomputed_total
    )
    changes = _with_order_history(changes, hot_keys, last={"last_total": new_total})
    old_total = F.coalesce("last_total", "total")
    changes = changes.withColumns(
        {"total_anterior": old_total, "total_nuevo": F.coalesce(new_total, old_total)}
    )
    return checkpoint(
        changes.select(*_REQUEST_HEADER_COLUMNS, "pedido_id", *audit.CHANGE_COLUMNS)
    )


def _with_order_history(
    steps: DataFrame, hot_keys: HotKeys, **aggregates: dict[str, Column]
) -> DataFrame:
    return with_preceding_aggregates(
        steps, "pedido_id", ["turn"], crowds=hot_keys, **aggregates
    )
