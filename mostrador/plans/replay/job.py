"""Run the replay stages and commit the resulting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.dml import last_per_key
from mostrador.operators.edits import cascade, edit_table, restocking, setting_from
from mostrador.operators.ids import last_used_id
from mostrador.operators.joins import broadcast_if_small, union_all
from mostrador.operators.ranking import with_global_row_number
from mostrador.plans import audit
from mostrador.plans.catalog.changes import (
    DOCUMENT_REQUEST_TYPES,
    decide_documents,
    store_documents,
)
from mostrador.plans.replay.orders import (
    evaluate_state_requests,
    find_deletions,
    track_order_totals,
)
from mostrador.plans.replay.products import (
    evaluate_price_requests,
    evaluate_stock_requests,
    opening_products,
)
from mostrador.plans.replay.turns import (
    LINE_REQUEST_TYPES,
    SHOP_REQUEST_TYPES,
    STATE_REQUEST_TYPES,
    applied,
    has_request_type,
)
from mostrador.plans.requests.rules import APPLIED
from mostrador.session import checkpoint, side_by_side
from mostrador.sources import feed
from mostrador.sources.shop import Shop


def replay_request_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all pending requests of every type in issue order, and report whether each was ``applied``.

    Applied new-line requests also report the product's ``stock_after`` and the order's ``total_after``. The shop's
    tables, the catalogue and the audit log are committed atomically. Rejected requests are written to
    ``solicitudes_rechazadas`` with the reason their single-type job would give, or with ``unknown_kind``.
    """
    shop = Shop(spark, data_dir)
    requests_df = with_global_row_number(
        feed.pending(shop), feed.REQUEST_SORT_COLUMNS, "turn"
    )
    with side_by_side(spark) as submit:
        products_future = submit(opening_products, shop, requests_df)
        catalogue_future = submit(
            decide_documents,
            shop["catalogo"],
            requests_df.filter(has_request_type(*DOCUMENT_REQUEST_TYPES)),
        )
        last_item_id_future = submit(last_used_id, shop, "items_pedido")
        deletions = find_deletions(shop, requests_df)
        order_steps_df, busy_orders = evaluate_state_requests(
            shop, requests_df, deletions
        )
    products_df, (document_steps_df, documents) = (
        products_future.result(),
        catalogue_future.result(),
    )
    stock_steps_df, movements_df = evaluate_stock_requests(
        shop, requests_df, order_steps_df, deletions, products_df
    )
    deleted_products_df = stock_steps_df.filter(applied("borrar_producto")).selectExpr(
        "producto_id", "turn AS retired_at"
    )
    deleted_products_df = broadcast_if_small(deleted_products_df)
    with side_by_side(spark) as submit:
        stock_edit_future = submit(restocking, movements_df, F.col("units"))
        price_steps_df = evaluate_price_requests(
            requests_df, stock_steps_df, products_df, deleted_products_df
        )
        price_edit_future = submit(
            setting_from, _get_final_prices(price_steps_df), "producto_id"
        )
        new_lines_df = checkpoint(_build_priced_lines(stock_steps_df, price_steps_df))
        changes_df = track_order_totals(shop, order_steps_df, busy_orders, new_lines_df)

    step_dfs = (
        order_steps_df.filter(has_request_type(*STATE_REQUEST_TYPES)),
        stock_steps_df,
        price_steps_df.filter(has_request_type("precio")),
        document_steps_df,
    )
    stage_results = [
        df.select("turn", "outcome") for df in (deletions.verdicts(), *step_dfs)
    ]
    stage_results.append(new_lines_df.select("turn", "stock_after"))
    stage_results.append(
        changes_df.filter(has_request_type(*LINE_REQUEST_TYPES)).selectExpr(
            "turn", "total_nuevo AS total_after"
        )
    )
    deleted_ids = {
        "clientes": deletions.customers.select("cliente_id"),
        "pedidos": deletions.orders.select("pedido_id"),
        "items_pedido": deletions.lines.select("item_id"),
        "productos": deleted_products_df.select("producto_id"),
    }
    with shop.revise(out_dir) as revision, side_by_side(spark) as submit:
        outcomes_future = submit(
            checkpoint, _with_replay_results(requests_df, union_all(stage_results))
        )
        store_documents(revision, documents)
        edits_by_table = cascade(shop, deleted_ids)
        edits_by_table["productos"] += (
            stock_edit_future.result(),
            price_edit_future.result(),
        )
        edits_by_table["pedidos"].append(
            setting_from(_get_final_orders(changes_df), "pedido_id")
        )
        for table, edits in edits_by_table.items():
            edit_table(revision, table, *edits)
        retained_lines_df = new_lines_df.filter(F.col("order_gone_at").isNull())
        new_item_id = F.col("turn") + last_item_id_future.result()
        revision.append(
            "items_pedido", retained_lines_df.withColumn("item_id", new_item_id)
        )
        audit.log_changes(revision, changes_df)
        outcomes_df = outcomes_future.result()
        feed.record_outcomes(revision, outcomes_df, APPLIED)
    was_applied = (F.col("outcome") == APPLIED).alias("applied")
    return outcomes_df.select(
        "solicitud_id", "tipo", was_applied, "stock_after", "total_after"
    )


def _with_replay_results(requests_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Join the stage results to the requests on ``turn``.

    A request that no stage handled is marked ``not_found`` (missing target) or ``unknown_kind`` (unrecognised type).
    """
    merged_results_df = results_df.groupBy("turn").agg(
        *(F.max(name).alias(name) for name in results_df.drop("turn").columns)
    )
    default_outcome = F.when(
        has_request_type(*SHOP_REQUEST_TYPES), "not_found"
    ).otherwise("unknown_kind")
    return requests_df.join(merged_results_df, "turn", "left").withColumn(
        "outcome", F.coalesce("outcome", default_outcome)
    )


def _build_priced_lines(
    stock_steps_df: DataFrame, price_steps_df: DataFrame
) -> DataFrame:
    lines_df = stock_steps_df.filter(applied(*LINE_REQUEST_TYPES)).join(
        price_steps_df.select("turn", "precio_nuevo"), "turn", "left"
    )
    unit_price = F.coalesce("precio_nuevo", "importe").alias("precio_unitario")
    return lines_df.select(
        "turn",
        "pedido_id",
        "producto_id",
        "cantidad",
        unit_price,
        "order_gone_at",
        "stock_after",
    )


def _get_final_prices(price_steps_df: DataFrame) -> DataFrame:
    return price_steps_df.groupBy("producto_id").agg(
        F.max_by("precio_nuevo", "turn").alias("precio")
    )


def _get_final_orders(changes_df: DataFrame) -> DataFrame:
    updates_df = changes_df.selectExpr(
        "pedido_id", "turn", "estado_nuevo AS estado", "total_nuevo AS total"
    )
    return last_per_key(updates_df, ["pedido_id"], "turn").drop("turn")
