"""Streaming jobs for write requests, whose effects depend on the order in which they were issued."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.logic import first_matching_name
from mostrador.operators.key_ranges import filter_by_keys
from mostrador.operators.ledger import allocate_stock
from mostrador.operators.segments import upsert
from mostrador.plans import audit
from mostrador.plans.requests.lines import with_references
from mostrador.plans.requests.orders import evaluate_edits
from mostrador.plans.requests.rules import APPLIED, is_malformed_line
from mostrador.session import checkpoint
from mostrador.sources import feed
from mostrador.sources.shop import Revision, Shop
from mostrador.sources.tables import Table
from mostrador.streaming import journal
from mostrador.streaming.journal import KeyedState
from mostrador.streaming.runner import BatchHandler, process_available_batches

EDITED_ORDERS = KeyedState(
    journal="ediciones",
    table="pedidos_editados",
    key="pedido_id",
    state=("estado", "total"),
    counters=("applied", "refused", "logged"),
)
EDIT_LOG_TABLE = "ediciones_log"

STOCK_LEVELS = KeyedState(
    journal="lineas_nuevas",
    table="existencias",
    key="producto_id",
    state=("stock",),
    counters=("accepted", "refused", "units_taken"),
)
INVALID_LINES_TABLE = "lineas_rechazadas"


def stream_order_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the status, total and audit log of edited orders from the stream of edits.

    Applies the same rules as ``audit_order_updates``. A late edit also corrects subsequent log entries.
    """
    shop = Shop(spark, data_dir)

    def process_batch(requests_df: DataFrame, revision: Revision) -> None:
        new_requests_df = journal.append_new_requests(
            revision, EDITED_ORDERS.journal, requests_df.distinct()
        )
        restart_points_df = EDITED_ORDERS.restart_points(
            revision, new_requests_df, shop["pedidos"]
        )
        edits_df = EDITED_ORDERS.history(revision, restart_points_df).withColumn(
            "stored", F.struct("start.estado", "start.total")
        )
        evaluated_df = checkpoint(evaluate_edits(edits_df))
        _rewrite_edit_log(revision, evaluated_df)
        is_applied = F.col("outcome") == APPLIED
        state_exprs = dict(estado=F.col("estado_nuevo"), total=F.col("total_nuevo"))
        counter_exprs = dict(
            applied=is_applied, refused=~is_applied, logged=audit.is_auditable_change()
        )
        EDITED_ORDERS.store(revision, evaluated_df, state_exprs | counter_exprs)

    output = _process_request_stream(
        "order_audit", shop, "editar_pedido", process_batch, out_dir, files_per_batch
    )
    return output[EDITED_ORDERS.table].drop("settled", "since")


def stream_stock_levels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update product stock from the stream of new order lines, rejecting those that exceed it.

    Lines that are malformed or reference an unknown order or product are quarantined in ``lineas_rechazadas``.
    """
    shop = Shop(spark, data_dir)
    products_df = shop["productos"].withColumn("stock", F.col("stock").cast("bigint"))

    def process_batch(requests_df: DataFrame, revision: Revision) -> None:
        rejection_reason = first_matching_name(
            bad_value=is_malformed_line(), unknown_reference=F.col("orphan")
        )
        referenced_dfs = filter_by_keys(
            shop["pedidos"], requests_df, "pedido_id"
        ), filter_by_keys(products_df, requests_df, "producto_id")
        validated_df = with_references(
            requests_df.distinct(), *referenced_dfs
        ).withColumn("outcome", rejection_reason)
        validated_df = checkpoint(validated_df.drop("stock", "orphan"))
        new_requests_df = journal.append_new_requests(
            revision,
            STOCK_LEVELS.journal,
            validated_df.filter("outcome IS NULL").drop("outcome"),
        )
        restart_points_df = STOCK_LEVELS.restart_points(
            revision, new_requests_df, products_df
        )
        lines_df = STOCK_LEVELS.history(revision, restart_points_df).withColumn(
            "stock", F.col("start.stock")
        )
        is_fulfilled = F.col("served")
        counter_exprs = dict(
            accepted=is_fulfilled,
            refused=~is_fulfilled,
            units_taken=F.when(is_fulfilled, F.col("cantidad")),
        )
        allocated_df = allocate_stock(lines_df, F.lit(True), feed.REQUEST_SORT_COLUMNS)
        STOCK_LEVELS.store(
            revision, allocated_df, dict(counter_exprs, stock=F.col("stock_left"))
        )
        journal.append_new_requests(
            revision, INVALID_LINES_TABLE, validated_df.filter("outcome IS NOT NULL")
        )

    stock_levels_df = _process_request_stream(
        "stock_levels", shop, "insertar_item", process_batch, out_dir, files_per_batch
    )[STOCK_LEVELS.table]
    return stock_levels_df.selectExpr(
        "producto_id",
        "stock + units_taken AS stock_before",
        *STOCK_LEVELS.counters,
        "stock AS stock_after",
    )


def _process_request_stream(
    stream_name: str,
    shop: Shop,
    request_kind: str,
    batch_handler: BatchHandler,
    out_dir: str | None,
    files_per_batch: int | None,
) -> Shop:
    def filter_requests(requests_df: DataFrame) -> DataFrame:
        return feed.filter_by_kind(requests_df, request_kind)

    return process_available_batches(
        stream_name,
        shop,
        "solicitudes",
        batch_handler,
        out_dir,
        narrow=filter_requests,
        files_per_batch=files_per_batch,
    )


def _rewrite_edit_log(revision: Revision, evaluated_df: DataFrame) -> None:
    """Replace each order's log entries from its earliest new edit onward with recomputed ones, which may be fewer."""
    edits_df = evaluated_df.filter(F.col("emitida_en") >= F.col("first"))
    log_entries_df = edits_df.filter(audit.is_auditable_change()).select(
        "solicitud_id",
        "pedido_id",
        *audit.CHANGE_COLUMNS,
        F.col("emitida_en").alias("modificado_en"),
    )
    upsert(
        revision,
        EDIT_LOG_TABLE,
        log_entries_df,
        Table({}, segment_key="solicitud_id"),
        keys=edits_df,
    )
