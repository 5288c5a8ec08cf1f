"""Requests that add or remove order lines, with their effect on stock and order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.logic import first_matching_name, is_true, coalesce_zero
from mostrador.functions.money import AMOUNT_TYPE, line_amount
from mostrador.operators.edits import (
    make_delete_keys_edit,
    edit_table,
    restocking,
    setting_from,
)
from mostrador.operators.ids import last_used_id, with_new_ids
from mostrador.operators.joins import (
    broadcast_if_small,
    with_exists_flag,
    skew_join,
    union_all,
)
from mostrador.operators.ledger import allocate_stock
from mostrador.operators.ranking import with_global_row_number
from mostrador.operators.sequences import (
    HotKeys,
    join_with_hot_keys,
    with_preceding_aggregates,
)
from mostrador.operators.sieves import prefilter_by_keys
from mostrador.operators.validation import require_empty
from mostrador.plans import audit
from mostrador.plans.common import aggregate_line_totals
from mostrador.plans.requests import rules
from mostrador.session import checkpoint
from mostrador.sources import feed
from mostrador.sources.feed import REQUEST_SORT_COLUMNS
from mostrador.sources.shop import Shop


def with_references(
    requests: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the product's ``stock`` and an ``orphan`` flag, set when the order or the product does not exist."""
    products = products.select(
        "producto_id", "stock", F.lit(True).alias("product_known")
    )
    joined = skew_join(
        with_exists_flag(requests, orders, "pedido_id", "order_known"),
        products,
        "producto_id",
    )
    is_orphan = ~is_true(F.col("order_known") & F.col("product_known"))
    return joined.select(*requests.columns, "stock", is_orphan.alias("orphan"))


def with_line_sum(
    df: DataFrame, lines: DataFrame, orders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``ingresos``, the sum of the order's ``lines``. Only the lines of ``orders`` are shuffled and aggregated."""
    order_ids = broadcast_if_small(orders.select("pedido_id").distinct())
    order_lines = skew_join(
        prefilter_by_keys(lines, order_ids, "pedido_id"),
        order_ids,
        "pedido_id",
        "left_semi",
    )
    totals = aggregate_line_totals(order_lines, "pedido_id").select(
        "pedido_id", "ingresos"
    )
    return join_with_hot_keys(df, totals, "pedido_id", hot_keys).withColumn(
        "ingresos", coalesce_zero("ingresos")
    )


def add_order_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add products to open orders at the current price, subject to available stock.

    Requests are processed in order. A rejected request consumes no stock, so a later, smaller one may still succeed.
    Each accepted line resets its order's total to the sum of the order's lines, and the change is logged.
    """
    shop = Shop(spark, data_dir)
    orders = shop["pedidos"]
    products = shop["productos"]
    stored_orders = orders.select(
        "pedido_id",
        F.col("estado").alias("stored_state"),
        F.col("total").alias("stored_total"),
    )
    active_products = products.filter("activo").select(
        "producto_id", F.col("precio").alias("precio_unitario"), "stock"
    )
    requests = skew_join(
        skew_join(feed.pending(shop, "agregar_item"), stored_orders, "pedido_id"),
        active_products,
        "producto_id",
    )
    rejection_reason = rules.addition_rejection_reason(
        F.col("stored_total").isNotNull(),
        F.col("stored_state"),
        F.col("precio_unitario").isNotNull(),
    )
    validated = checkpoint(requests.withColumn("outcome", rejection_reason))
    allocated = allocate_stock(
        validated.filter("outcome IS NULL"), F.lit(True), REQUEST_SORT_COLUMNS
    )
    allocated = checkpoint(
        allocated.withColumn(
            "outcome", first_matching_name("accepted", no_stock=~F.col("served"))
        )
    )
    results = union_all([allocated, validated.filter("outcome IS NOT NULL")])
    accepted = allocated.filter("served").withColumn(
        "subtotal", line_amount("cantidad", "precio_unitario")
    )

    with shop.revise(out_dir) as revision:
        feed.record_outcomes(revision, results, "accepted")
        edit_table(revision, "productos", restocking(accepted, -F.col("cantidad")))
        lines = with_global_row_number(
            _with_running_totals(accepted, shop["items_pedido"]),
            REQUEST_SORT_COLUMNS,
            "turn",
        )
        revision.append(
            "items_pedido",
            lines.withColumn(
                "item_id", F.col("turn") + last_used_id(shop, "items_pedido")
            ),
        )
        audit.log_changes(revision, lines)
        final_totals = lines.groupBy("pedido_id").agg(
            F.max_by("total_nuevo", "turn").alias("total")
        )
        edit_table(revision, "pedidos", setting_from(final_totals, "pedido_id"))
    rejected = results.filter("outcome != 'accepted'").select(
        "solicitud_id", "pedido_id", "producto_id", "outcome"
    )
    return union_all([rejected, lines]).select(
        *rejected.columns,
        "precio_unitario",
        "subtotal",
        F.col("stock_left").alias("stock_after"),
        F.col("total_nuevo").alias("total_after"),
    )


def _with_running_totals(new_lines: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Add the audit columns: the order's state and total before and after each new line."""
    with_base_total = with_line_sum(new_lines, stored_lines, new_lines)
    with_running_sum = with_preceding_aggregates(
        with_base_total,
        "pedido_id",
        REQUEST_SORT_COLUMNS,
        total={"added_before": F.col("subtotal")},
    )
    return with_running_sum.withColumns(
        {
            "estado_anterior": F.col("stored_state"),
            "estado_nuevo": F.col("stored_state"),
            "total_anterior": F.coalesce(
                F.col("ingresos") + F.col("added_before"), "stored_total"
            ).cast(AMOUNT_TYPE),
            "total_nuevo": (
                F.col("ingresos") + coalesce_zero("added_before") + F.col("subtotal")
            ).cast(AMOUNT_TYPE),
        }
    )


def insert_items_checked(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Insert priced order lines in request order and decrement stock, rejecting lines that exceed the remaining stock.

    Stock is checked first, as it would be in a trigger, then values, then foreign keys. Order totals are not updated.
    With ``strict``, a single rejection fails the whole batch.
    """
    shop = Shop(spark, data_dir)
    requests = with_references(
        feed.pending(shop, "insertar_item"), shop["pedidos"], shop["productos"]
    )
    references_exist = ~F.col("orphan")
    outcome = first_matching_name(
        rules.insertion_rejection_reason(references_exist, F.col("stock_left")),
        inserted=F.col("served"),
    )
    allocated = allocate_stock(
        requests,
        rules.insertion_rejection_reason(references_exist).isNull(),
        REQUEST_SORT_COLUMNS,
    )
    results = checkpoint(allocated.withColumn("outcome", outcome))
    if strict:
        require_empty(
            results.filter("NOT served").select("solicitud_id", "outcome"),
            "The batch has refused lines",
        )
    inserted = results.filter("served").withColumnRenamed("importe", "precio_unitario")
    with shop.revise(out_dir) as revision:
        feed.record_outcomes(revision, results, "inserted")
        edit_table(revision, "productos", restocking(inserted, -F.col("cantidad")))
        revision.append(
            "items_pedido",
            with_new_ids(inserted, shop, "items_pedido", REQUEST_SORT_COLUMNS),
        )
    return results.select(
        "solicitud_id",
        "producto_id",
        "outcome",
        F.col("stock_left").alias("stock_after"),
    )


def bulk_load_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append lines to a copy of ``items_pedido`` without stock or foreign key checks, and flag orphaned lines.

    Only malformed lines are rejected. Stock and order totals are not updated.
    """
    shop = Shop(spark, data_dir)
    with shop.revise(out_dir) as revision:
        revision.replace("items_pedido", shop["items_pedido"])
        requests = feed.pending(shop, "insertar_item")
        results = checkpoint(
            requests.withColumn(
                "outcome",
                first_matching_name("loaded", bad_value=rules.is_malformed_line()),
            )
        )
        feed.record_outcomes(revision, results, "loaded")
        loaded = with_references(
            results.filter("outcome = 'loaded'"), shop["pedidos"], shop["productos"]
        )
        lines = with_new_ids(loaded, shop, "items_pedido", REQUEST_SORT_COLUMNS).select(
            "solicitud_id",
            "item_id",
            "pedido_id",
            "producto_id",
            "cantidad",
            F.col("importe").alias("precio_unitario"),
            line_amount("cantidad", "importe").alias("subtotal"),
            "orphan",
        )
        revision.append("items_pedido", lines)
    return lines


def remove_order_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested lines, restock their units and recompute their orders' totals.

    Returns the removed lines with the product stock and order total after all removals.
    """
    shop = Shop(spark, data_dir)
    lines = shop["items_pedido"]
    requests = checkpoint(feed.pending(shop, "quitar_item"))
    requested_ids = broadcast_if_small(requests.select("item_id").distinct())
    removed = checkpoint(lines.join(requested_ids, "item_id", "left_semi"))
    remaining = lines.join(requested_ids, "item_id", "left_anti")
    outcome = first_matching_name("not_found", removed=F.col("found"))
    results = with_exists_flag(requests, removed, "item_id", "found").withColumn(
        "outcome", outcome
    )
    with shop.revise(out_dir) as revision:
        edit_table(
            revision, "items_pedido", make_delete_keys_edit(requested_ids, "item_id")
        )
        feed.record_outcomes(revision, results, "removed")
        edit_table(revision, "productos", restocking(removed, F.col("cantidad")))
        totals = with_line_sum(
            removed.select("pedido_id").distinct(), remaining, removed
        ).toDF("pedido_id", "total")
        edit_table(revision, "pedidos", setting_from(totals, "pedido_id"))
    new_stock = revision["productos"].select(
        "producto_id", F.col("stock").alias("stock_after")
    )
    new_totals = revision["pedidos"].select(
        "pedido_id", F.col("total").alias("total_after")
    )
    return skew_join(
        skew_join(removed, new_stock, "producto_id"), new_totals, "pedido_id"
    ).select(
        "item_id", "pedido_id", "producto_id", "cantidad", "stock_after", "total_after"
    )
