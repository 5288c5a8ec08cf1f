"""Requests that delete orders, products or customers, cascading to their dependent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.logic import fill_nulls_with_zero
from mostrador.operators.differences import read_unshared_files
from mostrador.operators.edits import Edit, cascade, edit_table
from mostrador.operators.joins import (
    broadcast_if_small,
    with_exists_flag,
    skew_join,
    union_all,
)
from mostrador.operators.validation import IntegrityError, require_empty
from mostrador.plans.common import with_line_totals
from mostrador.plans.requests import rules
from mostrador.session import checkpoint
from mostrador.sources import feed
from mostrador.sources.shop import Revision, Shop

DELETED = "deleted"

# The schema declares no cascading delete from customers to orders, but erasing a customer must delete them too.
CUSTOMER_ORDERS = ("pedidos", "cliente_id")


def _get_deletion_targets(requests: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null requested ids, with a ``known`` flag for those that exist in ``table``."""
    return checkpoint(
        with_exists_flag(requests.select(key).dropna().distinct(), table, key, "known")
    )


def _count_children(
    children: DataFrame, parents: DataFrame, key: str, name: str
) -> DataFrame:
    """Count child rows per parent, omitting parents with none. If ``parents`` is small, the join needs no shuffle."""
    matched_children = skew_join(
        children.select(key), parents.select(key), key, "left_semi"
    )
    return matched_children.groupBy(key).agg(F.count("*").alias(name))


def _publish(
    revision: Revision,
    edits: dict[str, list[Edit]],
    requests: DataFrame,
    outcomes: DataFrame,
) -> None:
    """Rewrite the files that contain deleted rows, and record each request's ``outcome`` from ``outcomes`` by id."""
    for table_name, deletions in edits.items():
        edit_table(revision, table_name, *deletions)
    results = skew_join(requests, outcomes, outcomes.columns[0]).fillna(
        {"outcome": "not_found"}
    )
    feed.record_outcomes(revision, results, DELETED)


def delete_orders_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested orders and all their lines. Fails without publishing if this creates orphaned lines."""
    shop = Shop(spark, data_dir)
    requests = feed.pending(shop, "borrar_pedido")
    lines = shop["items_pedido"]
    targets = _get_deletion_targets(requests, shop["pedidos"], "pedido_id")
    deleted_ids = broadcast_if_small(targets.filter("known").select("pedido_id"))
    with shop.revise(out_dir) as revision:
        edits = cascade(shop, {"pedidos": deleted_ids})
        _publish(
            revision, edits, requests, deleted_ids.withColumn("outcome", F.lit(DELETED))
        )
        if orphan_count := _count_new_orphans(shop, revision):
            raise IntegrityError(
                f"The deletion would leave {orphan_count} more lines without an order."
            )
    return with_line_totals(
        targets, skew_join(lines, deleted_ids, "pedido_id", "left_semi")
    ).select(
        "pedido_id",
        F.col("known").alias("deleted"),
        F.col("line_count").alias("lines_deleted"),
        F.col("ingresos").alias("amount_deleted"),
    )


def _count_new_orphans(before: Shop, after: Shop) -> int:
    """Count the lines in ``after`` whose order was deleted. Only the rewritten order files need to be compared."""
    old_ids, new_ids = (
        df.select("pedido_id") for df in read_unshared_files(before, after, "pedidos")
    )
    deleted_ids = broadcast_if_small(old_ids.join(new_ids, "pedido_id", "left_anti"))
    return skew_join(
        after["items_pedido"], deleted_ids, "pedido_id", "left_semi"
    ).count()


def delete_products_restricted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested products and their attributes, rejecting products that order lines reference."""
    shop = Shop(spark, data_dir)
    requests = feed.pending(shop, "borrar_producto")
    targets = _get_deletion_targets(requests, shop["productos"], "producto_id")
    blocking_counts = _count_children(
        shop["items_pedido"], targets.filter("known"), "producto_id", "blocking_lines"
    )
    outcome = rules.outcome(
        rules.product_deletion_rejection_reason(
            F.col("known"), F.col("blocking_lines")
        ),
        DELETED,
    )
    outcomes = checkpoint(
        targets.join(blocking_counts, "producto_id", "left").withColumn(
            "outcome", outcome
        )
    )
    deleted_ids = broadcast_if_small(
        outcomes.filter(F.col("outcome") == DELETED).select("producto_id")
    )
    with shop.revise(out_dir) as revision:
        edits = cascade(shop, {"productos": deleted_ids})
        _publish(revision, edits, requests, outcomes.select("producto_id", "outcome"))
    attribute_counts = _count_children(
        shop["producto_atributos"], deleted_ids, "producto_id", "attributes_deleted"
    )
    return outcomes.join(attribute_counts, "producto_id", "left").select(
        "producto_id",
        "outcome",
        *fill_nulls_with_zero("blocking_lines", "attributes_deleted"),
    )


def erase_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hard-delete the requested customers: accounts, addresses, orders and order lines.

    The output tables are checked for remaining references before they are published. The input and all earlier
    versions still contain the data and must be purged separately.
    """
    shop = Shop(spark, data_dir)
    requests = feed.pending(shop, "borrar_cliente")
    targets = _get_deletion_targets(requests, shop["clientes"], "cliente_id")
    erased_ids = broadcast_if_small(targets.filter("known").select("cliente_id"))
    with shop.revise(out_dir) as revision:
        edits = cascade(shop, {"clientes": erased_ids}, also=[CUSTOMER_ORDERS])
        _publish(
            revision, edits, requests, erased_ids.withColumn("outcome", F.lit(DELETED))
        )
        orders = checkpoint(
            skew_join(
                shop["pedidos"].select("pedido_id", "cliente_id"),
                erased_ids,
                "cliente_id",
                "left_semi",
            )
        )
        order_ids = broadcast_if_small(orders.select("pedido_id"))
        require_empty(
            _count_remaining_references(revision, erased_ids, order_ids),
            "Rows of erased customers remain",
        )

    order_counts = (
        with_line_totals(
            orders, skew_join(shop["items_pedido"], order_ids, "pedido_id", "left_semi")
        )
        .groupBy("cliente_id")
        .agg(
            F.count("*").alias("orders_deleted"),
            F.sum("line_count").alias("lines_deleted"),
        )
    )
    address_counts = _count_children(
        shop["direcciones"], erased_ids, "cliente_id", "addresses_deleted"
    )
    return (
        targets.join(order_counts, "cliente_id", "left")
        .join(address_counts, "cliente_id", "left")
        .select(
            "cliente_id",
            F.col("known").alias("erased"),
            *fill_nulls_with_zero(
                "orders_deleted", "lines_deleted", "addresses_deleted"
            ),
        )
    )


def _count_remaining_references(
    revision: Revision, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    checks = [
        (table, "cliente_id", customers)
        for table in ("clientes", "direcciones", "pedidos")
    ]
    checks.append(("items_pedido", "pedido_id", orders))
    return union_all(
        _count_children(revision[table], ids, key, "rows").withColumn(
            "table_name", F.lit(table)
        )
        for table, key, ids in checks
    )
