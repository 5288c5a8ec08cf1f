"""Apply the shop's change rules retroactively by diffing two stored versions of its tables.

The earlier version is ``version`` of ``data_dir``, and the later one is ``later_version`` of ``later_dir``. An omitted
version defaults to the directory's latest, and ``later_dir`` defaults to ``data_dir``. If all three are omitted,
the later version is first built from the pending requests, in a subdirectory of ``out_dir``.
"""

from __future__ import annotations

from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import NOW
from mostrador.functions.dates import moment
from mostrador.functions.logic import first_matching_name
from mostrador.operators.differences import diff_table_versions
from mostrador.operators.dml import last_per_key, filter_new_rows, update_from
from mostrador.operators.joins import broadcast_if_small, union_all
from mostrador.operators.price_guard import exceeds_max_price_drop
from mostrador.plans import audit
from mostrador.plans.requests.products import guard_price_changes
from mostrador.session import checkpoint, resolve_output_dir
from mostrador.sources import feed
from mostrador.sources.shop import Shop

UNCHECKED_ORDERS = "con_ediciones"
GUARDED_PRICES = "con_precios"

_LOGGED_COMPARISONS_KEY = "logged_comparisons"


def diff_orders(earlier: Shop, later: Shop) -> DataFrame:
    """Return the orders that were inserted, deleted or had their state or total updated, with old and new values.

    A change is flagged ``audited`` unless it is only to or from null, and ``reactivated`` if it moves a cancelled
    order to another state.
    """
    change_kind = first_matching_name(
        "update", insert=F.col("old").isNull(), delete=F.col("new").isNull()
    )
    value_cols = map(F.col, ("old.estado", "new.estado", "old.total", "new.total"))
    changes_df = diff_table_versions(earlier, later, "pedidos", "estado", "total")
    changes_df = changes_df.withColumns(
        {"change_kind": change_kind, **dict(zip(audit.CHANGE_COLUMNS, value_cols))}
    ).drop("old", "new")
    is_reactivated = audit.is_reactivation(
        F.col("estado_anterior"), F.col("estado_nuevo")
    )
    return changes_df.withColumns(
        {"audited": audit.is_auditable_change(), "reactivated": is_reactivated}
    )


def find_price_drops(earlier: Shop, later: Shop) -> DataFrame:
    """Return the products present in both versions whose price dropped, flagging drops above 50% as ``over_half``."""
    price_drops_df = diff_table_versions(
        earlier, later, "productos", "nombre", "precio"
    ).filter("new.precio < old.precio")
    old_price = F.col("old.precio")
    new_price = F.col("new.precio")
    return price_drops_df.select(
        "producto_id",
        "old.nombre",
        old_price.alias("precio_anterior"),
        new_price.alias("precio_nuevo"),
        exceeds_max_price_drop(old_price, new_price).alias("over_half"),
    )


def order_changes_between(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    version: int | None = None,
    later_dir: str | None = None,
    later_version: int | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Return the orders that differ between two versions, and idempotently append audited changes to ``pedidos_log``.

    By default, the later version is built by applying each order's latest edit or deletion without validation.
    The live orders are never modified.
    """
    earlier = Shop(spark, data_dir, version)
    output_dir = resolve_output_dir(spark, out_dir)
    if (version, later_dir, later_version) == (None, None, None):
        _apply_edits_unchecked(earlier, later_dir := f"{output_dir}/{UNCHECKED_ORDERS}")
    changes_df = checkpoint(
        diff_orders(earlier, Shop(spark, later_dir or data_dir, later_version))
    )
    output_shop = Shop(spark, output_dir)
    _log_changes_idempotently(
        output_shop if output_shop.version else Shop(spark, data_dir),
        output_dir,
        earlier,
        changes_df.filter("audited"),
        now,
    )
    return changes_df


def price_drops_between(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    version: int | None = None,
    later_dir: str | None = None,
    later_version: int | None = None,
) -> DataFrame:
    """Return the price drops between two versions, flagging those above 50%.

    By default, the later version is the output of ``guard_price_changes``, where individually allowed drops can
    still add up to more than 50%.
    """
    if (version, later_dir, later_version) == (None, None, None):
        guard_price_changes(
            spark,
            data_dir,
            later_dir := f"{resolve_output_dir(spark, out_dir)}/{GUARDED_PRICES}",
        )
    return find_price_drops(
        Shop(spark, data_dir, version),
        Shop(spark, later_dir or data_dir, later_version),
    )


def _apply_edits_unchecked(shop: Shop, out_dir: str) -> None:
    """Upsert or delete each order according to its latest request, without validation, and commit the full table."""
    orders_df = shop["pedidos"]
    requests_df = feed.pending(shop, "editar_pedido", "borrar_pedido").dropna(
        subset="pedido_id"
    )
    latest_df = last_per_key(
        requests_df, ["pedido_id"], F.struct(*feed.REQUEST_SORT_COLUMNS)
    )
    latest_df = broadcast_if_small(
        latest_df.selectExpr(
            "pedido_id", "estado", "importe total", "tipo = 'borrar_pedido' gone"
        )
    )
    updated_df = update_from(
        orders_df.withColumn("gone", F.lit(False)), latest_df, "pedido_id"
    )
    inserted_df = filter_new_rows(
        orders_df.join(latest_df, "pedido_id", "left_semi"), latest_df, ["pedido_id"]
    )
    with shop.revise(out_dir) as revision:
        revision.replace(
            "pedidos",
            union_all([updated_df, inserted_df]).filter("NOT gone").drop("gone"),
        )


def _log_changes_idempotently(
    shop: Shop, out_dir: str, earlier: Shop, changes_df: DataFrame, now: datetime
) -> None:
    """Append the changes to the audit log unless this comparison has already been logged.

    The idempotency key hashes the earlier version's order paths and the changes found. It is committed atomically
    with the log entries.
    """
    row_hash = F.xxhash64(
        "pedido_id", *audit.CHANGE_COLUMNS, *map(F.isnull, audit.CHANGE_COLUMNS)
    )
    row_count, checksum = changes_df.agg(F.count("*"), F.bit_xor(row_hash)).first()
    idempotency_key = sha256(
        f"{earlier.paths('pedidos')} {row_count} {checksum}".encode()
    ).hexdigest()
    if idempotency_key not in (
        logged_keys := shop.notes.get(_LOGGED_COMPARISONS_KEY, [])
    ):
        with shop.revise(out_dir) as revision:
            audit.log_changes(revision, changes_df, at=moment(now), order=["pedido_id"])
            revision.notes[_LOGGED_COMPARISONS_KEY] = [*logged_keys, idempotency_key]
