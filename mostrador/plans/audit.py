"""The audit log of order changes, ``pedidos_log``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.domain import CANCELLED
from mostrador.functions.logic import is_true
from mostrador.operators.ids import last_used_id, with_new_ids
from mostrador.sources.feed import REQUEST_SORT_COLUMNS
from mostrador.sources.shop import Revision

CHANGE_COLUMNS = ("estado_anterior", "estado_nuevo", "total_anterior", "total_nuevo")


def is_auditable_change() -> Column:
    """Return whether the order's total or state changed. A change only to or from a null state does not count."""
    return is_true(
        F.expr("total_anterior != total_nuevo OR estado_anterior != estado_nuevo")
    )


def is_reactivation(old_state: Column, new_state: Column) -> Column:
    """Return whether a change moves a cancelled order to another state. Setting the state to null does not count."""
    return is_true((old_state == CANCELLED) & (new_state != CANCELLED))


def log_changes(
    revision: Revision,
    changes_df: DataFrame,
    at: Column | None = None,
    order: Sequence[str] = REQUEST_SORT_COLUMNS,
) -> DataFrame:
    """Append the auditable changes to the log with timestamp ``at`` (default: request time) and return the entries.

    Log ids are assigned in ``order``. If ``changes_df`` has a 1-based ``turn`` column, ids are derived from it instead,
    which avoids another sort.
    """
    auditable_df = changes_df.filter(is_auditable_change()).withColumn(
        "modificado_en", F.col("emitida_en") if at is None else at
    )
    if "turn" in changes_df.columns:
        entries_df = auditable_df.withColumn(
            "log_id", F.col("turn") + last_used_id(revision, "pedidos_log")
        )
    else:
        entries_df = with_new_ids(auditable_df, revision, "pedidos_log", order)
    revision.append("pedidos_log", entries_df)
    return entries_df
