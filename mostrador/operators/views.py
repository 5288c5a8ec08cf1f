"""Register temporary views and check whether they are updatable."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def resolve_updatable_view(view_name: str, base_df: DataFrame) -> DataFrame:
    """Return the view as a DataFrame, or raise ``ValueError`` if ``base_df`` cannot be updated through it.

    An update is unambiguous only if each view row maps to exactly one base table row, so the view may filter, sort
    and select columns, but not join, aggregate or derive columns.
    """
    view_df = base_df.sparkSession.table(view_name)
    root = node = view_df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter", "Sort"):
        node = node.child()
    is_simple_view = node.nodeName() == "LogicalRelation" and root.outputSet().subsetOf(
        node.outputSet()
    )
    if not is_simple_view or set(view_df.inputFiles()) != set(base_df.inputFiles()):
        raise ValueError(
            f"The view {view_name} cannot take edits: it is not a plain selection from the edited table."
        )
    return view_df
