"""Enforce the declared constraints on the live tables by quarantining the rows that violate them."""

from __future__ import annotations

from collections.abc import Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.logic import any_of, first_matching_name
from mostrador.operators.joins import skew_join, union_all
from mostrador.operators.sieves import build_semi_join_filter
from mostrador.operators.validation import violates_rules
from mostrador.session import checkpoint
from mostrador.sources.schemas import NORMALIZED_TABLES
from mostrador.sources.shop import Shop
from mostrador.sources.tables import Rule, Table

RULE_SUMMARY_TABLE = "resumen_de_reglas"


def enforce_store_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the six live tables without invalid rows or their dependent rows, and list the rejected rows.

    ``reason`` is the first match among ``missing_value``, ``too_long``, ``bad_value``, ``duplicate`` (of a valid row
    with a lower id), ``unknown_parent`` and ``rejected_parent``. Rejections cascade from parent to child only.
    Rejected rows are appended in full to ``<table>_apartados``, and ``resumen_de_reglas`` holds the kept and
    rejected row counts.
    """
    shop = Shop(spark, data_dir)
    dependencies = {
        name: {rule.parent for rule in table.rules if rule.parent}
        for name, table in NORMALIZED_TABLES.items()
    }
    validated: dict[str, DataFrame] = {}
    with shop.revise(out_dir) as revision:
        for name in TopologicalSorter(dependencies).static_order():
            validated[name] = checkpoint(
                _with_rejection_reason(shop[name], NORMALIZED_TABLES[name], validated)
            )
            revision.replace(
                name, validated[name].filter("reason IS NULL").drop("reason")
            )
            revision.append(
                f"{name}_apartados", validated[name].filter("reason IS NOT NULL")
            )
        count_columns = F.count_if(F.isnull("reason")).alias("kept"), F.count(
            "reason"
        ).alias("rejected")
        summaries = (
            df.agg(F.lit(name).alias("table_name"), *count_columns)
            for name, df in validated.items()
        )
        revision.replace(RULE_SUMMARY_TABLE, union_all(summaries))
    results = (
        df.select(F.lit(name), NORMALIZED_TABLES[name].id_column, "reason")
        for name, df in validated.items()
    )
    return union_all(
        df.toDF("table_name", "row_id", "reason") for df in results
    ).filter("reason IS NOT NULL")


def _with_rejection_reason(
    df: DataFrame, table: Table, parent_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Add a ``reason`` column. Possible violations are found from key columns alone, and only those rows are joined."""
    rejection_reason = first_matching_name(
        missing_value=violates_rules(table, "key") | violates_rules(table, "required"),
        too_long=violates_rules(table, "length"),
        bad_value=violates_rules(table, "check"),
    )
    flagged = df.withColumn("reason", rejection_reason)
    for rule in (rule for rule in table.rules if rule.name == "unique"):
        flagged = _flag_duplicates(flagged, rule, table.id_column)
    if foreign_keys := [rule for rule in table.rules if rule.parent]:
        flagged = _flag_orphans(flagged, foreign_keys, parent_dfs)
    return flagged.select(*df.columns, "reason")


def _flag_duplicates(df: DataFrame, rule: Rule, id_column: str) -> DataFrame:
    hashed = df.withColumn("_value", F.struct(*map(F.expr, rule.unique_on))).withColumn(
        "_hash", F.xxhash64("_value")
    )
    is_candidate = build_semi_join_filter(
        hashed, checkpoint(hashed.groupBy("_hash").count().filter("count > 1")), "_hash"
    )
    candidates = hashed.filter(is_candidate)
    min_valid_ids = (
        candidates.filter("reason IS NULL")
        .groupBy("_value")
        .agg(F.min(id_column).alias("_owner"))
    )
    candidates = _flag_rejections(
        skew_join(candidates, min_valid_ids, "_value"),
        duplicate=F.col("_owner") < F.col(id_column),
    )
    return union_all(
        subset.select(*df.columns)
        for subset in (hashed.filter(~is_candidate), candidates)
    )


def _flag_orphans(
    df: DataFrame, foreign_keys: Sequence[Rule], parent_dfs: dict[str, DataFrame]
) -> DataFrame:
    parent_keys, key_filters = {}, {}
    for rule in foreign_keys:
        parent_id = F.col(NORMALIZED_TABLES[rule.parent].id_column).alias(rule.column)
        parent_keys[rule.column] = parent_dfs[rule.parent].select(
            parent_id, F.isnotnull("reason").alias("rejected")
        )
        key_filters[rule.column] = build_semi_join_filter(
            df,
            _find_suspect_keys(df, parent_keys[rule.column], rule.column),
            rule.column,
        )

    is_candidate = any_of(
        F.isnotnull(column) & key_filter for column, key_filter in key_filters.items()
    )
    candidates = df.filter(is_candidate)
    unknown_conditions = []
    rejected_conditions = []
    for column, key_filter in key_filters.items():
        rejected_column = f"_{column}_rejected"
        candidates = skew_join(
            candidates,
            parent_keys[column].filter(key_filter).toDF(column, rejected_column),
            column,
        )
        unknown_conditions.append(
            F.isnotnull(column) & key_filter & F.isnull(rejected_column)
        )
        rejected_conditions.append(F.col(rejected_column))
    candidates = _flag_rejections(
        candidates,
        unknown_parent=any_of(unknown_conditions),
        rejected_parent=any_of(rejected_conditions),
    )
    return union_all([df.filter(~is_candidate), candidates.select(*df.columns)])


def _find_suspect_keys(df: DataFrame, parent_keys: DataFrame, column: str) -> DataFrame:
    """Return the keys in ``df`` or ``parent_keys`` whose parent row is missing, duplicated or rejected."""
    grouped = (
        union_all([df.select(column), parent_keys])
        .dropna(subset=column)
        .groupBy(column)
    )
    key_stats = grouped.agg(
        F.count("rejected").alias("found"), F.bool_or("rejected").alias("rejected")
    )
    return checkpoint(key_stats.filter("found != 1 OR rejected").select(column))


def _flag_rejections(df: DataFrame, **reasons: Column) -> DataFrame:
    return df.withColumn("reason", F.coalesce("reason", first_matching_name(**reasons)))
