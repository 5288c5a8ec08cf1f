"""Find the rows that violate a table's integrity rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.logic import any_of
from mostrador.operators.joins import skew_join, union_all
from mostrador.session import checkpoint
from mostrador.sources.shop import Shop
from mostrador.sources.tables import Rule, Table


class IntegrityError(Exception):
    """Raised when the data violates a rule that the job enforces. Nothing has been published."""


def require_empty(df: DataFrame, message: str) -> None:
    """Raise ``IntegrityError`` with a sample row if ``df`` is not empty."""
    sample_rows = df.head(1)
    if sample_rows:
        raise IntegrityError(f"{message}, for example {sample_rows[0].asDict()}")


def require_same_rows(left_df: DataFrame, right_df: DataFrame, message: str) -> None:
    """Raise ``IntegrityError`` with a sample row unless both DataFrames have the same rows, counting duplicates."""
    signed_df = union_all(
        df.withColumn("surplus", F.lit(sign))
        for df, sign in ((left_df, 1), (right_df, -1))
    )
    require_empty(
        signed_df.groupBy(*left_df.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0"),
        message,
    )


def violates_rules(table: Table, rule_name: str) -> Column:
    """Return whether a row fails the condition of any table rule named ``rule_name``, such as ``length``."""
    return any_of(
        ~F.expr(rule.condition) for rule in table.rules if rule.name == rule_name
    )


def violations(df: DataFrame, rules: Sequence[Rule], shop: Shop) -> DataFrame:
    """Return each row once per rule that it violates, labelled with ``column_name`` and ``rule_name``.

    All row-level checks run in a single scan. Foreign keys are checked against the parent tables in ``shop``.
    """
    violation_dfs = [_with_rule_labels(df.limit(0), Rule("", ""))]
    check_rules = [rule for rule in rules if rule.condition]
    if check_rules:
        violation_dfs.append(_find_check_violations(df, check_rules))
    violation_dfs += [
        _with_rule_labels(_find_duplicate_rows(df, rule.unique_on), rule)
        for rule in rules
        if rule.unique_on
    ]
    violation_dfs += [
        _with_rule_labels(find_orphans(df, rule.column, shop, rule.parent), rule)
        for rule in rules
        if rule.parent
    ]
    return union_all(violation_dfs)


def count_violations(df: DataFrame, rule: Rule, shop: Shop) -> int:
    """Count the rows that ``violations`` would return for one rule, pre-aggregating to avoid shuffling full rows."""
    count_dfs = [df.filter(f"NOT ({rule.condition or 'true'})").groupBy().count()]
    if rule.unique_on:
        count_dfs.append(_find_duplicate_keys(df, rule.unique_on))
    if rule.parent:
        # The checkpoint stops the optimiser from pushing the join below the aggregation.
        count_dfs.append(
            find_orphans(
                checkpoint(df.groupBy(rule.column).count()),
                rule.column,
                shop,
                rule.parent,
            )
        )
    return (
        union_all(count_df.select("count") for count_df in count_dfs)
        .agg(F.sum("count"))
        .first()[0]
    )


def find_orphans(
    df: DataFrame, foreign_key: str, shop: Shop, parent_table: str
) -> DataFrame:
    """Return the rows whose non-null ``foreign_key`` has no matching id in ``parent_table``."""
    parent_ids = shop[parent_table].select(
        F.col(shop.declared(parent_table).id_column).alias(foreign_key)
    )
    return skew_join(
        df.filter(F.col(foreign_key).isNotNull()), parent_ids, foreign_key, "left_anti"
    )


def find_unique_conflicts(
    incoming_df: DataFrame, existing_df: DataFrame, rule: Rule, sequence_col: str
) -> DataFrame:
    """Return the incoming rows whose unique key already exists or is used by a row with a lower ``sequence_col``."""
    key_cols = _unique_key_columns(rule.unique_on)
    keyed_df = incoming_df.withColumns(key_cols)
    combined_df = union_all(
        [keyed_df, existing_df.withColumns({**key_cols, sequence_col: F.lit(-1)})]
    )
    first_seen_df = combined_df.groupBy(*key_cols).agg(
        F.min(sequence_col).alias("_owner")
    )
    conflicts_df = skew_join(keyed_df, first_seen_df, list(key_cols), "inner").filter(
        F.col(sequence_col) != F.col("_owner")
    )
    return _with_rule_labels(conflicts_df.select(*incoming_df.columns), rule)


def find_dependency_violations(
    df: DataFrame, determinant: str, dependent: str
) -> DataFrame:
    """Return the non-null ``determinant`` values that map to more than one distinct non-null ``dependent`` value."""
    pair_counts = (
        df.filter(F.col(determinant).isNotNull())
        .groupBy(determinant, dependent)
        .count()
    )
    variant_counts = pair_counts.groupBy(determinant).agg(
        F.count(dependent).alias("variants"), F.sum("count").alias("row_count")
    )
    return variant_counts.filter("variants > 1").select(
        F.lit(dependent).alias("dependent_column"),
        F.col(determinant).cast("string").alias("determinant"),
        "variants",
        "row_count",
    )


def _with_rule_labels(df: DataFrame, rule: Rule) -> DataFrame:
    return df.withColumns(
        {"column_name": F.lit(rule.column), "rule_name": F.lit(rule.name)}
    )


def _find_check_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    check_results = (
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule_name"),
            F.expr(rule.condition).alias("_holds"),
        )
        for rule in rules
    )
    invalid_df = df.filter(" OR ".join(f"NOT ({rule.condition})" for rule in rules))
    return (
        invalid_df.select("*", F.inline(F.array(*check_results)))
        .filter("NOT _holds")
        .drop("_holds")
    )


def _unique_key_columns(expressions: Sequence[str]) -> dict[str, Column]:
    return {
        f"_value{index}": F.expr(expression)
        for index, expression in enumerate(expressions)
    }


def _find_duplicate_keys(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    key_cols = _unique_key_columns(expressions)
    return (
        df.withColumns(key_cols).groupBy(*key_cols).count().dropna().filter("count > 1")
    )


def _find_duplicate_rows(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    key_cols = _unique_key_columns(expressions)
    duplicate_keys = _find_duplicate_keys(df, expressions)
    return skew_join(
        df.withColumns(key_cols), duplicate_keys, list(key_cols), "left_semi"
    ).drop(*key_cols)
