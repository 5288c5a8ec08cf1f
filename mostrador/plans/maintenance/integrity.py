"""Data integrity checks and size statistics for the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.logic import coalesce_zero
from mostrador.operators.joins import union_all
from mostrador.operators.validation import violations
from mostrador.sources.schemas import LEGACY_TABLES, NORMALIZED_TABLES
from mostrador.sources.shop import Shop


def store_integrity_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tables: Sequence[str] = tuple(NORMALIZED_TABLES),
    kinds: Sequence[str] = ("key", "reference", "check"),
) -> DataFrame:
    """Count the violations of every declared primary key, foreign key and check constraint.

    ``kinds`` also accepts ``required``, ``length`` and ``unique``. Invalid rows are written to
    ``integrity_violations`` as JSON, together with the constraint they violate.
    """
    shop = Shop(spark, data_dir)
    rules_by_table = {
        table: [rule for rule in shop.declared(table).rules if rule.name in kinds]
        for table in tables
    }
    tables = [table for table in tables if rules_by_table[table]]

    def find_invalid_rows(table: str) -> DataFrame:
        table_def = shop.declared(table)
        return violations(shop[table], rules_by_table[table], shop).select(
            F.lit(table).alias("table_name"),
            "column_name",
            "rule_name",
            F.col(table_def.id_column).alias("row_id"),
            F.to_json(F.struct(*table_def.columns)).alias("row_json"),
        )

    def list_checked_rules(table: str) -> DataFrame:
        rule_structs = (
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.name).alias("rule_name"),
            )
            for rule in rules_by_table[table]
        )
        row_count_df = shop[table].agg(F.count("*").alias("row_count"))
        return row_count_df.select(
            F.lit(table).alias("table_name"),
            F.inline(F.array(*rule_structs)),
            "row_count",
        )

    with shop.revise(out_dir) as revision:
        revision.replace(
            "integrity_violations", union_all(map(find_invalid_rows, tables))
        )
    rule_keys = ["table_name", "column_name", "rule_name"]
    counts_df = (
        revision["integrity_violations"]
        .groupBy(*rule_keys)
        .agg(F.count("*").alias("violations"))
    )
    return (
        union_all(map(list_checked_rules, tables))
        .join(counts_df, rule_keys, "left")
        .fillna({"violations": 0})
    )


def unique_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that would violate unique constraints on email (case-insensitive) and product name."""
    shop = Shop(spark, data_dir)

    def find_duplicates(rule_name: str, table: str, value: Column) -> DataFrame:
        id_column = shop.declared(table).id_column
        grouped = shop[table].groupBy(
            F.lit(rule_name).alias("rule_name"), value.alias("shared_value")
        )
        return grouped.agg(
            F.count("*").alias("row_count"),
            F.min(id_column).alias("lowest_id"),
            F.max(id_column).alias("highest_id"),
        ).filter("row_count > 1")

    return find_duplicates("email", "clientes", F.lower("email")).union(
        find_duplicates("product_name", "productos", F.col("nombre"))
    )


def table_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = (*NORMALIZED_TABLES, *LEGACY_TABLES),
) -> DataFrame:
    """Return each table's row count and storage size, using only Parquet footers and file listings."""
    shop = Shop(spark, data_dir)

    def compute_stats(table: str) -> DataFrame:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(shop.paths(table))
        )
        rows_and_files_df = union_all(
            [shop[table].select(F.lit(1).alias("row")), files_df.select("length")]
        )
        return rows_and_files_df.agg(
            F.lit(table).alias("table_name"),
            F.count("row").alias("row_count"),
            coalesce_zero(F.sum("length")).alias("size_bytes"),
        )

    return union_all(map(compute_stats, tables))
