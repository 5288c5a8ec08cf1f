"""Compact the live tables to a file size that keeps both edits and scans cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.joins import union_all
from mostrador.sources.files import plain_path
from mostrador.sources.schemas import NORMALIZED_TABLES
from mostrador.sources.shop import Revision, Shop


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tables: Sequence[str] = tuple(NORMALIZED_TABLES),
    rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Merge the small files left by appends and edits, and split oversized files that would make edits expensive.

    Files with between a quarter of and twice ``rows_per_file`` rows are left in place. The rest are range-partitioned
    by the key used for deletes: the parent's id if deletes cascade from it, otherwise the table's own id. Row data
    is unchanged. Returns each table's file counts (before, rewritten and after) and its current row counts.
    """
    shop = Shop(spark, data_dir)
    with shop.revise(out_dir) as revision:
        rewritten_counts = {
            table: _compact_table(revision, table, rows_per_file) for table in tables
        }
    return union_all(
        _count_rows_per_file(revision[table]).agg(
            F.lit(table).alias("table_name"),
            F.lit(len(shop[table].inputFiles())).alias("files_before"),
            F.lit(num_rewritten).alias("files_rewritten"),
            F.lit(len(revision[table].inputFiles())).alias("files_after"),
            F.expr("coalesce(sum(count), 0) AS row_count"),
            F.max("count").alias("most_rows_in_a_file"),
        )
        for table, num_rewritten in rewritten_counts.items()
    )


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    return df.groupBy("_metadata.file_path").count()


def _compact_table(revision: Revision, table: str, rows_per_file: int) -> int:
    table_def = revision.declared(table)
    table_df = revision[table]
    row_counts = dict.fromkeys(map(plain_path, table_df.inputFiles()), 0)
    row_counts |= {
        plain_path(file): row_count
        for file, row_count in _count_rows_per_file(table_df).collect()
    }
    files_to_rewrite = [
        file
        for file, row_count in row_counts.items()
        if not rows_per_file / 4 <= row_count <= 2 * rows_per_file
    ]
    num_output_files = max(
        1, round(sum(map(row_counts.get, files_to_rewrite)) / rows_per_file)
    )
    if len(files_to_rewrite) == num_output_files == 1:
        files_to_rewrite = []
    sort_columns = [
        *(rule.column for rule in table_def.rules if rule.cascades),
        table_def.id_column,
    ]

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(
            num_output_files, *sort_columns
        ).sortWithinPartitions(*sort_columns)

    revision.replace_files(table, files_to_rewrite, repartition_and_sort)
    return len(files_to_rewrite)
