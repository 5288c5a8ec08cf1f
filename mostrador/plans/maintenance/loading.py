"""Insert rows into declared tables with constraint validation, and import or export tables as files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from mostrador.operators.ids import with_new_ids
from mostrador.operators.ranking import with_global_row_number
from mostrador.operators.validation import (
    find_unique_conflicts,
    require_empty,
    violations,
)
from mostrador.plans.maintenance.integrity import table_statistics
from mostrador.session import checkpoint
from mostrador.sources import exchange
from mostrador.sources.files import Folder
from mostrador.sources.schemas import TABLES
from mostrador.sources.shop import Revision, Shop, revise_output

OnViolation = Literal["fail", "quarantine", "ignore"]

_ARRIVAL_ORDER = "_arrival"


def insert_rows(
    shop: Shop,
    batch: Mapping[str, DataFrame],
    out_dir: str | None = None,
    *,
    on_violation: OnViolation = "fail",
) -> Shop:
    """Append rows to several tables as one version, and return it. List parent tables before their children.

    Missing columns take their defaults, and missing ids are generated. If a row violates a constraint, ``fail``
    commits nothing, ``quarantine`` appends that row to ``<table>_cuarentena`` and inserts the valid rows, and
    ``ignore`` skips validation entirely.
    """
    if on_violation not in OnViolation.__args__:
        raise ValueError(
            f"on_violation must be one of {OnViolation.__args__}, not {on_violation!r}."
        )
    with shop.revise(out_dir) as revision:
        for table, df in batch.items():
            table_def = revision.declared(table)
            if table_def.id_column not in df.columns:
                df = with_new_ids(df, revision, table, df.columns)
            if on_violation != "ignore":
                df = _enforce_rules(
                    revision, table, table_def.conform(df), fail=on_violation == "fail"
                )
            revision.append(table, df)
    return revision


def _enforce_rules(
    revision: Revision, table: str, df: DataFrame, fail: bool
) -> DataFrame:
    """Return the rows that satisfy the table's constraints. Among duplicates within the batch, keep the lowest id."""
    rules = revision.declared(table).rules
    df = with_global_row_number(df, df.columns, _ARRIVAL_ORDER)
    invalid_df = violations(df, [rule.without_uniqueness() for rule in rules], revision)
    for rule in (rule for rule in rules if rule.unique_on):
        valid_df = df.join(invalid_df, _ARRIVAL_ORDER, "left_anti")
        invalid_df = checkpoint(
            invalid_df.unionByName(
                find_unique_conflicts(
                    valid_df, revision.get(table), rule, _ARRIVAL_ORDER
                )
            )
        )
    if fail:
        require_empty(
            invalid_df.drop(_ARRIVAL_ORDER), f"New rows break the rules of {table}"
        )
    else:
        revision.append(f"{table}_cuarentena", invalid_df.drop(_ARRIVAL_ORDER))
    return df.join(invalid_df, _ARRIVAL_ORDER, "left_anti")


def import_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_format: str = "csv",
) -> DataFrame:
    """Import every ``NAME.<file_format>`` in ``data_dir`` that matches a declared table, and report table sizes.

    Use this to ingest dumps from a relational database (CSV with a header) or a document store (JSON).
    """
    dump_dir = Folder(spark, data_dir)
    table_names = [name for name in TABLES if f"{name}.{file_format}" in dump_dir]
    if not table_names:
        raise FileNotFoundError(
            f"{dump_dir.uri} holds no {file_format} dump of a known table."
        )
    with revise_output(spark, out_dir) as revision:
        for name in table_names:
            revision.replace(
                name,
                exchange.read(
                    spark,
                    f"{dump_dir.uri}/{name}.{file_format}",
                    file_format,
                    TABLES[name],
                ),
            )
    return table_statistics(spark, revision.folder.uri, tables=table_names)


def export_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    file_format: str = "csv",
    tables: Sequence[str] = (),
) -> DataFrame:
    """Export tables (all by default) to ``out_dir`` as ``NAME.<file_format>``, without overwriting existing files.

    A Parquet export is a self-contained copy that does not depend on the data files of earlier versions.
    """
    shop = Shop(spark, data_dir)
    table_names = list(tables or shop)
    for name in table_names:
        exchange.write(shop[name], f"{out_dir}/{name}.{file_format}", file_format)
    return table_statistics(spark, data_dir, tables=table_names)
