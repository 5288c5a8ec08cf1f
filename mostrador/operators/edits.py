"""Copy-on-write updates and deletes that rewrite only the files containing affected rows.

``edit_table`` first scans only the columns needed to find the matching rows, and collects their file paths. Only those
files are read in full and rewritten; the new version references all others in place. An edit's keys are checkpointed
once and, if small, broadcast to avoid shuffling the target table. If they are too large to broadcast, only the rows
that may match are shuffled, and all others are copied straight from the old files to the new ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.logic import any_of, coalesce_zero
from mostrador.operators.dml import (
    delete_where,
    find_referencing_tables,
    update_from,
    update_where,
)
from mostrador.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    skew_join,
    union_all,
)
from mostrador.operators.key_ranges import build_key_range_filter
from mostrador.operators.sieves import build_semi_join_filter
from mostrador.sources.files import plain_path
from mostrador.sources.shop import Revision, Shop

_FILE = "_file"


class Edit(NamedTuple):
    """An update or delete: ``reached`` selects the affected rows, and ``apply`` edits them, passing others through.

    A keyed edit affects only rows whose ``column`` value appears in the same column of ``keys``.
    """

    reached: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame], DataFrame]
    keys: DataFrame | None = None
    column: str | None = None


def edit_table(revision: Revision, table: str, *edits: Edit) -> None:
    """Apply ``edits`` in order. Each file is rewritten at most once, however many edits affect it."""
    target_df = revision[table]
    files = target_df.inputFiles()
    prefilter = _build_edit_prefilter(target_df, edits)
    if len(files) > 1 and not revision.declared(table).segments:
        candidates = target_df.withColumn(_FILE, F.col("_metadata.file_path"))
        candidates = candidates if prefilter is None else candidates.filter(prefilter)
        affected_files = union_all(
            edit.reached(candidates).select(_FILE) for edit in edits
        )
        files = [file for (file,) in affected_files.distinct().collect()]

    def apply_edits(df: DataFrame) -> DataFrame:
        return reduce(lambda acc, edit: edit.apply(acc), edits, df)

    def rewrite(df: DataFrame) -> DataFrame:
        return (
            apply_edits(df)
            if prefilter is None
            else apply_edits(df.filter(prefilter)).unionByName(df.filter(~prefilter))
        )

    revision.replace_files(table, list(map(plain_path, files)), rewrite)


def _build_edit_prefilter(target_df: DataFrame, edits: Sequence[Edit]) -> Column | None:
    """Build a predicate that all rows affected by ``edits`` satisfy, or ``None`` if it would avoid no large shuffle."""
    if any(edit.keys is None for edit in edits) or fits_broadcast(target_df):
        return None
    if all(fits_broadcast(edit.keys) for edit in edits):
        return None
    keys_by_column = defaultdict(list)
    for edit in edits:
        keys_by_column[edit.column].append(edit.keys.select(edit.column))
    return any_of(
        build_semi_join_filter(target_df, union_all(dfs), column)
        for column, dfs in keys_by_column.items()
    )


def make_update_edit(condition: Column, **values: Column) -> Edit:
    """Build an edit that sets columns where ``condition`` is true. Rows that already have these values are skipped."""
    is_changed = any_of(
        ~F.col(name).eqNullSafe(value) for name, value in values.items()
    )
    return Edit(
        lambda df: df.filter(condition & is_changed),
        lambda df: update_where(df, condition, **values),
    )


def setting_from(changes: DataFrame, key: str) -> Edit:
    """Build an edit that updates matching rows from ``changes``, including nulls. Its keys must be unique."""
    changes = broadcast_if_small(changes)
    return _make_keyed_edit(changes, key, lambda df: update_from(df, changes, key))


def make_remap_edit(mapping_df: DataFrame, column: str) -> Edit:
    """Build an edit that remaps the values of ``column`` using the (old value, new value) rows of ``mapping_df``."""
    mapping_df = mapping_df.toDF(column, "_target")

    def apply(df: DataFrame) -> DataFrame:
        return (
            skew_join(df, mapping_df, column)
            .withColumn(column, F.coalesce("_target", column))
            .drop("_target")
        )

    return _make_keyed_edit(mapping_df, column, apply)


def restocking(movements: DataFrame, units: Column) -> Edit:
    """Build an edit that adds the net ``units`` of each product's movements to its stock. Null stock stays null."""
    deltas = broadcast_if_small(
        movements.groupBy("producto_id")
        .agg(F.sum(units).alias("_net"))
        .filter("_net != 0")
    )

    def apply(products: DataFrame) -> DataFrame:
        joined_df = products.join(deltas, "producto_id", "left")
        return joined_df.withColumn(
            "stock", F.col("stock") + coalesce_zero("_net")
        ).select(*products.columns)

    return _make_keyed_edit(deltas, "producto_id", apply)


def make_delete_edit(condition: Column) -> Edit:
    """Build an edit that deletes the rows where ``condition`` is true."""
    return Edit(lambda df: df.filter(condition), lambda df: delete_where(df, condition))


def make_delete_keys_edit(keys: DataFrame, column: str) -> Edit:
    """Build an edit that deletes rows matching ``keys`` on ``column``. ``keys`` is evaluated several times."""
    return _make_keyed_edit(
        keys, column, lambda df: skew_join(df, keys, column, "left_anti")
    )


def cascade(
    shop: Shop, ids: Mapping[str, DataFrame], also: Collection[tuple[str, str]] = ()
) -> dict[str, list[Edit]]:
    """Return the edits, per table, that delete the rows with the given ids and all their dependent rows.

    Follows the foreign keys that are declared to cascade, plus the (table, column) pairs in ``also``.
    """
    edits = defaultdict(list)

    def add_deletes(name: str, column: str, keys: DataFrame) -> None:
        edit = make_delete_keys_edit(keys.toDF(column), column)
        edits[name].append(edit)
        references = [
            (child, rule.column, rule.cascades)
            for child, rule in find_referencing_tables(shop, name)
        ]
        cascading = [
            (child, fk_column)
            for child, fk_column, cascades in references
            if cascades or (child, fk_column) in also
        ]
        id_column = shop.declared(name).id_column
        if cascading and column != id_column:
            keys = broadcast_if_small(edit.reached(shop[name]).select(id_column))
        for child, fk_column in cascading:
            add_deletes(child, fk_column, keys)

    for table, keys in ids.items():
        add_deletes(table, shop.declared(table).id_column, keys)
    return dict(edits)


def _make_keyed_edit(
    keys: DataFrame, column: str, apply: Callable[[DataFrame], DataFrame]
) -> Edit:
    """Build a keyed edit. Key ranges are pushed down to the scan, so files outside them cost only a footer read."""

    def filter_affected(df: DataFrame) -> DataFrame:
        return skew_join(
            df.filter(build_key_range_filter(keys, column)), keys, column, "left_semi"
        )

    return Edit(filter_affected, apply, keys, column)
