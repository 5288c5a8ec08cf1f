"""Diff two versions of a table, with a shuffle cost that scales with the amount of changed data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.joins import broadcast_if_small
from mostrador.sources.files import Folder, plain_path
from mostrador.sources.shop import Shop, has_version

IDS_PER_RANGE = 256

_RANGE_ID = "_range"


class Baseline(NamedTuple):
    """The version of the source tables that an output was built from, recorded for later incremental refreshes."""

    folder: str
    version: int
    stamp: str

    @classmethod
    def of(cls, shop: Shop, *tables: str) -> Baseline:
        """Create a baseline. The stamp includes the file count, as files that later versions omit may be deleted."""
        file_count = sum(len(shop[table].inputFiles()) for table in tables)
        return cls(shop.folder.uri, shop.version, f"{shop.stamp(*tables)} {file_count}")

    def reopen(self, current: Shop, *tables: str) -> Shop | None:
        """Open the baseline version; return ``None`` if a schema changed or files were deleted or overwritten."""
        if not has_version(current.spark, self.folder, self.version):
            return None
        previous = Shop(current.spark, self.folder, self.version)
        if not all(
            table in previous and previous.declared(table).readable_as(current[table])
            for table in tables
        ):
            return None
        superseded = (
            path
            for table in tables
            for path in set(previous.paths(table)) - set(current.paths(table))
        )
        paths_exist = all(Folder(current.spark, path).exists() for path in superseded)
        return (
            previous if paths_exist and self == Baseline.of(previous, *tables) else None
        )


def differences(
    old: DataFrame, new: DataFrame, key: str, ids_per_range: int = IDS_PER_RANGE
) -> DataFrame:
    """Return each changed ``key`` with its other columns as ``old`` and ``new`` structs, null where the row is absent.

    Keys must be integers that are unique within a version, and comparison is null-safe. A first pass XORs the row
    hashes of each key range into a 128-bit digest, so rows that are equal in both versions cancel out. Only the rows
    in ranges with a non-zero digest are shuffled and joined.
    """
    value_columns = [name for name in old.columns if name != key]
    # Align the schemas: a column type may have been widened in one version, and equal values must hash the same.
    old, new = (
        df.unionByName(other_df.limit(0)).withColumn(
            _RANGE_ID, F.expr(f"`{key}` div {ids_per_range}")
        )
        for df, other_df in ((old, new), (new, old))
    )
    hashes = {
        name: F.xxhash64(
            F.lit(name), key, *value_columns, *map(F.isnull, value_columns)
        )
        for name in ("low", "high")
    }
    digests = (
        old.unionByName(new)
        .groupBy(_RANGE_ID)
        .agg(*(F.bit_xor(col).alias(name) for name, col in hashes.items()))
    )
    changed_ranges = broadcast_if_small(
        digests.filter("low != 0 OR high != 0").select(_RANGE_ID)
    )
    old, new = (
        df.join(changed_ranges, _RANGE_ID, "left_semi").select(
            key, F.struct(*value_columns).alias(name)
        )
        for name, df in (("old", old), ("new", new))
    )
    return old.join(new, key, "full").filter("NOT old <=> new")


def diff_table_versions(
    previous: Shop, current: Shop, table: str, *columns: str
) -> DataFrame:
    """Return the ``differences`` in the given columns of a stored table, skipping files shared by both versions."""
    key = previous.declared(table).id_column
    old, new = (
        df.select(key, *columns) for df in read_unshared_files(previous, current, table)
    )
    return differences(old, new, key)


def read_unshared_files(
    previous: Shop, current: Shop, table: str
) -> tuple[DataFrame, DataFrame]:
    """Read both versions of a table, excluding the files they share."""
    old, new = previous[table], current[table]
    old_files, new_files = (set(map(plain_path, df.inputFiles())) for df in (old, new))
    if not old_files & new_files or previous.declared(table).segments:
        return old, new
    return previous.in_files(table, old_files - new_files), current.in_files(
        table, new_files - old_files
    )
