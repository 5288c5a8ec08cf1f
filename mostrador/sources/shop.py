"""Read the shop's tables and commit changes to multiple tables atomically.

A folder is either a raw export, with one ``NAME.parquet`` per table, or the output of a job. An output folder
contains versioned manifests that list the Parquet paths of every table. A job writes its data files first and the
manifest last, so readers see all of its changes or none. Files are never modified or deleted: unchanged tables
and the unchanged files of a modified table are referenced at their existing paths, so no data is copied.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import Future
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, replace
from functools import cached_property, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession

from mostrador.session import resolve_output_dir, side_by_side
from mostrador.sources.files import Folder, plain_path
from mostrador.sources.schemas import TABLES
from mostrador.sources.tables import Segment, Table

_PARTITION_COLUMN = "part"
_UNVERSIONED_MANIFEST = {"version": 0, "notes": {}, "tables": {}}

_log = logging.getLogger(__name__)


def _get_manifest_dir(spark: SparkSession, folder: str) -> Folder:
    return Folder(spark, f"{folder}/_versions")


def _get_catalog_table_name(path: str) -> str:
    """Return the catalog table name for a bucketed folder. Spark reads bucketing metadata only from its catalog."""
    return path.rpartition("/")[2].replace("-", "_")


def _parse_partition_number(path: str) -> int:
    return int(path.rpartition(f"/{_PARTITION_COLUMN}=")[2])


class Shop:
    """A snapshot of the tables in a folder, at the latest version unless ``version`` selects an earlier one.

    ``shop["pedidos"]`` reads a table with its declared schema. Version 0 is the raw export in the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, folder)
        manifest_dir = _get_manifest_dir(spark, folder)
        manifest_name = (
            manifest_dir.last_name("*.json")
            if version is None
            else f"{version:010d}.json"
        )
        manifest = (
            json.loads(manifest_dir.read_text(manifest_name))
            if manifest_name and version != 0
            else _UNVERSIONED_MANIFEST
        )
        self.version: int = manifest["version"]
        self.notes = dict(manifest["notes"])
        entries = manifest["tables"].items()
        self._paths = {table: entry["paths"] for table, entry in entries}
        self._declared = TABLES | {
            table: Table.from_dict(entry["declared"]) for table, entry in entries
        }
        # Commit groups: sets of tables that were committed together in this folder and must stay consistent.
        self._units = [set(group) for group in manifest.get("units", ())]

    def __contains__(self, name: str) -> bool:
        return name in (self._paths if self.version else self._exported)

    def __iter__(self) -> Iterator[str]:
        return (name for name in list(self._declared) if name in self)

    def __getitem__(self, name: str) -> DataFrame:
        if not self.declared(name).buckets:
            return (
                self.segments(name)
                if self.declared(name).segments
                else self._read(name, self.paths(name))
            )
        bucketed_df, overflow_df = self.buckets_and_overflow(name)
        return bucketed_df.union(overflow_df)

    def buckets_and_overflow(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return a table's bucketed rows and its overflow: upserted rows and those of keys too large for a bucket."""
        table, (bucketed_path, *overflow_paths) = self.declared(name), self.paths(name)
        bucketed_df = self._read_bucketed(table, bucketed_path)
        if len(table.segments) < 2:
            return bucketed_df, self._read(name, overflow_paths)
        current_df = bucketed_df.join(
            self.segment_keys(name, 1), table.segment_key, "left_anti"
        )
        return current_df.select(*table.columns), self.segments(name, 1)

    def segments(self, name: str, start_index: int = 0) -> DataFrame:
        """Merge an upserted table's segments on read, from ``start_index`` onward, dropping superseded rows."""
        table, (*older_paths, latest_path) = (
            self.declared(name),
            self.paths(name)[start_index:],
        )
        current_dfs = [
            self._read(name, [path]).join(
                self.segment_keys(name, index + 1), table.segment_key, "left_anti"
            )
            for index, path in enumerate(older_paths, start_index)
        ]
        return reduce(
            DataFrame.unionByName, [*current_dfs, self._read(name, [latest_path])]
        ).select(*table.columns)

    def segment_keys(self, name: str, start_index: int) -> DataFrame:
        """Return the keys changed by the segments from ``start_index`` onward."""
        table = self.declared(name)
        key_paths = [
            segment.keys or path
            for segment, path in zip(table.segments, self.paths(name))
        ]
        return self.spark.read.schema(table.key_ddl).parquet(*key_paths[start_index:])

    def in_files(self, name: str, files: Collection[str]) -> DataFrame:
        """Read only the given files of a table."""
        return self._read(name, sorted(files))

    def part_numbers(self, name: str) -> list[int]:
        """Return the partition number of each folder of a partitioned table."""
        return list(map(_parse_partition_number, self.paths(name)))

    def parts(self, name: str, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions of a table. The others are pruned before file listing."""
        return self._read(
            name,
            [
                path
                for path in self.paths(name)
                if _parse_partition_number(path) in partitions
            ],
        )

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        table = self.declared(name)
        if not paths:
            return table.empty(self.spark)
        df = self.spark.read.schema(table.ddl).parquet(*paths)
        # Spark moves partition columns to the end, so restore the declared column order.
        return df if df.columns == list(table.columns) else df.select(*table.columns)

    def _read_bucketed(self, table: Table, path: str) -> DataFrame:
        bucket_key, num_buckets = table.buckets
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_get_catalog_table_name(path)} ({table.ddl}) USING parquet"
            f" CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {num_buckets} BUCKETS LOCATION {path!r}"
        )
        return self.spark.table(_get_catalog_table_name(path))

    @cached_property
    def _exported(self) -> set[str]:
        return {name for name in TABLES if f"{name}.parquet" in self.folder}

    def get(self, name: str) -> DataFrame:
        """Like ``shop[name]``, but return an empty DataFrame for a declared table that has not been written yet."""
        return self[name] if name in self else self.declared(name).empty(self.spark)

    def without_copies(self) -> Shop:
        """Return a view of this shop that excludes derived tables (materialized copies and indexes)."""
        snapshot = copy.copy(self)
        snapshot._paths = {
            name: paths
            for name, paths in self._paths.items()
            if not self._declared[name].sources
        }
        return snapshot

    def expose(self, *names: str) -> None:
        """Register tables as temporary views of the same name for use in ``spark.sql``."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def declared(self, name: str) -> Table:
        if name not in self._declared:
            raise KeyError(f"{self.folder.uri} has no table {name}.")
        return self._declared[name]

    def paths(self, name: str) -> list[str]:
        """Return the Parquet files or folders that make up the table."""
        if not self.version:
            return [f"{self.folder.uri}/{name}.parquet"]
        if name not in self._paths:
            raise KeyError(f"{self.folder.uri} has no table {name}.")
        return self._paths[name]

    def stamp(self, *names: str) -> str:
        """Return a fingerprint of the tables' files. Only a raw export can be overwritten or appended to in place."""
        paths = [
            (path, path.endswith(f"/{name}.parquet"))
            for name in names
            for path in self.paths(name)
        ]
        fingerprints = (
            Folder(self.spark, path).stamp() if is_export else path
            for path, is_export in paths
        )
        return sha256(" ".join(fingerprints).encode()).hexdigest()

    @contextmanager
    def revise(self, out_dir: str | None = None) -> Iterator[Revision]:
        """Stage changes in a ``with`` block and commit them to ``out_dir`` if the block exits without an error.

        The new version contains this shop's tables plus the changes. ``out_dir`` may be this shop's own folder.
        In any other folder, a rerun replaces the job's previous output and preserves the output of other jobs.
        The commit is rejected if it would overwrite only some of the tables that were committed there together.
        """
        with side_by_side(self.spark) as submit:
            revision = Revision(self, resolve_output_dir(self.spark, out_dir), submit)
            yield revision
            revision._publish()


def has_version(spark: SparkSession, folder: str, version: int) -> bool:
    """Return whether the manifest for ``version`` exists in ``folder``."""
    return f"{version:010d}.json" in _get_manifest_dir(spark, folder)


def revise_output(
    spark: SparkSession, out_dir: str | None
) -> AbstractContextManager[Revision]:
    """Open a revision of ``out_dir`` itself, for jobs that build a separate shop instead of modifying their input."""
    folder = resolve_output_dir(spark, out_dir)
    return Shop(spark, folder).revise(folder)


class Revision(Shop):
    """A shop with staged changes. Tables are written concurrently; reading one blocks until its writes finish."""

    def __init__(self, base: Shop, out_dir: str, start: Callable[..., Future]):
        super().__init__(base.spark, out_dir)
        self._writes: list[tuple[str, Future]] = []
        self._other_output = (
            None if self.folder.uri == base.folder.uri else copy.copy(self)
        )
        # When writing in place, this version conflicts if another job has committed since the base was read.
        self.version = (self._other_output or base).version + 1
        self.notes = dict(base.notes)
        self._paths = {name: base.paths(name) for name in base}
        self._declared = dict(base._declared)
        self._start = start
        self._changed: set[str] = set()

    def paths(self, name: str) -> list[str]:
        for table, future in self._writes:
            if table == name:
                future.result()
        return super().paths(name)

    def new_path(self, name: str) -> str:
        """Return a unique, unused path under this version's folder."""
        return f"{self.folder.uri}/v{self.version}/{name}-{uuid.uuid4().hex[:12]}"

    def replace(
        self, name: str, df: DataFrame, *, declared: Table | None = None
    ) -> None:
        """Overwrite a table with ``df``, keeping its constraints and defaults unless ``declared`` overrides them."""
        self._write(
            name,
            replace(declared or self._declared.get(name, Table({})), segments=()),
            df,
        )

    def replace_files(
        self,
        name: str,
        files: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given files of a table with ``transform`` applied, keeping all other files (copy-on-write).

        Falls back to a full rewrite only if a file cannot be replaced independently: it is in a partition folder
        or a segment, or the new schema is incompatible with the remaining files.
        """
        table, paths, files = self.declared(name), self.paths(name), set(files)
        df = transform(self.in_files(name, files))
        parent_dirs = {file.rpartition("/")[0] for file in files - set(paths)}
        if table.segments or not parent_dirs <= set(paths) or not table.readable_as(df):
            self.replace(name, transform(self[name]))
        elif files:
            sibling_files = map(
                plain_path, self._read(name, sorted(parent_dirs)).inputFiles()
            )
            retained_paths = sorted({*paths, *sibling_files} - parent_dirs - files)
            self._write(name, table, df, kept=retained_paths)
            _log.info(
                "Rewriting %d files of %s, and keeping %d files or folders.",
                len(files),
                name,
                len(retained_paths),
            )
        else:
            self._changed.add(name)
            self._declared[name] = replace(table, columns=dict(df.dtypes))

    def fill(self, name: str, df: DataFrame) -> None:
        """Truncate a declared table and insert ``df``. Missing columns take their defaults."""
        self.replace(name, self.declared(name).conform(df))

    def derive(
        self,
        name: str,
        df: DataFrame,
        *,
        source: str,
        partition_by: Sequence[str] = (),
        **layout,
    ) -> None:
        """Write a materialized copy or an index of the ``source`` table. It is dropped when that table changes.

        ``layout`` accepts the ``Table`` fields ``joined``, ``shards`` and ``options``.
        """
        self._write(
            name,
            Table({}, source=source, partition_by=tuple(partition_by), **layout),
            df,
        )

    def derive_buckets(
        self,
        name: str,
        df: DataFrame,
        *,
        source: str,
        buckets: tuple[str, int],
        overflow: DataFrame | None = None,
    ) -> None:
        """Write a bucketed copy. Each bucket is processed by one task, so ``overflow`` rows are stored unbucketed."""
        bucket_key, num_buckets = buckets
        declared = Table({}, source=source, buckets=buckets)
        writer = (
            df.repartition(num_buckets, bucket_key)
            .write.bucketBy(num_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        self._write(
            name,
            declared,
            df,
            lambda path: writer.saveAsTable(
                _get_catalog_table_name(path), "parquet", path=path
            ),
        )
        if overflow is not None:
            self._write(name, declared, overflow, kept=self._paths[name])

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, creating it if needed. Missing columns take their defaults."""
        declared = self._declared.get(name) or Table(dict(df.dtypes))
        if declared.segments:
            raise ValueError(
                f"{name} is written in segments, so rows have to be upserted."
            )
        self._write(
            name, declared, declared.conform(df), kept=self._paths.get(name, ())
        )

    def start_segments(
        self, name: str, df: DataFrame, declared: Table, num_keys: int
    ) -> None:
        """Write ``df``, which has ``num_keys`` distinct keys, as the only segment of a table that takes upserts."""
        self._write(name, replace(declared, segments=(Segment(num_keys),)), df)

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        replacing: Collection[int] = (),
    ) -> None:
        """Append ``df`` to a table's numbered partitions, after truncating the partitions in ``replacing``."""
        folder = Folder(self.spark, self.new_path(name))
        df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        ).write.partitionBy(_PARTITION_COLUMN).parquet(folder.uri)
        retained_paths = [
            path
            for path in self._paths.get(name, ())
            if _parse_partition_number(path) not in replacing
        ]
        new_paths = [
            f"{folder.uri}/{entry}" for entry in folder.names(f"{_PARTITION_COLUMN}=*")
        ]
        self.adopt(name, Table(dict(df.dtypes)), retained_paths + new_paths)

    def adopt(self, name: str, declared: Table, paths: Sequence[str]) -> None:
        """Register the files in ``paths`` as the table ``name``."""
        self.drop(name)
        self._declared[name], self._paths[name] = declared, list(paths)

    def drop(self, name: str) -> None:
        """Drop a table and its derived tables from this version. Earlier versions are unaffected."""
        self._changed.add(name)
        remaining_tables = [
            table
            for table in self._paths
            if name not in (table, *self._declared[table].sources)
        ]
        self._paths = {table: self._paths[table] for table in remaining_tables}

    def _write(
        self,
        name: str,
        declared: Table,
        df: DataFrame,
        write_fn: Callable | None = None,
        kept: Sequence[str] = (),
    ) -> None:
        path = self.new_path(name)
        write_fn = write_fn or declared.writer(df).parquet
        self.adopt(name, replace(declared, columns=dict(df.dtypes)), [*kept, path])
        self._writes.append((name, self._start(write_fn, path)))

    def _publish(self) -> None:
        for _, future in self._writes:
            future.result()
        sources_by_table = {
            name: self._declared[name].sources
            for name in self._changed & self._declared.keys()
        }
        commit_group = {
            name for name in self._changed if not sources_by_table.get(name)
        }
        if self._other_output:
            self._keep(
                self._other_output,
                commit_group,
                set().union(*sources_by_table.values()),
            )
        commit_group = commit_group.union(
            *(group for group in self._units if group & commit_group)
        )
        commit_groups = [
            sorted(names)
            for names in (
                *(group for group in self._units if not group & commit_group),
                commit_group,
            )
            if names
        ]
        tables = {
            name: {"paths": paths, "declared": asdict(self._declared[name])}
            for name, paths in self._paths.items()
        }
        manifest = {
            "version": self.version,
            "notes": self.notes,
            "units": commit_groups,
            "tables": tables,
        }
        _get_manifest_dir(self.spark, self.folder.uri).create_text(
            f"{self.version:010d}.json", json.dumps(manifest, indent=1)
        )
        changed_names = ", ".join(sorted(sources_by_table))
        _log.info(
            "Published version %d of %s, changing %s.",
            self.version,
            self.folder.uri,
            changed_names or "no table",
        )

    def _keep(
        self, existing: Shop, changed_tables: set[str], source_tables: set[str]
    ) -> None:
        """Preserve the tables, notes and still-valid derived tables that other jobs committed to the output folder."""
        self.notes = existing.notes | self.notes
        for group in (
            group for group in existing._units if not group <= changed_tables
        ):
            if conflicts := group & (changed_tables | source_tables):
                raise FileExistsError(
                    f"Another job published {', '.join(sorted(conflicts))} in {self.folder.uri}. "
                    "Take that folder as the input to build on it, or choose another output folder."
                )
            for name in group:
                self.drop(name)
                if name in existing:
                    self.adopt(name, existing.declared(name), existing._paths[name])
        for name, paths in existing._paths.items():
            sources_unchanged = [
                existing._paths.get(source) == self._paths.get(source)
                for source in existing.declared(name).sources
            ]
            if sources_unchanged and all(sources_unchanged) and name not in self:
                self.adopt(name, existing.declared(name), paths)
