"""Derived tables that are laid out for one access pattern and refreshed incrementally when their source changes.

A baseline in the revision's notes records the version in which a derived table was last up to date. The rows that
differ between that version and the current one are upserted as a new segment with the same layout.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.differences import Baseline, diff_table_versions
from mostrador.operators.hilbert import sort_by_hilbert_curve
from mostrador.operators.joins import broadcast_if_small, skew_join
from mostrador.operators.key_ranges import filter_by_keys
from mostrador.operators.layout import clustered, estimate_shard_count, cluster_by_shard
from mostrador.operators.segments import upsert
from mostrador.session import checkpoint, get_rows_per_task
from mostrador.sources.files import Folder
from mostrador.sources.shop import Revision, Shop
from mostrador.sources.tables import Segment

BUILT = "built"
PATCHED = "patched"
CURRENT = "current"


@dataclass(frozen=True)
class DerivedTable:
    """A table ``name`` materialized by applying the row-wise transform ``rows`` to ``source``.

    Each row is first joined to the table ``parent`` to add the ``inherited`` columns. The output is sorted by
    ``order``, or along a Hilbert ``curve`` over those columns. It is partitioned by ``partition_by``, or hashed on the
    first column of ``order`` into ``shards_per_split`` shards for each split of the source.
    ``options`` returns the Parquet options for a source. ``per_segment`` computes the columns that depend on all rows
    written together; it is reapplied when segments are merged.
    """

    name: str
    source: str
    order: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame] = lambda df: df
    parent: str | None = None
    inherited: tuple[str, ...] = ()
    curve: bool = False
    partition_by: tuple[str, ...] = ()
    shards_per_split: int = 0
    options: Callable[[DataFrame], Mapping[str, str]] = lambda df: {}
    per_segment: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self, shop: Shop) -> DataFrame:
        """Read the derived table, falling back to its source if it is not in ``shop``."""
        return shop[self.name if self.name in shop else self.source]

    def store(self, revision: Revision) -> None:
        """Build and write the full derived table."""
        source_df = revision[self.source]
        shards = (
            self.shards_per_split * estimate_shard_count(source_df)
            if self.shards_per_split
            else None
        )
        df = (
            self._inheriting(source_df, revision[self.parent])
            if self.parent
            else source_df
        )
        df = self._arranged(
            self.made(df, revision), revision.declared(self.source).id_column, shards
        )
        layout = dict(
            partition_by=["shard"] if shards else self.partition_by,
            options=self.options(source_df),
        )
        revision.derive(
            self.name,
            df,
            source=self.source,
            joined=self.parent,
            shards=shards,
            **layout,
        )
        self.note(revision)

    def refresh(self, revision: Revision) -> tuple[str, int | None]:
        """Refresh the table, incrementally if possible. Return the refresh status and the number of changed rows."""
        if self.name in revision:
            return CURRENT, 0
        previous = self._last_true(revision)
        if not previous:
            self.store(revision)
            return BUILT, None
        self.note(revision)
        return PATCHED, self._patch(revision, previous)

    def made(self, df: DataFrame, shop: Shop) -> DataFrame:
        """Transform source rows, which already have their inherited columns, into rows of the derived table."""
        return self.rows(df)

    def note(self, revision: Revision) -> None:
        """Record this version as the baseline in which the derived table is up to date."""
        revision.notes[self.name] = Baseline.of(revision, *self._tables)

    @property
    def _tables(self) -> list[str]:
        return [self.source, self.parent] if self.parent else [self.source]

    def _last_true(self, revision: Revision) -> Shop | None:
        """Return the baseline version from the output's or the input's notes, if its tables can still be diffed."""
        all_notes = Shop(revision.spark, revision.folder.uri).notes, revision.notes
        versions = (
            Baseline(*notes[self.name]).reopen(revision, *self._tables)
            for notes in all_notes
            if self.name in notes
        )
        return next(
            (
                previous
                for previous in versions
                if previous and self._patchable_in(previous)
            ),
            None,
        )

    def _patchable_in(self, shop: Shop) -> bool:
        return self.name in shop and all(
            Folder(shop.spark, path).exists() for path in shop.paths(self.name)
        )

    def _patch(self, revision: Revision, previous: Shop) -> int:
        key, *value_columns = revision.declared(self.source).columns
        changes = checkpoint(
            diff_table_versions(previous, revision, self.source, *value_columns).drop(
                "old"
            )
        )
        changed_ids = changes.select(key)
        upserts = changes.filter("new IS NOT NULL").select(key, "new.*")
        if self.parent:
            join_key = revision.declared(self.parent).id_column
            parent_ids = diff_table_versions(
                previous, revision, self.parent, *self.inherited
            ).select(join_key)
            children = checkpoint(
                filter_by_keys(revision[self.source], parent_ids, join_key).join(
                    changed_ids, key, "left_anti"
                )
            )
            changed_ids = changed_ids.union(children.select(key))
            upserts = upserts.unionByName(children)
            upserts = self._inheriting(
                upserts, filter_by_keys(revision[self.parent], upserts, join_key)
            )

        table_spec = previous.declared(self.name)
        segments = table_spec.segments or (Segment(previous[self.name].count()),)
        table_spec = replace(table_spec, segment_key=key, segments=segments)
        revision.adopt(self.name, table_spec, previous.paths(self.name))
        apply_layout = partial(self._arranged, row_id=key, shards=table_spec.shards)
        upsert(
            revision,
            self.name,
            apply_layout(self.made(upserts, revision)),
            table_spec,
            changed_ids,
            apply_layout,
        )
        return changed_ids.count()

    def _inheriting(self, df: DataFrame, parent_df: DataFrame) -> DataFrame:
        join_key = parent_df.columns[0]
        return skew_join(df, parent_df.select(join_key, *self.inherited), join_key)

    def _arranged(self, df: DataFrame, row_id: str, shards: int | None) -> DataFrame:
        df = self.per_segment(df)
        if self.curve:
            return sort_by_hilbert_curve(df, self.order, row_id)
        sort_columns = dict.fromkeys((*self.partition_by, *self.order, row_id))
        return (
            cluster_by_shard(df, shards, *sort_columns)
            if shards
            else clustered(df, *sort_columns)
        )


class BucketedTable(DerivedTable):
    """A derived table bucketed by the first column of ``order``. Tables with the same key share a bucket count.

    A bucket is read by a single task, so rows of hot keys too large for one task go to unbucketed files, as do
    patches. The table is fully rebuilt if it has a hot key, or once its patches reach half the size of its buckets.
    """

    def store(self, revision: Revision, buckets: int | None = None) -> None:
        df, key, overflow = revision[self.source], self.order[0], None
        note_key = f"buckets_by_{key}"
        revision.notes[note_key] = buckets = (
            buckets or revision.notes.get(note_key) or estimate_shard_count(df)
        )
        if key != revision.declared(self.source).id_column:
            hot_keys = broadcast_if_small(
                df.groupBy(key)
                .count()
                .filter(F.col("count") > get_rows_per_task(revision.spark))
            )
            if not hot_keys.isEmpty():
                df, overflow = (
                    skew_join(df, hot_keys, key, how)
                    for how in ("left_anti", "left_semi")
                )
        revision.derive_buckets(
            self.name, df, source=self.source, buckets=(key, buckets), overflow=overflow
        )
        self.note(revision)

    def _patchable_in(self, shop: Shop) -> bool:
        if not super()._patchable_in(shop):
            return False
        sizes = [segment.size for segment in shop.declared(self.name).segments]
        return (
            2 * sum(sizes[1:]) < sizes[0] if sizes else len(shop.paths(self.name)) == 1
        )
