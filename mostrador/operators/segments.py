"""Merge-on-read upserts that write only the changed keys, for tables whose changes are scattered across all files.

Each upsert appends a segment containing the new rows and the keys it supersedes in all older segments. Reading the
table by name filters out superseded rows. The newest segments are compacted once they reach half the size of the
preceding one, so both the segment count and the amortized number of rewrites per row stay logarithmic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from mostrador.sources.shop import Revision
from mostrador.sources.tables import Segment, Table


def upsert(
    revision: Revision,
    table_name: str,
    updates_df: DataFrame,
    table_def: Table,
    keys: DataFrame | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
) -> None:
    """Upsert ``updates_df``, replacing all rows with the same ``table_def.segment_key``. Creates the table if missing.

    ``keys`` holds the distinct changed keys. It is required if a key has multiple rows, or none because it is deleted.
    ``updates_df`` is evaluated once and written as is; ``arrange`` sets the layout of compacted segments.
    The first segment of a bucketed table holds its buckets and is never compacted.
    """
    paths = revision.paths(table_name) if table_name in revision else []
    table = replace(
        revision.declared(table_name) if paths else table_def,
        columns=dict(updates_df.dtypes),
    )
    segments = table.segments
    if len(segments) != len(paths):
        raise ValueError(
            f"{table_name} in {revision.folder.uri} was not written in segments. Use a new out_dir."
        )

    def write_segment(df: DataFrame, keys: DataFrame | None, num_retained: int) -> None:
        """Replace all but the first ``num_retained`` segments with a new one, unless that would be a no-op."""
        nonlocal paths, segments
        path, keys_path = revision.new_path(table_name), None
        table.writer(df).parquet(path)
        if keys is None:
            keys = revision.spark.read.schema(table.key_ddl).parquet(path)
        elif num_retained:
            keys.select(table.segment_key).write.parquet(
                keys_path := revision.new_path(f"{table_name}_keys")
            )
        if (key_count := keys.count()) or not num_retained:
            paths, segments = [*paths[:num_retained], path], (
                *segments[:num_retained],
                Segment(key_count, keys_path),
            )
        revision.adopt(table_name, replace(table, segments=segments), paths)

    write_segment(updates_df, keys, len(paths))
    compact_from, min_index = len(segments) - 1, 1 if table.buckets else 0
    while compact_from > min_index and segments[compact_from - 1].size <= 2 * sum(
        segment.size for segment in segments[compact_from:]
    ):
        compact_from -= 1
    if compact_from < len(segments) - 1:
        merged_df = revision.segments(table_name, compact_from)
        # Tombstones can be dropped when the oldest segment is compacted too, since no older rows remain to be masked.
        merged_keys_df = (
            revision.segment_keys(table_name, compact_from)
            if compact_from
            else merged_df.select(table.segment_key)
        )
        has_implicit_keys = not any(segment.keys for segment in segments[compact_from:])
        write_segment(
            arrange(merged_df),
            None if has_implicit_keys else merged_keys_df.distinct(),
            compact_from,
        )
