"""Order-dependent state per key, for requests that may arrive arbitrarily late.

A late request can invalidate the outcomes of later ones, so all requests are retained in a journal. Alongside its
current state, each key stores a snapshot (``settled``) from several days earlier. A batch replays only its keys'
requests from that snapshot onward; a request older than the snapshot triggers a full replay of its key. The batch
writes only the affected keys, as a new segment of the state table. Segments are sorted by key, so reads can also
skip most data outside the batch's key ranges.

Spark's state store would process all requests for a key in one task; here a hot key is split across tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.logic import is_true, coalesce_zero
from mostrador.operators.dml import filter_new_rows
from mostrador.operators.joins import broadcast_if_small, skew_join
from mostrador.operators.key_ranges import build_key_range_filter
from mostrador.operators.layout import clustered
from mostrador.operators.segments import upsert
from mostrador.session import checkpoint
from mostrador.sources.feed import REQUEST_SORT_COLUMNS
from mostrador.sources.shop import Revision
from mostrador.sources.tables import Table
from mostrador.streaming.parts import day_partition, get_affected_partitions

# Trades replay work per batch against how late a request can be without a full replay. Never affects results.
LATE_ARRIVAL_DAYS = 7

_MAX_FOLDERS_PER_DAY = 16


def append_new_requests(
    revision: Revision, journal_table: str, requests_df: DataFrame
) -> DataFrame:
    """Append the requests not seen in earlier batches to the day-partitioned ``journal_table`` and return them."""
    partition_expr = day_partition("emitida_en")
    if journal_table not in revision:
        revision.write_parts(journal_table, requests_df, partition_expr)
        return revision[journal_table]
    # A redelivered request is an exact duplicate, so deduplication only needs to read its own day's partition.
    affected_days = get_affected_partitions(requests_df, partition_expr)
    new_requests_df = checkpoint(
        filter_new_rows(
            revision.parts(journal_table, affected_days), requests_df, ["solicitud_id"]
        )
    )
    folder_counts = Counter(revision.part_numbers(journal_table))
    days_to_compact = {
        day for day in affected_days if folder_counts[day] >= _MAX_FOLDERS_PER_DAY
    }
    revision.write_parts(
        journal_table,
        new_requests_df.unionByName(revision.parts(journal_table, days_to_compact)),
        partition_expr,
        replacing=days_to_compact,
    )
    return new_requests_df


def get_days_since_earliest(
    revision: Revision, table: str, df: DataFrame, timestamp_col: Column | str
) -> set[int]:
    """Return the day partitions of ``table`` on or after the day of the earliest ``timestamp_col`` in ``df``."""
    min_day = df.agg(F.min(day_partition(timestamp_col))).first()[0]
    return {
        day
        for day in revision.part_numbers(table)
        if min_day is not None and day >= min_day
    }


@dataclass(frozen=True)
class KeyedState:
    """A state ``table`` with one row per ``key``, holding its ``state`` columns and ``counters`` after all requests."""

    journal: str
    table: str
    key: str
    state: tuple[str, ...]
    counters: tuple[str, ...]

    def restart_points(
        self,
        revision: Revision,
        new_requests_df: DataFrame,
        initial_state_df: DataFrame,
    ) -> DataFrame:
        """Return the restart point for each key in ``initial_state_df`` that has new requests.

        ``start`` is the state to replay from, and ``settle_at`` is the cutoff for the next snapshot. ``first`` is the
        issue time of the key's earliest new request, and ``since`` that of its earliest request overall.
        """
        affected_df = new_requests_df.groupBy(self.key).agg(
            F.min("emitida_en").alias("first"), F.max("emitida_en").alias("last")
        )
        keys_df = broadcast_if_small(affected_df)
        key_range_filter = build_key_range_filter(keys_df, self.key)
        affected_df = (
            initial_state_df.filter(key_range_filter)
            .select(self.key, *self.state)
            .join(keys_df, self.key)
        )
        zero_counters = (F.lit(0).cast("bigint").alias(name) for name in self.counters)
        start_state = F.struct(
            F.lit(None).cast("timestamp_ntz").alias("until"),
            *self.state,
            *zero_counters,
        )
        earliest_issued_at = F.col("first")
        if self.table in revision:
            state_df = (
                revision[self.table]
                .filter(key_range_filter)
                .join(keys_df, self.key, "left_semi")
            )
            affected_df = affected_df.join(
                state_df.select(self.key, "settled", "since"), self.key, "left"
            )
            earliest_issued_at = F.least("since", "first")
            start_state = F.when(
                F.col("first") >= F.col("settled.until"), F.col("settled")
            ).otherwise(start_state)
        snapshot_cutoff = F.greatest(
            start_state["until"],
            F.timestamp_add("DAY", F.lit(-LATE_ARRIVAL_DAYS), "last"),
        )
        return broadcast_if_small(
            affected_df.select(
                self.key,
                "first",
                earliest_issued_at.alias("since"),
                start_state.alias("start"),
                snapshot_cutoff.alias("settle_at"),
            )
        )

    def history(self, revision: Revision, restart_points_df: DataFrame) -> DataFrame:
        """Return the requests to replay, each joined with its key's restart point."""
        replay_days = get_days_since_earliest(
            revision,
            self.journal,
            restart_points_df,
            F.greatest("start.until", "since"),
        )
        requests_df = skew_join(
            revision.parts(self.journal, replay_days),
            restart_points_df,
            self.key,
            "inner",
        )
        return requests_df.filter(~is_true(F.col("emitida_en") < F.col("start.until")))

    def store(
        self,
        revision: Revision,
        evaluated_df: DataFrame,
        value_exprs: Mapping[str, Column],
    ) -> None:
        """Upsert the state of each key in ``evaluated_df``.

        ``value_exprs`` maps each state column to its value after a request, and each counter to its increment.
        """
        start_state = F.col("start")
        issued_at = F.col("emitida_en")

        def build_aggregates(condition: Column) -> list[Column]:
            state_after = F.struct(
                *(value_exprs[name].alias(name) for name in self.state)
            )
            latest_state = F.max_by(
                state_after, F.when(condition, F.struct(*REQUEST_SORT_COLUMNS))
            )
            state = {
                name: F.when(latest_state.isNull(), start_state[name]).otherwise(
                    latest_state[name]
                )
                for name in self.state
            }
            increments = {
                name: F.sum(F.when(condition, value_exprs[name].cast("bigint")))
                for name in self.counters
            }
            counters = {
                name: start_state[name] + coalesce_zero(increment)
                for name, increment in increments.items()
            }
            return [value.alias(name) for name, value in (state | counters).items()]

        snapshot = F.struct(
            F.col("settle_at").alias("until"),
            *build_aggregates(issued_at < F.col("settle_at")),
        )
        grouped = evaluated_df.groupBy(self.key, "since", "start", "settle_at")
        state_df = grouped.agg(
            *build_aggregates(F.lit(True)), snapshot.alias("settled")
        ).drop("start", "settle_at")
        state_df = state_df.sortWithinPartitions(self.key)
        table_def = Table({}, segment_key=self.key)
        upsert(
            revision,
            self.table,
            state_df,
            table_def,
            arrange=lambda merged_df: clustered(merged_df, self.key),
        )
