"""Largest inner products by multiprobe p-stable hashing (Datar et al., 2004; Lv et al., 2007).

A table buckets the rows by several Gaussian projections, each cut into slots of equal width. A query visits its
own bucket and then those a slot away, the likeliest to hold a neighbour first. Rows get one more component that
gives them all the same length, which makes the largest inner product the smallest distance (Bachrach et al., 2014).
That would crowd short rows together beside a long one, so each band of lengths is hashed on its own (Yan et al.,
2018), the longest first, and a query skips the bands that are too short to beat what it has found.

Buckets are dealt into cells of bounded size. Queries travel to the cells they probe, where the candidates are
scored exactly; the best of all tables are then merged.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.arrays import equal_key_slices
from mostrador.llm.frames import stored, tiles
from mostrador.llm.vectors import (
    VectorFormat,
    dimensions,
    sample_rows,
    normalize_rows,
    prepare_vectors,
)
from mostrador.operators.joins import union_all

_LOG = logging.getLogger(__name__)
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"
_QUERIES_PER_TILE = 4096
_SCORES_PER_BATCH = 1 << 20
_MAX_PENDING_PAIRS = 1 << 15
_QUERIES_PER_BATCH = 64
_MAX_PROBES = 64
_BUCKET_WIDTH_FACTOR = 2.5


@dataclass(frozen=True)
class HashTables:
    """The hash functions, as (table, function, ...) arrays, and how many buckets a query visits per table."""

    planes: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    longest: float
    probes: int = _MAX_PROBES

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """The bucket of each row in each table: a random linear combination of its slots."""
        return (
            np.floor(self._positions(_lift_to_unit_sphere(rows, self.longest))).astype(
                np.int64
            )
            * self.multipliers
        ).sum(axis=2)

    def probe_sequence(self, queries: np.ndarray) -> np.ndarray:
        """The buckets to visit, as (query, table, probe), by rising sum of squared gaps to the slots' borders.

        The sum grows with every function, so keeping the best partial choices yields exactly the best overall.
        """
        positions = self._positions(_lift_to_unit_sphere(normalize_rows(queries), 1.0))
        slots = np.floor(positions)
        buckets = (slots.astype(np.int64) * self.multipliers).sum(axis=2, keepdims=True)
        costs = np.zeros(buckets.shape)
        for gap, step in zip(
            np.moveaxis(positions - slots, 2, 0)[..., None],
            self.multipliers.T[..., None],
        ):
            costs = np.concatenate(
                [costs, costs + gap**2, costs + (1 - gap) ** 2], axis=2
            )
            buckets = np.concatenate([buckets, buckets - step, buckets + step], axis=2)
            best = np.argsort(costs, axis=2, kind="stable")[..., : self.probes]
            costs = np.take_along_axis(costs, best, 2)
            buckets = np.take_along_axis(buckets, best, 2)
        return buckets

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.planes, (1, 2)) + self.shifts


class _NormBand(NamedTuple):
    """The ``size`` rows whose Euclidean length is from ``shortest`` to ``longest``."""

    shortest: float
    longest: float
    size: int


def find_nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    count: int = 20,
    target_recall: float = 0.96,
    tables: int = 12,
    sample_size: int = 256,
    cell_rows: int = 65_536,
) -> DataFrame:
    """For each query, the ``count`` rows found with the largest inner product, other than the one with its id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id``, the exact ``score`` in double precision, and the
    ``audited_recall``. Ties go to the smaller id. Up to ``sample_size`` queries are answered by brute force: half
    set the number of hash functions and probes for ``target_recall``, the others measure the recall reached.
    Every row is indexed, and a query whose buckets hold too few rows is compared with all of them.

    A query meets the rows with its own number of components; with others it has no inner product. Rows and queries
    that are not usable take no part. Rows that share an id count once, with their best score. Other columns are
    ignored, and without queries or rows the result is empty.
    """
    answers, hits = [], []
    for dimension in dimensions(queries):
        (asked, query_form), (rows, row_form) = (
            prepare_vectors(table, dimension) for table in (queries, embeddings)
        )
        asked = stored(_with_norm(asked, query_form))
        rows = stored(_with_norm(rows, row_form))
        scorer = _Scorer(query_form, row_form, count)
        sample = sample_rows(asked, sample_size, seed=0)
        truth = _brute_force_neighbours(scorer, sample, rows)
        found = None
        asking = asked
        for band in _compute_norm_bands(rows):
            inside = truth.filter(
                (pc.field("length") >= band.shortest)
                & (pc.field("length") <= band.longest)
            )
            hashing, reached = _tune_hash_tables(
                scorer, sample, inside, band, tables, target_recall
            )
            hits += reached.tolist()
            if (
                found is None
                or not (
                    asking := _filter_unresolved_queries(
                        asked, found, count, band.longest
                    )
                ).isEmpty()
            ):
                members = rows.filter(F.col("length").between(*band[:2]))
                cells = band.size // cell_rows + 1
                met = _search(scorer, hashing, asking, members, cells, cell_rows)
                found = stored(
                    _rank_top_k(
                        met if found is None else union_all([found, met]), count
                    )
                )
        if (
            found is not None
            and not (
                short := _filter_unresolved_queries(asked, found, count, -math.inf)
            ).isEmpty()
        ):
            met = _search(
                scorer, _single_bucket_table(row_form), short, rows, 1, cell_rows
            )
            found = _rank_top_k(union_all([found, met]), count)
        answers.append(
            _rank_top_k(
                asked.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA), count
            )
            if found is None
            else found
        )
    found = answers[0] if len(answers) == 1 else _rank_top_k(union_all(answers), count)
    return found.withColumn(
        "audited_recall", F.lit(sum(hits) / len(hits) if hits else None).cast("double")
    )


def _with_norm(vectors: DataFrame, form: VectorFormat) -> DataFrame:
    @F.arrow_udf("double")
    def length(packed: pa.Array) -> pa.Array:
        matrix = form.matrix(packed)
        return pa.array((matrix * normalize_rows(matrix)).sum(axis=1))

    return vectors.withColumn("length", length("vector"))


def _compute_norm_bands(rows: DataFrame) -> list[_NormBand]:
    """From a histogram in quarter octaves, the longest first. A band ends at a gap, or once it spans an octave."""
    steps = rows.groupBy(F.floor(4 * F.log2("length"))).agg(
        F.min("length"), F.max("length"), F.count("*")
    )
    bands = []
    for _, shortest, longest, size in sorted(steps.collect(), reverse=True):
        if (
            bands
            and longest > 0.8 * bands[-1].shortest
            and shortest >= bands[-1].longest / 2
        ):
            bands[-1] = _NormBand(shortest, bands[-1].longest, bands[-1].size + size)
        else:
            bands.append(_NormBand(shortest, longest, size))
    return bands


def _filter_unresolved_queries(
    queries: DataFrame, found: DataFrame, count: int, longest: float
) -> DataFrame:
    """The queries that lack a neighbour, or whose last one a row no longer than ``longest`` could still displace."""
    lasts = found.filter(F.col("rank") == count).selectExpr(
        "query_id AS vec_id", "score"
    )
    within_reach = F.isnull("score") | (
        F.col("score") <= F.col("length") * longest * (1 + 1e-9)
    )
    return queries.join(lasts, "vec_id", "left").filter(within_reach)


def _search(
    scorer: _Scorer,
    hashing: HashTables,
    queries: DataFrame,
    rows: DataFrame,
    cells: int,
    cell_rows: int,
) -> DataFrame:
    first_cells = np.arange(len(hashing.planes)) * cells

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_cell, buckets in zip(
                first_cells, hashing.buckets(scorer.row_form.matrix(batch["vector"])).T
            ):
                yield batch.append_column("bucket", buckets).append_column(
                    "cell", first_cell + buckets % cells
                )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _QUERIES_PER_BATCH):
                part = batch.slice(first, _QUERIES_PER_BATCH)
                buckets = hashing.probe_sequence(
                    scorer.query_form.matrix(part["vector"])
                )
                query, table, _ = np.indices(buckets.shape).reshape(3, -1)
                cell = first_cells[table] + buckets.ravel() % cells
                probes = pa.table(
                    {"query": query, "cell": cell, "bucket": buckets.ravel()}
                )
                visits = probes.group_by(
                    ["query", "cell"], use_threads=False
                ).aggregate([("bucket", "list")])
                for visit in visits.to_batches():
                    routed = part.take(visit["query"]).append_column(
                        "buckets", visit["bucket_list"]
                    )
                    yield routed.append_column("cell", visit["cell"])

    def rerank(visitors: pa.Table, entries: pa.Table) -> pa.Table:
        return scorer.in_buckets(visitors, entries)

    queries = queries.select("vec_id", "vector")
    rows = rows.select("vec_id", "vector")
    entries = rows.mapInArrow(
        index, "vec_id long, vector binary, bucket long, cell long"
    )
    visitors = stored(
        queries.mapInArrow(
            route, "vec_id long, vector binary, buckets array<long>, cell long"
        )
    )
    return tiles(visitors, entries, "cell", _QUERIES_PER_TILE, cell_rows).applyInArrow(
        rerank, _NEIGHBOURS_SCHEMA
    )


def _rank_top_k(found: DataFrame, count: int) -> DataFrame:
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )


def _brute_force_neighbours(
    scorer: _Scorer, sample: pa.Table, rows: DataFrame
) -> pa.Table:
    """By brute force, the neighbours of each ``asker`` of the sample. Every second one is kept ``for_audit``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from scorer.in_all(sample, batches).to_batches()

    exact = _rank_top_k(rows.mapInArrow(scan, _NEIGHBOURS_SCHEMA), scorer.count).select(
        "query_id", "vec_id"
    )
    truth = (
        rows.join(F.broadcast(exact), "vec_id")
        .dropDuplicates(["query_id", "vec_id"])
        .toArrow()
    )
    asker = pc.index_in(truth["query_id"], sample["vec_id"]).to_numpy()
    return truth.append_column("asker", [asker]).append_column(
        "for_audit", [asker % 2 == 1]
    )


def _tune_hash_tables(
    scorer: _Scorer,
    sample: pa.Table,
    truth: pa.Table,
    band: _NormBand,
    tables: int,
    target_recall: float,
) -> tuple[HashTables, np.ndarray]:
    """The most selective tables that safely reach the target in a band, and which audited neighbours they reach."""
    queries = scorer.query_form.matrix(sample["vector"])
    neighbours = scorer.row_form.matrix(truth["vector"])
    asker = truth["asker"].to_numpy()
    for_audit = truth["for_audit"].to_numpy()
    distances = np.linalg.norm(
        _lift_to_unit_sphere(neighbours, band.longest)
        - _lift_to_unit_sphere(normalize_rows(queries), 1.0)[asker],
        axis=1,
    )
    fitted = int((~for_audit).sum())
    width = _BUCKET_WIDTH_FACTOR * (
        max(np.quantile(distances, 0.75), 1e-6) if fitted else 1.0
    )

    for functions in range(math.ceil(math.log2(band.size)), 0, -1):
        hashing = _random_hash_tables(
            tables, functions, scorer.row_form, width, band.longest
        )
        hits = (
            hashing.probe_sequence(queries)[asker]
            == hashing.buckets(neighbours)[..., None]
        ).any(axis=1)
        reached = np.logical_or.accumulate(hits, axis=1)
        if not fitted:
            # A band in which the sample has no neighbour bears little on recall, so the first tables will do.
            return hashing, reached[for_audit, -1]
        recalls = reached[~for_audit].mean(axis=0)
        enough = np.flatnonzero(
            recalls - 2 * np.sqrt(recalls * (1 - recalls) / fitted) >= target_recall
        )
        if len(enough):
            _LOG.info(
                "%s: %d hash functions, %d probes", band, functions, enough[0] + 1
            )
            return (
                replace(hashing, probes=int(enough[0]) + 1),
                reached[for_audit, enough[0]],
            )
    if band.size > 1:
        _LOG.warning(
            "No hashing reaches the target in %s, so every query is compared with all its rows.",
            band,
        )
    return _single_bucket_table(scorer.row_form), np.ones(for_audit.sum(), bool)


def _random_hash_tables(
    tables: int, functions: int, form: VectorFormat, width: float, longest: float
) -> HashTables:
    random = np.random.default_rng(0)
    shape = (tables, functions)
    planes = random.normal(size=(*shape, form.dimension + 1)) / width
    return HashTables(
        planes, random.random(shape), random.integers(1 << 62, size=shape), longest
    )


def _single_bucket_table(form: VectorFormat) -> HashTables:
    """A table without hash functions, in which every query meets every row."""
    return _random_hash_tables(1, 0, form, 1.0, math.inf)


def _lift_to_unit_sphere(rows: np.ndarray, longest: float) -> np.ndarray:
    scaled = rows / longest
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


@dataclass(frozen=True)
class _Scorer:
    """Exact scoring inside a task."""

    query_form: VectorFormat
    row_form: VectorFormat
    count: int

    def in_all(self, queries: pa.Table, batches: Iterator[pa.RecordBatch]) -> pa.Table:
        leaders = _TopKAccumulator(
            queries["vec_id"].to_numpy(),
            self.query_form.matrix(queries["vector"]),
            self.count,
        )
        for batch in batches:
            leaders.offer(
                np.arange(len(queries)),
                batch["vec_id"].to_numpy(),
                self.row_form.matrix(batch["vector"]),
            )
        return leaders.table()

    def in_buckets(self, queries: pa.Table, entries: pa.Table) -> pa.Table:
        """Score each bucket of a cell against the queries that probe it."""
        leaders = _TopKAccumulator(
            queries["vec_id"].to_numpy(),
            self.query_form.matrix(queries["vector"]),
            self.count,
        )
        lists = queries["buckets"].combine_chunks()
        order = np.argsort(probed := lists.flatten().to_numpy())
        probed = probed[order]
        visitors = lists.value_parent_indices().to_numpy()[order]
        entries = entries.filter(np.isin(entries["bucket"], probed)).sort_by("bucket")
        buckets = entries["bucket"].to_numpy()
        ids = entries["vec_id"].to_numpy()
        rows = self.row_form.matrix(entries["vector"])
        firsts = np.searchsorted(probed, buckets)
        ends = np.searchsorted(probed, buckets, "right")
        for bucket in sorted(
            equal_key_slices(buckets), key=lambda stretch: stretch.start - stretch.stop
        ):
            leaders.offer(
                visitors[firsts[bucket.start] : ends[bucket.start]],
                ids[bucket],
                rows[bucket],
            )
        return leaders.table()


class _TopKAccumulator:
    """The best rows so far for each of some queries, in bounded memory.

    A matrix product rounds differently from one shape to the next, so it only screens. The rows that pass are
    scored again pair by pair, which gives equal vectors equal scores.
    """

    def __init__(self, ids: np.ndarray, queries: np.ndarray, count: int):
        self._ids = ids
        self._queries = queries
        self._count = count
        self._slack = 1e-12 * np.abs(queries).sum(axis=1)
        self._floors = np.full(len(ids), -np.inf)
        self._held = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._pending = 0

    def offer(self, askers: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        first, size = 0, 2 * self._count
        while first < len(ids) and len(askers):
            part = rows[first : first + size]
            bars = self._floors[askers] - self._slack[askers] * np.abs(part).max()
            passed = np.argwhere(self._queries[askers] @ part.T >= bars[:, None])
            for start in range(0, len(passed), _MAX_PENDING_PAIRS):
                asker, row = passed[start : start + _MAX_PENDING_PAIRS].T
                scores = (self._queries[askers[asker]] * part[row]).sum(axis=1)
                self._held.append((askers[asker], ids[first + row], scores))
                self._pending += len(scores)
                if self._pending >= _MAX_PENDING_PAIRS:
                    self._trim()
            first = first + size
            size = min(2 * size, _SCORES_PER_BATCH // len(askers) + 1)

    def table(self) -> pa.Table:
        self._trim()
        asker, ids, scores = self._held[0]
        return pa.table({"query_id": self._ids[asker], "vec_id": ids, "score": scores})

    def _trim(self) -> None:
        asker, ids, scores = map(np.concatenate, zip(*self._held))
        order = np.lexsort((-scores, ids, asker))
        order = order[ids[order] != self._ids[asker[order]]]
        order = order[
            (np.diff(asker[order], prepend=-1) != 0)
            | (np.diff(ids[order], prepend=0) != 0)
        ]
        order = order[np.lexsort((-scores[order], asker[order]))]
        places = np.arange(len(order)) - np.searchsorted(asker[order], asker[order])
        last = order[places == self._count - 1]
        kept = order[places < self._count]
        self._floors[asker[last]] = scores[last]
        self._held, self._pending = [(asker[kept], ids[kept], scores[kept])], 0
