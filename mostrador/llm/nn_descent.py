"""Near-duplicate detection for embeddings with NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector keeps a short list of its best neighbours so far. A link is a pair of vectors whose cosine
similarity meets the threshold. Each pass takes candidates first from shared leaves of random projection trees, and
then from neighbours of neighbours: all vectors that list, or are listed by, the same pivot are compared pairwise.
Passes repeat until few new links are found and the recall, audited against brute force, meets the target.

A neighbour list is saturated when all its entries are links, and its capacity then doubles. If it is still saturated
at maximum capacity, the vector is compared with its whole connected component, whose links are counted but never
materialised. A component too diffuse for that, such as a long chain, is instead searched again with longer lists.
Components are built from a spanning forest of every link found, so truncating a list never splits one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from mostrador.llm.arrays import equal_key_slices
from mostrador.llm.frames import stored, tiles
from mostrador.llm.vectors import VectorFormat, dimensions, sample_rows, prepare_vectors
from mostrador.operators.components import connected_components, min_component_labels
from mostrador.operators.dml import first_per_key
from mostrador.operators.joins import broadcast_if_small, skew_join, union_all

_LOG = logging.getLogger(__name__)
_CANDIDATES_SCHEMA = "vec_id long, other long, priority double"
# A link's priority is this value minus its cosine; any other neighbour's priority is its cosine. Links therefore
# rank first, and an overflowing list keeps the weakest links, which are the bridges between dense clusters.
_LINK_PRIORITY = 4.0
_IS_LINK = "priority > 2"
_NO_MIN_PRIORITY = -2.0
_MAX_LIST_SIZE = 256
_TILE_ROWS = 2048
_COSINES_PER_BATCH = 1 << 20
_CENTRE_SAMPLE_SIZE = 64


class RecallError(RuntimeError):
    """Raised when the audited recall is still below the minimum after the last pass."""


@dataclass(frozen=True)
class NNDescentConfig:
    """Search parameters for NN-descent. Neighbour lists grow from ``neighbours`` to ``max_neighbours`` entries.

    In a saturated component with more than ``max_rim`` vectors outside its dense core, they grow up to 256 entries.

    Each pass builds ``trees`` random projection trees with leaves of ``leaf_size``. The audit compares ``audit_size``
    sampled vectors with all others, growing the sample up to ``max_audit_size`` until ``audited_vectors`` of them have
    a link. The search converges when both their neighbour lists and their final link counts reach ``target_recall``,
    and the number of listed links before the latest pass was at least that fraction of the current number. After
    ``max_passes`` it stops with a warning, or raises ``RecallError`` if recall is below ``least_recall``.
    """

    neighbours: int = 4
    max_neighbours: int = 16
    max_rim: int = 16_384
    trees: int = 12
    leaf_size: int = 512
    audit_size: int = 1024
    max_audit_size: int = 16_384
    audited_vectors: int = 32
    target_recall: float = 0.99
    least_recall: float = 0.9
    max_passes: int = 12


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    descent: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link and group vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its connected component), ``kept``
    (whether the row has that id), and ``audited_recall``: the fraction of a sample's true links to non-identical
    vectors that ``n_links`` counts. The recall is null if the sample has no links. Pairs below the threshold are never
    linked.

    Cosine similarity is undefined across dimensions, so each dimension is searched separately and the lowest recall
    is reported. Invalid rows have no links, and rows with a null id have no component. Duplicate rows count as one
    vector but each appears in the output. Other columns are ignored, and empty input gives an empty result.
    """
    results, recalls = [], []
    for dimension in dimensions(embeddings, at_least=2):
        valid_df, vector_format = prepare_vectors(embeddings, dimension)
        vectors_df = stored(
            valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        )
        nodes_df = stored(
            vectors_df.groupBy("vector").agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
            )
        )
        linked_df, recall = _NNDescentSearch(vector_format, threshold, descent).descend(
            nodes_df
        )
        results.append(
            skew_join(
                vectors_df,
                linked_df.select("vector", "n_links", "component_id"),
                "vector",
            ).drop("vector")
        )
        recalls += [] if recall is None else [recall]

    components_df = (
        results[0]
        if len(results) == 1
        else first_per_key(union_all(results), ["vec_id"], "component_id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return skew_join(
        embeddings.select(F.col("vec_id").cast("long")), components_df, "vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
        F.lit(min(recalls, default=None)).cast("double").alias("audited_recall"),
    )


def _assign_components(
    nodes_df: DataFrame, links: DataFrame, forest_edges_df: DataFrame
) -> DataFrame:
    """Add ``component_id``, ``most_listed`` and ``reached`` to each node.

    ``most_listed`` is the maximum degree over the listed links in the node's component. ``reached`` is the number of
    vectors in the node and its directly linked nodes, including duplicates.
    """
    symmetric_df = links.union(links.select("other", "vec_id")).distinct()
    weighted_df = skew_join(
        symmetric_df, nodes_df.select(F.col("vec_id").alias("other"), "copies"), "other"
    )
    degrees_df = weighted_df.groupBy("vec_id").agg(
        F.count("*").alias("listed"), F.sum("copies").alias("partners")
    )
    labels_df = connected_components(forest_edges_df).toDF("vec_id", "label")
    labelled_df = (
        nodes_df.join(degrees_df, "vec_id", "left")
        .join(labels_df, "vec_id", "left")
        .fillna(0, ["listed", "partners"])
    )
    labelled_df = stored(labelled_df.withColumn("label", F.coalesce("label", "vec_id")))
    components_df = labelled_df.groupBy("label").agg(
        F.min("vec_id").alias("component_id"), F.max("listed").alias("most_listed")
    )
    neighbourhood_size = (F.col("copies") + F.col("partners")).alias("reached")
    return skew_join(labelled_df, components_df, "label").select(
        *nodes_df.columns, "component_id", "most_listed", neighbourhood_size
    )


@dataclass(frozen=True)
class _NNDescentSearch:
    """Runs NN-descent. Neighbour lists are stored as rows of ``vec_id``, ``other`` and ``priority``."""

    form: VectorFormat
    threshold: float
    descent: NNDescentConfig

    def descend(self, nodes_df: DataFrame) -> tuple[DataFrame, float | None]:
        """Return the nodes with ``n_links`` and ``component_id`` added, and the audited recall of the link counts."""
        target_recall = self.descent.target_recall
        max_passes = self.descent.max_passes
        audit_rows = self._audit_counts(nodes_df)
        is_audited = F.expr(
            f"vec_id IN ({', '.join(str(row.vec_id) for row in audit_rows) or 'NULL'})"
        )
        # Audit the neighbour lists too, because the counts of one huge component would mask links missed elsewhere.
        expected_links = sum(
            min(row.links, self.descent.max_neighbours) for row in audit_rows
        )
        neighbours_df, forest_dfs, total_links = (
            nodes_df.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA).limit(0),
            [],
            0,
        )

        def merge_candidates(candidates_df: DataFrame) -> DataFrame:
            candidates_df = stored(candidates_df)
            forest_dfs.append(
                candidates_df.filter("priority IS NULL").select("vec_id", "other")
            )
            return self._merge(
                neighbours_df, candidates_df.filter("priority IS NOT NULL")
            )

        for pass_idx in range(max_passes):
            neighbours_df = merge_candidates(self._leaf_offers(nodes_df, pass_idx))
            neighbours_df = merge_candidates(
                self._neighbour_offers(nodes_df, neighbours_df)
            )
            previous_total, (total_links, audited_links) = (
                total_links,
                neighbours_df.filter(_IS_LINK)
                .agg(F.count("*"), F.count_if(is_audited))
                .first(),
            )
            _LOG.info(
                "NN-descent pass %d: %d listed links, %d of %d audited ones",
                pass_idx + 1,
                total_links,
                audited_links,
                expected_links,
            )
            converged = (
                pass_idx > 0
                and audited_links >= target_recall * expected_links
                and previous_total >= target_recall * total_links
            )
            if converged or pass_idx == max_passes - 1:
                result_df = self._counted(
                    nodes_df, neighbours_df, union_all(forest_dfs)
                )
                recalled_links = (
                    result_df.filter(is_audited)
                    .agg(F.sum(F.col("n_links") + 1 - F.col("copies")))
                    .first()[0]
                )
                recall = (
                    recalled_links / sum(row.partners for row in audit_rows)
                    if audit_rows
                    else None
                )
                if converged and (recall is None or recall >= target_recall):
                    break
        else:
            message = f"NN-descent did not settle in {max_passes} passes; its audited recall is {recall}."
            if recall is not None and recall < self.descent.least_recall:
                raise RecallError(
                    f"{message} Allow more passes, trees or larger leaves."
                )
            _LOG.warning(message)
        return result_df, recall

    def _counted(
        self, nodes_df: DataFrame, neighbours_df: DataFrame, forest_edges_df: DataFrame
    ) -> DataFrame:
        """Add ``component_id`` and ``n_links``, recounting the links in every component with a saturated list."""
        members_df = stored(
            _assign_components(
                nodes_df,
                neighbours_df.filter(_IS_LINK).select("vec_id", "other"),
                forest_edges_df,
            )
        )
        counts_df = stored(
            self.count_in_groups(
                members_df.filter(F.col("most_listed") >= self.descent.max_neighbours)
            )
        )
        return members_df.join(counts_df, "vec_id", "left").withColumn(
            "n_links", F.coalesce("counted", "reached") - 1
        )

    def count_in_groups(self, members_df: DataFrame) -> DataFrame:
        """For each member, count exactly how many vectors in its component meet the threshold, including itself.

        Vectors within half the threshold angle of the component's centroid form its core, and are all linked to each
        other by the triangle inequality. Only the rim (the vectors outside the core) needs comparing, so a huge
        component of near-duplicates takes linear time. A rim of ``max_rim`` vectors costs each member about as many
        comparisons as the search itself. Larger rims are first searched again with longer neighbour lists, and are
        only compared exhaustively if the component saturates even the longest lists.
        """
        half_angle_cosine = ((1 + self.threshold) / 2) ** 0.5 + 1e-9

        def compute_centroid(sample: pa.Table) -> pa.Table:
            direction_sum = self.form.directions(sample["vector"]).sum(axis=0)
            return pa.table(
                {
                    "component_id": sample["component_id"][:1],
                    "centre": [direction_sum.tobytes()],
                }
            )

        @F.arrow_udf("boolean")
        def is_in_core(vectors: pa.Array, packed_centroids: pa.Array) -> pa.Array:
            centroids = VectorFormat(self.form.dimension, "<f8").matrix(
                packed_centroids
            )
            dot_products = (self.form.directions(vectors) * centroids).sum(axis=1)
            return pa.array(
                dot_products > half_angle_cosine * np.linalg.norm(centroids, axis=1)
            )

        sample_rank = F.row_number().over(
            Window.partitionBy("component_id").orderBy(F.xxhash64("vec_id"))
        )
        samples_df = members_df.withColumn("ticket", sample_rank).filter(
            F.col("ticket") <= _CENTRE_SAMPLE_SIZE
        )
        centroids_df = samples_df.groupBy("component_id").applyInArrow(
            compute_centroid, "component_id long, centre binary"
        )
        flagged_df = skew_join(members_df, centroids_df, "component_id").withColumn(
            "core", is_in_core("vector", "centre")
        )
        flagged_df = stored(
            flagged_df.select("component_id", "vec_id", "vector", "copies", "core")
        )
        diffuse_components_df = broadcast_if_small(
            flagged_df.filter("NOT core")
            .groupBy("component_id")
            .count()
            .filter(F.col("count") > self.descent.max_rim)
        )
        if (
            self.descent.max_neighbours >= _MAX_LIST_SIZE
            or diffuse_components_df.isEmpty()
        ):
            return self._count_around_cores(flagged_df)
        diffuse_df, compact_df = (
            skew_join(flagged_df, diffuse_components_df, "component_id", how)
            for how in ("left_semi", "left_anti")
        )
        expanded_config = replace(
            self.descent,
            max_neighbours=min(4 * self.descent.max_neighbours, _MAX_LIST_SIZE),
        )
        recounted_df, _ = replace(self, descent=expanded_config).descend(
            stored(diffuse_df.select("vector", "vec_id", "copies"))
        )
        return self._count_around_cores(compact_df).union(
            recounted_df.selectExpr("vec_id", "n_links + 1")
        )

    def _count_around_cores(self, members_df: DataFrame) -> DataFrame:
        core_sizes_df = (
            members_df.filter("core")
            .groupBy("component_id")
            .agg(F.sum("copies").alias("counted"))
        )
        core_counts_df = skew_join(
            members_df.filter("core"), core_sizes_df, "component_id"
        ).select("vec_id", "counted")
        if members_df.filter("NOT core").isEmpty():
            return core_counts_df

        def count_rim_links(rim: pa.Table, members: pa.Table) -> pa.Table:
            is_link = (
                self.form.directions(rim["vector"])
                @ self.form.directions(members["vector"]).T
                >= self.threshold
            )
            core_to_rim_counts = (
                rim["copies"].to_numpy() @ is_link * members["core"].to_numpy()
            )
            counts = np.concatenate(
                [is_link @ members["copies"].to_numpy(), core_to_rim_counts]
            )
            return pa.table(
                {
                    "vec_id": np.concatenate([rim["vec_id"], members["vec_id"]]),
                    "counted": counts,
                }
            )

        cogrouped = tiles(
            members_df.filter("NOT core"),
            members_df,
            "component_id",
            _TILE_ROWS,
            _TILE_ROWS,
        )
        counts_df = core_counts_df.union(
            cogrouped.applyInArrow(count_rim_links, "vec_id long, counted long")
        )
        return counts_df.groupBy("vec_id").agg(F.sum("counted").alias("counted"))

    def _audit_counts(self, nodes_df: DataFrame) -> list[Row]:
        """Return exact link counts for a sample of the nodes.

        The sample grows until it has enough linked nodes, covers all nodes or reaches ``max_audit_size``.
        """
        audit_rows = []
        num_checked = 0
        sample_size = self.descent.audit_size
        while True:
            sample = sample_rows(nodes_df, sample_size, seed=0)
            audit_rows += self._true_links(nodes_df, sample.slice(num_checked))
            if (
                len(audit_rows) >= self.descent.audited_vectors
                or len(sample) < sample_size
                or sample_size >= self.descent.max_audit_size
            ):
                return audit_rows
            num_checked = sample_size
            sample_size = min(4 * sample_size, self.descent.max_audit_size)

    def _true_links(self, nodes_df: DataFrame, sample: pa.Table) -> list[Row]:
        """Count by brute force the ``links`` of each sampled node that has any; ``partners`` includes duplicates."""
        ids = sample["vec_id"].to_numpy()
        directions = self.form.directions(sample["vector"])

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            link_counts, weighted_counts = np.zeros((2, len(ids)), np.int64)
            for batch in _split_batches(
                batches, _COSINES_PER_BATCH // (len(ids) + 1) + 1
            ):
                is_link = (
                    directions @ self.form.directions(batch["vector"]).T
                    >= self.threshold
                )
                is_link &= ids[:, None] != batch["vec_id"].to_numpy()
                link_counts += is_link.sum(axis=1)
                weighted_counts += is_link @ batch["copies"].to_numpy()
            yield pa.record_batch(
                {"vec_id": ids, "links": link_counts, "partners": weighted_counts}
            ).filter(link_counts > 0)

        grouped_counts = nodes_df.mapInArrow(
            count_links, "vec_id long, links long, partners long"
        ).groupBy("vec_id")
        return grouped_counts.agg(
            F.sum("links").alias("links"), F.sum("partners").alias("partners")
        ).collect()

    def _leaf_offers(self, nodes_df: DataFrame, seed: int) -> DataFrame:
        """Generate candidates by sorting on random hyperplane signatures and comparing consecutive chunks.

        Using fixed-size chunks as leaves guarantees that no leaf is oversized.
        """
        num_trees, depth = self.descent.trees, 32
        planes = np.random.default_rng(seed).normal(
            size=(self.form.dimension, num_trees * depth)
        )

        @F.arrow_udf("array<bigint>")
        def compute_tree_paths(vectors: pa.Array) -> pa.Array:
            signatures = np.packbits(
                self.form.directions(vectors) @ planes > 0, axis=1
            ).view(">u4")
            return pa.array(
                list(signatures + (np.arange(num_trees) << depth)), pa.list_(pa.int64())
            )

        def compare_within_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for leaf in _split_batches(batches, self.descent.leaf_size):
                yield from self._offers(leaf, [slice(0, len(leaf))])

        paths_df = nodes_df.select(
            "vec_id", "vector", F.explode(compute_tree_paths("vector")).alias("path")
        )
        sort_keys = ["path", F.xxhash64("path", "vec_id")]
        leaves_df = paths_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return leaves_df.withColumn("floor", F.lit(_NO_MIN_PRIORITY)).mapInArrow(
            compare_within_leaves, _CANDIDATES_SCHEMA
        )

    def _neighbour_offers(
        self, nodes_df: DataFrame, neighbours_df: DataFrame
    ) -> DataFrame:
        """Run the local join: compare each pivot, its neighbours and its top reverse neighbours pairwise."""
        reverse_df = neighbours_df.select(
            F.col("other").alias("vec_id"), F.col("vec_id").alias("other"), "priority"
        )
        top_reverse_df = _top_k_per_vector(reverse_df, self.descent.neighbours).select(
            "vec_id", "other"
        )
        neighbourhoods_df = nodes_df.select("vec_id", "vec_id").toDF("pivot", "vec_id")
        neighbourhoods_df = (
            neighbourhoods_df.union(neighbours_df.select("vec_id", "other"))
            .union(top_reverse_df)
            .distinct()
        )
        min_priorities_df = neighbours_df.filter("place = capacity").select(
            "vec_id", F.col("priority").alias("floor")
        )
        vectors_df = (
            nodes_df.drop("copies")
            .join(min_priorities_df, "vec_id", "left")
            .fillna(_NO_MIN_PRIORITY, "floor")
        )

        def compare_within_neighbourhoods(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(
                batches, _COSINES_PER_BATCH // self.descent.max_neighbours**2 + 1
            ):
                members = batch["members"]
                yield from self._offers(
                    pa.RecordBatch.from_struct_array(members.flatten()),
                    equal_key_slices(members.value_parent_indices().to_numpy()),
                )

        members = F.collect_list(F.struct("vec_id", "vector", "floor")).alias("members")
        return (
            skew_join(neighbourhoods_df, vectors_df, "vec_id", "inner")
            .groupBy("pivot")
            .agg(members)
            .mapInArrow(compare_within_neighbourhoods, _CANDIDATES_SCHEMA)
        )

    def _offers(
        self, batch: pa.RecordBatch, groups: list[slice]
    ) -> list[pa.RecordBatch]:
        """Return deduplicated candidates: each row's links or best match in its group that outrank its last list entry.

        These are followed by rows with a null priority, which form a spanning forest of all links in the groups,
        including those not returned as candidates.
        """
        ids = batch["vec_id"].to_numpy()
        min_priorities = batch["floor"].to_numpy()
        directions = self.form.directions(batch["vector"])
        unique_ids, inverse_idx = np.unique(ids, return_inverse=True)
        candidates, links = [], []
        for group in groups:
            priorities = directions[group] @ directions[group].T
            np.subtract(
                _LINK_PRIORITY,
                priorities,
                out=priorities,
                where=priorities >= self.threshold,
            )
            priorities[ids[group, None] == ids[group]] = _NO_MIN_PRIORITY
            cutoffs = np.minimum(priorities.max(axis=1), 2)
            is_link = priorities > 2
            links.append(
                inverse_idx[group][
                    np.array(np.nonzero(is_link & (ids[group, None] < ids[group])))
                ]
            )
            overflow_idx = np.flatnonzero(
                is_link.sum(axis=1) > self.descent.max_neighbours
            )
            if len(overflow_idx):
                cutoffs[overflow_idx] = np.sort(priorities[overflow_idx], axis=1)[
                    :, -self.descent.max_neighbours
                ]
            src_idx, dst_idx = np.nonzero(
                priorities >= np.maximum(cutoffs, min_priorities[group] + 1e-9)[:, None]
            )
            candidates.append(
                (
                    ids[group][src_idx],
                    ids[group][dst_idx],
                    priorities[src_idx, dst_idx].round(9),
                )
            )
        candidate_table = pa.table(
            [np.concatenate(column) for column in zip(*candidates)],
            ["vec_id", "other", "priority"],
        )
        roots = unique_ids[min_component_labels(*np.hstack(links), len(unique_ids))]
        forest = pa.record_batch(
            [unique_ids, roots, pa.nulls(len(roots), pa.float64())],
            candidate_table.column_names,
        )
        deduped_table = candidate_table.group_by(
            candidate_table.column_names, use_threads=False
        ).aggregate([])
        return [*deduped_table.to_batches(), forest.filter(unique_ids != roots)]

    def _merge(self, neighbours_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Merge candidates and keep each list's top entries, doubling ``capacity`` until it exceeds ``links``."""
        min_capacity = self.descent.neighbours
        max_capacity = self.descent.max_neighbours
        # Rounding can give one pair two different priorities, so keep extra entries until after deduplication.
        grouped_pairs = _top_k_per_vector(
            candidates_df.union(neighbours_df.select(*candidates_df.columns)),
            2 * max_capacity,
        ).groupBy("vec_id", "other")
        ranked_df = _top_k_per_vector(
            grouped_pairs.agg(F.max("priority").alias("priority")), max_capacity
        )
        counted_df = ranked_df.withColumn(
            "links", F.count_if(F.expr(_IS_LINK)).over(Window.partitionBy("vec_id"))
        )
        doublings = F.greatest(
            F.ceil(F.log2((F.col("links") + 0.5) / min_capacity)), F.lit(0)
        )
        capacity = F.least(
            min_capacity * F.pow(F.lit(2), doublings), F.lit(max_capacity)
        ).cast("int")
        return stored(
            counted_df.withColumn("capacity", capacity).filter("place <= capacity")
        )


def _top_k_per_vector(entries: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` entries per vector by priority.

    Spark applies the limit within each task before the shuffle, so high-degree vectors do not become hot keys.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("vec_id").orderBy(F.desc("priority"), "other")
    )
    return entries.withColumn("place", rank).filter(F.col("place") <= count)


def _split_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )
