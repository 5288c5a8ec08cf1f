"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the nearby node with the lowest hash, which removes a constant fraction of the
nodes on average, so even a long chain needs only a logarithmic number of iterations. No step groups edges by node,
so a node with a third of all edges causes no skew. Iteration stops when the remaining edges fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.joins import skew_join
from mostrador.session import checkpoint, get_rows_per_task


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of a two-column edge list with its ``component``, identified by an arbitrary member node."""
    edges = checkpoint(edges.toDF("a", "b").dropna().distinct())
    mappings = []
    for iteration in count():
        num_tasks = edges.count() // get_rows_per_task(edges.sparkSession) + 1
        mappings.append(
            checkpoint(_contract_neighbours(edges.coalesce(num_tasks), iteration))
        )
        if num_tasks == 1:
            break
        for side in ("a", "b"):
            edges = skew_join(
                edges, mappings[-1].toDF(side, "component"), side
            ).withColumn(side, F.col("component"))
            edges = edges.drop("component")
        edges = edges.filter("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = checkpoint(edges.distinct())
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = skew_join(mapping, labels.toDF("component", "final"), "component")
        labels = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _contract_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node with the lowest hash (``ticket``) in any of its task-local components."""
    max_rows = get_rows_per_task(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_rows:
                yield _find_local_roots(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _find_local_roots(pa.Table.from_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_df = edges.select(
        "a",
        "b",
        *(F.xxhash64(F.lit(iteration), side).alias(f"ticket_{side}") for side in "ab"),
    )
    local_roots = hashed_df.mapInArrow(
        contract_partition, f"node {node_type}, winner {node_type}, ticket bigint"
    )
    return local_roots.groupBy("node").agg(
        F.min_by("winner", "ticket").alias("component")
    )


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find on a bounded batch of edges, indexing nodes by hash so that the lowest becomes the root."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices.to_numpy()] = np.concatenate(
        [edges["ticket_a"], edges["ticket_b"]]
    )
    hash_order = np.argsort(hashes)
    left, right = np.argsort(hash_order)[endpoints.indices.to_numpy()].reshape(2, -1)
    root = min_component_labels(left, right, len(hashes))
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch(
        {"node": nodes, "winner": nodes.take(root), "ticket": hashes[hash_order][root]}
    )


def min_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the lowest node reachable over the edges ``left[i] - right[i]``."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root
