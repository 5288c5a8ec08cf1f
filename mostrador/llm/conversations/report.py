"""Summarize a prefix trie as a single table that can be compared across runs."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mostrador.llm.conversations.prefix_trie import PrefixTrie
from mostrador.operators.layout import clustered

_DIGEST_BATCH_SIZE = 1 << 14


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of the ascending, comma-separated ids that end at each node."""
    nodes = trie.nodes.join(_compute_end_digests(trie.ends), "node", "left").drop(
        "node", "parent"
    )
    return nodes.fillna(sha256().hexdigest(), "ends_sha256")


def _compute_end_digests(ends: DataFrame) -> DataFrame:
    """Sort and serialize each node's ids into pages in parallel. Only hashing is serial, streaming one page at a time."""

    def serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, ids in (batch.columns for batch in batches if len(batch)):
            offsets = np.append(0, pc.run_end_encode(nodes).run_ends)
            pages = pc.binary_join(
                pa.ListArray.from_arrays(offsets, ids.cast(pa.string())), ","
            )
            yield pa.record_batch(
                {
                    "node": nodes.take(offsets[:-1]),
                    "first": ids.take(offsets[:-1]),
                    "page": pages,
                }
            )

    def hash_pages(pages: Iterator[tuple[bytes, str]]) -> str:
        hasher = sha256(next(pages)[1].encode())
        for _, page in pages:
            hasher.update(f",{page}".encode())
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for page in zip(batch["node"].to_pylist(), batch["page"].to_pylist())
        )
        rows = (
            (node, hash_pages(node_pages))
            for node, node_pages in groupby(pages, itemgetter(0))
        )
        while chunk := list(islice(rows, _DIGEST_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*chunk)), ["node", "ends_sha256"])

    sorted_ends = clustered(ends.select("node", "conv_id"), "node", "conv_id")
    serialized = sorted_ends.mapInArrow(
        serialize_ids, "node binary, first long, page string"
    ).repartition("node")
    return serialized.sortWithinPartitions("node", "first").mapInArrow(
        hash_partition, "node binary, ends_sha256 string"
    )
