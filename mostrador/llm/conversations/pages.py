"""Split conversations into fixed-size pages, so that no row or task has to hold an oversized conversation.

Each page's turns are hashed independently. One digest per page is then hash-chained along the conversation to identify
the next page's anchor node. Identical prefixes are split at the same depths, so they still get identical digests.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.arrays import python_lists
from mostrador.llm.frames import stored
from mostrador.operators.joins import broadcast_if_small, skew_join

DIGEST_BYTES = 16
ROOT_DIGEST = bytes(DIGEST_BYTES)


def paginate_conversations(conversations: DataFrame, page_size: int) -> DataFrame:
    """Return one row per page of up to ``page_size`` turns, with at least one row per conversation.

    ``path`` lists the page's nodes below its ``anchor`` node, which is ``depth`` turns deep. ``words`` holds the word
    count of each turn. ``continued`` is true for all but the last page of a conversation.
    """

    @F.arrow_udf("array<binary>")
    def chain_digests(digests: pa.Array) -> pa.Array:
        return pa.array(
            (list(accumulate(row, _child_digest)) for row in python_lists(digests)),
            pa.list_(pa.binary()),
        )

    @F.arrow_udf("array<binary>")
    def rebase_paths(anchors: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(anchors.to_pylist(), python_lists(paths))
        rebased = (
            (
                path
                if anchor == ROOT_DIGEST
                else [_child_digest(anchor, node) for node in path]
            )
            for anchor, path in pairs
        )
        return pa.array(rebased, pa.list_(pa.binary()))

    parts = (
        conversations
        if "part" in conversations.columns
        else conversations.withColumn("part", F.lit(0))
    )
    needs_paging = (F.col("part") != 0) | (F.size("turns") > page_size)
    oversized_ids = broadcast_if_small(
        parts.filter(needs_paging).select("conv_id").distinct()
    )
    path_cols = chain_digests("turns.digest").alias("path"), F.col("turns.words").alias(
        "words"
    )
    root_cols = {
        "anchor": F.lit(ROOT_DIGEST),
        "depth": F.lit(0).cast("long"),
        "continued": F.lit(False),
    }
    single_pages = (
        skew_join(parts, oversized_ids, "conv_id", "left_anti")
        .select("conv_id", *path_cols)
        .withColumns(root_cols)
    )
    if oversized_ids.isEmpty():
        return single_pages

    pages = _align_parts_to_pages(
        skew_join(parts, oversized_ids, "conv_id", "left_semi"), page_size
    )
    pages = stored(pages.select("conv_id", "page", *path_cols))
    last_digests = F.sort_array(
        F.collect_list(
            F.struct("page", F.try_element_at("path", F.lit(-1)).alias("last"))
        )
    )["last"]
    page_digests = pages.groupBy("conv_id").agg(
        F.array_compact(last_digests).alias("lasts")
    )
    anchors = F.posexplode(F.array_prepend("ends", F.lit(ROOT_DIGEST))).alias(
        "page", "anchor"
    )
    anchors = page_digests.withColumn("ends", chain_digests("lasts")).select(
        "conv_id", F.size("ends").alias("pages"), anchors
    )
    anchored_pages = pages.join(anchors, ["conv_id", "page"]).withColumns(
        {
            "path": rebase_paths("anchor", "path"),
            "depth": F.col("page") * page_size,
            "continued": F.col("page") < F.col("pages") - 1,
        }
    )
    return single_pages.unionByName(anchored_pages.select(*single_pages.columns))


def add_later_page_totals(pages: DataFrame, subtree_roots: DataFrame) -> DataFrame:
    """Add to each page its conversation's contribution to ``n_children``, ``n_leaves`` and ``saved_tokens`` below it.

    ``subtree_roots`` are the first nodes of the later pages, with totals that cover only their own page. Each is
    attributed to its minimum ``conv_id`` only, so summing over a node's conversations gives exact descendant totals.
    """
    root_totals = subtree_roots.selectExpr(
        "conv_id", "depth - 1 AS depth", "1L AS owned", "n_leaves", "saved_tokens"
    )
    page_totals = (
        pages.filter("continued OR depth > 0")
        .select("conv_id", "depth")
        .join(root_totals, ["conv_id", "depth"], "left")
    )
    depth_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    later_pages_window = depth_window.rowsBetween(Window.unboundedPreceding, -1)
    sums = {
        name: F.sum(name).over(later_pages_window)
        for name in ("n_leaves", "saved_tokens")
    }
    contributions = page_totals.withColumns(
        {"n_children": F.lag("owned").over(depth_window), **sums}
    ).drop("owned")
    return pages.join(
        broadcast_if_small(contributions), ["conv_id", "depth"], "left"
    ).fillna(0, ["n_children", *sums])


def _child_digest(prefix: bytes, turns: bytes) -> bytes:
    return blake2b(prefix + turns, digest_size=DIGEST_BYTES).digest()


def _align_parts_to_pages(parts: DataFrame, page_size: int) -> DataFrame:
    """Regroup arbitrarily sized parts into the ``turns`` of each ``page``. The window only processes part sizes."""
    sizes = parts.select("conv_id", "part", F.size("turns").alias("size"))
    offset = F.sum("size").over(Window.partitionBy("conv_id").orderBy("part")) - F.col(
        "size"
    )
    offsets = sizes.withColumn("before", offset).filter("size > 0 OR before = 0")
    page_expr = f"explode(sequence(before div {page_size}, greatest(before + size - 1, 0) div {page_size})) AS page"
    part_pages = parts.join(offsets, ["conv_id", "part"]).selectExpr(
        "conv_id", "part", "before", "turns", page_expr
    )
    start = (F.col("page") * page_size - F.col("before")).cast("int")
    page_slice = F.slice(
        "turns", F.greatest(start, F.lit(0)) + 1, page_size + F.least(start, F.lit(0))
    )
    sorted_slices = F.sort_array(
        F.collect_list(F.struct("part", page_slice.alias("turns")))
    )["turns"]
    return part_pages.groupBy("conv_id", "page").agg(
        F.flatten(sorted_slices).alias("turns")
    )
