"""Build the prefix trie of all conversations from z-fast tries of bounded size.

Only turn digests are shuffled. A subtree that fits in one task is built there in full. An oversized subtree is inserted
in batches: a random sample of its conversations forms a trunk, the rest find their exit point from that trunk by fat
binary search, and the suffixes below each exit form smaller subtrees for the next batch. Edges are then expanded into
one node per turn, in reverse batch order, with each subtree passing one summary row up to its parent trunk.

An oversized conversation is split into pages, which are inserted in parallel. Pages after the first are built twice:
first separately, to compute their contribution to their ancestors' totals, and then together with all other pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.logic import is_true
from mostrador.llm.arrays import python_lists, release_memory
from mostrador.llm.conversations.pages import (
    DIGEST_BYTES,
    ROOT_DIGEST,
    paginate_conversations,
    add_later_page_totals,
)
from mostrador.llm.conversations.zfast import ZFastTrie
from mostrador.llm.frames import stored
from mostrador.operators.joins import broadcast_if_small, skew_join, union_all
from mostrador.operators.ranking import with_group_row_number

_TRUNK_SHARE = 0.125
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The remaining suffix of a page: the ``path`` below the ``anchor`` node in subtree ``trunk``, plus the totals that
# the conversation's later pages contribute to its last node.
_PATHS_SCHEMA = (
    "conv_id long, trunk binary, anchor binary, depth long, path array<binary>, words array<long>,"
    " n_children long, n_leaves long, saved_tokens long"
)
_PATH_COLUMNS = [column.split()[0] for column in _PATHS_SCHEMA.split(",")]
_DESCENDANT_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_SUM_COLUMNS = ("n_convs", *_DESCENDANT_COLUMNS)
_EXPANDED_SCHEMA = pa.schema(
    [
        *((name, pa.binary()) for name in ("node", "parent", "trunk")),
        *((name, pa.int64()) for name in ("depth", "conv_id", *_SUM_COLUMNS)),
    ]
)
_NODES_SCHEMA = (
    "node binary, parent binary, trunk binary, depth long, conv_id long, n_convs long, n_children long,"
    " n_leaves long, saved_tokens long, parent_conv_id long, grafted boolean"
)


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to the ``node`` of its last turn."""

    nodes: DataFrame
    ends: DataFrame


class _InsertBatch(NamedTuple):
    """The paths ``inserted`` in one batch, the number of hash ``blocks``, and the paths that ``ended`` at their anchor."""

    inserted: DataFrame
    blocks: int
    ended: DataFrame


def group_turns(turns: DataFrame, turns_per_part: int = 10_000) -> DataFrame:
    """Collect the ordered ``turns`` of each ``conv_id``, each as a ``digest`` of role and text and a ``words`` count.

    Each conversation has one row per ``turns_per_part`` turns, numbered by ``part`` starting at 0.
    Turns are ordered by ``turn`` (nulls first), with ties broken by role and then text. A null role or text is treated
    as empty, long texts are not truncated, and duplicate rows count as separate turns. Rows with a null ``conv_id``
    are dropped. Extra columns are ignored, and empty input returns no rows.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").dropna(
        subset="conv_id"
    )
    rows = rows.fillna("", ["role", "text"]).withColumn(
        "position", F.xxhash64("conv_id", "turn")
    )
    # Only tied turns need their text shuffled, as a tiebreaker.
    ties = broadcast_if_small(rows.groupBy("position").count().filter("count > 1"))
    serialized = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    digest = F.substring(F.unhex(F.sha2(serialized, 256)), 1, DIGEST_BYTES).alias(
        "digest"
    )
    content = F.struct(
        digest, F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("words")
    ).alias("content")
    turn = F.struct(
        "turn", F.when(F.col("count") > 1, F.struct("role", "text")), content
    )
    turn_rows = skew_join(rows, ties, "position").select(
        "conv_id", turn.alias("turn"), F.lit(0).cast("long").alias("part")
    )

    oversized_ids = broadcast_if_small(
        rows.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )
    if not oversized_ids.isEmpty():
        # A unique id lets range partitioning split even duplicate rows, whose relative order does not matter.
        oversized = skew_join(
            turn_rows, oversized_ids, "conv_id", "left_semi"
        ).withColumn("arrival", F.monotonically_increasing_id())
        oversized = with_group_row_number(
            stored(oversized), "conv_id", ["turn", "arrival"], "place"
        )
        oversized = oversized.selectExpr(
            "conv_id", "turn", f"(place - 1) div {turns_per_part} AS part"
        )
        turn_rows = skew_join(
            turn_rows, oversized_ids, "conv_id", "left_anti"
        ).unionByName(oversized)
    return stored(
        turn_rows.groupBy("conv_id", "part").agg(
            F.sort_array(F.collect_list("turn"))["content"].alias("turns")
        )
    )


def build_prefix_trie(
    conversations: DataFrame, turns_per_task: int = 100_000
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, from conversations in the ``group_turns`` format.

    ``node`` and ``parent`` are 128-bit digests, and ``depth`` is measured in turns. ``n_convs`` counts the
    conversations with that prefix, ``conv_id`` is their minimum id, and ``parent_conv_id`` is the parent's minimum id.
    ``n_children`` counts direct children and ``n_leaves`` counts the leaves of the subtree, including the node itself.
    ``saved_tokens`` is the number of words saved in that subtree by processing each shared turn only once.

    The root has depth 0 and no parent. Duplicate conversations end at the same node, and a conversation with no turns
    ends at the root. Empty input produces no nodes. ``turns_per_task`` bounds memory regardless of prefix skew or
    conversation length, and affects only the digests in the output. Parts may be any size, and the ``part`` column
    is optional if every conversation is a single row.
    """
    root = F.lit(ROOT_DIGEST)
    pages = stored(
        paginate_conversations(
            conversations, max(1, int(_TRUNK_SHARE * turns_per_task))
        )
    ).withColumn("trunk", root)
    zero_totals = dict.fromkeys(_DESCENDANT_COLUMNS, F.lit(0).cast("long"))
    paths = pages.withColumns(
        zero_totals | {"n_children": F.col("continued").cast("long")}
    )
    if not (later_pages := paths.filter("depth > 0")).isEmpty():
        paths = add_later_page_totals(
            pages,
            _build_nodes(later_pages, turns_per_task)[0][-1].filter(
                "trunk IS NOT NULL"
            ),
        )
    node_batches, anchor_totals = _build_nodes(paths, turns_per_task)

    root_cols = {
        "node": root,
        "depth": F.lit(0).cast("long"),
        "n_leaves": F.greatest("n_leaves", F.lit(1)),
    }
    root_node = stored(
        anchor_totals.filter(F.col("anchor") == root)
        .withColumns(root_cols)
        .drop("trunk", "anchor")
    )
    nodes = union_all(node_batches)
    parents = stored(
        union_all([root_node, nodes.filter("grafted")]).selectExpr(
            "node AS parent", "conv_id AS parent_conv_id"
        )
    )
    subtree_roots = skew_join(
        nodes.filter("trunk IS NOT NULL").drop("parent_conv_id"), parents, "parent"
    )
    nodes = union_all([root_node, subtree_roots, nodes.filter("trunk IS NULL")])
    end_node = F.coalesce(F.try_element_at("path", F.lit(-1)), root).alias("node")
    return PrefixTrie(
        nodes.select(
            "node", "parent", "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS
        ),
        pages.filter("NOT continued").select("conv_id", end_node),
    )


def _build_nodes(
    paths: DataFrame, turns_per_task: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the nodes of each batch in reverse batch order, and the totals below each anchor in ``paths``."""
    node_batches = []
    anchor_totals = _aggregate_by_anchor(paths.limit(0))
    for batch in reversed(
        list(_plan_batches(paths.select(*_PATH_COLUMNS), turns_per_task))
    ):
        grouped_paths = batch.inserted.withColumn(
            "block", _hash_bucket(_subtree_key(), batch.blocks)
        ).groupBy("block")
        grouped_totals = _realias_columns(
            anchor_totals.withColumn("block", _hash_bucket("trunk", batch.blocks))
        ).groupBy("block")
        node_batches.append(
            stored(
                grouped_paths.cogroup(grouped_totals).applyInArrow(
                    _expand, _NODES_SCHEMA
                )
            )
        )
        anchor_totals = _aggregate_by_anchor(
            batch.ended, node_batches[-1].filter("trunk IS NOT NULL")
        )
    return node_batches, anchor_totals


def _subtree_key() -> Column:
    """Return the first node of a path, which identifies its subtree."""
    return F.get("path", 0)


def _hash_bucket(key: Column | str, count: Column | int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count))


def _realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias every column so that both sides of a cogroup can derive from the same DataFrame."""
    return df.select([F.col(name).alias(name) for name in df.columns])


def _plan_batches(paths: DataFrame, turns_per_task: int) -> Iterator[_InsertBatch]:
    """Yield all small subtrees plus a sampled trunk of each oversized one, then repeat on the remaining suffixes."""
    sample_key = F.pmod(F.xxhash64("conv_id", "depth"), F.lit(1 << 52)) / (1 << 52)
    while True:
        ended = paths.filter("size(words) = 0")
        active = paths.filter("size(words) > 0")
        total_turns = active.agg(F.sum(F.size("words"))).first()[0] or 0
        num_blocks = (
            total_turns // turns_per_task
            + 4 * paths.sparkSession.sparkContext.defaultParallelism
        )
        subtree_sizes = active.groupBy(_subtree_key().alias("head")).agg(
            F.sum(F.size("path")).alias("turns"),
            F.count("*").alias("members"),
            F.min(sample_key).alias("lowest"),
        )
        oversized = broadcast_if_small(
            subtree_sizes.filter(
                (F.col("turns") > turns_per_task) & (F.col("members") > 1)
            )
        )
        if oversized.isEmpty():
            yield _InsertBatch(active, num_blocks, ended)
            return
        with_sizes = skew_join(
            active.withColumn("head", _subtree_key()), oversized, "head"
        )
        threshold = F.greatest("lowest", _TRUNK_SHARE * turns_per_task / F.col("turns"))
        yield _InsertBatch(
            with_sizes.filter(~is_true(sample_key > threshold)).select(*_PATH_COLUMNS),
            num_blocks,
            ended,
        )
        with_sizes = with_sizes.withColumn(
            "slices", F.least(F.ceil(F.col("turns") / turns_per_task), "members")
        )
        paths = stored(
            _split_paths_at_trunks(
                with_sizes.filter(sample_key <= threshold),
                with_sizes.filter(sample_key > threshold),
            )
        )


def _split_paths_at_trunks(trunks: DataFrame, pending: DataFrame) -> DataFrame:
    """Split each pending path where it leaves its trunk. Paths are salted into slices, each with a trunk replica."""

    def find_exit_depths(trunk: pa.Table, paths: pa.Table) -> pa.Table:
        trie = ZFastTrie(python_lists(trunk["path"]))
        exit_depths = pa.array(
            [trie.locate(path)[1] for path in python_lists(paths["path"])], pa.int32()
        )
        return paths.select(_PATH_COLUMNS).append_column("shared", exit_depths)

    replicated = _realias_columns(
        trunks.selectExpr("head", "explode(sequence(0, slices - 1)) AS slice", "path")
    )
    salted = _realias_columns(
        pending.select(
            "head",
            _hash_bucket("conv_id", F.col("slices")).alias("slice"),
            *_PATH_COLUMNS,
        )
    )
    cogrouped = replicated.groupBy("head", "slice").cogroup(
        salted.groupBy("head", "slice")
    )
    return cogrouped.applyInArrow(
        find_exit_depths, f"{_PATHS_SCHEMA}, shared int"
    ).selectExpr(
        "conv_id",
        "path[0] AS trunk",
        "path[shared - 1] AS anchor",
        "depth + shared AS depth",
        "slice(path, shared + 1, size(path)) AS path",
        "slice(words, shared + 1, size(words)) AS words",
        *_DESCENDANT_COLUMNS,
    )


def _aggregate_by_anchor(ended: DataFrame, *subtree_roots: DataFrame) -> DataFrame:
    """Aggregate, per ``anchor``, the pages that end there and the root nodes of its child subtrees."""
    ended_totals = ended.selectExpr(
        "trunk", "anchor", "conv_id", "1L", *_DESCENDANT_COLUMNS
    )
    subtree_totals = (
        roots.selectExpr(
            "trunk", "parent", "conv_id", "n_convs", "1L", "n_leaves", "saved_tokens"
        )
        for roots in subtree_roots
    )
    combined = union_all(
        df.toDF("trunk", "anchor", "conv_id", *_SUM_COLUMNS)
        for df in (ended_totals, *subtree_totals)
    )
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return combined.groupBy("trunk", "anchor").agg(
        F.min("conv_id").alias("conv_id"), *sums
    )


def _expand(inserted: pa.Table, grafts: pa.Table) -> pa.Table:
    """Build one block's subtrees and traverse their edges bottom-up, emitting one row per turn.

    ``grafts`` holds the per-anchor totals from later batches. Only subtree roots have a non-null ``trunk``, and only
    their parent's ``conv_id`` is still unknown.
    """
    release_memory()
    conv_ids, trunks, anchors, depths = (
        inserted[name].to_pylist() for name in _PATH_COLUMNS[:4]
    )
    paths = python_lists(inserted["path"])
    word_counts = python_lists(inserted["words"])
    node_totals: dict[bytes, tuple] = {}

    def merge_totals(node: bytes, *totals: int) -> None:
        if existing := node_totals.get(node):
            totals = min(existing[0], totals[0]), *map(
                sum, zip(existing[1:], totals[1:])
            )
        node_totals[node] = totals

    for graft in zip(
        *(grafts[name].to_pylist() for name in ("anchor", "conv_id", *_SUM_COLUMNS))
    ):
        merge_totals(*graft)
    for conv_id, path, *later_totals in zip(
        conv_ids, paths, *(inserted[name].to_pylist() for name in _DESCENDANT_COLUMNS)
    ):
        merge_totals(path[-1], conv_id, 1, *later_totals)
    anchor_nodes = pa.array(
        [node for node, (_, _, n_children, *_) in node_totals.items() if n_children],
        pa.binary(),
    )

    rows = []
    for edge in sorted(ZFastTrie(paths).edges(), key=lambda edge: -edge.top):
        path = paths[edge.owner]
        for turn in reversed(range(edge.top, edge.bottom)):
            conv_id, n_convs, n_children, n_leaves, saved_tokens = node_totals.pop(
                path[turn]
            )
            n_leaves = n_leaves if n_children else 1
            saved_tokens = saved_tokens + (n_convs - 1) * word_counts[edge.owner][turn]
            parent, trunk = (
                (path[turn - 1], None)
                if turn
                else (anchors[edge.owner], trunks[edge.owner])
            )
            depth = depths[edge.owner] + turn + 1
            rows.append(
                (
                    path[turn],
                    parent,
                    trunk,
                    depth,
                    conv_id,
                    n_convs,
                    n_children,
                    n_leaves,
                    saved_tokens,
                )
            )
            if turn:
                merge_totals(parent, conv_id, n_convs, 1, n_leaves, saved_tokens)

    nodes = (
        pa.table(list(zip(*rows)), schema=_EXPANDED_SCHEMA)
        if rows
        else _EXPANDED_SCHEMA.empty_table()
    )
    nodes = nodes.append_column(
        "parent_conv_id",
        nodes["conv_id"].take(pc.index_in(nodes["parent"], nodes["node"])),
    )
    return nodes.append_column("grafted", pc.is_in(nodes["node"], anchor_nodes))
