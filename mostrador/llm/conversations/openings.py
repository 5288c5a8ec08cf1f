"""Use a prefix trie to find the prefix that each conversation shares with earlier conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.conversations.prefix_trie import PrefixTrie
from mostrador.operators.joins import skew_join


def find_shared_prefixes(trie: PrefixTrie) -> DataFrame:
    """Return ``n_turns`` per ``conv_id``, and ``n_repeated``, the length of its longest prefix shared with a smaller id.

    ``repeats_conv_id`` is the smallest such id, or null if no turn is shared. Masking the repeated turns in the loss
    trains on every trie node exactly once. A fully repeated conversation (a duplicate or a prefix of an earlier one)
    can be dropped. A conversation with no turns has zero counts, and an empty trie returns no rows.
    """
    # A conversation has the minimum id in every node on its path from its first new node onward.
    branch_point = F.struct(
        (F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")
    )
    branch_points = (
        trie.nodes.filter("depth > 0")
        .groupBy("conv_id")
        .agg(F.min_by(branch_point, "depth").alias("fork"))
    )
    end_nodes = skew_join(
        trie.ends,
        trie.nodes.select("node", F.struct("depth", "conv_id").alias("last")),
        "node",
    )
    shared_prefixes = end_nodes.join(branch_points, "conv_id", "left").withColumn(
        "shared", F.coalesce("fork", "last")
    )
    return shared_prefixes.selectExpr(
        "conv_id",
        "last.depth AS n_turns",
        "shared.depth AS n_repeated",
        "if(shared.depth > 0, shared.conv_id, NULL) AS repeats_conv_id",
    )
