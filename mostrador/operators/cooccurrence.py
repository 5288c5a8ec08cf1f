"""Count item pairs that co-occur in at least two baskets, using the cheaper of two exact strategies per basket.

The direct strategy enumerates a basket's pairs, which is quadratic in its size. A pair only matters if it also occurs
in another basket, so a large basket can instead be intersected with the other baskets that contain its rarer items,
pairing only the shared items (after Chiba and Nishizeki, 1985). This avoids self-joining one huge basket, but is
wasteful when many large baskets overlap. The intersection sizes give the cost up front, so no basket ever costs more
than twice its own pair count. Large baskets with identical items are deduplicated and paired once, with a weight.

Most baskets are small and skip all of this: each is collected into one row and exploded into pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.operators.joins import with_exists_flag, skew_join, union_all
from mostrador.operators.sieves import prefilter_by_keys, build_semi_join_filter
from mostrador.session import checkpoint

_MAX_SMALL_BASKET_SIZE = 32
_BLOCK_ITEMS = 256


def count_repeated_pairs(memberships: DataFrame) -> DataFrame:
    """Return pairs ``a < b`` with ``baskets_both``, ``baskets_a`` and ``baskets_b`` from (basket, item) rows."""
    small_rows, large_rows = _split_by_basket_size(
        memberships.toDF("basket", "item").dropna()
    )
    small_baskets = checkpoint(
        small_rows.groupBy("basket").agg(F.collect_set("item").alias("items"))
    )
    small_items = small_baskets.withColumn("item", F.explode("items"))
    items = small_items.select("item").union(large_rows.select("item"))
    repeated = checkpoint(
        items.groupBy("item").agg(F.count("*").alias("baskets")).filter("baskets >= 2")
    )
    large_items = checkpoint(_with_basket_stats(large_rows, repeated))

    small_pairs = small_items.select(
        "item", F.explode("items").alias("partner"), F.lit(1).alias("copies")
    )
    large_pairs = _generate_large_basket_pairs(
        large_items, small_items.filter(F.size("items") >= 2)
    )
    pairs = (
        union_all([small_pairs.filter("item < partner"), large_pairs])
        .groupBy(
            F.least("item", "partner").alias("a"),
            F.greatest("item", "partner").alias("b"),
        )
        .agg(F.sum("copies").alias("baskets_both"))
        .filter("baskets_both >= 2")
    )
    for side in ("a", "b"):
        pairs = skew_join(pairs, repeated.toDF(side, f"baskets_{side}"), side, "inner")
    return pairs


def _split_by_basket_size(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of small baskets and the distinct rows of large ones. Prefiltering skips the join for most."""
    large_baskets = checkpoint(
        df.groupBy("basket").count().filter(F.col("count") > _MAX_SMALL_BASKET_SIZE)
    )
    maybe_large = build_semi_join_filter(df, large_baskets, "basket")
    candidates = checkpoint(
        with_exists_flag(
            df.filter(maybe_large).distinct(), large_baskets, "basket", "large"
        )
    )
    false_positives, large_rows = (
        candidates.filter(condition).drop("large")
        for condition in ("NOT large", "large")
    )
    return df.filter(~maybe_large).union(false_positives), large_rows


def _generate_large_basket_pairs(large_df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Generate the item pairs of each large basket. Pairs that occur in no other basket may be omitted."""
    is_rare = F.col("baskets") < F.col("size")
    members = union_all(
        df.select("item", F.col("basket").alias("other")) for df in (large_df, small_df)
    )
    candidates = prefilter_by_keys(members, large_df.filter(is_rare), "item")
    common_items = skew_join(
        candidates, large_df.filter(is_rare), "item", "inner"
    ).filter("other != basket")
    overlaps = checkpoint(
        common_items.groupBy("basket", "other").count().filter("count >= 2")
    )
    overlap_costs = overlaps.groupBy("basket").agg(
        F.sum(F.col("count") ** 2).alias("detour")
    )
    counts = large_df.groupBy("basket", "copies").agg(
        F.count("*").alias("items"), F.count_if(is_rare).alias("rare")
    )
    is_direct = (F.col("copies") > 1) | (
        F.coalesce("detour", F.lit(0)) >= F.col("rare") ** 2
    )
    anchor_count = F.when(is_direct, F.col("items")).otherwise(
        F.col("items") - F.col("rare")
    )
    plans = counts.join(overlap_costs, "basket", "left").select(
        "basket", is_direct.alias("direct"), _block_count(anchor_count)
    )
    plans = checkpoint(plans)

    selected = skew_join(overlaps, plans.filter("NOT direct"), "basket", "left_semi")
    selected = selected.select("basket", "other", _block_count(F.col("count")))
    intersections = skew_join(
        prefilter_by_keys(common_items, overlaps, "other"),
        selected,
        ["basket", "other"],
        "inner",
    )
    return union_all(
        [
            _pairs(
                skew_join(large_df, plans.filter("blocks > 0"), "basket", "inner"),
                F.col("direct") | ~is_rare,
                "basket",
            ),
            _pairs(intersections, F.lit(True), "basket", "other").distinct(),
        ]
    )


def _block_count(item_count: Column) -> Column:
    return F.ceil(item_count / _BLOCK_ITEMS).alias("blocks")


def _pairs(members: DataFrame, leads: Column, *group: str) -> DataFrame:
    """Pair each anchor item (where ``leads`` is true) with the rarer items of its group, emitting each pair once.

    Anchor items are hashed into the group's ``blocks``, which distributes a large group's pairs across tasks.
    """
    anchors = members.filter(leads).selectExpr(
        *group, "item", "baskets", "pmod(xxhash64(item), blocks) AS block"
    )
    explode_blocks = "explode(sequence(0, blocks - 1)) AS block"
    partners = members.selectExpr(
        *group,
        "copies",
        "item AS partner",
        "baskets AS partner_baskets",
        explode_blocks,
    )
    partner_is_rarer = (
        "partner_baskets < baskets OR (partner_baskets = baskets AND partner < item)"
    )
    pairs = skew_join(partners, anchors, [*group, "block"], "inner").filter(
        partner_is_rarer
    )
    return pairs.select("basket", "copies", "item", "partner")


def _with_basket_stats(members: DataFrame, repeated: DataFrame) -> DataFrame:
    """Filter the distinct ``members`` to ``repeated`` items, adding the basket's ``size`` and the item's ``baskets``.

    Baskets are deduplicated by size and a 128-bit digest of their items; ``copies`` counts the identical baskets.
    """
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2))
    ).alias("digest")
    digests = (
        members.groupBy("basket")
        .agg(F.count("*").alias("size"), digest)
        .filter("size >= 2")
    )
    deduped = digests.groupBy("size", "digest").agg(
        F.min("basket").alias("basket"), F.count("*").alias("copies")
    )
    return skew_join(
        skew_join(members, deduped.drop("digest"), "basket", "inner"),
        repeated,
        "item",
        "inner",
    )
