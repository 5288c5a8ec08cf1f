"""Test the shared operators against brute-force results, using hot keys and many partitions."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mostrador.operators import cooccurrence, dml, ledger
from mostrador.operators.components import connected_components
from mostrador.operators.cooccurrence import count_repeated_pairs
from mostrador.operators.joins import broadcast_if_small, skew_join
from mostrador.operators.price_guard import track_price_changes
from mostrador.operators.ranking import with_global_row_number, with_group_row_number
from mostrador.operators.sequences import (
    SLICE,
    concat_ordered_by_key,
    with_preceding_aggregates,
    split_hot_keys,
)
from tests.helpers import (
    column,
    get_executed_plan,
    settings,
    get_stage_metrics,
    started_jobs,
)


def test_row_numbers_are_contiguous_across_partitions(spark, small_tasks):
    df = spark.range(500).select((F.col("id") * 37 % 500).alias("value"))
    numbered_df = with_global_row_number(df, [F.desc("value")], "number", after=2**40)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(numbered_df.collect()) == [
        (value, 2**40 + 500 - value) for value in range(500)
    ]
    grouped_df = with_group_row_number(
        df.withColumn("group", F.col("value") % 3), "group", ["value"], "place"
    )
    assert all(row.place == row.value // 3 + 1 for row in grouped_df.collect())


def test_hot_key_is_split_into_small_consecutive_slices(spark, small_tasks):
    df = spark.range(900).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    regular_df, hot_df = split_hot_keys(df, "key", ["id"])
    slices = column(hot_df.orderBy("id"), SLICE)
    assert (regular_df.count(), len(slices)) == (600, 300)
    assert slices == sorted(slices)
    assert max(Counter(slices).values()) <= 60


def test_preceding_aggregates_span_slices(spark, small_tasks):
    rng = random.Random(1)
    rows = [
        (seq, rng.choice([1, 1, None, seq % 50]), rng.choice([None] * 40 + [3, 5]))
        for seq in range(800)
    ]
    seen, expected = defaultdict(list), []
    for seq, key, value in rows:
        expected.append(
            (
                seq,
                key,
                value,
                seen[key][-1] if seen[key] else None,
                sum(seen[key]) or None,
            )
        )
        seen[key] += [value] if value else []
    df = spark.createDataFrame(rows, "turn long, key long, value long")
    value = F.col("value")
    assert (
        sorted(
            with_preceding_aggregates(
                df, "key", ["turn"], last={"last": value}, total={"total": value}
            ).collect()
        )
        == expected
    )


def test_concat_preserves_order_for_hot_key(spark, small_tasks):
    df = spark.range(300).selectExpr(
        "if(id < 5, 1, 2) AS key", "-id AS rank", "string(id) AS text"
    )
    text_by_key = dict(
        concat_ordered_by_key(df, "key", ["rank"], "text", "+").collect()
    )
    assert text_by_key == {1: "4+3+2+1+0", 2: "+".join(map(str, range(299, 4, -1)))}


def test_allocation_converges_in_few_passes_when_hot_product_sells_out(
    spark, small_tasks, monkeypatch
):
    rng = random.Random(2)
    passes = []
    original_corrected_starts = ledger._corrected_starts
    monkeypatch.setattr(
        ledger,
        "_corrected_starts",
        lambda runs: passes.append(1) or original_corrected_starts(runs),
    )
    quantities = [rng.choice([2, 3, 5, 9, 4000]) for _ in range(1200)]
    stock, expected = 2001, []
    for units in quantities:
        stock -= units if units <= stock else 0
        expected.append(stock)
    requests_df = spark.createDataFrame(
        [(seq, 1, 2001, units) for seq, units in enumerate(quantities)],
        "turn long, producto_id long, stock int, cantidad int",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            column(
                ledger.allocate_stock(requests_df, F.lit(True), ["turn"]).orderBy(
                    "turn"
                ),
                "stock_left",
            )
            == expected
        )
    assert len(passes) <= 6


@pytest.mark.parametrize(
    ("accounts", "turns", "most_walks"), [(30, 700, 8), (45, 400, 22)]
)
def test_interdependent_transfers_process_each_leg_a_bounded_number_of_times(
    spark, small_tasks, monkeypatch, accounts, turns, most_walks
):
    rng = random.Random(4)
    processed_legs = spark.sparkContext.accumulator(0)
    post_entries = ledger._post_entries

    def post_and_count_entries(rows):
        for entry in post_entries(rows):
            processed_legs.add(1)
            yield entry

    monkeypatch.setattr(ledger, "_post_entries", post_and_count_entries)
    walk_keys, original_walk = [], ledger.walk
    monkeypatch.setattr(
        ledger, "walk", lambda *args: walk_keys.append(args[1]) or original_walk(*args)
    )
    transfers = [
        (seq, *rng.sample(range(accounts), 2), rng.randint(1, 9))
        for seq in range(turns)
    ]
    stock, expected = [10] * accounts, []
    for _, source, target, units in transfers:
        expected.append(stock[source])
        if units <= stock[source]:
            stock[source], stock[target] = stock[source] - units, stock[target] + units
    df = spark.createDataFrame(
        transfers, "turn long, source long, target long, units long"
    )
    units = F.col("units")
    legs = F.array(
        ledger.leg(F.col("source"), 10, -units, at_least=units),
        ledger.leg(F.col("target"), 10, units),
    )
    posted_df = ledger.post(
        df.select("turn", F.lit(0).alias("pool"), F.explode(legs).alias("leg")),
        "pool",
        ["turn"],
    )
    assert [
        row.balance for row in sorted(posted_df.collect()) if row.leg.change < 0
    ] == expected
    assert processed_legs.value <= 5 * 2 * len(transfers)
    assert ["pool"] in walk_keys and len(walk_keys) <= most_walks


def test_price_spike_blocks_price_cuts_in_all_later_slices(spark, small_tasks):
    offers = [*[60, 40, 70] * 30, 1000, *[60, 499] * 100, 500, 250, 124, 125]
    rows = [(seq, 1, Decimal(100), Decimal(offer)) for seq, offer in enumerate(offers)]
    requests_df = spark.createDataFrame(
        rows, "turn long, producto_id long, precio decimal(10,2), offer decimal(10,2)"
    )
    prices = column(
        track_price_changes(requests_df, F.col("offer"), ["turn"]).orderBy("turn"),
        "precio_nuevo",
    )
    assert prices == [*[60, 40, 70] * 30, *[1000] * 201, 500, 250, 250, 125]


def test_connected_components_of_long_chain_star_and_self_loop(spark, small_tasks):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = [*chain, *star, (5000, 5000), (6000, None)]
    members = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(301)),
        set(range(1000, 1200)),
        {5000},
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_repeated_pairs_with_large_baskets_and_hot_item(spark):
    rng = random.Random(3)
    baskets = [
        {0, *rng.sample(range(400), size)}
        for size in [300, 150, 40, 12, *[1, 2, 3] * 60]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = count_repeated_pairs(
        spark.createDataFrame(rows + rows[::5], "basket long, item long")
    ).collect()
    assert sorted(actual) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    )


def test_basket_with_a_third_of_all_rows_is_not_expanded_into_pairs(spark):
    items_df = spark.range(60_000)
    single_item_baskets_df = items_df.select(
        F.explode(F.array(F.col("id") * 2, F.col("id") * 2 + 1)), "id"
    )
    memberships_df = single_item_baskets_df.union(
        items_df.select(F.lit(-1), "id")
    ).union(spark.range(2).select(F.lit(-2), "id"))
    assert count_repeated_pairs(memberships_df).collect() == [(0, 1, 2, 4, 4)]


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_repeated_pairs_ignore_nulls_and_duplicate_rows(spark, key_type):
    rows = [(1, 7), (1, 8)] * 20 + [
        (2, 7),
        (2, 7),
        (2, 8),
        (2, None),
        (3, 7),
        (4, None),
        (None, 7),
        (None, 8),
    ]
    rows += [
        (basket, item)
        for basket, size in ((5, 32), (6, 33))
        for item in range(100, 100 + size)
    ]
    memberships_df = spark.createDataFrame(rows, "basket long, item long").selectExpr(
        f"{key_type}(basket)", "item"
    )
    expected = [
        (7, 8, 2, 3, 2),
        *((a, b, 2, 2, 2) for a, b in combinations(range(100, 132), 2)),
    ]
    assert sorted(count_repeated_pairs(memberships_df).collect()) == expected
    assert count_repeated_pairs(memberships_df.limit(0)).collect() == []


def test_small_baskets_are_shuffled_as_single_records(spark):
    small_baskets_df = spark.range(40_000).selectExpr(
        "id DIV 4 AS basket", "id % 100 AS item"
    )
    memberships_df = small_baskets_df.union(spark.range(40).selectExpr("-1", "id * 4"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), started_jobs(
        spark
    ) as job_ids:
        assert Counter(
            column(count_repeated_pairs(memberships_df), "baskets_both")
        ) == {400: 150}
    assert (
        sum(stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, job_ids))
        < 40_000
    )


@pytest.fixture
def expanded(monkeypatch):
    """Capture the DataFrames of item pairs generated before aggregation."""
    pair_dfs, original_pairs = [], cooccurrence._pairs
    monkeypatch.setattr(
        cooccurrence,
        "_pairs",
        lambda *args: pair_dfs.append(original_pairs(*args)) or pair_dfs[-1],
    )
    monkeypatch.setattr(cooccurrence, "_BLOCK_ITEMS", 16)
    return pair_dfs


@pytest.mark.parametrize("orders", [10, 40])
def test_duplicate_large_baskets_are_expanded_once(spark, expanded, orders):
    memberships_df = spark.range(orders * 100).selectExpr("id DIV 100", "id % 100")
    assert Counter(column(count_repeated_pairs(memberships_df), "baskets_both")) == {
        orders: 4950
    }
    assert sum(df.count() for df in expanded) == 4950


def test_pair_expansion_scales_linearly_with_similar_large_baskets(spark, expanded):
    memberships_df = (
        spark.range(40 * 100)
        .selectExpr("id DIV 100 AS basket", "id % 100 AS item")
        .filter("basket != item")
    )
    assert Counter(column(count_repeated_pairs(memberships_df), "baskets_both")) == {
        38: 780,
        39: 2400,
        40: 1770,
    }
    assert sum(df.count() for df in expanded) == 40 * 4851


@pytest.mark.parametrize("rows", [0, 10, 100])
def test_broadcast_hint_is_added_only_when_measured_size_is_small(spark, rows):
    changes_df = spark.range(1000).join(
        spark.range(1000).filter(F.col("id") < rows).distinct(), "id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        result_df = broadcast_if_small(changes_df)
    assert result_df.count() == rows
    assert ("broadcast" in result_df._jdf.queryExecution().logical().toString()) == (
        rows == 10
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_between_aggregations_triggers_aqe_skew_handling(spark, how):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "xxhash64(id) AS value"
    )
    joined_df = skew_join(
        df, df.groupBy("key").agg(F.min("value").alias("lowest")), "key", how
    )
    with settings(spark, skew_conf):
        assert "skew=true" in get_executed_plan(joined_df.groupBy("key").max())


def test_updates_and_deletes_treat_null_condition_as_false(spark):
    df = spark.createDataFrame(
        [(1, 0, "a"), (2, None, "b"), (3, 5, "c")], "id long, stock int, name string"
    )
    is_out_of_stock = F.col("stock") == 0
    assert column(dml.delete_where(df, is_out_of_stock), "id") == [2, 3]
    updated_df = dml.update_where(
        df, is_out_of_stock, stock=F.lit(9), name=F.col("stock").cast("string")
    )
    assert column(updated_df, "name") == ["0", "b", "c"]


def test_update_from_sets_nulls_and_ignores_unmatched_source_rows(spark):
    target_df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    changes_df = spark.createDataFrame([(2, None), (3, "c")], "id long, name string")
    assert sorted(dml.update_from(target_df, changes_df, "id").collect()) == [
        (1, "a"),
        (2, None),
    ]
