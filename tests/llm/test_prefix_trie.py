from hashlib import sha256
from itertools import accumulate, combinations, product
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mostrador.llm import jobs
from mostrador.llm.conversations import prefix_trie as building
from mostrador.llm.conversations.openings import find_shared_prefixes
from mostrador.llm.conversations.prefix_trie import group_turns, build_prefix_trie
from mostrador.llm.conversations.report import build_trie_report
from mostrador.llm.conversations.zfast import ZFastTrie, two_fattest
from tests.helpers import LazyTables, assert_same_rows, collect_records
from tests.llm.chats import (
    TURNS_SCHEMA,
    group_turns_by_conversation,
    make_edge_case_turns,
    reference_trie,
)
from tests.llm.corpus import with_conflicting_columns

WORD_STRATEGY = st.text("ab", min_size=1, max_size=24)


def path_of(word):
    return [prefix.encode() for prefix in accumulate(word)]


def test_two_fattest_returns_number_with_most_trailing_zeros():
    for low, high in combinations(range(70), 2):
        assert two_fattest(low, high) == max(
            range(low + 1, high + 1), key=lambda number: number & -number
        )


@given(st.lists(WORD_STRATEGY, max_size=40), st.lists(WORD_STRATEGY, max_size=10))
@settings(max_examples=300, deadline=None, database=None)
def test_edges_are_compacted_and_locate_finds_longest_common_prefix(
    words, extra_queries
):
    trie = ZFastTrie(list(map(path_of, words)))
    covered_prefixes = [
        words[edge.owner][: turn + 1]
        for edge in trie.edges()
        for turn in range(edge.top, edge.bottom)
    ]
    assert sorted(covered_prefixes) == sorted(
        {prefix for word in words for prefix in accumulate(word)}
    )
    assert all(
        len(edge.children) > 1 or words[edge.owner][: edge.bottom] in words
        for edge in trie.edges()
    )
    for query in words + extra_queries:
        edge, depth = trie.locate(path_of(query))
        assert depth == max(
            (len(commonprefix([query, word])) for word in words), default=0
        )
        assert edge.top < depth <= edge.bottom or depth == edge.bottom == 0


def test_locate_uses_logarithmic_number_of_prefix_lookups():
    class AccessCountingList(list):
        looks = 0

        def __getitem__(self, index):
            self.looks += 1
            return super().__getitem__(index)

    trie = ZFastTrie([path_of("a" * length + "b") for length in range(1000)])
    query_path = AccessCountingList(path_of("a" * 777 + "c"))
    assert trie.locate(query_path)[1] == 777 and query_path.looks <= 13


@pytest.mark.parametrize("turns_per_task", [100_000, 150])
def test_trie_of_edge_case_conversations_matches_reference(spark, turns_per_task):
    rows = make_edge_case_turns()
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA),
        "depth",
        "count",
        "position",
        "turns",
        "node",
    )
    report_df = build_trie_report(
        build_prefix_trie(group_turns(turns_df), turns_per_task)
    )
    assert_same_rows(
        collect_records(report_df), reference_trie(group_turns_by_conversation(rows))
    )


def test_common_prefix_and_duplicate_conversations_do_not_skew_tasks(
    spark, monkeypatch
):
    original_expand = building._expand

    def expand_with_size_check(inserted, grafts):
        assert len(inserted) < 6000
        return original_expand(inserted, grafts)

    monkeypatch.setattr(building, "_expand", expand_with_size_check)
    # Synthetic conversations: all share the first turn, and half also share the second.
    turns_df = spark.range(100_000).selectExpr(
        "id div 2 AS conv_id",
        "id % 2 AS turn",
        "'user' AS role",
        "if(id % 4 = 3, string(id), 'so so') AS text",
    )
    report_df = build_trie_report(
        build_prefix_trie(group_turns(turns_df), turns_per_task=4000)
    )
    duplicate_ids_digest = sha256(
        ",".join(map(str, range(0, 50_000, 2))).encode()
    ).hexdigest()
    assert report_df.count() == 25_003
    assert report_df.filter("n_convs > 1").orderBy("depth").collect() == [
        (0, 0, None, 50_000, 1, 25_001, 149_996, sha256().hexdigest()),
        (0, 1, 0, 50_000, 25_001, 25_001, 149_996, sha256().hexdigest()),
        (0, 2, 0, 25_000, 0, 1, 49_998, duplicate_ids_digest),
    ]


def test_trie_is_independent_of_part_sizes(spark):
    rows = make_edge_case_turns()
    parts_df = group_turns(spark.createDataFrame(rows, TURNS_SCHEMA), turns_per_part=5)
    assert parts_df.selectExpr("max(size(turns))", "max(part)").first() == (5, 59)
    uneven_parts_df = parts_df.selectExpr(
        "conv_id",
        "part",
        "slice(turns, if(part = 0, 3, 1), if(part = 2, 0, 5)) AS turns",
    )
    conversations = {
        conv_id: turns[2:10] + turns[15:]
        for conv_id, turns in group_turns_by_conversation(rows).items()
    }
    assert_same_rows(
        collect_records(
            build_trie_report(build_prefix_trie(uneven_parts_df, turns_per_task=800))
        ),
        reference_trie(conversations),
    )


def test_very_long_conversations_keep_row_and_task_sizes_bounded(spark, monkeypatch):
    original_expand = building._expand

    def expand_with_size_check(inserted, grafts):
        path_lengths = [len(path) for path in inserted["path"]]
        assert max(path_lengths, default=0) <= 500 and sum(path_lengths) < 15_000
        return original_expand(inserted, grafts)

    monkeypatch.setattr(building, "_expand", expand_with_size_check)
    # Synthetic 30,000-turn conversations: 0 and 1 diverge after 20,250 turns, and 2 consists of duplicates of one row.
    turns_df = spark.range(90_000).selectExpr(
        "id % 3 AS conv_id", "if(conv_id = 2, 0, id div 3) AS turn", "'a' AS role"
    )
    turns_df = turns_df.selectExpr(
        "*", "concat(turn, ' of ', if(turn < 20250, conv_id div 2, conv_id)) AS text"
    )
    report_df = build_trie_report(
        build_prefix_trie(
            group_turns(turns_df, turns_per_part=700), turns_per_task=4000
        )
    )
    nodes = {(row.conv_id, row.depth): row[2:-1] for row in report_df.collect()}
    assert nodes == {
        (0, 0): (None, 3, 2, 3, 3 * 20_250),
        **{
            (0, depth): (0, 2, 1 + (depth == 20_250), 2, 3 * (20_251 - depth))
            for depth in range(1, 20_251)
        },
        **{
            (conv_id, depth): (conv_id * (depth > 20_251), 1, depth < 30_000, 1, 0)
            for conv_id, depth in tails(20_251, 0, 1)
        },
        **{
            (conv_id, depth): (conv_id * (depth > 1), 1, depth < 30_000, 1, 0)
            for conv_id, depth in tails(1, 2)
        },
    }


def tails(start_depth, *conv_ids):
    return product(conv_ids, range(start_depth, 30_001))


def test_finds_longest_prefix_shared_with_earlier_conversation(spark):
    conversations = group_turns_by_conversation(make_edge_case_turns())
    expected = []
    for conv_id, turns in conversations.items():
        prefix_lengths = {
            other_id: len(commonprefix([turns, conversations[other_id]]))
            for other_id in sorted(conversations)
            if other_id < conv_id
        }
        max_length = max(prefix_lengths.values(), default=0)
        expected.append(
            (
                conv_id,
                len(turns),
                max_length,
                max(prefix_lengths, key=prefix_lengths.get) if max_length else None,
            )
        )
    trie = build_prefix_trie(
        group_turns(spark.createDataFrame(make_edge_case_turns(), TURNS_SCHEMA)),
        turns_per_task=2000,
    )
    assert sorted(find_shared_prefixes(trie).collect()) == sorted(expected)


def test_conversations_without_turns_produce_root_only_trie(spark):
    # Synthetic turns.
    grouped_df = group_turns(
        spark.createDataFrame(
            [(10, 0, "user", "hi"), (9, 0, "user", "ho")], TURNS_SCHEMA
        )
    )
    trie = build_prefix_trie(
        grouped_df.selectExpr("conv_id", "slice(turns, 1, 0) AS turns")
    )
    assert build_trie_report(trie).collect() == [
        (9, 0, None, 2, 0, 1, 0, sha256(b"9,10").hexdigest())
    ]
    assert sorted(find_shared_prefixes(trie).collect()) == [
        (9, 0, 0, None),
        (10, 0, 0, None),
    ]


def test_empty_input_returns_no_nodes(spark):
    trie = build_prefix_trie(group_turns(spark.createDataFrame([], TURNS_SCHEMA)))
    assert (
        build_trie_report(trie).collect() == find_shared_prefixes(trie).collect() == []
    )


def test_report_on_sample_table_matches_reference_trie(spark, sample_dir):
    conversations = group_turns_by_conversation(
        tuple(row.values()) for row in LazyTables(sample_dir)["conversations"]
    )
    assert_same_rows(
        collect_records(jobs.conversation_prefixes(spark, sample_dir)),
        reference_trie(conversations),
    )
