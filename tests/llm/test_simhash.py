import random

import numpy as np
import pytest
import xxhash

from mostrador.llm.jobs import simhash_duplicates
from mostrador.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    group_by_simhash,
)
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    query,
    collect_records,
    settings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    connected_component_labels,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def test_groups_match_brute_force(spark, small_tasks):
    variants = [
        f"{generate_text(base_seed, 300)} {generate_text(suffix_seed, suffix_seed % 7)}"
        for base_seed in range(3)
        for suffix_seed in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A B C D",
        *variants,
        generate_text("long", 20_000),
    ]
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    components = connected_component_labels(within_hamming_distance(fingerprints, 2))
    assert len(set(components)) < len(set(fingerprints)) - 20
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": int(fingerprint),
            "component_id": int(component),
        }
        for doc_id, (fingerprint, component) in enumerate(
            zip(fingerprints.view(np.int64), components)
        )
    ]
    assert_same_rows(
        collect_records(group_by_simhash(documents(spark, enumerate(texts)))), expected
    )


def test_report_on_sample_corpus_matches_brute_force(spark, sample_dir):
    docs = query(sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    components = connected_component_labels(
        within_hamming_distance(np.array(fingerprints, np.uint64), 2)
    )
    assert len(set(components)) < len(docs)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": docs[root_index]["doc_id"],
        }
        for doc, fingerprint, root_index in zip(docs, fingerprints, components)
    ]
    assert_same_rows(collect_records(simhash_duplicates(spark, sample_dir)), expected)


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 2), (2, 2), (3, 2), (5, 3), (3, 4)]
)
def test_hamming_links_preserve_components_in_oversized_buckets(
    spark, distance, segments
):
    rng = random.Random(distance)
    fingerprints = [0, (1 << 64) - 1, 1 << 63]
    while len(fingerprints) < 400:
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64))
    signed_values = fingerprints.view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for a, b in find_hamming_links(
        fingerprints_df, distance, segments, page_size=4
    ).collect():
        adjacency[signed_values.index(a), signed_values.index(b)] = adjacency[
            signed_values.index(b), signed_values.index(a)
        ] = True
    assert (
        connected_component_labels(adjacency)
        == connected_component_labels(within_hamming_distance(fingerprints, distance))
    ).all()


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (7, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_b),
        (5, text_b),
        (9, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "copy", "row", "a.b"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect()) == [
        (*row, *["mine"] * 5) for row in [(3, text_a), (5, text_b), (8, "")]
    ]
    assert sorted(row.component_id for row in group_by_simhash(docs).collect()) == [
        3,
        3,
        3,
        5,
        5,
        8,
        8,
    ]


def test_keeps_groups_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [(1, text_a, "b"), (1, text_a, "a"), (1, text_b, "c"), (2, text_b, "d")]
    rows += [(None, text_c, "f"), (None, text_c, "e")]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, key string")
    )
    assert deduplicated_df.orderBy("key").collect() == [
        (1, text_a, "a"),
        (1, text_b, "c"),
        (None, text_c, "e"),
    ]


def test_duplicate_rows_are_pruned_before_single_text_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            drop_near_duplicates(documents(spark, [(1, "a b c")] * 50))
        )
    downstream_plan, partial_limit, _ = plan.partition("row_number(), 1, Partial")
    assert partial_limit and downstream_plan.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_groups(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
