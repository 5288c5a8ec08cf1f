import numpy as np
import pytest

from mostrador.llm import jobs, nn_descent
from mostrador.llm.nn_descent import (
    NNDescentConfig,
    RecallError,
    group_similar_embeddings,
)
from tests.helpers import LazyTables, assert_same_rows, collect_records
from tests.llm.corpus import (
    embeddings,
    connected_component_labels,
    make_invalid_vectors,
    with_conflicting_columns,
)


def reference_components(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    return [
        {
            "vec_id": vec_id,
            "n_links": int(degree) - 1,
            "component_id": int(component),
            "kept": component == vec_id,
        }
        for vec_id, (degree, component) in enumerate(
            zip(adjacency.sum(axis=1), connected_component_labels(adjacency))
        )
    ]


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(1200, 32))

    def make_cluster(centre_index, size, std):
        return random_vectors[centre_index] + rng.normal(0, std, (size, 32))

    angles = np.arange(40)[:, None] * 0.1
    chain = np.cos(angles) * random_vectors[9] + np.sin(angles) * random_vectors[10]
    near_threshold = random_vectors[100:300] + rng.normal(0, 0.47, (200, 32))
    clusters = [
        make_cluster(0, 700, 0.05),
        make_cluster(1, 150, 0.33),
        make_cluster(2, 9, 0.1),
        make_cluster(3, 15, 0.2),
        make_cluster(4, 300, 0),
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                chain,
                near_threshold,
                *clusters,
                random_vectors[5:6] * 1e30,
            ]
        ).astype("f")
    )
    actual = collect_records(
        group_similar_embeddings(embeddings(spark, enumerate(vectors)))
    )
    assert_same_rows(actual, reference_components(vectors), ignore=["audited_recall"])
    assert actual[0]["audited_recall"] >= 0.99


def test_descent_passes_recover_links_missed_by_trees(spark):
    # With leaf_size=2, the tree yields at most one candidate per vector per pass, but each vector has 11 true neighbours.
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(30, 32)), 12, axis=0) + rng.normal(
        0, 0.1, (360, 32)
    )
    embeddings_df = embeddings(spark, enumerate(vectors), "double")
    configs = (
        NNDescentConfig(trees=1, leaf_size=2, max_passes=passes, least_recall=0)
        for passes in (1, 5)
    )
    single_pass, multi_pass = (
        collect_records(group_similar_embeddings(embeddings_df, descent=config))
        for config in configs
    )
    assert (
        single_pass[0]["audited_recall"]
        == sum(row["n_links"] for row in single_pass) / (360 * 11)
        < 0.1
    )
    assert sum(row["n_links"] for row in multi_pass) > 0.95 * 360 * 11


def make_four_clusters(size):
    """Return four tight clusters at the corners of a small square.

    Every pair of vectors exceeds the similarity threshold; opposite corners are the least similar.
    """
    corners = np.zeros((4, 32))
    corners[:, :3] = [[1, 0.2, 0], [1, 0, 0.2], [1, -0.2, 0], [1, 0, -0.2]]
    return np.repeat(corners, size, axis=0) + np.random.default_rng(2).normal(
        0, 1e-4, (4 * size, 32)
    )


def test_links_beyond_neighbour_list_capacity_still_merge_components(spark):
    result_df = group_similar_embeddings(
        embeddings(spark, enumerate(make_four_clusters(20)), "double")
    ).orderBy("vec_id")
    assert result_df.collect() == [
        (vec_id, 79, 0, vec_id == 0, 1.0) for vec_id in range(80)
    ]


def test_recall_audit_counts_links_beyond_neighbour_list_capacity(spark):
    low_recall_config = NNDescentConfig(
        neighbours=2,
        max_neighbours=2,
        trees=1,
        leaf_size=4,
        max_passes=1,
        least_recall=0,
    )
    actual = collect_records(
        group_similar_embeddings(
            embeddings(spark, enumerate(make_four_clusters(20)), "double"),
            descent=low_recall_config,
        )
    )
    assert (
        actual[0]["audited_recall"]
        == sum(row["n_links"] for row in actual) / (80 * 79)
        < 0.1
    )


def test_long_sparse_chain_grows_neighbour_lists_without_all_pairs_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(nn_descent, "tiles")
    angles = np.arange(3000)[:, None] * np.random.default_rng(4).uniform(0.01, 0.05, 16)
    chain = np.hstack([np.cos(angles), np.sin(angles)])
    actual = collect_records(
        group_similar_embeddings(
            embeddings(spark, enumerate(chain), "double"),
            descent=NNDescentConfig(max_rim=1000),
        )
    )
    assert_same_rows(actual, reference_components(chain), ignore=["audited_recall"])
    assert max(row["n_links"] for row in actual) > NNDescentConfig().max_neighbours


def test_rare_links_grow_audit_sample_or_report_null_recall(spark):
    rng = np.random.default_rng(3)
    random_vectors = rng.normal(size=(2000, 32))
    embeddings_df = embeddings(
        spark,
        enumerate(
            [*random_vectors, *(random_vectors[:5] + rng.normal(0, 0.35, (5, 32)))]
        ),
        "double",
    )
    low_recall_options = dict(trees=1, leaf_size=2, audit_size=16, max_passes=1)
    with pytest.raises(RecallError):
        group_similar_embeddings(
            embeddings_df, descent=NNDescentConfig(**low_recall_options)
        )
    assert (
        group_similar_embeddings(
            embeddings_df,
            descent=NNDescentConfig(**low_recall_options, max_audit_size=16),
        )
        .first()
        .audited_recall
        is None
    )


def test_vectors_are_linked_separately_for_each_dimensionality(spark):
    vectors = [
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
        [1.0, 2.1],
        [1.0, 2.0, 0.1],
        [0.0, 0.0, 1.0],
        [1.0],
    ]
    result_df = (
        group_similar_embeddings(embeddings(spark, enumerate(vectors)))
        .orderBy("vec_id")
        .select("n_links", "component_id")
    )
    assert result_df.collect() == [(1, 0), (1, 1), (1, 0), (1, 1), (0, 4), (0, 5)]


def test_report_on_sample_table_matches_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *sorted(
            (row["vec_id"], row["embedding"])
            for row in LazyTables(sample_dir)["embeddings"]
        )
    )
    groups = reference_components(np.array(vectors))
    expected = [
        dict(row, vec_id=ids[row["vec_id"]], component_id=ids[row["component_id"]])
        for row in groups
    ]
    assert_same_rows(
        collect_records(jobs.embedding_duplicates(spark, sample_dir)),
        expected,
        ignore=["audited_recall"],
    )


def test_invalid_vectors_and_null_ids_are_not_linked(spark):
    duplicate_vector = [1.0, 2.0, 3.0]
    rows = [
        *enumerate([*make_invalid_vectors(3), [1.0, 1.0]]),
        (20, duplicate_vector),
        (20, duplicate_vector),
        (21, duplicate_vector),
        (None, duplicate_vector),
    ]
    result_df = group_similar_embeddings(
        with_conflicting_columns(embeddings(spark, rows), "vector", "label", "kept")
    ).orderBy("vec_id")
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(7)]
    expected = [
        (None, 0, None, None),
        *singletons,
        (20, 1, 20, True),
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert result_df.drop("audited_recall").collect() == expected


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(embeddings(spark, [])).collect() == []
