from itertools import product

import numpy as np
import pytest

from mostrador.llm import jobs, multiprobe
from mostrador.llm.multiprobe import HashTables, find_nearest_neighbours
from tests.helpers import LazyTables
from tests.llm.corpus import embeddings, make_invalid_vectors, with_conflicting_columns


def test_probes_are_ordered_by_estimated_success_probability():
    shifts = np.array([0.1, 0.45, 0.72])
    multipliers = np.array([1, 10, 100])
    hash_tables = HashTables(
        np.zeros((1, 3, 3)), shifts[None], multipliers[None], longest=1.0, probes=12
    )

    def compute_cost(perturbation):
        return sum(
            {-1: shift, 0: 0, 1: 1 - shift}[delta] ** 2
            for delta, shift in zip(perturbation, shifts)
        )

    expected = [
        multipliers @ perturbation
        for perturbation in sorted(product((-1, 0, 1), repeat=3), key=compute_cost)[:12]
    ]
    assert hash_tables.probe_sequence(np.ones((1, 2))).ravel().tolist() == expected


@pytest.mark.parametrize("clustered", [False, True])
def test_recall_against_brute_force(spark, clustered):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(3000, 24))
        + clustered * 3 * rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors_df = embeddings(spark, enumerate(vectors), "double")
    neighbours = find_nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, count=10, cell_rows=400
    ).toPandas()
    neighbours = neighbours.sort_values(["query_id", "rank"])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)

    assert neighbours["rank"].tolist() == list(range(1, 11)) * 150
    np.testing.assert_allclose(
        neighbours["score"],
        scores[neighbours["query_id"], neighbours["vec_id"]],
        rtol=1e-12,
    )
    assert (np.diff(neighbours["score"].to_numpy().reshape(-1, 10)) <= 0).all()
    recall = (
        neighbours["score"]
        >= np.sort(scores, axis=1)[neighbours["query_id"], -10] - 1e-9
    ).mean()
    assert recall >= 0.93 and neighbours["audited_recall"].iloc[0] == pytest.approx(
        recall, abs=0.03
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 16))
    vectors[::3] = 3 * vectors[0]
    vectors_df = embeddings(spark, enumerate(vectors))
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id IN (3, 600)"), vectors_df, count=3, cell_rows=50
    )
    assert [
        row.vec_id for row in neighbours_df.orderBy("query_id", "rank").collect()
    ] == [0, 6, 9, 0, 3, 6]


def test_query_with_empty_buckets_falls_back_to_brute_force(spark):
    vectors = 1 + np.random.default_rng(2).normal(0, 0.001, (200, 8))
    vectors[7] *= -1
    vectors_df = embeddings(spark, enumerate(vectors), "double")
    neighbours_df = (
        find_nearest_neighbours(vectors_df, vectors_df, count=3, sample_size=16)
        .where("query_id = 7")
        .orderBy("rank")
    )
    assert [row.vec_id for row in neighbours_df.collect()] == np.argsort(
        -vectors @ vectors[7]
    )[1:4].tolist()


def test_large_norm_outlier_does_not_cause_bucket_skew(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_search = multiprobe._search
    captured_tables = []
    vectors = rng.normal(size=(100, 32))[rng.integers(100, size=4000)] + rng.normal(
        0, 0.15, (4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1] *= 20
    monkeypatch.setattr(
        multiprobe,
        "_search",
        lambda *args: captured_tables.append(args[1]) or original_search(*args),
    )
    vectors_df = embeddings(spark, enumerate(vectors), "double")
    assert (
        compute_recall(
            find_nearest_neighbours(vectors_df.where("vec_id % 20 = 0"), vectors_df),
            vectors,
        )
        >= 0.93
    )
    probe_sequences = captured_tables[1].probe_sequence(vectors[::200])
    buckets = captured_tables[1].buckets(vectors[2:])
    assert (
        np.mean(
            [
                (buckets[..., None] == probes).any(axis=(1, 2))
                for probes in probe_sequences
            ]
        )
        < 0.03
    )


def compute_recall(neighbours, vectors, k=20):
    scores = vectors @ vectors.T
    neighbours = neighbours.toPandas()
    np.fill_diagonal(scores, -np.inf)
    assert sorted(neighbours["query_id"]) == sorted([*range(0, len(vectors), 20)] * k)
    np.testing.assert_allclose(
        neighbours["score"],
        scores[neighbours["query_id"], neighbours["vec_id"]],
        rtol=1e-9,
    )
    return (
        neighbours["score"]
        >= np.sort(scores, axis=1)[neighbours["query_id"], -k] - 1e-9
    ).mean()


def test_report_on_full_table_reaches_90_percent_recall(spark, sample_dir):
    rows = sorted(LazyTables(sample_dir)["embeddings"], key=lambda row: row["vec_id"])
    assert (
        compute_recall(
            jobs.embedding_neighbours(spark, sample_dir),
            np.array([row["embedding"] for row in rows]),
        )
        >= 0.9
    )


def test_queries_match_only_vectors_of_same_dimension(spark):
    vectors_df = embeddings(
        spark,
        enumerate([[1.0, 2.0], [1.0, 2.0, 0.0], [3.0, 1.0], [1.0, 0.0, 9.0], [1.0]]),
    )
    neighbours_df = find_nearest_neighbours(vectors_df, vectors_df).drop(
        "audited_recall"
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 5),
        (1, 1, 3, 1),
        (2, 1, 0, 5),
        (3, 1, 1, 1),
    ]


def test_ignores_invalid_vectors_null_ids_and_duplicates(spark):
    rows = [
        *enumerate(make_invalid_vectors(2)),
        (20, [1.0, 0.0]),
        (21, [-2.0, 1.0]),
        (21, [-2.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, rows), "vector", "score", "cell"
    )
    neighbours_df = find_nearest_neighbours(vectors_df, vectors_df).drop(
        "audited_recall"
    )
    assert sorted(neighbours_df.collect()) == [(20, 1, 21, -2), (21, 1, 20, -2)]


@pytest.mark.parametrize(("queries", "rows"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_empty_or_self_only_input_returns_no_neighbours(spark, queries, rows):
    queries_df, vectors_df = (
        embeddings(spark, [(1, [1.0])] * size) for size in (queries, rows)
    )
    assert find_nearest_neighbours(queries_df, vectors_df).collect() == []
