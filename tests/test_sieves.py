"""Tests that semi-join filters have no false negatives and prune most non-matching rows before a join."""

import pytest

from mostrador.operators import sieves
from tests.helpers import column


@pytest.mark.parametrize(
    ("most_words", "most_passing"),
    [(1 << 20, 1600), (100, 6000)],
    ids=["roomy", "overfull"],
)
def test_filter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(sieves, "_MOST_WORDS", most_words)
    df = spark.range(-25_000, 25_000).selectExpr("nullif(id, 1) AS id")
    keys_df = spark.range(-25_000, 25_000, 50).selectExpr("CAST(id AS int) AS id")
    predicate = sieves.build_semi_join_filter(df, keys_df, "id")
    retained_ids = column(df.filter(predicate), "id")
    assert (
        set(range(-25_000, 25_000, 50)) <= set(retained_ids)
        and len(retained_ids) < most_passing
    )
    assert df.filter(~predicate).count() == 50_000 - len(retained_ids)


def test_filter_drops_all_rows_for_empty_keys_and_keeps_all_for_string_keys(spark):
    numeric_df = spark.range(100)
    string_df = spark.range(100).selectExpr("concat('n', id) AS id")
    assert numeric_df.filter(
        sieves.build_semi_join_filter(numeric_df, numeric_df.limit(0), "id")
    ).isEmpty()
    assert (
        string_df.filter(
            sieves.build_semi_join_filter(string_df, string_df.limit(1), "id")
        ).count()
        == 100
    )
