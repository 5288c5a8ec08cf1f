"""Check that the models beat their baselines on the holdout set and that holdout rows never leak into training."""

import math
from datetime import datetime
from statistics import fmean

import pytest

from mostrador.plans.models.categories import predict_missing_categories
from mostrador.plans.models.review_scores import predict_review_scores
from tests.helpers import LazyTables, assert_same_rows, query, collect_records, stored


def test_category_model_meets_accuracy_threshold_without_label_leakage(
    spark, sample_dir, make_shop, out_dir
):
    tables = LazyTables(sample_dir)
    labelled = {
        row["producto_id"]: row
        for row in tables["productos"]
        if row["categoria_id"] in tables.by_id("categorias")
    }
    holdout_ids = {
        product_id
        for product_id, row in labelled.items()
        if row["fecha_creacion"] and row["fecha_creacion"].year >= 2025
    }
    predictions = collect_records(
        predict_missing_categories(spark, sample_dir, out_dir)
    )
    assert sorted(row["producto_id"] for row in predictions) == sorted(
        holdout_ids | (tables.by_id("productos").keys() - labelled)
    )
    assert all(
        0 <= row["confidence"] <= 1
        and row["held_out"] == (row["producto_id"] in holdout_ids)
        for row in predictions
    )
    accuracy = fmean(
        row["predicted_categoria_id"] == labelled[row["producto_id"]]["categoria_id"]
        for row in predictions
        if row["held_out"]
    )
    assert accuracy >= 0.8
    assert stored(spark, out_dir, "category_model_quality") == [
        dict(held_out=len(holdout_ids), accuracy=pytest.approx(accuracy))
    ]

    relabelled = [
        dict(row, categoria_id=1) if row["producto_id"] in holdout_ids else row
        for row in tables["productos"]
    ]
    rerun_df = predict_missing_categories(
        spark, make_shop(productos=relabelled[::-1], categorias=tables["categorias"])
    )
    assert_same_rows(
        collect_records(rerun_df), predictions, ignore=["actual_categoria_id"]
    )


def test_category_prediction_is_null_without_training_data(spark, make_shop):
    predictions_df = predict_missing_categories(
        spark, make_shop(productos=[dict(producto_id=1, nombre="Cable")])
    )
    assert predictions_df.collect() == [(1, False, None, None, None)]


def test_review_model_beats_mean_baseline_without_label_leakage(
    spark, sample_dir, make_shop, out_dir
):
    valid_reviews = query(
        sample_dir,
        """SELECT *, fecha >= '2025-10-01' AS held_out FROM resenas_recibidas
           WHERE producto_id IS NOT NULL AND cliente_id IS NOT NULL AND fecha IS NOT NULL AND puntuacion BETWEEN 1 AND 5
           QUALIFY row_number() OVER (PARTITION BY producto_id, cliente_id ORDER BY resena_id) = 1""",
    )
    predictions = collect_records(predict_review_scores(spark, sample_dir, out_dir))
    assert_same_rows(
        predictions,
        [row for row in valid_reviews if row["held_out"]],
        ignore=["predicted", "comentario", "fecha", "held_out"],
    )
    assert all(1 <= row["predicted"] <= 5 for row in predictions)
    train_mean = fmean(
        row["puntuacion"] for row in valid_reviews if not row["held_out"]
    )
    model_rmse = math.sqrt(
        fmean((row["predicted"] - row["puntuacion"]) ** 2 for row in predictions)
    )
    baseline_rmse = math.sqrt(
        fmean((train_mean - row["puntuacion"]) ** 2 for row in predictions)
    )
    assert model_rmse <= 0.95 * baseline_rmse
    expected_metrics = dict(
        held_out=len(predictions), model_rmse=model_rmse, mean_rmse=baseline_rmse
    )
    assert stored(spark, out_dir, "review_model_quality") == [
        pytest.approx(expected_metrics)
    ]

    rescored = [
        dict(row, puntuacion=1) if row["held_out"] else row for row in valid_reviews
    ]
    rerun_predictions = collect_records(
        predict_review_scores(
            spark,
            make_shop(
                resenas_recibidas=rescored,
                productos=LazyTables(sample_dir)["productos"],
            ),
        )
    )
    assert {
        row["resena_id"]: row["predicted"] for row in rerun_predictions
    } == pytest.approx({row["resena_id"]: row["predicted"] for row in predictions})


def test_review_score_defaults_to_neutral_without_training_data(spark, make_shop):
    review = dict(
        resena_id=1,
        producto_id=2,
        cliente_id=3,
        puntuacion=5,
        fecha=datetime(2025, 10, 1),
    )
    assert predict_review_scores(
        spark, make_shop(resenas_recibidas=[review])
    ).collect() == [(1, 2, 3, 5, 3.0)]
