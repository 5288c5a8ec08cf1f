"""Predict how a customer would score a product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.dates import moment
from mostrador.functions.logic import coalesce_zero
from mostrador.operators.dml import first_per_key
from mostrador.operators.joins import skew_join
from mostrador.session import checkpoint
from mostrador.sources.shop import Shop

LOWEST_SCORE = 1.0
NEUTRAL_SCORE = 3.0
HIGHEST_SCORE = 5.0

# Features in fitting order, each with the pseudo-count of zero-residual reviews that shrinks its bias towards 0.
_REGULARIZATION = {"categoria_id": 20, "producto_id": 3, "cliente_id": 3}


def predict_review_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    held_out_from: date = date(2025, 10, 1),
) -> DataFrame:
    """Train on reviews before ``held_out_from`` and predict the scores of the remaining, held-out reviews.

    A prediction is the global mean plus category, product and customer biases. Each bias is the regularized mean of
    the residuals left by the previous terms, or 0 for a value not seen in training.
    ``review_model_quality`` compares the held-out RMSE with a baseline that always predicts the mean.
    """
    shop = Shop(spark, data_dir)
    valid_df = (
        shop["resenas_recibidas"]
        .drop("comentario")
        .dropna()
        .filter(F.col("puntuacion").between(1, 5))
    )
    reviews_df = first_per_key(valid_df, ["producto_id", "cliente_id"], "resena_id")
    reviews_df = checkpoint(
        skew_join(
            reviews_df,
            shop["productos"].select("producto_id", "categoria_id"),
            "producto_id",
        )
    )
    is_train = F.col("fecha") < moment(held_out_from)
    global_mean = (
        reviews_df.filter(is_train).agg(F.avg("puntuacion")).first()[0] or NEUTRAL_SCORE
    )

    scored_df = reviews_df.withColumn("predicted", F.lit(global_mean))
    for feature, pseudo_count in _REGULARIZATION.items():
        bias = F.sum(F.col("puntuacion") - F.col("predicted")) / (
            F.count("*") + pseudo_count
        )
        biases_df = checkpoint(
            scored_df.filter(is_train).groupBy(feature).agg(bias.alias("effect"))
        )
        scored_df = (
            skew_join(scored_df, biases_df, feature)
            .withColumn("predicted", F.col("predicted") + coalesce_zero("effect"))
            .drop("effect")
        )

    clipped_score = F.least(
        F.greatest("predicted", F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)
    ).alias("predicted")
    with shop.revise(out_dir) as revision:
        held_out_df = scored_df.filter(~is_train).select(
            "resena_id", "producto_id", "cliente_id", "puntuacion", clipped_score
        )
        revision.replace("review_predictions", held_out_df)
        predictions_df = revision["review_predictions"]
        metrics_df = predictions_df.agg(
            F.count("*").alias("held_out"),
            _rmse(F.col("predicted")).alias("model_rmse"),
            _rmse(F.lit(global_mean)).alias("mean_rmse"),
        )
        revision.replace("review_model_quality", metrics_df)
    return predictions_df


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg(F.pow(prediction - F.col("puntuacion"), 2)))
