"""Predict categories for uncategorised products."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.dates import moment
from mostrador.functions.logic import is_true
from mostrador.operators.joins import with_exists_flag, skew_join
from mostrador.operators.layout import ensure_parallelism
from mostrador.operators.ranking import with_global_row_number
from mostrador.sources.shop import Shop

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 1 << 16
_SMOOTHING = 0.1


def predict_missing_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    held_out_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict the category of unlabelled products and recent held-out products from their name and description.

    Uses naive Bayes, whose training is a single aggregation of word counts and therefore cheap and deterministic.
    Accuracy on the held-out products is written to ``category_model_quality``.
    """
    shop = Shop(spark, data_dir)
    products_df = with_exists_flag(
        ensure_parallelism(shop["productos"]),
        shop["categorias"],
        "categoria_id",
        "labelled",
    )
    is_labelled = F.col("labelled")
    features_df = _with_features(products_df).select(
        "producto_id",
        (is_labelled & is_true(F.col("fecha_creacion") >= moment(held_out_from))).alias(
            "held_out"
        ),
        F.when(is_labelled, F.col("categoria_id")).alias("actual_categoria_id"),
        "features",
    )
    is_train = F.col("actual_categoria_id").isNotNull() & ~F.col("held_out")
    with shop.revise(out_dir) as revision:
        revision.replace(
            "category_predictions",
            _train_and_predict(
                features_df.filter(is_train), features_df.filter(~is_train)
            ),
        )
        predictions_df = revision["category_predictions"]
        is_correct = F.col("predicted_categoria_id") == F.col("actual_categoria_id")
        metrics_df = predictions_df.filter("held_out").agg(
            F.count("*").alias("held_out"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )
        revision.replace("category_model_quality", metrics_df)
    return predictions_df


def _with_features(products_df: DataFrame) -> DataFrame:
    """Add binary bag-of-words features.

    Name tokens are more informative, so they are upper-cased to keep them distinct from description tokens.
    """
    text = F.concat_ws(" ", F.upper("nombre"), F.lower("descripcion"))
    tokenised_df = products_df.withColumn(
        "words", F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]{2,}"), 0)
    )
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(tokenised_df)


def _train_and_predict(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    category_col = "actual_categoria_id"
    labels_df = with_global_row_number(
        train_df.select(category_col).distinct(), [category_col], "label", after=-1
    )
    if labels_df.isEmpty():
        scored_df = inference_df.withColumns(
            {
                "label": F.lit(None).cast("bigint"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    else:
        model = NaiveBayes(smoothing=_SMOOTHING).fit(
            skew_join(train_df, labels_df, category_col)
        )
        scored_df = model.transform(inference_df).withColumns(
            {
                "label": F.col("prediction").cast("bigint"),
                "confidence": F.array_max(vector_to_array("probability")),
            }
        )
    predictions_df = skew_join(
        scored_df,
        labels_df.withColumnRenamed(category_col, "predicted_categoria_id"),
        "label",
    )
    return predictions_df.select(
        "producto_id", "held_out", category_col, "predicted_categoria_id", "confidence"
    )
