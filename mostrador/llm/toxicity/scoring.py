"""Fit the toxicity model on a bounded sample of a corpus, and score every document with it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.arrays import release_memory
from mostrador.llm.frames import stored
from mostrador.llm.toxicity.model import ToxicityModel, train

TOXICITY_THRESHOLD = 0.3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 3000,
    bytes_per_class: int = 8 << 20,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Each class is sampled by text hash, up to ``texts_per_class`` distinct, untruncated texts and ``bytes_per_class``
    bytes. Rows with a null id, text or label are ignored, and a text with conflicting labels is treated as toxic.
    If either class is missing, the model scores everything near 0.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    text_hash = F.xxhash64("text").alias("ticket")
    sizes = docs.select(
        "doc_id", text_hash, F.octet_length("text").alias("size")
    ).filter(F.col("size") <= bytes_per_class)
    candidates = stored(
        sizes.join(valid_labels, "doc_id")
        .groupBy("ticket", "size")
        .agg(F.max("toxic").alias("toxic"))
    )

    label_by_hash = {}
    for is_toxic in (False, True):
        remaining_bytes = bytes_per_class
        for row in (
            candidates.filter(F.col("toxic") == is_toxic)
            .orderBy("ticket")
            .limit(texts_per_class)
            .collect()
        ):
            if row.size <= remaining_bytes:
                label_by_hash[row.ticket], remaining_bytes = (
                    is_toxic,
                    remaining_bytes - row.size,
                )
    sample_keys = docs.sparkSession.createDataFrame(
        pa.table(
            {
                "ticket": pa.array(label_by_hash, pa.int64()),
                "toxic": pa.array(label_by_hash.values(), pa.bool_()),
            }
        )
    )
    sample = (
        docs.select(text_hash, "text")
        .join(F.broadcast(sample_keys), "ticket")
        .distinct()
        .toArrow()
        .sort_by("ticket")
    )
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return a text's maximum window score, from 0 to 1. Null and blank texts are scored as one empty window."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(model.scores(texts))

    return toxicity(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows are scored on text alone, without a shuffle.

    Null text is scored as empty, duplicate rows are all kept or all dropped, and empty input gives empty output.
    """
    return docs.filter(toxicity_score(model) < threshold)
