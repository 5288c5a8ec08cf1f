"""Term extraction and document frequencies, using only built-in Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text into lowercase alphanumeric terms."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Return each ``term`` in the ``text`` column, with the number of rows that contain it as ``term_docs``."""
    terms = docs.select(
        F.explode(F.array_distinct(extract_terms("text"))).alias("term")
    )
    return terms.groupBy("term").agg(F.count("*").alias("term_docs"))
