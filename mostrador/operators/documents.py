"""Read and modify the specs of a document collection, stored as JSON text in the ``specs`` column."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions import specs

SPEC = "spec"


def with_specs(
    documents: DataFrame, parse: Callable[[Column], Column] = specs.parse
) -> DataFrame:
    """Add a ``spec`` column with the parsed specs.

    Exploding a single-element array stops the optimiser from inlining the parse expression into every filter
    that references it. Filters on the other columns are still pushed down to the scan.
    """
    return documents.withColumn(SPEC, F.explode(F.array(parse(F.col("specs")))))


def spec(key: str) -> Column:
    """Return the JSON token of a top-level key, or null if it is missing or JSON null."""
    return F.col(SPEC)[key]


def has_spec(key: str) -> Column:
    return specs.has(F.col(SPEC), key)


def matches_product_type(category: str, required_key: str | None = None) -> Column:
    """Check that a document is in ``category`` and has ``required_key``, which distinguishes product types."""
    in_category = F.col("categoria") == category
    return in_category & has_spec(required_key) if required_key else in_category


def typed_spec_columns(types: Mapping[str, str]) -> list[Column]:
    """Return one column per key, cast to its SQL type, or null where the value does not fit that type."""
    return [
        specs.cast_token(spec(key), sql_type).alias(key)
        for key, sql_type in types.items()
    ]


def explode_attributes(parsed_df: DataFrame, *keep_columns: Column | str) -> DataFrame:
    """Return one row per document and top-level key: ``atributo``, ``json_type`` and ``valor`` (the value as text)."""
    token = F.col("token")
    entries = parsed_df.select(
        *keep_columns, F.explode(SPEC).alias("atributo", "token")
    )
    return entries.withColumns(
        {"json_type": specs.json_type(token), "valor": specs.text(token)}
    ).drop("token")
