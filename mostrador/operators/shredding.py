"""Shred the common specs of a document collection into typed columns to enable predicate pushdown.

A shredded document keeps its raw JSON. ``other_keys`` lists the keys that were not shredded: rare keys, and keys
whose value does not match the column's type. ``irregular`` is true if that list is non-empty. A search only parses
the documents that have one of its keys in ``other_keys``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions import specs
from mostrador.functions.logic import all_of, any_of, first_matching_name
from mostrador.operators.documents import SPEC, spec, with_specs

OTHER_KEYS, IRREGULAR = "other_keys", "irregular"

# The JSON types that can be shredded and their SQL types, in tie-breaking order.
COLUMN_TYPES = {"number": "double", "boolean": "boolean", "string": "string"}


class SpecPredicate(NamedTuple):
    """Matches if the key's value, or a direct element of it, has the JSON type of ``value`` and satisfies ``compare``."""

    key: str
    compare: Callable
    value: str | bool | int | float

    @property
    def sql_type(self) -> str:
        return {str: "string", bool: "boolean"}.get(type(self.value), "double")

    def on_parsed(self) -> Column:
        return specs.matches(
            spec(self.key),
            lambda token: self.compare(
                specs.cast_token(token, self.sql_type), self.value
            ),
        )

    def on_columns(self, shredded_df: DataFrame) -> Column:
        name = spec_column_name(self.key)
        return (
            self.compare(F.col(name), self.value)
            if (name, self.sql_type) in shredded_df.dtypes
            else F.lit(False)
        )

    def in_doubt(self, shredded_df: DataFrame) -> Column:
        """Return whether the raw JSON must be parsed to evaluate this predicate.

        Uses the key's flag column if there is one: unlike an array lookup, it lets Parquet skip row groups.
        """
        flag_col = f"odd_{spec_column_name(self.key)}"
        return (
            F.col(flag_col)
            if flag_col in shredded_df.columns
            else F.array_contains(OTHER_KEYS, self.key)
        )


class SpecSearch(NamedTuple):
    """A document filter: the SQL condition ``where`` on the flat fields and all spec predicates in ``tests``."""

    where: str = "true"
    tests: tuple[SpecPredicate, ...] = ()

    def on_parsed(self) -> Column:
        return F.expr(self.where) & all_of(
            predicate.on_parsed() for predicate in self.tests
        )

    def in_shredded(self, shredded_df: DataFrame) -> DataFrame:
        """Return each matching shredded document exactly once."""
        df = shredded_df.filter(self.where)
        column_matches = [predicate.on_columns(df) for predicate in self.tests]
        fallback_flags = [predicate.in_doubt(df) for predicate in self.tests]
        is_candidate = all_of(
            is_match | needs_fallback
            for is_match, needs_fallback in zip(column_matches, fallback_flags)
        )
        parsed_df = with_specs(
            df.filter(F.col(IRREGULAR) & any_of(fallback_flags) & is_candidate)
        )
        return df.filter(all_of(column_matches)).union(
            parsed_df.filter(self.on_parsed()).drop(SPEC)
        )


def spec_column_name(key: str) -> str:
    """Return the column name for a spec key. Keys not matching ``[a-z0-9_]+`` are hex-encoded to avoid collisions."""
    return (
        f"spec_{key}"
        if re.fullmatch("[a-z0-9_]+", key)
        else f"spechex_{key.encode().hex()}"
    )


def get_shredded_types(column_types: Mapping[str, str]) -> dict[str, str]:
    """Recover the ``json_types`` passed to ``shred`` from a table's column names and SQL types."""
    sql_to_json_type = {sql_type: name for name, sql_type in COLUMN_TYPES.items()}
    key_types = {}
    for name, sql_type in column_types.items():
        prefix, _, suffix = name.partition("_")
        if prefix in ("spec", "spechex"):
            key_types[
                suffix if prefix == "spec" else bytes.fromhex(suffix).decode()
            ] = sql_to_json_type[sql_type]
    return key_types


def profile_spec_keys(parsed_df: DataFrame) -> DataFrame:
    """Profile each ``spec_key`` that has at least one number, boolean or string value.

    ``column_type`` is the most frequent of those types. ``typed_count`` counts the documents with a value of that type
    and ``other_count`` those with any other non-null value. Numeric keys also get their ``lowest`` and ``highest`` value.
    """
    values_df = parsed_df.select(F.explode(SPEC).alias("spec_key", "token"))
    numeric_value = specs.number(F.col("token"))
    stats_df = values_df.groupBy("spec_key").agg(
        *(
            F.count_if(specs.json_type(F.col("token")) == name).alias(name)
            for name in COLUMN_TYPES
        ),
        F.count("token").alias("filled"),
        F.min(numeric_value).alias("lowest"),
        F.max(numeric_value).alias("highest"),
    )
    max_count = F.greatest(*COLUMN_TYPES)
    return stats_df.filter(max_count > 0).select(
        "spec_key",
        first_matching_name(
            **{name: F.col(name) == max_count for name in COLUMN_TYPES}
        ).alias("column_type"),
        max_count.alias("typed_count"),
        (F.col("filled") - max_count).alias("other_count"),
        *(
            F.when(F.col("number") == max_count, F.col(bound)).alias(bound)
            for bound in ("lowest", "highest")
        ),
    )


def shred(
    parsed_df: DataFrame,
    json_types: Mapping[str, str],
    apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add a typed column and a type-mismatch flag per key of ``json_types``, plus ``other_keys`` and ``irregular``.

    ``apply_layout`` may sort the rows, including by those last two columns. It runs before the per-key columns are
    added, since they would widen its shuffle and sort, and be recomputed when Spark samples the range boundaries.
    """

    def extract_typed_value(key: str, json_type: str) -> Column:
        value = specs.cast_token(spec(key), COLUMN_TYPES[json_type])
        # Adding zero normalises -0 to 0, which Parquet filters would otherwise treat as different values.
        return value + 0.0 if json_type == "number" else value

    df = apply_layout(
        parsed_df.withColumn(OTHER_KEYS, _unshredded_keys(json_types)).withColumn(
            IRREGULAR, F.size(OTHER_KEYS) > 0
        )
    )
    typed_cols = (
        extract_typed_value(key, json_type).alias(spec_column_name(key))
        for key, json_type in json_types.items()
    )
    flag_cols = (
        F.array_contains(OTHER_KEYS, key).alias(f"odd_{spec_column_name(key)}")
        for key in json_types
    )
    return df.select(
        *parsed_df.drop(SPEC).columns, *typed_cols, OTHER_KEYS, *flag_cols, IRREGULAR
    )


def _unshredded_keys(json_types: Mapping[str, str]) -> Column:
    """Return the sorted keys whose non-null value fits no typed column.

    Iterates over each document's own keys rather than over all shredded columns.
    """

    def is_unshredded(key: Column, token: Column) -> Column:
        fits_column = any_of(
            key.isin([name for name in json_types if json_types[name] == json_type])
            & specs.cast_token(token, sql_type).isNotNull()
            for json_type, sql_type in COLUMN_TYPES.items()
        )
        return token.isNotNull() & ~fits_column

    return F.sort_array(F.map_keys(F.map_filter(SPEC, is_unshredded)))
