"""Search the catalogue by spec, and maintain a derived table with typed spec columns to avoid JSON parsing."""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal
from operator import eq, ge

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.logic import matching_names
from mostrador.operators.copies import DerivedTable
from mostrador.operators.documents import with_specs
from mostrador.operators.joins import union_all
from mostrador.operators.layout import clustered, small_row_groups, ensure_parallelism
from mostrador.operators.shredding import (
    IRREGULAR,
    OTHER_KEYS,
    SpecSearch,
    SpecPredicate,
    spec_column_name,
    profile_spec_keys,
    shred,
    get_shredded_types,
)
from mostrador.operators.validation import require_same_rows
from mostrador.session import checkpoint
from mostrador.sources.shop import Revision, Shop

TYPED_CATALOG = "catalogo_tipado"
MIN_KEY_FREQUENCY = Decimal("0.001")

STANDARD_SEARCHES = {
    "under_200": SpecSearch("activo AND precio < 200 AND precio > double('-inf')"),
    "big_laptops": SpecSearch(
        "activo AND categoria = 'Laptops'", (SpecPredicate("ram_gb", ge, 32),)
    ),
    "ips_4k": SpecSearch(
        "categoria = 'Monitores'",
        (
            SpecPredicate("resolution", eq, "3840x2160"),
            SpecPredicate("panel_type", eq, "IPS"),
        ),
    ),
    "usb_c": SpecSearch(tests=(SpecPredicate("ports", eq, "USB-C"),)),
    "wireless": SpecSearch("activo", (SpecPredicate("wireless", eq, True),)),
}

_RESULT_COLUMNS = ("_id", "nombre", "categoria", "precio")


class TypedCopy(DerivedTable):
    """A derived table of shredded documents whose schema is inferred during a full build.

    An incremental refresh parses only the changed documents and keeps the existing schema. Keys that have become
    frequent since the last full build stay in ``other_keys``, where they are still searchable.
    """

    def parse(self, shop: Shop) -> DataFrame:
        """Parse the source documents' specs and checkpoint the result for reuse by later steps."""
        return checkpoint(with_specs(ensure_parallelism(shop[self.source])))

    def store(
        self,
        revision: Revision,
        least_share: Decimal = MIN_KEY_FREQUENCY,
        parsed_df: DataFrame | None = None,
    ) -> DataFrame:
        """Rebuild the table in full and return the spec key profile, with a ``has_column`` flag for each key."""
        documents = revision[self.source]
        parsed_df = self.parse(revision) if parsed_df is None else parsed_df
        is_frequent = F.col("typed_count") >= math.ceil(
            Decimal(str(least_share)) * documents.count()
        )
        profile_df = checkpoint(
            profile_spec_keys(parsed_df).withColumn("has_column", is_frequent)
        )
        shredded_types = dict(
            sorted(
                profile_df.filter("has_column")
                .select("spec_key", "column_type")
                .collect()
            )
        )
        shredded_df = shred(
            parsed_df,
            shredded_types,
            lambda df: clustered(df, *self.partition_by, *self.order),
        )
        write_options = dict(
            partition_by=self.partition_by, options=small_row_groups(documents)
        )
        revision.derive(self.name, shredded_df, source=self.source, **write_options)
        self.note(revision)
        return profile_df

    def made(self, df: DataFrame, shop: Shop) -> DataFrame:
        return shred(
            with_specs(df), get_shredded_types(shop.declared(self.name).columns)
        )


TYPED_COPY = TypedCopy(
    TYPED_CATALOG,
    "catalogo",
    ("categoria", OTHER_KEYS, "_id"),
    partition_by=(IRREGULAR,),
)


def search_specs(
    shop: Shop, searches: Mapping[str, SpecSearch], parsed_df: DataFrame | None = None
) -> DataFrame:
    """Return the documents matching each search, labelled with ``search_name``.

    Reads the typed table if it exists, and otherwise parses the whole catalogue in a single pass. If the catalogue
    is already parsed, pass it as ``parsed_df`` to avoid parsing it again.
    """
    if TYPED_CATALOG in shop:
        typed_df = shop[TYPED_CATALOG]
        return union_all(
            search.in_shredded(typed_df).select(
                F.lit(name).alias("search_name"), *_RESULT_COLUMNS
            )
            for name, search in searches.items()
        )
    matched_searches = matching_names(
        **{name: search.on_parsed() for name, search in searches.items()}
    )
    parsed_df = (
        with_specs(ensure_parallelism(shop["catalogo"]))
        if parsed_df is None
        else parsed_df
    )
    return parsed_df.select(
        F.explode(matched_searches).alias("search_name"), *_RESULT_COLUMNS
    )


def catalog_spec_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shop's standard price and spec searches.

    A spec predicate also matches an array value if any of its elements matches.
    """
    return search_specs(Shop(spark, data_dir), STANDARD_SEARCHES)


def catalog_typed_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    least_share: Decimal = MIN_KEY_FREQUENCY,
) -> DataFrame:
    """Write a copy of the catalogue with frequent specs shredded into typed columns.

    A spec gets a column if at least ``least_share`` of all documents have it with the same type. Returns each key's
    most common type, the number of values with that type and with other types, their range, and whether it got a column.
    The table is published only if the standard searches return the same rows from it as from the raw JSON.
    ``refresh_copies`` updates it incrementally after the catalogue changes.
    """
    if least_share <= 0:
        raise ValueError("Only a share above 0 bounds the number of columns.")
    with Shop(spark, data_dir).revise(out_dir) as revision:
        parsed_df = TYPED_COPY.parse(revision)
        profile_df = TYPED_COPY.store(revision, least_share, parsed_df)
        search_results = (
            search_specs(tables, STANDARD_SEARCHES, parsed_df)
            for tables in (revision.without_copies(), revision)
        )
        require_same_rows(
            *search_results, "The typed columns answer a search differently"
        )
    shredded_types = get_shredded_types(revision.declared(TYPED_CATALOG).columns)
    if not shredded_types:
        return profile_df
    stats_df = _compute_column_stats(revision[TYPED_CATALOG], shredded_types)
    shredded_profile_df = profile_df.drop("typed_count", "lowest", "highest").join(
        stats_df, "spec_key"
    )
    return profile_df.filter("NOT has_column").unionByName(shredded_profile_df)


def _compute_column_stats(
    typed_df: DataFrame, json_types: Mapping[str, str]
) -> DataFrame:
    column_stats = []
    for key, json_type in json_types.items():
        column_name = spec_column_name(key)
        numeric_expr = column_name if json_type == "number" else "double(NULL)"
        agg_exprs = (
            f"count({column_name}) AS typed_count",
            f"min({numeric_expr}) AS lowest",
            f"max({numeric_expr}) AS highest",
        )
        column_stats.append(
            F.struct(F.lit(key).alias("spec_key"), *map(F.expr, agg_exprs))
        )
    return typed_df.agg(F.array(*column_stats).alias("figures")).select(
        F.inline("figures")
    )
