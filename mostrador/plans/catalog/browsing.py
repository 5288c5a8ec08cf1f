"""Searches, listings and statistics over the document catalogue.

Specs that are not a valid JSON object are treated as empty, and values are never coerced between JSON types.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.functions import specs
from mostrador.functions.logic import first_matching_name
from mostrador.functions.money import finite_or_null
from mostrador.operators.documents import (
    SPEC,
    explode_attributes,
    has_spec,
    matches_product_type,
    spec,
    with_specs,
)
from mostrador.operators.joins import skew_join
from mostrador.operators.layout import ensure_parallelism
from mostrador.operators.ranking import with_group_row_number, top
from mostrador.plans.common import aggregate_line_totals, line_totals_rollup
from mostrador.sources.shop import Shop


class ProductPage(NamedTuple):
    """A product page definition: its category, an optional required spec key, and the displayed specs' SQL types."""

    category: str
    marker: str | None
    shown: dict[str, str]


PRODUCT_PAGES = {
    "laptop": ProductPage(
        "Laptops", None, {"ram_gb": "double", "cpu": "string", "screen_inch": "double"}
    ),
    "monitor": ProductPage(
        "Monitores",
        None,
        {"resolution": "string", "panel_type": "string", "refresh_hz": "double"},
    ),
    "mouse": ProductPage(
        "Periféricos", "dpi", {"dpi": "double", "wireless": "boolean"}
    ),
}


def find_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    where: str = "categoria = 'Laptops'",
    having: Sequence[str] = (),
    equal_to: str = "{}",
    keys: Sequence[str] = ("ram_gb",),
) -> DataFrame:
    """Return the matching documents with their specs projected to ``keys`` (all specs if ``keys`` is empty).

    ``where`` is a SQL condition on the flat fields. The specs must contain every key in ``having``. For each entry
    of the JSON object ``equal_to``, the spec must equal that value or contain it as an element.
    """
    documents_df = with_specs(Shop(spark, data_dir)["catalogo"].filter(where))
    for key in having:
        documents_df = documents_df.filter(has_spec(key))
    expected_specs = specs.parse(F.lit(equal_to))
    for key in json.loads(equal_to):
        documents_df = documents_df.filter(
            has_spec(key) & specs.equals_or_contains(spec(key), expected_specs[key])
        )
    projected_specs = (
        F.map_filter(SPEC, lambda key, _: key.isin(*keys)) if keys else F.col(SPEC)
    )
    return documents_df.select(
        "_id",
        "nombre",
        "categoria",
        "precio",
        specs.to_json(projected_specs).alias("specs"),
    )


def catalog_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active laptops, monitors and mice with their page's specs, ranked by price within each page.

    Null prices sort first, followed by NaN, to match the sort order of a document store.
    """
    is_listed = F.col("activo") & F.col("categoria").isin(
        *(page.category for page in PRODUCT_PAGES.values())
    )
    documents_df = with_specs(Shop(spark, data_dir)["catalogo"].filter(is_listed))
    page_name = first_matching_name(
        **{
            name: matches_product_type(page.category, page.marker)
            for name, page in PRODUCT_PAGES.items()
        }
    )
    spec_cols = {
        key: F.when(F.col("page") == name, specs.cast_token(spec(key), sql_type))
        for name, page in PRODUCT_PAGES.items()
        for key, sql_type in page.shown.items()
    }
    entries_df = (
        documents_df.withColumn("page", page_name)
        .dropna(subset="page")
        .withColumns(spec_cols)
    )
    price_order = [F.col("precio").isNotNull(), ~F.isnan("precio"), "precio", "_id"]
    ranked_df = with_group_row_number(
        entries_df.select("_id", "page", "nombre", "precio", *spec_cols),
        "page",
        price_order,
        "place",
    )
    return ranked_df.select("_id", "page", "place", "nombre", "precio", *spec_cols)


def catalog_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and the mean, minimum and maximum finite price of the active documents per category.

    Catalogue prices are floating point and use half-even rounding.
    """
    price = finite_or_null(F.col("precio"))
    active_df = Shop(spark, data_dir)["catalogo"].filter("activo")
    return active_df.groupBy("categoria").agg(
        F.count("*").alias("total_productos"),
        F.avg(price).alias("mean_price"),
        F.bround(F.avg(price), 2).alias("precio_promedio"),
        F.bround(F.min(price), 2).alias("precio_min"),
        F.bround(F.max(price), 2).alias("precio_max"),
    )


def catalog_discounted_laptops(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the ``count`` cheapest active laptops with a 10% discount applied. Specs are parsed only for those rows."""
    documents_df = Shop(spark, data_dir)["catalogo"]
    laptops_df = documents_df.filter(
        matches_product_type("Laptops")
        & F.col("activo")
        & finite_or_null(F.col("precio")).isNotNull()
    )
    return with_specs(top(laptops_df, count, "precio", "_id")).select(
        "place",
        "_id",
        "nombre",
        "precio",
        F.bround(F.col("precio") * 0.9, 2).alias("precio_con_10pct"),
        specs.number(spec("ram_gb")).alias("ram_gb"),
    )


def catalog_port_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each entry in the monitors' ``ports``. A non-array value counts as one entry."""
    monitors_df = with_specs(
        Shop(spark, data_dir)["catalogo"].filter(matches_product_type("Monitores"))
    )
    port_counts = (
        monitors_df.select(F.explode(specs.elements(spec("ports"))).alias("token"))
        .groupBy("token")
        .count()
    )
    token = F.col("token")
    return port_counts.select(
        specs.json_type(token).alias("json_type"),
        F.coalesce(specs.text(token), F.lit("null")).alias("port"),
        F.col("count").alias("entries"),
    )


def catalog_category_coverage(
    spark: SparkSession, data_dir: str, *, large_from: int = 12_500
) -> DataFrame:
    """Report each category's document counts, product page coverage and an example active document."""
    is_active = F.col("activo")
    is_covered = F.lit(False)
    for page in PRODUCT_PAGES.values():
        # Parse specs only for documents whose category alone does not determine coverage.
        has_marker = (
            specs.has(specs.parse(F.col("specs")), page.marker)
            if page.marker
            else F.lit(True)
        )
        is_covered = F.when(matches_product_type(page.category), has_marker).otherwise(
            is_covered
        )
    documents_df = Shop(spark, data_dir)["catalogo"]
    return documents_df.groupBy("categoria").agg(
        F.count("*").alias("document_count"),
        F.count_if(is_active).alias("active_count"),
        F.count_if(is_active & (finite_or_null(F.col("precio")) < 500)).alias(
            "active_under_500"
        ),
        F.count(F.when(is_covered, True)).alias("covered"),
        (F.count("*") >= large_from).alias("is_large"),
        F.min(F.when(is_active, F.col("_id"))).alias("example_id"),
    )


def catalog_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the spec keys and their JSON types per category, flagging keys with mixed types."""
    documents_df = Shop(spark, data_dir)["catalogo"]
    # Wrap the category in a struct to make the join null-safe.
    join_key = F.struct("categoria").alias("group")
    category_counts = (
        documents_df.groupBy("categoria").count().select(join_key, "count")
    )
    type_counts = (
        explode_attributes(with_specs(ensure_parallelism(documents_df)), "categoria")
        .groupBy("categoria", F.col("atributo").alias("spec_key"), "json_type")
        .agg(F.count("*").alias("document_count"))
    )
    num_types = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("categoria", "spec_key")
    )
    return skew_join(
        type_counts.select("*", join_key), category_counts, "group"
    ).select(
        *type_counts.columns,
        (F.col("document_count") / F.col("count")).alias("share"),
        (num_types > 1).alias("mixed"),
    )


def sales_by_spec(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = ("ram_gb", "panel_type", "wireless"),
) -> DataFrame:
    """Aggregate products, order lines, units and revenue by each scalar value of the spec ``keys``.

    Order lines are pre-aggregated per product, so each sold product's document is joined and parsed only once.
    """
    shop = Shop(spark, data_dir)
    sales_df = aggregate_line_totals(
        shop["items_pedido"], F.col("producto_id").alias("_id")
    )
    attributes_df = explode_attributes(
        with_specs(shop["catalogo"].join(sales_df, "_id")), *sales_df.columns
    )
    scalars_df = attributes_df.filter(
        F.col("atributo").isin(*keys)
        & F.col("json_type").isin("string", "number", "boolean")
    )
    return scalars_df.groupBy("atributo", "json_type", "valor").agg(
        F.count("*").alias("product_count"), *line_totals_rollup()
    )
