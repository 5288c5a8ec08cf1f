"""Convert product specs between four data models: documents, EAV rows, nullable columns and per-type tables."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions import specs
from mostrador.functions.logic import first_matching_name
from mostrador.functions.text import normalize_numeric_string
from mostrador.operators.documents import (
    SPEC,
    explode_attributes,
    matches_product_type,
    spec,
    typed_spec_columns,
    with_specs,
)
from mostrador.operators.joins import union_all
from mostrador.operators.layout import ensure_parallelism
from mostrador.session import checkpoint
from mostrador.sources.schemas import SPEC_COLUMNS
from mostrador.sources.shop import Shop
from mostrador.sources.tables import Table, key, references


class SpecTable(NamedTuple):
    """The document filter and column schema of the typed table for one product type."""

    category: str
    marker: str | None
    columns: dict[str, str]


SPEC_TABLES = {
    "laptops": SpecTable("Laptops", None, {"ram_gb": "int", "cpu": "string"}),
    "monitores": SpecTable(
        "Monitores", None, {"resolution": "string", "refresh_hz": "int"}
    ),
    "ratones": SpecTable("Periféricos", "dpi", {"dpi": "int", "wireless": "boolean"}),
    "gpus": SpecTable("Componentes", "vram_gb", {"vram_gb": "int", "tdp_watts": "int"}),
    "impresoras": SpecTable(
        "Impresión",
        "pages_per_min",
        {"pages_per_min": "int", "color_print": "boolean", "cartridge_type": "string"},
    ),
}
_SPEC_TABLE_RULES = (
    key("producto_id"),
    references("producto_id", "productos", cascades=True),
)


def catalog_to_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten all specs into ``catalogo_atributos``: one row per non-null value, with its JSON type."""
    shop = Shop(spark, data_dir)
    attributes_df = explode_attributes(
        with_specs(ensure_parallelism(shop["catalogo"])),
        F.col("_id").alias("producto_id"),
    )
    with shop.revise(out_dir) as revision:
        revision.replace(
            "catalogo_atributos", attributes_df.filter("json_type != 'null'")
        )
    return revision["catalogo_atributos"]


def catalog_to_spec_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document's specs to the typed spec columns of ``productos``.

    ``left_over`` counts the non-null specs that could not be mapped. The only conversion is joining an array of
    port names into a comma-separated string.
    """
    columns = {
        name: specs.cast_token(spec(name), sql_type)
        for name, sql_type in SPEC_COLUMNS.items()
    }
    ports = F.col("port_names")
    columns["ports"] = F.when(
        (F.size(ports) > 0) & F.forall(ports, F.isnotnull), F.array_join(ports, ", ")
    )
    mapped_count = sum(F.col(name).isNotNull().cast("int") for name in SPEC_COLUMNS)
    return (
        with_specs(ensure_parallelism(Shop(spark, data_dir)["catalogo"]))
        .withColumn(
            "port_names", F.transform(specs.elements(spec("ports")), specs.string)
        )
        .withColumns(columns)
        .select(
            "_id",
            *SPEC_COLUMNS,
            (F.size(F.array_compact(F.map_values(SPEC))) - mapped_count).alias(
                "left_over"
            ),
        )
    )


def category_spec_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    below: Decimal = Decimal(300),
) -> DataFrame:
    """Write one typed ``specs_*`` table per product type and return products priced under ``below`` with their specs.

    A product appears in at most one table, so a single join against their union replaces one join per table.
    """
    shop = Shop(spark, data_dir)
    products = shop["productos"]
    product_type = first_matching_name(
        **{
            name: matches_product_type(table.category, table.marker)
            for name, table in SPEC_TABLES.items()
        }
    )
    column_types = {
        name: sql_type
        for table in SPEC_TABLES.values()
        for name, sql_type in table.columns.items()
    }
    documents = shop["catalogo"].filter(
        F.col("categoria").isin([table.category for table in SPEC_TABLES.values()])
    )
    typed_df = with_specs(ensure_parallelism(documents)).select(
        F.col("_id").alias("producto_id"),
        product_type.alias("kind"),
        *typed_spec_columns(column_types),
    )
    matched_df = checkpoint(
        typed_df.dropna(subset="kind").join(products, "producto_id", "left_semi")
    )
    with shop.revise(out_dir) as revision:
        for name, table in SPEC_TABLES.items():
            table_df = matched_df.filter(F.col("kind") == name).select(
                "producto_id", *table.columns
            )
            revision.replace(
                f"specs_{name}",
                table_df,
                declared=Table(dict(table_df.dtypes), _SPEC_TABLE_RULES),
            )
    all_specs_df = union_all(
        revision[f"specs_{name}"].select(F.lit(name).alias("spec_table"), "*")
        for name in SPEC_TABLES
    )
    low_price_products = products.filter(F.col("precio") < below).select(
        "producto_id", "nombre", "precio"
    )
    return low_price_products.join(all_specs_df, "producto_id", "left")


def consolidate_product_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each product's spec columns and attribute rows into one document in ``producto_specs``.

    Columns keep their type and take precedence over attributes of the same name. Attribute values are strings.
    """
    shop = Shop(spark, data_dir)
    entry = F.struct("atributo", specs.to_token(F.col("valor"), "string"))
    attributes_df = (
        shop["producto_atributos"]
        .groupBy("producto_id")
        .agg(
            F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("attributes")
        )
    )
    sources_df = ensure_parallelism(shop["productos"]).select(
        "producto_id", _spec_columns_as_tokens().alias("columns")
    )
    sources_df = sources_df.join(attributes_df, "producto_id", "left").withColumn(
        "attributes", F.coalesce("attributes", specs.empty())
    )
    from_attributes = F.size(SPEC) - F.size("columns")
    documents = sources_df.withColumn(
        SPEC, specs.merge_specs(F.col("attributes"), F.col("columns"))
    ).select(
        "producto_id",
        F.size("columns").alias("from_columns"),
        from_attributes.alias("from_attributes"),
        (F.size("attributes") - from_attributes).alias("overridden"),
        specs.format_sorted_keys(F.col(SPEC)).alias("spec_keys"),
        specs.to_json(F.col(SPEC)).alias("specs"),
    )
    with shop.revise(out_dir) as revision:
        revision.replace("producto_specs", documents)
    return revision["producto_specs"]


def spec_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return specs of known products whose values differ between the spec column, attribute row and catalogue document.

    Values are compared as strings, after joining a document's string arrays with commas and normalising number
    formatting. A spec that is missing from a source does not count as a conflict.
    """
    shop = Shop(spark, data_dir)
    token = F.col("token")
    products = shop["productos"]
    column_specs = products.select(
        "producto_id", F.explode(_spec_columns_as_tokens()).alias("spec_key", "token")
    )
    document_specs = with_specs(ensure_parallelism(shop["catalogo"])).select(
        "_id", F.explode(SPEC)
    )
    document_specs = document_specs.toDF(*column_specs.columns).withColumn(
        "texts", F.transform(specs.elements(token), specs.string)
    )
    array_text = F.when(
        (F.size("texts") > 0) & F.forall("texts", F.isnotnull),
        F.array_join("texts", ", "),
    )
    sources = {
        "column_value": (column_specs, specs.text(token)),
        "attribute_value": (
            shop["producto_atributos"].withColumnRenamed("atributo", "spec_key"),
            F.col("valor"),
        ),
        "document_value": (document_specs, F.coalesce(array_text, specs.text(token))),
    }
    key_columns = "producto_id", "spec_key"
    values_df = union_all(
        df.select(*key_columns, text.alias(name))
        for name, (df, text) in sources.items()
    )
    pivoted_df = values_df.groupBy(*key_columns).agg(
        *(F.max(name).alias(name) for name in sources)
    )
    normalized_values = [normalize_numeric_string(F.col(name)) for name in sources]
    conflicts_df = pivoted_df.filter(
        F.least(*normalized_values) != F.greatest(*normalized_values)
    )
    return conflicts_df.join(products.select("producto_id"), "producto_id")


def spec_null_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null rate of each nullable spec column of ``productos``, per category."""
    non_null_counts = F.create_map(
        *(part for name in SPEC_COLUMNS for part in (F.lit(name), F.count(name)))
    )
    products = Shop(spark, data_dir)["productos"]
    counts_df = products.groupBy("categoria_id").agg(
        F.count("*").alias("product_count"), non_null_counts.alias("filled")
    )
    null_count = F.col("product_count") - F.col("value")
    return counts_df.select("*", F.explode("filled")).select(
        "categoria_id",
        F.col("key").alias("column_name"),
        "product_count",
        null_count.alias("null_count"),
        (null_count / F.col("product_count")).alias("null_share"),
    )


def _spec_columns_as_tokens() -> Column:
    pairs = (
        (F.lit(name), specs.to_token(F.col(name), sql_type))
        for name, sql_type in SPEC_COLUMNS.items()
    )
    return F.map_filter(
        F.create_map(*(part for pair in pairs for part in pair)),
        lambda _, token: token.isNotNull(),
    )
