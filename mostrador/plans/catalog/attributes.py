"""Jobs over specs stored as entity-attribute-value (EAV) rows, where every value is a string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import COMPONENTS_CATEGORY_ID
from mostrador.functions.logic import first_matching_name
from mostrador.functions.text import is_integer_string, parse_int
from mostrador.operators.joins import union_all
from mostrador.operators.validation import require_empty
from mostrador.sources.schemas import SPEC_COLUMNS
from mostrador.sources.shop import Shop

INTEGER_ATTRIBUTES = (
    "ram_gb",
    "storage_gb",
    "capacity_gb",
    "vram_gb",
    "tdp_watts",
    "refresh_hz",
    "dpi",
)

# Placeholder attribute values for a component until its real values are entered.
COMPONENT_DEFAULTS = {"vram_gb": "8", "tdp_watts": "200"}


def pivot_attributes(attributes_df: DataFrame, *names: str) -> DataFrame:
    """Pivot the named attributes into columns, one row per product that has any. Uses one shuffle and no self-joins."""
    filtered_df = attributes_df.filter(F.col("atributo").isin(*names))
    return (
        filtered_df.groupBy("producto_id")
        .pivot("atributo", list(names))
        .agg(F.max("valor"))
    )


def _get_components(shop: Shop) -> DataFrame:
    return shop["productos"].filter(F.col("categoria_id") == COMPONENTS_CATEGORY_ID)


def attribute_search(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find the five most expensive ``gpus`` with at least 8 GB VRAM and ``machines`` under 1000 with at least 16 GB RAM.

    A non-integer value in the filtered attribute does not match; with ``strict`` it raises ``IntegrityError``.
    """
    shop = Shop(spark, data_dir)

    def search(
        search_name: str,
        products_df: DataFrame,
        filter_attribute: str,
        min_value: int,
        *extra_attributes: str,
    ) -> DataFrame:
        pivoted_df = pivot_attributes(
            shop["producto_atributos"], filter_attribute, *extra_attributes
        ).dropna()
        candidates_df = products_df.select("producto_id", "nombre", "precio").join(
            pivoted_df, "producto_id"
        )
        int_value = parse_int(F.col(filter_attribute))
        if strict:
            require_empty(
                candidates_df.filter(int_value.isNull()),
                f"{filter_attribute} is not always a whole number",
            )
        return candidates_df.filter(int_value >= min_value).select(
            F.lit(search_name).alias("search_name"), "*"
        )

    gpus_df = search("gpus", _get_components(shop), "vram_gb", 8, "tdp_watts")
    machines_df = search(
        "machines",
        shop["productos"].filter("precio < 1000"),
        "ram_gb",
        16,
        "cpu",
        "storage_gb",
    )
    return union_all(
        [gpus_df.orderBy(F.desc("precio"), "producto_id").limit(5), machines_df]
    )


def attributes_to_spec_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the attribute rows into the typed spec columns of ``productos``. Values that cannot be cast become null."""

    def cast_column(name: str, sql_type: str) -> Column:
        return (
            parse_int(F.col(name))
            if sql_type == "int"
            else F.col(name).try_cast(sql_type)
        ).alias(name)

    pivoted_df = pivot_attributes(
        Shop(spark, data_dir)["producto_atributos"], *SPEC_COLUMNS
    )
    return pivoted_df.select(
        "producto_id", *(cast_column(*column) for column in SPEC_COLUMNS.items())
    )


def attribute_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values of integer attributes that cannot be parsed and would break a numeric comparison."""
    value = F.col("valor")
    attributes_df = Shop(spark, data_dir)["producto_atributos"].filter(
        F.col("atributo").isin(*INTEGER_ATTRIBUTES)
    )
    reason = first_matching_name("out_of_range", not_integer=~is_integer_string(value))
    return attributes_df.filter(parse_int(value).isNull()).withColumn("reason", reason)


def backfill_component_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert defaults for each component's missing attributes. Existing values are kept, even if invalid."""
    shop = Shop(spark, data_dir)
    defaults_map = F.create_map(
        *(F.lit(text) for pair in COMPONENT_DEFAULTS.items() for text in pair)
    )
    defaults_df = _get_components(shop).select(
        "producto_id", F.explode(defaults_map).alias("atributo", "offered")
    )
    existing_df = shop["producto_atributos"].filter(
        F.col("atributo").isin(*COMPONENT_DEFAULTS)
    )
    merged_df = defaults_df.join(
        existing_df, ["producto_id", "atributo"], "left"
    ).select(
        "producto_id",
        "atributo",
        F.coalesce("valor", "offered").alias("valor"),
        F.col("valor").isNull().alias("inserted"),
    )
    with shop.revise(out_dir) as revision:
        revision.append("producto_atributos", merged_df.filter("inserted"))
    return merged_df
