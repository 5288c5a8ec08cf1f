"""Build the document catalogue from the relational products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import FALLBACK_CATEGORY
from mostrador.functions.logic import first_matching_name
from mostrador.operators.layout import clustered
from mostrador.plans.catalog.forms import (
    PRODUCT_TEMPLATES,
    ProductTemplate,
    MultiChoiceSpec,
    DoubledSpec,
)
from mostrador.plans.common import with_category
from mostrador.sources.shop import Shop


def build_product_documents(shop: Shop) -> DataFrame:
    """Map every product to the catalogue document schema, without specs."""
    return with_category(shop["productos"], shop).select(
        F.col("producto_id").alias("_id"),
        "nombre",
        "descripcion",
        F.col("precio").cast("double"),
        "stock",
        "activo",
        F.coalesce("categoria", F.lit(FALLBACK_CATEGORY)).alias("categoria"),
    )


def catalog_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = 42
) -> DataFrame:
    """Overwrite the catalogue with one document per product, with synthetic specs based on the product's template.

    Documents are clustered by category and price. ``catalogo_resumen`` holds the document count per category,
    plus the grand total in the row with a null category.
    """
    shop = Shop(spark, data_dir)
    # Add specs after the shuffle to keep the shuffled rows small.
    documents = clustered(
        build_product_documents(shop), "categoria", "precio", "_id"
    ).withColumn("forma", _infer_template_name())
    with shop.revise(out_dir) as revision:
        revision.replace(
            "catalogo", documents.withColumn("specs", _generate_synthetic_specs(seed))
        )
        catalog_df = revision["catalogo"]
        revision.replace(
            "catalogo_resumen",
            catalog_df.rollup("categoria").agg(F.count("*").alias("document_count")),
        )
    return catalog_df


def _infer_template_name() -> Column:
    product_name = F.lower("nombre")
    conditions = {}
    for category, (*templates, fallback) in PRODUCT_TEMPLATES.items():
        in_category = F.col("categoria") == category
        conditions |= {
            template.name: in_category
            & product_name.rlike("|".join((template.name, *template.keywords)))
            for template in templates
        }
        conditions[fallback.name] = in_category
    return first_matching_name(**conditions)


def _generate_synthetic_specs(seed: int) -> Column:
    """Generate a deterministic pseudo-random value for every spec key in the product's template.

    The expression is built as a single SQL string, so it takes one JVM call instead of thousands.
    """

    def random_int_sql(key: str, upper_bound: int) -> str:
        return f"int(pmod(xxhash64({seed}, _id, '{key}'), {upper_bound}))"

    def spec_value_sql(template: ProductTemplate, key: str) -> str:
        choices = template.specs[key]
        if isinstance(choices, DoubledSpec):
            return f"({spec_value_sql(template, choices.key)}) * 2"
        if isinstance(choices, MultiChoiceSpec):
            hashed_choices = f"transform({_sql_array_literal(choices.choices)}, name -> struct(xxhash64({seed}, _id, name), name))"
            return f"slice(sort_array({hashed_choices}).name, 1, 2 + {random_int_sql(key, len(choices.choices) - 1)})"
        if isinstance(choices, range):
            return f"{choices[0]} + {random_int_sql(key, choices[-1] - choices[0] + 1)}"
        return f"{_sql_array_literal(choices)}[{random_int_sql(key, len(choices))}]"

    def when_clause_sql(template: ProductTemplate) -> str:
        struct_fields = ", ".join(
            f"'{key}', {spec_value_sql(template, key)}" for key in template.specs
        )
        return f"WHEN '{template.name}' THEN to_json(named_struct({struct_fields}))"

    return F.expr(
        f"CASE forma {' '.join(when_clause_sql(template) for templates in PRODUCT_TEMPLATES.values() for template in templates)} ELSE '{{}}' END"
    )


def _sql_array_literal(values: tuple) -> str:
    return f"array({', '.join(f'{value}D' if isinstance(value, float) else repr(value) for value in values)})"
