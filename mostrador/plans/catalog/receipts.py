"""Build receipts from the relational order tables, enriched with product details from the document catalogue.

A receipt is generated for every shipped or delivered order that has a known customer and two to four lines. The
catalogue can be read from a different directory than the orders (``catalog_dir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.domain import DELIVERED, SHIPPED
from mostrador.functions import specs
from mostrador.functions.money import format_dollars
from mostrador.functions.text import fill
from mostrador.operators.documents import SPEC, matches_product_type, with_specs
from mostrador.operators.joins import skew_join
from mostrador.operators.layout import ensure_parallelism
from mostrador.plans.common import with_customer
from mostrador.sources.shop import Shop

FEWEST_LINES, MOST_LINES = 2, 4

# Receipt placeholders for a missing value and a missing category.
MISSING, NO_CATEGORY = "None", "—"

# (category, required key, format string, keys to substitute) for the one-line spec summary.
SPEC_FORMATS = (
    ("Laptops", None, '{}GB RAM · {} · {}"', ("ram_gb", "cpu", "screen_inch")),
    ("Monitores", None, "{} · {} · {}Hz", ("resolution", "panel_type", "refresh_hz")),
    (
        "Componentes",
        "vram_gb",
        "{}GB VRAM · {}W · {}",
        ("vram_gb", "tdp_watts", "connector"),
    ),
    ("Almacenamiento", None, "{}GB {} · {}", ("capacity_gb", "tipo", "interface")),
)
_FALLBACK_SPEC_COUNT = 3


def order_receipt_lines(
    spark: SparkSession, data_dir: str, *, catalog_dir: str | None = None
) -> DataFrame:
    """Return all receipt lines with each product's catalogue name, category and spec summary.

    The summary is computed before the join, so it is built once per document rather than once per line.
    """
    shop = Shop(spark, data_dir)
    documents = with_specs(
        ensure_parallelism(Shop(spark, catalog_dir or data_dir)["catalogo"])
    )
    product_details = documents.withColumn(
        SPEC, F.transform_values(SPEC, lambda _, token: _format_spec_value(token))
    ).select(
        F.col("_id").alias("producto_id"),
        "nombre",
        "categoria",
        _spec_summary().alias("spec_text"),
    )
    lines = skew_join(
        shop["items_pedido"], _get_receipt_orders(shop), "pedido_id", "inner"
    )
    return skew_join(lines, product_details, "producto_id").select(
        "item_id",
        "pedido_id",
        "cliente",
        "estado",
        "fecha",
        "total",
        "producto_id",
        _product_name().alias("nombre"),
        F.coalesce("categoria", F.lit(NO_CATEGORY)).alias("categoria"),
        "spec_text",
        "cantidad",
        "precio_unitario",
        "subtotal",
    )


def order_receipt_texts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Render every receipt as text and write it to ``recibos``. The total is the stored value, not recomputed."""
    shop = Shop(spark, data_dir)
    product_names = Shop(spark, catalog_dir or data_dir)["catalogo"].select(
        F.col("_id").alias("producto_id"), "nombre"
    )
    orders = _get_receipt_orders(shop)
    lines = skew_join(
        skew_join(shop["items_pedido"], orders, "pedido_id", "inner"),
        product_names,
        "producto_id",
    )
    line_text = fill(
        "{}: {} × {} = {}",
        _product_name(),
        "cantidad",
        format_dollars("precio_unitario"),
        format_dollars("subtotal"),
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("item_id", line_text.alias("text")))
    )
    receipt_text = fill(
        "ORDER #{} — {}\nStatus: {} | Date: {}\n{}\nOrder total: {}",
        "pedido_id",
        "cliente",
        "estado",
        F.coalesce(F.col("fecha").cast("string"), F.lit(MISSING)),
        F.array_join("lines.text", "\n"),
        format_dollars("total"),
    )
    receipts = (
        lines.repartition("pedido_id")
        .groupBy(*orders.columns)
        .agg(sorted_lines.alias("lines"))
    )
    with shop.revise(out_dir) as revision:
        revision.replace(
            "recibos",
            receipts.select("pedido_id", "line_count", receipt_text.alias("receipt")),
        )
    return revision["recibos"]


def sample_receipt_order(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Sample one receipt to spot-check by selecting the order whose id has the lowest hash for ``seed``."""
    order = F.struct("pedido_id", "cliente", "estado", "total", "line_count")
    sort_key = F.struct(F.xxhash64(F.lit(seed), "pedido_id"), "pedido_id")
    sample_df = _get_receipt_orders(Shop(spark, data_dir)).agg(
        F.min_by(order, sort_key).alias("order"), F.count("*").alias("eligible_orders")
    )
    return sample_df.filter("eligible_orders > 0").select("order.*", "eligible_orders")


def _get_receipt_orders(shop: Shop) -> DataFrame:
    line_counts = (
        shop["items_pedido"]
        .groupBy("pedido_id")
        .count()
        .filter(F.col("count").between(FEWEST_LINES, MOST_LINES))
    )
    orders = (
        shop["pedidos"]
        .filter(F.col("estado").isin(SHIPPED, DELIVERED))
        .join(line_counts, "pedido_id")
    )
    return with_customer(orders, shop).select(
        "pedido_id",
        "cliente",
        "estado",
        F.col("fecha_pedido").cast("date").alias("fecha"),
        "total",
        F.col("count").cast("int").alias("line_count"),
    )


def _product_name() -> Column:
    return F.coalesce("nombre", fill("producto_id={}", "producto_id"))


def _format_spec_value(token: Column) -> Column:
    as_text = F.coalesce(specs.text(token), F.lit(MISSING))
    return (
        F.when(specs.boolean(token), "True")
        .when(~specs.boolean(token), "False")
        .otherwise(as_text)
    )


def _spec_summary() -> Column:
    """Summarise the formatted specs using the category's format string.

    Falls back to listing the first few specs if no format applies, or to null if there are none to list.
    """
    formatted_specs = F.col(SPEC)
    category_summaries = (
        F.when(
            matches_product_type(category, required_key),
            fill(
                template,
                *(F.coalesce(formatted_specs[key], F.lit(MISSING)) for key in keys),
            ),
        )
        for category, required_key, template, keys in SPEC_FORMATS
    )
    first_entries = F.slice(F.map_entries(formatted_specs), 1, _FALLBACK_SPEC_COUNT)
    fallback_summary = F.array_join(
        F.transform(
            first_entries, lambda entry: fill("{}: {}", entry["key"], entry["value"])
        ),
        ", ",
    )
    return F.coalesce(
        *category_summaries, F.when(F.size(formatted_specs) > 0, fallback_summary)
    )
