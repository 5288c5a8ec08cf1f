"""Streaming aggregations: each micro-batch is aggregated and merged into the output table.

The merge is associative, so results do not depend on batch boundaries or late arrivals, and no watermark is
needed to drop late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.dml import first_per_key
from mostrador.operators.joins import skew_join
from mostrador.operators.key_ranges import filter_by_keys
from mostrador.operators.segments import upsert
from mostrador.plans.common import (
    aggregate_line_totals,
    line_totals_rollup,
    with_category,
)
from mostrador.plans.legacy import extraction
from mostrador.sources.shop import Revision, Shop
from mostrador.sources.tables import Table
from mostrador.streaming.parts import day_partition, merge_into_partitions
from mostrador.streaming.runner import process_available_batches

DAILY_SALES_TABLE = "ventas_por_categoria"
LEGACY_CUSTOMERS_TABLE = "clientes_migrados"


def stream_category_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally aggregate line count, units and revenue by category and order day from streamed order lines."""
    shop = Shop(spark, data_dir)
    group_keys = ["categoria_id", "order_day", "categoria"]
    products_df = with_category(shop["productos"], shop, "inner").select(
        "producto_id", "categoria_id", "categoria"
    )
    orders_df = (
        shop["pedidos"]
        .select("pedido_id", F.col("fecha_pedido").cast("date").alias("order_day"))
        .dropna()
    )

    def select_line_columns(lines_df: DataFrame) -> DataFrame:
        return lines_df.select("pedido_id", "producto_id", "cantidad", "subtotal")

    def process_batch(lines_df: DataFrame, revision: Revision) -> None:
        dated_lines_df = skew_join(
            lines_df,
            filter_by_keys(orders_df, lines_df, "pedido_id"),
            "pedido_id",
            "inner",
        )
        enriched_df = skew_join(dated_lines_df, products_df, "producto_id", "inner")
        merge_into_partitions(
            revision,
            DAILY_SALES_TABLE,
            aggregate_line_totals(enriched_df, *group_keys),
            day_partition(F.trunc("order_day", "month")),
            merge_totals,
        )

    def merge_totals(existing_df: DataFrame, batch_totals_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(batch_totals_df)
            .groupBy(*group_keys)
            .agg(*line_totals_rollup())
        )

    output = process_available_batches(
        "category_sales",
        shop,
        "items_pedido",
        process_batch,
        out_dir,
        narrow=select_line_columns,
        files_per_batch=files_per_batch,
    )
    return output[DAILY_SALES_TABLE]


def stream_legacy_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally deduplicate customers by email from the stream of denormalized orders.

    Details come from the customer's earliest order, so a backdated order overwrites them. Customers are held in
    Spark's state store, and each batch looks up and upserts only the emails it contains.
    """
    shop = Shop(spark, data_dir)

    def aggregate_customers(wide_orders_df: DataFrame) -> DataFrame:
        aggregates = F.count("*").alias("order_count"), F.max("fecha_pedido").alias(
            "ultimo_pedido"
        )
        return first_per_key(
            extraction.extract_buyer_details(wide_orders_df),
            ["email"],
            extraction.chronological_sort_key(),
            *aggregates,
        )

    def process_batch(updates_df: DataFrame, revision: Revision) -> None:
        upsert(
            revision, LEGACY_CUSTOMERS_TABLE, updates_df, Table({}, segment_key="email")
        )

    output = process_available_batches(
        "legacy_buyers",
        shop,
        "pedidos_completos",
        process_batch,
        out_dir,
        narrow=aggregate_customers,
        files_per_batch=files_per_batch,
    )
    return output[LEGACY_CUSTOMERS_TABLE].select(
        "email",
        "nombre",
        "telefono",
        F.col("pedido_id").alias("first_pedido_id"),
        "order_count",
        "ultimo_pedido",
    )
