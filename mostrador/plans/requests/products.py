"""Requests that change a product's price or transfer its stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.logic import first_matching_name
from mostrador.operators import ledger
from mostrador.operators.components import connected_components
from mostrador.operators.edits import edit_table, restocking, setting_from
from mostrador.operators.joins import skew_join, union_all
from mostrador.operators.price_guard import track_price_changes
from mostrador.plans.requests import rules
from mostrador.session import checkpoint
from mostrador.sources import feed
from mostrador.sources.feed import REQUEST_SORT_COLUMNS
from mostrador.sources.shop import Shop


def guard_price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply price changes in order, rejecting any that reduces the current price by more than half.

    Each change is compared with the last applied price, so the cumulative reduction may exceed that limit.
    """
    shop = Shop(spark, data_dir)
    products = shop["productos"]
    requests = skew_join(
        feed.pending(shop, "precio"),
        products.select("producto_id", "precio"),
        "producto_id",
    )
    requested_price = F.col("importe")
    product_exists = F.col("precio").isNotNull()
    outcome = rules.outcome(
        rules.price_rejection_reason(product_exists, F.col("precio_anterior"))
    )
    with_history = union_all(
        [
            track_price_changes(
                requests.filter(product_exists), requested_price, REQUEST_SORT_COLUMNS
            ),
            requests.filter(~product_exists),
        ]
    )
    results = checkpoint(with_history.withColumn("outcome", outcome))
    final_prices = (
        results.filter(product_exists)
        .groupBy("producto_id")
        .agg(F.max_by("precio_nuevo", F.struct(*REQUEST_SORT_COLUMNS)).alias("precio"))
    )
    with shop.revise(out_dir) as revision:
        edit_table(revision, "productos", setting_from(final_prices, "producto_id"))
        feed.record_outcomes(revision, results, "applied")
    return results.select(
        "solicitud_id", "producto_id", "outcome", "precio_anterior", "precio_nuevo"
    )


def with_stock_pool(df: DataFrame, product_col: str, edges: DataFrame) -> DataFrame:
    """Add ``pool``, the id of the product's connected component in the stock transfer graph given by ``edges``."""
    pools = connected_components(edges).toDF(product_col, "pool")
    return skew_join(df, pools, product_col).withColumn(
        "pool", F.coalesce("pool", product_col)
    )


def transfer_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Transfer stock between products in request order, applying each transfer atomically.

    Received units can be transferred again, so transfers depend on each other, but only within a pool of products
    connected by transfers that may lack stock. Pools are processed independently. A source whose stock is null or
    covers all its outgoing transfers never causes a rejection, so it adds no edges.
    """
    shop = Shop(spark, data_dir)
    products = shop["productos"]
    requests = feed.pending(shop, "transferir")
    stock_levels = products.select("producto_id", F.struct("stock"))
    joined = skew_join(
        requests, stock_levels.toDF("producto_id", "source"), "producto_id"
    )
    joined = skew_join(joined, stock_levels.toDF("destino_id", "target"), "destino_id")
    quantity = F.col("cantidad")
    source_stock = F.col("source.stock")
    target_stock = F.col("target.stock")
    rejection_reason = rules.transfer_rejection_reason(
        F.col("source").isNotNull() & F.col("target").isNotNull()
    )
    validated = checkpoint(joined.withColumn("outcome", rejection_reason))
    valid_requests = validated.filter(F.col("outcome").isNull())

    debit_and_credit = F.array(
        ledger.leg(F.col("producto_id"), source_stock, -quantity, at_least=quantity),
        ledger.leg(F.col("destino_id"), target_stock, quantity),
    )
    understocked = (
        valid_requests.groupBy("producto_id")
        .agg((F.sum(quantity) > F.max(source_stock)).alias("short"))
        .filter("short")
    )
    edges = skew_join(
        valid_requests.filter(target_stock.isNotNull()),
        understocked,
        "producto_id",
        "left_semi",
    )
    legs = valid_requests.select(
        *requests.columns, F.explode(debit_and_credit).alias("leg")
    ).select("*", "leg.account")
    pooled_legs = with_stock_pool(
        legs, "account", edges.select("producto_id", "destino_id")
    )
    postings = checkpoint(ledger.post(pooled_legs, "pool", REQUEST_SORT_COLUMNS))

    change = F.col("leg.change")
    net_change = F.when(F.col("producto_id") != F.col("destino_id"), change).otherwise(
        0
    )
    stock_after = F.when(F.col("posted"), F.col("balance") + net_change)
    transfers = postings.groupBy(*requests.columns).agg(
        first_matching_name("no_stock", moved=F.bool_and("posted")).alias("outcome"),
        F.max(F.when(change < 0, stock_after)).alias("source_after"),
        F.max(F.when(change > 0, stock_after)).alias("target_after"),
    )
    results = union_all([transfers, validated.filter(F.col("outcome").isNotNull())])
    with shop.revise(out_dir) as revision:
        movements = postings.filter("posted").withColumn(
            "producto_id", F.col("leg.account")
        )
        edit_table(revision, "productos", restocking(movements, change))
        feed.record_outcomes(revision, results, "moved")
    return results.select(
        "solicitud_id",
        "producto_id",
        "destino_id",
        "outcome",
        "source_after",
        "target_after",
    )
