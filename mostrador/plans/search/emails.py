"""Case-insensitive lookup of customer accounts by email, without a full table scan.

A filter on ``lower(email)`` cannot be pushed down to the files, so accounts are stored sorted by a lower-cased
``email_key`` with a Bloom filter. Sorting prunes the scan to one or two row groups, and the Bloom filter skips
those too if no account has the email.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.operators.copies import DerivedTable
from mostrador.operators.layout import bloom_filter_options, join_sharded_copy, shard_id
from mostrador.sources.shop import Shop

EMAIL_KEY = "email_key"


def with_email_key(rows: DataFrame, email: str = "email") -> DataFrame:
    """Add the lower-cased email as ``email_key``. Whitespace, accents and Unicode form are not normalized."""
    return rows.withColumn(EMAIL_KEY, F.lower(email))


CUSTOMERS_BY_EMAIL = DerivedTable(
    "clientes_por_email",
    "clientes",
    (EMAIL_KEY,),
    with_email_key,
    shards_per_split=1,
    options=lambda customers: bloom_filter_options(customers, EMAIL_KEY),
)


def lookup_by_email(shop: Shop, table: str, emails: Sequence[str]) -> DataFrame:
    """Return the rows of ``table`` whose ``email_key`` matches one of a small list of ``emails``."""
    keys = [F.lower(F.lit(email)) for email in emails]
    num_shards = shop.declared(table).shards
    matches = shop[table].filter(F.col(EMAIL_KEY).isin(keys))
    return (
        matches.filter(
            F.col("shard").isin([shard_id(key, num_shards) for key in keys])
        ).drop("shard")
        if num_shards
        else matches
    )


def find_customers(shop: Shop, emails: DataFrame | Sequence[str] | str) -> DataFrame:
    """Return the customers matching each distinct ``search_email`` from a one-column DataFrame, a list or a string.

    Reads the copy written by ``customer_email_layout`` if it exists, and otherwise scans all customers.
    """
    email_list = (
        None
        if isinstance(emails, DataFrame)
        else [emails] if isinstance(emails, str) else list(emails)
    )
    search_emails = (
        emails
        if email_list is None
        else shop.spark.range(1).select(
            F.explode(F.lit(email_list).cast("array<string>"))
        )
    )
    search_emails = with_email_key(
        search_emails.toDF("search_email").distinct(), "search_email"
    )
    if CUSTOMERS_BY_EMAIL.name not in shop:
        matches = with_email_key(shop["clientes"]).join(search_emails, EMAIL_KEY)
    elif email_list is None:
        matches = join_sharded_copy(
            shop, CUSTOMERS_BY_EMAIL.name, search_emails, EMAIL_KEY
        )
    else:
        matches = lookup_by_email(shop, CUSTOMERS_BY_EMAIL.name, email_list).join(
            search_emails, EMAIL_KEY
        )
    return matches.select("search_email", *shop.declared("clientes").columns)


def customers_by_email(
    spark: SparkSession, data_dir: str, *, emails: Sequence[str] = ()
) -> DataFrame:
    """Return all accounts matching ``emails``, ignoring case. Defaults to the emails in the denormalized orders."""
    shop = Shop(spark, data_dir)
    return find_customers(
        shop, emails or shop["pedidos_completos"].select("cliente_email")
    )


def customer_email_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the customer copy for email lookups, and report its account and capitalized email counts per key."""
    with Shop(spark, data_dir).revise(out_dir) as revision:
        CUSTOMERS_BY_EMAIL.store(revision)
    return (
        CUSTOMERS_BY_EMAIL.read(revision)
        .groupBy(EMAIL_KEY)
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.col("email") != F.col(EMAIL_KEY)).alias("with_capitals"),
            F.min("cliente_id").alias("first_cliente_id"),
        )
    )
