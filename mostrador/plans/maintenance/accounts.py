"""Enforce case-insensitive email uniqueness by merging duplicate customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.logic import fill_nulls_with_zero
from mostrador.operators.dml import find_referencing_tables
from mostrador.operators.edits import make_delete_keys_edit, edit_table, make_remap_edit
from mostrador.operators.joins import broadcast_if_small, skew_join, union_all
from mostrador.operators.layout import bloom_filter_options, clustered
from mostrador.operators.validation import require_empty
from mostrador.plans.search.emails import EMAIL_KEY, lookup_by_email, with_email_key
from mostrador.session import checkpoint
from mostrador.sources.shop import Revision, Shop
from mostrador.sources.tables import Table, references

ORIGINAL_ACCOUNTS = "cuentas_por_email"


def find_original_accounts(shop: Shop, email: str) -> DataFrame:
    """Return the pre-merge accounts matching ``email`` (case-insensitive), each with its surviving ``kept_id``."""
    return lookup_by_email(shop, ORIGINAL_ACCOUNTS, [email])


def enforce_unique_emails(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge accounts that share an email (case-insensitive) into the one with the lowest id.

    Orders, addresses and all other rows that reference a customer are remapped to that ``kept_id`` and otherwise left
    unchanged. Every original account is archived in ``cuentas_por_email`` until its customer is erased. Returns each
    account's order and address counts before and after the merge. Nothing is published if duplicate emails remain or
    a deleted account is still referenced.
    """
    shop = Shop(spark, data_dir)
    accounts = with_email_key(shop["clientes"])
    merged = skew_join(
        accounts, broadcast_if_small(_find_duplicate_email_keys(accounts)), EMAIL_KEY
    )
    merged = checkpoint(
        merged.withColumn("kept_id", F.coalesce("kept_id", "cliente_id"))
    )
    id_mapping = broadcast_if_small(
        merged.filter("cliente_id != kept_id").select("cliente_id", "kept_id")
    )
    with shop.revise(out_dir) as revision:
        _archive_original_accounts(revision, merged, id_mapping)
        delete_edit = make_delete_keys_edit(id_mapping, "cliente_id")
        edit_table(revision, "clientes", delete_edit)
        for table, rule in find_referencing_tables(shop, "clientes"):
            if table != ORIGINAL_ACCOUNTS:
                edit_table(revision, table, make_remap_edit(id_mapping, rule.column))
        require_empty(
            _find_duplicate_email_keys(with_email_key(revision["clientes"])),
            "Accounts still share an email",
        )
        dangling_references = (
            make_remap_edit(id_mapping, rule.column)
            .reached(revision[table])
            .select(F.lit(table).alias("table"), rule.column)
            for table, rule in find_referencing_tables(revision, "clientes")
        )
        require_empty(
            union_all(dangling_references), "Rows still refer to a removed account"
        )

    dfs_by_metric = {
        f"{entity}_{phase}": snapshot[table]
        for entity, table in (("orders", "pedidos"), ("addresses", "direcciones"))
        for phase, snapshot in (("before", shop), ("after", revision))
    }
    indicators = union_all(
        df.select("cliente_id", F.lit(True).alias(name))
        for name, df in dfs_by_metric.items()
    )
    counts = indicators.groupBy("cliente_id").agg(
        *(F.count(name).alias(name) for name in dfs_by_metric)
    )
    report = merged.join(counts, "cliente_id", "left")
    return report.select(
        "cliente_id",
        "email",
        EMAIL_KEY,
        "kept_id",
        *fill_nulls_with_zero(*dfs_by_metric),
    )


def _find_duplicate_email_keys(accounts: DataFrame) -> DataFrame:
    grouped = accounts.dropna(subset=EMAIL_KEY).groupBy(EMAIL_KEY)
    return (
        grouped.agg(F.min("cliente_id").alias("kept_id"), F.count("*").alias("count"))
        .filter("count > 1")
        .drop("count")
    )


def _archive_original_accounts(
    revision: Revision, accounts: DataFrame, id_mapping: DataFrame
) -> None:
    """Archive the accounts clustered by email key, including those merged by earlier runs."""
    if ORIGINAL_ACCOUNTS in revision:
        previously_merged = revision[ORIGINAL_ACCOUNTS].filter("cliente_id != kept_id")
        accounts = union_all(
            [accounts, make_remap_edit(id_mapping, "kept_id").apply(previously_merged)]
        )
    rules = (references("kept_id", "clientes", cascades=True),)
    options = bloom_filter_options(accounts, EMAIL_KEY)
    clustered_accounts = clustered(accounts, EMAIL_KEY, "cliente_id")
    revision.replace(
        ORIGINAL_ACCOUNTS,
        clustered_accounts,
        declared=Table({}, rules, options=options),
    )
