"""Full-text search over product names and descriptions, ignoring case, accents, gender and plural endings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.logic import fill_nulls_with_zero
from mostrador.functions.text import fill, search_terms, terms
from mostrador.operators import inverted_index
from mostrador.operators.differences import differences
from mostrador.operators.joins import broadcast_if_small, skew_join, union_all
from mostrador.plans.legacy.extraction import unpivot_product_slots
from mostrador.plans.search.indexes import TEXT_COLUMNS, TextIndex, with_index
from mostrador.plans.search.layouts import join_products_by_id
from mostrador.session import checkpoint, resolve_output_dir
from mostrador.sources.shop import Shop

WORD_INDEX_TABLE = "indice_palabras"
CATALOG_WORD_INDEX_TABLE = "indice_palabras_catalogo"


def _searchable_text() -> Column:
    """Concatenate name and description. If either is null, the product has no text and therefore no terms."""
    return fill("{} {}", *TEXT_COLUMNS)


def _compute_text_digests(texts: DataFrame) -> DataFrame:
    return texts.select(
        "producto_id", F.unhex(F.md5(_searchable_text())).alias("digest")
    ).dropna()


def _postings(texts: DataFrame) -> DataFrame:
    return inverted_index.postings(texts, [terms(_searchable_text())])


PRODUCT_WORD_INDEX = TextIndex(
    WORD_INDEX_TABLE, _postings, "huellas_textos", _compute_text_digests
)
CATALOG_WORD_INDEX = replace(
    PRODUCT_WORD_INDEX,
    name=CATALOG_WORD_INDEX_TABLE,
    basis="huellas_textos_catalogo",
    source="catalogo",
)


def with_word_index(
    shop: Shop, out_dir: str | None = None, *, rebuild: bool = False
) -> Shop:
    """Return the shop with an up-to-date word index, indexing only new or changed product texts."""
    return with_index(shop, PRODUCT_WORD_INDEX, out_dir, rebuild=rebuild)


def search_words(indexed_shop: Shop, *search_texts: str) -> DataFrame:
    """Return the products containing all terms of each ``search_text``. A text with only stop words matches nothing."""

    def find_matches(text: str) -> DataFrame:
        tokens = list(map(F.lit, search_terms(indexed_shop.spark, text)))
        return inverted_index.find_products_with_all_tokens(
            indexed_shop, WORD_INDEX_TABLE, tokens
        ).withColumn("search_text", F.lit(text))

    return join_products_by_id(indexed_shop, union_all(map(find_matches, search_texts)))


def count_matches(indexed_shop: Shop, searches: DataFrame) -> DataFrame:
    """Return the number of ``matches`` and the lowest matching id per distinct text in the single-column ``searches``.

    Each search takes the products containing its rarest term as candidates, then checks their token lists for the rest.
    """
    texts = searches.toDF("search_text").dropna().distinct()
    queries = checkpoint(
        texts.withColumn(
            "wanted", F.array_sort(F.array_distinct(terms(F.col("search_text"))))
        )
    )
    query_tokens = (
        queries.select("wanted").distinct().withColumn("token", F.explode("wanted"))
    )
    postings = indexed_shop[WORD_INDEX_TABLE].select("token", "producto_id")
    matched_postings = checkpoint(
        skew_join(
            postings, query_tokens.select("token").distinct(), "token", "left_semi"
        )
    )
    doc_frequencies = matched_postings.groupBy("token").agg(F.count("*").alias("size"))
    rarest_tokens = (
        skew_join(query_tokens, doc_frequencies, "token")
        .fillna(0)
        .groupBy("wanted")
        .agg(F.min_by("token", "size").alias("token"))
    )

    product_tokens = matched_postings.groupBy("producto_id").agg(
        F.collect_list("token").alias("held")
    )
    candidates = skew_join(
        product_tokens.withColumn("token", F.explode("held")),
        rarest_tokens,
        "token",
        "inner",
    )
    hits_by_query = candidates.filter(
        "forall(wanted, term -> array_contains(held, term))"
    ).groupBy("wanted")
    match_counts = hits_by_query.agg(
        F.count("*").alias("matches"), F.min("producto_id").alias("producto_id")
    )
    return skew_join(queries, match_counts, "wanted").select(
        "search_text", *fill_nulls_with_zero("matches"), "producto_id"
    )


def fulltext_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the word index and return the product count and total occurrences of each term."""
    postings = with_word_index(Shop(spark, data_dir), out_dir, rebuild=True)[
        WORD_INDEX_TABLE
    ]
    by_term = postings.groupBy(F.col("token").alias("term"))
    return by_term.agg(
        F.count("*").alias("product_count"), F.sum("uses").alias("occurrences")
    )


def fulltext_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    searches: Sequence[str] = ("laptop", "teclados inalámbricos"),
) -> DataFrame:
    """Run ``searches`` against the word index, building it first unless either directory has an up-to-date one."""
    hits = search_words(with_word_index(Shop(spark, data_dir), out_dir), *searches)
    return hits.select("search_text", "producto_id", "nombre", "precio")


def search_stored_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match every product name in the wide orders table against the live products in one batch word index lookup."""
    shop = Shop(spark, data_dir)
    return count_matches(
        with_word_index(shop, out_dir),
        unpivot_product_slots(shop["pedidos_completos"]).select("nombre"),
    )


def update_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the word index with the catalogue's newer texts, tokenising only those that changed.

    The result is published as ``indice_palabras_catalogo`` alongside the product index and shares its files, so
    only the postings of the changed ids are written. Returns the terms that were ``added`` to or ``removed`` from
    at least one product, with their new ``product_count``.
    """
    shop = Shop(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    before = with_word_index(shop, output_dir)
    # Reopen the shop, since an in-place write has just published a newer version.
    after = with_index(
        Shop(spark, data_dir), CATALOG_WORD_INDEX, output_dir, like=PRODUCT_WORD_INDEX
    )
    changed_ids = differences(
        before[PRODUCT_WORD_INDEX.basis], after[CATALOG_WORD_INDEX.basis], "producto_id"
    ).select("producto_id")
    changed_ids = broadcast_if_small(changed_ids)
    old_postings = before[WORD_INDEX_TABLE]
    new_postings = after[CATALOG_WORD_INDEX_TABLE]

    deltas = union_all(
        postings.withColumn("gain", F.lit(sign))
        for postings, sign in ((old_postings, -1), (new_postings, 1))
    )
    deltas = deltas.join(changed_ids, "producto_id", "left_semi")
    net_deltas = (
        deltas.groupBy("token", "producto_id")
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0")
    )
    term_changes = net_deltas.groupBy("token").agg(
        F.expr("count_if(gain > 0) AS added"), F.expr("count_if(gain < 0) AS removed")
    )
    product_counts = new_postings.groupBy("token").agg(
        F.count("*").alias("product_count")
    )
    return (
        term_changes.join(product_counts, "token", "left")
        .fillna(0)
        .withColumnRenamed("token", "term")
    )
