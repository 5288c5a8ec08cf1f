"""Substring search over product names and descriptions, using a trigram index."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.text import fold_case, search_trigrams, trigrams
from mostrador.operators import inverted_index
from mostrador.operators.joins import union_all
from mostrador.operators.layout import join_sharded_copy
from mostrador.plans.search.indexes import TEXT_COLUMNS, TextIndex, with_index
from mostrador.sources.shop import Shop

TRIGRAM_INDEX = "indice_trigramas"
STORED_TEXTS = "textos_por_producto"


class SubstringSearch(NamedTuple):
    """A search for products that contain ``text`` in any of ``columns``."""

    text: str
    columns: tuple[str, ...] = TEXT_COLUMNS
    ignore_case: bool = False

    def condition(self) -> Column:
        normalize = F.lower if self.ignore_case else lambda col: col
        return reduce(
            or_,
            (
                normalize(F.col(name)).contains(normalize(F.lit(self.text)))
                for name in self.columns
            ),
        )


LAPTOP_ANYWHERE = SubstringSearch("laptop")
GAMING_IN_NAME = SubstringSearch("gaming", ("nombre",), ignore_case=True)


def _postings(texts: DataFrame) -> DataFrame:
    fields = [fold_case(F.col(name)) for name in TEXT_COLUMNS]
    return inverted_index.postings(texts, fields, trigrams, token_type="bigint")


# Case-folded, so it serves case-sensitive and case-insensitive searches. Also stores the texts, sharded by product id.
TRIGRAM_TEXT_INDEX = TextIndex(
    TRIGRAM_INDEX, _postings, STORED_TEXTS, lambda texts: texts, basis_shards=4
)


def with_trigram_index(shop: Shop, out_dir: str | None = None) -> Shop:
    """Return the shop with an up-to-date trigram index, indexing only new or changed product texts."""
    return with_index(shop, TRIGRAM_TEXT_INDEX, out_dir)


def search_substring(indexed_shop: Shop, *searches: SubstringSearch) -> DataFrame:
    """Return the id, name and description of the products matching each ``search_text``.

    The index yields candidate ids, which prune the shards of the stored texts at run time. Each candidate is checked
    only against the search that produced it. A search text shorter than three characters has no trigrams and falls
    back to a full scan.
    """
    candidates, predicates, results = [], [], []
    for search_id, search in enumerate(searches):
        search_text_col = F.lit(search.text).alias("search_text")
        if query_trigrams := search_trigrams(search.text):
            field_indices = [TEXT_COLUMNS.index(name) for name in search.columns]
            candidate_ids = inverted_index.find_products_with_all_tokens(
                indexed_shop, TRIGRAM_INDEX, query_trigrams, field_indices
            )
            candidates.append(
                candidate_ids.select(
                    "producto_id", search_text_col, F.lit(search_id).alias("search")
                )
            )
            predicates.append(F.when(F.col("search") == search_id, search.condition()))
        else:
            results.append(
                indexed_shop[STORED_TEXTS]
                .filter(search.condition())
                .select("*", search_text_col)
            )
    if candidates:
        candidate_texts = join_sharded_copy(
            indexed_shop, STORED_TEXTS, union_all(candidates), "producto_id"
        )
        results.append(candidate_texts.filter(F.coalesce(*predicates, F.lit(False))))
    return union_all(
        df.select("search_text", "producto_id", *TEXT_COLUMNS) for df in results
    )


def substring_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    searches: Sequence[SubstringSearch] = (LAPTOP_ANYWHERE, GAMING_IN_NAME),
) -> DataFrame:
    """Run ``searches`` against the trigram index, building it first unless either directory has an up-to-date one."""
    indexed_shop = with_trigram_index(Shop(spark, data_dir), out_dir)
    return search_substring(indexed_shop, *searches).drop("descripcion")
