"""An inverted index over product text fields, stored as a plain table.

Each row holds the term frequency (``uses``) of a ``token`` in one ``field`` of a product. The table is sharded by
token hash and sorted, so a lookup reads a few pages of a few shards. Before the shuffle, the postings of each batch
of products are packed into one row per token, which keeps the shuffle and sort small even for very common tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.logic import any_of
from mostrador.operators.layout import shard_id
from mostrador.sources.shop import Shop

# Spark cannot infer that exploding the postings preserves their sort order. Unless a task can keep a writer open
# for each of its shards, it buffers all its exploded postings in memory to sort them by shard again.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

_BYTES_PER_BATCH = 4 << 20


def postings(
    products_df: DataFrame,
    fields: Sequence[Column],
    tokenizer: Callable[[pa.Array], pa.Array] | None = None,
    token_type: str = "string",
) -> DataFrame:
    """Build packed posting lists. Each of ``fields`` is a token array, or a value ``tokenizer`` converts to one."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_size = max(
                1, batch.num_rows * _BYTES_PER_BATCH // max(1, batch.nbytes)
            )
            for offset in range(0, batch.num_rows, chunk_size):
                product_ids, *field_arrays = batch.slice(offset, chunk_size).columns
                for field_id, values in enumerate(field_arrays):
                    yield from _pack_postings(
                        product_ids,
                        tokenizer(values) if tokenizer else values,
                        field_id,
                    ).to_batches()

    fields_df = products_df.select(
        "producto_id",
        *(column.alias(f"field{field_id}") for field_id, column in enumerate(fields)),
    )
    return fields_df.mapInArrow(
        pack_batches,
        f"token {token_type}, holders array<bigint>, uses array<bigint>, field bigint",
    )


def _pack_postings(product_ids: pa.Array, tokens: pa.Array, field_id: int) -> pa.Table:
    occurrences = pa.table(
        {
            "token": pc.list_flatten(tokens),
            "id": product_ids.take(pc.list_parent_indices(tokens)),
        }
    )
    term_counts = occurrences.group_by(["token", "id"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    packed = term_counts.group_by("token", use_threads=False).aggregate(
        [("id", "list"), ("count_all", "list")]
    )
    return packed.rename_columns(["token", "holders", "uses"]).append_column(
        "field", pa.repeat(field_id, len(packed))
    )


def cluster_postings(df: DataFrame, shards: int) -> DataFrame:
    """Shard and sort packed postings or index rows for writing. Rebalancing splits shards too large for one task.

    Postings are sorted before they are exploded. With ``WRITE_SETTINGS`` they then stream to their files row by row.
    """
    sharded_df = df.hint("rebalance", shards, "token").withColumn(
        "shard", shard_id(F.col("token"), shards)
    )
    sorted_df = sharded_df.sortWithinPartitions("shard", "token")
    if "holders" not in df.columns:
        return sorted_df
    posting = F.inline(F.arrays_zip("holders", "uses")).alias("producto_id", "uses")
    return sorted_df.select("token", "field", posting, "shard")


def find_products_with_all_tokens(
    shop: Shop,
    index_name: str,
    tokens: Sequence[Column],
    field_ids: Sequence[int] = (0,),
) -> DataFrame:
    """Return the ``producto_id`` of products that contain all literal ``tokens`` within one of ``field_ids``."""
    shard_ids = [shard_id(token, shop.declared(index_name).shards) for token in tokens]
    matches_df = shop[index_name].filter(
        F.col("shard").isin(shard_ids)
        & F.col("token").isin(*tokens)
        & F.col("field").isin(*field_ids)
    )
    if len(tokens) * len(field_ids) > 1:
        required_count = F.size(F.array_distinct(F.array(*tokens)))
        has_all_tokens = any_of(
            F.count_if(F.col("field") == field_id) == required_count
            for field_id in field_ids
        )
        matches_df = (
            matches_df.groupBy("producto_id")
            .agg(has_all_tokens.alias("complete"))
            .filter("complete")
        )
    return matches_df.select("producto_id")
