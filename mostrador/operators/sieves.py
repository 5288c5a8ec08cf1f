"""Bloom filter pre-filtering that drops non-matching rows before a join's shuffle.

When the join keys are too large to broadcast, Spark shuffles the whole table, no matter how few rows match.
A Bloom filter is far smaller than the keys and drops most non-matching rows during the scan. Its size is capped,
so the false positive rate rises for very large key sets. There are no false negatives, and the join itself removes
the false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from mostrador.operators.joins import fits_broadcast, has_broadcast_hint
from mostrador.session import checkpoint

# Each key sets three bits of one 64-bit word. The false positive rate is about 1% for up to 4 million keys (8 MB).
_KEYS_PER_WORD, _MOST_WORDS = 4, 1 << 20


def build_semi_join_filter(table: DataFrame, keys: DataFrame, join_key: str) -> Column:
    """Build a non-null Bloom filter predicate that is true for every row of ``table`` whose ``join_key`` is in ``keys``.

    A few false positives also pass. ``keys`` is read twice. Only integral keys are filtered; for any other type,
    every row passes.
    """
    if not all(
        isinstance(df.schema[join_key].dataType, IntegralType) for df in (table, keys)
    ):
        return F.lit(True)
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    key_hash = F.xxhash64(F.col(join_key).cast("bigint"))
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(num_words))

    zero_words_df = keys.sparkSession.range(num_words, numPartitions=1).select(
        "id", F.lit(0)
    )
    bitmasks_df = keys.select(word_index.alias("word"), bitmask.alias("bits")).union(
        zero_words_df
    )
    words_df = bitmasks_df.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bloom_filter = checkpoint(
        words_df.agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "words"
            )
        )
    )
    return bloom_filter.scalar()[word_index.cast("int")].bitwiseAND(bitmask) == bitmask


def prefilter_by_keys(table: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Drop most rows of ``table`` that have no match in ``keys``, unless the join can use a broadcast."""
    return (
        table
        if fits_broadcast(table) or has_broadcast_hint(keys)
        else table.filter(build_semi_join_filter(table, keys, join_key))
    )
