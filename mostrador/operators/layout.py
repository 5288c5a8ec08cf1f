"""File layout helpers for data skipping and partition pruning, Spark's counterpart of an index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.operators.joins import broadcast_if_small
from mostrador.sources.shop import Shop

_MAX_SHARDS = 32_768
_ROW_GROUP_LIMIT_OPTION = "parquet.block.row.count.limit"


def clustered(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Range-partition and sort by ``columns``, so filters can skip row groups using Parquet min/max statistics.

    End ``columns`` with the row id so that a hot value can be spread across multiple files.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition if needed so expensive per-row work uses every core, even on a scan of a few small files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def estimate_shard_count(scan_df: DataFrame) -> int:
    """Estimate a table's bucket or shard count: about one per input split, and at least one per core."""
    return min(
        _MAX_SHARDS,
        max(
            scan_df.sparkSession.sparkContext.defaultParallelism,
            scan_df.rdd.getNumPartitions(),
        ),
    )


def shard_id(key: Column, shards: int) -> Column:
    """Return the shard of ``key``. This matches Spark's hash partitioning, so partitions by ``key`` hold whole shards."""
    return F.pmod(F.hash(key), F.lit(shards))


def cluster_by_shard(
    df: DataFrame, shards: int, key: str, *sort_cols: str
) -> DataFrame:
    """Add ``shard``, hashed from ``key``, and cluster by it. End ``sort_cols`` with the row id if ``key`` can be hot."""
    return clustered(
        df.withColumn("shard", shard_id(F.col(key), shards)), "shard", key, *sort_cols
    )


def join_sharded_copy(
    shop: Shop, copy_name: str, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Join ``lookup_df`` to a table copy sharded by ``key``. If ``lookup_df`` is small, only matching shards are read."""
    sharded_df = broadcast_if_small(
        lookup_df.withColumn(
            "shard", shard_id(F.col(key), shop.declared(copy_name).shards)
        )
    )
    # Spark applies dynamic partition pruning only if the other side of the join has a filter.
    return (
        shop[copy_name]
        .join(sharded_df.filter("shard >= 0"), ["shard", key])
        .drop("shard")
    )


def small_row_groups(table: DataFrame) -> dict[str, str]:
    """Return Parquet options that split a copy of ``table`` into enough row groups for a filter to skip most."""
    return {_ROW_GROUP_LIMIT_OPTION: str(min(max(table.count() // 64, 128), 250_000))}


def bloom_filter_options(table: DataFrame, key: str) -> dict[str, str]:
    """Return the ``small_row_groups`` options plus a Bloom filter on ``key`` in each row group."""
    options = small_row_groups(table)
    return options | {
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.expected.ndv#{key}": options[_ROW_GROUP_LIMIT_OPTION],
    }
