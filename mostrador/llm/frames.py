"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from mostrador.operators.joins import skew_join
from mostrador.operators.ranking import with_global_row_number
from mostrador.session import create_scratch_dir

_ROW_OVERHEAD_BYTES = 64
_REPEATS_PER_BLOCK = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a new Parquet table in the shared scratch directory, so they survive executor loss.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives Spark accurate size statistics.
    It is deleted when the application ends.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus a per-row overhead so that empty texts also count."""
    return (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def assign_blocks(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Assign documents to blocks evenly and deterministically, regardless of source, file or duplicate count.

    A row's ``block`` is derived from a hash of its id and text. Heavily duplicated rows would skew their block, so
    they are numbered and assigned round-robin. Checking the ids alone usually rules this out without reading any text.
    """

    def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
        return (
            rows.groupBy(key)
            .count()
            .where(F.col("count") > _REPEATS_PER_BLOCK)
            .select(key)
        )

    assigned = docs.withColumn("block", F.xxhash64("doc_id", "text"))
    if not find_hot_keys(docs, "doc_id").isEmpty():
        hot_hashes = stored(find_hot_keys(assigned, "block"))
        duplicates = skew_join(assigned, hot_hashes, "block", "left_semi").withColumn(
            "arrival", F.monotonically_increasing_id()
        )
        round_robin = with_global_row_number(
            stored(duplicates), ["block", "arrival"], "turn"
        ).withColumn("block", F.col("turn"))
        assigned = skew_join(assigned, hot_hashes, "block", "left_anti").unionByName(
            round_robin.drop("arrival", "turn")
        )
    return assigned.withColumn("block", F.pmod("block", F.lit(num_blocks)))


def pack_passthrough_columns() -> Column:
    """Pack all columns into a ``row`` struct, with ``text`` nulled, to avoid name clashes with intermediate columns."""
    return F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")


def restore_passthrough_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Unpack the struct from ``pack_passthrough_columns`` and add the named columns, replacing any of the same name."""
    row = F.col("row")
    for name in names:
        row = row.withField(name, F.col(name))
    return rows.select(row.alias("row")).select("row.*")


def tiles(
    left: DataFrame, right: DataFrame, key: str, left_rows: int, right_rows: int
) -> PandasCogroupedOps:
    """Cogroup on ``key`` in tiles of about ``left_rows`` by ``right_rows``, however skewed the key is.

    Each pair of left and right rows with the same key appears in exactly one tile. Both sides need a ``vec_id``.
    """

    def count_buckets(rows: DataFrame, bucket_size: int, side: str) -> DataFrame:
        return rows.groupBy(key).agg(
            F.ceil(F.count("*") / bucket_size).alias(f"{side}_parts")
        )

    bucket_counts = stored(
        count_buckets(left, left_rows, "left").join(
            count_buckets(right, right_rows, "right"), key
        )
    )

    def group_by_tile(rows: DataFrame, side: str, other_side: str):
        salted = skew_join(rows, bucket_counts, key, "inner").withColumn(
            side, F.pmod(F.xxhash64("vec_id"), F.col(f"{side}_parts"))
        )
        replicated = salted.withColumn(
            other_side,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)),
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        aliased = replicated.select(
            [F.col(name).alias(name) for name in (*rows.columns, "left", "right")]
        )
        return aliased.groupBy(key, "left", "right")

    return group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
