"""Read a table as a stream and apply each micro-batch to the output tables with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from os.path import commonprefix

from pyspark.sql import DataFrame

from mostrador.session import by_default, resolve_output_dir
from mostrador.sources.files import Folder
from mostrador.sources.shop import Revision, Shop

BatchHandler = Callable[[DataFrame, Revision], None]

# RocksDB keeps state on disk instead of the JVM heap; changelog checkpointing saves only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    shop: Shop, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table with its declared schema, from a single file or a folder that receives new files."""
    paths = shop.paths(table)
    parent_dir = commonprefix(paths).rpartition("/")[0]
    reader = shop.spark.readStream.schema(shop.declared(table).ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts only one path, which must be a directory or a glob.
    return reader.parquet(
        parent_dir
        + "/{"
        + ",".join(path[len(parent_dir) + 1 :] for path in paths)
        + "}"
    )


def process_available_batches(
    stream_name: str,
    shop: Shop,
    table: str,
    batch_handler: BatchHandler,
    out_dir: str | None,
    *,
    narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    files_per_batch: int | None = None,
) -> Shop:
    """Call ``batch_handler`` with each new micro-batch of ``table`` and an open revision; return the output tables.

    ``narrow`` filters and projects the streaming DataFrame, since pushdown into the scan only works at that stage.
    If it aggregates, Spark keeps the groups in its state store, and each batch contains only the updated groups.

    The batch ID is committed atomically with the batch's changes, which makes retries idempotent: if a run stops
    before Spark records its own commit, the replayed batch is applied or skipped based on that ID. The run fails if
    the table versions or Spark's checkpoint were lost or rolled back, since it would drop or duplicate rows.
    """
    spark = shop.spark
    output_dir = resolve_output_dir(shop.spark, out_dir)
    batch_id_key = f"{stream_name}_batch"
    source_paths_key = f"{stream_name}_paths"
    query_id_key = f"{stream_name}_query"
    metadata = Shop(spark, output_dir).notes
    checkpoint_dir = Folder(spark, f"{output_dir}/_streams/{stream_name}")
    is_same_query = query_id_key not in metadata or metadata[
        query_id_key
    ] == _read_query_id(checkpoint_dir)
    is_in_sync = (
        _get_last_batch_id(checkpoint_dir, "commits")
        <= metadata.get(batch_id_key, -1)
        <= _get_last_batch_id(checkpoint_dir, "offsets")
    )
    if not (is_same_query and is_in_sync):
        raise ValueError(
            f"The tables in {output_dir} and the checkpoint {checkpoint_dir.uri} disagree. Use a new out_dir."
        )
    if not set(metadata.get(source_paths_key, ())) <= set(shop.paths(table)):
        raise ValueError(
            f"{table} was rewritten since the last run, so its rows would count again. Use a new out_dir."
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        output = Shop(spark, output_dir)
        if batch_id_key not in output.notes or output.notes[batch_id_key] < batch_id:
            with output.revise(output_dir) as revision:
                batch_handler(batch_df, revision)
                revision.notes |= {
                    batch_id_key: batch_id,
                    source_paths_key: shop.paths(table),
                    query_id_key: _read_query_id(checkpoint_dir),
                }
        elif batch_id >= 0:
            # A skipped batch must still be evaluated, or the state store is not updated.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        narrow(read_stream(shop, table, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(apply_batch)
    )
    with by_default(spark, _STATE_STORE_CONF):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir.uri
        )
    query.awaitTermination()
    # Create empty output tables if no input file has arrived yet.
    apply_batch(narrow(shop.declared(table).empty(spark)), -1)
    return Shop(spark, output_dir)


def _read_query_id(checkpoint_dir: Folder) -> str | None:
    return (
        json.loads(checkpoint_dir.read_text("metadata"))["id"]
        if "metadata" in checkpoint_dir
        else None
    )


def _get_last_batch_id(checkpoint_dir: Folder, log_name: str) -> int:
    return max(map(int, checkpoint_dir.names(f"{log_name}/[0-9]*")), default=-1)
