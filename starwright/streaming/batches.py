"""Exactly-once micro-batch writes to the warehouse, and backfills from staged tables."""

import threading
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from starwright.model.warehouse import Warehouse
from starwright.session import default_setting
from starwright.sources.tables import SCHEMAS, Inputs
from starwright.storage.scratch import scratch_scope, temporary_table
from starwright.storage.store import compressed_writer

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_INSTALMENTS = 3

_stream_start_lock = threading.Lock()


def read_folder_stream(
    spark: SparkSession, table: str, folder: str, max_files: int = 10_000
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the input table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files)
        .parquet(folder)
    )


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse_dir: str,
    process_batch: Callable[[DataFrame, Warehouse], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch of new or updated rows and commit its writes.

    The batch id is committed in the same release as the data, so a batch that Spark replays after
    a failure is skipped. `every` is the trigger interval, such as '1 minute'; if omitted, the
    stream processes all available data and stops. It must be the only writer to the location.
    """
    spark = stream_df.sparkSession
    progress_key = f"last batch of {name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(spark, warehouse_dir)
        if batch_id <= warehouse.notes.get(progress_key, -1):
            # Spark only commits a batch's state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark), warehouse:
            process_batch(batch_df, warehouse)
            warehouse.notes[progress_key] = batch_id

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{warehouse_dir}/_streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    # There is no watermark to drop late data, so state can outgrow memory. Keep it in RocksDB.
    with _stream_start_lock, default_setting(spark, _STATE_STORE_SETTING, _ROCKSDB):
        return writer.start()


def backfill(
    inputs: Inputs,
    table: str,
    start: Callable[[DataFrame, str], StreamingQuery],
    warehouse_dir: str | None,
) -> Warehouse:
    """Backfill a streaming job from a staged table. Safe to rerun as the table grows.

    Rows not yet ingested are fed to the job in chunks. A newly added duplicate counts as a new
    row; deletes are not propagated. The job is started for each chunk and stops once it has
    caught up, so it resumes from its checkpoint just as it would between scheduled runs.
    """
    spark, pending_df = inputs.spark, inputs[table]
    warehouse = Warehouse(spark, warehouse_dir)
    landing_dir = warehouse.folder / f"_backfill/{table}"
    if landing_dir.names():
        pending_df = pending_df.exceptAll(
            spark.read.schema(SCHEMAS[table]).parquet(f"{landing_dir.path}/*")
        )
    chunk_col = pmod(xxhash64(*pending_df.columns), lit(_INSTALMENTS))
    chunked_df = pending_df.withColumn("_instalment", chunk_col)
    # Only the diff against earlier loads is worth materializing; otherwise just rescan the table.
    with (
        temporary_table(chunked_df, ["_instalment"])
        if landing_dir.names()
        else nullcontext(chunked_df)
    ) as new_df:
        for chunk_id in range(_INSTALMENTS):
            chunk_df = new_df.filter(col("_instalment") == chunk_id).drop("_instalment")
            # Write the first chunk even if it is empty, so that the job creates its tables.
            if not landing_dir.names() or not chunk_df.isEmpty():
                compressed_writer(chunk_df).parquet(
                    (landing_dir / str(len(landing_dir.names()))).path
                )
            stream_df = read_folder_stream(spark, table, f"{landing_dir.path}/*")
            start(stream_df, warehouse.location).awaitTermination()
    return Warehouse(spark, warehouse.location)
