"""Write streaming micro-batches to a warehouse with exactly-once semantics.

None of the jobs sets a watermark, because late-arriving rows must count towards their event date
regardless of the delay.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.schema import Table
from martwright.sources.files import Folder
from martwright.sources.scratch import scratch_scope
from martwright.sources.warehouse import Transaction, Warehouse

# Use RocksDB because state never expires and may exceed memory. Row count tracking is disabled
# because it adds a read to every write.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CheckpointMismatch(RuntimeError):
    """Raised when a stream's checkpoint is inconsistent with its sink tables."""


def read_parquet_stream(
    spark: SparkSession, location: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `location` and its subfolders using the table's schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def prepare_sink_tables(warehouse: Warehouse, *tables: Table) -> None:
    """Refresh the warehouse to pick up earlier runs' commits, and create missing sink tables."""
    warehouse.refresh()
    warehouse.create(*tables)


def start(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs `process_batch` in one warehouse transaction per micro-batch.

    The query triggers every `interval`, or processes the available data and stops if none is set.
    Restarting with the same name resumes from its checkpoint inside the warehouse. The batch ID is
    committed with the data, so replaying a batch after a restart is idempotent.

    Batch IDs are scoped to a checkpoint, so the query ID is saved too. A checkpoint that is lost,
    replaced, or restored without its tables raises `CheckpointMismatch`.
    """
    last_batch_key = f"stream_{name}_last_batch"
    query_id_key = f"stream_{name}_query_id"
    checkpoint = Folder(warehouse.spark, f"{warehouse.location}/_streams/{name}")
    mismatch_error = CheckpointMismatch(
        f"The checkpoint {checkpoint.location} does not match the stored rows, so rows would be "
        "lost or doubled. Restore both from the same moment, or start in a new warehouse."
    )
    sink = Warehouse(warehouse.spark, warehouse.location)
    if last_batch_key in sink.notes:
        query_id = _read_query_id(checkpoint)
        if query_id is None or query_id != sink.notes.get(query_id_key, query_id):
            raise mismatch_error

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.refresh()
        last_batch_id = sink.notes.get(last_batch_key, -1)
        if batch_id == last_batch_id:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise mismatch_error
        with scratch_scope(), sink.change() as change:
            process_batch(change, batch_df)
            change.notes.update(
                {last_batch_key: batch_id, query_id_key: _read_query_id(checkpoint)}
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.location)
        .trigger(**trigger)
        .start()
    )


def start_deduplicated(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Like `start`, but deduplicate across batches, keeping each row's first occurrence.

    `dropDuplicates` would send every duplicate of a row to one task, whereas `groupBy` partially
    aggregates them before the shuffle. The batch timestamp, which is stable across replays,
    distinguishes new rows from those already seen.
    """
    deduplicated_df = (
        stream_df.withColumn("_seen", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
    with _settings(stream_df.sparkSession, LARGE_STATE_SETTINGS):
        return start(
            name,
            deduplicated_df,
            warehouse,
            process_batch,
            interval,
            output_mode="update",
        )


def _read_query_id(checkpoint: Folder) -> str | None:
    if not checkpoint.has("metadata"):
        return None
    return json.loads(checkpoint.read_text("metadata"))["id"]


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings. Queries started in the block keep their own copy."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
