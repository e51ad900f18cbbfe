"""Streaming file sources and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ordermart.errors import DataRejected
from ordermart.operators.positions import with_file_block
from ordermart.schema import FEED_SCHEMA
from ordermart.sources.files import FileSystem
from ordermart.sources.lock import exclusive_run
from ordermart.sources.store import TableStore

Store = TypeVar("Store", bound=TableStore)

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3

# Moved and restored files keep their original modification time, and by default Spark ignores
# files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "365000d"


def read_feed_stream(
    spark: SparkSession, path: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the change feed from a folder of Parquet files, or from a single file.

    Raises ``DataRejected`` if Spark would skip any of the Parquet files as hidden.
    """
    hidden_files = FileSystem(spark, path).hidden_files(path)
    if hidden_parquet := [name for name in hidden_files if name.endswith(".parquet")]:
        raise DataRejected(
            f"Spark skips names like {hidden_parquet[0]} in {path}", len(hidden_parquet)
        )
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source accepts a single file only if its path is a glob pattern.
    return (
        _create_stream_reader(spark, batch_bytes)
        .schema(FEED_SCHEMA)
        .parquet(f"{parent or '.'}/{{{name}}}")
    )


def read_landing_stream(
    spark: SparkSession, path: str, batch_bytes: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream text lines from ``path`` with file block metadata. Files must arrive complete."""
    return with_file_block(_create_stream_reader(spark, batch_bytes).text(path))


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def run_stream(
    stream_df: DataFrame,
    target: str,
    job_name: str,
    process_batch: Callable[[Store, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    open_store: Callable[[SparkSession, str], Store] = TableStore,
) -> Store:
    """Run ``process_batch`` on each micro-batch with the store at ``target``, then publish.

    The batch ID is committed atomically with the tables, so batches that Spark replays after a
    restart are detected and skipped. Processes all available data and returns the store; with a
    ``trigger_interval``, such as ``"1 minute"``, it runs until stopped instead.
    """
    spark = stream_df.sparkSession
    progress_key = f"{job_name}_batches"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, which also gives the query a new ID.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        store = open_store(spark, target)
        last_batch_ids = store.marks.setdefault(progress_key, {})
        if batch_id <= last_batch_ids.get(query_id, -1):
            # Stateful operators commit their state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(store, batch_df)
        last_batch_ids[query_id] = batch_id
        store.publish()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with exclusive_run(spark, target):
        query = (
            stream_df.writeStream.foreachBatch(commit_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{target}/_checkpoints/{job_name}")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

        store = open_store(spark, target)
        if progress_key not in store.marks:
            # No data has arrived yet; create empty tables so readers don't fail on missing ones.
            process_batch(store, spark.createDataFrame([], stream_df.schema))
            store.marks[progress_key] = {}
            store.publish()
        return store
