"""Streaming loads for landed files, the change log and the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermart.model.changes import parse_changes
from ordermart.model.cleaning import nullify_missing
from ordermart.operators.dedup import first_per_key
from ordermart.plans.incremental import merge_changes
from ordermart.plans.ingest import FILES, validate_files, store_files
from ordermart.sources.landed_files import (
    FILE_VALIDATION_COLUMNS,
    number_lines,
    inspect_unread_files,
)
from ordermart.sources.lock import exclusive_run
from ordermart.sources.scratch import materialize
from ordermart.sources.store import TableStore
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.runner import read_landing_stream, run_stream

CHANGE_LOG_TABLE = "change_log"


def ingest_files(
    spark: SparkSession, landing_dir: str, target: str, every: str | None = None
) -> TableStore:
    """Ingest each CSV in ``landing_dir`` once into ``files``, ``staging`` and ``quarantine``.

    Empty and hidden files produce no rows. Their validation results are recorded with the next
    batch, or once the stream has processed all available data.
    """

    def record_unread_files(store: TableStore) -> bool:
        unread_df = inspect_unread_files(spark, landing_dir)
        if unread_df is None:
            return False
        new_files_df = unread_df.join(
            store.read(FILES), "file_name", "left_anti"
        ).select(*FILE_VALIDATION_COLUMNS)
        if has_new_files := not new_files_df.isEmpty():
            store.append(FILES, new_files_df)
        return has_new_files

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        lines_df = number_lines(batch_df)
        store_files(store, lines_df, validate_files(lines_df), append=True)
        record_unread_files(store)

    run_stream(
        read_landing_stream(spark, landing_dir), target, "ingest", process_batch, every
    )
    with exclusive_run(spark, target):
        store = TableStore(spark, target)
        if record_unread_files(store):
            store.publish()
        return store


def log_changes(feed: DataFrame, target: str, every: str | None = None) -> TableStore:
    """Append each change to ``change_log`` exactly once, dropping duplicates however late.

    A watermark cannot handle unbounded lateness, and a state store would grow indefinitely.
    Batches are deduplicated against the log itself: changes are numbered in export order, so
    Parquet statistics limit the scan to files that overlap the batch's ``change_no`` range.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        deduped_df = first_per_key(
            nullify_missing(batch_df), ["change_no"], ["exported_at"]
        )
        if CHANGE_LOG_TABLE in store:
            low, high = batch_df.agg(F.min("change_no"), F.max("change_no")).first()
            existing_df = store.read(CHANGE_LOG_TABLE).filter(
                col("change_no").between(low, high)
            )
            deduped_df = deduped_df.join(existing_df, "change_no", "left_anti")
        store.append(CHANGE_LOG_TABLE, deduped_df)

    return run_stream(feed, target, "change_log", process_batch, every)


def upsert_star(
    feed: DataFrame, target: str, every: str | None = None, namespace: str | None = None
) -> Warehouse:
    """Upsert changes into the warehouse at ``target``; stale or duplicate ones have no effect."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
        merge_changes(
            warehouse, materialize(parse_changes(batch_df, warehouse.missing_tokens))
        )

    open_warehouse = partial(Warehouse, namespace=namespace)
    with exclusive_run(feed.sparkSession, target):
        open_warehouse(feed.sparkSession, target).update_views()
    return run_stream(
        feed, target, "upsert", process_batch, every, open_store=open_warehouse
    )
