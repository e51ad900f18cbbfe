"""Ingest landed files: validate each file, stage its rows and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from ordermart.operators.dedup import first_per_key
from ordermart.schema import LINES_SCHEMA, STAGING_SCHEMA
from ordermart.session import run_concurrently
from ordermart.sources import landed_files
from ordermart.sources.lock import exclusive_run
from ordermart.sources.scratch import materialize
from ordermart.sources.store import TableStore

FILES = "files"
STAGING = "staging"
QUARANTINE = "quarantine"


def validate_files(
    lines: DataFrame, unread_files: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """Validate the files in ``lines`` and any ``unread_files``; ``strict`` raises on rejection."""
    files = landed_files.inspect_files(lines)
    files = materialize(
        files if unread_files is None else files.unionByName(unread_files)
    )
    if strict:
        landed_files.require_accepted(files)
    return files


def store_files(
    store: TableStore, lines: DataFrame, files: DataFrame, append: bool
) -> None:
    """Write validation results and route accepted files' data lines to staging or quarantine."""
    destination = when(col("malformed"), QUARANTINE).otherwise(STAGING)
    routed_lines = landed_files.parse_lines(lines, files).withColumn(
        "table", destination
    )
    schemas = {STAGING: STAGING_SCHEMA, QUARANTINE: LINES_SCHEMA}
    validation_results = files.select(*landed_files.FILE_VALIDATION_COLUMNS)
    run_concurrently(
        store.spark,
        lambda: store.route(routed_lines.drop("malformed"), "table", schemas, append),
        lambda: (store.append if append else store.replace)(FILES, validation_results),
    )


def ingest_files(
    spark: SparkSession, landing_dir: str, target: str, strict: bool = False
) -> TableStore:
    """Overwrite the tables at ``target`` from the CSV files in ``landing_dir``.

    If ``strict`` is set, a rejected file raises an error before anything is published.
    """
    with exclusive_run(spark, target):
        store = TableStore(spark, target)
        lines = landed_files.read_lines(spark, landing_dir)
        files = validate_files(
            lines, landed_files.inspect_unread_files(spark, landing_dir), strict
        )
        store_files(store, lines, files, append=False)
        store.publish()
        return store


def ingest_report(store: TableStore) -> DataFrame:
    """Return each file's validation result with its staged and quarantined counts."""
    staged = (
        store.read(STAGING)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS staged_rows"),
            expr("count(DISTINCT order_id) AS staged_orders"),
        )
    )
    quarantined = (
        store.read(QUARANTINE)
        .groupBy("file_name")
        .agg(expr("count(*) AS quarantined_rows"))
    )
    count_cols = ["staged_rows", "quarantined_rows", "staged_orders"]
    # Deduplicate: a file rejected as hidden may have been redelivered under an escaped name.
    files = first_per_key(
        store.read(FILES), ["file_name"], [expr("verdict = 'hidden_name'")]
    )
    files = files.join(staged, "file_name", "left").join(
        quarantined, "file_name", "left"
    )
    return files.select("file_name", "verdict", *count_cols).fillna(0, count_cols)
