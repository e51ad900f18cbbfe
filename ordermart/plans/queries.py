"""Entry points that run the load jobs against the tables in a data directory.

The data directory is never modified. Each job writes to ``output``, which defaults to a scratch
directory. A new warehouse there is initialized from the data directory's star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.model.changes import parse_changes
from ordermart.operators.joins import join_null_safe
from ordermart.operators.merge import upsert
from ordermart.plans import backfill, incremental, key_repair, staged_load, summaries
from ordermart.schema import CUSTOMER, DIMENSIONS, FACT_TABLE, VERSION_COLUMNS
from ordermart.sources import landed_files
from ordermart.sources.lock import exclusive_run
from ordermart.sources.scratch import materialize, new_scratch_path
from ordermart.sources.tables import Tables


def validate_export_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each landed file and count its rows and columns; ``strict`` raises on rejection."""
    files = landed_files.inspect_files(Tables(spark, data_dir).export_lines)
    if strict:
        landed_files.require_accepted(files)
    return files.select(*landed_files.FILE_VALIDATION_COLUMNS)


def transform_to_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a star schema from the raw export, stage it as CSV and return the staged fact table."""
    star = staged_load.build_star(Tables(spark, data_dir).raw)
    return staged_load.stage_star(star, output or new_scratch_path(spark)).read(
        FACT_TABLE
    )


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the customer dimension, preserving surrogate keys."""
    tables = Tables(spark, data_dir)
    warehouse = tables.branch(output)
    with exclusive_run(spark, warehouse.root):
        merged = incremental.overwrite_dimension(warehouse, CUSTOMER, tables.feed)
        warehouse.publish()
    return merged


def upsert_fact_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the star schema. Returns each fact row with its merge action."""
    tables = Tables(spark, data_dir)
    warehouse = tables.branch(output)
    parsed = materialize(parse_changes(tables.feed, warehouse.missing_tokens))
    with exclusive_run(spark, warehouse.root):
        fact_before = warehouse.versioned_fact()
        written_rows = incremental.merge_changes(warehouse, parsed)
        warehouse.publish()
    return upsert(fact_before, written_rows, ["order_id"], VERSION_COLUMNS).drop(
        *VERSION_COLUMNS
    )


def incremental_daily_load(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Load pending daily exports in ``runs`` batches and return the audit table."""
    tables = Tables(spark, data_dir)
    warehouse = incremental.load_backlog(tables.feed, tables.branch(output).root, runs)
    if incremental.EXPORT_AUDIT_TABLE not in warehouse:
        return incremental.export_audit(
            parse_changes(tables.feed), warehouse.versioned_fact(), 0
        )
    return warehouse.read(incremental.EXPORT_AUDIT_TABLE)


def replace_export_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill only the months covered by the raw export and return a report for all months."""
    tables = Tables(spark, data_dir)
    return backfill.replace_export_months(tables.raw, tables.branch(output).root)


def repair_warehouse_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate dimensions and repair invalid foreign keys. Returns each order's keys."""
    warehouse = Tables(spark, data_dir).branch(output)
    with exclusive_run(spark, warehouse.root):
        repairs = key_repair.repair_keys(warehouse)
        warehouse.publish()
    repair_counts = repairs.groupBy("order_id").agg(
        expr("int(count(*)) AS repaired_keys")
    )
    order_keys = warehouse.table(FACT_TABLE).select(
        "order_id", *(dimension.key for dimension in DIMENSIONS)
    )
    return join_null_safe(order_keys, repair_counts, ["order_id"]).fillna(
        {"repaired_keys": 0}
    )


def maintain_monthly_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored KPIs by month and profit center from the change feed."""
    tables = Tables(spark, data_dir)
    target = output or new_scratch_path(spark)
    return summaries.maintain_monthly_kpis(tables.fact, tables.feed, target)
