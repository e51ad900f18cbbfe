"""Separate transform and load jobs, with the star schema staged as CSV files with headers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions.text import MISSING_TOKENS, MissingTokens
from ordermart.model import cleaning
from ordermart.model.star import build_dimension, build_fact
from ordermart.quality.loads import load_audit
from ordermart.schema import DIMENSIONS, FACT_TABLE, STAR_SCHEMAS
from ordermart.session import run_concurrently, map_concurrently
from ordermart.sources.csv_files import read_columns
from ordermart.sources.lock import exclusive_run
from ordermart.sources.scratch import materialize
from ordermart.sources.store import PARQUET_CODEC, TableStore
from ordermart.sources.warehouse import Warehouse

LOAD_AUDIT_TABLE = "load_audit"
QUARANTINE_TABLE = "quarantine"


def build_star(
    raw: DataFrame, missing_tokens: MissingTokens = MISSING_TOKENS
) -> dict[str, DataFrame]:
    """Build the five star schema tables from valid orders, and ``quarantine`` from the rest."""
    spark = raw.sparkSession
    deduplicated = materialize(cleaning.first_rows(raw, missing_tokens), PARQUET_CODEC)
    valid_orders = cleaning.get_valid_rows(deduplicated)
    cleaned_orders = cleaning.repair_orders(valid_orders, fill_price=None)
    median_price, dimensions = run_concurrently(
        spark,
        lambda: cleaning.median_price(valid_orders),
        lambda: map_concurrently(
            spark, DIMENSIONS, lambda d: build_dimension(cleaned_orders, d, stored=True)
        ),
    )
    fact = build_fact(cleaning.repair_orders(valid_orders, median_price), dimensions)
    tables = {dimension.table: table for dimension, table in dimensions.items()}
    return {
        **tables,
        FACT_TABLE: fact,
        QUARANTINE_TABLE: cleaning.get_quarantined_rows(deduplicated),
    }


def stage_star(star: Mapping[str, DataFrame], staging_dir: str) -> TableStore:
    """Publish the tables as CSV, overwriting previously staged ones, and record ``fact_rows``."""
    spark = star[FACT_TABLE].sparkSession
    with exclusive_run(spark, staging_dir):
        staging = TableStore(spark, staging_dir)
        map_concurrently(
            spark, star, lambda name: staging.replace(name, star[name], "csv")
        )
        staging.marks["fact_rows"] = staging.read(FACT_TABLE).count()
        staging.publish()
        return staging


def read_staged(
    spark: SparkSession,
    staging_dir: str,
    missing_tokens: MissingTokens = MISSING_TOKENS,
) -> dict[str, DataFrame]:
    """Read the tables from :func:`stage_star`, falling back to files like ``fact_sales.csv``."""
    staging = TableStore(spark, staging_dir)

    def read_table(name: str) -> DataFrame:
        path = staging.folders(name) if name in staging else f"{staging_dir}/{name}.csv"
        return read_columns(spark, path, STAR_SCHEMAS[name], missing_tokens)

    return map_concurrently(spark, STAR_SCHEMAS, read_table)


def load_staged(
    spark: SparkSession,
    staging_dir: str,
    target: str,
    namespace: str | None = None,
    missing_tokens: MissingTokens = MISSING_TOKENS,
) -> Warehouse:
    """Overwrite the warehouse at ``target`` from staged CSV and write a ``load_audit`` table.

    If ``namespace`` is set, the tables are exposed there as SQL views.
    """
    with exclusive_run(spark, target):
        staged = read_staged(spark, staging_dir, missing_tokens)
        warehouse = Warehouse(spark, target, namespace)
        warehouse.marks["missing_tokens"] = missing_tokens
        map_concurrently(
            spark, DIMENSIONS, lambda d: warehouse.replace(d.table, staged[d.table])
        )
        warehouse.replace_fact(staged[FACT_TABLE])
        warehouse.replace(LOAD_AUDIT_TABLE, load_audit(warehouse.star()))
        warehouse.publish()
        return warehouse
