"""Customer matching queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.matching import master_records, names
from ordermart.sources.tables import Tables


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer names that are one edit apart, as merge candidates."""
    return names.find_similar_names(Tables(spark, data_dir).raw)


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into firms by shared names, transitively across renames."""
    return names.find_duplicate_groups(Tables(spark, data_dir).raw)


def merge_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id to its firm's master record, by name, location and purchases."""
    tables = Tables(spark, data_dir)
    return master_records.merge_customers(tables.raw, tables.customers)
