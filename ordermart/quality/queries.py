"""Entry points that run data quality checks on the tables in a data directory.

Queries that write tables take an ``output`` directory and default to a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions.text import (
    MissingTokens,
    null_if_missing,
    missing_tokens_excluding,
)
from ordermart.model.cleaning import clean_orders_without_price_fill
from ordermart.quality import batches, catalog, outliers, profiles, rules
from ordermart.schema import STAR_SCHEMAS
from ordermart.sources.scratch import materialize
from ordermart.sources.store import open_store
from ordermart.sources.tables import Tables, physical_table_name

# "NA" is a valid region (North America) and country code (Namibia), not a missing value.
GEO_NA_EXEMPTION = missing_tokens_excluding(region=["NA"], country=["NA"])


def quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the nine load checks on the raw export; if ``strict``, raise on a Critical failure."""
    report = rules.report(Tables(spark, data_dir).raw, catalog.export_rules())
    published = rules.publish_report(open_store(spark, output), report)
    if strict:
        rules.gate(published)
    return published


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the export's size, check results and quality gate status."""
    raw = Tables(spark, data_dir).raw
    shape = profiles.profile_extract(raw).selectExpr("struct(*)").scalar()
    summary = rules.summary(rules.report(raw, catalog.export_rules()))
    return summary.withColumn("shape", shape).select("shape.*", *summary.columns)


def quality_catalog_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the export, cleaned orders and warehouse against all thirteen catalog rules."""
    tables = Tables(spark, data_dir)
    report = catalog.catalog_report(
        tables.raw, tables.fact, tables.customers, tables.products
    )
    return rules.publish_report(open_store(spark, output), report).drop("check", "note")


def quality_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that fail each check in the quality report."""
    failures = rules.failing_rows(Tables(spark, data_dir).raw, catalog.export_rules())
    id_cols = [
        null_if_missing(name).alias(name) for name in ("order_id", "sap_batch_id")
    ]
    return failures.select("row_no", "check", "severity", *id_cols)


def quality_gate_by_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each posting batch and write its rows to ``passing_rows`` or ``failing_rows``."""
    raw = Tables(spark, data_dir).raw
    batch_results = materialize(batches.validate_batches(raw))
    batches.publish_gated_rows(open_store(spark, output), raw, batch_results)
    return batch_results


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every export column: missing and distinct counts, length range and mode."""
    return profiles.column_profile(Tables(spark, data_dir).raw)


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicated order ids, distinguishing exact duplicates from conflicting versions."""
    return profiles.duplicate_orders(Tables(spark, data_dir).raw)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product attributes with conflicting values across orders."""
    return profiles.dimension_conflicts(
        clean_orders_without_price_fill(Tables(spark, data_dir).raw)
    )


def natural_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose padding, case or leading zeros create duplicate dimension members."""
    return profiles.id_variants(Tables(spark, data_dir).raw)


def change_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and late-arriving changes per daily export to detect source lag."""
    return profiles.feed_health(Tables(spark, data_dir).feed)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far from their material's median, such as those with a misplaced decimal."""
    return outliers.price_outliers(Tables(spark, data_dir).raw)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plant's daily order count with its own baseline from recent weeks."""
    return outliers.daily_volume_anomalies(Tables(spark, data_dir).fact)


def missing_token_audit(
    spark: SparkSession, data_dir: str, missing: MissingTokens = GEO_NA_EXEMPTION
) -> DataFrame:
    """Report which export values are nullified and which valid ones ``missing`` exempts."""
    return profiles.missing_token_audit(Tables(spark, data_dir).raw, missing)
