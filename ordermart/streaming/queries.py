"""Streaming queries that process all available data in a data folder's change feed, then stop.

When rerun with the same ``output``, each processes only the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.tables import FEED_TABLE, Tables
from ordermart.streaming import loads, monitors
from ordermart.streaming.runner import read_feed_stream


def stream_dedup_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once change feed into a log with exactly one row per change."""
    store = loads.log_changes(
        _read_feed(spark, data_dir), output or new_scratch_path(spark)
    )
    return store.read(loads.CHANGE_LOG_TABLE).select(
        *("change_no", "changed_at", "exported_at", "order_id", "customer_id"),
        *("fulfillment_status", "quantity", "unit_price_usd"),
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the change feed's data quality per change date, to detect upstream degradation."""
    store = monitors.monitor_quality(
        _read_feed(spark, data_dir), output or new_scratch_path(spark)
    )
    return store.read(monitors.DAILY_QUALITY_TABLE)


def stream_region_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return revenue and fulfillment rate per order date and region, updated as orders change."""
    tables = Tables(spark, data_dir)
    store = monitors.track_region_kpis(
        _read_feed(spark, data_dir),
        tables.fact,
        tables.customers,
        output or new_scratch_path(spark),
    )
    return store.read(monitors.REGION_KPIS_TABLE)


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return an alert for every order that stays pending for more than seven days."""
    store = monitors.alert_overdue_orders(
        _read_feed(spark, data_dir), output or new_scratch_path(spark)
    )
    return monitors.overdue_alerts(store)


def stream_plant_shipments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the seven-day rolling count of distinct orders shipped by each plant."""
    store = monitors.count_plant_shipments(
        _read_feed(spark, data_dir), output or new_scratch_path(spark)
    )
    return store.read(monitors.PLANT_SHIPMENTS_TABLE)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, Tables(spark, data_dir).path(FEED_TABLE))
