"""Supply chain reports over a data directory. ``snapshot_date`` is the inventory count date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.tables import Tables
from ordermart.supply import costs, replenishment, service
from ordermart.supply.flows import STOCK_SNAPSHOT_DATE


def on_time_in_full(
    spark: SparkSession, data_dir: str, snapshot_date: date = STOCK_SNAPSHOT_DATE
) -> DataFrame:
    """Return the on-time in-full (OTIF) delivery rate by plant and vendor."""
    tables = Tables(spark, data_dir)
    return service.on_time_in_full(
        tables.fact, tables.promises, tables.deliveries, snapshot_date
    )


def allocate_pending_orders(
    spark: SparkSession, data_dir: str, snapshot_date: date = STOCK_SNAPSHOT_DATE
) -> DataFrame:
    """Return each pending order's available date and shortage, given stock and open purchases."""
    tables = Tables(spark, data_dir)
    return service.allocate_pending(
        tables.fact, tables.stock, tables.purchases, snapshot_date
    )


def order_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipped order's gross margin and FIFO cost, based on its plant's purchases."""
    tables = Tables(spark, data_dir)
    return costs.gross_margins(tables.fact, tables.purchases)


def inventory_turnover(
    spark: SparkSession, data_dir: str, snapshot_date: date = STOCK_SNAPSHOT_DATE
) -> DataFrame:
    """Return stock value, idle stock value and inventory turnover per plant and category."""
    tables = Tables(spark, data_dir)
    return costs.inventory_turnover(
        tables.stock, tables.purchases, tables.fact, tables.products, snapshot_date
    )


def reorder_points(
    spark: SparkSession, data_dir: str, z: float = replenishment.SERVICE_LEVEL_Z
) -> DataFrame:
    """Return the safety stock, reorder point and reorder flag per product and plant."""
    tables = Tables(spark, data_dir)
    return replenishment.reorder_points(tables.fact, tables.purchases, tables.stock, z)
