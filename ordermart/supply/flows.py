"""Shared definitions of demand, shipments, receipts and stock per product and plant."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Date of the inventory count.
STOCK_SNAPSHOT_DATE = date(2022, 12, 31)

PRODUCT_PLANT_KEYS = ["product_key", "plant_key"]

IS_DEMAND = "quantity > 0 AND NOT fulfillment_status <=> 'Cancelled'"
IS_PENDING = "quantity > 0 AND fulfillment_status = 'Pending'"
IS_SHIPPED = (
    "quantity > 0 AND fulfillment_status IN ('In Transit', 'Delivered', 'Returned')"
)

IS_OPEN_PURCHASE = "quantity > 0 AND received_date IS NULL"
IS_COSTED_RECEIPT = (
    "quantity > 0 AND received_date IS NOT NULL AND unit_cost_usd IS NOT NULL"
)


def drop_null_product_plant(df: DataFrame) -> DataFrame:
    """Drop rows with a null product key or plant key."""
    return df.filter("product_key IS NOT NULL AND plant_key IS NOT NULL")


def stock_on_hand(stock: DataFrame) -> DataFrame:
    """Sum ``on_hand`` across bins per product and plant. Posting errors can make it negative."""
    return (
        drop_null_product_plant(stock)
        .groupBy(*PRODUCT_PLANT_KEYS)
        .agg(expr("coalesce(sum(on_hand), 0) AS on_hand"))
    )
