"""Entry points that run the models on the tables in a data directory.

Models that take a ``cutoff`` train only on earlier data and return predictions alongside
actual values, so the result also serves as a backtest.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.model.cleaning import first_rows, get_valid_rows
from ordermart.predictions import anomalies, demand, missing_values, orders, segments
from ordermart.sources.tables import Tables

WAREHOUSE_CUTOFF = date(2022, 1, 1)
EXPORT_CUTOFF = date(2025, 1, 1)


def predict_days_to_ship(
    spark: SparkSession, data_dir: str, cutoff: date = WAREHOUSE_CUTOFF
) -> DataFrame:
    """Predict, when an order is placed, how many days it will take to ship."""
    tables = Tables(spark, data_dir)
    return orders.predict_days_to_ship(
        tables.fact, tables.customers, tables.products, cutoff
    )


def predict_order_return(
    spark: SparkSession, data_dir: str, cutoff: date = WAREHOUSE_CUTOFF
) -> DataFrame:
    """Estimate the probability that a shipped order will be returned."""
    tables = Tables(spark, data_dir)
    return orders.predict_returns(
        tables.fact, tables.customers, tables.products, cutoff
    )


def forecast_category_orders(
    spark: SparkSession, data_dir: str, cutoff: date = WAREHOUSE_CUTOFF
) -> DataFrame:
    """Forecast each product category's monthly order count a year ahead."""
    tables = Tables(spark, data_dir)
    return demand.forecast_category_orders(tables.fact, tables.products, cutoff)


def predict_customer_value(
    spark: SparkSession, data_dir: str, cutoff: date = WAREHOUSE_CUTOFF
) -> DataFrame:
    """Predict each customer's revenue over the next twelve months."""
    tables = Tables(spark, data_dir)
    return demand.predict_customer_value(tables.fact, tables.customers, cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments of similar buying behaviour."""
    return segments.customer_segments(Tables(spark, data_dir).fact)


def predict_missing_prices(
    spark: SparkSession, data_dir: str, cutoff: date = EXPORT_CUTOFF
) -> DataFrame:
    """Impute missing unit prices from similar orders rather than a global median."""
    return missing_values.predict_prices(Tables(spark, data_dir).raw, cutoff)


def predict_missing_categories(
    spark: SparkSession, data_dir: str, cutoff: date = EXPORT_CUTOFF
) -> DataFrame:
    """Impute missing categories from the material description."""
    return missing_values.predict_categories(Tables(spark, data_dir).raw, cutoff)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by how unusual their quantity, price, discount and shipping time are."""
    return anomalies.anomaly_scores(
        get_valid_rows(first_rows(Tables(spark, data_dir).raw))
    )
