"""Detection of statistical outliers that static quality rules do not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, weekday, when

from ordermart.functions.dates import date_key_to_date
from ordermart.functions.text import null_if_missing, to_number
from ordermart.operators.joins import lookup
from ordermart.operators.quantiles import medians
from ordermart.operators.series import fill_periods, date_range_array
from ordermart.sources.scratch import checkpoint


def price_outliers(raw: DataFrame, factor: float = 4, min_rows: int = 5) -> DataFrame:
    """Return rows priced more than ``factor`` times above or below their material's exact median.

    Materials with fewer than ``min_rows`` prices have no reliable median and are skipped.
    """
    prices = raw.select(
        "row_no",
        null_if_missing("material_code").alias("material_code"),
        F.abs(to_number("unit_price_usd")).alias("price"),
    ).dropna()
    median_prices = medians(prices, ["material_code"], "price").filter(
        f"n >= {min_rows}"
    )
    classified_df = lookup(
        prices, median_prices, ["material_code"], spread_by="row_no"
    ).selectExpr(
        *prices.columns,
        "median AS median_price",
        f"CASE WHEN price > median * {factor} THEN 'high' WHEN price < median / {factor} THEN 'low'"
        " END AS direction",
    )
    return classified_df.filter("direction IS NOT NULL")


def daily_volume_anomalies(
    fact: DataFrame, weeks: int = 8, abs_tolerance: int = 5, rel_tolerance: float = 0.5
) -> DataFrame:
    """Compare each plant's daily order count with its same-weekday mean over the prior ``weeks``.

    A day is ``high`` or ``low`` if it deviates by more than both ``abs_tolerance`` orders and
    ``rel_tolerance`` times the mean, and ``unknown`` if there is too little history.
    """
    counts = checkpoint(fact.groupBy("plant_key", "order_date_key").count())
    daily_counts = counts.select(
        "plant_key", date_key_to_date().alias("order_date"), expr("count AS orders")
    )
    date_range = date_range_array(daily_counts, "order_date")
    series = fill_periods(
        daily_counts.filter("plant_key IS NOT NULL"),
        ["plant_key"],
        "order_date",
        date_range,
    )
    trailing_window = (
        Window.partitionBy("plant_key", weekday("order_date"))
        .orderBy("order_date")
        .rowsBetween(-weeks, -1)
    )
    expected = when(
        count("*").over(trailing_window) == weeks, avg("orders").over(trailing_window)
    )
    status_sql = f"""CASE WHEN expected IS NULL THEN 'unknown'
        WHEN abs(orders - expected) <= greatest({abs_tolerance}, expected * {rel_tolerance}) THEN 'normal'
        WHEN orders > expected THEN 'high' ELSE 'low' END"""
    return series.withColumn("expected", expected).withColumn(
        "verdict", expr(status_sql)
    )
