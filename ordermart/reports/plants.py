"""Plant reports: shipping times and order backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ordermart.functions.dates import date_key_to_date, date_key_to_year
from ordermart.operators.series import fill_periods, date_range_array
from ordermart.sources.scratch import checkpoint

SHIPPED_STATUSES = ("In Transit", "Delivered", "Returned")


def shipping_times(fact: DataFrame, plants: DataFrame) -> DataFrame:
    """Return the mean, exact median, 90th percentile and maximum days to ship per plant and year.

    Days to ship has low cardinality, so the quantiles are computed from a small histogram.
    """
    keys = ["plant_key", "year"]
    histogram = (
        fact.filter(col("fulfillment_status").isin(*SHIPPED_STATUSES))
        .groupBy(
            "plant_key", date_key_to_year().alias("year"), expr("days_to_ship AS days")
        )
        .agg(expr("count(*) AS n"))
    )
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("days")),
            "total": F.sum("n").over(window),
        }
    )
    stats = cumulative.groupBy(*keys).agg(
        expr("sum(n) AS orders"),
        expr("sum(n * days) / sum(n) AS avg_days"),
        expr(
            "min(days) FILTER (WHERE 2 * reached >= total) / 2"
            " + min(days) FILTER (WHERE 2 * reached > total) / 2 AS median_days"
        ),
        expr("min(days) FILTER (WHERE 10 * reached >= 9 * total) AS p90_days"),
        expr("max(days) AS max_days"),
    )
    return stats.join(plants, "plant_key", "left").select(
        *keys, "plant_code", *stats.columns[2:]
    )


def daily_backlog(fact: DataFrame) -> DataFrame:
    """Return each plant's end-of-day backlog of unshipped orders and units.

    Each order is added on its order date and removed on its ship date. The backlog is the running
    sum of these two events, however long orders stay open. Cancelled orders are excluded.
    """
    orders = fact.filter(
        "plant_key IS NOT NULL AND NOT fulfillment_status <=> 'Cancelled'"
    )
    events = orders.selectExpr(
        "plant_key",
        """stack(2, order_date_key, 1, 0, quantity, ship_date_key, 0, 1, -quantity)
           AS (day, placed, shipped, units)""",
    )
    daily_deltas = checkpoint(
        events.groupBy("plant_key", "day")
        .agg(*(F.sum(name).alias(name) for name in ("placed", "shipped", "units")))
        .withColumn("day", date_key_to_date("day"))
    )
    plant_window = Window.partitionBy("plant_key").orderBy("day")
    backlog_cols = {
        "open_orders": expr("sum(placed - shipped)").over(plant_window),
        "open_units": F.sum("units").over(plant_window),
    }
    series = fill_periods(
        daily_deltas, ["plant_key"], "day", date_range_array(daily_deltas, "day")
    )
    return series.withColumns(backlog_cols).drop("units")
