"""Revenue and fulfillment reports over time."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping_id,
    lag,
    lit,
    year,
)

from ordermart.functions import measures
from ordermart.functions.dates import (
    date_key_to_month_start,
    date_key_to_year,
    quarter_name,
)
from ordermart.operators.series import prior_year_value, fill_periods, date_range_array
from ordermart.sources.scratch import checkpoint

# Maps each revenue column of the profit center report to the statuses it includes.
STATUS_GROUPS = {
    "delivered_revenue": ("Delivered",),
    "open_revenue": ("Pending", "In Transit"),
    "cancelled_revenue": ("Cancelled",),
    "returned_revenue": ("Returned",),
}


def quarterly_growth(orders: DataFrame, date_col: Column) -> DataFrame:
    """Aggregate measures by the quarter of ``date_col``, with year-over-year revenue growth."""
    period = ["year", "quarter_name"]
    dated = orders.withColumns(
        {"year": year(date_col), "quarter_name": quarter_name(date_col)}
    )
    quarterly = dated.groupBy(*period).agg(
        count("*").alias("orders"),
        measures.total_net_revenue().alias("net_revenue"),
        measures.fulfillment_rate().alias("fulfillment_rate"),
    )
    prior_revenue = prior_year_value("net_revenue", ["quarter_name"])
    growth = measures.growth_percent(col("net_revenue"), prior_revenue).alias(
        "yoy_growth_pct"
    )
    report = quarterly.select(
        *period, "orders", "net_revenue", growth, "fulfillment_rate"
    )
    return report.orderBy(*period)


def yearly_measures(
    fact: DataFrame, by: Sequence[str] = (), subtotals: bool = False
) -> DataFrame:
    """Aggregate the dashboard measures by order year and the ``by`` columns of ``fact``.

    With ``subtotals``, every subset of ``by`` is reported too. ``rolled_up`` then holds the
    grouping id, which distinguishes subtotals from null groups: one bit is set for each omitted
    column, with the last column as the least significant bit.
    """
    group_cols = list(by)
    totals = fact.groupBy(date_key_to_year().alias("year"), *by).agg(
        count("*").alias("orders"),
        measures.count_orders_with_status("Delivered").alias("delivered"),
        measures.total_net_revenue().alias("net_revenue"),
    )
    if subtotals:
        # Roll up the pre-aggregated totals so grouping sets expand a few rows, not every order.
        subsets = [
            ["year", *cols] for n in range(len(by) + 1) for cols in combinations(by, n)
        ]
        totals = totals.groupingSets(subsets, "year", *by).agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(
                F.sum(name).alias(name)
                for name in ("orders", "delivered", "net_revenue")
            ),
        )
        group_cols = ["rolled_up", *by]
    return totals.withColumn(
        "revenue_ly", prior_year_value("net_revenue", group_cols)
    ).select(
        "year",
        *group_cols,
        "orders",
        "net_revenue",
        "revenue_ly",
        measures.growth_rate(col("net_revenue"), col("revenue_ly")).alias("yoy_growth"),
        expr("delivered / orders AS fulfillment_rate"),
    )


def fulfillment_by_region(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the fulfillment rate per customer region; orders with no region form a null group."""
    customer_totals = fact.groupBy("customer_key").agg(
        count("*").alias("orders"),
        measures.count_orders_with_status("Delivered").alias("delivered"),
    )
    return (
        customer_totals.join(customers, "customer_key", "left")
        .groupBy("region")
        .agg(F.sum("orders").alias("orders"), F.sum("delivered").alias("delivered"))
        .withColumn("fulfillment_rate", expr("delivered / orders"))
    )


def running_totals(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return gap-filled monthly revenue per region with YTD, prior YTD and trailing totals."""
    by_customer = fact.groupBy(
        "customer_key", date_key_to_month_start().alias("order_month")
    ).agg(measures.total_net_revenue().alias("net_revenue"))
    by_region = checkpoint(
        by_customer.join(customers, "customer_key", "left")
        .groupBy("region", "order_month")
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    month_range = date_range_array(by_region, "order_month", "1 MONTH")
    series = fill_periods(by_region, ["region"], "order_month", month_range)
    region_window = Window.partitionBy("region").orderBy("order_month")
    ytd_window = Window.partitionBy("region", year("order_month")).orderBy(
        "order_month"
    )
    return (
        series.withColumn(
            "trailing", F.sum("net_revenue").over(region_window.rowsBetween(-11, 0))
        )
        .withColumn("ytd_revenue", F.sum("net_revenue").over(ytd_window))
        .select(
            *series.columns,
            "ytd_revenue",
            lag("ytd_revenue", 12).over(region_window).alias("ytd_revenue_ly"),
            col("trailing").alias("trailing_12m_revenue"),
        )
    )


def profit_center_revenue(fact: DataFrame) -> DataFrame:
    """Return gross and net revenue per profit center and year, with net revenue split by status.

    Null and unmapped statuses go to ``other_revenue``, so the split sums to ``net_revenue``.
    """
    status = coalesce("fulfillment_status", lit(""))
    known_statuses = [name for names in STATUS_GROUPS.values() for name in names]
    status_filters = {
        column: status.isin(*names) for column, names in STATUS_GROUPS.items()
    }
    status_filters["other_revenue"] = ~status.isin(known_statuses)
    return fact.groupBy("profit_center", date_key_to_year().alias("year")).agg(
        count("*").alias("orders"),
        F.sum(measures.order_gross_revenue()).alias("gross_revenue"),
        measures.total_net_revenue().alias("net_revenue"),
        *(
            measures.sum_where(condition, measures.order_revenue()).alias(name)
            for name, condition in status_filters.items()
        ),
    )
