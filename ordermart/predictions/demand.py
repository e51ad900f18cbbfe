"""Twelve-month forecasts of orders per category and revenue per customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    date_diff,
    expr,
    get,
    greatest,
    lit,
    months_between,
)

from ordermart.functions.dates import (
    date_key_to_date,
    date_key_to_month_start,
    placed_before,
)
from ordermart.functions.measures import order_revenue, sum_where
from ordermart.operators.joins import lookup
from ordermart.sources.scratch import checkpoint, materialize

# Prior weights: the order count at which the group and pooled estimates are weighted equally.
GROWTH_PRIOR_ORDERS = 3000
VALUE_PRIOR_ORDERS = 30

# An order's weight in a customer's activity score halves after this many days.
ACTIVITY_HALF_LIFE_DAYS = 180


def forecast_category_orders(
    fact: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return forecast and actual orders per category for the twelve months from ``cutoff``.

    The forecast is the product of the trailing twelve-month total, year-over-year growth and
    the month's seasonal share. Growth and shares are estimated per category and shrunk toward
    the pooled estimates. With too little history, they default to no growth and uniform shares.
    """
    if cutoff.day != 1:
        raise ValueError(
            "The cutoff of a monthly forecast must be the first day of a month"
        )
    # Months are counted from the cutoff, so the history has negative offsets.
    offset = (
        months_between(date_key_to_month_start(), lit(cutoff))
        .cast("int")
        .alias("offset")
    )
    counts = checkpoint(
        fact.groupBy("product_key", offset)
        .count()
        .join(products.filter("category IS NOT NULL"), "product_key")
        .groupBy("category", "offset")
        .agg(expr("sum(count) AS n"))
    )
    history = counts.filter("offset < 0")
    aggregates = _history_aggregates(
        span=-(history.agg(F.min("offset")).first()[0] or -1)
    )
    pooled = history.agg(*aggregates).first()
    pooled_growth = (pooled.later + 1) / (pooled.earlier + 1)
    pooled_shares = lit(
        [(orders + 1) / (sum(pooled.season) + 12) for orders in pooled.season]
    )

    monthly_stats = checkpoint(
        history.groupBy("category")
        .agg(*aggregates)
        .selectExpr("*", "posexplode(season) AS (offset, in_month)")
        .withColumn("usual_share", get(pooled_shares, "offset"))
    )
    growth = _smoothed_ratio("later", "earlier", pooled_growth, GROWTH_PRIOR_ORDERS)
    share = _smoothed_ratio(
        "in_month",
        "in_all_months",
        col("usual_share"),
        _estimate_seasonal_prior(monthly_stats),
    )
    return monthly_stats.join(counts, ["category", "offset"], "left").select(
        "category",
        add_months(lit(cutoff), "offset").alias("order_month"),
        expr("coalesce(n, 0) AS actual_orders"),
        (col("level") * growth * share).alias("forecast_orders"),
    )


def _history_aggregates(span: int) -> list[Column]:
    """Build aggregate expressions over ``span`` months of order counts.

    ``level`` is the latest annualized volume. ``later`` and ``earlier`` sum the months that can
    be compared year over year. ``season`` sums each month of the year over complete years.
    """

    def build_sum_sql(condition: str) -> str:
        return f"coalesce(sum(n) FILTER (WHERE {condition}), 0)"

    in_full_years = f"offset >= {-12 * (span // 12)}"
    monthly_sums = (
        build_sum_sql(f"{in_full_years} AND pmod(offset, 12) = {month}")
        for month in range(12)
    )
    return [
        expr(f"{build_sum_sql('offset >= -12')} * 12 / {min(span, 12)} AS level"),
        expr(f"{build_sum_sql(f'offset >= {12 - span}')} AS later"),
        expr(f"{build_sum_sql('offset < -12')} AS earlier"),
        expr(f"array({', '.join(monthly_sums)}) AS season"),
        expr(f"{build_sum_sql(in_full_years)} AS in_all_months"),
    ]


def _estimate_seasonal_prior(monthly_stats: DataFrame) -> float:
    """Estimate the prior weight of the pooled seasonal shares, in orders.

    This is the method-of-moments estimate of a Dirichlet prior, based on the excess of Pearson's
    chi-square over its degrees of freedom. The more the categories differ from the pooled
    shares, the lower the weight.
    """
    expected = "(in_all_months * usual_share)"
    order_count, chi_square, cell_count = (
        monthly_stats.filter("in_all_months > 0")
        .selectExpr(
            "sum(in_month)",
            f"sum(pow(in_month - {expected}, 2) / {expected})",
            "count(*)",
        )
        .first()
    )
    if not cell_count:
        return 1
    degrees_of_freedom = 11 * (cell_count / 12 - 1)
    return 11 * order_count / max(chi_square - degrees_of_freedom, 1)


def predict_customer_value(
    fact: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Return predicted and actual revenue per customer for the twelve months from ``cutoff``.

    Expected orders are proportional to activity, an exponentially decayed order count. The
    ratio of orders to activity is calibrated on the year before the cutoff. Orders are valued
    at the customer's average order value, shrunk toward the segment average.
    """
    cutoff_date = lit(cutoff)
    lookback_start = add_months(cutoff_date, -12)
    forecast_end = add_months(cutoff_date, 12)
    order_date = col("day")

    def compute_activity(as_of: Column) -> Column:
        return sum_where(
            order_date < as_of,
            F.pow(0.5, date_diff(as_of, order_date) / ACTIVITY_HALF_LIFE_DAYS),
        )

    before_cutoff = placed_before(cutoff)
    customer_stats = materialize(
        fact.filter("customer_key IS NOT NULL")
        .withColumn("day", date_key_to_date())
        .groupBy("customer_key")
        .agg(
            count_if(before_cutoff).alias("orders"),
            sum_where(before_cutoff, order_revenue()).alias("revenue"),
            compute_activity(cutoff_date).alias("activity"),
            compute_activity(lookback_start).alias("earlier_activity"),
            count_if(before_cutoff & (order_date >= lookback_start)).alias(
                "recent_orders"
            ),
            sum_where(
                ~before_cutoff & (order_date < forecast_end), order_revenue()
            ).alias("actual_revenue"),
        )
        .filter("orders > 0")
        .join(customers.select("customer_key", "sales_segment"), "customer_key", "left")
    )
    # Calibration needs a year of history; with less, assume constant order volume.
    backtest_ratio = "try_divide(sum(if(earlier_activity > 0, recent_orders, 0)), sum(earlier_activity))"
    fallback_ratio = "try_divide(sum(recent_orders), sum(activity))"
    orders_per_activity = customer_stats.selectExpr(
        f"coalesce({backtest_ratio}, {fallback_ratio}, 0)"
    ).scalar()
    segment_averages = customer_stats.groupBy("sales_segment").agg(
        expr("sum(revenue) / sum(orders) AS usual")
    )
    order_value = _smoothed_ratio("revenue", "orders", col("usual"), VALUE_PRIOR_ORDERS)
    predicted_revenue = (
        col("activity") * orders_per_activity * greatest(order_value, lit(0))
    )
    return lookup(
        customer_stats, materialize(segment_averages), ["sales_segment"], "customer_key"
    ).select(
        "customer_key", "actual_revenue", predicted_revenue.alias("predicted_revenue")
    )


def _smoothed_ratio(
    numerator: str, denominator: str, prior_ratio: Column | float, prior_weight: float
) -> Column:
    """Shrink ``numerator / denominator`` toward ``prior_ratio``, using ``prior_weight`` as a pseudocount."""
    return (col(numerator) + prior_ratio * prior_weight) / (
        col(denominator) + prior_weight
    )
