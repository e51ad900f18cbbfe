"""Customer reports: lifetime value, RFM scores and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    first,
    lit,
    row_number,
    sequence,
    trunc,
)

from ordermart.functions.dates import date_key_to_date, date_key_to_month_start
from ordermart.functions.measures import total_net_revenue
from ordermart.operators.quantiles import values_at_ranks
from ordermart.operators.series import fill_periods
from ordermart.sources.scratch import checkpoint

# The SQL expression each score is based on; higher values are better.
RFM_SCORE_INPUTS = {
    "recency_score": "-recency_days",
    "frequency_score": "orders",
    "revenue_score": "revenue",
}


def lifetime_value(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's revenue, order count, average order value and order date range."""
    return (
        _customer_totals(fact)
        .join(customers, "customer_key", "left")
        .select(
            "customer_key",
            "customer_id",
            "customer_name",
            "orders",
            F.expr("revenue AS lifetime_revenue"),
            F.expr("revenue / orders AS avg_order_value"),
            date_key_to_date("first_key").alias("first_order_date"),
            date_key_to_date("last_key").alias("last_order_date"),
        )
    )


def rfm_metrics(fact: DataFrame) -> DataFrame:
    """Return each customer's recency, order count and revenue as of the last order in ``fact``."""
    as_of = (
        fact.selectExpr("max(order_date_key) AS order_date_key")
        .select(date_key_to_date())
        .scalar()
    )
    recency = date_diff(as_of, date_key_to_date("last_key")).alias("recency_days")
    return _customer_totals(fact).select("customer_key", recency, "orders", "revenue")


def rfm_scores(fact: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score customers from 1 to ``num_bins`` on recency, frequency and revenue.

    A score increases by one for each full 1/``num_bins`` of customers that rank strictly lower.
    This is equivalent to counting the quantile thresholds the customer exceeds, so a few order
    statistics determine every score without a global sort of the customers.
    """
    customers = checkpoint(
        rfm_metrics(fact).withColumn("revenue", F.round("revenue", 4))
    )
    args = ", ".join(
        f"'{score}', double({expr})" for score, expr in RFM_SCORE_INPUTS.items()
    )
    ranks = {
        f"bar_{k}": f"({k} * n + {num_bins - 1}) DIV {num_bins}"
        for k in range(1, num_bins)
    }
    stacked = customers.selectExpr(
        f"stack({len(RFM_SCORE_INPUTS)}, {args}) AS (score, merit)"
    )
    threshold_rows = values_at_ranks(stacked, ["score"], "merit", **ranks).collect()
    thresholds = {row.score: [row[name] for name in ranks] for row in threshold_rows}
    return customers.withColumns(
        {
            score: sum(
                ((F.expr(expr) > t).cast("int") for t in thresholds.get(score, ())),
                lit(1),
            )
            for score, expr in RFM_SCORE_INPUTS.items()
        }
    )


def cohort_value(fact: DataFrame) -> DataFrame:
    """Compute retention and cumulative value per cohort (the customer's first order quarter)."""
    activity = (
        fact.filter("customer_key IS NOT NULL")
        .groupBy(
            "customer_key", trunc(date_key_to_month_start(), "quarter").alias("quarter")
        )
        .agg(total_net_revenue().alias("net_revenue"))
    )
    cohort_totals = checkpoint(
        activity.withColumn(
            "cohort", F.min("quarter").over(Window.partitionBy("customer_key"))
        )
        .groupBy("cohort", "quarter")
        .agg(
            F.expr("count(*) AS active_customers"),
            F.expr("sum(net_revenue) AS net_revenue"),
        )
    )
    latest_quarter = cohort_totals.agg(F.max("quarter")).scalar()
    quarters = sequence("cohort", latest_quarter, F.expr("INTERVAL 3 MONTHS"))
    cohort_window = Window.partitionBy("cohort").orderBy("quarter")
    cohort_size = first("active_customers").over(cohort_window)
    return fill_periods(cohort_totals, ["cohort"], "quarter", quarters).select(
        "cohort",
        (row_number().over(cohort_window) - 1).alias("age"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "net_revenue",
        (F.sum("net_revenue").over(cohort_window) / cohort_size).alias(
            "value_per_customer"
        ),
    )


def _customer_totals(fact: DataFrame) -> DataFrame:
    return (
        fact.filter("customer_key IS NOT NULL")
        .groupBy("customer_key")
        .agg(
            count("*").alias("orders"),
            total_net_revenue().alias("revenue"),
            F.expr("min(order_date_key) AS first_key"),
            F.expr("max(order_date_key) AS last_key"),
        )
    )
