"""Product reports: revenue growth, rankings, price-volume analysis and demand patterns.

Orders are aggregated per product before joining the product dimension, so best sellers
do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ordermart.functions.dates import date_key_to_year
from ordermart.functions.measures import safe_ratio, total_net_revenue
from ordermart.operators.dedup import top_per_key
from ordermart.operators.joins import join_null_safe
from ordermart.operators.windows import (
    group_sum,
    row_number,
    running_sum,
    apply_split_window,
)
from ordermart.reports.revenue import yearly_measures
from ordermart.sources.scratch import checkpoint

# Standard demand classification thresholds (Syntetos, Boylan and Croston, 2005).
DEMAND_INTERVAL_THRESHOLD = 1.32
CV_SQUARED_THRESHOLD = 0.49
# Minimum months with demand needed to estimate its frequency and variability.
MIN_DEMAND_MONTHS = 3


def yoy_growth(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth per product; null keys are grouped together."""
    yearly = yearly_measures(fact, ["product_key"]).join(
        products, "product_key", "left"
    )
    return yearly.select(
        "product_key",
        "year",
        "material_code",
        "net_revenue",
        "revenue_ly",
        "yoy_growth",
    )


def top_by_category(fact: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per category and year, with their revenue share."""
    group_cols = ["year", "category"]
    sales = checkpoint(_yearly_sales(fact, products).drop("units"))
    order_by = [F.round("net_revenue", 4).desc(), "product_key"]
    top_products = top_per_key(sales, group_cols, order_by, top_n, "position")
    totals = sales.groupBy(*group_cols).agg(F.expr("sum(net_revenue) AS total"))
    share = safe_ratio(col("net_revenue"), col("total")).alias("revenue_share")
    return join_null_safe(top_products, totals, group_cols).select(
        *group_cols, "position", "product_key", "material_code", "net_revenue", share
    )


def abc_classes(fact: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Assign ABC classes based on the cumulative revenue share of higher-ranked products.

    Only products with positive revenue are ranked. The running sum uses decimals, so a product
    exactly on a class boundary gets the same class regardless of partitioning.
    """
    sales = (
        fact.filter("product_key IS NOT NULL")
        .groupBy("product_key")
        .agg(total_net_revenue().cast("decimal(38,4)").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = apply_split_window(
        sales.withColumn("descending", -col("revenue")),
        [],
        ["descending", "product_key"],
        position=row_number(),
        reached=running_sum("revenue"),
        total=group_sum("revenue"),
    )
    return ranked.selectExpr(
        "product_key",
        "position",
        "double(revenue) AS net_revenue",
        "double(reached) / double(total) AS cumulative_share",
        f"""CASE WHEN (reached - revenue) * 100 < total * {a_percent} THEN 'A'
                 WHEN (reached - revenue) * 100 < total * {b_percent} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def price_volume_bridge(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Split each category's yearly revenue change into volume, price, new and lost products."""
    # Emit each product-year twice: as the current year and as the next year's baseline.
    stacked = _yearly_sales(fact.filter("quantity > 0"), products).selectExpr(
        "category",
        "product_key",
        """stack(2, year, units, net_revenue, NULL, NULL, year + 1, NULL, NULL, units, net_revenue)
           AS (year, q, r, q0, r0)""",
    )
    paired = stacked.groupBy("category", "product_key", "year").agg(
        *(F.max(name).alias(name) for name in ("q", "r", "q0", "r0"))
    )
    measure_exprs = {
        "revenue_ly": "r0",
        "net_revenue": "r",
        "volume_effect": "(q - q0) * r0 / q0",
        "price_effect": "r - q * r0 / q0",
        "new_effect": "if(q0 IS NULL, r, 0)",
        "lost_effect": "if(q IS NULL, -r0, 0)",
    }
    bridge = checkpoint(
        paired.groupBy("category", "year").agg(
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in measure_exprs.items()
            )
        )
    )
    first_year, end_year = (
        bridge.agg(agg_fn("year")).scalar() for agg_fn in (F.min, F.max)
    )
    return bridge.filter((col("year") > first_year) & (col("year") < end_year))


def demand_patterns(fact: DataFrame, min_months: int = MIN_DEMAND_MONTHS) -> DataFrame:
    """Classify each product's monthly demand by frequency and variability.

    ``demand_interval`` is the number of months from the product's first order to the last order
    in ``fact``, divided by the months with demand. ``size_variation`` is the squared coefficient
    of variation of those months' units. Cancelled orders and reversals do not count as demand.
    Products with fewer than ``min_months`` months of demand get a null ``size_variation`` and
    the pattern ``insufficient_history``.
    """
    month_index = F.expr("order_date_key DIV 10000 * 12 + order_date_key DIV 100 % 100")
    demand = fact.filter("quantity > 0 AND NOT fulfillment_status <=> 'Cancelled'")
    monthly_demand = (
        demand.filter("product_key IS NOT NULL")
        .groupBy("product_key", month_index.alias("month"))
        .agg(F.expr("sum(quantity) AS sold"))
    )
    cv_squared = F.expr("round(var_pop(sold) / pow(avg(sold), 2), 9)")
    stats = monthly_demand.groupBy("product_key").agg(
        F.expr("sum(sold) AS units"),
        F.expr("count(*) AS demand_months"),
        F.expr("min(month) AS first_month"),
        when(count("*") >= min_months, cv_squared).alias("size_variation"),
    )
    total_months = fact.agg(F.max(month_index)).scalar() - col("first_month") + 1
    return stats.withColumn(
        "demand_interval", total_months / col("demand_months")
    ).selectExpr(
        "product_key",
        "units",
        "demand_months",
        "demand_interval",
        "size_variation",
        f"""CASE WHEN size_variation IS NULL THEN 'insufficient_history'
                 WHEN demand_interval < {DEMAND_INTERVAL_THRESHOLD}
                     THEN if(size_variation < {CV_SQUARED_THRESHOLD}, 'smooth', 'erratic')
                 ELSE if(size_variation < {CV_SQUARED_THRESHOLD}, 'intermittent', 'lumpy')
            END AS pattern""",
    )


def _yearly_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    sales = fact.groupBy("product_key", date_key_to_year().alias("year")).agg(
        F.expr("sum(quantity) AS units"), total_net_revenue().alias("net_revenue")
    )
    return sales.join(
        products.select("product_key", "material_code", "category"), "product_key"
    )
