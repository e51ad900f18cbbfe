"""Safety stock and reorder point calculation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lit,
    sqrt,
    when,
)

from ordermart.functions.dates import date_key_to_date
from ordermart.functions.measures import sum_where
from ordermart.operators.joins import lookup
from ordermart.session import run_concurrently
from ordermart.sources.scratch import materialize
from ordermart.supply import flows
from ordermart.supply.flows import PRODUCT_PLANT_KEYS

# Safety stock z-score for a 95% service level.
SERVICE_LEVEL_Z = 1.65


def reorder_points(
    fact: DataFrame, purchases: DataFrame, stock: DataFrame, z: float = SERVICE_LEVEL_Z
) -> DataFrame:
    """Compute safety stock, reorder point and reorder flag per product and plant with demand.

    Safety stock covers ``z`` standard deviations of lead-time demand, with both demand and lead
    time variable. Days without orders count as zero demand, but no rows are generated for them.
    If a product has no lead times at a plant, fall back to product-level, then global statistics.
    """
    demand = flows.drop_null_product_plant(fact.filter(flows.IS_DEMAND))
    purchases = flows.drop_null_product_plant(purchases)
    quantity = col("quantity")
    pending_units = sum_where(expr(flows.IS_PENDING), quantity)
    demand_stats = (
        demand.groupBy(*PRODUCT_PLANT_KEYS, "order_date_key")
        .agg(F.sum(quantity).alias("units"), pending_units.alias("pending"))
        .groupBy(*PRODUCT_PLANT_KEYS)
        .agg(
            expr("sum(units) AS units"),
            expr("sum(pow(units, 2)) AS squares"),
            expr("sum(pending) AS backlog"),
        )
    )

    lead_days = datediff("received_date", "ordered_date")
    purchases_with_lead = purchases.withColumn("lead", when(lead_days >= 0, lead_days))
    lead_stats_agg = when(
        count("lead") > 0, expr("struct(avg(lead) AS mean, var_pop(lead) AS variance)")
    )
    on_order = sum_where(expr(flows.IS_OPEN_PURCHASE), quantity).alias("on_order")
    purchase_stats = purchases_with_lead.groupBy(*PRODUCT_PLANT_KEYS).agg(
        lead_stats_agg.alias("of_pair"), on_order
    )
    positions = demand_stats.join(purchase_stats, PRODUCT_PLANT_KEYS, "left").join(
        flows.stock_on_hand(stock), PRODUCT_PLANT_KEYS, "left"
    )
    positions, product_lead_stats = run_concurrently(
        fact.sparkSession,
        lambda: materialize(positions.fillna(0, ["on_hand", "on_order"])),
        lambda: materialize(
            purchases_with_lead.groupBy("product_key").agg(
                lead_stats_agg.alias("of_product")
            )
        ),
    )

    date_range = demand.selectExpr(
        "min(order_date_key) AS first", "max(order_date_key) AS last"
    )
    num_days = date_range.select(
        datediff(date_key_to_date("last"), date_key_to_date("first")) + 1
    ).scalar()
    lead_stats = coalesce(
        "of_pair", "of_product", purchases_with_lead.agg(lead_stats_agg).scalar()
    )
    daily_demand = col("units") / num_days
    daily_variance = greatest(col("squares") / num_days - daily_demand**2, lit(0))
    safety_stock = z * sqrt(
        lead_stats["mean"] * daily_variance + daily_demand**2 * lead_stats["variance"]
    )
    reorder_plan = lookup(
        positions, product_lead_stats, ["product_key"], spread_by="plant_key"
    ).select(
        *PRODUCT_PLANT_KEYS,
        daily_demand.alias("daily_demand"),
        lead_stats["mean"].alias("lead_days"),
        safety_stock.alias("safety_stock"),
        (daily_demand * lead_stats["mean"] + safety_stock).alias("reorder_point"),
        *("on_hand", "on_order", "backlog"),
    )
    return reorder_plan.withColumn(
        "reorder", expr("on_hand + on_order - backlog <= reorder_point")
    )
