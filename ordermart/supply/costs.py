"""Cost of goods sold and inventory valuation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, try_divide

from ordermart.functions.measures import order_revenue, sum_where
from ordermart.operators.joins import lookup
from ordermart.operators.queues import match_fifo
from ordermart.sources.scratch import materialize
from ordermart.supply import flows
from ordermart.supply.flows import PRODUCT_PLANT_KEYS

TURNOVER_DAYS = 365


def gross_margins(fact: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each shipped order's gross margin, using FIFO costing of its plant's receipts.

    Units that exceed the total received have no cost, so their order's margin is null.
    """
    shipments = fact.filter(flows.IS_SHIPPED).select(
        *PRODUCT_PLANT_KEYS,
        "ship_date_key",
        "order_id",
        "quantity",
        order_revenue().alias("net_revenue"),
    )
    receipts = purchases.filter(flows.IS_COSTED_RECEIPT).select(
        *PRODUCT_PLANT_KEYS, "received_date", "purchase_no", "quantity", "unit_cost_usd"
    )
    sort_columns = ["ship_date_key", "order_id", "received_date", "purchase_no"]
    units = col("units")
    has_cost = isnotnull("supply")
    order_costs = (
        match_fifo(shipments, receipts, PRODUCT_PLANT_KEYS, sort_columns)
        .select("demand.*", "supply", "units")
        .groupBy("order_id", "net_revenue")
        .agg(
            sum_where(has_cost, units).alias("costed_units"),
            sum_where(~has_cost, units).alias("uncosted_units"),
            sum_where(has_cost, expr("units * supply.unit_cost_usd")).alias("cost_usd"),
        )
    )
    # The inner round removes floating-point noise that would otherwise decide how ties round.
    margin_expr = (
        "if(uncosted_units = 0, round(round(net_revenue - cost_usd, 8), 4), NULL)"
    )
    return order_costs.selectExpr(
        "* EXCEPT (net_revenue)", "net_revenue", f"{margin_expr} AS gross_margin"
    )


def inventory_turnover(
    stock: DataFrame,
    purchases: DataFrame,
    fact: DataFrame,
    products: DataFrame,
    snapshot_date: date,
) -> DataFrame:
    """Compute stock value, idle stock value and inventory turnover per plant and category.

    Units are valued at their product's weighted average receipt cost across all plants. Turnover
    is the cost of goods shipped in the year ending on ``snapshot_date``, divided by stock value.
    """
    date_key_bounds = (
        int(f"{snapshot_date - timedelta(days):%Y%m%d}")
        for days in (TURNOVER_DAYS - 1, 0)
    )
    shipments = fact.filter(flows.IS_SHIPPED).filter(
        col("ship_date_key").between(*date_key_bounds)
    )
    stock_and_shipments = stock.selectExpr(
        *PRODUCT_PLANT_KEYS, "on_hand", "0L AS shipped"
    ).union(shipments.selectExpr(*PRODUCT_PLANT_KEYS, "0L", "quantity"))
    product_plant_totals = (
        flows.drop_null_product_plant(stock_and_shipments)
        .groupBy(*PRODUCT_PLANT_KEYS)
        .agg(
            expr("greatest(sum(on_hand), 0) AS stock"), expr("sum(shipped) AS shipped")
        )
        .filter("stock > 0 OR shipped > 0")
    )
    avg_costs = (
        flows.drop_null_product_plant(purchases.filter(flows.IS_COSTED_RECEIPT))
        .groupBy("product_key")
        .agg(expr("sum(quantity * unit_cost_usd) / sum(quantity) AS cost"))
    )
    product_lookup = materialize(
        avg_costs.join(
            products.select("product_key", "category"), PRODUCT_PLANT_KEYS[0], "full"
        )
    )
    has_cost = isnotnull("cost")
    return (
        lookup(
            product_plant_totals, product_lookup, ["product_key"], spread_by="plant_key"
        )
        .groupBy("plant_key", "category")
        .agg(
            F.sum("stock").alias("stock_units"),
            sum_where(~has_cost, col("stock")).alias("unvalued_units"),
            sum_where(has_cost, expr("stock * cost")).alias("stock_value"),
            sum_where(has_cost, expr("shipped * cost")).alias("shipped_cost"),
            sum_where(expr("shipped = 0"), expr("stock * cost")).alias("idle_value"),
        )
        .withColumn("turnover", try_divide("shipped_cost", "stock_value"))
    )
