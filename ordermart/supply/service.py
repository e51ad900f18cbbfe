"""On-time in-full (OTIF) delivery metrics and supply allocation for pending orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from ordermart.functions.measures import sum_where
from ordermart.operators.queues import match_fifo
from ordermart.supply import flows
from ordermart.supply.flows import PRODUCT_PLANT_KEYS


def on_time_in_full(
    fact: DataFrame, promises: DataFrame, deliveries: DataFrame, snapshot_date: date
) -> DataFrame:
    """Compute OTIF metrics per plant, vendor and both, for orders due by ``snapshot_date``.

    An order is ``on_time`` if any units arrived by its promised date, ``in_full`` if all arrived
    by ``snapshot_date``, and ``otif`` if all arrived on time and were not later reversed.
    Deliveries are deduplicated, then aggregated per order and date before the join, which limits
    each order's fan-out to one row per day.
    """
    due_promises = promises.filter(col("promised_date") <= snapshot_date)
    due_orders = fact.filter(flows.IS_DEMAND).join(due_promises, "order_id")
    daily_deliveries = (
        deliveries.filter(col("delivered_date") <= snapshot_date)
        .distinct()
        .groupBy("order_id", "delivered_date")
        .agg(expr("sum(quantity) AS units"), expr("max(quantity) > 0 AS any_arrived"))
    )
    is_on_time = expr("delivered_date <= promised_date")
    order_flags = (
        due_orders.join(daily_deliveries, "order_id", "left")
        .groupBy("order_id", "plant_key", "vendor_key", "quantity")
        .agg(
            bool_or(is_on_time & col("any_arrived")).alias("on_time"),
            expr("sum(units) >= quantity AS in_full"),
            (sum_where(is_on_time, col("units")) >= col("quantity")).alias(
                "full_in_time"
            ),
        )
    )
    grouping_sets = [["plant_key", "vendor_key"], ["plant_key"], ["vendor_key"]]
    counts = order_flags.groupingSets(grouping_sets, "plant_key", "vendor_key").agg(
        expr("elt(int(grouping_id()) + 1, 'plant_vendor', 'plant', 'vendor') AS level"),
        expr("count(*) AS due_orders"),
        expr("count_if(on_time) AS on_time"),
        expr("count_if(in_full) AS in_full"),
        expr("count_if(in_full AND full_in_time) AS otif"),
    )
    return counts.selectExpr(
        "level", "* EXCEPT (level)", "otif / due_orders AS otif_rate"
    )


def allocate_pending(
    fact: DataFrame, stock: DataFrame, purchases: DataFrame, snapshot_date: date
) -> DataFrame:
    """Allocate stock, then open purchases by due date, to pending orders, oldest first.

    ``available_date`` is when an order's last unit becomes available, or null on a shortage.
    """
    pending_orders = fact.filter(flows.IS_PENDING).select(
        *PRODUCT_PLANT_KEYS, "order_date_key", "order_id", "quantity"
    )
    available_stock = (
        flows.stock_on_hand(stock)
        .filter("on_hand > 0")
        .withColumnRenamed("on_hand", "quantity")
    )
    open_purchases = purchases.filter(
        f"{flows.IS_OPEN_PURCHASE} AND due_date IS NOT NULL"
    )
    incoming = open_purchases.select(
        *PRODUCT_PLANT_KEYS, "due_date", "purchase_no", "quantity"
    )
    # Stock rows have a null due date, so they sort first.
    supply = incoming.unionByName(available_stock, allowMissingColumns=True)
    sort_columns = ["order_date_key", "order_id", "due_date", "purchase_no"]
    units = col("units")
    is_shortage = isnull("supply")
    is_from_purchase = isnotnull("supply.due_date")
    available_date = greatest(F.max("supply.due_date"), lit(snapshot_date))
    return (
        match_fifo(pending_orders, supply, PRODUCT_PLANT_KEYS, sort_columns)
        .select("demand.*", "supply", "units")
        .groupBy("order_id", *PRODUCT_PLANT_KEYS, "quantity")
        .agg(
            sum_where(~is_shortage & ~is_from_purchase, units).alias("from_stock"),
            sum_where(is_from_purchase, units).alias("from_purchases"),
            sum_where(is_shortage, units).alias("short_units"),
            when(~bool_or(is_shortage), available_date).alias("available_date"),
        )
    )
