"""Vendor performance and supplier concentration reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    count_distinct,
    expr,
    lit,
    xxhash64,
)

from ordermart.functions import measures
from ordermart.functions.dates import date_key_to_year_month
from ordermart.operators.components import group_by_shared_values
from ordermart.operators.joins import broadcast_limit, lookup, lookup_all
from ordermart.sources.scratch import checkpoint, materialize

_BYTES_PER_SLOT = 32


def scorecard(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return order count, revenue, fulfillment and return rates, and days to ship per vendor."""
    metrics = (
        fact.filter("vendor_key IS NOT NULL")
        .groupBy("vendor_key")
        .agg(
            count("*").alias("orders"),
            measures.total_net_revenue().alias("net_revenue"),
            measures.fulfillment_rate().alias("fulfillment_rate"),
            measures.status_rate("Returned").alias("return_rate"),
            avg("days_to_ship").alias("avg_days_to_ship"),
        )
    )
    enriched = metrics.join(vendors, "vendor_key", "left")
    return enriched.select(
        "vendor_key", "vendor_id", "vendor_name", *metrics.columns[1:]
    )


def product_dependence(fact: DataFrame) -> DataFrame:
    """Return each product's top vendor share and Herfindahl-Hirschman index, by units supplied."""
    vendor_units = (
        fact.filter(
            "quantity > 0 AND product_key IS NOT NULL AND vendor_key IS NOT NULL"
        )
        .groupBy("product_key", "vendor_key")
        .agg(expr("sum(quantity) AS supplied"))
    )
    return vendor_units.groupBy("product_key").agg(
        expr("sum(supplied) AS units"),
        expr("count(*) AS vendors"),
        expr("min_by(vendor_key, struct(-supplied, vendor_key)) AS top_vendor_key"),
        expr("max(supplied) / sum(supplied) AS top_share"),
        expr("sum(pow(supplied, 2)) / pow(sum(supplied), 2) AS concentration"),
    )


def supply_groups(
    fact: DataFrame, products: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Find the connected components of vendors linked by shared products.

    Unknown members of either dimension are excluded, as they would connect unrelated components.
    """
    pairs = fact.select("vendor_key", "product_key").distinct()
    dims = [
        (vendors.select("vendor_key", "vendor_id"), ["vendor_key"]),
        (products.select("product_key", "material_code"), ["product_key"]),
    ]
    enriched = lookup_all(
        pairs.withColumn("pair", xxhash64(*pairs.columns)), dims, spread_by="pair"
    )
    edges = materialize(enriched.dropna().select(pairs.columns))

    # A product belongs to exactly one component, so count it once, under its lowest vendor key.
    min_vendors = edges.groupBy("product_key").agg(
        expr("min(vendor_key) AS vendor_key")
    )
    members = materialize(
        group_by_shared_values(edges, "vendor_key", ["product_key"])
        .withColumnRenamed("group", "group_key")
        .join(min_vendors.groupBy("vendor_key").count(), "vendor_key", "left")
    )
    group_sizes = members.groupBy("group_key").agg(
        expr("count(*) AS group_vendors"), expr("sum(count) AS group_products")
    )
    return lookup(
        members.drop("count"), group_sizes, ["group_key"], spread_by="vendor_key"
    )


def adjusted_lead_time(fact: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each vendor's days to ship, controlling for plant-month effects.

    Fits days = mean + vendor effect + plant-month effect by backfitting: each iteration
    updates one set of effects, then the other, to the mean of its partial residuals.
    The input is pre-aggregated to one row per vendor and slot (plant-month). A vendor has at
    most one row per slot, so the data is partitioned by vendor once. If the slots are few
    enough to broadcast, each iteration shuffles only their partial sums.
    """
    slot_keys = ["plant_key", "month"]
    totals = (
        fact.filter("vendor_key IS NOT NULL AND plant_key IS NOT NULL")
        .groupBy("vendor_key", "plant_key", date_key_to_year_month().alias("month"))
        .agg(expr("count(*) AS n"), expr("sum(days_to_ship) AS days"))
        .repartition("vendor_key")
        .sortWithinPartitions("vendor_key")
        .persist()
    )
    try:
        mean, num_slots = totals.select(
            expr("sum(days) / sum(n)"), count_distinct(*slot_keys)
        ).first()
        can_broadcast = num_slots * _BYTES_PER_SLOT <= broadcast_limit(
            fact.sparkSession
        )

        # The vendor effects absorb the overall mean, since the final estimates must include it.
        by_vendor = Window.partitionBy("vendor_key")
        adjusted = expr("sum(days - n * delay)").over(by_vendor) / F.sum("n").over(
            by_vendor
        )
        fitted = totals.withColumn("adjusted", lit(mean))
        for _ in range(iterations):
            delays = fitted.groupBy(*slot_keys).agg(
                expr("sum(days - n * adjusted) / sum(n) AS delay")
            )
            if can_broadcast:
                with_delays = totals.join(broadcast(checkpoint(delays)), slot_keys)
            else:
                with_delays = lookup(
                    totals, checkpoint(delays), slot_keys, spread_by="vendor_key"
                )
            fitted = with_delays.withColumn("adjusted", adjusted)
        return checkpoint(
            with_delays.groupBy("vendor_key").agg(
                expr("sum(n) AS orders"),
                expr("sum(days) / sum(n) AS avg_days"),
                expr("sum(days - n * delay) / sum(n) AS adjusted_days"),
            )
        )
    finally:
        totals.unpersist()
