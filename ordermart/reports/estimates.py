"""Approximate reports based on sketches and samples, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    shiftright,
    xxhash64,
)

from ordermart.functions.dates import date_key_to_year, date_key_to_year_month
from ordermart.functions.measures import order_revenue
from ordermart.functions.text import null_if_missing
from ordermart.model.star import with_dimension_attributes
from ordermart.operators.joins import lookup
from ordermart.operators.windows import row_number, apply_split_window
from ordermart.sources.scratch import materialize

ID_COLUMNS = ("customer_id", "material_code", "vendor_id")

_MIN_SUMMARIES = 1000

# Number of leading hash bits the audit sample uses to prefilter each stratum.
_SAMPLE_HASH_BITS = 10


def customer_sketches(
    fact: DataFrame, customers: DataFrame, precision: int = 14
) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customers per region and month.

    A sketch has 2**``precision`` registers. The default uses at most 16 KB, with 0.8% error.
    """
    customer_orders = fact.filter("customer_key IS NOT NULL")
    orders = with_dimension_attributes(
        customer_orders, customers.select("customer_key", "region")
    )
    return orders.groupBy("region", date_key_to_year_month().alias("month")).agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_key", precision).alias("sketch"),
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per region by month, by year and overall."""
    periods = """array(format_string('%04d-%02d', month DIV 100, month % 100),
                       format_string('%04d', month DIV 100), 'all')"""
    return (
        sketches.withColumn("period", explode(expr(periods)))
        .groupBy("region", "period")
        .agg(
            expr("sum(orders) AS orders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def order_value_quantiles(
    fact: DataFrame, products: DataFrame, rank_error: float = 5e-4
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per category and year."""
    quantiles = percentile_approx(
        order_revenue(), [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        with_dimension_attributes(fact, products.select("product_key", "category"))
        .groupBy("category", date_key_to_year().alias("year"))
        .agg(count("*").alias("orders"), quantiles.alias("q"))
        .selectExpr(
            "category", "year", "orders", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def frequent_values(
    raw: DataFrame, columns: Sequence[str] = ID_COLUMNS, min_share: float = 0.002
) -> DataFrame:
    """Return the values that occur in more than ``min_share`` of the export's rows.

    A Misra-Gries summary with 1/``min_share`` counters per column yields candidates with no
    false negatives. Only those candidates are counted, which avoids shuffling all the ids.
    """
    ids = raw.select(*(null_if_missing(name).alias(name) for name in columns))
    # A single task merges the summaries, so build one per core rather than one per file.
    num_partitions = max(
        raw.sparkSession.sparkContext.defaultParallelism, _MIN_SUMMARIES
    )
    summaries = (
        ids.coalesce(num_partitions).freqItems(list(columns), min_share).toDF(*columns)
    )
    candidates = summaries.unpivot([], None, "column_name", "values").selectExpr(
        "column_name", "explode(values) AS value"
    )
    counts = (
        ids.unpivot([], None, "column_name", "value")
        .join(broadcast(candidates), candidates.columns, "left_semi")
        .groupBy("column_name", "value")
        .agg(expr("count(*) AS estimated_rows"))
    )
    return counts.filter(
        col("estimated_rows") > min_share * raw.groupBy().count().scalar()
    )


def audit_sample(fact: DataFrame, one_in_n: int = 100, seed: int = 0) -> DataFrame:
    """Sample exactly 1/``one_in_n`` of orders, rounded up, stratified by plant and year.

    Orders with the lowest hash of seed and order id are selected, so the sample does not depend
    on the fact table's physical layout. A histogram of the leading hash bits gives each stratum's
    exact cutoff bucket, and only orders up to that bucket are ranked.
    """
    strata_cols = ["plant_key", "year"]
    order_hash = xxhash64(lit(seed), "order_id")
    hashed = fact.select(
        "order_id", "plant_key", date_key_to_year().alias("year")
    ).withColumns(
        {"ticket": order_hash, "band": shiftright(order_hash, 64 - _SAMPLE_HASH_BITS)}
    )
    stratum_window = Window.partitionBy(*strata_cols)
    quotas = materialize(
        hashed.groupBy(*strata_cols, "band")
        .count()
        .withColumn("reached", F.sum("count").over(stratum_window.orderBy("band")))
        .withColumn("stratum_orders", F.sum("count").over(stratum_window))
        .withColumn("quota", expr(f"(stratum_orders + {one_in_n - 1}) DIV {one_in_n}"))
        .filter("reached >= quota")
        .groupBy(*strata_cols, "stratum_orders", "quota")
        .agg(expr("min(band) AS last_band"))
    )
    candidates = lookup(hashed, quotas, strata_cols, spread_by="order_id").filter(
        "band <= last_band"
    )
    ranked = apply_split_window(
        candidates, strata_cols, ["ticket", "order_id"], place=row_number()
    )
    return ranked.filter("place <= quota").selectExpr(
        "order_id", *strata_cols, "stratum_orders", "stratum_orders / quota AS weight"
    )
