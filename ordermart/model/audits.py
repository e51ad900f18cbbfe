"""Audit reports on the rows that cleaning and a full refresh drop, repair and change."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct, when

from ordermart.functions.dates import date_key
from ordermart.functions.measures import order_revenue, sum_where, total_net_revenue
from ordermart.functions.repairs import STATUS_SPELLINGS
from ordermart.functions.text import null_if_missing
from ordermart.model.cleaning import (
    first_rows,
    median_price,
    get_valid_rows,
    get_valid_orders,
    repair_orders,
    with_defect,
)
from ordermart.model.star import with_dimension_attributes
from ordermart.operators.dedup import mark_duplicates
from ordermart.operators.joins import join_null_safe, lookup
from ordermart.schema import DATE_COLUMNS, NUMERIC_COLUMNS, Dimension
from ordermart.sources.scratch import checkpoint

# Columns compared to detect changes between a refreshed order and the stored one.
COMPARED_COLUMNS = (
    "order_date_key",
    "ship_date_key",
    "customer_id",
    "fulfillment_status",
    "quantity",
    "unit_price_usd",
    "discount_pct",
)


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return one row with counts of dropped rows and each repair type, plus the imputed price."""
    repair_conditions = {
        "statuses_mapped": col("fulfillment_status").isin(*STATUS_SPELLINGS),
        "ship_dates_repaired": expr("ship_date < document_date"),
        "prices_flipped": expr("unit_price_usd < 0"),
        "prices_missing": isnull("unit_price_usd"),
        "quantities_missing": isnull("quantity"),
        "names_missing": isnull("customer_name"),
    }
    flags = checkpoint(
        first_rows(raw)
        .withColumns(repair_conditions)
        .select("defect", "unit_price_usd", *repair_conditions)
    )
    counts = flags.selectExpr(
        "count(defect) AS rows_quarantined",
        "count_if(defect IS NULL) AS clean_rows",
        *(
            f"count_if(defect IS NULL AND {name}) AS {name}"
            for name in repair_conditions
        ),
    )
    return counts.withColumn("raw_rows", raw.groupBy().count().scalar()).select(
        "raw_rows",
        expr("raw_rows - rows_quarantined - clean_rows AS duplicates_removed"),
        *counts.columns,
        lit(median_price(get_valid_rows(flags))).cast("double").alias("median_price"),
    )


def dropped_rows(raw: DataFrame) -> DataFrame:
    """Return every export row dropped by cleaning, with its raw values and the reason.

    ``reason`` is ``duplicate`` for all but an order's first row, identified by ``first_row_no``.
    For an invalid first row it names the failing column, whose raw value is in ``bad_value``.
    """
    marked = mark_duplicates(
        raw, null_if_missing("order_id"), "row_no", first="first_row_no"
    )
    validated = (
        with_defect(marked)
        .drop("typed")
        .withColumns(
            {
                "first_row_no": coalesce("first_row_no", "row_no"),
                "defect": expr("if(row_no > first_row_no, 'duplicate', defect)"),
            }
        )
    )
    invalid_values = [
        when(col("reason") == name, null_if_missing(name))
        for name in (*DATE_COLUMNS, *NUMERIC_COLUMNS)
    ]
    dropped = validated.filter("defect IS NOT NULL").withColumnRenamed(
        "defect", "reason"
    )
    return dropped.withColumn("bad_value", coalesce(*invalid_values))


def revenue_reconciliation(raw: DataFrame) -> DataFrame:
    """Reconcile the revenue measure with the rounded revenue column per order month.

    Also reports the revenue from repaired prices. The column is null when the discount is missing,
    so the two totals differ by ``no_discount_revenue`` and otherwise only by rounding.
    """
    orders = get_valid_orders(raw, columns=())
    cleaned = repair_orders(
        orders.withColumn("raw_price", col("unit_price_usd")), median_price(orders)
    )
    revenue = order_revenue()
    return cleaned.groupBy(
        expr("trunc(date(document_date), 'month') AS order_month")
    ).agg(
        count("*").alias("orders"),
        total_net_revenue().alias("measure_revenue"),
        expr("coalesce(sum(net_revenue_usd), 0) AS column_revenue"),
        sum_where(isnull("discount_pct"), revenue).alias("no_discount_revenue"),
        sum_where(isnull("raw_price"), revenue).alias("filled_price_revenue"),
        sum_where(expr("raw_price < 0"), revenue).alias("flipped_price_revenue"),
    )


def refresh_diff(orders: DataFrame, fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the orders that loading the cleaned ``orders`` would add, remove or change."""
    values = struct(*COMPARED_COLUMNS)
    new_orders = orders.filter("order_id IS NOT NULL").withColumns(
        {
            "order_date_key": date_key("document_date"),
            "ship_date_key": date_key("ship_date"),
        }
    )
    stored_orders = with_dimension_attributes(
        fact, customers.select("customer_key", "customer_id")
    )
    joined = new_orders.select("order_id", values.alias("new")).join(
        stored_orders.select("order_id", values.alias("old")), "order_id", "full"
    )
    diff_sql = ", ".join(
        f"if(new.{c} <=> old.{c}, NULL, '{c}')" for c in COMPARED_COLUMNS
    )
    return joined.filter("NOT new <=> old").selectExpr(
        "order_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {diff_sql})) AS changed_columns",
    )


def surrogate_key_remap(
    stored: Mapping[Dimension, DataFrame], rebuilt: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return each member's surrogate key before and after a rebuild, joined on natural key."""

    def remap_dimension(dimension: Dimension) -> DataFrame:
        columns = dimension.natural_id, dimension.key
        old = stored[dimension].select(*columns).toDF("natural_id", "old_key")
        new = rebuilt[dimension].select(*columns).toDF("natural_id", "new_key")
        existing_ids = old.select("natural_id").distinct()
        added = join_null_safe(new, existing_ids, ["natural_id"], "left_anti")
        key_map = lookup(old, new, ["natural_id"], spread_by="old_key")
        return key_map.unionByName(added, allowMissingColumns=True).select(
            lit(dimension.name).alias("dimension"), "*"
        )

    change = """CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'removed'
                     WHEN old_key = new_key THEN 'same' ELSE 'renumbered' END"""
    return reduce(DataFrame.unionByName, map(remap_dimension, stored)).withColumn(
        "change", expr(change)
    )
