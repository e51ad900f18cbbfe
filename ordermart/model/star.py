"""Build a star schema, one fact table and its dimensions, from cleaned orders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import day, expr, lit, month, quarter, year

from ordermart.functions.dates import (
    ORDER_DATE_KEY,
    date_key,
    date_key_to_date,
    date_key_to_year,
    date_key_to_year_month,
    quarter_name,
)
from ordermart.functions.measures import order_revenue
from ordermart.operators.blocks import lookup_in_blocks
from ordermart.operators.dedup import earliest_per_key, first_per_key
from ordermart.operators.windows import add_global_row_number
from ordermart.schema import FACT_COLUMNS, STAR_SCHEMAS, Dimension

# Adjacent export rows share dates and batches, so they compress well if shuffled together.
ROWS_PER_RUN = 1024


def members(
    orders: DataFrame, dimension: Dimension, order: str = "row_no", stored: bool = False
) -> DataFrame:
    """Return each natural key, including null, with its first order's attributes and ``order``.

    Set ``stored`` if the orders are materialized; they are then read twice to shuffle less data.
    """
    if not dimension.attributes:
        return orders.groupBy(dimension.natural_id).agg(F.min(order).alias(order))
    projected = orders.select(dimension.natural_id, *dimension.attributes, order)
    if stored:
        return earliest_per_key(projected, [dimension.natural_id], order)
    return first_per_key(projected, [dimension.natural_id], [order])


def assign_surrogate_keys(
    new_members: DataFrame, dimension: Dimension, order: str = "row_no", after: int = 0
) -> DataFrame:
    """Return dimension rows with consecutive keys from ``after + 1``, by ascending ``order``."""
    numbered = add_global_row_number(new_members, [order], "position")
    column_exprs = {dimension.key: f"position + {after}L", **dict(dimension.derived)}
    keyed = numbered.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
    return keyed.select(STAR_SCHEMAS[dimension.table].names)


def build_dimension(
    orders: DataFrame, dimension: Dimension, stored: bool = False
) -> DataFrame:
    """Build a dimension with one row per member, keyed from 1 in order of first appearance."""
    return assign_surrogate_keys(members(orders, dimension, stored=stored), dimension)


def surrogate_keys(orders: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the natural and surrogate keys of :func:`build_dimension`; needs no attributes."""
    first_seen = orders.groupBy(dimension.natural_id).agg(
        F.min("row_no").alias("row_no")
    )
    return add_global_row_number(first_seen, ["row_no"], dimension.key).drop("row_no")


def build_fact(
    orders: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    extra_columns: Sequence[str] = (),
    by_month: bool = False,
) -> DataFrame:
    """Build the fact table with one row per cleaned order, retaining ``extra_columns``.

    Natural keys must be unique in each of ``dimensions``. With ``by_month``, each partition
    holds one range of order months, ready for a write partitioned by month.
    """
    key_maps = [
        (table.select(dimension.natural_id, dimension.key), [dimension.natural_id])
        for dimension, table in dimensions.items()
    ]
    with_date_keys = orders.withColumns(
        {
            "order_date_key": date_key("document_date"),
            "ship_date_key": date_key("ship_date"),
        }
    )
    run_sql = f"row_no DIV {ROWS_PER_RUN}" if "row_no" in orders.columns else "NULL"
    with_run = with_date_keys.withColumn(
        "_run", expr(f"coalesce({run_sql}, xxhash64(order_id))")
    )
    keyed = lookup_in_blocks(
        with_run, key_maps, "_run", date_key_to_year_month() if by_month else None
    )
    return keyed.select(*FACT_COLUMNS, *extra_columns)


def with_dimension_attributes(fact: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Left-join ``fact`` to ``dimensions``, each with its surrogate key as its first column.

    Orders with a null or unmatched key are kept, with null attributes.
    """
    return lookup_in_blocks(
        fact, [(table, table.columns[:1]) for table in dimensions], "order_id"
    )


def star_view(
    fact: DataFrame, *dimensions: DataFrame, calendar_key: str = ORDER_DATE_KEY
) -> DataFrame:
    """Add revenue, dimension attributes and the date attributes of ``calendar_key`` to ``fact``."""
    calendar_date = date_key_to_date(calendar_key)
    return with_dimension_attributes(fact, *dimensions).withColumns(
        {
            "order_date": date_key_to_date(),
            "year": date_key_to_year(calendar_key),
            "quarter_name": quarter_name(calendar_date),
            "month": month(calendar_date),
            "net_revenue": order_revenue(),
        }
    )


def build_calendar(spark: SparkSession, first: date, last: date) -> DataFrame:
    """Build the calendar dimension from ``first`` to ``last``, inclusive."""
    return _generate_calendar_rows(
        spark.range(1).select(lit(first).alias("first"), lit(last).alias("last"))
    )


def build_calendar_for_fact(fact: DataFrame) -> DataFrame:
    """Build the calendar dimension for the full years spanning ``fact``'s order and ship dates."""
    span = fact.selectExpr(
        "make_date(int(min(least(order_date_key, ship_date_key)) DIV 10000), 1, 1) AS first",
        "make_date(int(max(greatest(order_date_key, ship_date_key)) DIV 10000), 12, 31) AS last",
    )
    return _generate_calendar_rows(span)


def _generate_calendar_rows(span: DataFrame) -> DataFrame:
    return span.selectExpr("explode(sequence(first, last)) AS full_date").select(
        date_key("full_date").alias("date_key"),
        "full_date",
        year("full_date").alias("year"),
        quarter("full_date").alias("quarter"),
        quarter_name("full_date").alias("quarter_name"),
        month("full_date").alias("month"),
        day("full_date").alias("day"),
    )
