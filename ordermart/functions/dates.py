"""Date key and duration expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, quarter

from ordermart.functions.text import quoted

ORDER_DATE_KEY = "order_date_key"


def date_key(column: str) -> Column:
    """Convert a date or TIMESTAMP_NTZ column to a yyyyMMdd integer key."""
    column_sql = quoted(column)
    return expr(
        f"year({column_sql}) * 10000 + month({column_sql}) * 100 + day({column_sql})"
    )


def date_key_to_date(key: str = ORDER_DATE_KEY) -> Column:
    """Convert a yyyyMMdd key to a date."""
    key = quoted(key)
    return expr(
        f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), {key} % 100)"
    )


def date_key_to_month_start(key: str = ORDER_DATE_KEY) -> Column:
    """Convert a yyyyMMdd key to the first day of its month."""
    key = quoted(key)
    return expr(f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), 1)")


def date_key_to_year_month(key: str = ORDER_DATE_KEY) -> Column:
    """Convert a yyyyMMdd key to a yyyyMM integer."""
    return expr(f"int({quoted(key)} DIV 100)")


def date_key_to_year(key: str = ORDER_DATE_KEY) -> Column:
    return expr(f"int({quoted(key)} DIV 10000)")


def placed_before(cutoff: date) -> Column:
    """Check whether an order was placed before ``cutoff``. Supports Parquet predicate pushdown."""
    return expr(f"{ORDER_DATE_KEY} < {cutoff:%Y%m%d}")


def quarter_name(date_col: Column | str) -> Column:
    """Return the quarter label, ``Q1`` to ``Q4``."""
    return concat(lit("Q"), quarter(date_col))


def moment(value: datetime | str | None) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would interpret a ``datetime`` as local time."""
    return lit(value and str(value)).cast("timestamp_ntz")


def whole_days_between(start: str, end: str) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``; 23:00 to 01:00 counts as 0."""
    return expr(f"extract(DAY FROM {quoted(end)} - {quoted(start)})")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two TIMESTAMP_NTZ columns."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600
