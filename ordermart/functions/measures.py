"""Business measures. The aggregate expressions work with any grouping of orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    equal_null,
    expr,
    lit,
    try_divide,
    when,
)


def order_gross_revenue() -> Column:
    """Compute order revenue before discount, treating a null price as 0."""
    return expr("quantity * coalesce(unit_price_usd, 0)")


def order_revenue() -> Column:
    """Compute unrounded net order revenue for any status; a null price or discount counts as 0."""
    return expr(
        "quantity * coalesce(unit_price_usd, 0) * (1 - coalesce(discount_pct, 0)) + 0"
    )


def total_net_revenue() -> Column:
    return F.sum(order_revenue())


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, amount)), lit(0))


def count_orders_with_status(status: str) -> Column:
    return count_if(equal_null("fulfillment_status", lit(status)))


def status_rate(status: str) -> Column:
    """Return the fraction of orders with exactly this status; the denominator includes nulls."""
    return try_divide(count_orders_with_status(status), count("*"))


def fulfillment_rate() -> Column:
    return status_rate("Delivered")


def safe_ratio(numerator: Column, denominator: Column, decimals: int = 4) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` rounds to zero.

    Summing orders and their reversals can leave a floating-point residual instead of zero,
    and dividing by it would produce a huge, meaningless ratio.
    """
    return when(F.round(denominator, decimals) != 0, try_divide(numerator, denominator))


def growth_rate(current: Column, base: Column) -> Column:
    """Return the relative change from ``base`` to ``current`` as a fraction."""
    return safe_ratio(current - base, base)


def growth_percent(current: Column, base: Column) -> Column:
    """Return the percent change from ``base``, rounded to one decimal with ties away from zero."""
    return F.round(safe_ratio(100 * (current - base), base, decimals=8), 1)
