"""Row-level cleaning rules and derived columns for orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    make_dt_interval,
    rint,
    try_element_at,
    when,
)

STATUSES = ("Delivered", "Pending", "In Transit", "Cancelled", "Returned")

# Known status variants sent by the ERP system. Unlisted variants are left unchanged.
STATUS_SPELLINGS = {
    "delivered": "Delivered",
    "PENDING": "Pending",
    "in transit": "In Transit",
}

ASSUMED_SHIPPING_DAYS = 3
UNKNOWN_CUSTOMER = "Unknown"
UNKNOWN_MATERIAL = "Unknown Material"


def standardize_status(
    status: Column, spellings: Mapping[str, str] = STATUS_SPELLINGS
) -> Column:
    """Map a status to its canonical spelling. Matching is exact, so ``DELIVERED`` is unchanged."""
    status_map = create_map(*(lit(text) for pair in spellings.items() for text in pair))
    return coalesce(try_element_at(status_map, status), status)


def repair_ship_date(
    ship_date: Column, order_date: Column, days: int = ASSUMED_SHIPPING_DAYS
) -> Column:
    """Replace a ship date that precedes the order date with the order date plus ``days``."""
    return when(
        ship_date < order_date, order_date + make_dt_interval(lit(days))
    ).otherwise(ship_date)


def repair_price(price: Column, fill_value: float | None) -> Column:
    """Return the absolute value of the price, or ``fill_value`` if it is null."""
    return coalesce(F.abs(price), lit(fill_value))


def default_quantity(quantity: Column) -> Column:
    """Truncate the quantity toward zero to an integer, defaulting nulls to 1."""
    return coalesce(quantity.cast("long"), lit(1))


def default_customer_name(name: Column) -> Column:
    return coalesce(name, lit(UNKNOWN_CUSTOMER))


def default_material_desc(description: Column, fill_null: bool = False) -> Column:
    """Replace empty descriptions, and nulls if ``fill_null`` is set, with a placeholder."""
    text = coalesce(description, lit("")) if fill_null else description
    return when(text == "", UNKNOWN_MATERIAL).otherwise(description)


def round_hundredths(value: Column) -> Column:
    """Round to two decimals in binary floating point, with ties to even.

    This matches NumPy and pandas, so amounts reconcile to the cent with extracts they produce.
    Spark's ``round`` and ``bround`` use decimal arithmetic and occasionally differ by a cent.
    """
    return rint(value * 100) / 100 + 0.0


def gross_revenue(quantity: Column, price: Column) -> Column:
    return round_hundredths(quantity * price)


def net_revenue(gross: Column, discount: Column) -> Column:
    """Apply the discount to rounded gross revenue and round again; a null discount yields null."""
    return round_hundredths(gross * (1 - discount))
