"""Data quality rules for the order export and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    isnotnull,
    lit,
)

from ordermart.functions.repairs import STATUS_SPELLINGS, STATUSES
from ordermart.functions.text import (
    MISSING_TOKENS,
    MissingTokens,
    is_present,
    null_if_missing,
    to_number,
    to_timestamp,
)
from ordermart.model.cleaning import clean_orders
from ordermart.model.star import with_dimension_attributes
from ordermart.quality.rules import (
    CRITICAL,
    HIGH,
    MEDIUM,
    RowRule,
    Rule,
    UniqueRule,
    report,
)

# Maps each rule name to its check ID and category.
CHECK_CATALOG = {
    "NULL order_id": ("DQ-001", "Completeness"),
    "NULL customer_id": ("DQ-002", "Completeness"),
    "NULL unit_price_usd": ("DQ-003", "Completeness"),
    "NULL quantity": ("DQ-004", "Completeness"),
    "unit_price_usd >= 0": ("DQ-005", "Validity"),
    "ship_date >= document_date": ("DQ-006", "Validity"),
    "Valid fulfillment_status": ("DQ-007", "Validity"),
    "ORDER_ID unique": ("DQ-008", "Uniqueness"),
    "customer_key resolves": ("DQ-009", "Ref. Integrity"),
    "product_key resolves": ("DQ-010", "Ref. Integrity"),
    "net_revenue_usd >= 0": ("DQ-011", "Business Rule"),
    "discount_pct from 0 to 1": ("DQ-012", "Business Rule"),
    "NULL material_code": ("DQ-013", "Completeness"),
}

# Required export columns and the severity of a missing value in each.
NOT_NULL_SEVERITIES = {
    "order_id": CRITICAL,
    "customer_id": CRITICAL,
    "unit_price_usd": HIGH,
    "quantity": HIGH,
    "material_code": HIGH,
}


def row_rules(missing_tokens: MissingTokens = MISSING_TOKENS) -> list[Rule]:
    """Return the eight row-level checks for the export."""
    status = coalesce(null_if_missing("fulfillment_status", missing_tokens), lit(""))
    has_valid_dates = isnotnull(to_timestamp("document_date")) & isnotnull(
        to_timestamp("ship_date")
    )
    return [
        *(
            RowRule(f"NULL {c}", severity, is_present(c, missing_tokens))
            for c, severity in NOT_NULL_SEVERITIES.items()
        ),
        RowRule(
            "Valid fulfillment_status", HIGH, status.isin(*STATUSES, *STATUS_SPELLINGS)
        ),
        RowRule("unit_price_usd >= 0", HIGH, to_number("unit_price_usd") >= 0),
        RowRule("Valid date formats", HIGH, has_valid_dates),
    ]


def export_rules(missing_tokens: MissingTokens = MISSING_TOKENS) -> list[Rule]:
    """Return the nine checks that determine whether a full export can be loaded."""
    order_id = null_if_missing("order_id", missing_tokens)
    return [
        *row_rules(missing_tokens),
        UniqueRule("ORDER_ID unique", CRITICAL, order_id),
    ]


def plausibility_rules() -> list[Rule]:
    """Return the export's date order and discount range checks, which ignore unparseable values."""
    dates_in_order = to_timestamp("ship_date") >= to_timestamp("document_date")
    return [
        RowRule("ship_date >= document_date", HIGH, dates_in_order),
        RowRule(
            "discount_pct from 0 to 1", MEDIUM, to_number("discount_pct").between(0, 1)
        ),
    ]


def revenue_rules() -> list[Rule]:
    """Return the revenue checks for cleaned orders."""
    return [RowRule("net_revenue_usd >= 0", HIGH, expr("net_revenue_usd >= 0"))]


def integrity_report(fact: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Check referential integrity between ``fact`` and its dimensions; null foreign keys fail."""
    keys = [table.columns[0] for table in dimensions]
    match_flags = [
        table.selectExpr(key, f"true AS {key}_found")
        for key, table in zip(keys, dimensions)
    ]
    rules = [
        RowRule(f"{key} resolves", CRITICAL, isnotnull(f"{key}_found")) for key in keys
    ]
    return report(with_dimension_attributes(fact, *match_flags), rules)


def catalog_report(
    raw: DataFrame, fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Validate the export, the cleaned orders and the warehouse against ``CHECK_CATALOG``."""
    raw_rules = [
        rule
        for rule in (*export_rules(), *plausibility_rules())
        if rule.name in CHECK_CATALOG
    ]
    results = (
        report(raw, raw_rules)
        .unionByName(report(clean_orders(raw, columns=()), revenue_rules()))
        .unionByName(integrity_report(fact, customers, products))
    )
    position = array_position(lit(list(CHECK_CATALOG)), col("check")).cast("int")
    check_ids, categories = map(list, zip(*CHECK_CATALOG.values()))
    return results.select(
        element_at(lit(check_ids), position).alias("check_id"),
        element_at(lit(categories), position).alias("category"),
        "*",
    )
