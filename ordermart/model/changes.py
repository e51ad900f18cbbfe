"""Clean the change feed and upsert its members into existing dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from ordermart.functions.repairs import standardize_status
from ordermart.functions.text import (
    MISSING_TOKENS,
    MissingTokens,
    is_present,
    null_if_missing,
)
from ordermart.model.cleaning import (
    parse_rows,
    get_quarantined_rows,
    get_valid_rows,
    repair_orders,
)
from ordermart.model.star import assign_surrogate_keys
from ordermart.operators.dedup import first_per_key, last_per_key
from ordermart.operators.joins import join_null_safe, semi_join
from ordermart.operators.quantiles import median
from ordermart.schema import STAR_SCHEMAS, VERSION_COLUMNS, Dimension
from ordermart.sources.scratch import materialize


def parse_changes(
    feed: DataFrame, missing: MissingTokens = MISSING_TOKENS
) -> DataFrame:
    """Parse the change feed like an export, also treating a missing order id as a defect."""
    return parse_rows(feed, ["order_id"], missing)


def get_invalid_changes(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated invalid changes, with their raw values and rejection reason."""
    return first_per_key(get_quarantined_rows(parsed), ["change_no"], ["exported_at"])


def stored_median_price(fact: DataFrame) -> float | None:
    """Return the stored fact table's median price, used to impute missing prices in changes."""
    return median(fact, "unit_price_usd")


def get_latest_changes(parsed: DataFrame, fill_price: float | None) -> DataFrame:
    """Return each order's latest valid change with repairs applied, regardless of export time."""
    return repair_orders(
        last_per_key(get_valid_rows(parsed), ["order_id"], VERSION_COLUMNS), fill_price
    )


def status_changes(feed: DataFrame) -> DataFrame:
    """Return all changes with an order id, standardizing the status and ignoring other defects."""
    status = standardize_status(null_if_missing("fulfillment_status"))
    return feed.filter(is_present("order_id")).withColumn("fulfillment_status", status)


def get_surrogate_key_map(
    stored: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Look up the stored surrogate keys of ``members``, taking the smallest per natural key."""
    natural_key = [dimension.natural_id]
    matched = semi_join(stored, members, natural_key, spread_by=dimension.key)
    return matched.groupBy(*natural_key).agg(F.min(dimension.key).alias(dimension.key))


def upsert_dimension(
    stored: DataFrame, dimension: Dimension, changes: DataFrame, after: int
) -> DataFrame:
    """Upsert each member's attributes from its latest repaired change (SCD Type 1).

    Existing members keep their surrogate keys; new ones get keys above ``after`` in order of first
    change. ``action`` records whether a row was ``kept``, ``updated`` or ``inserted``.
    """
    natural_key = [dimension.natural_id]
    versions = changes.select(*natural_key, *dimension.attributes, *VERSION_COLUMNS)
    first_seen = changes.groupBy(*natural_key).agg(
        F.min("change_no").alias("first_change")
    )
    staged = last_per_key(versions, natural_key, VERSION_COLUMNS)
    for lookup_table in (
        first_seen,
        get_surrogate_key_map(stored, dimension, first_seen),
    ):
        staged = join_null_safe(staged, lookup_table, natural_key)
    staged = materialize(staged)

    updated = (
        staged.filter(f"{dimension.key} IS NOT NULL")
        .withColumns({name: expr(sql) for name, sql in dimension.derived})
        .select(STAR_SCHEMAS[dimension.table].names)
    )
    new_members = staged.filter(f"{dimension.key} IS NULL")
    inserted = assign_surrogate_keys(new_members, dimension, "first_change", after)
    unchanged = stored.join(updated, dimension.key, "left_anti")
    return (
        unchanged.withColumn("action", lit("kept"))
        .unionByName(updated.withColumn("action", lit("updated")))
        .unionByName(inserted.withColumn("action", lit("inserted")))
    )
