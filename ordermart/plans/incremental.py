"""Incrementally load the change feed into an existing warehouse, preserving surrogate keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, struct

from ordermart.functions.dates import moment
from ordermart.model import changes
from ordermart.model.cleaning import get_valid_rows, repair_orders
from ordermart.model.star import assign_surrogate_keys, build_fact, members
from ordermart.operators.joins import join_null_safe, semi_join
from ordermart.operators.windows import running_sum, apply_split_window
from ordermart.schema import DIMENSIONS, FACT_TABLE, VERSION_COLUMNS, Dimension
from ordermart.session import run_concurrently, map_concurrently
from ordermart.sources.lock import exclusive_run
from ordermart.sources.scratch import materialize
from ordermart.sources.warehouse import Warehouse

QUARANTINE = "change_quarantine"
EXPORT_AUDIT_TABLE = "export_audit"
WATERMARK_KEY = "loaded_through"


def fill_price(warehouse: Warehouse) -> float | None:
    """Return the fact table's median price before any changes, so batching cannot affect it."""
    if "fill_price" not in warehouse.fact_marks:
        warehouse.fact_marks["fill_price"] = changes.stored_median_price(
            warehouse.table(FACT_TABLE)
        )
    return warehouse.fact_marks["fill_price"]


def get_max_keys(warehouse: Warehouse) -> dict[Dimension, int]:
    """Return the maximum surrogate key in use for each dimension, or 0 if there is none.

    Fact table foreign keys are included so that a new member cannot inherit orphaned orders.
    They are scanned only once, since loads only add keys that exist in the dimensions.
    """
    if "greatest_keys" not in warehouse.fact_marks:
        fact_max_keys = warehouse.table(FACT_TABLE).agg(
            *(F.max(d.key).alias(d.key) for d in DIMENSIONS)
        )
        warehouse.fact_marks["greatest_keys"] = fact_max_keys.first().asDict()

    def get_max_key(dimension: Dimension) -> int:
        dimension_max_key = (
            warehouse.read(dimension.table).agg(F.max(dimension.key)).first()[0]
        )
        candidates = (
            dimension_max_key,
            warehouse.fact_marks["greatest_keys"][dimension.key],
        )
        return max((key for key in candidates if key is not None), default=0)

    return map_concurrently(warehouse.spark, DIMENSIONS, get_max_key)


def insert_new_members(
    warehouse: Warehouse, orders: DataFrame, order_col: str
) -> dict[Dimension, DataFrame]:
    """Insert new dimension members from ``orders`` and return key maps for all its members."""
    spark = warehouse.spark

    def lookup_existing_keys(dimension: Dimension) -> DataFrame:
        incoming = materialize(members(orders, dimension, order_col))
        key_map = changes.get_surrogate_key_map(
            warehouse.read(dimension.table), dimension, incoming
        )
        return materialize(join_null_safe(incoming, key_map, [dimension.natural_id]))

    max_keys, matched = run_concurrently(
        spark,
        lambda: get_max_keys(warehouse),
        lambda: map_concurrently(spark, DIMENSIONS, lookup_existing_keys),
    )

    def append_members(dimension: Dimension) -> DataFrame:
        is_new = isnull(dimension.key)
        key_cols = [dimension.natural_id, dimension.key]
        new_members, existing = (
            matched[dimension].filter(condition) for condition in (is_new, ~is_new)
        )
        inserts = assign_surrogate_keys(
            new_members, dimension, order_col, after=max_keys[dimension]
        )
        return existing.select(key_cols).union(
            warehouse.append(dimension.table, inserts).select(key_cols)
        )

    return map_concurrently(spark, DIMENSIONS, append_members)


def overwrite_dimension(
    warehouse: Warehouse, dimension: Dimension, feed: DataFrame
) -> DataFrame:
    """Upsert each member's latest attributes (SCD Type 1). Returns each row with its ``action``."""
    parsed = changes.parse_changes(feed, warehouse.missing_tokens)
    valid_changes = repair_orders(get_valid_rows(parsed), fill_price=None)
    required_cols = dimension.natural_id, *dimension.attributes, *VERSION_COLUMNS
    max_keys, updates = run_concurrently(
        warehouse.spark,
        lambda: get_max_keys(warehouse),
        lambda: materialize(valid_changes.select(*required_cols)),
    )
    existing = warehouse.read(dimension.table)
    merged = materialize(
        changes.upsert_dimension(existing, dimension, updates, max_keys[dimension])
    )
    warehouse.replace(dimension.table, merged.drop("action"))
    return merged


def merge_changes(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Insert new dimension members, quarantine invalid changes, then upsert the orders.

    Duplicate and stale changes have no effect. Returns the fact rows written for the changes.
    The caller is responsible for publishing.
    """

    def quarantine_invalid_changes() -> None:
        invalid_changes = changes.get_invalid_changes(parsed)
        if QUARANTINE in warehouse:
            already_quarantined = semi_join(
                warehouse.read(QUARANTINE), parsed, ["change_no"]
            )
            invalid_changes = invalid_changes.join(
                already_quarantined, "change_no", "left_anti"
            )
        warehouse.append(QUARANTINE, invalid_changes)

    valid_changes = repair_orders(get_valid_rows(parsed), fill_price=None)
    median_price, key_maps, _ = run_concurrently(
        warehouse.spark,
        lambda: fill_price(warehouse),
        lambda: insert_new_members(warehouse, valid_changes, "change_no"),
        quarantine_invalid_changes,
    )
    latest_changes = changes.get_latest_changes(parsed, median_price)
    return warehouse.merge_orders(build_fact(latest_changes, key_maps, VERSION_COLUMNS))


def export_audit(
    parsed: DataFrame, versioned_fact: DataFrame, rows_before: int
) -> DataFrame:
    """Compute audit counts for each export in ``parsed``, as if they were loaded sequentially."""
    version = struct(*VERSION_COLUMNS)
    incoming = (
        get_valid_rows(parsed)
        .groupBy("order_id", "exported_at")
        .agg(F.max(version).alias("offer"))
    )
    existing = semi_join(versioned_fact, get_valid_rows(parsed), ["order_id"])
    # An order has at most one incoming version per daily export, so this window stays small.
    order_window = Window.partitionBy("order_id").orderBy("exported_at")
    max_prior_version = F.max("offer").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merge_counts = (
        incoming.join(
            existing.select("order_id", version.alias("stored")), "order_id", "left"
        )
        .withColumn("held", greatest(max_prior_version, "stored"))
        .groupBy("exported_at")
        .agg(
            expr("count_if(held IS NULL) AS inserted"),
            expr("count_if(held <= offer) AS updated"),
            expr("count_if(held > offer) AS stale"),
        )
    )
    input_counts = parsed.groupBy("exported_at").agg(
        expr("count(*) AS delivered_rows"),
        expr("count(DISTINCT if(defect IS NULL, NULL, change_no)) AS quarantined"),
    )
    counts = input_counts.join(merge_counts, "exported_at", "left").fillna(0)
    audit = apply_split_window(
        counts, [], ["exported_at"], fact_rows=running_sum("inserted")
    )
    return audit.withColumn("fact_rows", rows_before + col("fact_rows"))


def load_new_exports(
    feed: DataFrame,
    target: str,
    through: datetime | None = None,
    namespace: str | None = None,
) -> Warehouse:
    """Load and audit the exports after the watermark, up to and including ``through``.

    The tables, audit and watermark are published atomically, so an interrupted run loads
    either all of its exports or none.
    """
    spark = feed.sparkSession
    with exclusive_run(spark, target):
        warehouse = Warehouse(spark, target, namespace)
        pending = get_pending_exports(feed, warehouse)
        if through:
            pending = pending.filter(col("exported_at") <= moment(through))
        new_watermark = pending.agg(F.max("exported_at")).first()[0]
        if not new_watermark:
            warehouse.update_views()
            return warehouse
        parsed = materialize(changes.parse_changes(pending, warehouse.missing_tokens))
        fact_before = warehouse.versioned_fact()
        rows_before = warehouse.fact_marks.get("rows") or fact_before.count()
        audit, _ = run_concurrently(
            spark,
            lambda: warehouse.append(
                EXPORT_AUDIT_TABLE, export_audit(parsed, fact_before, rows_before)
            ),
            lambda: merge_changes(warehouse, parsed),
        )
        warehouse.fact_marks["rows"] = audit.agg(F.max("fact_rows")).first()[0]
        warehouse.marks[WATERMARK_KEY] = new_watermark.isoformat()
        warehouse.publish()
        return warehouse


def load_backlog(
    feed: DataFrame, target: str, runs: int, namespace: str | None = None
) -> Warehouse:
    """Load pending exports in ``runs`` equal time intervals, so a failure loses only one batch."""
    backlog = get_pending_exports(feed, Warehouse(feed.sparkSession, target))
    start, end = backlog.agg(F.min("exported_at"), F.max("exported_at")).first()
    for run in range(1, runs if start else 0):
        load_new_exports(feed, target, start + (end - start) * run / runs, namespace)
    return load_new_exports(feed, target, end, namespace)


def get_pending_exports(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the feed rows exported after the watermark, or all rows if none is set."""
    if WATERMARK_KEY not in warehouse.marks:
        return feed
    return feed.filter(col("exported_at") > moment(warehouse.marks[WATERMARK_KEY]))
