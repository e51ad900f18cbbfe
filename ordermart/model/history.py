"""History and snapshot tables for customers and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, max_by, struct, when

from ordermart.functions.dates import hours_between
from ordermart.operators.blocks import block_count
from ordermart.operators.dedup import last_per_key
from ordermart.operators.series import fill_periods, date_range_array
from ordermart.operators.windows import (
    lead_value,
    group_sum,
    lag_value,
    row_number,
    apply_split_window,
)
from ordermart.schema import VERSION_COLUMNS
from ordermart.sources.scratch import checkpoint, materialize

TRACKED_ATTRIBUTES = ("region", "country", "sales_segment")

MILESTONES = {
    "pending_at": "Pending",
    "in_transit_at": "In Transit",
    "delivered_at": "Delivered",
    "cancelled_at": "Cancelled",
    "returned_at": "Returned",
}

# Status transitions in the normal fulfilment flow.
EXPECTED_TRANSITIONS = (
    ("Pending", "In Transit"),
    ("Pending", "Cancelled"),
    ("In Transit", "Delivered"),
    ("Delivered", "Returned"),
)


def customer_history(orders: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer history, with a new version whenever a tracked attribute changes.

    ``valid_to`` is exclusive, and null for the current version. The export can be heavily skewed
    towards one customer, so the window is split into blocks with a bounded number of rows.
    """
    timeline = orders.filter("customer_id IS NOT NULL").select(
        "customer_id",
        "document_date",
        "row_no",
        struct(*TRACKED_ATTRIBUTES).alias("state"),
    )
    timeline = materialize(timeline)
    num_blocks = block_count(orders.sparkSession, timeline.count())
    version_starts = apply_split_window(
        timeline,
        ["customer_id"],
        ["document_date", "row_no"],
        num_blocks,
        earlier_state=lag_value("state"),
        position=row_number(),
        all_orders=group_sum("1"),
    ).filter("NOT state <=> earlier_state")
    versions = apply_split_window(
        version_starts.drop("earlier_state", "row_no"),
        ["customer_id"],
        ["position"],
        num_blocks,
        version=row_number(),
        successor=lead_value("struct(document_date, position)"),
    )
    return versions.selectExpr(
        "customer_id",
        "version",
        "state.*",
        "document_date AS valid_from",
        "successor.document_date AS valid_to",
        "successor IS NULL AS is_current",
        "coalesce(successor.position, all_orders + 1) - position AS orders",
    )


def order_milestones(changes: DataFrame) -> DataFrame:
    """Return each order's first timestamp per status, current status and hours in transit."""
    distinct_changes = changes.select(
        "order_id", *VERSION_COLUMNS, "fulfillment_status"
    ).distinct()
    orders = distinct_changes.groupBy("order_id").agg(
        count("*").alias("changes"),
        *(
            expr(
                f"min(changed_at) FILTER (WHERE fulfillment_status = '{status}') AS {name}"
            )
            for name, status in MILESTONES.items()
        ),
        max_by("fulfillment_status", struct(*VERSION_COLUMNS)).alias("current_status"),
    )
    transit_hours = hours_between(col("in_transit_at"), col("delivered_at"))
    return orders.withColumn("transit_hours", when(transit_hours >= 0, transit_hours))


def status_transitions(changes: DataFrame) -> DataFrame:
    """Count each status transition, with the mean and maximum hours since the previous change.

    ``regular`` flags transitions in the normal fulfilment flow; the others indicate skipped
    postings, reopened orders or misspelt statuses.
    """
    distinct_changes = changes.select(
        "order_id", *VERSION_COLUMNS, "fulfillment_status"
    ).distinct()
    transitions = apply_split_window(
        distinct_changes,
        ["order_id"],
        VERSION_COLUMNS,
        before=lag_value("struct(fulfillment_status, changed_at)"),
    ).select(
        expr("before.fulfillment_status AS from_status"),
        expr("fulfillment_status AS to_status"),
        hours_between(col("before.changed_at"), col("changed_at")).alias("hours"),
    )
    is_expected = " OR ".join(
        f"from_status <=> '{a}' AND to_status <=> '{b}'"
        for a, b in EXPECTED_TRANSITIONS
    )
    return (
        transitions.filter("hours IS NOT NULL AND NOT from_status <=> to_status")
        .groupBy("from_status", "to_status")
        .agg(
            expr("count(*) AS transitions"),
            expr("avg(hours) AS avg_hours"),
            expr("max(hours) AS max_hours"),
        )
        .withColumn("regular", expr(is_expected))
    )


def daily_status_snapshot(changes: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the orders in each status at the end of every day in the change feed.

    Avoids cross joining orders with days: stored statuses give the opening balance, each order's
    last change of the day emits +1/-1 deltas, and running sums give the daily counts.
    """
    dated_changes = changes.selectExpr(
        "order_id",
        *VERSION_COLUMNS,
        "fulfillment_status",
        "date(changed_at) AS snapshot_date",
    )
    end_of_day = last_per_key(
        dated_changes, ["order_id", "snapshot_date"], VERSION_COLUMNS
    )
    stored = fact.selectExpr("order_id", "struct(fulfillment_status) AS stored")
    previous_status = lag(struct("fulfillment_status")).over(
        Window.partitionBy("order_id").orderBy("snapshot_date")
    )
    deltas = (
        end_of_day.join(stored, "order_id", "left")
        .withColumn("left", coalesce(previous_status, "stored"))
        .selectExpr(
            "snapshot_date",
            "stack(2, fulfillment_status, 1, left.fulfillment_status, if(left IS NULL, 0, -1))"
            " AS (fulfillment_status, moved)",
        )
    )
    first_day = dated_changes.agg(F.min("snapshot_date")).scalar()
    opening_balance = fact.groupBy("fulfillment_status").agg(count("*").alias("moved"))
    daily_deltas = checkpoint(
        deltas.unionByName(opening_balance.withColumn("snapshot_date", first_day))
        .groupBy("snapshot_date", "fulfillment_status")
        .agg(F.sum("moved").alias("moved"))
    ).filter("snapshot_date IS NOT NULL")

    days = date_range_array(daily_deltas, "snapshot_date")
    running_window = Window.partitionBy("fulfillment_status").orderBy("snapshot_date")
    daily_counts = fill_periods(
        daily_deltas, ["fulfillment_status"], "snapshot_date", days
    ).select(
        "snapshot_date",
        "fulfillment_status",
        F.sum("moved").over(running_window).alias("orders"),
    )
    share = expr("orders / sum(orders) OVER (PARTITION BY snapshot_date)")
    return daily_counts.filter("orders > 0").withColumn("share", share)
