"""Streaming jobs that maintain metrics and alerts from the change feed.

Late data is never dropped, which rules out watermarks. Spark's state store is used where the
state is bounded by the number of dates. Per-order state is kept in narrow Parquet tables
instead. They are clustered by order ID, so a batch reads only the key ranges around the orders
it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    make_dt_interval,
    window,
)

from ordermart.functions.dates import hours_between, moment
from ordermart.functions.repairs import STATUSES
from ordermart.functions.text import is_present
from ordermart.model import changes
from ordermart.operators.joins import lookup, semi_join
from ordermart.operators.key_ranges import prune_by_key_ranges
from ordermart.operators.merge import add_totals
from ordermart.plans.summaries import (
    NET_REVENUE_SQL,
    order_contributions,
    update_summary,
)
from ordermart.quality.catalog import row_rules
from ordermart.quality.rules import report
from ordermart.schema import VERSION_COLUMNS
from ordermart.session import run_concurrently
from ordermart.sources.scratch import checkpoint, materialize
from ordermart.sources.store import TableStore
from ordermart.streaming.runner import run_stream

DAILY_QUALITY_TABLE = "daily_quality"
REGION_KPIS_TABLE = "region_kpis"
ORDER_WAITS_TABLE = "order_waits"
PLANT_SHIPMENTS_TABLE = "plant_shipments"

_REGION_SUMS_TABLE = "region_sums"
_STATUS_EVENTS_TABLE = "status_events"
_SHIPMENT_DAYS_TABLE = "shipment_days"


def monitor_quality(
    feed: DataFrame, target: str, every: str | None = None
) -> TableStore:
    """Maintain ``daily_quality``: row-level check results per change date, duplicates included."""
    report_df = report(
        feed.withColumn("day", expr("date(changed_at)")), row_rules(), by=["day"]
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.replace(DAILY_QUALITY_TABLE, batch_df)

    return run_stream(
        report_df.drop("note"),
        target,
        "quality",
        process_batch,
        every,
        output_mode="complete",
    )


def track_region_kpis(
    feed: DataFrame,
    fact: DataFrame,
    customers: DataFrame,
    target: str,
    every: str | None = None,
) -> TableStore:
    """Maintain ``region_kpis``, counting each order once using its latest valid version.

    Missing prices are imputed with the median price in ``fact``, fixed on the stream's first run.
    """
    group_cols = ["order_date", "region"]
    valid_customers_df = customers.filter("customer_id IS NOT NULL")

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        if "fill_price" not in store.marks:
            store.marks["fill_price"] = changes.stored_median_price(fact)
        latest_df = changes.get_latest_changes(
            changes.parse_changes(batch_df), store.marks["fill_price"]
        )
        regions_df = materialize(
            semi_join(
                valid_customers_df, batch_df, ["customer_id"], spread_by="customer_key"
            )
            .groupBy("customer_id")
            .agg(expr("min_by(region, customer_key) AS region"))
        )
        enriched_df = lookup(
            latest_df.drop("region"), regions_df, ["customer_id"], spread_by="order_id"
        )
        order_date = expr("date(document_date) AS order_date")
        contributions_df = order_contributions(
            enriched_df, *VERSION_COLUMNS, order_date, "region"
        )
        update_summary(store, _REGION_SUMS_TABLE, group_cols, contributions_df)
        kpis_df = store.read(_REGION_SUMS_TABLE).selectExpr(
            *group_cols,
            "orders",
            NET_REVENUE_SQL,
            "delivered / orders AS fulfillment_rate",
        )
        store.replace(REGION_KPIS_TABLE, kpis_df)

    return run_stream(feed, target, "region_kpis", process_batch, every)


def alert_overdue_orders(
    feed: DataFrame, target: str, every: str | None = None, limit_hours: float = 168
) -> TableStore:
    """Track orders pending for more than ``limit_hours``, as reported by :func:`overdue_alerts`.

    A late change can raise or retract an alert. The ``order_waits`` table holds open and overdue
    waits, partitioned by the week in which they began. Each batch rewrites only the partitions
    in which a row has changed.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        status_df = changes.status_changes(batch_df)
        events_df = status_df.filter(
            col("fulfillment_status").isin(*STATUSES)
        ).selectExpr(
            "order_id", "changed_at", "fulfillment_status = 'Pending' AS pending"
        )
        max_event_time = greatest(F.max("changed_at"), moment(store.marks.get("clock")))
        store.marks["clock"], new_events_df = run_concurrently(
            store.spark,
            lambda: status_df.agg(max_event_time.cast("string")).first()[0],
            lambda: store.append(
                _STATUS_EVENTS_TABLE, events_df.distinct(), cluster_by="order_id"
            ),
        )

        history_df = prune_by_key_ranges(
            store.read(_STATUS_EVENTS_TABLE), new_events_df, "order_id"
        )
        waits_df = _compute_order_waits(
            semi_join(history_df, new_events_df, ["order_id"], spread_by="changed_at")
        )
        wait_hours = hours_between(col("pending_at"), col("resolved_at"))
        open_or_overdue_df = waits_df.filter(
            isnull("resolved_at") | (wait_hours > limit_hours)
        )
        _replace_order_waits(store, open_or_overdue_df, new_events_df)
        store.marks["limit_hours"] = limit_hours

    return run_stream(feed, target, "overdue", process_batch, every)


def overdue_alerts(store: TableStore) -> DataFrame:
    """Return the stored waits that exceed the limit, with a ``waited_hours`` column.

    Open waits are measured up to the feed's maximum event time, not wall-clock time. That
    timestamp is published as metadata, so it can advance without rewriting any rows.
    """
    end_time = coalesce("resolved_at", moment(store.marks["clock"]))
    wait_hours = hours_between(col("pending_at"), end_time)
    overdue_df = store.read(ORDER_WAITS_TABLE).filter(
        wait_hours > store.marks["limit_hours"]
    )
    return overdue_df.withColumn("waited_hours", wait_hours)


def _replace_order_waits(
    store: TableStore, waits_df: DataFrame, affected_df: DataFrame
) -> None:
    """Replace all stored waits for the orders in ``affected_df`` with ``waits_df``."""
    week = expr("int(unix_date(date(pending_at)) div 7)")
    changed_weeks = None
    if ORDER_WAITS_TABLE in store:
        waits_df = checkpoint(waits_df)
        pruned_df = prune_by_key_ranges(
            store.read(ORDER_WAITS_TABLE), affected_df, "order_id"
        )
        combined_df = semi_join(pruned_df, affected_df, ["order_id"]).unionByName(
            waits_df
        )
        changed_df = (
            combined_df.groupBy(*combined_df.columns).count().filter("count = 1")
        )
        changed_weeks = [row[0] for row in changed_df.select(week).distinct().collect()]
        unaffected_df = store.read(ORDER_WAITS_TABLE, changed_weeks).join(
            affected_df, "order_id", "left_anti"
        )
        waits_df = waits_df.filter(week.isin(changed_weeks)).unionByName(unaffected_df)
    store.replace_partitions(ORDER_WAITS_TABLE, waits_df, week, changed_weeks)


def _compute_order_waits(events_df: DataFrame) -> DataFrame:
    """Return each order's first pending timestamp and first non-pending one at or after it."""
    events_df = checkpoint(events_df)
    pending_df = events_df.filter("pending")
    first_pending_df = pending_df.groupBy("order_id").agg(
        expr("min(changed_at) AS pending_at")
    )
    joined_df = lookup(
        events_df, first_pending_df, ["order_id"], spread_by="changed_at"
    )
    return (
        joined_df.filter("changed_at >= pending_at")
        .groupBy("order_id", "pending_at")
        .agg(expr("min(changed_at) FILTER (WHERE NOT pending) AS resolved_at"))
    )


def count_plant_shipments(
    feed: DataFrame, target: str, every: str | None = None, days: int = 7
) -> TableStore:
    """Maintain ``plant_shipments``: distinct orders shipped per plant, in daily sliding windows.

    An order increments a window's count only if none of its previously stored rows falls in that
    window. This check only needs rows within one window length of the batch's date range.
    """
    group_cols = ["plant_code", "window_start", "window_end"]

    def assign_windows(df: DataFrame, is_new: bool) -> DataFrame:
        windowed_df = df.withColumn("window", window("day", f"{days} days", "1 day"))
        return windowed_df.selectExpr(
            "plant_code",
            "window.start AS window_start",
            "window.end AS window_end",
            "order_id",
            f"{is_new} AS fresh",
        )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        shipments_df = changes.status_changes(batch_df).filter(
            "fulfillment_status = 'In Transit'"
        )
        shipments_df = shipments_df.filter(is_present("plant_code")).selectExpr(
            "plant_code", "order_id", "CAST(date(changed_at) AS TIMESTAMP_NTZ) AS day"
        )
        history_df = (
            store.read(_SHIPMENT_DAYS_TABLE) if _SHIPMENT_DAYS_TABLE in store else None
        )
        appended_df = store.append(_SHIPMENT_DAYS_TABLE, shipments_df.distinct())
        windowed_df = assign_windows(appended_df, is_new=True)
        if history_df is not None:
            min_day, max_day = map(
                moment, appended_df.agg(F.min("day"), F.max("day")).first()
            )
            window_length = make_dt_interval(lit(days))
            pruned_df = history_df.filter(
                col("day").between(min_day - window_length, max_day + window_length)
            )
            matched_df = semi_join(pruned_df, appended_df, ["plant_code", "order_id"])
            windowed_df = windowed_df.unionByName(
                assign_windows(matched_df, is_new=False)
            )
        order_windows_df = windowed_df.groupBy(*group_cols, "order_id").agg(
            expr("bool_and(fresh) AS fresh")
        )
        counts_df = (
            order_windows_df.filter("fresh")
            .groupBy(*group_cols)
            .agg(expr("count(*) AS orders"))
        )
        if PLANT_SHIPMENTS_TABLE in store:
            counts_df = add_totals(
                store.read(PLANT_SHIPMENTS_TABLE), counts_df, group_cols
            )
        store.replace(PLANT_SHIPMENTS_TABLE, counts_df)

    return run_stream(feed, target, "shipments", process_batch, every)
