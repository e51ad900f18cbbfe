"""Stored KPI summaries, maintained incrementally from the change feed.

When an order changes, its previous contribution is subtracted from its group and the new one
is added. Revenue is stored in two decimal columns, whole dollars and the fractional part. This
preserves precision for both large and small amounts and avoids floating-point error when a
contribution is subtracted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ordermart.functions.dates import date_key_to_month_start, moment
from ordermart.functions.measures import order_revenue
from ordermart.model import changes
from ordermart.operators.joins import join_null_safe
from ordermart.operators.merge import add_totals, compute_signed_changes
from ordermart.schema import VERSION_COLUMNS
from ordermart.session import run_concurrently
from ordermart.sources.lock import exclusive_run
from ordermart.sources.scratch import checkpoint, materialize
from ordermart.sources.store import TableStore

MONTHLY_KPIS_TABLE = "monthly_kpis"
MONTHLY_GROUP_COLUMNS = ("order_month", "profit_center")

# Order versions already applied to a summary.
APPLIED_VERSIONS_TABLE = "applied_versions"
# Row count and checksum of each processed export.
SEEN_EXPORTS_TABLE = "seen_exports"

NET_REVENUE_SQL = "double(dollars) + double(fraction) AS net_revenue"
_AMOUNT_COLUMNS = ("dollars", "fraction")


def order_contributions(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each order's contribution to its group totals, along with ``columns``."""
    return orders.select(
        "order_id",
        *columns,
        expr("int(fulfillment_status <=> 'Delivered') AS delivered"),
        (order_revenue() - order_revenue() % 1).cast("decimal(38,0)").alias("dollars"),
        (order_revenue() % 1).cast("decimal(38,24)").alias("fraction"),
    )


def sum_signed_contributions(
    contributions: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Sum contributions per group, subtracting those whose ``sign`` is -1."""
    return contributions.groupBy(*group_columns).agg(
        expr("sum(sign) AS orders"),
        expr("sum(sign * delivered) AS delivered"),
        *(
            expr(f"sum(if(sign > 0, {name}, -{name})) AS {name}")
            for name in _AMOUNT_COLUMNS
        ),
    )


def update_summary(
    store: TableStore,
    table_name: str,
    group_columns: Sequence[str],
    updates: DataFrame,
    baseline: DataFrame | None = None,
) -> None:
    """Apply ``updates``, one versioned contribution per order, to the summary ``table_name``.

    ``baseline`` holds the summary's initial contributions. Stale or already applied versions
    are ignored. The caller is responsible for publishing the store.
    """
    history = (
        store.read(APPLIED_VERSIONS_TABLE)
        if APPLIED_VERSIONS_TABLE in store
        else updates.filter("false")
    )
    if baseline is not None:
        history = history.unionByName(baseline, allowMissingColumns=True)
    deltas = checkpoint(
        compute_signed_changes(
            history, materialize(updates), "order_id", VERSION_COLUMNS
        )
    )
    totals = sum_signed_contributions(deltas, group_columns)
    if table_name in store:
        totals = add_totals(store.read(table_name), totals, group_columns)
    run_concurrently(
        store.spark,
        lambda: store.replace(table_name, totals.filter("orders > 0")),
        lambda: store.append(
            APPLIED_VERSIONS_TABLE,
            deltas.filter("sign > 0").drop("sign"),
            cluster_by="order_id",
        ),
    )


def maintain_monthly_kpis(fact: DataFrame, feed: DataFrame, target: str) -> DataFrame:
    """Apply ``feed`` to the summary of ``fact`` by order month and profit center at ``target``.

    The first run builds the summary. Later runs parse only new or extended exports and look up
    their orders in ``fact``, which must not change between runs. Returns the summary with each
    group's order count before the update.
    """
    spark = fact.sparkSession
    baseline = order_contributions(
        fact, date_key_to_month_start().alias("order_month"), "profit_center"
    )
    with exclusive_run(spark, target):
        store = TableStore(spark, target)
        if MONTHLY_KPIS_TABLE not in store:
            initial_totals = sum_signed_contributions(
                baseline.withColumn("sign", lit(1)), MONTHLY_GROUP_COLUMNS
            )
            store.marks["fill_price"], _ = run_concurrently(
                spark,
                lambda: changes.stored_median_price(fact),
                lambda: store.replace(MONTHLY_KPIS_TABLE, initial_totals),
            )
            store.publish()
        previous_counts = store.read(MONTHLY_KPIS_TABLE).selectExpr(
            *MONTHLY_GROUP_COLUMNS, "orders AS orders_before"
        )

        parsed_changes = changes.parse_changes(_get_unseen_exports(store, feed))
        latest_changes = changes.get_latest_changes(
            parsed_changes, store.marks["fill_price"]
        )
        order_month = expr("trunc(date(document_date), 'month') AS order_month")
        updates = order_contributions(
            latest_changes, *VERSION_COLUMNS, order_month, "profit_center"
        )
        update_summary(
            store, MONTHLY_KPIS_TABLE, MONTHLY_GROUP_COLUMNS, updates, baseline
        )
        store.publish()

    return join_null_safe(
        store.read(MONTHLY_KPIS_TABLE), previous_counts, MONTHLY_GROUP_COLUMNS
    ).selectExpr(
        *MONTHLY_GROUP_COLUMNS,
        "coalesce(orders_before, 0) AS orders_before",
        "orders",
        "delivered",
        NET_REVENUE_SQL,
    )


def _get_unseen_exports(store: TableStore, feed: DataFrame) -> DataFrame:
    """Record new or changed exports as seen and return the feed from the earliest one onward."""
    exports = feed.groupBy("exported_at").agg(
        expr("count(*) AS deliveries"),
        expr("sum(cast(xxhash64(change_no) AS decimal(20))) AS checksum"),
    )
    if SEEN_EXPORTS_TABLE in store:
        exports = exports.join(
            store.read(SEEN_EXPORTS_TABLE), exports.columns, "left_anti"
        )
    min_exported_at = (
        store.append(SEEN_EXPORTS_TABLE, exports).agg(F.min("exported_at")).first()[0]
    )
    return feed.filter(col("exported_at") >= moment(min_exported_at))
