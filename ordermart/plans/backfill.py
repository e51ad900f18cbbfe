"""Backfill the months covered by an export, preserving the rest of the warehouse's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermart.functions.dates import (
    date_key,
    date_key_to_month_start,
    date_key_to_year_month,
)
from ordermart.functions.measures import total_net_revenue
from ordermart.functions.text import MissingTokens
from ordermart.model import cleaning
from ordermart.model.star import build_fact
from ordermart.plans.incremental import insert_new_members
from ordermart.schema import FACT_TABLE
from ordermart.session import run_concurrently
from ordermart.sources.lock import exclusive_run
from ordermart.sources.scratch import materialize
from ordermart.sources.warehouse import Warehouse, order_months

QUARANTINE_TABLE = "backfill_quarantine"


def replace_export_months(
    raw: DataFrame,
    target: str,
    namespace: str | None = None,
    missing_tokens: MissingTokens | None = None,
) -> DataFrame:
    """Overwrite each fact table month for which the export has at least one valid order.

    Existing dimension members keep their surrogate keys, and other months' files are untouched.
    Unparseable orders are written to ``backfill_quarantine``. ``missing_tokens`` defaults to the
    warehouse's setting. Returns one row per month of the updated fact table, with its action
    (``kept``, ``replaced`` or ``added``), row counts and net revenue.
    """
    spark = raw.sparkSession
    with exclusive_run(spark, target):
        warehouse = Warehouse(spark, target, namespace)
        fact_before = warehouse.table(FACT_TABLE)
        missing_tokens = (
            warehouse.missing_tokens if missing_tokens is None else missing_tokens
        )
        deduplicated = materialize(cleaning.first_rows(raw, missing_tokens))
        valid_orders = cleaning.get_valid_rows(deduplicated)
        median_price, key_maps, months, _ = run_concurrently(
            spark,
            lambda: cleaning.median_price(valid_orders),
            lambda: insert_new_members(
                warehouse, cleaning.repair_orders(valid_orders, None), "row_no"
            ),
            lambda: order_months(
                valid_orders.withColumn("order_date_key", date_key("document_date"))
            ),
            lambda: warehouse.replace(
                QUARANTINE_TABLE, cleaning.get_quarantined_rows(deduplicated)
            ),
        )
        fact = build_fact(
            cleaning.repair_orders(valid_orders, median_price), key_maps, by_month=True
        )
        warehouse.replace_months(fact, months, by_month=True)
        warehouse.publish()

    month = date_key_to_month_start().alias("order_month")
    stats_before = fact_before.groupBy(month).agg(expr("count(*) AS rows_before"))
    stats_after = (
        warehouse.table(FACT_TABLE)
        .groupBy(month, date_key_to_year_month().isin(months).alias("loaded"))
        .agg(expr("count(*) AS rows_after"), total_net_revenue().alias("net_revenue"))
    )
    return stats_after.join(stats_before, "order_month", "left").selectExpr(
        "order_month",
        "CASE WHEN NOT loaded THEN 'kept' WHEN rows_before > 0 THEN 'replaced' ELSE 'added' END"
        " AS action",
        "coalesce(rows_before, 0) AS rows_before",
        "rows_after",
        "net_revenue",
    )
