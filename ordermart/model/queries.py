"""Entry points that run the cleaning and modelling steps on the tables in a data directory.

Steps that write tables take an ``output`` directory, which defaults to a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from ordermart.model import audits, changes, cleaning, history, star
from ordermart.schema import CUSTOMER, DIMENSIONS, PLANT, PRODUCT, VENDOR
from ordermart.session import run_concurrently, map_concurrently
from ordermart.sources.scratch import materialize
from ordermart.sources.store import publish_tables
from ordermart.sources.tables import Tables


def clean_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Deduplicate and repair the raw export, writing unparseable orders to ``quarantine``."""
    deduplicated = materialize(cleaning.first_rows(Tables(spark, data_dir).raw))
    orders = cleaning.get_valid_rows(deduplicated)
    published, fill_price = run_concurrently(
        spark,
        lambda: publish_tables(
            spark, output, quarantine=cleaning.get_quarantined_rows(deduplicated)
        ),
        lambda: cleaning.median_price(orders),
    )
    if strict:
        cleaning.require_empty_quarantine(published.read("quarantine"))
    return cleaning.repair_orders(orders, fill_price)


def approx_median_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned orders that had no price, imputed with a one-pass approximate median."""
    orders = cleaning.get_valid_orders(Tables(spark, data_dir).raw, ["order_id"])
    unpriced = orders.filter("unit_price_usd IS NULL")
    imputed = cleaning.repair_orders(
        unpriced, cleaning.approximate_median_price(orders)
    )
    return imputed.select("row_no", "order_id", "quantity", "unit_price_usd")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count everything that cleaning drops, repairs or imputes."""
    return audits.cleaning_audit(Tables(spark, data_dir).raw)


def dropped_export_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the dropped export rows with their reasons, writing the full rows to ``quarantine``."""
    dropped = audits.dropped_rows(Tables(spark, data_dir).raw)
    quarantined = publish_tables(spark, output, quarantine=dropped).read("quarantine")
    return cleaning.nullify_missing(quarantined).select(
        "row_no", "order_id", "first_row_no", "reason", "bad_value"
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rounded revenue column with the revenue measure for each month."""
    return audits.revenue_reconciliation(Tables(spark, data_dir).raw)


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, taking all attributes from each customer's first order."""
    return star.build_dimension(_load_orders(spark, data_dir), CUSTOMER)


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with description and category from a material's first order."""
    return star.build_dimension(_load_orders(spark, data_dir), PRODUCT)


def build_dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension, deriving each vendor's name from its id."""
    return star.build_dimension(_load_orders(spark, data_dir), VENDOR)


def build_dim_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plant dimension, deriving each plant's name from its code."""
    return star.build_dimension(_load_orders(spark, data_dir), PLANT)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension for the full years that cover every order and shipment."""
    return star.build_calendar_for_fact(Tables(spark, data_dir).fact)


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with calendar and dimension attributes, registered as ``star_view``."""
    tables = Tables(spark, data_dir)
    joined = star.star_view(tables.fact, *(tables.table(d.table) for d in DIMENSIONS))
    view = joined.select(
        *("order_id", "order_date", "year", "quarter_name", "month"),
        *("customer_id", "customer_name", "region", "country", "sales_segment"),
        *("material_code", "material_desc", "category", "product_line"),
        *("vendor_id", "vendor_name", "plant_code", "plant_name"),
        *("fulfillment_status", "quantity", "days_to_ship", "net_revenue"),
    )
    view.createOrReplaceTempView("star_view")
    return view


def latest_order_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each changed order's latest cleaned version; invalid changes go to ``quarantine``."""
    tables = Tables(spark, data_dir)
    parsed = changes.parse_changes(tables.feed)
    fill_price, _ = run_concurrently(
        spark,
        lambda: changes.stored_median_price(tables.fact),
        lambda: publish_tables(
            spark, output, quarantine=changes.get_invalid_changes(parsed)
        ),
    )
    version_counts = (
        cleaning.get_valid_rows(parsed)
        .groupBy("order_id")
        .agg(count_distinct("change_no").alias("versions"))
    )
    latest = changes.get_latest_changes(parsed, fill_price).join(
        version_counts, "order_id"
    )
    return latest.select(
        *(
            "order_id",
            "change_no",
            "changed_at",
            "versions",
            "document_date",
            "ship_date",
        ),
        *("customer_id", "material_code", "vendor_id", "plant_code", "profit_center"),
        *(
            "fulfillment_status",
            "currency",
            "quantity",
            "unit_price_usd",
            "discount_pct",
        ),
        *("days_to_ship", "sap_batch_id"),
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a full refresh: the orders it would add, remove or change."""
    tables = Tables(spark, data_dir)
    orders = cleaning.clean_orders(tables.raw, ["order_id", *audits.COMPARED_COLUMNS])
    return audits.refresh_diff(orders, tables.fact, tables.customers)


def surrogate_key_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stored surrogate keys to those a full refresh assigns, for migrating saved extracts."""
    tables = Tables(spark, data_dir)
    natural_ids = [dimension.natural_id for dimension in DIMENSIONS]
    orders = materialize(_load_orders(spark, data_dir).select("row_no", *natural_ids))
    new_keys = map_concurrently(
        spark, DIMENSIONS, lambda dimension: star.surrogate_keys(orders, dimension)
    )
    return audits.surrogate_key_remap(
        {d: tables.table(d.table) for d in DIMENSIONS}, new_keys
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each customer's region, country and segment."""
    return history.customer_history(_load_orders(spark, data_dir))


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each order in the change feed first reached each status."""
    return history.order_milestones(
        changes.status_changes(Tables(spark, data_dir).feed)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and their durations, flagging irregular ones."""
    return history.status_transitions(
        changes.status_changes(Tables(spark, data_dir).feed)
    )


def daily_status_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each status at the end of every day of the change feed."""
    tables = Tables(spark, data_dir)
    return history.daily_status_snapshot(
        changes.status_changes(tables.feed), tables.fact
    )


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_orders_without_price_fill(Tables(spark, data_dir).raw)
