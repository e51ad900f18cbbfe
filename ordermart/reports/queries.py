"""Entry points that run business reports on a data directory or a published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermart.functions.dates import date_key_to_month_start
from ordermart.model.cleaning import clean_orders
from ordermart.model.star import with_dimension_attributes
from ordermart.reports import customers, estimates, plants, products, revenue, vendors
from ordermart.sources.store import publish_tables
from ordermart.sources.tables import Tables

DASHBOARD_FILTERS = ("region", "sales_segment", "category")


def yoy_revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per quarter and its yearly growth, also as the view ``yoy_revenue_analysis``."""
    quarterly = revenue.quarterly_growth(
        Tables(spark, data_dir).fact, date_key_to_month_start()
    )
    report = quarterly.drop("orders", "fulfillment_rate")
    report.createOrReplaceTempView("yoy_revenue_analysis")
    return report


def export_to_yoy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly growth report from the raw export, without a stored warehouse."""
    orders = clean_orders(Tables(spark, data_dir).raw, ["fulfillment_status"])
    return revenue.quarterly_growth(orders, col("document_date"))


def fulfillment_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders delivered in each customer region."""
    tables = Tables(spark, data_dir)
    return revenue.fulfillment_by_region(tables.fact, tables.customers)


def dashboard_measures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the yearly measures for every combination of dashboard filters."""
    tables = Tables(spark, data_dir)
    enriched_orders = with_dimension_attributes(
        tables.fact,
        tables.customers.select("customer_key", "region", "sales_segment"),
        tables.products.select("product_key", "category"),
    )
    cube = revenue.yearly_measures(enriched_orders, DASHBOARD_FILTERS, subtotals=True)
    return publish_tables(spark, output, dashboard_measures=cube).read(
        "dashboard_measures"
    )


def revenue_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per region with YTD, prior-year YTD and trailing 12-month totals."""
    tables = Tables(spark, data_dir)
    return revenue.running_totals(tables.fact, tables.customers)


def profit_center_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and net revenue per profit center and year, split by fulfillment status."""
    return revenue.profit_center_revenue(Tables(spark, data_dir).fact)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's revenue, order count, average order value and order date range."""
    tables = Tables(spark, data_dir)
    return customers.lifetime_value(tables.fact, tables.customers)


def customer_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative value per cohort (the customer's first order quarter)."""
    return customers.cohort_value(Tables(spark, data_dir).fact)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and revenue."""
    return customers.rfm_scores(Tables(spark, data_dir).fact)


def product_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth to identify growing and declining products."""
    tables = Tables(spark, data_dir)
    return products.yoy_growth(tables.fact, tables.products)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and year."""
    tables = Tables(spark, data_dir)
    return products.top_by_category(tables.fact, tables.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative share."""
    return products.abc_classes(Tables(spark, data_dir).fact)


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into volume, price, new and lost products."""
    tables = Tables(spark, data_dir)
    return products.price_volume_bridge(tables.fact, tables.products)


def product_demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify product demand as smooth, erratic, intermittent or lumpy for inventory planning."""
    return products.demand_patterns(Tables(spark, data_dir).fact)


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's volume, revenue, delivery rate, return rate and shipping speed."""
    tables = Tables(spark, data_dir)
    return vendors.scorecard(tables.fact, tables.vendors)


def product_vendor_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supply risk as each product's dependence on a single vendor."""
    return vendors.product_dependence(Tables(spark, data_dir).fact)


def vendor_supply_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vendors that can substitute for one another, including isolated vendors."""
    tables = Tables(spark, data_dir)
    return vendors.supply_groups(tables.fact, tables.products, tables.vendors)


def vendor_adjusted_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's shipping delay, controlling for plant and month effects."""
    return vendors.adjusted_lead_time(Tables(spark, data_dir).fact)


def plant_shipping_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, 90th percentile and maximum days to ship per plant and year."""
    tables = Tables(spark, data_dir)
    return plants.shipping_times(tables.fact, tables.plants)


def daily_plant_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's end-of-day backlog of unshipped orders and units."""
    return plants.daily_backlog(Tables(spark, data_dir).fact)


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly sketches and estimate customers per region by month, year and overall."""
    tables = Tables(spark, data_dir)
    sketches = estimates.customer_sketches(tables.fact, tables.customers)
    store = publish_tables(spark, output, customer_sketches=sketches)
    return estimates.active_customers(store.read("customer_sketches"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per category and year."""
    tables = Tables(spark, data_dir)
    return estimates.order_value_quantiles(tables.fact, tables.products)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customer, material and vendor ids in the export."""
    return estimates.frequent_values(Tables(spark, data_dir).raw)


def order_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 1% audit sample of orders, stratified by plant and year."""
    return estimates.audit_sample(Tables(spark, data_dir).fact, seed=seed)
