"""Tests for reports and report behaviour not covered by the SQL definitions."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, xxhash64

from ordermart.functions.text import MISSING_TOKENS
from ordermart.model import cleaning, star
from ordermart.model import queries as model_queries
from ordermart.reports import estimates, products, queries, revenue, vendors
from ordermart.sources.tables import Tables
from tests.builders import fact, make_sales, values, write_data_folder
from tests.comparison import assert_same_rows


def make_yearly_revenue_rows(**revenue_by_year):
    return [
        {"order_date_key": int(year[1:]) * 10000 + 101, "unit_price_usd": float(amount)}
        for year, amount in revenue_by_year.items()
    ]


def test_quarterly_growth_is_sorted_and_registered_as_view(spark, tmp_path):
    rows = make_sales(
        *make_yearly_revenue_rows(
            y2026=1, y2024=5_441_209, y2022=4_823_441, y2023=5_102_873
        )
    )
    report_df = queries.yoy_revenue_by_quarter(
        spark, write_data_folder(tmp_path, dw_fact_sales=rows)
    )
    growth = [(row.year, row.yoy_growth_pct) for row in report_df.collect()]
    assert growth == [(2022, None), (2023, 5.8), (2024, 6.6), (2026, None)]
    assert values(spark.sql("SELECT * FROM yoy_revenue_analysis")) == values(report_df)


def test_yoy_growth_is_null_when_prior_year_nets_to_zero(spark):
    offsetting_rows = [{"unit_price_usd": price} for price in (0.1, 0.2, -0.3)]
    measures_df = revenue.yearly_measures(
        fact(spark, *offsetting_rows, *make_yearly_revenue_rows(y2023=5)), ["currency"]
    )
    assert values(measures_df, "year", "yoy_growth") == [(2022, None), (2023, None)]


def test_abc_class_upper_bounds_are_exclusive(spark):
    prices = [0.7, 0.1, 0.075, 0.075, 0.05]
    orders = [
        {"product_key": key, "unit_price_usd": price}
        for key, price in enumerate(prices)
    ]
    classes = values(
        products.abc_classes(fact(spark, *orders)), "product_key", "abc_class"
    )
    assert "".join(abc_class for _, abc_class in classes) == "AABBC"


def test_star_view_supports_ship_date_as_calendar_key(spark):
    fact_df = fact(spark, {"order_date_key": 20221230, "ship_date_key": 20230102})
    view_df = star.star_view(fact_df, calendar_key="ship_date_key")
    assert values(view_df, "order_date", "year", "quarter_name") == [
        (date(2022, 12, 30), 2023, "Q1")
    ]


def test_calendar_has_one_row_per_day(spark):
    assert (
        star.build_calendar(spark, date(2022, 1, 1), date(2025, 12, 31)).count() == 1461
    )


@pytest.mark.parametrize("large", [False, True])
def test_adjusted_lead_time_matches_pandas_backfitting(
    spark, awkward_data, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    iterations = 3 if large else 10
    fact_df = Tables(spark, awkward_data).fact
    orders_pdf = fact_df.toPandas().dropna(subset=["vendor_key", "plant_key"])
    days = orders_pdf.days_to_ship
    plant_month = [orders_pdf.plant_key, orders_pdf.order_date_key // 100]
    centred_days = days - days.mean()
    vendor_effect = 0
    for _ in range(iterations):
        plant_month_effect = (
            (centred_days - vendor_effect).groupby(plant_month).transform("mean")
        )
        vendor_effect = (
            (centred_days - plant_month_effect)
            .groupby(orders_pdf.vendor_key)
            .transform("mean")
        )
    expected = [
        (
            int(key),
            len(group),
            float(group.mean()),
            float(days.mean() + vendor_effect[group.index[0]]),
        )
        for key, group in days.groupby(orders_pdf.vendor_key)
    ]
    assert_same_rows(
        vendors.adjusted_lead_time(fact_df, iterations).collect(), expected
    )


def test_approximate_median_is_within_rank_error(spark, medium_data):
    orders_df = cleaning.get_valid_rows(
        cleaning.first_rows(Tables(spark, medium_data).raw)
    )
    prices = (
        orders_df.select("row_no", "unit_price_usd")
        .toPandas()
        .set_index("row_no")
        .unit_price_usd
    )
    imputed_pdf = model_queries.approx_median_price_fill(spark, medium_data).toPandas()
    (estimate,) = set(imputed_pdf.unit_price_usd)
    non_null_prices = prices.dropna().abs()
    assert sorted(imputed_pdf.row_no) == sorted(prices.index[prices.isna()])
    assert (
        max((non_null_prices < estimate).mean(), (non_null_prices > estimate).mean())
        <= 0.501
    )


def test_approx_customer_counts_are_within_tolerance_and_order_counts_exact(
    spark, medium_data
):
    tables = Tables(spark, medium_data)
    customer_orders_df = tables.fact.dropna(subset="customer_key")
    joined_df = customer_orders_df.join(tables.customers, "customer_key", "left")
    customers_by_group = {}
    for region, date_key, customer_key in values(
        joined_df, "region", "order_date_key", "customer_key"
    ):
        for period in (
            f"{date_key // 10000}-{date_key // 100 % 100:02}",
            str(date_key // 10000),
            "all",
        ):
            customers_by_group.setdefault((region, period), []).append(customer_key)
    rows = queries.approx_distinct_customers(spark, medium_data).collect()
    assert {row[:2]: row.orders for row in rows} == {
        group: len(keys) for group, keys in customers_by_group.items()
    }
    for row in rows:
        assert row.customers == pytest.approx(
            len(set(customers_by_group[row[:2]])), rel=0.05, abs=2
        )


def test_order_value_quantiles_are_within_rank_error(spark):
    orders_df = spark.range(0, 60_000, numPartitions=7).selectExpr(
        "string(id) AS order_id",
        "nullif(id % 2, 0) AS product_key",
        "20220101 AS order_date_key",
        "id * 7919 % 60000 AS quantity",
        "1d AS unit_price_usd",
        "double(NULL) AS discount_pct",
    )
    products_df = spark.sql("SELECT 1L AS product_key, 'Parts' AS category")
    rows = values(estimates.order_value_quantiles(orders_df, products_df))
    assert [row[:3] for row in rows] == [("Parts", 2022, 30_000), (None, 2022, 30_000)]
    for row in rows:
        assert np.array(row[3:]) / 60_000 == pytest.approx([0.5, 0.9, 0.99], abs=0.002)


def test_frequent_keys_match_exact_counts_above_threshold(spark, medium_data):
    raw_rows = Tables(spark, medium_data).raw.select(*estimates.ID_COLUMNS).collect()
    counts = Counter(
        (column, value) for row in raw_rows for column, value in row.asDict().items()
    )
    expected = [
        (column, value, count)
        for (column, value), count in counts.items()
        if count > 0.002 * len(raw_rows) and value not in (None, *MISSING_TOKENS)
    ]
    assert values(queries.approx_frequent_keys(spark, medium_data)) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
def test_audit_sample_selects_lowest_hashes_per_stratum(spark, medium_data):
    fact_df = Tables(spark, medium_data).fact
    hashed_df = fact_df.select(
        xxhash64(lit(7), "order_id"), "order_id", "plant_key", "order_date_key"
    )
    strata = {}
    for _, order_id, plant_key, date_key in values(hashed_df):
        strata.setdefault((plant_key, date_key // 10000), []).append(order_id)
    expected = [
        (order_id, *stratum, len(ids), len(ids) / math.ceil(len(ids) / 100))
        for stratum, ids in strata.items()
        for order_id in ids[: math.ceil(len(ids) / 100)]
    ]
    assert_same_rows(
        estimates.audit_sample(fact_df.repartition(5), seed=7).collect(), expected
    )


def test_audit_sample_is_representative_of_fact_table(spark, medium_data):
    orders_pdf = Tables(spark, medium_data).fact.toPandas().set_index("order_id")
    weights = (
        queries.order_audit_sample(spark, medium_data)
        .toPandas()
        .set_index("order_id")
        .weight
    )
    indicators_pdf = pd.DataFrame(
        {
            "delivered": orders_pdf.fulfillment_status == "Delivered",
            "first_half": orders_pdf.order_date_key % 10000 < 700,
        }
    )
    weighted_means = indicators_pdf.loc[weights.index].mul(weights, axis=0).sum() / len(
        orders_pdf
    )
    assert weights.sum() == pytest.approx(len(orders_pdf))
    assert (
        (weighted_means - indicators_pdf.mean()).abs() <= 3 / math.sqrt(len(weights))
    ).all()


def test_demand_patterns_match_hand_computed_values(spark):
    monthly_units_by_product = {
        1: {4: 9, 5: 10, 6: 11},
        2: {4: 1, 5: 1, 6: 10},
        3: {1: 5, 3: 5, 6: 5},
        4: {1: 1, 2: 1, 3: 10},
        5: {6: 7},
    }
    rows = (
        {
            "product_key": key,
            "order_date_key": 20220001 + 100 * month,
            "quantity": units,
        }
        for key, monthly_units in monthly_units_by_product.items()
        for month, units in monthly_units.items()
    )
    cancelled_order = {"product_key": 5, "fulfillment_status": "Cancelled"}
    assert values(products.demand_patterns(fact(spark, *rows, cancelled_order))) == [
        (1, 30, 3, 1.0, 0.006666667, "smooth"),
        (2, 12, 3, 1.0, 1.125, "erratic"),
        (3, 15, 3, 2.0, 0.0, "intermittent"),
        (4, 12, 3, 2.0, 1.125, "lumpy"),
        (5, 7, 1, 1.0, None, "insufficient_history"),
    ]
