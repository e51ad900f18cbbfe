"""Tests for model accuracy on held-out rows and for data leakage from those rows."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr, median

from ordermart.model.cleaning import first_rows, get_valid_rows
from ordermart.predictions import (
    anomalies,
    demand,
    missing_values,
    orders,
    queries,
    segments,
)
from ordermart.predictions.queries import EXPORT_CUTOFF, WAREHOUSE_CUTOFF
from ordermart.sources.tables import Tables
from tests.builders import export, fact, values


def perturb_outcomes(df, condition, **outcomes):
    """Overwrite outcome columns in rows matching ``condition`` to test for target leakage."""
    return df.withColumns(
        {c: expr(f"if({condition}, {v}, {c})") for c, v in outcomes.items()}
    )


def assert_same_predictions(expected_pdf, actual_df, key, column):
    assert dict(values(actual_df, key, column)) == pytest.approx(
        dict(zip(expected_pdf[key], expected_pdf[column]))
    )


def test_days_to_ship_model_beats_median_baseline_without_leakage(spark, medium_data):
    tables = Tables(spark, medium_data)
    scored_pdf = queries.predict_days_to_ship(spark, medium_data).toPandas()
    median_days = (
        tables.fact.where("order_date_key < 20220101")
        .agg(median("days_to_ship"))
        .first()[0]
    )
    assert len(scored_pdf) == tables.fact.where("order_date_key >= 20220101").count()
    assert (scored_pdf.predicted_days >= 0).all()
    mae = (scored_pdf.actual_days - scored_pdf.predicted_days).abs().mean()
    assert mae <= 0.85 * (scored_pdf.actual_days - median_days).abs().mean()

    outcomes = {
        "days_to_ship": 50,
        "ship_date_key": 20300101,
        "fulfillment_status": "'Pending'",
    }
    perturbed_df = perturb_outcomes(
        tables.fact, "order_date_key >= 20220101", **outcomes
    )
    rescored_df = orders.predict_days_to_ship(
        perturbed_df, tables.customers, tables.products, WAREHOUSE_CUTOFF
    )
    assert_same_predictions(scored_pdf, rescored_df, "order_id", "predicted_days")


def test_return_model_meets_auc_and_calibration_thresholds_without_leakage(
    spark, medium_data
):
    tables = Tables(spark, medium_data)
    scored_pdf = queries.predict_order_return(spark, medium_data).toPandas()
    num_returns = scored_pdf.returned.sum()
    mean_rank = scored_pdf.return_probability.rank()[scored_pdf.returned].mean()
    assert (mean_rank - (num_returns + 1) / 2) / (len(scored_pdf) - num_returns) >= 0.65
    assert 1 / 1.5 <= scored_pdf.return_probability.sum() / num_returns <= 1.5

    perturbed_df = perturb_outcomes(
        tables.fact,
        "order_date_key >= 20220101 AND fulfillment_status = 'Delivered'",
        fulfillment_status="'Returned'",
    )
    rescored_df = orders.predict_returns(
        perturbed_df, tables.customers, tables.products, WAREHOUSE_CUTOFF
    )
    assert_same_predictions(scored_pdf, rescored_df, "order_id", "return_probability")


@pytest.mark.parametrize(
    "predict", [orders.predict_days_to_ship, orders.predict_returns]
)
def test_order_models_handle_one_or_zero_training_rows(spark, empty_data, predict):
    tables = Tables(spark, empty_data)
    fact_df = fact(spark, {"order_date_key": 20210101}, {"vendor_key": None})
    predictions = [
        predict(fact_df, tables.customers, tables.products, cutoff).first()[2]
        for cutoff in (WAREHOUSE_CUTOFF, date(2000, 1, 1))
    ]
    assert predictions == [pytest.approx(0), None]


def test_category_forecast_beats_prior_year_baseline_without_leakage(
    spark, medium_data
):
    tables = Tables(spark, medium_data)
    forecast_df = queries.forecast_category_orders(spark, medium_data)
    prior_year_df = queries.forecast_category_orders(
        spark, medium_data, date(2021, 1, 1)
    )
    actual, predicted = np.array([row[2:] for row in values(forecast_df)]).T
    baseline = np.array([row[2] for row in values(prior_year_df)])
    assert np.abs(actual - predicted).sum() <= 0.9 * np.abs(actual - baseline).sum()

    train_df = tables.fact.where("order_date_key < 20220101")
    rescored_df = demand.forecast_category_orders(
        train_df, tables.products, WAREHOUSE_CUTOFF
    )
    assert [row[3] for row in values(rescored_df)] == pytest.approx(list(predicted))


def test_customer_value_model_ranks_customers_without_leakage(spark, medium_data):
    tables = Tables(spark, medium_data)
    scored_pdf = queries.predict_customer_value(spark, medium_data).toPandas()
    assert (scored_pdf.predicted_revenue >= 0).all()
    assert (
        scored_pdf.predicted_revenue.rank().corr(scored_pdf.actual_revenue.rank())
        >= 0.33
    )
    assert (
        1 / 1.5
        <= scored_pdf.predicted_revenue.sum() / scored_pdf.actual_revenue.sum()
        <= 1.5
    )

    train_df = tables.fact.where("order_date_key < 20220101")
    rescored_df = demand.predict_customer_value(
        train_df, tables.customers, WAREHOUSE_CUTOFF
    )
    assert_same_predictions(
        scored_pdf, rescored_df, "customer_key", "predicted_revenue"
    )


def test_segments_have_low_inertia_and_assign_customers_to_nearest_centroid(
    spark, medium_data
):
    customers_pdf = queries.customer_segments(spark, medium_data).toPandas()
    features = np.log1p(
        customers_pdf[["recency_days", "orders", "revenue"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers_pdf.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), customers_pdf.segment - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.revenue.is_monotonic_decreasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.38 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_outlier_customers_get_separate_segments(spark, kinds):
    prices = [1.0] * 300 + [1.01, 1.02, 50.0, 9000.0][: kinds - 1]
    fact_df = fact(
        spark, *({"customer_key": k, "unit_price_usd": p} for k, p in enumerate(prices))
    )
    assert set(values(segments.customer_segments(fact_df), "segment")) == set(
        range(1, kinds + 1)
    )


def test_price_imputation_meets_error_threshold_without_leakage(spark, medium_data):
    scored_pdf = queries.predict_missing_prices(spark, medium_data).toPandas()
    assert (scored_pdf.predicted_price > 0).all()
    assert (
        scored_pdf.predicted_price / scored_pdf.actual_price - 1
    ).abs().median() <= 0.15

    holdout_condition = f"row_no IN {tuple(scored_pdf.row_no[scored_pdf.actual_price.notna()].tolist())}"
    perturbed_df = perturb_outcomes(
        Tables(spark, medium_data).raw, holdout_condition, unit_price_usd="'7'"
    )
    rescored_df = missing_values.predict_prices(perturbed_df, EXPORT_CUTOFF)
    assert_same_predictions(scored_pdf, rescored_df, "row_no", "predicted_price")


def test_category_imputation_meets_accuracy_threshold(spark, medium_data):
    scored_pdf = queries.predict_missing_categories(spark, medium_data).toPandas()
    holdout_pdf = scored_pdf.dropna(subset="actual_category")
    assert scored_pdf.predicted_category.notna().all()
    assert (holdout_pdf.actual_category == holdout_pdf.predicted_category).mean() >= 0.8


def test_category_imputation_uses_full_descriptions_and_only_training_rows(spark):
    raw_df = export(
        spark,
        *[{"material_desc": "Steel bolt", "category": "Fasteners"}] * 3,
        *[{"material_desc": "Steel valve", "category": "Hydraulics"}] * 2,
        {
            "material_desc": " STEEL VALVE ",
            "category": "Secret",
            "document_date": "2025-01-01",
        },
        {"material_desc": "steel " * 5000 + "valve", "category": "N/A"},
        {"material_desc": "?", "category": None},
        {"material_desc": None, "category": None},
    )
    assert values(missing_values.predict_categories(raw_df, EXPORT_CUTOFF)) == [
        (6, "Secret", "Hydraulics"),
        (7, None, "Hydraulics"),
        (8, None, "Fasteners"),
    ]


def test_anomaly_scores_are_relative_to_product_and_customer(spark):
    rng = np.random.default_rng(0)

    def make_order(customer, material):
        return {
            "customer_id": f"C{customer}",
            "material_code": f"M{material}",
            "unit_price_usd": f"{4**material * rng.uniform(9, 11):.2f}",
            "quantity": f"{3**customer * rng.uniform(8, 12):.0f}",
            "discount_pct": f"{rng.uniform(0.04, 0.06):.3f}",
            "ship_date": f"2023-01-{rng.integers(13, 16)}",
        }

    # The injected price and quantity outliers would be normal for another product or customer.
    outliers = {
        "price": {**make_order(0, 0), "unit_price_usd": "160"},
        "quantity": {**make_order(0, 1), "quantity": "90"},
        "discount": {**make_order(1, 2), "discount_pct": "0.6"},
        "shipping": {**make_order(2, 3), "ship_date": "2023-06-01"},
    }
    normal_orders = [
        make_order(customer, material) for customer in range(5) for material in range(5)
    ] * 12
    unpriced_order = {**make_order(3, 3), "unit_price_usd": None, "material_code": None}
    outlier_orders = [{**row, "order_id": reason} for reason, row in outliers.items()]
    raw_df = export(spark, *outlier_orders, *normal_orders, unpriced_order)

    ranked_df = anomalies.anomaly_scores(get_valid_rows(first_rows(raw_df)))
    rows = values(ranked_df, "anomaly_rank", "order_id", "main_reason")

    assert [row[0] for row in rows] == list(range(1, raw_df.count() + 1))
    assert {row[1:] for row in rows[:4]} == {(reason, reason) for reason in outliers}


@pytest.mark.parametrize(
    ("query", "cutoff"),
    [
        (queries.predict_days_to_ship, WAREHOUSE_CUTOFF),
        (queries.predict_order_return, WAREHOUSE_CUTOFF),
        (queries.forecast_category_orders, date(2019, 6, 1)),
        (queries.predict_customer_value, date(2019, 6, 1)),
        (queries.predict_missing_prices, date(2024, 1, 1)),
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_predictions_are_finite_on_edge_case_rows(spark, awkward_data, query, cutoff):
    predictions = query(spark, awkward_data, cutoff).toPandas().iloc[:, -1]
    assert (
        len(predictions) and np.isfinite(predictions).all() and (predictions >= 0).all()
    )
