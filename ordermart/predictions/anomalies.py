"""Anomaly scoring of orders relative to their product and customer."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from ordermart.operators.joins import lookup
from ordermart.operators.windows import row_number, apply_split_window
from ordermart.session import run_concurrently
from ordermart.sources.scratch import checkpoint, materialize

# A signed log transform gives a tenfold error the same weight for small and large values.
FEATURES = {
    "quantity": "asinh(quantity)",
    "price": "asinh(abs(unit_price_usd))",
    "discount": "asinh(10 * discount_pct)",
    "shipping": "asinh(date_diff(date(ship_date), date(document_date)))",
}

_ID_COLUMNS = ("row_no", "order_id", "customer_id", "material_code")

# Keeps variances positive and the covariance matrix invertible when a feature is constant.
_EPSILON = 1e-6


def anomaly_scores(orders: DataFrame) -> DataFrame:
    """Score and rank parseable, unrepaired orders; ``anomaly_rank`` 1 is the most anomalous.

    Each feature is converted to a z-score against the product's other orders and then the
    customer's. ``score`` is the Mahalanobis distance of the four z-scores, so it detects rare
    combinations even when no single value is an outlier. ``main_reason`` names the feature with
    the largest absolute z-score. Missing values get a z-score of zero.
    """
    features = orders.selectExpr(
        *_ID_COLUMNS, *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )
    z_scores = checkpoint(features)
    for key in ("material_code", "customer_id"):
        z_scores = checkpoint(_standardize_by_group(z_scores, key))
    z_scores = z_scores.fillna(0.0, list(FEATURES))

    magnitudes_sql = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS name)" for name in FEATURES
    )
    scored = z_scores.select(
        *_ID_COLUMNS,
        F.round(_mahalanobis_distance(z_scores), 6).alias("score"),
        expr(f"greatest({magnitudes_sql}).name AS main_reason"),
        *(expr(f"{name} AS {name}_surprise") for name in FEATURES),
    ).withColumn("descending", -col("score"))
    ranked = apply_split_window(
        scored, [], ["descending", "row_no"], anomaly_rank=row_number()
    )
    return ranked.drop("descending")


def _mahalanobis_distance(z_scores: DataFrame) -> Column:
    """Return the Mahalanobis distance of each row's z-scores from the origin."""
    pairs = list(product(FEATURES, repeat=2))
    moments = z_scores.selectExpr(
        *(f"coalesce(avg({a} * {b}), 0)" for a, b in pairs)
    ).first()
    covariance = np.reshape(list(moments), (len(FEATURES), -1)) + _EPSILON * np.eye(
        len(FEATURES)
    )
    weights = np.linalg.inv(covariance).flat
    terms = (f"{weight:.17e} * {a} * {b}" for weight, (a, b) in zip(weights, pairs))
    return expr(f"sqrt(greatest({' + '.join(terms)}, 0))")


def _standardize_by_group(df: DataFrame, key: str) -> DataFrame:
    """Replace each feature with its leave-one-out z-score within its ``key`` group."""
    aggregates = (
        expr(
            f"struct(count({c}) AS n, sum({c}) AS total, var_pop({c}) AS spread) AS of_{c}"
        )
        for c in FEATURES
    )
    group_stats, global_stats = run_concurrently(
        df.sparkSession,
        lambda: materialize(df.filter(isnotnull(key)).groupBy(key).agg(*aggregates)),
        df.selectExpr(*(f"struct(avg({c}), var_pop({c}))" for c in FEATURES)).first,
    )
    pooled_variance_sql = (
        "try_divide(sum({0}.n * {0}.spread), sum(greatest({0}.n - 1, 0)))"
    )
    within_variances = group_stats.selectExpr(
        *(pooled_variance_sql.format(f"of_{c}") for c in FEATURES)
    ).first()
    z_scores = {
        feature: _z_score(feature, mean or 0, variance or 0, within_variance)
        for feature, (mean, variance), within_variance in zip(
            FEATURES, global_stats, within_variances
        )
    }
    return (
        lookup(df, group_stats, [key], spread_by="row_no")
        .withColumns(z_scores)
        .select(df.columns)
    )


def _z_score(
    feature: str, mean: float, variance: float, within_variance: float | None
) -> Column:
    """Return a row's leave-one-out z-score under a one-way random-effects model.

    The group's other rows shift the expected value from the global mean toward their own mean
    and reduce its uncertainty. A row with a null key or no other rows in its group is scored
    against the whole table.
    """
    within_variance = max(
        variance if within_variance is None else within_variance, _EPSILON
    )
    prior_weight = within_variance / max(variance - within_variance, _EPSILON)
    count_sql = f"(coalesce(of_{feature}.n - 1, 0) + {prior_weight:.17e})"
    sum_sql = (
        f"(coalesce(of_{feature}.total - {feature}, 0) + {prior_weight * mean:.17e})"
    )
    return expr(
        f"({feature} - {sum_sql} / {count_sql}) / sqrt({within_variance:.17e} * (1 + 1 / {count_sql}))"
    )
