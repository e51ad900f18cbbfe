"""Imputation of missing values in the export.

Rows dated on or after the cutoff are held out from training. Their predictions are returned
with the actual values, so imputation accuracy can be evaluated on every run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_diff,
    desc,
    exp,
    expr,
    lit,
    ln,
    lower,
    md5,
    to_date,
    trim,
    when,
)

from ordermart.functions.text import (
    is_present,
    null_if_missing,
    to_number,
    to_timestamp,
)
from ordermart.operators.dedup import first_per_key
from ordermart.operators.joins import lookup, lookup_all
from ordermart.operators.quantiles import medians
from ordermart.sources.scratch import materialize


def predict_prices(
    raw: DataFrame,
    cutoff: date,
    horizon_years: float = 10,
    max_annual_drift: float = 1.0,
) -> DataFrame:
    """Predict prices for rows without one and for priced rows dated on or after ``cutoff``.

    Log prices are detrended using the annual drift estimated within materials. Each row gets
    its material's median, which is robust to misplaced decimal points. Unseen materials fall
    back to the mean of the medians in their category, or overall. The drift up to the row's
    date is then added back.

    To limit the effect of outlier dates, drift is extrapolated at most ``horizon_years`` from
    the cutoff and changes the log price by at most ``max_annual_drift`` per year.
    """
    price = to_number("unit_price_usd")
    parsed_df = materialize(
        raw.select(
            "row_no",
            *(
                null_if_missing(name).alias(name)
                for name in ("material_code", "category")
            ),
            when(price > 0, price).alias("price"),
            is_present("unit_price_usd").alias("filled"),
            _days_since(cutoff).alias("days"),
        )
    ).selectExpr(
        "*",
        "coalesce(days >= 0, false) AS recent",
        f"coalesce(sign(days) * least(abs(days) / 365.25D, {horizon_years}), 0) AS years",
    )
    train_df = parsed_df.filter("price IS NOT NULL AND NOT recent")
    moments = (
        train_df.filter("material_code IS NOT NULL")
        .groupBy("material_code")
        .agg(
            expr("regr_sxy(ln(price), years) AS sxy"),
            expr("regr_sxx(ln(price), years) AS sxx"),
        )
    )
    slope = moments.selectExpr("sum(sxy) / (sum(sxx) + 1)").first()[0] or 0.0
    drift = max(-max_annual_drift, min(slope, max_annual_drift)) * col("years")

    detrended_df = train_df.withColumn("level", ln("price") - drift)
    median_levels = materialize(
        medians(detrended_df, ["material_code", "category"], "level")
    )
    material_levels = (
        median_levels.filter("material_code IS NOT NULL")
        .groupBy("material_code")
        .agg(expr("max_by(median, struct(n, category)) AS material_level"))
    )
    category_levels = (
        median_levels.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(expr("avg(median) AS category_level"))
    )
    scoring_df = parsed_df.filter("NOT filled OR (price IS NOT NULL AND recent)")
    base_log_price = coalesce(
        "material_level", "category_level", median_levels.agg(avg("median")).scalar()
    )
    lookup_tables = [
        (material_levels, ["material_code"]),
        (materialize(category_levels), ["category"]),
    ]
    return lookup_all(scoring_df, lookup_tables, spread_by="row_no").select(
        "row_no",
        expr("price AS actual_price"),
        exp(base_log_price + drift).alias("predicted_price"),
    )


def predict_categories(raw: DataFrame, cutoff: date) -> DataFrame:
    """Predict categories for rows without one and for rows dated on or after ``cutoff``.

    Uses a decision list (Yarowsky, 1994). Each token and the full description are features that
    map to their most frequent category, and the most reliable matching rule is applied. If no
    rule matches, the most frequent category overall is used. Rows without a description are
    skipped.
    """
    parsed_df = materialize(
        raw.filter(is_present("material_desc")).select(
            "row_no",
            lower(trim("material_desc")).alias("text"),
            null_if_missing("category").alias("category"),
            coalesce(_days_since(cutoff) >= 0, lit(False)).alias("recent"),
        )
    )
    train_counts = (
        parsed_df.filter("category IS NOT NULL AND NOT recent")
        .groupBy("text", "category")
        .count()
    )
    feature_counts = (
        _add_text_features(train_counts)
        .groupBy("clue", "category")
        .agg(expr("sum(count) AS n"))
    )
    rules = feature_counts.groupBy("clue").agg(
        expr("min_by(category, struct(-n, category)) AS suggestion"),
        expr("max(n) / (sum(n) + 1) AS reliability"),
    )

    scoring_df = parsed_df.filter("category IS NULL OR recent").withColumn(
        "text_id", md5("text")
    )
    features = _add_text_features(scoring_df.select("text_id", "text").distinct())
    candidate_rules = lookup(features, rules, ["clue"], spread_by="text_id")
    best_rules = first_per_key(
        candidate_rules, ["text_id"], [desc("reliability"), "suggestion"]
    )
    category_counts = train_counts.groupBy("category").agg(expr("sum(count) AS n"))
    default_category = category_counts.selectExpr(
        "min_by(category, struct(-n, category))"
    ).scalar()
    predictions = materialize(best_rules.select("text_id", "suggestion"))
    return lookup(scoring_df, predictions, ["text_id"], spread_by="row_no").select(
        "row_no",
        expr("category AS actual_category"),
        coalesce("suggestion", default_category).alias("predicted_category"),
    )


def _add_text_features(df: DataFrame) -> DataFrame:
    tokens_sql = r"regexp_extract_all(text, r'[\p{L}\p{M}]++|\p{N}++', 0)"
    feature = expr(f"explode(array_union({tokens_sql}, array('=' || text)))")
    return df.withColumn("clue", feature).drop("text")


def _days_since(cutoff: date) -> Column:
    return date_diff(to_date(to_timestamp("document_date")), lit(cutoff))
