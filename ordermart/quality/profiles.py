"""Data profiling for the raw export and change feed: size, column statistics and conflicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from ordermart.functions.dates import hours_between
from ordermart.functions.text import (
    MissingTokens,
    is_present,
    null_if_missing,
    to_number,
    to_timestamp,
)
from ordermart.model.cleaning import nullify_missing, first_rows, get_valid_rows
from ordermart.operators.dedup import mark_duplicates
from ordermart.operators.joins import lookup
from ordermart.schema import DIMENSIONS, EXPORT_COLUMNS
from ordermart.sources.scratch import materialize


def profile_extract(raw: DataFrame) -> DataFrame:
    """Return the export's ``row_count`` and ``col_count``, excluding the ``row_no`` column."""
    col_count = len([name for name in raw.columns if name != "row_no"])
    return raw.selectExpr("count(*) AS row_count", f"{col_count} AS col_count")


def column_profile(
    raw: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Profile each column: missing, distinct and parseable counts, length range and mode.

    Values are aggregated first, so each distinct value is shuffled and parsed only once.
    """
    unpivoted = raw.unpivot([], list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(count("*").alias("n"))
    # Add a zero-count row per column so that every column is listed even if the export is empty.
    column_names = raw.sparkSession.range(1).select(explode(lit(list(columns))))
    parsed = value_counts.union(
        column_names.selectExpr("col", "NULL", "0")
    ).withColumns(
        {
            "value": null_if_missing("value"),
            "number": to_number("value"),
            "day": to_timestamp("value"),
        }
    )
    profile = parsed.groupBy("column_name").agg(
        expr("sum(n) AS row_count"),
        expr("sum(if(value IS NULL, n, 0)) AS missing_rows"),
        expr("count(value) AS distinct_values"),
        expr("sum(if(number IS NULL, 0, n)) AS number_rows"),
        expr("sum(if(day IS NULL, 0, n)) AS date_rows"),
        expr("min(length(value)) AS min_length"),
        expr("max(length(value)) AS max_length"),
        expr(
            "min(struct(-n AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
        ),
    )
    mode_cols = {
        "top_value": expr("top.value"),
        "top_rows": expr("coalesce(-top.rarity, 0)"),
    }
    return profile.withColumns(mode_cols).drop("top")


def duplicate_orders(raw: DataFrame) -> DataFrame:
    """Return each duplicated order id with its distinct version count and differing columns."""
    marked = mark_duplicates(
        raw.filter(is_present("order_id")), col("order_id"), "row_no", "first"
    )
    duplicates = nullify_missing(marked.filter("first IS NOT NULL"))
    versions = duplicates.groupBy(*EXPORT_COLUMNS).agg(
        expr("count(*) AS copies"),
        expr("min(row_no) AS first"),
        expr("max(row_no) AS last"),
    )
    diff_exprs = ", ".join(
        f"if(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in sorted(EXPORT_COLUMNS)
    )
    return versions.groupBy("order_id").agg(
        expr("sum(copies) AS occurrences"),
        expr("count(*) AS versions"),
        expr("min(first) AS first_row_no"),
        expr("max(last) AS last_row_no"),
        expr(f"concat_ws(',', {diff_exprs}) AS differing_columns"),
    )


def dimension_conflicts(orders: DataFrame) -> DataFrame:
    """Find attributes with conflicting values across a dimension member's cleaned orders.

    The dimension table keeps only one value, so these conflicts are not visible there.
    """
    args = [
        f"'{name}', {d.natural_id}, {name}" for d in DIMENSIONS for name in d.attributes
    ]
    value_counts = (
        orders.selectExpr(
            "row_no",
            f"stack({len(args)}, {', '.join(args)}) AS (attribute, natural_id, value)",
        )
        .filter("natural_id IS NOT NULL")
        .groupBy("attribute", "natural_id", "value")
        .agg(expr("count(*) AS orders"), expr("min(row_no) AS first"))
    )
    attribute_stats = value_counts.groupBy("attribute", "natural_id").agg(
        expr("count(*) AS distinct_values"),
        expr("min_by(value, first) AS kept_value"),
        expr("sum(orders) - min_by(orders, first) AS disagreeing_orders"),
        expr("min_by(value, struct(-orders, first)) AS commonest_value"),
    )
    return attribute_stats.filter("distinct_values > 1")


def missing_token_audit(raw: DataFrame, missing_tokens: MissingTokens) -> DataFrame:
    """Count, per column, the tokens treated as missing by default or by ``missing_tokens``.

    ``export_cells`` counts a token's occurrences in the raw export, ``read_as_missing`` is whether
    ``missing_tokens`` nullifies it, and ``kept_cells`` counts the occurrences that remain after
    cleaning with that configuration.
    """

    def count_tokens(df: DataFrame, count_col: str) -> DataFrame:
        def match_token(name: str) -> Column:
            is_missing = ~is_present(name, missing_tokens)
            entry = struct(
                lit(name), col(name).alias("token"), is_missing.alias("erased")
            )
            return when(isnotnull(name) & (is_missing | ~is_present(name)), entry)

        entries = (
            match_token(name)
            for name in EXPORT_COLUMNS
            if (name, "string") in df.dtypes
        )
        group_cols = "column_name", "token", "read_as_missing"
        tokens = df.select(inline(array_compact(array(*entries))).alias(*group_cols))
        return tokens.groupBy(*group_cols).agg(count("*").alias(count_col))

    exported = count_tokens(raw, "export_cells")
    retained = count_tokens(
        get_valid_rows(first_rows(raw, missing_tokens)), "kept_cells"
    )
    joined = exported.join(retained, retained.columns[:-1], "left").fillna(
        {"kept_cells": 0}
    )
    return joined.select(
        "column_name", "token", "export_cells", "read_as_missing", "kept_cells"
    )


def id_variants(raw: DataFrame) -> DataFrame:
    """Find natural ids that are formatting variants of a more frequent id, their ``usual_id``.

    Ids are matched exactly, so differences in padding, case or leading zeros create duplicate
    dimension members.
    """
    stack_args = ", ".join(f"'{d.name}', {d.natural_id}" for d in DIMENSIONS)
    id_counts = materialize(
        raw.selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, natural_id)"
        )
        .filter(is_present("natural_id"))
        .groupBy("dimension", "natural_id")
        .agg(expr("count(*) AS row_count"))
    ).withColumn("core", expr("trim(LEADING '0' FROM upper(trim(natural_id)))"))
    canonical_ids = id_counts.groupBy("dimension", "core").agg(
        expr("min_by(natural_id, struct(-row_count, natural_id)) AS usual_id"),
        expr("max(row_count) AS usual_row_count"),
        expr("count(*) AS spellings"),
    )
    ids_with_variants = canonical_ids.filter("spellings > 1")
    joined = lookup(
        id_counts, ids_with_variants, ["dimension", "core"], spread_by="natural_id"
    )
    return joined.filter("natural_id != usual_id").drop("core", "spellings")


def feed_health(feed: DataFrame, on_time_hours: float = 24) -> DataFrame:
    """Report change counts, duplicate rows and arrival delays for each change feed export."""
    change_counts = feed.groupBy("change_no", "changed_at", "exported_at").count()
    delay = hours_between(col("changed_at"), col("exported_at"))
    return change_counts.groupBy("exported_at").agg(
        expr("count(*) AS changes"),
        expr("sum(count - 1) AS repeated_rows"),
        count_if(delay > on_time_hours).alias("late_changes"),
        avg(delay).alias("avg_delay_hours"),
        F.max(delay).alias("max_delay_hours"),
    )
