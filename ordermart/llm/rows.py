"""Helpers for passing input rows through an operator regardless of their ids or column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
)

from ordermart.functions.text import quoted

# Ids may be null or duplicated, so results use a composite key of document id and text hash.
DOCUMENT_KEY = ["doc_id", "digest"]


def sanitize_text(col_name: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with an empty string."""
    return make_valid_utf8(coalesce(col(quoted(col_name)).cast("string"), lit("")))


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``."""
    return [col("doc_id"), unhex(md5(sanitize_text("text"))).alias("digest")]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [col(quoted(name)) for name in df.columns if name.lower() not in excluded]


def nest_row(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and append ``extra_cols``."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unnest_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing fields of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *result_cols
    )
