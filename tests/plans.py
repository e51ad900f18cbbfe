"""Helpers for checking which columns a query plan shuffles."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def explain_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")``. Safe to call from multiple threads."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def count_shuffles(plan: str, column: str) -> int:
    """Count the shuffles in ``plan`` whose input includes ``column``."""
    return len(re.findall(rf"\(\d+\) Exchange\nInput .*\b{column}#", plan))
