"""Time series with one row per group and period.

Group size is bounded by the number of calendar periods, so standard windows are safe here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import explode, first, lit

from ordermart.operators.merge import add_totals


def fill_periods(
    totals: DataFrame, group_cols: Sequence[str], period_col: str, periods: Column
) -> DataFrame:
    """Add a zero-filled row for each period in the ``periods`` array that a group is missing."""
    grid = (
        totals.select(*group_cols).distinct().withColumn(period_col, explode(periods))
    )
    zeros = {
        name: lit(0) for name in totals.columns if name not in (*group_cols, period_col)
    }
    return add_totals(totals, grid.withColumns(zeros), [*group_cols, period_col])


def date_range_array(df: DataFrame, period_col: str, step: str = "1 DAY") -> Column:
    """Return an array of dates from the minimum to the maximum ``period_col`` in ``df``."""
    return df.selectExpr(
        f"sequence(min({period_col}), max({period_col}), INTERVAL {step})"
    ).scalar()


def prior_year_value(column: str, group_cols: Sequence[str]) -> Column:
    """Return the group's ``column`` value for the previous ``year``, or null if it is missing."""
    prior_year_window = (
        Window.partitionBy(*group_cols).orderBy("year").rangeBetween(-1, -1)
    )
    return first(column).over(prior_year_window)
