"""Exact order statistics.

Spark's ``median`` and ``percentile`` collect all of a group's distinct values in one task's
memory. These functions scale to groups and columns of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from ordermart.functions.text import quoted
from ordermart.operators.windows import group_sum, running_sum, apply_split_window

_BINS_PER_E_FOLD = 64
_BINS_PER_ZOOM = 2048


def values_at_ranks(
    df: DataFrame, group_cols: Sequence[str], column: str, **ranks: str
) -> DataFrame:
    """Return each group's non-null count ``n`` and its value at each of ``ranks``.

    Ranks are 1-based, ascending, and given as SQL expressions of ``n``. Rows are first counted
    by value, and the counts are then accumulated in evenly sized slices.
    """
    value_col = quoted(column)
    counts = df.filter(f"{value_col} IS NOT NULL").groupBy(*group_cols, column).count()
    ranked = apply_split_window(
        counts, group_cols, [column], reached=running_sum("count"), n=group_sum("count")
    )
    return ranked.groupBy(*group_cols).agg(
        expr("max(n) AS n"),
        *(
            expr(f"min({value_col}) FILTER (WHERE reached >= {rank}) AS {name}")
            for name, rank in ranks.items()
        ),
    )


def medians(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Return each group's non-null count ``n`` and its exact ``median``."""
    middle_values = values_at_ranks(
        df, group_cols, column, low="(n + 1) DIV 2", high="n DIV 2 + 1"
    )
    return middle_values.select(
        *group_cols, "n", expr("(double(low) + high) / 2 AS median")
    )


def median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of a column of finite numbers, or ``None`` if all are null.

    Only histograms are sorted or shuffled: each pass counts the values in a fixed number of bins,
    and the next subdivides the bin containing the middle rank. Two passes are usually enough.
    Each pass rescans the column, so ``df`` should be materialized.
    """
    values = df.selectExpr(f"double({quoted(column)}) AS value").dropna()
    # Start with log-scale bins, so the bin count is bounded for any range of values.
    bins = _compute_histogram(
        values, expr(f"sign(value) * ceil(log1p(abs(value)) * {_BINS_PER_E_FOLD})")
    )
    n = sum(count for _, _, count in bins)
    if not n:
        return None
    lower, upper = _select_by_rank(values, bins, [(n + 1) // 2, n // 2 + 1])
    return (lower + upper) / 2


def _compute_histogram(
    values: DataFrame, bin_expr: Column
) -> list[tuple[float, float, int]]:
    """Return each bin's (min, max, count), in order. ``bin_expr`` must be monotonic in value."""
    bins = values.groupBy(bin_expr).agg(F.min("value"), F.max("value"), F.count("*"))
    return sorted(row[1:] for row in bins.collect())


def _select_by_rank(
    values: DataFrame, bins: list[tuple], ranks: list[int]
) -> list[float]:
    """Return the values at the ascending ``ranks`` among the values counted in ``bins``."""
    selected, offset = [], 0
    for low, high, count in bins:
        ranks_in_bin = [
            rank - offset for rank in ranks if offset < rank <= offset + count
        ]
        offset += count
        if low == high or not ranks_in_bin:
            selected += [low] * len(ranks_in_bin)
        else:
            value = col("value")
            bin_expr = floor((value - low) / (high - low) * _BINS_PER_ZOOM)
            sub_bins = _compute_histogram(
                values.filter(value.between(low, high)), bin_expr
            )
            selected += _select_by_rank(values, sub_bins, ranks_in_bin)
    return selected
