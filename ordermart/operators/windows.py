"""Ordered window functions that scale to groups of any size.

A standard window sends each group, or the whole table if ungrouped, to a single task. Here the
rows are split into evenly sized range partitions, called slices. Each slice is windowed
independently, and the few groups that span a slice boundary are corrected using one summary
row per slice.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ordermart.functions.text import quoted
from ordermart.operators.joins import join_null_safe
from ordermart.sources.scratch import checkpoint, materialize

_SUM_MERGE_SQL = "coalesce({own} + {others}, {own}, {others})"
_COALESCE_MERGE_SQL = "coalesce({own}, {others}).value"


@dataclass(frozen=True)
class SplitWindowFunction:
    """SQL templates for computing a window function of the expression ``value`` slice by slice.

    ``in_slice`` is the window function within a slice, and ``summary`` aggregates the slice's rows.
    ``across_slices`` runs over the summaries, and ``combined`` merges the two window results.
    """

    value: str
    in_slice: str
    summary: str
    across_slices: str
    combined: str


def running_sum(value: str) -> SplitWindowFunction:
    """Return the cumulative sum of ``value`` within each group, including the current row."""
    return SplitWindowFunction(
        value,
        in_slice="sum({value}) OVER ({ordered} ROWS UNBOUNDED PRECEDING)",
        summary="sum({value})",
        across_slices=(
            "sum({value}) OVER ({ordered} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        ),
        combined=_SUM_MERGE_SQL,
    )


def row_number() -> SplitWindowFunction:
    """Return the 1-based row number within each group."""
    return running_sum("1")


def group_sum(value: str) -> SplitWindowFunction:
    """Return the sum of ``value`` over the entire group, treating nulls as 0."""
    return SplitWindowFunction(
        f"coalesce({value}, 0)",
        in_slice="sum({value}) OVER ({unordered})",
        summary="sum({value})",
        across_slices="sum({value}) OVER ({unordered}) - {value}",
        combined=_SUM_MERGE_SQL,
    )


def lag_value(value: str) -> SplitWindowFunction:
    """Return ``value`` from the previous row in the group."""
    return SplitWindowFunction(
        f"named_struct('value', {value})",
        in_slice="lag({value}) OVER ({ordered})",
        summary="max_by({value}, struct({order}))",
        across_slices="lag({value}) OVER ({ordered})",
        combined=_COALESCE_MERGE_SQL,
    )


def lead_value(value: str) -> SplitWindowFunction:
    """Return ``value`` from the next row in the group."""
    return SplitWindowFunction(
        f"named_struct('value', {value})",
        in_slice="lead({value}) OVER ({ordered})",
        summary="min_by({value}, struct({order}))",
        across_slices="lead({value}) OVER ({ordered})",
        combined=_COALESCE_MERGE_SQL,
    )


def forward_fill(value: str) -> SplitWindowFunction:
    """Return the last non-null ``value`` in the group, up to and including the current row."""
    return SplitWindowFunction(
        value,
        in_slice="last({value}, true) OVER ({ordered} ROWS UNBOUNDED PRECEDING)",
        summary="max_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)",
        across_slices=(
            "last({value}, true) OVER ({ordered} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        ),
        combined="coalesce({own}, {others})",
    )


def add_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_cols``, as column ``name``.

    Requires one shuffle. Sorted rows get consecutive IDs within each slice. One row count per
    slice is then collected to compute the offsets that convert those IDs to row numbers.
    """
    id_cols = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order_cols).withColumns(id_cols))
    slice_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 0)
    start_row = 1
    for slice_id, first_id, row_count in slice_stats:
        offsets[slice_id], start_row = start_row - first_id, start_row + row_count
    # Encode the offsets as JSON so that a list of any length becomes a single literal.
    offset = from_json(lit(json.dumps(offsets)), "array<long>")[col("_slice")]
    return sorted_df.withColumn(name, col("_id") + offset).drop(*id_cols)


def apply_split_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    num_slices: int | None = None,
    **outputs: SplitWindowFunction,
) -> DataFrame:
    """Add one window column per output, grouped by ``group_cols`` and sorted by ``order_cols``.

    The sort is ascending. ``order_cols`` must be unique within a group, since tied rows cannot be
    split. If ``num_slices`` is omitted, Spark derives it from the compressed data size.
    """
    range_partitioned = df.repartitionByRange(
        *([num_slices] if num_slices else []), *group_cols, *order_cols
    )
    # Spark resamples the range bounds for every query, so checkpoint to keep the slices stable.
    sliced = checkpoint(range_partitioned.withColumn("_slice", spark_partition_id()))
    clauses = _window_clauses(["_slice", *group_cols], order_cols)
    num_slices = 1 + max(
        (row["_slice"] for row in sliced.select("_slice").tail(1)), default=0
    )
    local_results = sliced.repartitionById(num_slices, "_slice").withColumns(
        {
            name: expr(fn.in_slice.format(value=fn.value, **clauses))
            for name, fn in outputs.items()
        }
    )
    if num_slices > 1:
        # Safe to broadcast at two rows per slice: only its first and last groups can span slices.
        corrections = broadcast(
            _cross_slice_aggregates(sliced, group_cols, order_cols, outputs)
        )
        with_corrections = join_null_safe(
            local_results, corrections, ["_slice", *group_cols]
        )
    else:
        with_corrections = local_results.selectExpr(
            "*", *(f"NULL AS _others_{name}" for name in outputs)
        )
    merge_exprs = [
        f"{fn.combined.format(own=quoted(name), others=f'_others_{name}')} AS {quoted(name)}"
        for name, fn in outputs.items()
    ]
    return with_corrections.selectExpr(*map(quoted, df.columns), *merge_exprs)


def _cross_slice_aggregates(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    outputs: dict[str, SplitWindowFunction],
) -> DataFrame:
    """For each slice of a group that spans several, compute the other slices' contribution."""
    row_clauses = _window_clauses(group_cols, order_cols)
    slice_clauses = _window_clauses(group_cols, ["_slice"])
    boundary_rows = (
        _filter_boundary_groups(sliced, group_cols) if group_cols else sliced
    )
    summaries = boundary_rows.groupBy("_slice", *group_cols).agg(
        *(
            expr(
                f"{fn.summary.format(value=fn.value, **row_clauses)} AS _summary_{name}"
            )
            for name, fn in outputs.items()
        )
    )
    contributions = summaries.selectExpr(
        "_slice",
        *map(quoted, group_cols),
        f"count(*) OVER ({slice_clauses['unordered']}) AS _slices",
        *(
            f"{fn.across_slices.format(value=f'_summary_{name}', **slice_clauses)} AS _others_{name}"
            for name, fn in outputs.items()
        ),
    )
    return contributions.filter("_slices > 1").drop("_slices")


def _filter_boundary_groups(sliced: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Filter to each slice's first and last groups to avoid shuffling other groups' summaries."""
    group_key = struct(*map(quoted, group_cols))
    bounds = sliced.groupBy("_slice").agg(
        F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
    )
    with_bounds = sliced.join(broadcast(bounds), "_slice")
    return with_bounds.filter(
        (group_key == col("_first")) | (group_key == col("_last"))
    )


def _window_clauses(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> dict[str, str]:
    partition_sql = (
        f"PARTITION BY {', '.join(map(quoted, group_cols))}" if group_cols else ""
    )
    order_sql = ", ".join(map(quoted, order_cols))
    return {
        "unordered": partition_sql,
        "ordered": f"{partition_sql} ORDER BY {order_sql}",
        "order": order_sql,
    }
