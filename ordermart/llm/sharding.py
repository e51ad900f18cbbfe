"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each dimension is bucketed by rank, so both skewed numeric and categorical columns are evenly
distributed along their axis. The curve preserves locality, so a contiguous index range covers
a compact region in every dimension. Implemented entirely with built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from ordermart.functions.text import quoted
from ordermart.llm.rows import unnest_row, nest_row
from ordermart.operators.windows import (
    add_global_row_number,
    running_sum,
    apply_split_window,
)
from ordermart.session import map_concurrently
from ordermart.sources.scratch import materialize


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_breakers: Sequence[str],
    weight: str | None = None,
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a consecutive ``slot`` within each shard.

    Shards are contiguous ranges of a curve with ``2 ** bits`` cells per dimension. Their row
    counts differ by at most one. If ``weight`` names an integer column, such as a size, shards
    are balanced by weight instead: each total differs from the mean by at most the largest row
    weight. Null and negative weights count as 0.

    Rows in a cell are ordered by ``tie_breakers`` and can be split at any point, so dense cells
    and duplicates do not skew shards or tasks. Nulls sort first in every column, and each
    duplicate row gets its own slot. With fewer rows than shards, some shards are empty.
    Existing columns with any of the three output names are replaced.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "It takes a shard, a dimension, and under 64 bits for all dimensions"
        )
    splits = map_concurrently(
        df.sparkSession, dimensions, lambda name: _steps(df, name, 1 << bits)
    )
    axes = {
        f"axis_{i}": _bucketize(col(quoted(n)), splits[n])
        for i, n in enumerate(dimensions)
    }
    tie_cols = {f"tie_{i}": col(quoted(name)) for i, name in enumerate(tie_breakers)}
    nested = nest_row(
        df, *(column.alias(name) for name, column in (axes | tie_cols).items())
    )
    indexed = with_hilbert_index(nested, list(axes), bits)
    ranked = add_global_row_number(indexed, ["curve_index", *tie_cols], "rank")
    sharded = (
        _shard_by_weight(ranked, num_shards, weight)
        if weight
        else _shard_by_row_count(ranked, num_shards)
    )
    return unnest_row(sharded, "curve_index", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, sorted by slot so file statistics support pruning."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and per-dimension ``min`` and ``max`` for data skipping."""
    bounds = (
        struct(
            F.min(quoted(name)).alias("min"), F.max(quoted(name)).alias("max")
        ).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the ``axes`` columns, each ``bits`` bits wide, with their ``curve_index``.

    Uses Skilling's transform ("Programming the Hilbert curve", 2004). Starting at the coarsest
    level, the lower bits are inverted or swapped to match the orientation of their parent cell.
    Interleaving the resulting bits gives the Gray code of the index.
    """
    first_axis = axes[0]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = f"getbit({axis}, {level}) = 1"
            swap_mask = f"({first_axis} ^ {axis}) & {low_mask}"
            transformed_axes = {
                axis: expr(f"{axis} ^ if({is_bit_set}, 0, {swap_mask})"),
                first_axis: expr(
                    f"{first_axis} ^ if({is_bit_set}, {low_mask}, {swap_mask})"
                ),
            }
            df = df.withColumns(transformed_axes)
    bit_positions = enumerate(
        (axis, level) for level in range(bits) for axis in reversed(axes)
    )
    gray_code = " | ".join(
        f"shiftleft(bigint(getbit({a}, {level})), {i})"
        for i, (a, level) in bit_positions
    )
    df = df.withColumn("curve_index", expr(gray_code)).drop(*axes)
    for step in range((bits * len(axes) - 1).bit_length()):
        prefix_xor = expr(f"curve_index ^ shiftright(curve_index, {1 << step})")
        df = df.withColumn("curve_index", prefix_xor)
    return df


def _steps(df: DataFrame, dimension: str, num_cells: int) -> list[Row]:
    """Return the minimum ``value`` of each non-empty ``cell``, computed from exact ranks."""
    counts = materialize(df.groupBy(col(quoted(dimension)).alias("value")).count())
    total = counts.agg(F.sum("count")).first()[0] or 1
    ranked = apply_split_window(counts, [], ["value"], so_far=running_sum("count"))
    cell = expr(f"(2 * so_far - count) * {num_cells} div {2 * total} AS cell")
    return sorted(ranked.groupBy(cell).agg(F.min("value").alias("value")).collect())


def _bucketize(value: Column, splits: Sequence[Row]) -> Column:
    """Map ``value`` to a cell by binary search over ``splits``. Nulls map to the first cell."""
    if len(splits) < 2:
        return lit(splits[0]["cell"] if splits else 0)
    middle = len(splits) // 2
    upper = _bucketize(value, splits[middle:])
    lower = _bucketize(value, splits[:middle])
    return when(value >= splits[middle]["value"], upper).otherwise(lower)


def _shard_by_row_count(ranked: DataFrame, num_shards: int) -> DataFrame:
    num_rows = max(ranked.count(), 1)
    sharded = ranked.withColumn(
        "shard", expr(f"int((rank - 1) * {num_shards} div {num_rows})")
    )
    shard_offset = f"(shard * {num_rows}L + {num_shards - 1}) div {num_shards}"
    return sharded.withColumn("slot", expr(f"rank - 1 - {shard_offset}"))


def _shard_by_weight(ranked: DataFrame, num_shards: int, weight: str) -> DataFrame:
    """Assign each row to the shard containing the midpoint of its cumulative weight range."""
    weights = ranked.select(
        "rank", greatest(col("row")[weight], lit(0)).alias("weight")
    )
    total = weights.agg(F.sum("weight")).first()[0] or 1
    cumulative = apply_split_window(weights, [], ["rank"], so_far=running_sum("weight"))
    shard_expr = (
        f"cast(2 * so_far - weight AS decimal(20)) * {num_shards} div {2 * total}"
    )
    assignments = materialize(
        cumulative.selectExpr(
            "rank", f"int(least({shard_expr}, {num_shards - 1})) AS shard"
        )
    )
    first_ranks = assignments.groupBy("shard").agg(F.min("rank").alias("first"))
    slots = assignments.join(broadcast(first_ranks), "shard").withColumn(
        "slot", expr("rank - first")
    )
    return ranked.join(slots, "rank")
