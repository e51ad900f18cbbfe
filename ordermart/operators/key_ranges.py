"""Key range pruning, to find a batch's keys in a large history table without a full scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ordermart.operators.joins import broadcast_limit, estimated_bytes
from ordermart.operators.windows import add_global_row_number

NUM_KEY_RANGES = 64


def prune_by_key_ranges(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to a few ranges of ``key`` that cover all non-null keys in ``keys_df``.

    Unlike a join, range predicates are pushed down to the Parquet reader. If the table is
    clustered by the key, the reader skips files, row groups and pages outside the ranges.
    A table small enough to broadcast is returned unchanged.
    """
    if estimated_bytes(table) <= broadcast_limit(table.sparkSession):
        return table
    ranked = add_global_row_number(
        keys_df.select(key).dropna().distinct(), [key], "_rank"
    )
    bucket = expr(f"(_rank - 1) * {NUM_KEY_RANGES} div {max(ranked.count(), 1)}")
    ranges = sorted(ranked.groupBy(bucket).agg(F.min(key), F.max(key)).collect())

    def build_filter(bounds: list) -> Column:
        if len(bounds) == 1:
            return col(key).between(*bounds[0][1:])
        return build_filter(bounds[: len(bounds) // 2]) | build_filter(
            bounds[len(bounds) // 2 :]
        )

    return table.filter(build_filter(ranges) if ranges else "false")
