"""Deduplicate rows by key and detect duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, desc, lit, row_number

from ordermart.operators.blocks import block_count
from ordermart.operators.joins import (
    is_broadcastable,
    join_null_safe,
    lookup,
    split_by_keys,
)
from ordermart.sources.scratch import checkpoint, materialize

# Large enough that a key filling a sizeable share of a block should be sampled at least twice.
SAMPLE_ROWS_PER_BLOCK = 64


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    position: str,
) -> DataFrame:
    """Return the first ``count`` rows per key by ``order``, numbered from 1 in ``position``.

    Spark applies a small rank limit within every input partition before the shuffle, so even
    a heavily skewed key shuffles only ``count`` rows per partition.
    """
    ranked = df.withColumn(
        position, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{position} <= {count}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Null is treated as a regular key value."""
    return top_per_key(df, keys, order, 1, "_position").drop("_position")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, where nulls sort before all other values."""
    return first_per_key(df, keys, [desc(column) for column in order])


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Like :func:`first_per_key`, optimized for a wide, materialized table with few duplicates.

    The keys are counted separately, and only potential duplicates are sorted and shuffled.
    """
    if is_broadcastable(df):
        return first_per_key(df, keys, order)
    candidates, unique_rows = split_by_keys(df, find_duplicate_keys(df, keys), keys)
    return unique_rows.unionByName(first_per_key(candidates, keys, order))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, counted in blocks whose size does not grow with ``df``.

    Keys already duplicated in a small sample skip the full count, so hot keys do not skew a block.
    Sampling only affects load balancing: all other keys are counted exactly.
    """

    def get_duplicates(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*keys)
            .agg(F.count("*").alias("_rows"))
            .filter("_rows > 1")
            .select(*keys)
        )

    key_rows = df.select(*keys)
    total_rows = key_rows.count()
    num_blocks = block_count(df.sparkSession, total_rows)
    fraction = min(1.0, SAMPLE_ROWS_PER_BLOCK * num_blocks / max(total_rows, 1))
    hot_keys = checkpoint(get_duplicates(key_rows.sample(fraction, seed=0)))
    remaining = join_null_safe(key_rows, broadcast(hot_keys), keys, "left_anti")
    return get_duplicates(remaining.repartition(num_blocks, *keys)).union(hot_keys)


def earliest_per_key(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Like :func:`first_per_key` by an integer ``position``, for wide rows with many duplicates.

    Only keys and positions are shuffled to find the first rows. About one full row per key is
    then shuffled, instead of one from every partition. ``df`` must be deterministic.
    """
    if is_broadcastable(df):
        return first_per_key(df, keys, [position])
    # A null position sorts first, but min ignores nulls.
    filled = df.withColumn("_place", coalesce(position, lit(-(2**63))))
    min_positions = filled.groupBy(*keys).agg(F.min("_place").alias("_place"))
    candidates, _ = split_by_keys(filled, min_positions, [*keys, "_place"])
    return first_per_key(candidates.drop("_place"), keys, [position])


def mark_duplicates(df: DataFrame, key: Column, order: str, first: str) -> DataFrame:
    """Add the column ``first``, holding the minimum ``order`` among the rows that share ``key``.

    It is null for unique keys. Duplicates are expected to be rare, so only a small fraction of
    the table is joined back.
    """
    keyed = df.withColumn("_key", key)
    key_stats = keyed.groupBy("_key").agg(
        F.min(order).alias(first), F.count("*").alias("_rows")
    )
    duplicate_keys = materialize(key_stats.filter("_rows > 1").drop("_rows"))
    return lookup(keyed, duplicate_keys, ["_key"], spread_by=order).drop("_key")
