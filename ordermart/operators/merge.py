"""Upsert changed rows into tables and update their aggregates incrementally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, first, lit, struct

from ordermart.functions.text import quoted
from ordermart.operators.dedup import last_per_key
from ordermart.operators.joins import semi_join
from ordermart.operators.key_ranges import prune_by_key_ranges


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``target``, inserting new keys and replacing existing rows.

    The latest row per key by ``version_cols`` is kept, with ties going to the update. A single
    outer join yields each row together with its ``action``: ``kept``, ``updated`` or ``inserted``.
    """
    latest_updates = last_per_key(updates, keys, version_cols or keys)
    old, new = (
        df.select(struct(*map(quoted, target.columns)).alias(side))
        for df, side in ((target, "old"), (latest_updates, "new"))
    )
    join_condition = " AND ".join(
        f"old.{quoted(key)} <=> new.{quoted(key)}" for key in keys
    )
    old_version, new_version = (
        f"struct({', '.join(f'{side}.{quoted(name)}' for name in version_cols)})"
        for side in ("old", "new")
    )
    action = f"""CASE WHEN old IS NULL THEN 'inserted'
                      WHEN new IS NULL OR {old_version} > {new_version} THEN 'kept'
                      ELSE 'updated' END"""
    joined = old.join(new, expr(join_condition), "full").withColumn(
        "action", expr(action)
    )
    merged = joined.selectExpr("if(action = 'kept', old, new) AS row", "action")
    return merged.select("row.*", "action")


def compute_signed_changes(
    history: DataFrame, updates: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Compute the signed deltas from applying ``updates``, one per key, to ``history``.

    An update newer than all of its key's history is returned with ``sign`` 1, and the version it
    supersedes, if any, with -1. Duplicate and stale updates produce no rows. If ``history`` is
    clustered by ``key``, only the key ranges covering the updates are read.
    """
    pruned = prune_by_key_ranges(history, updates, key)
    current = last_per_key(semi_join(pruned, updates, [key]), [key], version_cols)
    signed = current.withColumn("sign", lit(-1)).unionByName(
        updates.withColumn("sign", lit(1))
    )
    latest_first = Window.partitionBy(key).orderBy(*map(desc, version_cols), "sign")
    flagged = signed.withColumn("_winner", first("sign").over(latest_first))
    return flagged.filter("_winner = 1").drop("_winner")


def add_totals(
    totals: DataFrame, deltas: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``deltas`` to ``totals``, summing each measure column by ``group_cols``."""
    measure_cols = [name for name in totals.columns if name not in group_cols]
    combined = totals.unionByName(deltas)
    return combined.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
