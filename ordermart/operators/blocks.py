"""Join wide rows to several large lookup tables while shuffling the rows only once.

Chained joins would shuffle and sort the rows for every table. Instead, the rows are partitioned
into evenly sized blocks regardless of their join keys, and lookup rows are replicated to the
blocks that reference them.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, explode, expr, lit, pmod

from ordermart.functions.text import quoted
from ordermart.operators.joins import (
    is_broadcastable,
    join_null_safe,
    lookup_all,
    shuffle_partitions,
)
from ordermart.sources.scratch import checkpoint

ROWS_PER_BLOCK = 400_000


def block_count(spark: SparkSession, rows: int) -> int:
    """Return how many blocks keep the cores busy and fit a task's share of ``rows`` in memory."""
    parallelism = min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return max(parallelism, ceil(rows / ROWS_PER_BLOCK))


def lookup_in_blocks(
    rows: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    spread_by: str,
    cluster_by: Column | None = None,
) -> DataFrame:
    """Return the same result as :func:`lookup_all`, shuffling ``rows`` at most once.

    Given a low-cardinality ``cluster_by``, such as a month, the result is range-partitioned by it.
    The join keys are read in a separate pass, so ``rows`` must be deterministic.
    """
    broadcastable = [is_broadcastable(table) for table, _ in tables]
    if cluster_by is not None:
        assigned, num_blocks = _assign_blocks_by_cluster(rows, cluster_by, spread_by)
    elif broadcastable.count(False) > 1:
        num_blocks = block_count(rows.sparkSession, rows.count())
        assigned = rows.withColumn("_block", pmod(F.hash(spread_by), lit(num_blocks)))
    else:
        return lookup_all(rows, tables, spread_by)
    joined = assigned.repartitionById(num_blocks, "_block")
    for (table, keys), can_broadcast in zip(tables, broadcastable):
        if can_broadcast:
            joined = join_null_safe(joined, broadcast(table), keys)
        else:
            joined = _join_within_blocks(
                joined, _replicate_to_blocks(table, assigned, keys), keys, num_blocks
            )
    return joined.drop("_block")


def _assign_blocks_by_cluster(
    rows: DataFrame, cluster_by: Column, spread_by: str
) -> tuple[DataFrame, int]:
    """Return ``rows`` with a ``_block``, and the block count. A large cluster spans several."""
    labelled = rows.withColumn("_cluster", cluster_by)
    sizes = labelled.groupBy("_cluster").agg(expr("count(*) AS _size"))
    offsets = checkpoint(
        sizes.withColumn("_end", expr("sum(_size) OVER (ORDER BY _cluster)"))
    )
    total_rows = offsets.agg(F.max("_end")).first()[0] or 1
    num_blocks = block_count(rows.sparkSession, total_rows)
    position = f"_end - 1 - pmod(xxhash64({quoted(spread_by)}), _size)"
    assigned = join_null_safe(labelled, broadcast(offsets), ["_cluster"]).withColumn(
        "_block", expr(f"int(({position}) * {num_blocks} DIV {total_rows})")
    )
    return assigned.drop(*offsets.columns), num_blocks


def _replicate_to_blocks(
    table: DataFrame, assigned: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replicate each row of ``table`` to every ``_block`` that contains its join key."""
    key_blocks = assigned.groupBy(*keys).agg(collect_set("_block").alias("_block"))
    return join_null_safe(table, key_blocks, keys, "inner").withColumn(
        "_block", explode("_block")
    )


def _join_within_blocks(
    rows: DataFrame, replicated: DataFrame, keys: Sequence[str], num_blocks: int
) -> DataFrame:
    aliases = {name: f"_right_{name}" for name in ("_block", *keys)}
    right = replicated.withColumnsRenamed(aliases).repartitionById(
        num_blocks, aliases["_block"]
    )
    # Spark only recognizes the sides as co-partitioned if the block uses plain equality.
    conditions = [f"_block = {aliases['_block']}"]
    conditions += [f"{quoted(key)} <=> {quoted(aliases[key])}" for key in keys]
    joined = rows.join(
        right.hint("shuffle_hash"), expr(" AND ".join(conditions)), "left"
    )
    return joined.drop(*aliases.values())
