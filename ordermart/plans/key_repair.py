"""Restore referential integrity and natural key uniqueness in an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit

from ordermart.operators.dedup import first_per_key
from ordermart.operators.joins import lookup, lookup_all
from ordermart.plans.incremental import get_max_keys
from ordermart.quality.catalog import integrity_report
from ordermart.schema import DIMENSIONS, FACT_TABLE, STAR_SCHEMAS, Dimension
from ordermart.session import run_concurrently, map_concurrently
from ordermart.sources.scratch import materialize
from ordermart.sources.warehouse import Warehouse

KEY_REPAIRS_TABLE = "key_repairs"


def repair_keys(warehouse: Warehouse) -> DataFrame:
    """Deduplicate dimensions by natural key and map invalid foreign keys to the unknown member.

    The duplicate with the lowest surrogate key is kept, and orders are remapped to it. The unknown
    member has a null natural key and is created if missing. Each changed key is appended to
    ``key_repairs`` with its old value, and those rows are returned. The caller is responsible
    for publishing.
    """
    spark = warehouse.spark
    fact = warehouse.versioned_fact()
    max_keys = get_max_keys(warehouse)
    remaps = map_concurrently(
        spark, DIMENSIONS, lambda d: _deduplicate_members(warehouse, d, max_keys[d] + 1)
    )
    joined = lookup_all(
        fact, [(key_map, [d.key]) for d, (key_map, _) in remaps.items()], "order_id"
    )
    new_key_cols = {
        f"new_{d.key}": coalesce(f"new_{d.key}", lit(remaps[d][1])) for d in DIMENSIONS
    }
    resolved = materialize(joined.withColumns(new_key_cols))

    repaired = resolved.withColumns({d.key: col(f"new_{d.key}") for d in DIMENSIONS})
    stack_args = ", ".join(f"'{d.key}', {d.key}, new_{d.key}" for d in DIMENSIONS)
    unpivoted_keys = resolved.selectExpr(
        "order_id",
        f"stack({len(DIMENSIONS)}, {stack_args}) AS (column_name, old_key, new_key)",
    )
    repairs, _ = run_concurrently(
        spark,
        lambda: warehouse.append(
            KEY_REPAIRS_TABLE, unpivoted_keys.filter("NOT old_key <=> new_key")
        ),
        lambda: warehouse.replace_fact(
            repaired.select(fact.columns), keep_marks=["fill_price"]
        ),
    )
    star = warehouse.star()
    report = integrity_report(star[FACT_TABLE], *(star[d.table] for d in DIMENSIONS))
    if failed_checks := report.filter("failed > 0").collect():
        raise RuntimeError(f"Keys still fail after their repair: {failed_checks}")
    return repairs


def _deduplicate_members(
    warehouse: Warehouse, dimension: Dimension, next_key: int
) -> tuple[DataFrame, int]:
    """Deduplicate the stored dimension. Returns the old-to-new key map and unknown member key."""
    existing = warehouse.read(dimension.table)
    natural_id = dimension.natural_id
    key = dimension.key
    # The placeholder has the highest key, so an existing unknown member takes precedence.
    unknown_placeholder = warehouse.spark.range(
        next_key, next_key + 1, numPartitions=1
    ).toDF(key)
    members = existing.union(unknown_placeholder.to(STAR_SCHEMAS[dimension.table]))
    warehouse.replace(dimension.table, first_per_key(members, [natural_id], [key]))
    canonical_keys = warehouse.read(dimension.table).select(
        natural_id, col(key).alias(f"new_{key}")
    )
    key_map = lookup(existing, canonical_keys, [natural_id], spread_by=key).select(
        key, f"new_{key}"
    )
    return materialize(key_map), canonical_keys.filter(isnull(natural_id)).first()[1]
