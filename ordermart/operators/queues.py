"""First-in, first-out (FIFO) allocation of supply to demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, struct

from ordermart.operators.windows import (
    forward_fill,
    lead_value,
    running_sum,
    apply_split_window,
)


def match_fifo(
    demand: DataFrame, supply: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Within each group of ``keys``, allocate the nth unit of supply to the nth unit of demand.

    Both tables need a positive ``quantity``, and each is ordered by the ``order_by`` columns it
    has. Returns the ``units`` allocated to each ``demand`` row from each ``supply`` row, both as
    structs; a null ``supply`` marks unmet demand. Null keys never match.

    This avoids a cross join or exploding rows into units. The cumulative quantities of both sides
    are merged into one sequence of boundaries, and each interval between two boundaries is
    assigned to the row covering it on each side. The result therefore has no more rows than the
    two inputs combined, and groups may be of any size.
    """

    def pack_rows(df: DataFrame, side: str) -> DataFrame:
        sort_cols = (name for name in order_by if name in df.columns)
        return df.select(*keys, *sort_cols, "quantity", struct("*").alias(side))

    supply_rows = pack_rows(supply.dropna(subset=list(keys)), "supply")
    combined = pack_rows(demand, "demand").unionByName(
        supply_rows, allowMissingColumns=True
    )
    combined = combined.withColumn("is_supply", isnull("demand"))
    bounds = apply_split_window(
        combined, [*keys, "is_supply"], order_by, end=running_sum("quantity")
    )
    intervals = apply_split_window(
        bounds.select(
            *keys, "is_supply", "demand", "supply", "end", expr("-end AS from_the_back")
        ),
        keys,
        ["from_the_back", "is_supply"],
        taker=forward_fill("demand"),
        giver=forward_fill("supply"),
        start=lead_value("end"),
    )
    allocations = intervals.selectExpr(
        "taker AS demand", "giver AS supply", "end - coalesce(start, 0) AS units"
    )
    return allocations.filter("demand IS NOT NULL AND units > 0")
