"""Recover the position of each row in its source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from ordermart.operators.joins import lookup
from ordermart.sources.scratch import materialize


def with_file_block(scan: DataFrame) -> DataFrame:
    """Add each row's ``file_path`` and ``block_start`` to a batch or streaming file scan."""
    return scan.selectExpr(
        "*", "_metadata.file_path", "_metadata.file_block_start AS block_start"
    )


def number_rows(scan: DataFrame, output_col: str, per_file: bool) -> DataFrame:
    """Number the rows of :func:`with_file_block` from 1, per file or across files in path order.

    A task reads its file block in order, so ids are consecutive within a block. Offsetting them
    by the row counts of the preceding blocks gives each position without sorting the rows.
    """
    block_keys = ["file_path", "block_start"]
    rows = materialize(scan.withColumn("_id", monotonically_increasing_id()))
    stats = rows.groupBy(*block_keys).agg(
        expr("min(_id) AS first_id"), expr("count(*) AS size")
    )
    window = (Window.partitionBy("file_path") if per_file else Window).orderBy(
        *block_keys
    )
    offset = F.sum("size").over(window) + expr("1 - size - first_id")
    offsets = materialize(stats.select(*block_keys, offset.alias("_shift")))
    joined = lookup(rows, offsets, block_keys, spread_by="_id")
    return joined.withColumn(output_col, expr("_id + _shift")).drop(
        "_id", "_shift", "block_start"
    )
