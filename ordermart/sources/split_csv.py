"""Parallel reader for large CSV files with multiline quoted values.

Spark reads such a file in a single task, since a block may start inside a quoted value. This
reader makes two passes. A lightweight first pass computes each block's initial quote state. In
the second, each task assembles its lines into records, and only records that span a block or
Arrow batch boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    from_csv,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from ordermart.errors import DataRejected
from ordermart.functions.csv_fields import ends_inside_quotes
from ordermart.functions.text import evaluate_once, quoted
from ordermart.operators.joins import lookup
from ordermart.operators.positions import with_file_block
from ordermart.sources.scratch import materialize

_BLOCK_KEYS = ["file_path", "block_start"]
_FRAGMENT_SCHEMA = "file_path string, block_start long, record long, batch long, whole boolean, text string"


def read_records(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    dialect: Mapping[str, str],
    position: str,
) -> DataFrame:
    """Read the ``header`` columns as strings, with a row number across all files in ``position``.

    The files must be UTF-8 and comma-separated. Like Spark's own reader, this skips empty lines
    and fails on a wrong field count or a header mismatch between files.
    """
    lines = with_file_block(spark.read.text(path, lineSep="\n")).withColumns(
        {
            # Whether the line ends inside quotes when it starts outside (opens) or inside (stays).
            "opens": ends_inside_quotes(col("value")),
            "stays": ends_inside_quotes(concat(lit('"'), "value")),
        }
    )

    def parse_fields(text: Column) -> Column:
        schema_ddl = ", ".join(f"c{i} string" for i in range(len(header)))
        return from_csv(text, schema_ddl, {**dialect, "mode": "FAILFAST"})

    fragments = _parse_fragments(lines, *_block_states(lines)).withColumn(
        "is_header", expr("block_start = 0 AND record = 1")
    )
    text = when(col("is_header"), ltrim("text", lit("\N{ZERO WIDTH NO-BREAK SPACE}")))
    text = text.otherwise(col("text"))
    is_complete = col("whole")
    parsed = materialize(
        fragments.withColumns(
            {
                "fields": when(is_complete, parse_fields(text)),
                "text": when(~is_complete, text),
            }
        )
    )

    # A block's leading continuation fragment is numbered 0, which maps it to the previous record.
    blocks = parsed.groupBy(*_BLOCK_KEYS).agg(F.max("record").alias("records"))
    data_record_count = expr("records - int(block_start = 0 AND records > 0)")
    offset = F.sum(data_record_count).over(Window.orderBy(*_BLOCK_KEYS)) - col(
        "records"
    )
    block_offsets = materialize(blocks.select(*_BLOCK_KEYS, offset.alias("shift")))
    numbered = lookup(parsed, block_offsets, _BLOCK_KEYS, spread_by="record")
    numbered = numbered.withColumn("number", expr("shift + record"))
    parts = sort_array(collect_list(struct("block_start", "batch", "text")))["text"]
    reassembled = materialize(
        numbered.filter(~is_complete)
        .groupBy("file_path", "number")
        .agg(
            F.max("is_header").alias("is_header"), array_join(parts, "\n").alias("text")
        )
        .select(
            "file_path", "number", "is_header", evaluate_once(parse_fields(col("text")))
        )
    )
    records = (
        numbered.filter(is_complete)
        .select(*reassembled.columns[:3], "fields")
        .union(reassembled)
    )

    column_names = array(*(lower(f"fields.c{i}") for i in range(len(header))))
    headers = (
        records.filter("is_header")
        .groupBy(column_names)
        .agg(F.min("file_path"))
        .take(2)
    )
    if len(headers) > 1:
        raise DataRejected(f"The headers of {headers[0][1]} and {headers[1][1]} differ")
    columns = (f"fields.c{i} AS {quoted(name)}" for i, name in enumerate(header))
    return records.filter("NOT is_header").selectExpr(
        *columns, f"number AS {quoted(position)}"
    )


def _block_states(lines: DataFrame) -> tuple[dict[tuple[str, int], bool], set[str]]:
    """Return whether each block starts inside quotes, and the set of files with CRLF line endings.

    Most lines either set the quote state regardless of its previous value or leave it unchanged.
    A block can therefore be summarized by its last state-setting line and the rare later lines
    that toggle the state. One row per block is collected to the driver, which is no more than
    Spark already holds in task metadata.
    """
    blocks = (
        lines.withColumn("id", monotonically_increasing_id())
        .groupBy(*_BLOCK_KEYS)
        .agg(
            expr("max(2 * id + int(opens)) FILTER (WHERE opens = stays) AS decider"),
            expr("collect_list(id) FILTER (WHERE opens AND NOT stays) AS reversers"),
            expr(
                r"min(2 * id + int(endswith(value, '\r'))) % 2 = 1 AS carriage_return"
            ),
        )
        .selectExpr(
            *_BLOCK_KEYS,
            "decider % 2 = 1 AS decided",
            "size(filter(reversers, id -> 2 * id > coalesce(decider, -1))) % 2 = 1 AS reversed",
            "carriage_return",
        )
    )
    starts_in_quotes, crlf_files = {}, set()
    for file_path, file_blocks in groupby(
        sorted(blocks.collect()), lambda block: block.file_path
    ):
        in_quotes = False
        for block in file_blocks:
            starts_in_quotes[file_path, block.block_start] = in_quotes
            in_quotes = (
                in_quotes if block.decided is None else block.decided
            ) != block.reversed
            if block.block_start == 0 and block.carriage_return:
                crlf_files.add(file_path)
        if in_quotes:
            raise DataRejected(f"{file_path} ends inside a quoted value")
    return starts_in_quotes, crlf_files


def _parse_fragments(
    lines: DataFrame,
    starts_in_quotes: dict[tuple[str, int], bool],
    crlf_files: set[str],
) -> DataFrame:
    """Assemble each block's records, numbered from 1; ``whole`` is false for partial records."""
    broadcast_states = lines.sparkSession.sparkContext.broadcast(
        (starts_in_quotes, crlf_files)
    )
    column_names = [column.split()[0] for column in _FRAGMENT_SCHEMA.split(", ")]

    # Nested so that it is pickled by value and executors do not need to import this package.
    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (initial_states, crlf_paths), block_key = broadcast_states.value, None
        for batch_no, batch in enumerate(batches):
            fragments, parts = [], None
            columns = (
                batch[i].to_numpy(zero_copy_only=False).tolist() for i in range(5)
            )
            for line, file_path, block_start, opens_quote, stays_in_quotes in zip(
                *columns
            ):
                if (file_path, block_start) != block_key:
                    block_key = (file_path, block_start)
                    record_no = 0
                    parts = None
                    in_quotes = initial_states[block_key]
                    line_end = "\r" * (file_path in crlf_paths)
                line = line.removesuffix(line_end)
                if not (in_quotes or line):
                    continue
                if not in_quotes or parts is None:
                    record_no = record_no + (not in_quotes)
                    parts = []
                    starts_record = not in_quotes
                    fragments.append([*block_key, record_no, batch_no, False, parts])
                parts.append(line)
                in_quotes = stays_in_quotes if in_quotes else opens_quote
                fragments[-1][4] = starts_record and not in_quotes
            if fragments:
                *metadata, line_groups = map(list, zip(*fragments))
                yield pa.record_batch(
                    [*metadata, list(map("\n".join, line_groups))], column_names
                )

    return lines.select("value", *_BLOCK_KEYS, "opens", "stays").mapInArrow(
        assemble_records, _FRAGMENT_SCHEMA
    )
