"""Validate and parse landed CSV exports, which may have differing headers and malformed lines.

Files are read as a DataFrame of numbered lines, so large files are split across tasks and a
malformed line does not affect any other. Empty lines are ignored; a file's first non-empty line
is its header. A data line is malformed if it has invalid quoting or more fields than the header.

Spark skips files whose names begin with ``_`` or ``.``. Such a file must be delivered under the
name from :func:`escape_file_name`, and is then reported under its original name. If it lands
unescaped, it is rejected with the verdict ``hidden_name``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    try_url_decode,
    url_encode,
    when,
)

from ordermart.errors import DataRejected
from ordermart.functions.csv_fields import split_fields, unquote_fields
from ordermart.functions.text import evaluate_once, null_if_missing
from ordermart.operators.joins import lookup
from ordermart.operators.positions import number_rows, with_file_block
from ordermart.schema import EXPORT_COLUMNS, REQUIRED_COLUMNS
from ordermart.sources.files import FileSystem

log = logging.getLogger(__name__)

FILE_VALIDATION_COLUMNS = (
    "file_name",
    "col_count",
    "row_count",
    "missing_columns",
    "verdict",
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_ESCAPE_PREFIX = "escaped-"
_NEEDS_ESCAPE = (
    rf"^(?:[_.]|{_ESCAPE_PREFIX}|\z)|[/:\\*?\[\]{{}}\p{{Cntrl}}]|\._COPYING_\z"
)


def escape_file_name(name: Column) -> Column:
    """Return ``name`` unchanged if it is safe for Spark to list, otherwise ``escaped-NAME.txt``.

    ``NAME`` is the URL-encoded original name.
    """
    encoded = replace(url_encode(name), lit("*"), lit("%2A"))
    escaped = concat(lit(_ESCAPE_PREFIX), encoded, lit(".txt"))
    return when(name.rlike(_NEEDS_ESCAPE), escaped).otherwise(name)


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``directory`` as numbered lines; see :func:`inspect_unread_files` for skipped files."""
    return number_lines(with_file_block(spark.read.text(directory)))


def number_lines(scan: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` from a text scan with block metadata."""
    # The path is a URI, so a plus sign is literal and must not be decoded as a space.
    name = expr("url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))")
    numbered = number_rows(scan, "line_no", per_file=True).withColumn("landed_as", name)
    return numbered.select(
        _unescape_file_name(), "line_no", col("value").alias("line_text")
    )


def inspect_unread_files(spark: SparkSession, directory: str) -> DataFrame | None:
    """Return :func:`inspect_files` results for zero-byte and hidden files, or None if none exist."""
    fs = FileSystem(spark, directory)
    hidden = fs.hidden_files(directory)
    if hidden:
        log.warning(
            "%d files in %s have hidden names, such as %s",
            len(hidden),
            directory,
            hidden[0],
        )
    names = hidden + [name for name in fs.empty_files(directory) if name[0] not in "_."]
    if not names:
        return None
    landed = spark.createDataFrame([(name,) for name in names], "landed_as string")
    is_hidden = col("file_name").isin(hidden)
    empty_lines = landed.select(
        _unescape_file_name(), expr("1L AS line_no"), expr("'' AS line_text")
    )
    null_if_hidden = {
        c: when(~is_hidden, col(c)) for c in (*FILE_VALIDATION_COLUMNS[1:4], "header")
    }
    verdict = when(is_hidden, "hidden_name").otherwise(col("verdict"))
    return inspect_files(empty_lines).withColumns(
        {**null_if_hidden, "verdict": verdict}
    )


def inspect_files(lines: DataFrame) -> DataFrame:
    """Return ``FILE_VALIDATION_COLUMNS``, ``header`` and ``header_line_no`` for each file.

    The verdict is, in order of precedence, ``missing_columns``, ``empty`` (no data lines) or ``ok``.
    """
    files = lines.groupBy("file_name").agg(
        expr("min(struct(line_no, line_text)) FILTER (WHERE line_text != '') AS first"),
        expr("greatest(count_if(line_text != '') - 1, 0) AS row_count"),
    )
    column_names = coalesce(unquote_fields(split_fields("header")), array())
    missing = array_except(lit(list(REQUIRED_COLUMNS)), "header")
    verdict = """CASE WHEN missing_columns != '' THEN 'missing_columns'
                      WHEN row_count = 0 THEN 'empty' ELSE 'ok' END"""
    return (
        files.withColumn(
            "header", regexp_replace("first.line_text", f"^{_BYTE_ORDER_MARK}", "")
        )
        .withColumn("header", column_names)
        .withColumns(
            {"col_count": size("header"), "missing_columns": array_join(missing, ",")}
        )
        .withColumn("verdict", expr(verdict))
        .selectExpr(
            *FILE_VALIDATION_COLUMNS, "header", "first.line_no AS header_line_no"
        )
    )


def require_accepted(files: DataFrame) -> None:
    """Raise if any file was rejected, listing the reasons and every missing required column."""
    rejected = (
        files.filter("verdict != 'ok'")
        .selectExpr(
            "count(*) AS files",
            "min(file_name) AS example",
            "count_if(verdict = 'empty') AS without_rows",
            "count_if(verdict = 'hidden_name') AS hidden",
            *(
                f"count_if(NOT array_contains(header, '{name}')) AS {name}"
                for name in REQUIRED_COLUMNS
            ),
        )
        .first()
    )
    if rejected.files:
        reasons = [
            f"{rejected[name]} lack {name}"
            for name in REQUIRED_COLUMNS
            if rejected[name]
        ]
        reasons += (
            [f"{rejected.without_rows} have no rows"] if rejected.without_rows else []
        )
        reasons += [f"{rejected.hidden} have hidden names"] if rejected.hidden else []
        message = f"{rejected.files} files refused, such as {rejected.example}: {', '.join(reasons)}"
        raise DataRejected(message, rejected.files)


def parse_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse accepted files' data lines into export columns, keeping raw text if ``malformed``.

    Fields are mapped by exact name using each file's own header. Columns absent from the header,
    fields absent from a short line and missing-value tokens become null. Other values are
    unquoted but otherwise unchanged.
    """
    positions = ", ".join(
        f"nullif(int(array_position(header, '{c}')), 0)" for c in EXPORT_COLUMNS
    )
    layouts = files.filter("verdict = 'ok'").selectExpr(
        "file_name", "header_line_no", "col_count", f"array({positions}) AS slots"
    )
    data_lines = (
        lookup(lines, layouts, ["file_name"], spread_by="line_no")
        .filter("line_no > header_line_no AND line_text != ''")
        .withColumn("fields", evaluate_once(split_fields("line_text")))
    )
    malformed_expr = "coalesce(array_size(fields) > col_count, true) AS malformed"
    field_exprs = [
        f"try_element_at(fields, slots[{i}]) AS {c}"
        for i, c in enumerate(EXPORT_COLUMNS)
    ]
    return (
        data_lines.withColumn("fields", unquote_fields(col("fields")))
        .selectExpr("file_name", "line_no", "line_text", malformed_expr, *field_exprs)
        .withColumns({name: null_if_missing(name) for name in EXPORT_COLUMNS})
        .withColumn("line_text", expr("if(malformed, line_text, NULL)"))
    )


def _unescape_file_name() -> Column:
    """Recover ``file_name`` from the ``landed_as`` column by reversing :func:`escape_file_name`."""
    decoded = try_url_decode(
        regexp_extract("landed_as", rf"^{_ESCAPE_PREFIX}(.*)\.txt\z", 1)
    )
    is_escaped = col("landed_as").like(f"{_ESCAPE_PREFIX}%.txt")
    return coalesce(when(is_escaped, decoded), "landed_as").alias("file_name")
