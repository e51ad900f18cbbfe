"""Read CSV files by header column name and write them with values preserved exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ordermart.errors import DataRejected
from ordermart.functions.text import (
    MISSING_TOKENS,
    MissingTokens,
    null_if_missing,
    to_iso_text,
)
from ordermart.operators.positions import number_rows, with_file_block
from ordermart.schema import DATE_COLUMNS, EXPORT_COLUMNS, RAW_SCHEMA, REQUIRED_COLUMNS
from ordermart.sources import split_csv

# A file is read in parallel if it is at least this many times Spark's input split size.
LARGE_FILE_SPLITS = 4

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def require_columns(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return ``df``, or raise an error listing all missing ``columns`` (case-sensitive)."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise DataRejected(
            f"The input lacks the columns {', '.join(missing)}", len(missing)
        )
    return df


def require_non_empty(df: DataFrame) -> DataFrame:
    if df.isEmpty():
        raise DataRejected("The input has no rows")
    return df


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` to a new directory as CSV files with headers, one per partition.

    Values are quoted as needed. Single-column output is always quoted, as readers skip blank lines.
    """
    df.write.csv(
        path, quoteAll=len(df.columns) == 1, compression=compression, **_DIALECT
    )


def read_csv(
    spark: SparkSession, path: str | list[str], **options: str | bool
) -> DataFrame:
    """Read CSV files with headers as string columns; ``options`` override the reader defaults.

    All files must have the same header. A header mismatch or wrong field count fails the read
    instead of shifting values into the wrong columns. Supporting multiline quoted values limits
    Spark to one task per file; if there are none, ``multiLine=False`` lets it split large files.
    """
    defaults = {
        **_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.options(**{**defaults, "columnPruning": False, **options}).csv(
        path
    )


def read_columns(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    missing: MissingTokens = MISSING_TOKENS,
) -> DataFrame:
    """Read the ``schema`` columns by name and cast to their declared types, ignoring others."""
    raw = require_columns(read_csv(spark, path), schema.names).select(schema.names)
    return raw.withColumns(
        {f.name: null_if_missing(f.name, missing).cast(f.dataType) for f in schema}
    )


def read_export(
    spark: SparkSession,
    path: str,
    date_format: str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read an order export, returning ``row_no`` and the twenty export columns as raw strings.

    If the export has no ``row_no`` column, rows are numbered by file name and position.
    ``date_format`` is the source date pattern, if not ISO. Large files are split across tasks
    unless reader ``options`` are given, since those may specify a different dialect.
    """
    export = require_columns(read_csv(spark, path, **options), EXPORT_COLUMNS)
    has_row_no = "row_no" in export.columns
    if not options and _has_large_file(spark, path):
        dialect = {
            key: str(value) for key, value in _DIALECT.items() if key != "header"
        }
        export = split_csv.read_records(spark, path, export.columns, dialect, "_row")
    elif not has_row_no:
        export = number_rows(with_file_block(export), "_row", per_file=False)
    export = export.withColumn(
        "row_no", col("row_no" if has_row_no else "_row").cast("long")
    )
    if date_format:
        export = export.withColumns(
            {c: to_iso_text(c, date_format) for c in DATE_COLUMNS}
        )
    return export.select(RAW_SCHEMA.names)


def _has_large_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.format("binaryFile").load(path)
    max_file_bytes, total_bytes = files.agg(F.max("length"), F.sum("length")).first()
    conf = spark._jsparkSession.sessionState().conf()
    parallelism = spark.sparkContext.defaultParallelism
    bytes_per_core = max(total_bytes // parallelism, conf.filesOpenCostInBytes())
    return max_file_bytes >= LARGE_FILE_SPLITS * min(
        bytes_per_core, conf.filesMaxPartitionBytes()
    )
