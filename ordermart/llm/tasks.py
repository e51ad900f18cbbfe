"""Helpers for applying vectorized Python functions to a text column in bounded chunks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import ordermart
from ordermart.llm.rows import columns_except, sanitize_text
from ordermart.sources.files import FileSystem
from ordermart.sources.scratch import new_scratch_path

# Intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so it does not have to be installed on them."""
    package_dir = Path(ordermart.__file__).parent
    if not package_dir.is_dir():
        return  # Loaded from a --py-files archive, which executors already receive.
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark)}.zip"
    fs = FileSystem(spark, path)
    fs.write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.absolute(path))


def with_derived_columns(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df``, replacing existing columns with the same names.

    ``compute`` receives a chunk of complete texts from ``text_col``, with nulls replaced by
    empty strings, and returns one array or list per output column.
    """
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def derived(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_chunks(batch, chunk_bytes):
                columns = [
                    pa.array(c, f.type)
                    for c, f in zip(compute(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Wrap the UDF in a generator so Spark does not re-evaluate it for each filter on its output.
    results = inline(array(derived(sanitize_text(text_col))))
    return df.select(*columns_except(df, output_schema.names), results)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes``. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    start = 0
    while start < len(texts):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes)),
            start + CHUNK_ROWS,
        )
        yield texts[start:end]
        start = end
