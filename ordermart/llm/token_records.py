"""Read and write token ids as length-delimited records, with offset indexes for shuffled reads.

A dataset is a directory containing:

``part-*.tfrecord``
    One record per document, in ascending ``doc_id`` order across all files; see ``framing``.
    The payload holds the ids as little-endian uint16 if they all fit, otherwise as uint32.
``part-*.index``
    One ``INDEX_ENTRY_DTYPE`` entry per record, for random access.
``manifest``
    A Parquet table with one row per file. Spark commits it last, and readers treat it as the
    source of truth.

Tasks write each file under a unique temporary name and then move it to its final path. The sort
makes file contents deterministic, so task retries after executor loss are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, xxhash64

from ordermart.llm import framing
from ordermart.llm.encoding import ID_TYPE, Encoder
from ordermart.llm.rows import sanitize_text
from ordermart.llm.splitting import to_binary_array, prefix_sums
from ordermart.llm.tasks import CHUNK_BYTES, iter_chunks, ship_library
from ordermart.operators.joins import shuffle_partitions
from ordermart.sources.files import FileSystem

INDEX_ENTRY_DTYPE = np.dtype(
    [("offset", "<i8"), ("n_tokens", "<i8"), ("doc_id", "<i8"), ("no_id", "?")]
)

_MANIFEST_SCHEMA = "file string, id_bytes int, n_records long, n_tokens long"
_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, file string, offset long, id_bytes int"
)
_RECORDS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    file_bytes: int = 256 * 1024**2,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write a new dataset to ``path``.

    ``tokenizer_path`` points to a ``tokenizers`` file. ``path`` must be accessible to both
    Spark and PyArrow. Output rolls over to a new file about every ``file_bytes`` bytes.

    Each row becomes one record regardless of length; a null or empty text yields only ``eos_id``.
    Null document ids sort first, and rows with the same id are ordered by a hash of their text.
    Other columns are ignored. Empty input produces a dataset with no records.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, path)
    if fs.matching(f"{path}/*"):
        raise FileExistsError(f"{path} is not empty")
    uri = fs.absolute(path)
    ship_library(spark)
    encoder = Encoder(tokenizer_path)
    id_bytes = 2 if max(encoder.id_limit, eos_id + 1) <= 1 << 16 else 4
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, bytes]]:
        bytes_written = 0
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_chunks(batch["text"], 2 * CHUNK_BYTES):
                ids, bounds = broadcast_encoder.value.encode(texts, eos_id)
                payloads = to_binary_array(
                    ids.astype(f"<u{id_bytes}"), bounds
                ).to_pylist()
                for record in framing.frame_records(payloads):
                    yield bytes_written // file_bytes, next(doc_ids), record
                    bytes_written += len(record)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_number, records in groupby(encode_records(batches), itemgetter(0)):
            name = f"part-{TaskContext.get().partitionId():07d}-{file_number:07d}"
            index = _write_file(uri, name, (record[1:] for record in records), id_bytes)
            row = (
                [name],
                pa.array([id_bytes], pa.int32()),
                [len(index)],
                [index["n_tokens"].sum()],
            )
            yield pa.record_batch(
                list(row), ["file", "id_bytes", "n_records", "n_tokens"]
            )

    sanitized = docs.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    ordered = sanitized.orderBy("doc_id", xxhash64("text"))
    ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the record index: ``doc_id``, ``start``, ``n_tokens``, ``file`` and ``offset``.

    ``start`` is the total token count of all preceding records. Rows can be filtered or
    reordered before being passed to :func:`fetch_records`.
    """
    ship_library(spark)
    uri = FileSystem(spark, path).absolute(path)

    def read_index_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_stream(f"{root}/{manifest_row['file']}.index") as stream:
                index = np.frombuffer(stream.read(), INDEX_ENTRY_DTYPE)
            columns = {
                "doc_id": pa.array(index["doc_id"].copy(), mask=index["no_id"].copy()),
                "start": manifest_row["start"] + prefix_sums(index["n_tokens"])[:-1],
                "n_tokens": index["n_tokens"].copy(),
                "file": pa.repeat(manifest_row["file"], len(index)),
                "offset": index["offset"].copy(),
                "id_bytes": np.full(len(index), manifest_row["id_bytes"], np.int32),
            }
            yield pa.record_batch(columns)

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    file_window = Window.orderBy("file")
    file_offsets = manifest.withColumns(
        {
            "start": F.sum("n_tokens").over(file_window) - col("n_tokens"),
            "number": row_number().over(file_window) - 1,
        }
    )
    return file_offsets.repartitionById(max(manifest.count(), 1), "number").mapInArrow(
        read_index_files, _INDEX_SCHEMA
    )


def fetch_records(index: DataFrame, path: str) -> DataFrame:
    """Fetch the records referenced by rows from :func:`read_index`, preserving row order.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids``, with ``ids`` packed as little-endian
    uint32. The read fails if a record has an invalid length or checksum.
    """
    uri = FileSystem(index.sparkSession, path).absolute(path)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        for batch in batches:
            chunk_ids = prefix_sums(batch["n_tokens"].to_numpy())[:-1] // CHUNK_BYTES
            for start, end in pairwise(
                [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
            ):
                entries = batch[start:end]
                payloads = framing.unframe_records(
                    list(_read_records(fs, root, entries))
                )
                ids = np.frombuffer(b"".join(payloads), f"<u{entries['id_bytes'][0]}")
                bounds = prefix_sums(entries["n_tokens"].to_numpy())
                values = to_binary_array(ids.astype(ID_TYPE), bounds)
                metadata = entries.select(["doc_id", "start", "n_tokens"])
                yield metadata.append_column("ids", values.cast(pa.binary()))

    return index.mapInArrow(fetch_partition, _RECORDS_SCHEMA)


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records in write order or seeded random order. Only the index is shuffled."""
    index = read_index(spark, path)
    if shuffle_seed is not None:
        shuffle_key = xxhash64(lit(shuffle_seed), "start")
        index = index.repartitionByRange(
            shuffle_partitions(spark), shuffle_key
        ).sortWithinPartitions(shuffle_key)
    return fetch_records(index, path)


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://"), safe=":/@")
    )


def _write_file(
    uri: str, name: str, records: Iterable[tuple[int | None, bytes]], id_bytes: int
) -> np.ndarray:
    """Write one record file and its index file, and return the index."""
    fs, root = _resolve_filesystem(uri)
    fs.create_dir(root)
    temp_path = f"{root}/.{name}-{uuid4().hex}"
    with fs.open_output_stream(f"{temp_path}.tfrecord") as stream:

        def write_and_index_records() -> Iterator[tuple]:
            for doc_id, record in records:
                n_tokens = (len(record) - framing.FRAME_OVERHEAD_BYTES) // id_bytes
                yield stream.tell(), n_tokens, doc_id or 0, doc_id is None
                stream.write(record)

        index = np.fromiter(write_and_index_records(), INDEX_ENTRY_DTYPE)
    with fs.open_output_stream(f"{temp_path}.index") as stream:
        stream.write(index.tobytes())
    for suffix in ("tfrecord", "index"):
        fs.move(f"{temp_path}.{suffix}", f"{root}/{name}.{suffix}")
    return index


def _read_records(
    fs: pyarrow.fs.FileSystem, root: str, entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the framed records for ``entries``, coalescing adjacent records into one read."""
    files = entries["file"].to_numpy(zero_copy_only=False)
    starts = entries["offset"].to_numpy()
    payload_sizes = entries["n_tokens"].to_numpy() * entries["id_bytes"].to_numpy()
    ends = starts + payload_sizes + framing.FRAME_OVERHEAD_BYTES
    read_boundaries = (
        np.flatnonzero((files[1:] != files[:-1]) | (starts[1:] != ends[:-1])) + 1
    )
    for start_row, end_row in pairwise([0, *read_boundaries, len(files)]):
        base_offset = starts[start_row]
        with fs.open_input_file(f"{root}/{files[start_row]}.tfrecord") as file:
            data = file.read_at(ends[end_row - 1] - base_offset, base_offset)
        yield from (
            data[a:b]
            for a, b in pairwise([0, *(ends[start_row:end_row] - base_offset)])
        )
