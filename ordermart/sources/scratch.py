"""Store intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.files import FileSystem

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_setup_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    Only local mode, where executors share the driver's disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="ordermart-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


@cache
def _session_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    return FileSystem(spark, parent).temporary_folder(parent, "ordermart")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_session_folder(spark)}/{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage. Best for narrow tables that are read in full."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet for column pruning and accurate size statistics."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
