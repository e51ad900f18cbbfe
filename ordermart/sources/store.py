"""Atomic commits across multiple tables.

Spark commits one directory at a time, but a job's tables and its progress metadata must change
together. Data is therefore always written to new directories, and a small versioned JSON
manifest lists the current ones. Readers see either the old snapshot or the new one, a failed
job has no visible effect, and files that may be in use by readers are never modified.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from copy import deepcopy
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.errors import TargetBusy
from ordermart.session import map_concurrently
from ordermart.sources.csv_files import read_columns, write_csv
from ordermart.sources.files import FileSystem
from ordermart.sources.lock import require_lease
from ordermart.sources.scratch import new_scratch_path

# Compact a table's appended folders above this count to keep reads fast for long-running streams.
MAX_APPENDED_FOLDERS = 32

# Order text compresses about a third smaller than with Spark's default codec.
PARQUET_CODEC = "zstd"

_PARTITION_COLUMN = "part"


class TableStore:
    """A snapshot of the tables under ``root``, taken when this object is created.

    Changes are visible through this object immediately, and to others after :meth:`publish`.
    ``marks`` holds small JSON metadata values, such as the last batch loaded. ``entries``
    describes each table: its schema, its format, and a mapping of folder to partition value
    (``None`` for an unpartitioned folder, which may contain rows of any partition).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        manifest_path = self._files.last_matching(f"{self.root}/_versions/*.json")
        manifest = (
            json.loads(self._files.read_text(manifest_path)) if manifest_path else {}
        )
        self.version: int = manifest.get("version", 0)
        self.entries: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def __contains__(self, name: str) -> bool:
        return name in self.entries

    def folders(
        self, name: str, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the table's folders, optionally only those that may contain ``partitions``."""
        if name not in self:
            raise KeyError(f"{self.root} holds no table {name}")
        return [
            folder if ":" in folder else f"{self.root}/{folder}"
            for folder, partition in self.entries[name]["folders"].items()
            if partitions is None or partition is None or partition in partitions
        ]

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all rows from the folders selected by :meth:`folders`."""
        return self._read_folders(name, self.folders(name, partitions))

    def replace(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Overwrite the table with ``df``, written as ``parquet`` or ``csv`` files."""
        self._enter(
            name, df.schema, {self._write(name, df, file_format): None}, file_format
        )

    def append(
        self, name: str, df: DataFrame, cluster_by: str | None = None
    ) -> DataFrame:
        """Append to a Parquet table, creating it if needed, and return the written rows.

        With ``cluster_by``, each file covers one range of that column, enabling data skipping.
        """
        folder = self._write(
            name, df.orderBy(cluster_by) if cluster_by else df, "parquet"
        )
        self._extend(name, df.schema, [folder], cluster_by)
        return self._read_folders(name, [f"{self.root}/{folder}"])

    def route(
        self,
        df: DataFrame,
        destination_col: str,
        schemas: Mapping[str, StructType],
        append: bool = False,
    ) -> None:
        """Overwrite or append to several tables in one pass, routing rows by ``destination_col``.

        Each table exposes only the columns of ``df`` listed in its entry in ``schemas``.
        """
        parent = f"routed/{uuid4().hex}"
        routed_df = df.withColumnRenamed(destination_col, _PARTITION_COLUMN)
        routed_df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.root}/{parent}")
        for name, schema in schemas.items():
            folder = f"{parent}/{_PARTITION_COLUMN}={name}"
            has_rows = self._files.exists(f"{self.root}/{folder}")
            if not append:
                self.entries.pop(name, None)
            self._extend(name, schema, [folder] if has_rows else [])

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        only: Collection[int] | None = None,
        is_clustered: bool = False,
    ) -> None:
        """Overwrite all partitions, or those in ``only``, with one folder per partition of ``df``.

        Set ``is_clustered`` to skip the shuffle if rows are already clustered by partition.
        """
        parent = f"{name}/{uuid4().hex}"
        keyed_df = df.withColumn(_PARTITION_COLUMN, partition_expr)
        # Rebalancing coalesces small partitions and splits large ones across tasks.
        output_df = (
            keyed_df if is_clustered else keyed_df.hint("rebalance", _PARTITION_COLUMN)
        )
        writer = output_df.write.partitionBy(_PARTITION_COLUMN)
        writer.parquet(f"{self.root}/{parent}", compression=PARQUET_CODEC)
        new_folders = self._files.matching(
            f"{self.root}/{parent}/{_PARTITION_COLUMN}=*"
        )
        values = [int(folder.path.rpartition("=")[2]) for folder in new_folders]
        retained_folders = {
            folder: value
            for folder, value in self._held(name).items()
            if only is not None and value not in only
        }
        self._enter(
            name,
            df.schema,
            retained_folders | {f"{parent}/{_PARTITION_COLUMN}={v}": v for v in values},
        )

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register external Parquet files as a table. They are never copied or modified."""
        self._enter(name, schema, {FileSystem(self.spark, path).absolute(path): None})

    def adopt_all(self, other: TableStore) -> None:
        """Shallow-clone another store's tables and metadata, sharing its data files."""
        self.marks = deepcopy(other.marks)
        for name, entry in other.entries.items():
            folders = dict(zip(other.folders(name), entry["folders"].values()))
            self.entries[name] = {**entry, "folders": folders}

    def compact(self) -> None:
        """Compact each table that has grown by appends into one folder of well-sized files."""
        for name in list(self.entries):
            if len(self.folders(name, partitions=())) > 1:
                self._merge_folders(name, start=0)

    def superseded_folders(self) -> list[str]:
        """List the data folders not referenced by this version, for cleanup by a retention policy.

        They are not deleted here: readers of older snapshots or a running job may still need them.
        """
        referenced = {folder for name in self.entries for folder in self.folders(name)}
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        superseded = []
        for data_folder in self._files.matching(f"{self.root}/[^_]*/{'[0-9a-f]' * 32}"):
            candidates = [data_folder]
            if data_folder.path in referenced_parents:
                candidates = self._files.matching(
                    f"{data_folder.path}/{_PARTITION_COLUMN}=*"
                )
            superseded += [
                folder.path for folder in candidates if folder.path not in referenced
            ]
        return superseded

    def publish(self) -> None:
        """Atomically commit all pending changes as a new version."""
        require_lease(self.root)
        version = self.version + 1
        manifest = json.dumps(
            {"version": version, "marks": self.marks, "tables": self.entries}
        )
        if not self._files.create_whole(
            f"{self.root}/_versions/{version:010}.json", manifest
        ):
            raise TargetBusy(
                f"Another run has published version {version} of {self.root}"
            )
        self.version = version

    def _extend(
        self,
        name: str,
        schema: StructType,
        folders: list[str],
        cluster_by: str | None = None,
    ) -> None:
        """Add folders to a table, running size-tiered compaction if there are too many.

        Leading folders that are larger than all later ones combined are skipped, so a row is
        rewritten only when its folder at least doubles in size.
        """
        self._enter(name, schema, self._held(name) | dict.fromkeys(folders))
        self.entries[name]["cluster_by"] = cluster_by
        if len(self._held(name)) > MAX_APPENDED_FOLDERS:
            sizes = [
                FileSystem(self.spark, folder).size(folder)
                for folder in self.folders(name)
            ]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), 0
            )
            self._merge_folders(name, start)

    def _merge_folders(self, name: str, start: int) -> None:
        df = self._read_folders(name, self.folders(name)[start:])
        sort_key = self.entries[name].get("cluster_by")
        merged = self._write(
            name, df.orderBy(sort_key) if sort_key else df.hint("rebalance"), "parquet"
        )
        self.entries[name]["folders"] = dict.fromkeys(
            [*list(self._held(name))[:start], merged]
        )

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        if self.entries[name]["format"] == "csv":
            return read_columns(self.spark, folders, self._schema(name), missing=[""])
        return self.spark.read.schema(self._schema(name)).parquet(*folders)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self.entries[name]["schema"])

    def _write(self, name: str, df: DataFrame, file_format: str) -> str:
        folder = f"{name}/{uuid4().hex}"
        if file_format == "csv":
            write_csv(df, f"{self.root}/{folder}")
        else:
            df.write.parquet(f"{self.root}/{folder}", compression=PARQUET_CODEC)
        return folder

    def _held(self, name: str) -> dict[str, int | None]:
        return self.entries[name]["folders"] if name in self else {}

    def _enter(
        self, name: str, schema: StructType, folders: dict, file_format: str = "parquet"
    ) -> None:
        self.entries[name] = {
            "format": file_format,
            "folders": folders,
            "schema": schema.jsonValue(),
        }


def open_store(spark: SparkSession, root: str | None) -> TableStore:
    """Open the store at ``root``, or a new store in a scratch folder if no root is given."""
    return TableStore(spark, root or new_scratch_path(spark))


def publish_tables(
    spark: SparkSession, root: str | None, **tables: DataFrame
) -> TableStore:
    """Atomically overwrite the given tables in the store returned by :func:`open_store`."""
    store = open_store(spark, root)
    map_concurrently(spark, tables, lambda name: store.replace(name, tables[name]))
    store.publish()
    return store
