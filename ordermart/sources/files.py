"""Helpers for small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(common_)?metadata|_(started|committed)_\d+|\..*\.crc"
)


@dataclass(frozen=True)
class FileInfo:
    path: str
    modified_ms: int


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def matching(self, pattern: str) -> list[FileInfo]:
        matches = self._system.globStatus(self._path(pattern)) or []
        return [
            FileInfo(file.getPath().toString(), file.getModificationTime())
            for file in matches
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the matching path that sorts last, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def empty_files(self, directory: str) -> list[str]:
        """List the names of zero-byte files in ``directory``, non-recursively."""
        entries = self._system.listStatus(self._path(directory))
        return [
            file.getPath().getName()
            for file in entries
            if not file.getLen() and file.isFile()
        ]

    def hidden_files(self, directory: str) -> list[str]:
        """List file names in ``directory`` that Spark's readers skip, excluding metadata files."""
        matches = self._system.globStatus(self._path(f"{directory}/[_.]*")) or []
        names = (file.getPath().getName() for file in matches if file.isFile())
        return [name for name in names if not _METADATA_FILE_PATTERN.fullmatch(name)]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_whole(self, path: str, text: str) -> bool:
        """Create a file atomically via write and rename. Return False if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
        self.write_text(temp_path, text)
        if not self.exists(path) and self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            return True
        self._system.delete(self._path(temp_path), False)
        return False

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        temp_dir = f"{parent}/{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def temporary_file(self, parent: str, text: str) -> Iterator[str]:
        """Create a temporary file that is deleted when the context exits."""
        path = self.absolute(f"{parent}/{uuid4().hex}")
        self.write_text(path, text)
        try:
            yield path
        finally:
            self._system.delete(self._path(path), False)
