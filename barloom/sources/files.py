"""Read and write small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from barloom.session import new_scratch_path


class ConcurrentWriteError(RuntimeError):
    """Raised when a concurrent writer committed first. Nothing was changed, so the job is safe to retry."""


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        root = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> HadoopDirectory:
        """Create a temporary directory, deleted on exit, under the session's shared directory."""
        temp_dir = cls(spark, new_scratch_path(spark))
        temp_dir._system.mkdirs(temp_dir._root)
        temp_dir._system.deleteOnExit(temp_dir._root)
        return temp_dir

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._root.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._system.exists(self._child(name))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Serialize ``content`` to JSON and write it with :meth:`create`."""
        self.create(name, json.dumps(content, indent=1).encode())

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a new file. Never overwrites an existing file."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            self._system.delete(temp_path, False)
            raise ConcurrentWriteError(f"{self.uri}/{name} exists already")

    def _child(self, name: str) -> Any:
        return self._root.suffix(f"/{name}")


class DocumentLog:
    """An append-only log of JSON documents, versioned consecutively from 1. The latest version is current."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopDirectory(spark, path)

    def last_number(self) -> int:
        """Return the latest version, or 0 if the log is empty. Uses binary search instead of a directory listing."""
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._folder.has(self._name(mid)) else (low, mid)
        return low

    def read(self, version: int) -> Any:
        """Read the document at ``version``."""
        return self._folder.read_json(self._name(version))

    def write(self, version: int, document: Any) -> None:
        """Write the document as ``version``, raising :class:`ConcurrentWriteError` if that version exists."""
        self._folder.create_json(self._name(version), document)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
