"""File and directory operations for any file system that Spark supports."""

from __future__ import annotations

from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or local disk, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(path)
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(jvm_path).toString()

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._at(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._at(relative_path))

    def create(self, relative_path: str = "") -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._at(relative_path))

    def write(self, relative_path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._at(relative_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_lines(self, relative_path: str) -> list[str]:
        """Read all lines of a small text file."""
        stream = self._fs.open(self._at(relative_path))
        try:
            return stream.readAllBytes().decode().splitlines()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``.

        Raises ``FileNotFoundError`` if the source is missing, for example after a concurrent move.
        """
        cause = None
        try:
            if self.has(source) and self._fs.rename(self._at(source), self._at(target)):
                return
        except Py4JJavaError as error:
            cause = error
        if not self.has(source):
            raise FileNotFoundError(f"{self.path} has no {source}") from cause
        raise OSError(f"could not move {source} to {target} in {self.path}") from cause

    def remove(self, relative_path: str) -> None:
        """Recursively delete a subdirectory. Callers must only pass paths they named and wrote."""
        self._fs.delete(self._at(relative_path), True)

    def modified_at(self, relative_path: str) -> datetime:
        """Return the last modification time of a file or directory, in UTC."""
        millis = self._fs.getFileStatus(self._at(relative_path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def n_bytes(self, relative_path: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._at(relative_path)).getLength()
