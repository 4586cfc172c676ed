"""Read a streaming query's source progress from its checkpoint."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.files import HadoopPath


def _strip_scheme(path_col: str) -> Column:
    return F.regexp_replace(path_col, r"^[\w+.-]+:/+", "/").alias("file")


class SourcePosition:
    """A single-source query's position after ``n_batches`` (default: all committed batches)."""

    def __init__(
        self, spark: SparkSession, checkpoint: str, n_batches: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = HadoopPath(spark, checkpoint)
        if n_batches is None:
            commits = (
                int(path.partition("/")[2])
                for path in self._folder.find("commits/[0-9]*")
            )
            n_batches = max(commits, default=-1) + 1
        self.n_batches = n_batches

    def offsets(self) -> str | None:
        """Return the source offsets as JSON, or None before the first batch or once purged."""
        offset_file = f"offsets/{self.n_batches - 1}"
        return (
            self._folder.read_lines(offset_file)[-1]
            if self._folder.has(offset_file)
            else None
        )

    def files(self) -> DataFrame:
        """Return the ``path`` of each file that a file source has processed."""
        log_paths = [f"{self._folder.path}/sources/0"] if self.n_batches else []
        # A running query deletes log files after compacting them into a later one.
        log_df = self._spark.read.load(
            log_paths, "json", "path string, batchId long", ignoreMissingFiles=True
        )
        # The source log has its own batch IDs, which may be ahead of the query's after a crash.
        log_offset = json.loads(self.offsets() or "{}").get(
            "logOffset", self.n_batches - 1
        )
        return log_df.where(F.col("batchId") <= log_offset).select("path").distinct()

    def unread(self, path: str, schema: str) -> DataFrame:
        """Return the rows in the unprocessed files of the file source at ``path``."""
        source_df = self._spark.read.load(
            path, "parquet", schema, recursiveFileLookup=True
        )
        with_file_df = source_df.select("*", _strip_scheme("_metadata.file_path"))
        processed_df = self.files().select(_strip_scheme("path"))
        return with_file_df.join(processed_df, "file", "left_anti").drop("file")

    def spent_files(self, path: str) -> DataFrame:
        """Return the ``path`` of each processed file that is still in the source directory."""
        files_df = self._spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        with_file_df = files_df.select("path", _strip_scheme("_metadata.file_path"))
        processed_df = self.files().select(_strip_scheme("path"))
        return with_file_df.join(processed_df, "file", "left_semi").drop("file")
