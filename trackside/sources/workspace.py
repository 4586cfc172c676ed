"""The root directory for a job's tables, checkpoints and models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackside.files import HadoopPath
from trackside.scratch import new_scratch_path
from trackside.sources.layout import TableSpec
from trackside.sources.tables import PublishedTable, StoredTable
from trackside.sources.versions import VersionStore


class Workspace:
    """A job's output directory. A job restarted with the same ``root`` resumes where it left off.

    Without a ``root``, a new directory under ``spark.checkpoint.dir`` is used, and catalog names
    get a suffix so that a trial run cannot collide with a production table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark)
        self._suffix = "" if root else f"_{self.root[-12:]}"

    def path(self, name: str) -> str:
        """Return the path of an entry in the workspace."""
        return f"{self.root}/{name}"

    def public_name(self, name: str) -> str:
        """Return the name used to register a workspace table or query in the session."""
        return name + self._suffix

    def table(self, spec: TableSpec, path: str | None = None) -> PublishedTable:
        """Open or create a table, by default in a directory named after it."""
        path = path or self.path(spec.name)
        return PublishedTable(self.spark, spec, path, self.public_name(spec.name))

    def stored(self, spec: TableSpec, path: str | None = None) -> StoredTable:
        """Open another job's table for reading. That job may be writing to it concurrently."""
        path = path or self.path(spec.name)
        table = StoredTable(self.spark, spec, path)
        if not table.exists():
            raise FileNotFoundError(f"no table has been published in {path}")
        return table

    def filled(self, spec: TableSpec, build_df: Callable[[], DataFrame]) -> StoredTable:
        """Open a table for reading, populating it from ``build_df()`` if it was never published."""
        table = StoredTable(self.spark, spec, self.path(spec.name))
        if not table.version():
            self.table(spec).replace(build_df())
        return table

    def expired_versions(self) -> list[str]:
        """Return the directories of the workspace's table versions that are no longer needed."""
        markers = HadoopPath(self.spark, self.root).find("*/_head")
        tables = (
            HadoopPath(self.spark, self.path(marker.partition("/")[0]))
            for marker in markers
        )
        return [path for table in tables for path in VersionStore(table).expired()]

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return HadoopPath(self.spark, self.path(f"checkpoints/{job_name}")).path
