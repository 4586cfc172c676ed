"""Published tables with atomic commits, so readers never see a partial write.

Each change is written as a new version, and the table's catalog view is then switched to it. A
table supports any number of readers and a single writer; a second writer makes the first one fail.
"""

from __future__ import annotations

import logging
import time
from collections import deque
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.files import HadoopPath
from trackside.operators.keyed import max_per_key, null_safe_lookup
from trackside.scratch import cached
from trackside.sources import versions
from trackside.sources.layout import TableSpec
from trackside.sources.versions import PartitionVersion, VersionStore
from trackside.sources.views import CatalogView

_log = logging.getLogger(__name__)


def _layout_marker(spec: TableSpec) -> str:
    return f"_stored_as_{spec.format}" + (
        f"_by_{spec.partition.name}" if spec.partition else ""
    )


def _resolve_stored_spec(spec: TableSpec, table_dir: HadoopPath) -> TableSpec:
    """Return ``spec`` with whichever of its supported partitionings the stored table uses."""
    layouts = [
        spec,
        *(spec.but(partition=partition) for partition in spec.other_partitions),
    ]
    layouts_by_marker = {_layout_marker(layout): layout for layout in layouts}
    for marker in table_dir.find("_stored_as_*"):
        if marker not in layouts_by_marker:
            raise ValueError(
                f"{table_dir.path} is marked {marker}, not {_layout_marker(spec)}"
            )
        return layouts_by_marker[marker]
    return spec


def _collect_partition_values(partitions_df: DataFrame) -> list[str]:
    # Safe to collect: there is one value per day or hour, regardless of data volume.
    return sorted(partitions_df.select(F.collect_set("home")).first()[0])


class StoredTable:
    """Read-only access to a published table. Never modifies files or the catalog."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(spec.columns)
        self._columns = self._schema.names
        self._folder = HadoopPath(spark, path)
        self._versions = VersionStore(self._folder)
        self.spec = _resolve_stored_spec(spec, self._folder)

    def exists(self) -> bool:
        """Return whether a writer has created the table, even if it is empty."""
        return self._folder.has(_layout_marker(self.spec))

    def version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        return self._versions.head().published

    def published_at(self) -> datetime | None:
        """Return when the latest version was published, or None if there is none."""
        version = self.version()
        return self._versions.published_at(version) if version else None

    def partitions(self) -> list[str]:
        """Return the sorted partition values, in the format that ``read`` accepts."""
        return sorted(part.value for part in self._pieces())

    def read(
        self, partitions: Iterable | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or given partitions at the latest or a recent version."""
        return self._load(self._pieces(partitions, version))

    def index(self) -> DataFrame:
        """Read the index from first key column to ``home`` partitions. Requires ``rows_move``."""
        paths = [f"{self._folder.path}/{part.index_path}" for part in self._pieces()]
        schema = StructType([self._schema[self.spec.key[0]]]).add("home", "string")
        return self._spark.read.load(paths, "parquet", schema, recursiveFileLookup=True)

    def partitions_holding(self, df: DataFrame) -> list[str]:
        """Return the partitions whose index entries match ``df`` on the first key column."""
        return _collect_partition_values(self._stored_homes(df))

    def partitions_reached_by(self, df: DataFrame) -> list[str]:
        """Return the target partitions of ``df``, plus ``partitions_holding`` if ``rows_move``."""
        targets = df.select(self._home())
        indexed = self.spec.partition.rows_move
        return _collect_partition_values(
            targets.union(self._stored_homes(df)) if indexed else targets
        )

    def _home(self) -> Column:
        return F.expr(self.spec.partition.sql).cast("string").alias("home")

    def _stored_homes(self, df: DataFrame) -> DataFrame:
        key = self.spec.key[0]
        matched_df = null_safe_lookup(
            self.index(), df.select(key).distinct(), [key], "left_semi"
        )
        return matched_df.select("home")

    def _pieces(
        self, partitions: Iterable | None = None, version: int | None = None
    ) -> list[PartitionVersion]:
        parts = self._versions.pieces(self.version() if version is None else version)
        requested = None if partitions is None else set(map(str, partitions))
        return sorted(
            part for part in parts if requested is None or part.value in requested
        )

    def _load(self, parts: Iterable[PartitionVersion]) -> DataFrame:
        df = self._spark.read.load(
            [f"{self._folder.path}/{part.path}" for part in parts],
            format=self.spec.format,
            schema=self.spec.columns,
            basePath=self._folder.path,
            **self.spec.read_options,
        )
        return df.selectExpr(*self._columns)


class PublishedTable(StoredTable):
    """A writable table, created if it does not exist and queryable in SQL as ``name``."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, name: str
    ) -> None:
        super().__init__(spark, spec, path)
        self.name = name
        self._folder.create(_layout_marker(self.spec))
        self._head = self._versions.open_for_writing()
        live_snapshots = self._versions.in_use(self._head)
        self._current = live_snapshots.get(self._head.published, set())
        self._view = CatalogView(
            spark, self.spec, self._columns, self._folder.path, name
        )
        self._view.forget(self._view.entered.difference(*live_snapshots.values()))
        self._view.show(self._current)
        # Partitions written by this instance and not yet deleted, keyed by version.
        self._own: dict[int, set[PartitionVersion]] = {}
        # Cleanup queue, oldest first: (time superseded, version, superseded partitions).
        self._superseded = deque(
            [(time.monotonic(), 0, self._view.entered - self._current)]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write_version(df, [part.value for part in self._current])

    def replace_partitions(self, df: DataFrame, also: Sequence = ()) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``also``."""
        self._write_version(df, also)

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the published snapshot."""
        self.replace(df)
        return self.read()

    def merge(self, df: DataFrame) -> list[str]:
        """Upsert into a partitioned table, keeping the maximum values for existing keys.

        Keys must be unique in ``df``. Values never decrease, so the merge is idempotent and a job
        can replay a batch after a crash. Only the affected partitions are read and rewritten;
        they are returned in the format that ``read`` accepts.
        """
        df = df.selectExpr(*self._columns)
        if not self._current:
            self.replace(df)
            return self.partitions()
        with cached(df):
            affected_partitions = self.partitions_reached_by(df)
            if affected_partitions:
                merged_df = max_per_key(
                    self.read(affected_partitions).union(df), self.spec.key
                )
                self.replace_partitions(merged_df, also=affected_partitions)
            return affected_partitions

    def compact(self, partitions: Sequence) -> None:
        """Compact the given finalized partitions into the first one listed."""
        df = self.read(partitions).hint("rebalance")
        self._write_version(df, partitions, F.lit(partitions[0]))

    def _write_version(
        self,
        df: DataFrame,
        partitions_to_clear: Sequence,
        part_col: Column | None = None,
    ) -> None:
        self._head = self._versions.begin(self._head)
        prev_version, version = self._head
        new_parts = self._write_pieces(df.selectExpr(*self._columns), version, part_col)
        replaced_values = {part.value for part in new_parts}.union(
            map(str, partitions_to_clear)
        )
        superseded_parts = {
            part for part in self._current if part.value in replaced_values
        }
        current_parts = self._current - superseded_parts | new_parts
        self._head = self._versions.publish(self._head, current_parts)
        self._current, self._own[version] = current_parts, new_parts
        self._superseded.append((time.monotonic(), prev_version, superseded_parts))
        self._view.show(current_parts)
        self._release()
        _log.info(
            "%s: published version %d in %s", self.name, version, self._folder.path
        )

    def _write_pieces(
        self, df: DataFrame, version: int, part_col: Column | None
    ) -> set[PartitionVersion]:
        partition = self.spec.partition
        root = PartitionVersion(version, "")
        if partition:
            df = df.withColumn(
                partition.name, F.expr(partition.sql) if part_col is None else part_col
            )
        df.write.save(
            f"{self._folder.path}/{root.path}",
            format=self.spec.format,
            partitionBy=partition and partition.name,
            **self.spec.write_options,
        )
        if not partition:
            return {root}
        parts = set(
            map(
                PartitionVersion.at, self._folder.find(f"{root.path}{partition.name}=*")
            )
        )
        if partition.rows_move and parts:
            index_df = (
                self._load(parts).select(self.spec.key[0], self._home()).distinct()
            )
            index_df.withColumn(partition.name, F.col("home")).write.parquet(
                f"{self._folder.path}/{root.index_path}", partitionBy=partition.name
            )
        return parts

    def _release(self) -> None:
        """Expire superseded partitions once the reader grace period has passed.

        Only files written by this instance are deleted.
        """
        cutoff = time.monotonic() - versions.READER_GRACE_S
        while self._superseded and self._superseded[0][0] <= cutoff:
            _, prev_version, expired = self._superseded.popleft()
            self._view.forget(expired)
            for version in self._own.keys() & {
                prev_version,
                *(part.version for part in expired),
            }:
                for part in self._own[version] & expired:
                    self._folder.remove(part.index_path)
                    self._folder.remove(part.path)
                self._own[version] -= expired
                if not self._own[version]:
                    self._folder.remove(f"version={version}")
                    del self._own[version]
