"""Shared streaming job infrastructure: checkpointing, state store settings and triggers."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trackside.scratch import releasing_copies
from trackside.session import n_shuffle_partitions, scoped_settings
from trackside.sources.layout import Partition
from trackside.sources.tables import PublishedTable
from trackside.sources.workspace import Workspace
from trackside.streaming.progress import ProgressLog

# For tables with one partition per micro-batch. A retried batch overwrites its own partition.
BY_BATCH = Partition("from_batch", "int", "batch_no")
# Number of completed batches compacted into one partition (a day of one-minute triggers).
BATCHES_PER_PARTITION = 1440

# Keep state off-heap in RocksDB unless the session configures a provider. Each commit uploads only
# the changelog, and a join uses one state store per partition instead of four.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a mounted disk, Spark's default checkpoint manager spawns several shell processes per file.
# This manager's renames are equally atomic there. Other file systems use the default.
_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# A loaded store buffers recent writes, so many small stores would keep all state in memory.
_UNLOAD_STORES_ON_COMMIT = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}

# Skip micro-batches when only the watermark has advanced. State is evicted when data next arrives.
SKIP_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

_LOG_INTERVAL_S = 60

# A query copies the session config on startup, so queries must start one at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to run. Each run resumes from the job's checkpoint.

    ``read`` returns the output published so far.
    """

    name: str
    out: Workspace
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    interval_s: float = 60
    settings: Mapping[str, str] = field(default_factory=dict)

    def every(self, interval_s: float) -> StreamJob:
        """Return a copy with the given trigger interval. With 0, batches run back to back."""
        return replace(self, interval_s=interval_s)

    def start(self, until_caught_up: bool = False) -> StreamingQuery:
        """Start the query in the background, triggering every ``interval_s`` seconds.

        With ``until_caught_up``, process only the available data and then stop.
        """
        spark = self.out.spark
        if until_caught_up:
            writer = self.writer.trigger(availableNow=True)
        else:
            writer = self.writer.trigger(processingTime=f"{self.interval_s} seconds")
        checkpoint = self.out.checkpoint(self.name)
        with (
            _start_lock,
            scoped_settings(spark, _partition_settings(spark)),
            scoped_settings(
                spark, {**_storage_settings(spark, checkpoint), **self.settings}
            ),
        ):
            return writer.start(
                queryName=self.out.public_name(self.name), checkpointLocation=checkpoint
            )

    def run(self, until_caught_up: bool = False) -> None:
        """Start the query and block until it terminates, raising if it fails."""
        query = self.start(until_caught_up)
        progress = ProgressLog(query)
        try:
            while not query.awaitTermination(_LOG_INTERVAL_S):
                progress.update()
            progress.update()
        finally:
            query.stop()

    def drain(self) -> StreamJob:
        """Process all available data, then stop."""
        self.run(until_caught_up=True)
        return self


def _partition_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that give a job as many state and shuffle partitions as batch queries use.

    Stateful queries run without adaptive query execution, so they would not pick up that count.
    An existing checkpoint keeps its original partition count.
    """
    n_partitions = n_shuffle_partitions(spark)
    if n_partitions <= int(spark.conf.get(_SHUFFLE_PARTITIONS)):
        return {}
    return {_SHUFFLE_PARTITIONS: str(n_partitions), **_UNLOAD_STORES_ON_COMMIT}


def _storage_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    settings = {} if spark.conf.get(_STATE_STORE, None) else dict(_ROCKSDB)
    if checkpoint.startswith("file:") and not spark.conf.get(_FILE_MANAGER, None):
        settings[_FILE_MANAGER] = _FILESYSTEM_CHECKPOINT_MANAGER
    return settings


def apply_watermark(
    df: DataFrame, lateness_s: int | None, ts_col: str = "ingest_ts"
) -> DataFrame:
    """Set a watermark on ``ts_col`` with a delay of ``lateness_s``. None allows any lateness."""
    return (
        df if lateness_s is None else df.withWatermark(ts_col, f"{lateness_s} seconds")
    )


def foreach_batch_writer(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch(rows, batch_no)`` for each micro-batch.

    Batch numbers start at 1 and continue across restarts. After a crash, the last batch is retried
    with the same number, so ``process_batch`` must be idempotent. Any intermediate results that it
    materializes are released after each batch.
    """

    def process_and_release(rows: DataFrame, batch_id: int) -> None:
        with releasing_copies():
            process_batch(rows, batch_id + 1)

    return df.writeStream.outputMode(output_mode).foreachBatch(process_and_release)


def compact_batches(table: PublishedTable, batch_no: int) -> None:
    """Compact the last full group of batches before ``batch_no`` into one partition, if needed."""
    group_start = batch_no - (batch_no - 1) % BATCHES_PER_PARTITION
    previous_group = range(max(group_start - BATCHES_PER_PARTITION, 1), group_start)
    if previous_group and any(
        int(value) in previous_group[1:] for value in table.partitions()
    ):
        table.compact(previous_group)


def append_batch(table: PublishedTable, rows: DataFrame, batch_no: int) -> None:
    """Idempotently append rows, tagged with ``batch_no``, to a table partitioned ``BY_BATCH``."""
    compact_batches(table, batch_no)
    table.replace_partitions(rows.withColumn("batch_no", F.lit(batch_no)))


def snapshot_job(
    df: DataFrame, table: PublishedTable, out: Workspace, **options
) -> StreamJob:
    """Build a complete-mode job that overwrites ``table`` with the full aggregate each trigger."""
    writer = foreach_batch_writer(df, lambda rows, _: table.replace(rows), "complete")
    return StreamJob(table.spec.name, out, writer, table.read, **options)


def append_job(
    name: str,
    df: DataFrame,
    out: Workspace,
    partition: Partition | None = None,
    **options,
) -> StreamJob:
    """Build a job that appends a stream's finalized rows to the directory ``name`` exactly once."""
    path, output_df = out.path(name), df
    if partition:
        output_df = df.withColumn(partition.name, F.expr(partition.sql))
    writer = output_df.writeStream.format("parquet").option("path", path)
    if partition:
        writer = writer.partitionBy(partition.name)

    def read_output() -> DataFrame:
        return (
            out.spark.read.schema(output_df.schema.toDDL())
            .parquet(path)
            .select(*df.columns)
        )

    return StreamJob(name, out, writer, read_output, **options)
