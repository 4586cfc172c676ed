"""Replay stored rows through a streaming job in caller-defined micro-batches.

Batch order determines which rows a watermark drops and which rows an alert sees, so a backfill or
post-mortem must control it. A single write stages the rows, partitioned by batch. Each batch is
then moved into the job's source directory once the previous batch has been processed. Like the
job's checkpoint, this requires a file system with atomic directory renames.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.files import HadoopPath
from trackside.functions.times import as_utc
from trackside.session import in_own_session
from trackside.sources.inputs import file_stream_reader
from trackside.sources.workspace import Workspace
from trackside.streaming.job import StreamJob
from trackside.streaming.progress import ProgressLog

# Concurrent writers avoid sorting each task's rows by batch before writing. Small row groups limit
# the memory buffered per open file and let the streaming job split the files.
_CONCURRENT_WRITERS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_SMALL_ROW_GROUPS = {"parquet.block.size": str(8 << 20)}


class Replay:
    """Expose ``df`` as a ``stream`` with one batch per ``batch_col`` value, in ascending order.

    Batch IDs in ``expected`` are delivered even if they have no rows. A workspace holds a single
    replay: creating another in the same workspace resumes from the originally staged batches.
    """

    def __init__(
        self,
        df: DataFrame,
        out: Workspace,
        batch_col: Column,
        expected: Sequence[int] = (),
    ) -> None:
        self._folder = HadoopPath(out.spark, out.path("replay"))
        self.inbox = f"{self._folder.path}/inbox"
        staging_path = f"{self._folder.path}/waiting"
        if not self._folder.find("inbox"):
            with in_own_session(
                df.withColumn("batch", batch_col), _CONCURRENT_WRITERS
            ) as batched_df:
                batched_df.write.options(**_SMALL_ROW_GROUPS).partitionBy(
                    "batch"
                ).parquet(staging_path)
            for empty_batch_id in set(expected) - set(self._batches_in("waiting")):
                df.limit(0).write.parquet(f"{staging_path}/batch={empty_batch_id}")
            self._folder.create("inbox")
        self.stream = file_stream_reader(out.spark, df.schema).parquet(self.inbox)

    @classmethod
    def by_arrival(
        cls, df: DataFrame, out: Workspace, cutoffs: Sequence[datetime]
    ) -> Replay:
        """Batch rows by arrival time: one batch before each cutoff and one for the remainder."""
        cutoff_flags = (
            (F.col("arrived_at") >= as_utc(cutoff)).cast("int") for cutoff in cutoffs
        )
        return cls(
            df, out, sum(cutoff_flags, F.lit(0)), expected=range(len(cutoffs) + 1)
        )

    @classmethod
    def by_ingest_time(
        cls, df: DataFrame, out: Workspace, n_batches: int, n_files: int = 1
    ) -> Replay:
        """Split rows into evenly sized batches ordered by ``ingest_ts``, so no row is late.

        ``n_files`` is divided across the batches, with at least one file per core in each batch.
        Rows with the same timestamp can also be split across batches.
        """
        files_per_batch = max(
            math.ceil(n_files / n_batches), out.spark.sparkContext.defaultParallelism
        )
        partitioned_df = df.repartitionByRange(
            n_batches * files_per_batch, "ingest_ts", F.xxhash64(*df.columns)
        )
        return cls(
            partitioned_df, out, F.floor(F.spark_partition_id() / files_per_batch)
        )

    def _batches_in(self, subdir: str) -> list[int]:
        paths = self._folder.find(f"{subdir}/batch=*")
        return sorted(int(path.partition("=")[2]) for path in paths)

    def deliveries(self) -> Iterator[int]:
        """Move each staged batch into the source directory and yield its ID.

        When resuming, yield the ID of the last delivered batch first.
        """
        yield from self._batches_in("inbox")[-1:]
        for batch_id in self._batches_in("waiting"):
            self._folder.move(f"waiting/batch={batch_id}", f"inbox/batch={batch_id}")
            yield batch_id

    def through(self, job: StreamJob) -> DataFrame:
        """Run ``job`` on each batch in order and return its final published output."""
        query = job.every(0).start()
        progress = ProgressLog(query)
        try:
            for _ in self.deliveries():
                query.processAllAvailable()
                progress.update()
        finally:
            query.stop()
        return job.read()
