"""Consumer that maintains the wait and passage tables from a single message stream.

Parsing dominates the cost, so messages are parsed only once::

    messages --(every minute)--> digest --+--> passages
                                          +--(every two minutes)--> hourly_wait

A digest is a batch pre-aggregated to its maxima at the finest grain that either table needs, about
1% of the batch's size. Upserts into both tables keep the maximum value, so rewriting or rereading
a digest after a crash is idempotent, late data is always accepted, and no state store is needed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trackside.files import HadoopPath
from trackside.operators.keyed import max_per_key
from trackside.rail.messages import MESSAGE_SCHEMA, find_missing_fields, parse_visits
from trackside.rail.passages import (
    PASSAGE_KEY,
    PASSAGE_TIMES,
    PASSAGES,
    PASSAGES_AS_TEXT,
    max_time_aggregates,
    last_activity,
)
from trackside.rail.waits import BY_HOUR, WAIT_KEY, WAITS, hourly_waits
from trackside.scratch import cached
from trackside.sources.checkpoints import SourcePosition
from trackside.sources.inputs import stream_files
from trackside.sources.layout import Partition
from trackside.sources.tables import PublishedTable
from trackside.sources.workspace import Workspace
from trackside.streaming.job import StreamJob, foreach_batch_writer
from trackside.streaming.passages import PASSAGE_INTERVAL_S
from trackside.streaming.waits import WAIT_INTERVAL_S, CSV_WAITS

_DIGESTS = "digests"
_DIGEST_COLUMNS = f"""{WAITS.columns},
    departure_s bigint, arrival_s bigint, last_active_s bigint, batch_no int"""
_PASSAGE_JOB, _WAIT_JOB = (f"consumer_{spec.name}" for spec in (PASSAGES, WAITS))


@dataclass
class Output:
    """An output table with its optional text export, its job, and the job's latest query."""

    table: PublishedTable
    text: PublishedTable | None
    job: StreamJob
    query: StreamingQuery | None = None

    def merge(self, df: DataFrame) -> None:
        """Upsert the maximum values per key and refresh the text export, if any."""
        self.table.merge(max_per_key(df, self.table.spec.key))
        if self.text:
            self.text.replace(self.table.read())


def find_processed_digests(out: Workspace) -> DataFrame:
    """Return the ``path`` of each digest file that the consumer has fully processed."""
    position = SourcePosition(out.spark, out.checkpoint(_WAIT_JOB))
    return (
        position.spent_files(out.path(_DIGESTS))
        if position.n_batches
        else position.files()
    )


class Consumer:
    """Creates both tables if they are missing, and validates ``schema`` before reading messages.

    A schema missing a field that the tables need is rejected, unless ``allow_gaps`` is set to treat
    that field as absent. With ``as_text``, each table is also exported in full as delimited text.
    """

    def __init__(
        self,
        messages: DataFrame,
        out: Workspace,
        *,
        schema: StructType = MESSAGE_SCHEMA,
        allow_gaps: bool = False,
        as_text: bool = False,
        wait_path: str | None = None,
        passage_path: str | None = None,
        wait_interval_s: float = WAIT_INTERVAL_S,
        passage_interval_s: float = PASSAGE_INTERVAL_S,
        wait_partition: Partition = BY_HOUR,
    ) -> None:
        if (missing_fields := find_missing_fields(schema)) and not allow_gaps:
            raise ValueError(f"the message schema lacks {', '.join(missing_fields)}")
        self._out = out
        self._digests = HadoopPath(out.spark, out.path(_DIGESTS))
        self._digests.create()
        passages = out.table(PASSAGES, passage_path)
        passage_writer = foreach_batch_writer(
            parse_visits(messages, schema), self._keep_passages
        )
        self.passages = Output(
            passages,
            out.table(PASSAGES_AS_TEXT) if as_text else None,
            StreamJob(
                _PASSAGE_JOB, out, passage_writer, passages.read, passage_interval_s
            ),
        )
        waits = out.table(WAITS.but(partition=wait_partition), wait_path)
        digests = stream_files(out.spark, self._digests.path, _DIGEST_COLUMNS)
        wait_writer = foreach_batch_writer(digests, self._keep_waits)
        self.waits = Output(
            waits,
            out.table(CSV_WAITS) if as_text else None,
            StreamJob(_WAIT_JOB, out, wait_writer, waits.read, wait_interval_s),
        )

    def _keep_waits(self, digests: DataFrame, _: int) -> None:
        self.waits.merge(digests.select(*WAIT_KEY, "delay_s"))

    def _keep_passages(self, visits: DataFrame, batch_no: int) -> None:
        with cached(
            hourly_waits(visits, *max_time_aggregates(), last_activity())
        ) as digest:
            numbered_digest = digest.withColumn("batch_no", F.lit(batch_no))
            numbered_digest.write.mode("append").parquet(self._digests.path)
            self.passages.merge(
                digest.select(*PASSAGE_KEY, *PASSAGE_TIMES, "last_active_s")
            )

    @property
    def outputs(self) -> tuple[Output, Output]:
        """Both outputs, in pipeline order."""
        return self.passages, self.waits

    def position(self, output: Output) -> SourcePosition:
        """Return the topic position up to which all messages are merged into the output table."""
        spark = self._out.spark
        checkpoint = self._out.checkpoint(_PASSAGE_JOB)
        passage_pos = SourcePosition(spark, checkpoint)
        if output is self.passages:
            return passage_pos
        wait_pos = SourcePosition(spark, self._out.checkpoint(_WAIT_JOB))
        pending_df = wait_pos.unread(self._digests.path, _DIGEST_COLUMNS)
        n_batches = pending_df.select(
            F.least(F.min("batch_no") - 1, F.lit(passage_pos.n_batches))
        )
        return SourcePosition(spark, checkpoint, n_batches.first()[0])

    def run(
        self,
        until_caught_up: bool = False,
        watch: Callable[[], object] | None = None,
        watch_every_s: float = 30,
    ) -> None:
        """Update both tables, indefinitely or until all available messages are processed.

        If either query fails, the other is stopped and the error is raised. ``watch`` is called at
        the start, at the end, and every ``watch_every_s`` seconds in between.
        """
        watch = watch or (lambda: None)
        watch()
        stages = [[self.passages], [self.waits]] if until_caught_up else [self.outputs]
        for stage in stages:
            try:
                for output in stage:
                    output.query = output.job.start(until_caught_up)
                while not _await_any_termination(
                    [output.query for output in stage], watch_every_s
                ):
                    watch()
            finally:
                self.stop()
        watch()

    def stop(self) -> None:
        """Stop both queries. The next run resumes from their checkpoints."""
        for output in self.outputs:
            if output.query:
                output.query.stop()


def _await_any_termination(queries: Sequence[StreamingQuery], timeout_s: float) -> bool:
    """Return whether any of ``queries`` terminates within ``timeout_s``, raising if one fails.

    Other queries in the session are ignored.
    """
    deadline = time.monotonic() + timeout_s
    while not any(query.awaitTermination(0.5) for query in queries):
        if time.monotonic() >= deadline:
            return False
    return True
