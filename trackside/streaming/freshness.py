"""Monitor the freshness of a running consumer's tables against their trigger intervals."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.sources.topics import Topic
from trackside.sources.workspace import Workspace
from trackside.streaming.consumer import Consumer, Output

_STATUS = """CASE
    WHEN n_backlog = 0 THEN 'current'
    WHEN age_s IS NULL THEN 'starting'
    WHEN age_s <= cadence_s THEN 'catching_up'
    ELSE 'overdue'
END"""


class FreshnessLog:
    """A log with one row per probe and table. Pass ``probe`` to ``Consumer.run`` as ``watch``.

    A table contains the topic's first ``n_batches``. ``n_backlog`` counts the messages in later
    files or offsets, regardless of their timestamps. The first of them arrived at ``waiting_since``
    and the last ``lag_s`` seconds later. ``age_s`` is the time since the table last changed.

    ``status`` is 'current' when there is no backlog, since an idle feed is not a failure. Otherwise
    it is 'starting' before the first publish, 'catching_up' while the age is within the trigger
    interval, and 'overdue' after that.
    """

    def __init__(self, topic: Topic, consumer: Consumer, out: Workspace) -> None:
        self._topic = topic
        self._consumer = consumer
        self._spark = out.spark
        self._path = out.path("freshness_log")

    def probe(self, now: datetime | None = None) -> None:
        """Append freshness metrics for both tables to the log."""
        now = now or datetime.now(UTC)
        passages, waits = (
            self._measure(output, now) for output in self._consumer.outputs
        )
        metrics = passages.union(waits).withColumn("status", F.expr(_STATUS))
        metrics.coalesce(1).write.mode("append").parquet(self._path)

    def read(self) -> DataFrame:
        """Return all logged probe results."""
        return self._spark.read.parquet(self._path)

    def _measure(self, output: Output, now: datetime) -> DataFrame:
        position = self._consumer.position(output)
        published_at = output.table.published_at()
        age_s = (now - published_at).total_seconds() if published_at else None
        arrived_s = F.unix_seconds("arrived_at")
        return self._topic.unread(self._spark, position).agg(
            F.lit(now).alias("probed_at"),
            F.lit(output.table.spec.name).alias("table_name"),
            F.lit(output.table.version()).alias("version"),
            F.lit(age_s).cast("double").alias("age_s"),
            F.lit(float(output.job.interval_s)).alias("cadence_s"),
            F.lit(position.n_batches).alias("n_batches"),
            F.count("*").alias("n_backlog"),
            F.min("arrived_at").alias("waiting_since"),
            F.zeroifnull(F.max(arrived_s) - F.min(arrived_s)).alias("lag_s"),
        )
