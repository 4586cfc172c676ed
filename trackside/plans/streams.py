"""Streaming jobs that run over stored tables until all available input is processed.

Each job returns the output published up to that point. Order-sensitive jobs use a ``Replay``; the
others stream directly from the source table. A batch of stored rows spans multiple days, so these
runs partition their tables by day, whereas a live run would partition by hour.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.plans.moments import ARRIVAL_CUTOFFS
from trackside.rail import dashboards, polling
from trackside.rail.waits import BY_DAY
from trackside.sources.inputs import Inputs
from trackside.sources.templates import infer_template_schemas
from trackside.sources.topics import FolderTopic, RecordFolder, Topic
from trackside.sources.workspace import Workspace
from trackside.streaming import journeys, passages, predictions, reports, typed, waits
from trackside.streaming.consumer import Consumer
from trackside.streaming.freshness import FreshnessLog
from trackside.streaming.job import StreamJob
from trackside.streaming.replay import Replay


def _replay_in_time_order(
    build_job: Callable[[DataFrame, Workspace], StreamJob],
    out: Workspace,
    data_dir: str,
    table: str,
    n_batches: int | None,
) -> DataFrame:
    """Run a job over a table in ``ingest_ts`` order, sizing batches to the cluster by default."""
    inputs = Inputs(out.spark, data_dir)
    n_batches = n_batches or inputs.n_batches(table)
    replay = Replay.by_ingest_time(
        inputs.read(table), out, n_batches, inputs.n_partitions(table)
    )
    return replay.through(build_job(replay.stream, out))


def _union_waits_and_passages(waits_df: DataFrame, passages_df: DataFrame) -> DataFrame:
    combined = waits_df.selectExpr("'wait' AS output_table", "*").unionByName(
        passages_df.selectExpr("'passages' AS output_table", "*"),
        allowMissingColumns=True,
    )
    return combined.drop("window_end", "last_active_s")


def _produce_to_topic(inputs: Inputs, out: Workspace, topic: Topic) -> DataFrame:
    """Publish the logged poll responses to ``topic`` and return the topic as a stream."""
    rejected = out.table(polling.REJECTED_RESPONSES)
    polling.produce(
        inputs.read("stop_responses"), inputs.read("monitored_stops"), topic, rejected
    )
    return topic.stream(out.spark)


def run_consumer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the wait and passage tables from one message stream and return their union."""
    messages = Inputs(spark, data_dir).message_stream()
    consumer = Consumer(messages, Workspace(spark, output_dir), wait_partition=BY_DAY)
    consumer.run(until_caught_up=True)
    return _union_waits_and_passages(
        consumer.waits.table.read(), consumer.passages.table.read()
    )


def responses_to_published_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    template: str = "standard",
) -> DataFrame:
    """Stream poll responses via a topic to the wait and passage text tables; return their union.

    Fields not in the template are treated as missing. If the template is not found, all fields are.
    """
    inputs = Inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    template_df = inputs.read("schema_templates").where(
        F.col("template_name") == template
    )
    consumer = Consumer(
        _produce_to_topic(inputs, out, RecordFolder(out.path("records"))),
        out,
        schema=infer_template_schemas(template_df).get(template, StructType()),
        allow_gaps=True,
        as_text=True,
        wait_partition=BY_DAY,
    )
    consumer.run(until_caught_up=True)
    return _union_waits_and_passages(
        consumer.waits.text.read(), consumer.passages.text.read()
    )


def stream_by_template(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write messages to one typed table per template and return usage statistics per field."""
    inputs = Inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    schemas = infer_template_schemas(inputs.read("schema_templates"))
    return (
        typed.store_typed_messages(inputs.stream("envelopes"), out, schemas)
        .drain()
        .read()
    )


def monitor_snapshot_freshness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = ARRIVAL_CUTOFFS[:1],
) -> DataFrame:
    """Log each table's backlog and age relative to its refresh interval while the consumer runs."""
    out = Workspace(spark, output_dir)
    replay = Replay.by_arrival(Inputs(spark, data_dir).messages(), out, cuts)
    consumer = Consumer(replay.stream, out, wait_partition=BY_DAY)
    freshness_log = FreshnessLog(FolderTopic(replay.inbox), consumer, out)
    for _ in replay.deliveries():
        consumer.run(until_caught_up=True, watch=freshness_log.probe)
    return freshness_log.read()


def stream_hourly_wait(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the hourly wait table from the message stream and publish full text snapshots."""
    messages = Inputs(spark, data_dir).message_stream()
    return waits.snapshots(messages, Workspace(spark, output_dir)).drain().read()


def stream_passages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the passage table from the message stream and publish full snapshots."""
    messages = Inputs(spark, data_dir).message_stream()
    return passages.snapshots(messages, Workspace(spark, output_dir)).drain().read()


def stream_wait_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = ARRIVAL_CUTOFFS,
) -> DataFrame:
    """Upsert changed wait rows into a warehouse table, dropping visits behind the watermark."""
    out = Workspace(spark, output_dir)
    replay = Replay.by_arrival(Inputs(spark, data_dir).messages(), out, cuts)
    return replay.through(waits.upserts(replay.stream, out, BY_DAY))


def stream_wait_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = ARRIVAL_CUTOFFS,
) -> DataFrame:
    """Append the wait rows revised in each batch, dropping visits behind the watermark."""
    out = Workspace(spark, output_dir)
    replay = Replay.by_arrival(Inputs(spark, data_dir).messages(), out, cuts)
    return replay.through(waits.revisions(replay.stream, out))


def resume_consumer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = ARRIVAL_CUTOFFS[0],
) -> DataFrame:
    """Stop the hourly consumer and resume from its checkpoint, counting messages exactly once."""
    out = Workspace(spark, output_dir)
    replay = Replay.by_arrival(Inputs(spark, data_dir).messages(), out, [stop_at])
    job = waits.counting_upserts(replay.stream, out, BY_DAY)
    for _ in replay.deliveries():
        job.drain()
    return job.read()


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Append each hour's wait rows once, after the watermark passes the end of the window."""
    out = Workspace(spark, output_dir)
    return _replay_in_time_order(
        waits.closed_hours, out, data_dir, "envelopes", n_batches
    )


def responses_to_station_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: poll responses -> messages -> wait table -> station means."""
    inputs = Inputs(spark, data_dir)
    out = Workspace(spark, output_dir)
    messages = _produce_to_topic(inputs, out, FolderTopic(out.path("topic")))
    return dashboards.station_means(waits.snapshots(messages, out).drain().read())


def stream_station_hour_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the dashboard's mean delay per station and hour from the message stream."""
    messages = Inputs(spark, data_dir).message_stream()
    return (
        reports.station_means(messages, Workspace(spark, output_dir), BY_DAY)
        .drain()
        .read()
    )


def stream_train_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = ARRIVAL_CUTOFFS,
) -> DataFrame:
    """Refresh train positions after each batch of messages."""
    out = Workspace(spark, output_dir)
    replay = Replay.by_arrival(Inputs(spark, data_dir).messages(), out, cuts)
    return replay.through(passages.positions(replay.stream, out))


def stream_active_passages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Maintain a bounded passage table by evicting journeys that have been inactive for a day."""
    out = Workspace(spark, output_dir)
    return _replay_in_time_order(
        passages.active, out, data_dir, "stop_visits", n_batches
    )


def stream_distinct_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate predictions that are repeated across polls."""
    visits = Inputs(spark, data_dir).stream("stop_visits")
    return predictions.distinct(visits, Workspace(spark, output_dir)).drain().read()


def stream_prediction_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Match streaming arrival predictions to the observation of the train at the platform."""
    out = Workspace(spark, output_dir)
    return _replay_in_time_order(
        predictions.outcomes, out, data_dir, "stop_visits", n_batches
    )


def stream_sliding_line_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate delays per line over a one-hour window that slides every 15 minutes."""
    visits = Inputs(spark, data_dir).stream("stop_visits")
    return (
        reports.sliding_line_delays(visits, Workspace(spark, output_dir), BY_DAY)
        .drain()
        .read()
    )


def stream_approx_tail_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the 95th-percentile delay per operator and hour using bounded memory."""
    visits = Inputs(spark, data_dir).stream("stop_visits")
    return reports.tail_delays(visits, Workspace(spark, output_dir)).drain().read()


def stream_delay_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int | None = None,
) -> DataFrame:
    """Emit one alert when a train becomes five minutes late and clear it on recovery."""
    out = Workspace(spark, output_dir)
    return _replay_in_time_order(
        journeys.delay_alerts, out, data_dir, "stop_visits", n_batches
    )


def stream_journey_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each train's visits into periods of continuous presence in the feed."""
    visits = Inputs(spark, data_dir).stream("stop_visits")
    return journeys.sessions(visits, Workspace(spark, output_dir)).drain().read()
