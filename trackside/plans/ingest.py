"""Ingestion jobs that convert poll responses to messages and parse messages into visits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.rail import messages, polling
from trackside.rail.visits import CALL_KEY, filter_by_ingest_days, with_times
from trackside.sources.archive import DailyArchive
from trackside.sources.inputs import Inputs
from trackside.sources.templates import template_fields
from trackside.sources.topics import FolderTopic
from trackside.sources.workspace import Workspace


def publish_poll_rounds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each poll's responses to the folder topic as one message and return the messages."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    topic = FolderTopic(workspace.path("topic"))
    rejected = workspace.table(polling.REJECTED_RESPONSES)
    polling.produce(
        inputs.read("stop_responses"), inputs.read("monitored_stops"), topic, rejected
    )
    return spark.read.parquet(topic.path).drop("message_id", "arrived_at")


def infer_template_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a message schema from each sample document and return its leaf paths and types."""
    return template_fields(Inputs(spark, data_dir).read("schema_templates"))


def flatten_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the messages into one row per visit, stop name and destination."""
    raw_messages = Inputs(spark, data_dir).messages()
    return messages.parse_visits(
        raw_messages.select("message_id", "ingest_ts", "payload")
    )


def visit_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's times in epoch seconds and its departure delay."""
    return with_times(Inputs(spark, data_dir).visits()).select(
        "visit_id",
        *CALL_KEY,
        "aimed_departure_s",
        "departure_s",
        "arrival_s",
        "delay_s",
    )


def monitored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter visits to the stops on the polling list."""
    inputs = Inputs(spark, data_dir)
    visits = inputs.visits().select("visit_id", "ingest_ts", *messages.CONSUMED_FIELDS)
    return polling.filter_to_monitored_stops(visits, inputs.read("monitored_stops"))


def archive_visit_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Load messages into a typed visit table partitioned by day. The load is idempotent."""
    inputs = Inputs(spark, data_dir)
    envelopes = inputs.read("envelopes")
    selected = envelopes if days is None else filter_by_ingest_days(envelopes, days)
    details = messages.parse_visit_details(
        inputs.spread(messages.deduplicate_messages(selected), "envelopes")
    )
    path = Workspace(spark, output_dir).path("visit_details")
    archive = DailyArchive(
        spark, path, details.schema.toDDL(), messages.VISIT_DETAIL_KEY
    )
    archive.add(details)
    return archive.read().drop("ingest_day")


def quarantine_envelopes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that produce no visits, recording the reason and a count per reason."""
    workspace = Workspace(spark, output_dir)
    rejected = messages.find_rejected_messages(Inputs(spark, data_dir).messages())
    quarantined = workspace.table(messages.QUARANTINE).publish(rejected)
    counts = quarantined.groupBy("reason").agg(F.count("*").alias("n_messages"))
    workspace.table(messages.QUARANTINE_COUNTS).replace(counts)
    return quarantined.drop("payload")


def schema_drift(
    spark: SparkSession, data_dir: str, template: str = "standard"
) -> DataFrame:
    """Find source fields that are missing from the template and would be dropped by parsing."""
    inputs = Inputs(spark, data_dir)
    template_df = inputs.read("schema_templates").where(
        F.col("template_name") == template
    )
    return messages.find_unknown_fields(inputs.messages(), template_df)
