"""Archive raw messages so that any job can be replayed after the topic's retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.operators.keyed import repartition_for_dedup
from trackside.sources.archive import DailyArchive
from trackside.sources.inputs import SCHEMAS
from trackside.sources.workspace import Workspace
from trackside.streaming.job import StreamJob, foreach_batch_writer

MESSAGE_ARCHIVE = "message_archive"


def archive_messages(messages: DataFrame, out: Workspace) -> StreamJob:
    """Write deduplicated raw messages to daily partitions that ``FolderTopic`` can stream."""
    archive = DailyArchive(
        out.spark,
        out.path(MESSAGE_ARCHIVE),
        SCHEMAS["envelopes"],
        ("message_id", "ingest_ts"),
    )

    def archive_batch(batch_df: DataFrame, _: int) -> None:
        archive.add(repartition_for_dedup(batch_df, "message_id").distinct())

    return StreamJob(
        MESSAGE_ARCHIVE,
        out,
        foreach_batch_writer(messages, archive_batch),
        archive.read,
    )


def build_manifest(archive_df: DataFrame) -> DataFrame:
    """Return each archived message's payload size and SHA-256 for reconciliation with the topic."""
    return archive_df.select(
        "message_id",
        "feed",
        "ingest_ts",
        "ingest_day",
        F.octet_length("payload").cast("bigint").alias("n_bytes"),
        F.sha2("payload", 256).alias("sha256"),
    )
