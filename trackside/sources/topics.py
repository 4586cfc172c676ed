"""Message topics backed by Kafka or by a directory of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.files import HadoopPath
from trackside.sources.checkpoints import SourcePosition
from trackside.sources.inputs import SCHEMAS, stream_files

# Schema of Spark's Kafka source, without the topic and timestampType columns.
RECORD_COLUMNS = """key binary, value binary, headers array<struct<key: string, value: binary>>,
    partition int, offset bigint, timestamp timestamp"""


def encode_records(messages_df: DataFrame) -> DataFrame:
    """Encode messages as Kafka records, keyed by feed to preserve per-feed ordering.

    Headers carry the poll's round ID and ingest time, since the record timestamp is the send time.
    """
    return messages_df.selectExpr(
        "CAST(feed AS BINARY) AS key",
        "CAST(payload AS BINARY) AS value",
        """array(
            struct('round_id' AS key, binary(string(round_id)) AS value),
            struct('ingest_us' AS key, binary(string(unix_micros(ingest_ts))) AS value)
        ) AS headers""",
    )


def _bigint_header_sql(name: str) -> str:
    return f"try_cast(string(get(filter(headers, h -> h.key = '{name}'), 0).value) AS BIGINT)"


def decode_records(records_df: DataFrame) -> DataFrame:
    """Decode Kafka records into messages, deriving ``message_id`` from partition and offset.

    Records without an ingest time header, such as those from other producers, fall back to the
    record timestamp.
    """
    return records_df.selectExpr(
        "shiftleft(CAST(partition AS BIGINT), 48) + offset AS message_id",
        "CAST(key AS STRING) AS feed",
        f"coalesce(timestamp_micros({_bigint_header_sql('ingest_us')}), timestamp) AS ingest_ts",
        "timestamp AS arrived_at",
        "CAST(value AS STRING) AS payload",
    )


def _extract_poll_keys(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"{_bigint_header_sql('round_id')} AS round_id", "string(key) AS feed"
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    batch_messages: int = 1_000_000

    def _options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
        }

    def _records(self, spark: SparkSession, offsets: str | None = None) -> DataFrame:
        reader = spark.read.format("kafka")
        return reader.options(
            **self._options(), startingOffsets=offsets or "earliest"
        ).load()

    def polls(self, spark: SparkSession) -> DataFrame:
        """Return the ``round_id`` and ``feed`` of each message that the topic retains."""
        return _extract_poll_keys(self._records(spark))

    def unread(self, spark: SparkSession, position: SourcePosition) -> DataFrame:
        """Read unprocessed messages by seeking to the checkpointed offsets in ``position``."""
        return decode_records(self._records(spark, position.offsets()))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages, starting from the earliest retained offsets."""
        reader = spark.readStream.format("kafka").options(
            **self._options(),
            startingOffsets="earliest",
            maxOffsetsPerTrigger=self.batch_messages,
        )
        return decode_records(reader.load())

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages with at-least-once delivery."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        encode_records(messages_df).write.save(format="kafka", **options)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of message files, read recursively. Also works on archives."""

    path: str

    def _created(self, spark: SparkSession) -> str:
        HadoopPath(spark, self.path).create()
        return self.path

    def _read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.load(
            self._created(spark), "parquet", schema, recursiveFileLookup=True
        )

    def polls(self, spark: SparkSession) -> DataFrame:
        """Return the ``round_id`` and ``feed`` of each published message."""
        return self._read(spark, "round_id bigint, feed string")

    def unread(self, spark: SparkSession, position: SourcePosition) -> DataFrame:
        """Read the messages in files not yet processed as of ``position``."""
        return position.unread(self._created(spark), SCHEMAS["envelopes"])

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and newly arriving messages from the directory."""
        return stream_files(spark, self._created(spark), SCHEMAS["envelopes"])

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages with all their columns, setting ``arrived_at`` to the current time."""
        timestamped_df = messages_df.withColumn("arrived_at", F.current_timestamp())
        timestamped_df.write.mode("append").parquet(self.path)


class RecordFolder(FolderTopic):
    """A directory-backed topic that stores messages with the Kafka record schema."""

    def polls(self, spark: SparkSession) -> DataFrame:
        return _extract_poll_keys(self._read(spark, RECORD_COLUMNS))

    def unread(self, spark: SparkSession, position: SourcePosition) -> DataFrame:
        return decode_records(position.unread(self._created(spark), RECORD_COLUMNS))

    def stream(self, spark: SparkSession) -> DataFrame:
        return decode_records(stream_files(spark, self._created(spark), RECORD_COLUMNS))

    def publish(self, df: DataFrame) -> None:
        """Append messages as Kafka records. Offsets are synthetic IDs and imply no ordering."""
        meta_exprs = (
            "0 AS partition",
            "xxhash64(key, headers) AS offset",
            "now() AS timestamp",
        )
        encode_records(df).selectExpr("*", *meta_exprs).write.mode("append").parquet(
            self.path
        )


Topic = KafkaTopic | FolderTopic
