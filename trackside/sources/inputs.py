"""Batch and streaming readers for the five input tables in a data directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from trackside.files import HadoopPath
from trackside.session import limit_task_size

SCHEMAS = {
    "stop_visits": """
        visit_id bigint, ingest_ts timestamp, arrived_at timestamp, line_ref string,
        operator_ref string, journey_ref string, train_number string, journey_note string,
        stop_ref string, stop_name string, destination_ref string, destination string,
        call_order bigint, aimed_arrival string, expected_arrival string, aimed_departure string,
        expected_departure string, arrival_status string, platform string,
        vehicle_at_stop boolean, recorded_at string""",
    "envelopes": """
        message_id bigint, feed string, ingest_ts timestamp, arrived_at timestamp,
        payload string""",
    "stop_responses": """
        response_id bigint, round_id bigint, feed string, stop_ref string, attempt int,
        fetched_at timestamp, http_status int, body string""",
    "monitored_stops": "stop_ref string, feed string, list_position int",
    "schema_templates": "template_name string, document string",
}
_JSON_TABLES = ("envelopes", "stop_responses")

# Spark's default minimum split size for a scan, regardless of the uncompressed size.
_MIN_SPLIT_BYTES = 4 << 20
# Spark sizes tasks by compressed bytes, but sorts and aggregations hold uncompressed rows: about
# 20x larger for flat rows and 40x for JSON. These limits come to roughly 200 MB per task.
_TASK_BYTES = 8 << 20
_JSON_TASK_BYTES = 4 << 20
# Above this, tracking shuffle blocks costs more than running larger tasks.
_MAX_PARTITIONS = 1 << 15
# Approximate micro-batch size per core, regardless of the backlog.
_BATCH_BYTES_PER_CORE = 128 << 20
# By default Spark silently skips a file that is a week older than the newest it has seen.
_MAX_FILE_AGE = "1000000d"


def _max_batch_bytes(spark: SparkSession) -> int:
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a stream reader that picks up files recursively, regardless of their age."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the Parquet files under ``path`` in micro-batches of bounded size."""
    reader = file_stream_reader(spark, schema)
    return reader.option("maxBytesPerTrigger", _max_batch_bytes(spark)).parquet(path)


def _task_bytes(name: str) -> int:
    return _JSON_TASK_BYTES if name in _JSON_TABLES else _TASK_BYTES


class Inputs:
    """Reader for the input tables, each stored as a ``<name>.parquet`` file or directory.

    Opening a table that is too large for one task applies ``limit_task_size`` to the session, so
    that more data increases the number of tasks rather than their size.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        self._size_tasks_for(name)
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._data_dir}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, with no ordering guarantee."""
        self._size_tasks_for(name)
        # The braces make the path a glob; only then can a streaming source be a single file.
        pattern = f"{self._data_dir}/{{{name}.parquet}}"
        return stream_files(self._spark, pattern, SCHEMAS[name])

    def n_batches(self, name: str) -> int:
        """Estimate the number of micro-batches needed to read a table on this cluster."""
        return max(math.ceil(self.n_bytes(name) / _max_batch_bytes(self._spark)), 1)

    def n_partitions(self, name: str) -> int:
        """Return a table's shuffle partition count, allowing for weaker shuffle compression."""
        return min(
            2 * math.ceil(self.n_bytes(name) / _task_bytes(name)), _MAX_PARTITIONS
        )

    def n_bytes(self, name: str) -> int:
        """Return a table's size on disk, in bytes."""
        return HadoopPath(self._spark, self._data_dir).n_bytes(f"{name}.parquet")

    def visits(self) -> DataFrame:
        """Read the flat archive of stop visits."""
        return self.read("stop_visits")

    def responses(self) -> DataFrame:
        """Read the poller's response log, repartitioned if needed for parsing the bodies."""
        return self.spread(self.read("stop_responses"), "stop_responses")

    def messages(self) -> DataFrame:
        """Read the stored messages, repartitioned if needed for parsing the payloads."""
        return self.spread(self.read("envelopes"), "envelopes")

    def message_stream(self) -> DataFrame:
        """Stream the stored messages, repartitioned if needed for parsing the payloads."""
        return self.spread(self.stream("envelopes"), "envelopes")

    def spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition a JSON table if its scan would leave most cores idle.

        JSON compresses about 40x, so a file too small to split can still be expensive to parse.
        """
        n_cores = self._spark.sparkContext.defaultParallelism
        if name in _JSON_TABLES and self.n_bytes(name) < _MIN_SPLIT_BYTES * (
            n_cores // 2
        ):
            return df.repartition(n_cores)
        return df

    def _size_tasks_for(self, name: str) -> None:
        table_exists = HadoopPath(self._spark, self._data_dir).has(f"{name}.parquet")
        if table_exists and self.n_bytes(name) > _task_bytes(name):
            limit_task_size(self._spark, _task_bytes(name), self.n_partitions(name))
