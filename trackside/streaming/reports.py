"""Delay reports updated incrementally from a stream.

A mean of maxima is a chained aggregation, which a streaming query can only compute by finalizing
windows and dropping late rows. These jobs instead upsert each batch's maxima into a table and
recompute the means for the affected partitions only. Late rows are never dropped, and there is no
state store to grow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.rail import dashboards
from trackside.rail.messages import MESSAGE_SCHEMA, parse_visits
from trackside.rail.sketches import hourly_tail_delays
from trackside.rail.visits import LATE_S, filter_measured_visits
from trackside.rail.waits import BY_HOUR, WAITS, hourly_waits, window_bound
from trackside.sources.layout import Partition, TableSpec
from trackside.sources.workspace import Workspace
from trackside.streaming.job import StreamJob, foreach_batch_writer, snapshot_job

Step = tuple[TableSpec, Callable[[DataFrame], DataFrame]]

STATION_WAITS = WAITS.but(name="station_hour_waits")
STATION_MEANS = TableSpec(
    "station_hour_means",
    "stop_name string, window_start string, avg_delay_s double, n_records bigint",
)
JOURNEY_DELAYS = TableSpec(
    "sliding_journey_delays",
    "window_start string, line_ref string, journey_ref string, delay_s bigint",
    key=("window_start", "line_ref", "journey_ref"),
)
LINE_DELAYS = TableSpec(
    "sliding_line_delays",
    "window_start string, line_ref string, n_journeys bigint, n_late bigint, avg_delay_s double",
)
TAIL_DELAYS = TableSpec(
    "hourly_tail_delays",
    "operator_ref string, window_start string, n_delays bigint, max_delay_s bigint, p95_s bigint",
)


def _mean_of_maxima_job(
    stream_df: DataFrame,
    out: Workspace,
    partition: Partition,
    maxima_step: Step,
    means_step: Step,
) -> StreamJob:
    (maxima_spec, compute_maxima), (means_spec, compute_means) = maxima_step, means_step
    maxima_table = out.table(maxima_spec.but(partition=partition))
    means_table = out.table(means_spec.but(partition=partition))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_partitions = maxima_table.merge(compute_maxima(batch_df))
        means_table.replace_partitions(
            compute_means(maxima_table.read(affected_partitions))
        )

    return StreamJob(
        means_spec.name,
        out,
        foreach_batch_writer(stream_df, process_batch),
        means_table.read,
    )


def station_means(
    messages: DataFrame,
    out: Workspace,
    partition: Partition = BY_HOUR,
    schema: StructType = MESSAGE_SCHEMA,
) -> StreamJob:
    """Compute the dashboard's mean delay per station and hour from raw messages."""
    return _mean_of_maxima_job(
        parse_visits(messages, schema),
        out,
        partition,
        (STATION_WAITS, hourly_waits),
        (STATION_MEANS, dashboards.station_means),
    )


def _sliding_journey_delays(delays: DataFrame) -> DataFrame:
    """Return each journey's maximum delay per sliding window.

    Pre-aggregate into 15-minute buckets before expanding each into four overlapping windows.
    """
    journey_keys = ("line_ref", "journey_ref")
    max_delay = F.max("delay_s").alias("delay_s")
    bucket_start = F.window("ingest_ts", "15 minutes")["start"].alias("quarter")
    bucket_max_df = delays.groupBy(bucket_start, *journey_keys).agg(max_delay)
    window_max_df = bucket_max_df.groupBy(
        F.window("quarter", "1 hour", "15 minutes"), *journey_keys
    ).agg(max_delay)
    return window_max_df.select(window_bound("start"), *journey_keys, "delay_s")


def _line_delays(journeys: DataFrame) -> DataFrame:
    return journeys.groupBy("window_start", "line_ref").agg(
        F.count("*").alias("n_journeys"),
        F.count_if(F.col("delay_s") >= LATE_S).alias("n_late"),
        F.avg("delay_s").alias("avg_delay_s"),
    )


def sliding_line_delays(
    visits: DataFrame, out: Workspace, partition: Partition = BY_HOUR
) -> StreamJob:
    """Aggregate delays per line over one-hour windows that slide every 15 minutes."""
    delays = filter_measured_visits(visits.where("journey_ref IS NOT NULL"))
    return _mean_of_maxima_job(
        delays.select("ingest_ts", "line_ref", "journey_ref", "delay_s"),
        out,
        partition,
        (JOURNEY_DELAYS, _sliding_journey_delays),
        (LINE_DELAYS, _line_delays),
    )


def tail_delays(visits: DataFrame, out: Workspace) -> StreamJob:
    """Compute each operator's hourly p95 delay, keeping one small sketch in state per output row."""
    return snapshot_job(hourly_tail_delays(visits), out.table(TAIL_DELAYS), out)
