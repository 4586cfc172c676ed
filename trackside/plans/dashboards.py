"""Dashboard jobs: delays per station and hour, and train positions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.times import HOUR_S, MINUTE_S, as_utc
from trackside.plans.moments import EVENING_HOURS, PEAK_HOUR, REPORT_TIME
from trackside.rail import dashboards, positions
from trackside.rail.messages import parse_visits
from trackside.rail.passages import PASSAGE_SNAPSHOT, aggregate_passages
from trackside.rail.visits import filter_by_ingest_periods
from trackside.rail.waits import WAITS, hourly_waits, read_hours
from trackside.sources.inputs import Inputs
from trackside.sources.workspace import Workspace


def _read_or_build_waits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    hours: Sequence[datetime] | None,
) -> DataFrame:
    """Read ``hours`` from the wait table in ``output_dir``, building the table first if missing."""
    read_visits = Inputs(spark, data_dir).visits
    table = Workspace(spark, output_dir).filled(
        WAITS, lambda: hourly_waits(read_visits())
    )
    return read_hours(table, hours)


def _publish_passages(visits: DataFrame, output_dir: str | None) -> DataFrame:
    table = Workspace(visits.sparkSession, output_dir).table(PASSAGE_SNAPSHOT)
    return table.publish(aggregate_passages(visits))


def station_wait_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hours: Sequence[datetime] | None = None,
    ordering_hour: datetime = PEAK_HOUR,
) -> DataFrame:
    """Report mean delay per station and hour, ranking stations by delay in ``ordering_hour``."""
    waits = _read_or_build_waits(
        spark, data_dir, output_dir, hours and [*hours, ordering_hour]
    )
    return dashboards.build_station_report(waits, ordering_hour, hours)


def hourly_wait_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hours: Sequence[datetime] | None = None,
) -> DataFrame:
    """Report mean delay per hour across all stations."""
    return dashboards.build_hourly_report(
        _read_or_build_waits(spark, data_dir, output_dir, hours), hours
    )


def station_hour_matrix(
    spark: SparkSession, data_dir: str, hours: Sequence[datetime] = EVENING_HOURS
) -> DataFrame:
    """Pivot mean station delay to one column per hour; names include the date if dates differ."""
    hours = [as_utc(hour) for hour in hours]
    col_format = (
        "avg_%H" if len({hour.date() for hour in hours}) == 1 else "avg_%Y%m%d_%H"
    )
    waits = hourly_waits(
        filter_by_ingest_periods(Inputs(spark, data_dir).visits(), hours, HOUR_S)
    )
    return dashboards.pivot_station_delays(
        waits, {hour.strftime(col_format): hour for hour in hours}
    )


def station_wait_by_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean delay per station by scheduled departure hour rather than message hour."""
    scheduled_ts = F.timestamp_seconds("aimed_departure_s")
    return dashboards.station_means(
        hourly_waits(Inputs(spark, data_dir).visits(), time=scheduled_ts)
    )


def worst_stations_per_hour(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` stations with the highest mean delay in each hour."""
    return dashboards.worst_stations(hourly_waits(Inputs(spark, data_dir).visits()), n)


def station_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a station's mean delay is far above its baseline."""
    return dashboards.find_outlier_hours(hourly_waits(Inputs(spark, data_dir).visits()))


def table_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the wait and passage tables: record count, value count and sum."""
    visits = Inputs(spark, data_dir).visits()
    return dashboards.profile_columns(hourly_waits(visits), "wait").union(
        dashboards.profile_columns(aggregate_passages(visits), "passages")
    )


def train_positions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = REPORT_TIME,
) -> DataFrame:
    """Locate trains between stations from raw messages; ``now=None`` uses the current time."""
    visits = parse_visits(Inputs(spark, data_dir).messages())
    return positions.positions_at(_publish_passages(visits, output_dir), now)


def segment_progress_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = REPORT_TIME,
) -> DataFrame:
    """Sum train progress per destination and station pair; ``now=None`` uses the current time."""
    passages = _publish_passages(Inputs(spark, data_dir).visits(), output_dir)
    return dashboards.segment_progress(positions.positions_at(passages, now))


def position_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_s: int = MINUTE_S,
) -> DataFrame:
    """Replay the archive's train positions every ``step_s`` seconds from the final passages."""
    visits = Inputs(spark, data_dir).visits()
    snapshot_times = positions.get_snapshot_times(visits, step_s)
    return positions.replay_positions(
        _publish_passages(visits, output_dir), snapshot_times
    )


def positions_as_known(
    spark: SparkSession, data_dir: str, step_s: int = 5 * MINUTE_S
) -> DataFrame:
    """Compute point-in-time positions every ``step_s`` seconds, using only data available then."""
    visits = Inputs(spark, data_dir).visits()
    return positions.point_in_time_positions(
        visits, positions.get_snapshot_times(visits, step_s)
    )


def position_report_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    step_s: int = 5 * MINUTE_S,
) -> DataFrame:
    """Measure how often point-in-time positions match those derived from the final passages."""
    visits = Inputs(spark, data_dir).visits()
    snapshot_times = positions.get_snapshot_times(visits, step_s)
    return positions.agreement_by_hour(
        positions.point_in_time_positions(visits, snapshot_times),
        positions.replay_positions(
            _publish_passages(visits, output_dir), snapshot_times
        ),
    )
