"""The hourly wait table: the maximum departure delay per hour, journey, stop and destination.

Windows are based on message time, not departure time. Duplicate visits do not affect the maximum,
so the table needs no deduplication and batches can be merged in any order.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import format_utc_timestamp, format_window_label
from trackside.operators.keyed import compare_versions
from trackside.rail.visits import with_times
from trackside.scratch import materialize
from trackside.sources.layout import UNDATED, Partition, TableSpec
from trackside.sources.tables import PublishedTable, StoredTable

_SIGHTING_KEY = ("journey_ref", "stop_ref", "stop_name", "destination")
WAIT_KEY = ("window_start", "window_end", *_SIGHTING_KEY)

# A merge rewrites whole partitions, so partition by hour for streaming, by day for multi-day loads.
BY_HOUR = Partition("window_start", "string", "window_start")
BY_DAY = Partition(
    "window_day",
    "date",
    f"coalesce(try_cast(left(window_start, 10) AS DATE), DATE '{UNDATED}')",
)

WAITS = TableSpec(
    "hourly_wait",
    """window_start string, window_end string, journey_ref string, stop_ref string,
    stop_name string, destination string, delay_s bigint""",
    key=WAIT_KEY,
    partition=BY_DAY,
    other_partitions=(BY_DAY, BY_HOUR),
)


def get_partitions_for_periods(
    table: StoredTable, periods: Iterable[date | datetime]
) -> list[str]:
    """Return the daily or hourly wait table partitions that overlap the given days or hours."""
    labels = [
        format_window_label(p) if isinstance(p, datetime) else str(p) for p in periods
    ]
    return [
        partition
        for partition in table.partitions()
        if any(
            partition.startswith(label) or label.startswith(partition)
            for label in labels
        )
    ]


def read_hours(table: StoredTable, hours: Iterable[datetime] | None) -> DataFrame:
    """Read the wait table partitions that contain ``hours``, or all partitions if it is None."""
    return table.read(
        None if hours is None else get_partitions_for_periods(table, hours)
    )


def window_bound(bound: str) -> Column:
    """Format the ``start`` or ``end`` of the ``window`` column as a UTC timestamp string."""
    return format_utc_timestamp(F.unix_seconds(f"window.{bound}")).alias(
        f"window_{bound}"
    )


def hourly_waits(
    visits: DataFrame, *extra: Column, time: Column | str = "ingest_ts"
) -> DataFrame:
    """Aggregate batch or streaming visits into hourly wait rows, with any ``extra`` aggregates.

    Groups where the train was observed but had no prediction are kept with a null delay.
    Visits are windowed on ``time`` and dropped if it is null.
    """
    grouped = with_times(visits).groupBy(F.window(time, "1 hour"), *_SIGHTING_KEY)
    waits = grouped.agg(F.max("delay_s").alias("delay_s"), *extra)
    return waits.select(window_bound("start"), window_bound("end"), "*").drop("window")


def merge_visits(table: PublishedTable, visits: DataFrame) -> DataFrame:
    """Aggregate visits, upsert them into a wait table and return the inserted or updated rows."""
    previous_version = table.version()
    updates = materialize(hourly_waits(visits))
    affected_partitions = table.merge(updates)
    diff = compare_versions(
        table.read(affected_partitions, previous_version), updates, WAIT_KEY
    )
    is_applied = (
        "change_type <> 'unchanged' AND delay_s <=> greatest(delay_s, old.delay_s)"
    )
    return diff.where(is_applied).selectExpr(
        *WAIT_KEY, "delay_s", "old.delay_s AS old_delay_s", "change_type"
    )
