"""Time expressions based on UTC epoch seconds, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400
MICROS_PER_SECOND = 1_000_000

# The feed's only timestamp format, e.g. 2020-03-21T07:05:40.000Z.
_FEED_TIME_PATTERN = r"\A\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d\d\dZ\z"


def parse_feed_seconds(column: str) -> Column:
    """Parse a feed timestamp to whole epoch seconds; null for other formats or invalid dates."""
    return F.expr(
        f"IF({column} RLIKE r'{_FEED_TIME_PATTERN}', unix_seconds(try_cast({column} AS TIMESTAMP)), NULL)"
    )


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def ceil_to(value: Column, step: int) -> Column:
    """Round ``value`` up to a multiple of ``step``."""
    return value + F.pmod(-value, F.lit(step))


def to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / DAY_S).cast("int"))


def utc_hour_of_day(seconds: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return F.floor(F.pmod(seconds, F.lit(DAY_S)) / HOUR_S)


def format_utc_timestamp(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", seconds, epoch).cast("string")


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are treated as UTC, never as local time."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_epoch_seconds(moment: datetime | None = None) -> int:
    """Convert ``moment`` to whole epoch seconds, defaulting to the current time."""
    return int(as_utc(moment or datetime.now(UTC)).replace(microsecond=0).timestamp())


def format_window_label(moment: datetime) -> str:
    """Format ``moment`` as the window label used in the published tables."""
    return as_utc(moment).strftime("%Y-%m-%d %H:%M:%S")
