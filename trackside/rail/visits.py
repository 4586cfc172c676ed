"""Visits, calls and legs: the three core grains of the data model.

A *visit* is one observation of a journey at a stop. A *call* is the latest visit for a journey and
stop, representing its last known state. A *leg* connects two consecutive calls of a journey.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import (
    DAY_S,
    HOUR_S,
    as_utc,
    parse_feed_seconds,
    floor_to,
)
from trackside.operators.keyed import first_per_key, filter_without_pushdown
from trackside.operators.ordered import (
    OrderedGroups,
    build_ordered_groups,
    previous_row,
)
from trackside.sources.layout import TableSpec

# Minimum delay, in seconds, for a train to count as late.
LATE_S = 300

CALL_KEY = ("journey_ref", "stop_ref")
ROUTE_ORDER = ("call_order", "stop_ref")

# Maps each epoch-seconds column to the raw string column it is parsed from.
TIME_COLUMNS = {
    "aimed_arrival_s": "aimed_arrival",
    "arrival_s": "expected_arrival",
    "aimed_departure_s": "aimed_departure",
    "departure_s": "expected_departure",
    "recorded_s": "recorded_at",
}

_ID_BLOCK_SIZE = 1 << 16

FINAL_CALLS = TableSpec(
    "final_calls",
    """journey_ref string, stop_ref string, line_ref string, call_order bigint,
    arrival_status string, aimed_arrival_s bigint, arrival_s bigint, aimed_departure_s bigint,
    departure_s bigint, delay_s bigint, n_sightings bigint, first_seen timestamp,
    last_seen timestamp""",
    key=CALL_KEY,
)


def with_times(visits: DataFrame) -> DataFrame:
    """Add the time columns as epoch seconds, and ``delay_s`` (expected minus aimed departure).

    The delay is negative for early departures and null unless both times are valid. The optimizer
    prunes unused time columns, so they add no cost.
    """
    input_columns = set(visits.columns)
    parsed_times = {
        name: parse_feed_seconds(source)
        for name, source in TIME_COLUMNS.items()
        if source in input_columns
    }
    delay = F.col("departure_s") - F.col("aimed_departure_s")
    return visits.withColumns(parsed_times).withColumn("delay_s", delay)


def filter_measured_visits(visits: DataFrame) -> DataFrame:
    """Return visits with a non-null delay, including their parsed time columns."""
    predicted = visits.where("expected_departure IS NOT NULL")
    return filter_without_pushdown(with_times(predicted), "delay_s IS NOT NULL")


def filter_identified_visits(visits: DataFrame) -> DataFrame:
    """Return visits with a non-null ``journey_ref`` and ``stop_ref``."""
    return visits.where("journey_ref IS NOT NULL AND stop_ref IS NOT NULL")


def filter_by_ingest_periods(
    visits: DataFrame, starts: Sequence[datetime], duration_s: int
) -> DataFrame:
    """Return visits ingested in the periods beginning at ``starts``, using predicate pushdown."""
    ingest_ts = F.col("ingest_ts")
    predicate = F.lit(False)
    for start in map(as_utc, starts):
        predicate |= (ingest_ts >= start) & (
            ingest_ts < start + timedelta(seconds=duration_s)
        )
    return visits.where(predicate)


def filter_by_ingest_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the visits or messages ingested on the given UTC days."""
    return filter_by_ingest_periods(
        df, [datetime(day.year, day.month, day.day) for day in days], DAY_S
    )


def ingest_hour() -> Column:
    """Return ``ingest_ts`` truncated to the UTC hour, in epoch seconds."""
    return floor_to(F.unix_seconds("ingest_ts"), HOUR_S)


def is_cancelled() -> Column:
    """Return whether ``arrival_status`` is CANCELLED (case-insensitive); false if it is null."""
    return F.expr(r"coalesce(arrival_status RLIKE r'(?i)\ACANCELLED\z', false)")


def get_latest_calls(visits: DataFrame) -> DataFrame:
    """Select the latest visit per journey and stop, keeping null values, then parse its times."""
    latest_first = [F.desc("ingest_ts"), F.desc("visit_id")]
    return with_times(
        first_per_key(filter_identified_visits(visits), CALL_KEY, latest_first)
    )


def get_measured_calls(visits: DataFrame) -> DataFrame:
    """Return calls with a non-null delay, without falling back to an earlier visit's delay."""
    return filter_without_pushdown(get_latest_calls(visits), "delay_s IS NOT NULL")


def compact_calls(visits: DataFrame) -> DataFrame:
    """Build the ``FINAL_CALLS`` rows: each call with its visit count and first and last seen times.

    Distinct visits are counted per block of ``_ID_BLOCK_SIZE`` IDs to bound the deduplication set.
    This allows map-side partial aggregation, whereas ``distinct`` would shuffle every visit.
    """
    visit_columns = (
        "ingest_ts visit_id line_ref call_order arrival_status"
        " aimed_arrival expected_arrival aimed_departure expected_departure"
    ).split()
    block_aggregates = (
        filter_identified_visits(visits)
        .groupBy(*CALL_KEY, floor_to(F.col("visit_id"), _ID_BLOCK_SIZE))
        .agg(
            F.max(F.struct(*visit_columns)).alias("newest"),
            F.size(F.collect_set("visit_id")).alias("n_sightings"),
            F.min("ingest_ts").alias("first_seen"),
        )
    )
    calls = block_aggregates.groupBy(*CALL_KEY).agg(
        F.max("newest").alias("newest"),
        F.sum("n_sightings").alias("n_sightings"),
        F.min("first_seen").alias("first_seen"),
    )
    calls = calls.select(*CALL_KEY, "newest.*", "n_sightings", "first_seen")
    return with_times(calls).withColumnRenamed("ingest_ts", "last_seen")


def order_calls_by_route(
    calls: DataFrame, columns: Sequence[str], visits: DataFrame
) -> OrderedGroups:
    """Group calls by journey in route order. The source ``visits`` are used only for sizing."""
    route_calls = calls.where("call_order IS NOT NULL").select(
        "journey_ref", *ROUTE_ORDER, *columns
    )
    return build_ordered_groups(
        route_calls, ["journey_ref"], ROUTE_ORDER, sized_by=visits
    )


def build_legs(
    calls: DataFrame,
    visits: DataFrame,
    leaving: Sequence[str] = (),
    reaching: Sequence[str] = (),
) -> DataFrame:
    """Pair each call's stop (``to_stop``) with the previous one (``from_stop``, null at the origin).

    The ``leaving`` columns come from the earlier call and the ``reaching`` ones from the later.
    """
    routes = order_calls_by_route(calls, [*leaving, *reaching], visits)
    return routes.look_back(before=previous_row("stop_ref", *leaving)).rows.selectExpr(
        "journey_ref",
        "before.stop_ref AS from_stop",
        "stop_ref AS to_stop",
        *(f"before.{column}" for column in leaving),
        *reaching,
    )
