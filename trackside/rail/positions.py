"""Estimate each train's position between its previous and next stations.

At time ``now_s``, a journey's passage A has the latest departure strictly before it and passage B
has the earliest arrival strictly after it. Ties are kept. A train stopped at a station therefore
appears between the stations on either side. Trains that have no live predictions, have not started
or have already finished are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import (
    HOUR_S,
    MICROS_PER_SECOND,
    ceil_to,
    to_epoch_seconds,
    floor_to,
    format_utc_timestamp,
)
from trackside.operators.keyed import (
    first_per_key_with_ties,
    max_per_key,
    null_safe_lookup,
)
from trackside.rail.passages import PASSAGE_KEY, max_time_aggregates
from trackside.rail.visits import with_times
from trackside.scratch import materialize

_STOP_A_COLUMNS = ("journey_ref", "stop_name AS stop_a", "destination", "departure_s")
_STOP_B_COLUMNS = (
    "journey_ref",
    "stop_name AS stop_b",
    "destination AS final_destination",
    "arrival_s",
)


def _with_progress(segments: DataFrame) -> DataFrame:
    return segments.selectExpr(
        "now_s",
        "journey_ref",
        "stop_a",
        "destination",
        "departure_s",
        "stop_b",
        "final_destination",
        "arrival_s",
        "100 * (now_s - departure_s) / (arrival_s - departure_s) AS progress_pct",
    )


def positions_at(
    passages: DataFrame, now: datetime | None = None, route_order: Sequence[str] = ()
) -> DataFrame:
    """Return the position of every train running at ``now`` (default: the current time).

    Passages with equal times are all kept unless the ``route_order`` columns break the tie. Each
    join side pushes its filter down to the scan and keeps only its top-ranked passages before the
    shuffle, so the join needs no additional shuffle.
    """
    now_s = to_epoch_seconds(now)
    departed = passages.where(f"departure_s < {now_s}")
    upcoming = passages.where(f"arrival_s > {now_s}")
    previous_stops = first_per_key_with_ties(
        departed, ["journey_ref"], *map(F.desc, ["departure_s", *route_order])
    )
    next_stops = first_per_key_with_ties(
        upcoming, ["journey_ref"], *map(F.asc, ["arrival_s", *route_order])
    )
    segments = previous_stops.selectExpr(*_STOP_A_COLUMNS).join(
        next_stops.selectExpr(*_STOP_B_COLUMNS), "journey_ref"
    )
    return _with_progress(segments.withColumn("now_s", F.lit(now_s).cast("bigint")))


def get_snapshot_times(visits: DataFrame, step_s: int) -> range:
    """Return the multiples of ``step_s`` within the ``ingest_ts`` range, in epoch seconds."""
    ingest_us = F.unix_micros("ingest_ts")
    first_us, last_us = visits.select(
        ceil_to(F.min(ingest_us), step_s * MICROS_PER_SECOND),
        floor_to(F.max(ingest_us), step_s * MICROS_PER_SECOND),
    ).first()
    if first_us is None:
        return range(0, 0, step_s)
    return range(
        first_us // MICROS_PER_SECOND, last_us // MICROS_PER_SECOND + step_s, step_s
    )


def _first_snapshot_after(time_col: str, snapshot_times: range) -> Column:
    return floor_to(F.col(time_col), snapshot_times.step) + snapshot_times.step


def _first_snapshot_at_or_after(time_col: str, snapshot_times: range) -> Column:
    return ceil_to(F.col(time_col), snapshot_times.step)


def _explode_snapshot_times(intervals: DataFrame, snapshot_times: range) -> DataFrame:
    """Explode each ``[from_s, until_s)`` interval into one row per snapshot time."""
    snapshot_time = F.expr(
        f"explode(sequence(from_s, until_s - 1, {snapshot_times.step}))"
    )
    return (
        intervals.where("from_s < until_s")
        .withColumn("now_s", snapshot_time)
        .drop("from_s", "until_s")
    )


def replay_positions(passages: DataFrame, snapshot_times: range) -> DataFrame:
    """Compute positions at each of ``snapshot_times`` from a single stored passage table.

    A train's segment changes only at a departure or arrival. Each journey is split into intervals
    between those events, and only intervals with a position are exploded, so the cost scales with
    the output rather than with passages times snapshots. A journey has at most one interval per
    snapshot, which bounds its window partition size regardless of its passage count.
    """
    passages = passages.where("journey_ref IS NOT NULL")

    def build_events(time_col: str, snapshot_time: Column) -> DataFrame:
        clamped_time = F.least(
            F.greatest(snapshot_time, F.lit(snapshot_times.start)),
            F.lit(snapshot_times.stop),
        )
        timed_passages = passages.where(f"{time_col} IS NOT NULL")
        return timed_passages.select(
            "journey_ref", clamped_time.alias("from_s"), time_col
        )

    events = build_events(
        "departure_s", _first_snapshot_after("departure_s", snapshot_times)
    ).unionByName(
        build_events(
            "arrival_s", _first_snapshot_at_or_after("arrival_s", snapshot_times)
        ),
        allowMissingColumns=True,
    )
    journey_window = "OVER (PARTITION BY journey_ref ORDER BY from_s)"
    intervals = _nearest_times(events, "from_s").selectExpr(
        "journey_ref",
        "from_s",
        f"lead(from_s) {journey_window} AS until_s",
        f"max(departure_s) {journey_window} AS departure_s",
        f"lead(arrival_s) IGNORE NULLS {journey_window} AS arrival_s",
    )
    segments = intervals.join(
        passages.selectExpr(*_STOP_A_COLUMNS), ["journey_ref", "departure_s"]
    ).join(passages.selectExpr(*_STOP_B_COLUMNS), ["journey_ref", "arrival_s"])
    return _with_progress(_explode_snapshot_times(segments, snapshot_times))


def _nearest_times(candidates: DataFrame, *keys: str) -> DataFrame:
    return candidates.groupBy("journey_ref", *keys).agg(
        F.max("departure_s").alias("departure_s"), F.min("arrival_s").alias("arrival_s")
    )


def _passage_versions(visits: DataFrame, snapshot_times: range) -> DataFrame:
    """Return each passage's versions, valid over ``[from_s, until_s)``, at most one per snapshot."""
    available_from_s = (
        ceil_to(F.unix_micros("arrived_at"), snapshot_times.step * MICROS_PER_SECOND)
        / MICROS_PER_SECOND
    )
    predictions = visits.where(
        "journey_ref IS NOT NULL AND coalesce(expected_departure, expected_arrival) IS NOT NULL"
    )
    updates = (
        with_times(predictions)
        .withColumn(
            "from_s",
            F.greatest(available_from_s.cast("bigint"), F.lit(snapshot_times.start)),
        )
        .where(f"from_s < {snapshot_times.stop}")
        .groupBy(*PASSAGE_KEY, "from_s")
        .agg(*max_time_aggregates())
    )
    passage_window = f"OVER (PARTITION BY {', '.join(PASSAGE_KEY)} ORDER BY from_s)"
    return updates.selectExpr(
        *PASSAGE_KEY,
        "from_s",
        f"coalesce(lead(from_s) {passage_window}, {snapshot_times.stop}) AS until_s",
        f"max(departure_s) {passage_window} AS departure_s",
        f"max(arrival_s) {passage_window} AS arrival_s",
    )


def point_in_time_positions(visits: DataFrame, snapshot_times: range) -> DataFrame:
    """Compute positions at each of ``snapshot_times`` using only the visits received by then.

    Each passage version is a candidate for A or B over an interval, clipped to the time its
    journey can be running. The nearest candidates per snapshot are then joined back to the versions
    to get their stop names.
    """
    versions = materialize(_passage_versions(visits, snapshot_times))
    departure_snapshot = _first_snapshot_after("departure_s", snapshot_times)
    arrival_snapshot = _first_snapshot_at_or_after("arrival_s", snapshot_times)
    journey_bounds = versions.groupBy("journey_ref").agg(
        F.min(departure_snapshot).alias("sets_out_s"),
        F.max(arrival_snapshot).alias("finishes_s"),
    )
    versions_with_bounds = null_safe_lookup(
        versions, journey_bounds.where("sets_out_s < finishes_s"), ["journey_ref"]
    )

    def build_candidates(
        time_col: str, start: Column | str, end: Column | str
    ) -> DataFrame:
        return versions_with_bounds.where(f"{time_col} IS NOT NULL").select(
            "journey_ref",
            F.greatest("from_s", start).alias("from_s"),
            F.least("until_s", end).alias("until_s"),
            time_col,
        )

    candidates = build_candidates(
        "departure_s", departure_snapshot, "finishes_s"
    ).unionByName(
        build_candidates("arrival_s", "sets_out_s", arrival_snapshot),
        allowMissingColumns=True,
    )
    nearest_per_interval = _nearest_times(candidates, "from_s", "until_s")
    segments = _nearest_times(
        _explode_snapshot_times(nearest_per_interval, snapshot_times), "now_s"
    )
    for stop_cols, time_col in (
        (_STOP_A_COLUMNS, "departure_s"),
        (_STOP_B_COLUMNS, "arrival_s"),
    ):
        segments = (
            segments.join(
                versions.selectExpr(*stop_cols, "from_s", "until_s"),
                ["journey_ref", time_col],
            )
            .where("now_s >= from_s AND now_s < until_s")
            .drop("from_s", "until_s")
        )
    return _with_progress(segments)


def agreement_by_hour(
    live_positions: DataFrame, reference_positions: DataFrame
) -> DataFrame:
    """Compute hourly agreement between two sets of positions for the same snapshot times.

    Each train counts once per snapshot: in ``n_shown`` if it is in ``live_positions``, in
    ``n_running`` if it is in ``reference_positions``, and in ``n_right`` if both place it on the
    same segment. ``avg_error_pct`` is the mean absolute difference in progress for those matches.
    """
    segment_key = ("now_s", "journey_ref", "stop_a", "stop_b")
    combined = live_positions.selectExpr(
        *segment_key, "progress_pct AS shown_pct"
    ).unionByName(
        reference_positions.selectExpr(*segment_key, "progress_pct AS true_pct"),
        allowMissingColumns=True,
    )
    trains = (
        max_per_key(combined, segment_key)
        .groupBy("now_s", "journey_ref")
        .agg(
            F.max("shown_pct").alias("shown_pct"),
            F.max("true_pct").alias("true_pct"),
            F.expr("min(abs(shown_pct - true_pct)) AS error_pct"),
        )
    )
    hour = format_utc_timestamp(floor_to(F.col("now_s"), HOUR_S)).alias("window_start")
    return trains.groupBy(hour).agg(
        F.count("shown_pct").alias("n_shown"),
        F.count("true_pct").alias("n_running"),
        F.count("error_pct").alias("n_right"),
        F.avg("error_pct").alias("avg_error_pct"),
    )
