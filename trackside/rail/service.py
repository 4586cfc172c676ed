"""Passenger-facing service metrics: departure boards, run times, wait times and connections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.times import (
    DAY_S,
    HOUR_S,
    to_epoch_seconds,
    floor_to,
    to_utc_date,
    format_utc_timestamp,
)
from trackside.operators.histogram import count_where, histogram, mean, quantile
from trackside.operators.keyed import filter_without_pushdown, top_n_per_key
from trackside.operators.ordered import build_ordered_groups, last_non_null
from trackside.rail.visits import CALL_KEY, get_latest_calls, is_cancelled, build_legs


def trains_per_hour(visits: DataFrame) -> DataFrame:
    """Compute active journeys, peak concurrency and total train-seconds per line and hour.

    Start and end events are pre-aggregated per second, so each window partition of the running
    count has at most 3,601 rows.
    """
    journeys = (
        get_latest_calls(visits)
        .groupBy("journey_ref")
        .agg(
            F.min("line_ref").alias("line_ref"),
            F.min("departure_s").alias("start_s"),
            F.max("arrival_s").alias("end_s"),
        )
        .where("end_s > start_s")
    )
    # Explode by day first, so a valid but extreme timestamp cannot create one huge array of hours.
    first_hour = floor_to(F.col("start_s"), HOUR_S)
    last_second = F.col("end_s") - 1
    day_start = F.col("day_s")
    days = F.sequence(floor_to(first_hour, DAY_S), last_second, F.lit(DAY_S))
    hours = F.sequence(
        F.greatest(first_hour, day_start),
        F.least(last_second, day_start + DAY_S - 1),
        F.lit(HOUR_S),
    )
    journey_hours = journeys.withColumn("day_s", F.explode(days)).withColumn(
        "hour_s", F.explode(hours)
    )
    deltas = journey_hours.selectExpr(
        "line_ref",
        "hour_s",
        f"""stack(2, greatest(start_s - hour_s, 0), 1, least(end_s - hour_s, {HOUR_S}), -1)
            AS (second, change)""",
    )
    deltas_per_second = deltas.groupBy("line_ref", "hour_s", "second").agg(
        F.sum("change").alias("change"), F.expr("count_if(change > 0) AS n_starts")
    )
    running_count = F.sum("change").over(
        Window.partitionBy("line_ref", "hour_s").orderBy("second")
    )
    return (
        deltas_per_second.withColumn("n_running", running_count)
        .groupBy("line_ref", "hour_s")
        .agg(
            format_utc_timestamp(F.col("hour_s")).alias("window_start"),
            F.sum("n_starts").alias("n_journeys"),
            F.max("n_running").alias("peak_running"),
            F.expr("sum(-change * second) AS train_seconds"),
        )
        .drop("hour_s")
    )


def next_departures(
    visits: DataFrame, now: datetime | None = None, n: int = 5
) -> DataFrame:
    """Return the next ``n`` departures per stop as of ``now`` (default: the current time)."""
    now_s = to_epoch_seconds(now)
    latest_calls = get_latest_calls(
        visits.where(f"ingest_ts <= timestamp_seconds({now_s})")
    )
    departures = latest_calls.where(~is_cancelled()).selectExpr(
        "stop_ref",
        "journey_ref",
        "destination",
        "platform",
        "coalesce(departure_s, aimed_departure_s) AS departure_s",
        "departure_s IS NOT NULL AS is_live",
        "delay_s",
    )
    upcoming = filter_without_pushdown(departures, f"departure_s > {now_s}")
    board = top_n_per_key(
        upcoming, ["stop_ref"], ["departure_s", "journey_ref"], n, "board_position"
    )
    return board.select("stop_ref", "board_position", *departures.columns[1:])


def journey_records(visits: DataFrame) -> DataFrame:
    """Return each journey's route and its initial, final and maximum delay.

    The route is the only collected array. It has one entry per stop, regardless of visit count.
    """
    route_position_sql = "struct(call_order, stop_ref)"
    return (
        get_latest_calls(visits)
        .where("call_order IS NOT NULL")
        .groupBy("journey_ref")
        .agg(
            F.min("line_ref").alias("line_ref"),
            F.expr(f"sort_array(collect_list({route_position_sql})).stop_ref AS route"),
            F.count("*").alias("n_calls"),
            F.expr(f"min_by(delay_s, {route_position_sql}) AS start_delay_s"),
            F.expr(
                f"max_by(arrival_s - aimed_arrival_s, {route_position_sql}) AS end_delay_s"
            ),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def run_times(visits: DataFrame) -> DataFrame:
    """Compare predicted and scheduled run times between consecutive stops, per direction."""
    legs = build_legs(
        get_latest_calls(visits),
        visits,
        leaving=["departure_s", "aimed_departure_s"],
        reaching=["arrival_s", "aimed_arrival_s"],
    ).selectExpr(
        "from_stop",
        "to_stop",
        "arrival_s - departure_s AS run_s",
        "aimed_arrival_s - aimed_departure_s AS planned_s",
    )
    bins = histogram(
        legs.where("run_s > 0 AND planned_s > 0"),
        ["from_stop", "to_stop"],
        "run_s",
        F.sum("planned_s").alias("total_planned_s"),
        F.min("planned_s").alias("least_planned_s"),
    )
    return bins.agg(
        count_where().alias("n_legs"),
        mean("run_s").alias("avg_run_s"),
        (F.sum("total_planned_s") / count_where()).alias("avg_planned_s"),
        quantile("run_s", 50).alias("median_run_s"),
        F.expr("max(run_s - least_planned_s) AS max_lost_s"),
    )


def dwells(visits: DataFrame) -> DataFrame:
    """Compare predicted and scheduled dwell times per stop."""
    calls = get_latest_calls(visits).selectExpr(
        "stop_ref",
        "departure_s - arrival_s AS dwell_s",
        "aimed_departure_s - aimed_arrival_s AS planned_s",
    )
    return (
        filter_without_pushdown(calls, "dwell_s >= 0 AND planned_s >= 0")
        .groupBy("stop_ref")
        .agg(
            F.count("*").alias("n_calls"),
            F.avg("dwell_s").alias("avg_dwell_s"),
            F.avg("planned_s").alias("avg_planned_s"),
            F.max("dwell_s").alias("max_dwell_s"),
            F.expr("count_if(dwell_s > planned_s) AS n_overruns"),
        )
    )


def headways(visits: DataFrame) -> DataFrame:
    """Compute gaps between consecutive trains and the mean wait of a randomly arriving passenger.

    More passengers arrive during a long gap than a short one, so the mean wait is
    ``sum(gap^2) / (2 * sum(gap))``. Departures are pre-aggregated per second, which limits each
    window partition to one row per second of the day.
    """
    group_keys = ("line_ref", "stop_ref", "destination_ref", "service_day")
    departures = (
        get_latest_calls(visits)
        .where(~is_cancelled())
        .withColumn("leaves_s", F.coalesce("departure_s", "aimed_departure_s"))
    )
    departures_per_second = (
        filter_without_pushdown(departures, "leaves_s IS NOT NULL")
        .withColumn("service_day", to_utc_date(F.col("leaves_s")))
        .groupBy(*group_keys, "leaves_s")
        .agg(F.count("*").alias("n_trains"))
    )
    previous_departure = F.lag("leaves_s").over(
        Window.partitionBy(*group_keys).orderBy("leaves_s")
    )
    return (
        departures_per_second.withColumn(
            "gap_s", F.zeroifnull(F.col("leaves_s") - previous_departure)
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(n_trains) - 1 AS n_gaps"),
            F.expr("try_divide(sum(gap_s), sum(n_trains) - 1) AS avg_gap_s"),
            F.max("gap_s").alias("max_gap_s"),
            F.expr(
                "try_divide(sum(gap_s * gap_s), 2 * sum(gap_s)) AS passenger_wait_s"
            ),
        )
        .where("n_gaps > 0")
    )


def connections(
    visits: DataFrame, min_transfer_s: int = 120, max_wait_s: int = 1800
) -> DataFrame:
    """Match each arrival to the next scheduled train on another line and flag missed connections.

    To avoid joining every arrival to every departure, each stop's departures and arrivals (offset
    by the transfer time) are scanned once in descending time order. The scan tracks the next
    departure and the first one after it on a different line; the connection is one of these two.
    """
    calls = get_latest_calls(visits).where("line_ref IS NOT NULL")
    events = calls.selectExpr(
        *CALL_KEY,
        "line_ref",
        f"""stack(2, true, aimed_departure_s, departure_s, false, aimed_arrival_s + {min_transfer_s:d},
            arrival_s) AS (departs, aimed_s, expected_s)""",
    ).where("aimed_s IS NOT NULL")
    latest_first = [F.desc("aimed_s"), F.desc("departs"), F.desc("journey_ref")]
    departure = F.expr(
        "IF(departs, struct(journey_ref, line_ref, aimed_s, expected_s), NULL)"
    )
    next_if_other_line = F.expr("IF(line_ref <> next.line_ref, next, NULL)")
    with_onward = (
        build_ordered_groups(events, ["stop_ref"], latest_first, sized_by=visits)
        .look_back(next=last_non_null(departure))
        .look_back(
            after_next=last_non_null(F.when(F.col("departs"), next_if_other_line))
        )
        .rows.withColumn("onward", F.coalesce(next_if_other_line, "after_next"))
    )
    return (
        with_onward.where("NOT departs")
        .selectExpr(
            *CALL_KEY,
            "onward.journey_ref AS onward_journey_ref",
            f"onward.aimed_s - aimed_s + {min_transfer_s:d} AS planned_gap_s",
            "onward.expected_s - expected_s AS expected_gap_s",
        )
        .where(F.col("planned_gap_s") <= max_wait_s)
        .withColumn("missed", F.col("expected_gap_s") < min_transfer_s)
    )
