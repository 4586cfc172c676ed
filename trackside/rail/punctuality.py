"""Punctuality metrics and delay attribution, based on the final state of each call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.times import floor_to, to_utc_date
from trackside.operators.graph import find_roots
from trackside.operators.histogram import count_where, histogram, quantile
from trackside.operators.keyed import filter_without_pushdown, null_safe_lookup
from trackside.operators.ordered import (
    build_ordered_groups,
    last_non_null,
    previous_row,
)
from trackside.operators.spells import merge_intervals_by_slot
from trackside.rail.visits import (
    CALL_KEY,
    LATE_S,
    get_latest_calls,
    filter_identified_visits,
    is_cancelled,
    get_measured_calls,
)
from trackside.scratch import materialize


def _with_service_day(calls: DataFrame) -> DataFrame:
    return calls.withColumn("service_day", to_utc_date(F.col("aimed_departure_s")))


def daily_punctuality(visits: DataFrame) -> DataFrame:
    """Compute the share of on-time calls and exact delay percentiles per line and service day."""
    calls = _with_service_day(
        filter_without_pushdown(
            get_latest_calls(visits), "aimed_departure_s IS NOT NULL"
        )
    )
    n_measured = count_where("delay_s IS NOT NULL")
    return histogram(calls, ["line_ref", "service_day"], "delay_s").agg(
        count_where().alias("n_calls"),
        n_measured.alias("n_measured"),
        count_where(f"delay_s >= {LATE_S}").alias("n_late"),
        F.try_divide(count_where(f"delay_s < {LATE_S}"), n_measured).alias(
            "on_time_share"
        ),
        quantile("delay_s", 50).alias("median_delay_s"),
        quantile("delay_s", 95).alias("p95_delay_s"),
    )


def rollup_delays(visits: DataFrame) -> DataFrame:
    """Roll up delays by stop, line, operator and network; ``grain`` identifies the level."""
    levels = ("operator_ref", "line_ref", "stop_ref")
    grain_sql = "array('stop', 'line', 'operator', 'network')[bit_count(grouping_id())] AS grain"
    totals = (
        get_latest_calls(visits)
        .rollup(*levels)
        .agg(
            F.count("*").alias("n_calls"),
            F.count_distinct("journey_ref").alias("n_journeys"),
            F.count("delay_s").alias("n_measured"),
            F.avg("delay_s").alias("avg_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
            F.expr(grain_sql),
        )
    )
    return totals.select("grain", *totals.columns[:-1])


def find_delay_episodes(visits: DataFrame) -> DataFrame:
    """Return each line's continuous intervals in which at least one late train was overdue."""
    late_calls = materialize(
        get_measured_calls(visits)
        .where(f"line_ref IS NOT NULL AND delay_s >= {LATE_S}")
        .select("line_ref", *CALL_KEY, "aimed_departure_s", "departure_s", "delay_s")
    )
    # Every interval lasts at least LATE_S, so intervals that start in the same slot overlap.
    late_calls = late_calls.withColumn(
        "slot", floor_to(F.col("aimed_departure_s"), LATE_S)
    )
    slots = merge_intervals_by_slot(
        late_calls, ["line_ref"], "aimed_departure_s", "departure_s", gap=0
    )
    return (
        null_safe_lookup(late_calls, slots, ["line_ref", "slot"])
        .groupBy("line_ref", F.col("spell_start").alias("start_s"))
        .agg(
            F.max("departure_s").alias("end_s"),
            F.count("*").alias("n_calls"),
            F.count_distinct("journey_ref").alias("n_journeys"),
            F.count_distinct("stop_ref").alias("n_stops"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def find_chronically_late_trains(
    visits: DataFrame, min_late_days: int = 2
) -> DataFrame:
    """Return scheduled trains late on at least ``min_late_days`` days, with their longest streak."""
    train_key = ("line_ref", "train_number")
    daily_delays = (
        _with_service_day(get_measured_calls(visits))
        .where("line_ref IS NOT NULL AND train_number IS NOT NULL")
        .groupBy(*train_key, "service_day")
        .agg(F.max("delay_s").alias("delay_s"))
        .withColumn("is_late", F.col("delay_s") >= LATE_S)
    )
    # Gaps and islands: the date minus the running count of late days is constant within a streak.
    running_late_days = F.count_if("is_late").over(
        Window.partitionBy(*train_key).orderBy("service_day")
    )
    streaks = (
        daily_delays.withColumn(
            "streak", F.unix_date("service_day") - running_late_days
        )
        .groupBy(*train_key, "streak")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if("is_late").alias("n_late_days"),
            F.sum("delay_s").alias("total_s"),
        )
    )
    train_stats = streaks.groupBy(*train_key).agg(
        F.sum("n_days").alias("n_days"),
        F.sum("n_late_days").alias("n_late_days"),
        F.max("n_late_days").alias("longest_streak"),
        F.expr("sum(total_s) / sum(n_days) AS avg_day_delay_s"),
    )
    return train_stats.where(F.col("n_late_days") >= min_late_days)


def cancellations(visits: DataFrame) -> DataFrame:
    """Count fully cancelled, partially cancelled and restored journeys per line and day."""
    calls = (
        filter_identified_visits(visits)
        .withColumn("cancelled", is_cancelled())
        .groupBy(*CALL_KEY)
        .agg(
            F.max(F.struct("ingest_ts", "visit_id", "line_ref", "cancelled")).alias(
                "newest"
            ),
            F.max("cancelled").alias("ever"),
        )
    )
    journeys = calls.groupBy("journey_ref").agg(
        F.min("newest.line_ref").alias("line_ref"),
        to_utc_date(F.unix_seconds(F.min("newest.ingest_ts"))).alias("service_day"),
        F.bool_and("newest.cancelled").alias("everywhere"),
        F.bool_or("newest.cancelled").alias("somewhere"),
        F.bool_or("ever").alias("ever"),
    )
    return journeys.groupBy("line_ref", "service_day").agg(
        F.count("*").alias("n_journeys"),
        F.count_if("everywhere").alias("n_cancelled"),
        F.expr("count_if(somewhere AND NOT everywhere) AS n_partial"),
        F.expr("count_if(ever AND NOT somewhere) AS n_restored"),
        F.expr("count_if(everywhere) / count(*) AS cancelled_share"),
    )


def _with_preceding_call(
    calls: DataFrame, keys: Sequence[str], output_column: str, visits: DataFrame
) -> DataFrame:
    """Add the group's latest call scheduled strictly earlier, as the struct ``output_column``."""
    previous_if_earlier = F.expr(
        "IF(before.aimed_departure_s < aimed_departure_s, before, NULL)"
    )
    return (
        build_ordered_groups(
            calls, keys, ["aimed_departure_s", "visit_id"], sized_by=visits
        )
        .look_back(before=previous_row("aimed_departure_s", "node"))
        .look_back(before_tie=last_non_null(previous_if_earlier))
        .rows.withColumn(output_column, F.coalesce(previous_if_earlier, "before_tie"))
        .drop("before", "before_tie")
    )


def trace_delay_origins(visits: DataFrame, max_headway_s: int = 1800) -> DataFrame:
    """Trace each late call to the call where its delay originated, counting the hops.

    A delay is inherited from the journey's previous call if that was late. Otherwise it is
    inherited from the preceding train with the same line, stop and destination, if that train was
    late and scheduled at most ``max_headway_s`` earlier.
    """
    service_key = ("line_ref", "stop_ref", "destination_ref")
    calls = get_measured_calls(visits).select(
        F.struct(*CALL_KEY, "delay_s").alias("node"),
        "journey_ref",
        *service_key,
        "aimed_departure_s",
        "visit_id",
    )
    calls = _with_preceding_call(calls, ["journey_ref"], "own", visits)
    calls = _with_preceding_call(calls, service_key, "ahead", visits)
    parent_sql = f"""CASE
        WHEN own.node.delay_s >= {LATE_S} THEN own.node
        WHEN ahead.node.delay_s >= {LATE_S} AND line_ref IS NOT NULL AND destination_ref IS NOT NULL
            AND aimed_departure_s - ahead.aimed_departure_s <= {max_headway_s:d} THEN ahead.node
    END AS parent"""
    late_calls = calls.where(f"node.delay_s >= {LATE_S}").selectExpr("node", parent_sql)
    return find_roots(late_calls).selectExpr(
        "node.*",
        "root.journey_ref AS root_journey_ref",
        "root.stop_ref AS root_stop_ref",
        "n_links",
    )
