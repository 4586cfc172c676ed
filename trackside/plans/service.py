"""Jobs that report on train operations, punctuality and passenger impact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackside.plans.moments import REPORT_TIME
from trackside.rail import conflicts, predictions, punctuality, service, sketches
from trackside.sources.inputs import Inputs
from trackside.sources.workspace import Workspace


def departure_board(
    spark: SparkSession, data_dir: str, now: datetime | None = REPORT_TIME
) -> DataFrame:
    """Return the next five departures per stop as known at ``now`` (the current time if None)."""
    return service.next_departures(Inputs(spark, data_dir).visits(), now)


def trains_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trains per line and hour, including the peak number running concurrently."""
    return service.trains_per_hour(Inputs(spark, data_dir).visits())


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per journey with its route and its initial, maximum and final delay."""
    return service.journey_records(Inputs(spark, data_dir).visits())


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and scheduled running times per segment to find where trains lose time."""
    return service.run_times(Inputs(spark, data_dir).visits())


def dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dwell times at each stop with the schedule."""
    return service.dwells(Inputs(spark, data_dir).visits())


def headway_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate passenger wait times from the headways between consecutive departures."""
    return service.headways(Inputs(spark, data_dir).visits())


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each arrival to the next train on another line and flag connections lost to delays."""
    return service.connections(Inputs(spark, data_dir).visits())


def fill_missing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate departures with no live prediction by forward-filling the train's delay."""
    return predictions.forward_fill_delays(Inputs(spark, data_dir).visits())


def platform_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find platform changes and how much notice passengers were given."""
    return predictions.find_platform_changes(Inputs(spark, data_dir).visits())


def destination_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trains whose destination changed in the feed, with the time of the change."""
    return predictions.find_destination_changes(Inputs(spark, data_dir).visits())


def platform_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trains expected to arrive at a platform still occupied by another train."""
    return conflicts.find_platform_conflicts(Inputs(spark, data_dir).visits())


def overtakings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trains expected to overtake another train between two consecutive stops."""
    return conflicts.find_overtakes(Inputs(spark, data_dir).visits())


def line_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily punctuality per line, with exact delay percentiles."""
    return punctuality.daily_punctuality(Inputs(spark, data_dir).visits())


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delay totals at the network, operator, line and stop levels."""
    return punctuality.rollup_delays(Inputs(spark, data_dir).visits())


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each line's overdue departures into contiguous disruption episodes."""
    return punctuality.find_delay_episodes(Inputs(spark, data_dir).visits())


def chronic_late_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled trains that consistently run late across days."""
    return punctuality.find_chronically_late_trains(Inputs(spark, data_dir).visits())


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fully, partially and temporarily cancelled journeys per line and day."""
    return punctuality.cancellations(Inputs(spark, data_dir).visits())


def knock_on_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late departure back to where its delay was first observed."""
    return punctuality.trace_delay_origins(Inputs(spark, data_dir).visits())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delays over all observations, per stop and network-wide."""
    return sketches.delay_quantiles(Inputs(spark, data_dir).visits())


def approx_distinct_journeys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate daily and overall distinct journey counts per stop."""
    daily = sketches.daily_journey_sketches(Inputs(spark, data_dir).visits())
    stored = (
        Workspace(spark, output_dir).table(sketches.JOURNEY_SKETCHES).publish(daily)
    )
    return sketches.journey_estimates(stored)
