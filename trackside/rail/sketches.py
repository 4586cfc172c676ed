"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import to_utc_date
from trackside.rail.visits import filter_identified_visits, filter_measured_visits
from trackside.rail.waits import window_bound
from trackside.sources.layout import Partition, TableSpec

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

JOURNEY_SKETCHES = TableSpec(
    "journey_sketches",
    "stop_ref string, n_rows bigint, journeys binary, ingest_day date",
    partition=Partition("ingest_day", "date", "ingest_day"),
)


def _approx_delay_percentiles(probabilities: float | Sequence[float]) -> Column:
    return F.percentile_approx("delay_s", probabilities, QUANTILE_ACCURACY)


def delay_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay over all visits, per stop and network-wide."""
    return (
        filter_measured_visits(visits)
        .rollup("stop_ref")
        .agg(
            F.expr("IF(grouping(stop_ref) = 1, 'network', 'stop') AS grain"),
            F.count("*").alias("n_delays"),
            _approx_delay_percentiles([0.5, 0.9, 0.99]).alias("q"),
        )
        .selectExpr(
            "grain",
            "stop_ref",
            "n_delays",
            "q[0] AS p50_s",
            "q[1] AS p90_s",
            "q[2] AS p99_s",
        )
    )


def hourly_tail_delays(visits: DataFrame) -> DataFrame:
    """Estimate the p95 delay per operator and hour, for batch or streaming input."""
    grouped = filter_measured_visits(visits).groupBy(
        "operator_ref", F.window("ingest_ts", "1 hour")
    )
    return grouped.agg(
        F.count("*").alias("n_delays"),
        F.max("delay_s").alias("max_delay_s"),
        _approx_delay_percentiles(0.95).alias("p95_s"),
    ).select("operator_ref", window_bound("start"), "n_delays", "max_delay_s", "p95_s")


def daily_journey_sketches(visits: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct journeys per stop and day."""
    # Hash first, because the sketch ignores empty strings.
    journey_sketch = F.hll_sketch_agg(F.xxhash64("journey_ref"), SKETCH_BITS)
    return (
        filter_identified_visits(visits)
        .groupBy(
            "stop_ref", to_utc_date(F.unix_seconds("ingest_ts")).alias("ingest_day")
        )
        .agg(F.count("*").alias("n_rows"), journey_sketch.alias("journeys"))
    )


def journey_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct journeys per stop from the daily sketches, by day and overall ('all')."""
    by_period = sketches.withColumn(
        "period", F.expr("explode(array(string(ingest_day), 'all'))")
    )
    return by_period.groupBy("stop_ref", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("journeys")).alias("approx_journeys"),
    )
