"""Dashboard reports computed from the published wait and passage tables.

All means are computed over wait rows. Each row holds a train's maximum delay at a stop in an hour,
so a train counts once regardless of how often it was polled. A *station* is a stop name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from trackside.functions.times import format_window_label
from trackside.operators.keyed import top_n_per_key
from trackside.operators.ordered import build_ordered_groups, sum_before


def filter_by_hours(waits: DataFrame, hours: Sequence[datetime] | None) -> DataFrame:
    """Filter wait rows to the windows starting at ``hours``, or return all rows if it is None."""
    if hours is None:
        return waits
    return waits.where(
        F.col("window_start").isin([format_window_label(hour) for hour in hours])
    )


def mean_waits(waits: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean delay, row count and non-null delay count per key."""
    return waits.groupBy(*keys).agg(
        F.avg("delay_s").alias("avg_delay_s"),
        F.count("*").alias("n_records"),
        F.count("delay_s").alias("n_measured"),
    )


def station_means(waits: DataFrame) -> DataFrame:
    """Compute the mean delay and row count per station and hour."""
    return mean_waits(waits, "stop_name", "window_start").drop("n_measured")


def rank_stations(means: DataFrame, hour: datetime) -> DataFrame:
    """Add ``station_rank`` to the output of ``station_means``, ranking by mean delay in ``hour``.

    The highest mean ranks first, and stations with no mean in that hour rank last. Each station's
    hours are collected into one row and exploded after ranking, which avoids a join.
    """
    stations = means.groupBy("stop_name").agg(
        F.max(
            F.when(
                F.col("window_start") == format_window_label(hour), F.col("avg_delay_s")
            )
        ).alias("chosen_s"),
        F.collect_list(F.struct("window_start", "avg_delay_s", "n_records")).alias(
            "hours"
        ),
    )
    ranking = build_ordered_groups(
        stations, [], [F.desc_nulls_last("chosen_s"), F.asc_nulls_last("stop_name")]
    )
    return ranking.look_back(n_ahead=sum_before(F.lit(1))).rows.selectExpr(
        "stop_name", "inline(hours)", "n_ahead + 1 AS station_rank"
    )


def build_station_report(
    waits: DataFrame, ranking_hour: datetime, hours: Sequence[datetime] | None = None
) -> DataFrame:
    """Return ranked ``station_means`` for ``hours``, which need not include ``ranking_hour``."""
    required_hours = None if hours is None else [*hours, ranking_hour]
    return filter_by_hours(
        rank_stations(
            station_means(filter_by_hours(waits, required_hours)), ranking_hour
        ),
        hours,
    )


def build_hourly_report(
    waits: DataFrame, hours: Sequence[datetime] | None = None
) -> DataFrame:
    """Compute the mean delay across all stations for each of ``hours``."""
    return mean_waits(filter_by_hours(waits, hours), "window_start")


def pivot_station_delays(waits: DataFrame, hours: Mapping[str, datetime]) -> DataFrame:
    """Pivot mean delays to one row per station, with a column named for each key in ``hours``."""
    pivot_columns = [
        F.avg(
            F.when(F.col("window_start") == format_window_label(hour), F.col("delay_s"))
        ).alias(name)
        for name, hour in hours.items()
    ]
    selected = filter_by_hours(waits, list(hours.values()))
    return selected.groupBy("stop_name").agg(
        *pivot_columns, F.count("*").alias("n_records")
    )


def worst_stations(waits: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` stations with the highest mean delay in each hour."""
    delays = waits.where("stop_name IS NOT NULL AND delay_s IS NOT NULL")
    means = mean_waits(delays, "window_start", "stop_name")
    sort_order = [F.desc("avg_delay_s"), "stop_name"]
    ranked = top_n_per_key(means, ["window_start"], sort_order, n, "station_rank")
    return ranked.select(
        "window_start", "station_rank", "stop_name", "avg_delay_s", "n_measured"
    )


def find_outlier_hours(
    waits: DataFrame, min_excess_s: int = 120, n_mads: int = 3
) -> DataFrame:
    """Find hours in which a station's mean delay is an outlier above its median.

    The excess must be greater than both ``min_excess_s`` and ``n_mads`` median absolute deviations
    (MADs), a measure that is robust to outliers. Each window partition holds one row per hour.
    """
    hourly_means = (
        waits.where("delay_s IS NOT NULL")
        .groupBy("stop_name", "window_start")
        .agg(F.floor(F.avg("delay_s")).alias("level_s"))
    )

    def build_median_sql(expr: str) -> str:
        lower_median = f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {expr})"
        return f"bigint({lower_median} OVER (PARTITION BY stop_name))"

    return (
        hourly_means.withColumn("usual_s", F.expr(build_median_sql("level_s")))
        .withColumn("spread_s", F.expr(build_median_sql("abs(level_s - usual_s)")))
        .where(f"level_s - usual_s > greatest({min_excess_s:d}, {n_mads:d} * spread_s)")
    )


def segment_progress(positions: DataFrame) -> DataFrame:
    """Sum progress per destination and station pair. Totals can exceed 100 with multiple trains."""
    return positions.groupBy("destination", "stop_a", "stop_b").agg(
        F.sum("progress_pct").alias("total_progress_pct"),
        F.count("*").alias("n_records"),
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's row count, non-null count and, for integer columns, sum."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("n_records"),
            F.count(field.name).alias("n_values"),
            (
                F.sum(field.name)
                if isinstance(field.dataType, IntegralType)
                else F.lit(None)
            )
            .cast("bigint")
            .alias("total"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*column_stats).alias("measures")).select(
        F.lit(table_name).alias("table_name"), F.inline("measures")
    )
