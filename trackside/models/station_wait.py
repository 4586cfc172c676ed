"""Forecast each station's mean delay for the next hour from the preceding hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.times import (
    HOUR_S,
    to_epoch_seconds,
    utc_hour_of_day,
    format_utc_timestamp,
)
from trackside.models.median_tree import (
    DELAY_EDGES,
    HOUR_EDGES,
    fit_median_tree,
    with_model_inputs,
)
from trackside.rail.visits import ingest_hour
from trackside.rail.waits import hourly_waits

FEATURES = {
    # Mean delay in the previous hour: for all trains, and for those yet to depart when it ended.
    "last_hour_s": DELAY_EDGES,
    "still_due_s": DELAY_EDGES,
    "n_still_due": (1, 2, 3, 5),
    # The station's historical mean over all earlier hours.
    "usual_s": DELAY_EDGES,
    "hour_of_day": HOUR_EDGES,
}


def examples_of(visits: DataFrame) -> DataFrame:
    """Return each station's hourly mean delay, with features available before the hour began."""
    waits = hourly_waits(
        visits,
        F.max(ingest_hour()).alias("hour_s"),
        F.max("departure_s").alias("departure_s"),
    )
    still_due_filter = f"FILTER (WHERE departure_s >= hour_s + {HOUR_S})"
    hourly_means = (
        waits.where("stop_name IS NOT NULL AND delay_s IS NOT NULL")
        .groupBy("stop_name", "hour_s")
        .agg(
            F.avg("delay_s").alias("avg_delay_s"),
            F.expr(f"avg(delay_s) {still_due_filter} AS due_s"),
            F.expr(f"count(*) {still_due_filter} AS n_due"),
        )
    )
    # One row per station and hour, so window partition size is bounded by the time range.
    station_window = Window.partitionBy("stop_name").orderBy("hour_s")
    last_hour_window = station_window.rangeBetween(-HOUR_S, -1)
    history_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    return hourly_means.select(
        "stop_name",
        "hour_s",
        "avg_delay_s",
        F.max("avg_delay_s").over(last_hour_window).alias("last_hour_s"),
        F.max("due_s").over(last_hour_window).alias("still_due_s"),
        F.max("n_due").over(last_hour_window).alias("n_still_due"),
        F.avg("avg_delay_s").over(history_window).alias("usual_s"),
        utc_hour_of_day(F.col("hour_s")).alias("hour_of_day"),
    )


def train(examples: DataFrame, before: datetime) -> PipelineModel:
    """Fit the model on hours that ended no later than ``before``."""
    train_df = examples.where(F.col("hour_s") + HOUR_S <= to_epoch_seconds(before))
    return fit_median_tree(
        with_model_inputs(train_df, FEATURES), FEATURES, "avg_delay_s"
    )


def score(model: PipelineModel, examples: DataFrame, since: datetime) -> DataFrame:
    """Return the forecast and actual mean delay per station and hour, from ``since`` onwards."""
    test_df = examples.where(F.col("hour_s") >= to_epoch_seconds(since))
    return model.transform(with_model_inputs(test_df, FEATURES)).select(
        "stop_name",
        format_utc_timestamp(F.col("hour_s")).alias("window_start"),
        "avg_delay_s",
        F.col("estimate").alias("forecast_s"),
    )
