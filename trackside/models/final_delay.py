"""Correct the source's first real-time prediction of a departure delay.

The source initially underestimates delays: a train first reported five minutes late tends to leave
seven minutes late. The model learns the correction using only the first prediction's row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import to_epoch_seconds, utc_hour_of_day
from trackside.models.median_tree import (
    DELAY_EDGES,
    HOUR_EDGES,
    fit_median_tree,
    with_model_inputs,
)
from trackside.rail.visits import CALL_KEY, filter_identified_visits, with_times

FEATURES = {
    "early_delay_s": DELAY_EDGES,
    "lead_s": (0, 300, 600, 900, 1200, 1500),
    "call_order": (2, 4, 6, 8, 10, 12),
    "hour_of_day": HOUR_EDGES,
}


def examples_of(visits: DataFrame) -> DataFrame:
    """Pair each call's final delay with its earliest prior record that has a non-null delay."""
    early_struct = "struct(ingest_ts, visit_id, delay_s, aimed_departure_s, call_order)"
    pairs = (
        with_times(filter_identified_visits(visits))
        .groupBy(*CALL_KEY)
        .agg(
            F.expr(f"min({early_struct}) FILTER (WHERE delay_s IS NOT NULL) AS early"),
            F.expr("max(struct(ingest_ts, visit_id, delay_s)) AS final"),
        )
        .where("final.delay_s IS NOT NULL AND early.ingest_ts < final.ingest_ts")
    )
    return pairs.selectExpr(
        *CALL_KEY,
        "early.delay_s AS early_delay_s",
        "final.delay_s AS final_delay_s",
        "unix_seconds(early.ingest_ts) AS early_s",
        "unix_seconds(final.ingest_ts) AS settled_s",
        "early.aimed_departure_s - unix_seconds(early.ingest_ts) AS lead_s",
        "early.call_order",
    ).withColumn("hour_of_day", utc_hour_of_day(F.col("early_s")))


def train(examples: DataFrame, before: datetime) -> PipelineModel:
    """Fit the correction on calls whose final record was ingested earlier than ``before``."""
    train_df = examples.where(F.col("settled_s") < to_epoch_seconds(before))
    train_df = train_df.withColumn(
        "correction_s", F.expr("final_delay_s - early_delay_s")
    )
    return fit_median_tree(
        with_model_inputs(train_df, FEATURES), FEATURES, "correction_s"
    )


def score(model: PipelineModel, examples: DataFrame, since: datetime) -> DataFrame:
    """Return the corrected delay for each example first predicted at or after ``since``."""
    test_df = examples.where(F.col("early_s") >= to_epoch_seconds(since))
    return model.transform(with_model_inputs(test_df, FEATURES)).selectExpr(
        *CALL_KEY,
        "early_delay_s",
        "final_delay_s",
        "early_delay_s + estimate AS predicted_delay_s",
    )
