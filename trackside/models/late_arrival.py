"""Predict, at departure, the probability that a train arrives late at its last stop."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import DAY_S, to_epoch_seconds
from trackside.models.median_tree import constant_model
from trackside.rail.visits import LATE_S, get_latest_calls

# All features come from the first call. Delay is piecewise linear in three segments, clipped so
# outliers cannot dominate. Time of day uses two harmonics, for the morning and evening peaks.
FEATURES = {
    "slightly_late": "least(greatest(start_delay_s, 0), 90) / 90",
    "nearly_late": "least(greatest(start_delay_s - 90, 0), 210) / 210",
    "already_late": "least(greatest(start_delay_s - 300, 0), 600) / 600",
    **{
        f"{trig_fn}_{harmonic}": f"{trig_fn}(2 * pi() * {harmonic} * pmod(set_out_s, {DAY_S}) / {DAY_S})"
        for harmonic in (1, 2)
        for trig_fn in ("sin", "cos")
    },
}


def examples_of(visits: DataFrame) -> DataFrame:
    """Return journeys with at least two calls and a known delay at both origin and terminus."""
    arrival_delay = "arrival_s - aimed_arrival_s AS delay_s"
    journeys = (
        get_latest_calls(visits)
        .where("call_order IS NOT NULL")
        .groupBy("journey_ref")
        .agg(
            F.expr("min(struct(call_order, stop_ref, delay_s, ingest_ts)) AS origin"),
            F.expr(f"max(struct(call_order, stop_ref, {arrival_delay})) AS terminus"),
            F.unix_seconds(F.max("ingest_ts")).alias("settled_s"),
        )
        .where("origin.stop_ref <> terminus.stop_ref")
    )
    return journeys.selectExpr(
        "journey_ref",
        "origin.delay_s AS start_delay_s",
        f"terminus.delay_s >= {LATE_S} AS is_late",
        "unix_seconds(origin.ingest_ts) AS set_out_s",
        "settled_s",
    ).where("start_delay_s IS NOT NULL AND is_late IS NOT NULL")


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumns({name: F.expr(sql) for name, sql in FEATURES.items()})


def train(examples: DataFrame, before: datetime) -> PipelineModel:
    """Fit a logistic regression on journeys that were fully ingested earlier than ``before``."""
    train_df = examples.where(F.col("settled_s") < to_epoch_seconds(before))
    n_journeys, n_late = train_df.select(F.count("*"), F.count_if("is_late")).first()
    if n_late in (0, n_journeys):
        return constant_model((n_late + 1) / (n_journeys + 2))
    # Regularization decreases with sample size; it keeps the coefficients finite on small samples.
    logistic = GeneralizedLinearRegression(
        family="binomial",
        regParam=min(1.0, 10 / n_journeys),
        tol=1e-3,
        predictionCol="estimate",
    )
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), logistic]
    return Pipeline(stages=stages).fit(
        _with_features(train_df).withColumn("label", F.col("is_late").cast("double"))
    )


def score(model: PipelineModel, examples: DataFrame, since: datetime) -> DataFrame:
    """Predict the late-arrival probability for each journey that started at or after ``since``."""
    test_df = examples.where(F.col("set_out_s") >= to_epoch_seconds(since))
    return model.transform(_with_features(test_df)).selectExpr(
        "journey_ref", "start_delay_s", "is_late", "estimate AS late_probability"
    )
