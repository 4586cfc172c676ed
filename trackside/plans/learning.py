"""ML jobs that train and save models on historical data, then score data after the cutoff."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from types import ModuleType

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from trackside.models import final_delay, late_arrival, station_wait, stop_profiles
from trackside.plans.moments import TRAINING_END
from trackside.scratch import materialize
from trackside.sources.inputs import Inputs
from trackside.sources.workspace import Workspace


def _score_with_model(
    model_module: ModuleType,
    visits: DataFrame,
    output_dir: str | None,
    training_end: datetime,
    saved_model: str | None,
) -> DataFrame:
    """Score with the model at ``saved_model``. If it is None, train and save a model first."""
    examples = model_module.examples_of(visits)
    if saved_model is None:
        examples = materialize(examples)
        name = model_module.__name__.rpartition(".")[2]
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        saved_model = Workspace(visits.sparkSession, output_dir).path(
            f"models/{name}/{run_id}"
        )
        model_module.train(examples, training_end).save(saved_model)
    return model_module.score(PipelineModel.load(saved_model), examples, training_end)


def predict_final_delay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict each departure's final delay by correcting the source's first live prediction."""
    visits = Inputs(spark, data_dir).visits()
    return _score_with_model(final_delay, visits, output_dir, training_end, saved_model)


def predict_late_arrival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
    saved_model: str | None = None,
) -> DataFrame:
    """Predict, at departure, the probability of a train ending its journey five minutes late."""
    visits = Inputs(spark, data_dir).visits()
    return _score_with_model(
        late_arrival, visits, output_dir, training_end, saved_model
    )


def forecast_station_wait(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
    saved_model: str | None = None,
) -> DataFrame:
    """Forecast the dashboard's mean delay per station one hour ahead."""
    visits = Inputs(spark, data_dir).visits()
    return _score_with_model(
        station_wait, visits, output_dir, training_end, saved_model
    )


def cluster_stop_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stops into five clusters by their delay profile over the day."""
    profiles = stop_profiles.build_stop_profiles(Inputs(spark, data_dir).visits())
    return stop_profiles.cluster_profiles(materialize(profiles))
