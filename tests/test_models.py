"""Test that the models beat their baselines on a holdout day and do not leak future data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    T0_S,
    query_duckdb,
    assert_same_rows,
    at,
    collect_sorted_rows,
    make_visit,
    make_visits_df,
)
from trackside.models import final_delay, late_arrival, station_wait, stop_profiles
from trackside.plans.learning import predict_final_delay
from trackside.plans.moments import TRAINING_END
from trackside.sources.inputs import Inputs

TRAINING_END_S = int(TRAINING_END.timestamp())

parametrize_data_dirs = pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])


def check_split_and_get_training_examples(
    result, data_dir: str, view: str, label_time_col: str, start_time_col: str
):
    """Assert that ``result`` scores exactly the holdout examples, and return the training set."""
    input_cols = result.column_names[:-1]
    holdout_query = f"SELECT {', '.join(input_cols)} FROM {view} WHERE {start_time_col} >= {TRAINING_END_S}"
    assert_same_rows(result.select(input_cols), query_duckdb(data_dir, holdout_query))
    assert result.num_rows and np.isfinite(result.columns[-1].to_numpy()).all()
    train_query = f"SELECT * FROM {view} WHERE {label_time_col} < {TRAINING_END_S}"
    return query_duckdb(data_dir, train_query).to_pandas()


@parametrize_data_dirs
@pytest.mark.parametrize("job", ["predict_final_delay"])
def test_final_delay_model_beats_baseline_mae(folder, data_dir, result):
    train_pdf = check_split_and_get_training_examples(
        result, data_dir, "first_and_final_delays", "settled_s", "early_s"
    )
    if folder == "large_dir":
        result_pdf = result.to_pandas()
        predictions = (
            result_pdf.predicted_delay_s,
            result_pdf.early_delay_s,
            train_pdf.final_delay_s.median(),
        )
        model_mae, *baseline_maes = (
            (pred - result_pdf.final_delay_s).abs().mean() for pred in predictions
        )
        assert model_mae < min(baseline_maes)


@parametrize_data_dirs
@pytest.mark.parametrize("job", ["predict_late_arrival"])
def test_late_arrival_model_beats_base_rate_brier_score(folder, data_dir, result):
    train_pdf = check_split_and_get_training_examples(
        result, data_dir, "start_and_end_delays", "settled_s", "set_out_s"
    )
    result_pdf = result.to_pandas()
    assert result_pdf.late_probability.between(0, 1).all()
    if folder == "large_dir":
        predictions = (result_pdf.late_probability, train_pdf.is_late.mean())
        model_brier, baseline_brier = (
            ((pred - result_pdf.is_late) ** 2).mean() for pred in predictions
        )
        assert model_brier < baseline_brier


@parametrize_data_dirs
@pytest.mark.parametrize("job", ["cluster_stop_profiles"])
def test_stops_are_assigned_to_nearest_centroid(data_dir, result):
    assert_same_rows(
        result.drop_columns("cluster_id"), query_duckdb(data_dir, "FROM stop_profiles")
    )
    result_pdf = result.to_pandas()
    periods = list(stop_profiles.PERIODS)
    centroids = result_pdf.groupby("cluster_id")[periods].mean()
    distances = np.linalg.norm(
        result_pdf[periods].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result_pdf.cluster_id).mean() >= 0.95


def test_saved_model_reproduces_predictions_without_retraining(
    spark, odd_dir, tmp_path
):
    original_df = predict_final_delay(spark, odd_dir, str(tmp_path))
    (model_path,) = tmp_path.glob("models/final_delay/*")
    rescored_df = predict_final_delay(
        spark, odd_dir, str(tmp_path), saved_model=str(model_path)
    )
    assert_same_rows(rescored_df, original_df)
    assert list(tmp_path.glob("models/final_delay/*")) == [model_path]


def test_forecast_features_use_only_data_before_target_hour(spark, odd_dir):
    visits_df = Inputs(spark, odd_dir).visits()
    is_future = F.col("ingest_ts") >= at(0)
    perturbed_times = F.when(
        is_future, F.regexp_replace("expected_departure", ":00[.]", ":45.")
    )
    perturbed_df = visits_df.withColumn(
        "expected_departure", F.coalesce(perturbed_times, "expected_departure")
    )
    original_examples, perturbed_examples = (
        station_wait.examples_of(df).where(f"hour_s = {T0_S}")
        for df in (visits_df, perturbed_df)
    )
    assert collect_sorted_rows(original_examples, "avg_delay_s") != collect_sorted_rows(
        perturbed_examples, "avg_delay_s"
    )
    assert_same_rows(
        original_examples.drop("avg_delay_s"), perturbed_examples.drop("avg_delay_s")
    )


def test_later_observations_change_label_but_not_features(spark):
    def make_observations(delay: int):
        update_fields = {
            "sent": 10 + delay,
            "call_order": 2,
            "aimed_arrival": 0,
            "expected_arrival": delay,
        }
        first_visit = make_visit(stop="a", delay=60, call_order=1)
        return make_visits_df(
            spark,
            [
                first_visit,
                make_visit("j1", "b", 1, 5, call_order=2),
                make_visit(stop="b", delay=delay, **update_fields),
            ],
        )

    for model, feature_cols, label_col in (
        (final_delay, list(final_delay.FEATURES), "final_delay_s"),
        (late_arrival, ["start_delay_s", "set_out_s"], "is_late"),
    ):
        on_time_df, late_df = (
            model.examples_of(make_observations(delay)) for delay in (0, 600)
        )
        assert collect_sorted_rows(on_time_df, *feature_cols) == collect_sorted_rows(
            late_df, *feature_cols
        )
        assert collect_sorted_rows(on_time_df, label_col) != collect_sorted_rows(
            late_df, label_col
        )
