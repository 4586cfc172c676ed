"""Feed health jobs that monitor polling, data quality and prediction quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackside.rail import polling, predictions, quality
from trackside.scratch import cached
from trackside.sources.inputs import Inputs
from trackside.sources.workspace import Workspace


def poll_round_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monitored stops that responded, failed, were retried or were skipped per poll."""
    inputs = Inputs(spark, data_dir)
    return polling.poll_completeness(
        inputs.read("stop_responses"), inputs.read("monitored_stops")
    )


def stop_answer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each stop returned an error, malformed, empty or usable response."""
    return polling.response_health(Inputs(spark, data_dir).responses())


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than 15 minutes in which a poller sent no messages."""
    return quality.find_outages(Inputs(spark, data_dir).read("envelopes"))


def watermark_loss_audit(
    spark: SparkSession,
    data_dir: str,
    allowances_s: Sequence[int] = (10, 60, 600, 3600, 86400),
) -> DataFrame:
    """Count the late messages that each watermark delay in ``allowances_s`` could drop."""
    return quality.watermark_losses(
        Inputs(spark, data_dir).read("envelopes"), allowances_s
    )


def validate_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected visits to separate tables and return one row per rule violation."""
    workspace = Workspace(spark, output_dir)
    with cached(quality.judge_by_rules(Inputs(spark, data_dir).visits())) as checked:
        workspace.table(quality.VALID_VISITS).replace(
            checked.where("size(broken_rules) = 0")
        )
        invalid = checked.where("size(broken_rules) > 0")
        rejected = workspace.table(quality.REJECTED_VISITS).publish(invalid)
    return rejected.selectExpr(
        "visit_id", "explode(broken_rules) AS broken_rule", "line_ref", "ingest_ts"
    )


def stop_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stop's usual name, plus variants and shared names that split or merge stations."""
    return quality.name_catalog(Inputs(spark, data_dir).visits())


def silent_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitored stops with no live predictions for an entire day."""
    inputs = Inputs(spark, data_dir)
    return quality.find_days_without_predictions(
        inputs.visits(), inputs.read("monitored_stops")
    )


def polling_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops to add to or remove from the manually maintained polling list."""
    inputs = Inputs(spark, data_dir)
    return polling.find_stop_list_gaps(inputs.visits(), inputs.read("monitored_stops"))


def poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction update rate per line and hour, for tuning the polling interval."""
    return predictions.prediction_update_rate(Inputs(spark, data_dir).visits())


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each prediction with its validity period."""
    return predictions.versions(Inputs(spark, data_dir).visits())


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled departures that have a live prediction, per line and hour."""
    return predictions.coverage(Inputs(spark, data_dir).visits())


def prediction_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the age of live predictions at poll time, per operator and hour."""
    return predictions.staleness(Inputs(spark, data_dir).visits())


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure prediction error against the last known departure time, by forecast horizon."""
    return predictions.error_by_horizon(Inputs(spark, data_dir).visits())
