"""Deduplicate predictions in a stream of visits and join them to their observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.operators.keyed import (
    filter_without_pushdown,
    deduplicate_within_batches,
)
from trackside.rail.visits import CALL_KEY, filter_identified_visits, with_times
from trackside.sources.workspace import Workspace
from trackside.streaming.job import (
    SKIP_NO_DATA_BATCHES,
    StreamJob,
    apply_watermark,
    append_job,
)
from trackside.streaming.waits import WATERMARK_DELAY_S


def distinct(
    visits: DataFrame, out: Workspace, lateness_s: int | None = None
) -> StreamJob:
    """Append the first occurrence of each prediction, dropping duplicates however late they arrive.

    This keeps one state key per prediction indefinitely. With ``lateness_s``, keys expire after
    that long, and visits behind the watermark are dropped.
    """
    dedup_keys = [*CALL_KEY, "recorded_s", "arrival_s", "departure_s"]
    timed_visits = with_times(filter_identified_visits(visits))
    predictions = filter_without_pushdown(
        timed_visits, "coalesce(arrival_s, departure_s) IS NOT NULL"
    )
    if lateness_s is None:
        deduped_df = deduplicate_within_batches(
            predictions.select(*dedup_keys)
        ).dropDuplicates()
    else:
        watermarked_df = apply_watermark(
            deduplicate_within_batches(predictions.select(*dedup_keys, "ingest_ts")),
            lateness_s,
        )
        deduped_df = watermarked_df.dropDuplicatesWithinWatermark(dedup_keys).drop(
            "ingest_ts"
        )
    return append_job("distinct_predictions", deduped_df, out)


def outcomes(
    visits: DataFrame,
    out: Workspace,
    horizon_s: int = 1800,
    lateness_s: int = WATERMARK_DELAY_S,
    n_salts: int = 8,
) -> StreamJob:
    """Join each arrival prediction to the train's at-stop confirmations in the next ``horizon_s``.

    The time bound lets the join evict state that is too old to match. The slot in the join key
    limits comparisons to rows in the same or the adjacent ``horizon_s`` time bucket.
    Spark cannot split a skewed key in a streaming join, so each call's predictions are salted
    across ``n_salts`` keys, and its far fewer confirmations are replicated to every salt.
    ``n_salts`` must not change once a checkpoint exists.
    """
    timed_visits = with_times(filter_identified_visits(visits)).withColumn(
        "slot", F.floor(F.unix_seconds("ingest_ts") / horizon_s)
    )

    def prepare_join_side(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
        aliased_df = df.selectExpr(
            *CALL_KEY,
            "slot",
            f"visit_id AS {prefix}_id",
            f"ingest_ts AS {prefix}_ts",
            *columns,
        )
        watermarked_df = apply_watermark(
            deduplicate_within_batches(aliased_df), lateness_s, f"{prefix}_ts"
        )
        return watermarked_df.dropDuplicates([f"{prefix}_id", f"{prefix}_ts"])

    approaching_df = filter_without_pushdown(
        timed_visits.where("vehicle_at_stop IS NOT TRUE"), "arrival_s IS NOT NULL"
    )
    predictions = prepare_join_side(
        approaching_df, "prediction", "arrival_s"
    ).withColumn("salt", F.pmod(F.hash("prediction_id"), F.lit(n_salts)))
    confirmations = (
        prepare_join_side(timed_visits.where("vehicle_at_stop"), "confirmation")
        .withColumn("slot", F.expr("explode(array(slot - 1, slot))"))
        .withColumn("salt", F.explode(F.lit(list(range(n_salts)))))
    )
    matches = (
        predictions.join(confirmations, [*CALL_KEY, "slot", "salt"])
        .where("confirmation_ts > prediction_ts")
        .where(f"confirmation_ts <= prediction_ts + INTERVAL {horizon_s:d} SECONDS")
        .selectExpr(
            "prediction_id",
            "confirmation_id",
            *CALL_KEY,
            "arrival_s",
            "unix_seconds(confirmation_ts) - arrival_s AS seen_after_s",
        )
    )
    # Both sides come from the same stream, so an idle side must not hold back the watermark.
    settings = {
        **SKIP_NO_DATA_BATCHES,
        "spark.sql.streaming.multipleWatermarkPolicy": "max",
    }
    return append_job("prediction_outcomes", matches, out, settings=settings)
