"""Live prediction metrics: change history, coverage and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import MINUTE_S, parse_feed_seconds, format_utc_timestamp
from trackside.operators.histogram import count_where, histogram, mean, quantile
from trackside.operators.keyed import (
    first_per_key,
    filter_without_pushdown,
    null_safe_lookup,
)
from trackside.operators.ordered import (
    OrderedGroups,
    build_ordered_groups,
    last_non_null,
    previous_row,
    sum_before,
)
from trackside.rail.visits import (
    CALL_KEY,
    order_calls_by_route,
    get_latest_calls,
    filter_identified_visits,
    ingest_hour,
    with_times,
)

_EXPECTED_TIME_COLUMNS = ("arrival_s", "departure_s")
_PREDICTION_CHANGED = "NOT before <=> struct(arrival_s, departure_s)"


def _format_window_start(df: DataFrame) -> DataFrame:
    formatted = df.withColumn("hour_s", format_utc_timestamp(F.col("hour_s")))
    return formatted.withColumnRenamed("hour_s", "window_start")


def _with_previous_prediction(visits: DataFrame, *extra_columns: str) -> OrderedGroups:
    """Order each call's visits by ingest time and add the previous expected times as ``before``.

    Duplicates within a poll, whether listed twice or redelivered, are reduced to one row with the
    highest ``visit_id``.
    """
    predictions = with_times(filter_identified_visits(visits)).select(
        *CALL_KEY, "ingest_ts", "visit_id", *_EXPECTED_TIME_COLUMNS, *extra_columns
    )
    return (
        build_ordered_groups(
            predictions, CALL_KEY, ["ingest_ts", F.desc("visit_id")], sized_by=visits
        )
        .look_back(polled_before=last_non_null(F.col("ingest_ts")))
        .where("NOT polled_before <=> ingest_ts")
        .look_back(before=previous_row(*_EXPECTED_TIME_COLUMNS))
    )


def versions(visits: DataFrame) -> DataFrame:
    """Collapse each call's consecutive identical predictions into versions with validity ranges."""
    new_version_flag = f"int({_PREDICTION_CHANGED})"
    numbered = (
        _with_previous_prediction(visits)
        .look_back(n_earlier=sum_before(F.expr(new_version_flag)))
        .rows
    )
    # Also assign each version's first row to the previous version, to set that version's valid_to.
    versioned = numbered.selectExpr(
        "*",
        f"explode(sequence(n_earlier, n_earlier + {new_version_flag})) AS version_no",
    ).withColumn("is_own", F.expr(f"version_no = n_earlier + {new_version_flag}"))
    return (
        versioned.where("version_no > 0")
        .groupBy(*CALL_KEY, "version_no")
        .agg(
            *(
                F.expr(f"max({column}) FILTER (WHERE is_own) AS {column}")
                for column in _EXPECTED_TIME_COLUMNS
            ),
            F.min("ingest_ts").alias("valid_from"),
            F.expr("max(ingest_ts) FILTER (WHERE NOT is_own) AS valid_to"),
            F.count_if("is_own").alias("n_rounds"),
        )
    )


def prediction_update_rate(visits: DataFrame) -> DataFrame:
    """Count visits by prediction update type and compute the update rate per line and hour.

    ``news_share`` is the fraction of visits with a call's first prediction or one that differs
    from the previous visit. The rest are repeated, withdrawn or unpredicted. A low value means the
    line could be polled less often; a value near 1 means changes are being missed between polls.
    """
    is_live = "coalesce(arrival_s, departure_s) IS NOT NULL"
    update_type_sql = f"""CASE
        WHEN {is_live} AND n_live = 0 THEN 'first'
        WHEN {is_live} THEN IF({_PREDICTION_CHANGED}, 'changed', 'repeated')
        WHEN coalesce(before.arrival_s, before.departure_s) IS NOT NULL THEN 'withdrawn'
        ELSE 'unpredicted' END"""
    polls = _with_previous_prediction(visits, "line_ref")
    polls = polls.look_back(n_live=sum_before(F.expr(f"int({is_live})"))).rows
    update_types = ("first", "changed", "repeated", "withdrawn", "unpredicted")
    hourly_stats = (
        polls.withColumn("kind", F.expr(update_type_sql))
        .groupBy("line_ref", ingest_hour().alias("hour_s"))
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(f"n_{name}")
                for name in update_types
            ),
            F.expr("avg(int(kind IN ('first', 'changed'))) AS news_share"),
        )
    )
    return _format_window_start(hourly_stats)


def find_platform_changes(visits: DataFrame) -> DataFrame:
    """Return visits where the platform changed, with the notice given before the scheduled time.

    No deduplication is needed: a duplicate sorts directly after its original, so it never counts
    as a change.
    """
    platform_visits = (
        filter_identified_visits(visits)
        .where("platform IS NOT NULL")
        .select(
            *CALL_KEY,
            "ingest_ts",
            "visit_id",
            "platform",
            "aimed_arrival",
            "aimed_departure",
        )
    )
    ordered_visits = build_ordered_groups(
        platform_visits, CALL_KEY, ["ingest_ts", "visit_id"], sized_by=visits
    )
    with_previous = ordered_visits.look_back(
        old_platform=last_non_null(F.col("platform"))
    ).rows
    scheduled_s = F.coalesce(
        parse_feed_seconds("aimed_departure"), parse_feed_seconds("aimed_arrival")
    )
    return with_previous.where("platform <> old_platform").select(
        "visit_id",
        *CALL_KEY,
        "old_platform",
        F.col("platform").alias("new_platform"),
        F.col("ingest_ts").alias("changed_at"),
        (scheduled_s - F.unix_seconds("ingest_ts")).alias("notice_s"),
    )


def find_destination_changes(visits: DataFrame) -> DataFrame:
    """Return the polls in which a journey's destination differs from the previous poll.

    A poll reports a journey at several stops; the visit with the highest ``visit_id`` is used.
    """
    destination_visits = visits.where(
        "journey_ref IS NOT NULL AND destination_ref IS NOT NULL"
    )
    per_poll = first_per_key(
        destination_visits, ["journey_ref", "ingest_ts"], [F.desc("visit_id")]
    ).select("journey_ref", "ingest_ts", "line_ref", "destination_ref")
    ordered_polls = build_ordered_groups(
        per_poll, ["journey_ref"], ["ingest_ts"], sized_by=visits
    )
    with_previous = ordered_polls.look_back(
        before=last_non_null(F.col("destination_ref"))
    ).rows
    return with_previous.where("destination_ref <> before").selectExpr(
        "journey_ref",
        "ingest_ts AS changed_at",
        "line_ref",
        "before AS old_destination_ref",
        "destination_ref AS new_destination_ref",
    )


def coverage(visits: DataFrame) -> DataFrame:
    """Compute the share of scheduled departures with a live prediction, per line and hour."""
    flags = with_times(visits).select(
        "visit_id",
        "line_ref",
        ingest_hour().alias("hour_s"),
        "journey_ref",
        F.expr("aimed_departure_s IS NOT NULL AS is_timetabled"),
        F.expr("delay_s IS NOT NULL AS is_predicted"),
        F.expr("coalesce(departure_s, arrival_s) IS NOT NULL AS is_live"),
    )
    journey_stats = (
        flags.distinct()
        .groupBy("line_ref", "hour_s", "journey_ref")
        .agg(
            F.count("*").alias("n_visits"),
            F.count_if("is_timetabled").alias("n_timetabled"),
            F.count_if("is_predicted").alias("n_predicted"),
            F.max("is_live").alias("is_live"),
        )
    )
    hourly_stats = journey_stats.groupBy("line_ref", "hour_s").agg(
        *(
            F.sum(column).alias(column)
            for column in ("n_visits", "n_timetabled", "n_predicted")
        ),
        F.expr("try_divide(sum(n_predicted), sum(n_timetabled)) AS coverage"),
        F.expr("count(journey_ref) FILTER (WHERE NOT is_live) AS n_dark_journeys"),
    )
    return _format_window_start(hourly_stats)


def staleness(visits: DataFrame, stale_after_s: int = 600) -> DataFrame:
    """Summarize the age of live predictions at poll time, per operator and hour."""
    parsed = with_times(visits.where("expected_departure IS NOT NULL"))
    ages = filter_without_pushdown(
        parsed, "departure_s IS NOT NULL AND recorded_s IS NOT NULL"
    ).select(
        "visit_id",
        "operator_ref",
        ingest_hour().alias("hour_s"),
        F.expr("unix_seconds(ingest_ts) - recorded_s AS age_s"),
    )
    hourly_stats = histogram(ages.distinct(), ["operator_ref", "hour_s"], "age_s").agg(
        count_where().alias("n_predictions"),
        count_where(f"age_s > {stale_after_s:d}").alias("n_stale"),
        mean("age_s").alias("avg_age_s"),
        quantile("age_s", 50).alias("median_age_s"),
        F.max("age_s").alias("max_age_s"),
    )
    return _format_window_start(hourly_stats)


def error_by_horizon(visits: DataFrame, bucket_minutes: int = 5) -> DataFrame:
    """Compare earlier predictions with the last known departure time, per line and lead time."""
    outcomes = filter_without_pushdown(
        get_latest_calls(visits), "departure_s IS NOT NULL"
    ).selectExpr(
        *CALL_KEY, "line_ref", "ingest_ts AS settled_at", "departure_s AS outcome_s"
    )
    parsed = with_times(
        filter_identified_visits(visits).where("expected_departure IS NOT NULL")
    )
    predictions = filter_without_pushdown(parsed, "departure_s IS NOT NULL").select(
        *CALL_KEY, "visit_id", "ingest_ts", "departure_s"
    )
    horizon_bucket_sql = (
        f"floor((departure_s - unix_seconds(ingest_ts)) / {bucket_minutes * MINUTE_S})"
    )
    errors = (
        null_safe_lookup(predictions, outcomes, CALL_KEY)
        .where("ingest_ts < settled_at")
        .selectExpr(
            "visit_id",
            "line_ref",
            f"{bucket_minutes:d} * {horizon_bucket_sql} AS horizon_min",
            "departure_s - outcome_s AS error_s",
        )
        .distinct()
        .withColumn("miss_s", F.abs("error_s"))
    )
    bins = histogram(
        errors, ["line_ref", "horizon_min"], "miss_s", F.sum("error_s").alias("net_s")
    )
    return bins.agg(
        count_where().alias("n_predictions"),
        (F.sum("net_s") / count_where()).alias("bias_s"),
        mean("miss_s").alias("mae_s"),
        quantile("miss_s", 90).alias("p90_error_s"),
    )


def forward_fill_delays(visits: DataFrame) -> DataFrame:
    """Estimate departures from the live delay, else the forward-filled delay, else the schedule."""
    scheduled_calls = filter_without_pushdown(
        get_latest_calls(visits), "aimed_departure_s IS NOT NULL"
    )
    routes = order_calls_by_route(
        scheduled_calls, ["aimed_departure_s", "delay_s"], visits
    )
    filled_delay_sql = "coalesce(delay_s, carried_s, 0)"
    return routes.look_back(carried_s=last_non_null(F.col("delay_s"))).rows.selectExpr(
        *CALL_KEY,
        "call_order",
        f"{filled_delay_sql} AS delay_s",
        """CASE WHEN delay_s IS NOT NULL THEN 'live' WHEN carried_s IS NOT NULL THEN 'carried'
            ELSE 'timetable' END AS basis""",
        f"aimed_departure_s + {filled_delay_sql} AS departure_s",
    )
