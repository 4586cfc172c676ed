"""Feed data quality checks: invalid visits, inconsistent names, outages and late messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import HOUR_S, MICROS_PER_SECOND, floor_to, to_utc_date
from trackside.operators.keyed import repartition_for_dedup, null_safe_lookup
from trackside.operators.ordered import max_before, build_ordered_groups
from trackside.operators.spells import merge_intervals_by_slot
from trackside.rail.visits import TIME_COLUMNS, with_times
from trackside.sources.inputs import SCHEMAS
from trackside.sources.layout import TableSpec

# Maps each reported rule name to a SQL predicate that is true when a visit violates the rule.
RULES = {
    "missing_key": "coalesce(journey_ref, '') = '' OR coalesce(stop_ref, '') = ''",
    "missing_name": "coalesce(stop_name, '') = '' OR coalesce(destination, '') = ''",
    "bad_time": " OR ".join(
        f"({raw_column} IS NOT NULL AND {parsed_column} IS NULL)"
        for parsed_column, raw_column in TIME_COLUMNS.items()
        if raw_column != "recorded_at"
    ),
    "no_timetable": "aimed_arrival IS NULL AND aimed_departure IS NULL",
    "arrival_after_departure": "arrival_s > departure_s",
}

# IDs that differ only in these low bits are shuffled together, as adjacent visits compress well.
_ID_BLOCK_BITS = 10

VALID_VISITS = TableSpec("sound_visits", SCHEMAS["stop_visits"])
REJECTED_VISITS = TableSpec(
    "rejected_visits", f"{VALID_VISITS.columns}, broken_rules array<string>"
)


def judge_by_rules(visits: DataFrame) -> DataFrame:
    """Deduplicate visits and list the ``RULES`` each one violates in ``broken_rules``."""
    checks_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in RULES.items()
    )
    with_id_block = visits.withColumn("_run", F.shiftright("visit_id", _ID_BLOCK_BITS))
    return with_times(
        repartition_for_dedup(with_id_block, "_run").distinct()
    ).selectExpr(*visits.columns, f"array_compact(array({checks_sql})) AS broken_rules")


def name_catalog(visits: DataFrame) -> DataFrame:
    """Return each stop's most frequent name, spelling counts and how many stops share that name."""
    name_counts = (
        visits.where("stop_ref IS NOT NULL")
        .groupBy("stop_ref", F.expr("nullif(stop_name, '') AS name"))
        .agg(F.count_distinct("visit_id").alias("n_visits"))
    )
    stops = name_counts.groupBy("stop_ref").agg(
        F.expr(
            "min(struct(-n_visits, name, n_visits)) FILTER (WHERE name IS NOT NULL) AS usual"
        ),
        F.count("name").alias("n_spellings"),
        F.expr("sum(n_visits) FILTER (WHERE name IS NOT NULL) AS n_named"),
    )
    stops = stops.selectExpr(
        "stop_ref",
        "usual.name AS usual_name",
        "n_spellings",
        "coalesce(n_named - usual.n_visits, 0) AS n_other_visits",
    )
    stops_per_name = stops.groupBy("usual_name").agg(
        F.count("usual_name").alias("n_stops_sharing")
    )
    return null_safe_lookup(stops, stops_per_name, ["usual_name"])


def find_outages(messages: DataFrame, max_gap_s: int = 900) -> DataFrame:
    """Return the gaps longer than ``max_gap_s`` between consecutive messages of each feed."""
    max_gap_us = max_gap_s * MICROS_PER_SECOND
    feed_messages = messages.where("feed IS NOT NULL").withColumn(
        "sent", F.unix_micros("ingest_ts")
    )
    with_slot = feed_messages.withColumn("slot", floor_to(F.col("sent"), max_gap_us))
    slots = merge_intervals_by_slot(with_slot, ["feed"], "sent", "sent", gap=max_gap_us)
    return slots.where(
        "spell_start = slot_start AND previous_end IS NOT NULL"
    ).selectExpr(
        "feed",
        "timestamp_micros(previous_end) AS silent_from",
        "timestamp_micros(slot_start) AS silent_until",
        f"(slot_start - previous_end) DIV {MICROS_PER_SECOND} AS gap_s",
    )


def watermark_losses(
    messages: DataFrame, watermark_delays_s: Sequence[int]
) -> DataFrame:
    """Count late and droppable messages for each candidate watermark delay.

    Assumes the worst case, in which the watermark advances after every message. A message is
    dropped only if its entire hourly window is behind the watermark.
    """
    arrivals = messages.selectExpr(
        "message_id", "arrived_at", "unix_micros(ingest_ts) AS sent"
    )
    ordered_messages = build_ordered_groups(
        arrivals.distinct(), [], ["arrived_at", "message_id"]
    )
    messages_by_delay = ordered_messages.look_back(
        newest=max_before(F.col("sent"))
    ).rows.select(
        "sent",
        "newest",
        (
            floor_to(F.col("sent"), HOUR_S * MICROS_PER_SECOND)
            + HOUR_S * MICROS_PER_SECOND
        ).alias("hour_end"),
        F.explode(F.lit(list(watermark_delays_s)).cast("array<bigint>")).alias(
            "allowed_s"
        ),
    )
    watermark_sql = f"newest - allowed_s * {MICROS_PER_SECOND}"
    hourly_counts = messages_by_delay.groupBy("allowed_s", "hour_end").agg(
        F.count("*").alias("n_messages"),
        F.expr(f"count_if(sent < {watermark_sql}) AS n_late"),
        F.expr(f"count_if(hour_end <= {watermark_sql}) AS n_droppable"),
    )
    # Emit a row for every requested delay, even if the topic is empty.
    requested_delays = messages.sparkSession.tvf.explode(
        F.lit(list(watermark_delays_s))
    ).toDF("allowed_s")
    count_columns = ("n_messages", "n_late", "n_droppable")
    return (
        hourly_counts.unionByName(requested_delays, allowMissingColumns=True)
        .groupBy("allowed_s")
        .agg(
            *(F.zeroifnull(F.sum(column)).alias(column) for column in count_columns),
            F.expr("count_if(n_droppable > 0) AS n_hours_affected"),
        )
    )


def find_days_without_predictions(visits: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the days on which a listed stop had no live prediction, with or without visits."""
    dated_visits = with_times(visits).withColumn(
        "ingest_day", to_utc_date(F.unix_seconds("ingest_ts"))
    )
    observed = (
        dated_visits.selectExpr(
            "visit_id",
            "stop_ref",
            "ingest_day",
            "coalesce(departure_s, arrival_s) IS NOT NULL AS is_live",
        )
        .groupBy("stop_ref", "ingest_day")
        .agg(
            F.count_distinct("visit_id").alias("n_visits"),
            F.max("is_live").alias("is_live"),
        )
    )
    # The archive has few distinct days, so use a scalar subquery instead of a cross join.
    ingest_days = dated_visits.select(F.collect_set("ingest_day")).scalar()
    expected = (
        stops.groupBy("stop_ref")
        .agg(F.count_distinct("feed").alias("n_feeds"))
        .withColumn("days", ingest_days)
        .withColumn("ingest_day", F.explode("days"))
    )
    return (
        expected.join(observed, ["stop_ref", "ingest_day"], "left")
        .where("is_live IS NOT TRUE")
        .selectExpr(
            "stop_ref", "ingest_day", "coalesce(n_visits, 0) AS n_visits", "n_feeds"
        )
    )
