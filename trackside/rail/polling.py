"""Batch poller responses into messages and compute polling quality metrics.

In each *poll*, a feed requests the upcoming trains for each of its stops. A stop's *final response*
is its last attempt in that poll, so a retry supersedes the failed attempt before it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.documents import is_json_object
from trackside.functions.times import as_utc
from trackside.operators.keyed import first_per_key, null_safe_lookup
from trackside.rail.messages import with_visit_count
from trackside.scratch import cached, materialize
from trackside.sources.layout import Partition, TableSpec
from trackside.sources.tables import PublishedTable
from trackside.sources.topics import Topic

POLL_KEY = ("round_id", "feed")

REJECTED_RESPONSES = TableSpec(
    "rejected_responses",
    """response_id bigint, round_id bigint, feed string, stop_ref string, fetched_at timestamp,
    http_status int, body string""",
    key=("response_id",),
    partition=Partition.by_day("fetch_day", "unix_seconds(fetched_at)"),
)


def _latest_responses(responses: DataFrame) -> DataFrame:
    latest_first = [F.desc("attempt"), F.desc("response_id")]
    return first_per_key(responses, [*POLL_KEY, "stop_ref"], latest_first)


def _deduplicate_stops(stops: DataFrame) -> DataFrame:
    return stops.groupBy("feed", "stop_ref").agg(
        F.min("list_position").alias("list_position")
    )


def filter_to_monitored_stops(visits: DataFrame, stops: DataFrame) -> DataFrame:
    """Keep the visits whose stop is on any feed's stop list.

    There is no broadcast hint because the list grows with the network. Spark decides whether to
    broadcast it from its measured size.
    """
    return visits.join(stops, "stop_ref", "left_semi").select(*visits.columns)


def find_stop_list_gaps(visits: DataFrame, stops: DataFrame) -> DataFrame:
    """Find stops that are served but on no stop list, or listed but never served.

    For an 'unlisted' stop, ``n_journeys`` counts the journeys serving it and ``feed`` is the feed
    that polls most of them at their other stops, or null if none does. For a 'never_served' stop,
    ``feed`` is the first feed that lists it.
    """
    calls = (
        visits.where("stop_ref IS NOT NULL")
        .select("journey_ref", "stop_ref")
        .distinct()
    )
    # Attribute each stop to its first feed, weighted inversely by the number of feeds listing it.
    listed_stops = stops.groupBy("stop_ref").agg(
        F.min("feed").alias("feed"), F.expr("1000000 DIV count(DISTINCT feed) AS say")
    )
    calls = materialize(null_safe_lookup(calls, listed_stops, ["stop_ref"], "left"))
    feed_weights = (
        calls.dropna().groupBy("journey_ref", "feed").agg(F.sum("say").alias("say"))
    )
    journey_feeds = first_per_key(
        feed_weights, ["journey_ref"], [F.desc("say"), "feed"]
    )
    unlisted_stops = (
        null_safe_lookup(
            calls.where("feed IS NULL").drop("feed", "say"),
            journey_feeds,
            ["journey_ref"],
            "left",
        )
        .groupBy("stop_ref", "feed")
        .agg(F.count("journey_ref").alias("n"))
        .groupBy("stop_ref")
        .agg(
            F.lit("unlisted").alias("finding"),
            F.expr(
                "min_by(feed, struct(-n, feed)) FILTER (WHERE feed IS NOT NULL) AS feed"
            ),
            F.sum("n").alias("n_journeys"),
        )
    )
    unserved_stops = listed_stops.join(
        calls.select("stop_ref").distinct(), "stop_ref", "left_anti"
    )
    return unlisted_stops.union(
        unserved_stops.selectExpr("stop_ref", "'never_served'", "feed", "0L")
    )


def validate_responses(responses: DataFrame, stops: DataFrame) -> DataFrame:
    """Return listed stops' final responses; ``is_sound`` flags bodies that are one JSON object."""
    final_responses = null_safe_lookup(
        _latest_responses(responses), _deduplicate_stops(stops), ["feed", "stop_ref"]
    )
    return final_responses.withColumn("is_sound", is_json_object(F.col("body")))


def pack_messages(responses: DataFrame, validated_responses: DataFrame) -> DataFrame:
    """Build one message per poll from the valid bodies returned by ``validate_responses``.

    Bodies are in stop list order, with at most one per listed stop regardless of how many requests
    the poll logged.
    """
    bodies_expr = (
        "collect_list(struct(list_position, stop_ref, body)) FILTER (WHERE is_sound)"
    )
    contents = validated_responses.groupBy(*POLL_KEY).agg(
        F.expr(f"array_join(sort_array({bodies_expr}).body, ',') AS bodies"),
        F.expr("count_if(is_sound) AS n_responses"),
        F.expr("count_if(NOT is_sound) AS n_rejected"),
    )
    polls = responses.groupBy(*POLL_KEY).agg(F.max("fetched_at").alias("ingest_ts"))
    return polls.join(contents, list(POLL_KEY), "left").selectExpr(
        "xxhash64(round_id, feed) AS message_id",
        *POLL_KEY,
        "ingest_ts",
        """concat('{"data":[', coalesce(bodies, ''), ']}') AS payload""",
        "coalesce(n_responses, 0) AS n_responses",
        "coalesce(n_rejected, 0) AS n_rejected",
    )


def filter_finished_polls(responses: DataFrame, idle_cutoff: datetime) -> DataFrame:
    """Keep the responses of finished polls.

    A feed's latest poll counts as still running if it has a response after ``idle_cutoff``.
    """
    latest_polls = responses.groupBy("feed").agg(
        F.max(F.struct("fetched_at", "round_id")).alias("last")
    )
    running_polls = latest_polls.where(F.col("last.fetched_at") > as_utc(idle_cutoff))
    return responses.join(
        running_polls.select("feed", "last.round_id"), list(POLL_KEY), "left_anti"
    )


def produce(
    responses: DataFrame, stops: DataFrame, topic: Topic, rejected_table: PublishedTable
) -> None:
    """Publish one message per poll and quarantine malformed responses in ``rejected_table``.

    Polls already in the topic are skipped before any body is parsed, even if more responses have
    been logged since. Apply ``filter_finished_polls`` first if the log is still being written.
    """
    published_polls = topic.polls(responses.sparkSession)
    if not published_polls.isEmpty():
        responses = materialize(
            responses.join(published_polls, list(POLL_KEY), "left_anti")
        )
    with cached(validate_responses(responses, stops)) as validated_responses:
        rejected_table.merge(validated_responses.where("NOT is_sound"))
        topic.publish(pack_messages(responses, validated_responses))


def poll_completeness(responses: DataFrame, stops: DataFrame) -> DataFrame:
    """Count the successful, failed, missing, unlisted and retried stops in each poll."""
    listed_stops = _deduplicate_stops(stops)
    polled_stops = responses.groupBy(*POLL_KEY, "stop_ref").agg(
        F.max(F.struct("attempt", "response_id", "http_status")).alias("answer"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
    )
    polled_stops = null_safe_lookup(
        polled_stops, listed_stops, ["feed", "stop_ref"], "left"
    )
    polls = polled_stops.groupBy(*POLL_KEY).agg(
        F.count("list_position").alias("n_asked"),
        F.expr("count(list_position) FILTER (WHERE answer.http_status = 200) AS n_ok"),
        F.expr("count_if(list_position IS NULL) AS n_unlisted"),
        F.expr("count_if(answer.attempt > 1) AS n_retried"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )
    stop_counts = listed_stops.groupBy("feed").agg(F.count("*").alias("n_listed"))
    return null_safe_lookup(polls, stop_counts, ["feed"], "left").selectExpr(
        *POLL_KEY,
        "coalesce(n_listed, 0) AS n_listed",
        "n_ok",
        "n_asked - n_ok AS n_failed",
        "coalesce(n_listed, 0) - n_asked AS n_missing",
        "n_unlisted",
        "n_retried",
        "started_at",
        "ended_at",
    )


def response_health(responses: DataFrame) -> DataFrame:
    """Count each stop's final responses by outcome: error, unparseable, empty or non-empty."""
    # Reduce each body to a visit count first to avoid shuffling the bodies.
    visit_counts = with_visit_count(
        responses, F.expr("IF(http_status = 200, body, NULL)")
    ).drop("body")
    return (
        _latest_responses(visit_counts)
        .groupBy("stop_ref")
        .agg(
            F.count("*").alias("n_answers"),
            F.expr("count_if(NOT http_status <=> 200) AS n_errors"),
            F.expr("count_if(http_status = 200 AND n_visits IS NULL) AS n_unreadable"),
            F.expr("count_if(n_visits = 0) AS n_empty"),
            F.expr("count_if(n_visits > 0) AS n_useful"),
            F.expr("coalesce(sum(n_visits), 0) AS n_visits"),
            F.expr("max(fetched_at) FILTER (WHERE n_visits > 0) AS last_useful_at"),
        )
    )
