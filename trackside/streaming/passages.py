"""Streaming jobs for the passage table and the train positions derived from it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.functions.times import DAY_S, MICROS_PER_SECOND, floor_to
from trackside.operators.keyed import null_safe_lookup
from trackside.operators.spells import merge_intervals_by_slot
from trackside.rail.messages import MESSAGE_SCHEMA, parse_visits
from trackside.rail.passages import (
    PASSAGE_KEY,
    PASSAGE_SNAPSHOT,
    PASSAGES,
    PASSAGES_AS_TEXT,
    read_active_since,
    aggregate_dated_passages,
    max_time_aggregates,
    aggregate_passages,
)
from trackside.rail.positions import positions_at
from trackside.rail.visits import with_times
from trackside.scratch import cached
from trackside.sources.layout import TableSpec
from trackside.sources.tables import StoredTable
from trackside.sources.workspace import Workspace
from trackside.streaming.job import (
    BY_BATCH,
    StreamJob,
    append_batch,
    foreach_batch_writer,
    snapshot_job,
)

PASSAGE_INTERVAL_S = 60

SIGHTED_PASSAGES = PASSAGES.but(
    name="sighted_passages", columns=f"{PASSAGES.columns}, last_seen_s bigint"
)
ACTIVE_PASSAGES = PASSAGE_SNAPSHOT.but(
    name="active_passages",
    columns=f"{PASSAGE_SNAPSHOT.columns}, first_seen_us bigint, last_seen_us bigint",
)
POSITION_LOG = TableSpec(
    "position_log",
    """batch_no int, now_s bigint, journey_ref string, stop_a string, destination string,
    departure_s bigint, stop_b string, final_destination string, arrival_s bigint,
    progress_pct double""",
    partition=BY_BATCH,
)


def snapshots(
    messages: DataFrame,
    out: Workspace,
    schema: StructType = MESSAGE_SCHEMA,
    as_text: bool = False,
) -> StreamJob:
    """Publish full passage snapshots. State never expires; use ``active`` for bounded state."""
    table = out.table(PASSAGES_AS_TEXT if as_text else PASSAGE_SNAPSHOT)
    passages = aggregate_passages(parse_visits(messages, schema))
    return snapshot_job(passages, table, out, interval_s=PASSAGE_INTERVAL_S)


def _latest_sighting_s(table: StoredTable, updated_partitions: list[str]) -> int | None:
    """Return the table's maximum ``last_seen_s``.

    Any sighting newer than those in ``updated_partitions`` is in the same day or a later one, so
    earlier partitions can be pruned.
    """
    candidates = table.read(updated_partitions or table.partitions()[-1:])
    lower_bound_s = candidates.select(F.max("last_seen_s")).first()[0]
    return (
        lower_bound_s
        and read_active_since(table, lower_bound_s).agg(F.max("last_seen_s")).first()[0]
    )


def positions(
    messages: DataFrame, out: Workspace, schema: StructType = MESSAGE_SCHEMA
) -> StreamJob:
    """After each micro-batch, append the train positions as of the latest visit so far.

    Reads only the daily partitions that contain a journey with an upcoming arrival.
    """
    passages = out.table(SIGHTED_PASSAGES)
    log = out.table(POSITION_LOG)

    def append_positions(batch_df: DataFrame, batch_no: int) -> None:
        if batch_df.isEmpty():
            return
        last_seen = F.unix_seconds(F.max("ingest_ts")).alias("last_seen_s")
        updated_partitions = passages.merge(
            aggregate_dated_passages(parse_visits(batch_df, schema), last_seen)
        )
        if (now_s := _latest_sighting_s(passages, updated_partitions)) is not None:
            upcoming_df = read_active_since(passages, now_s).where(
                F.col("arrival_s") > now_s
            )
            pruned_df = passages.read(passages.partitions_holding(upcoming_df))
            append_batch(
                log,
                positions_at(pruned_df, datetime.fromtimestamp(now_s, UTC)),
                batch_no,
            )

    return StreamJob(
        log.spec.name,
        out,
        foreach_batch_writer(messages, append_positions),
        log.read,
        PASSAGE_INTERVAL_S,
    )


def _aggregate_sightings(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy(*PASSAGE_KEY, *extra_keys).agg(
        *max_time_aggregates(),
        F.min("first_seen_us").alias("first_seen_us"),
        F.max("last_seen_us").alias("last_seen_us"),
    )


def _drop_expired_sightings(sightings: DataFrame, ttl_us: int) -> DataFrame:
    """Keep the sightings in each journey's latest session, unless it is idle beyond ``ttl_us``."""
    slots = merge_intervals_by_slot(
        sightings, ["journey_ref"], "first_seen_us", "last_seen_us", gap=ttl_us
    )
    latest_us = sightings.select(F.max("last_seen_us")).scalar()
    sessions = (
        slots.groupBy("journey_ref")
        .agg(
            F.max("spell_start").alias("spell_start"),
            F.max("slot_end").alias("spell_end"),
        )
        .where(latest_us - F.col("spell_end") <= ttl_us)
    )
    return null_safe_lookup(sightings, sessions, ["journey_ref"]).where(
        "first_seen_us >= spell_start"
    )


def active(visits: DataFrame, out: Workspace, memory_s: int = DAY_S) -> StreamJob:
    """Keep only the passages of journeys seen within the last ``memory_s`` seconds.

    Visits must arrive in time order. A journey that reappears after expiring is treated as new.
    The published table is the job's only state, so expiry removes a journey from the state and the
    output at once.
    """
    table = out.table(ACTIVE_PASSAGES)
    ttl_us = memory_s * MICROS_PER_SECOND

    def update_passages(batch_df: DataFrame, _: int) -> None:
        slot = floor_to(F.col("first_seen_us"), ttl_us)
        sightings = _aggregate_sightings(
            table.read().unionByName(batch_df).withColumn("slot", slot), "slot"
        )
        with cached(sightings):
            table.replace(
                _aggregate_sightings(_drop_expired_sightings(sightings, ttl_us))
            )

    journey_visits = with_times(visits.where("journey_ref IS NOT NULL")).selectExpr(
        *PASSAGE_KEY,
        "departure_s",
        "arrival_s",
        "unix_micros(ingest_ts) AS first_seen_us",
        "unix_micros(ingest_ts) AS last_seen_us",
    )
    return StreamJob(
        table.spec.name,
        out,
        foreach_batch_writer(journey_visits, update_passages),
        lambda: table.read().drop("first_seen_us", "last_seen_us"),
        PASSAGE_INTERVAL_S,
    )
