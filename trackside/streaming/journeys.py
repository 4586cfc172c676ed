"""Per-journey delay alerts and sessionization on a stream of visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import MICROS_PER_SECOND, floor_to
from trackside.operators.keyed import (
    max_per_key,
    null_safe_lookup,
    deduplicate_within_batches,
)
from trackside.operators.ordered import build_ordered_groups, sum_before
from trackside.operators.spells import merge_intervals_by_slot
from trackside.rail.visits import LATE_S, filter_measured_visits, with_times
from trackside.scratch import cached
from trackside.sources.archive import DailyArchive
from trackside.sources.layout import Partition, TableSpec
from trackside.sources.workspace import Workspace
from trackside.streaming.job import (
    StreamJob,
    apply_watermark,
    append_job,
    compact_batches,
    foreach_batch_writer,
)

# Alerts close only below this delay, which prevents flapping around the late threshold.
RECOVERED_S = 120

# Final alerts are partitioned by the batch that finalized them. All others go in _CARRIED.
_CARRIED = 0
ALERTS = TableSpec(
    "delay_alerts",
    """journey_ref string, opened_at timestamp, closed_at timestamp, peak_delay_s bigint,
    n_readings bigint, last_reading_at timestamp, batch_no int, is_final boolean""",
    partition=Partition("settled_by", "int", f"IF(is_final, batch_no, {_CARRIED})"),
)
SESSIONS = TableSpec(
    "journey_sessions",
    """journey_ref string, first_seen timestamp, last_seen timestamp, n_visits bigint,
    max_delay_s bigint, batch_no int""",
    key=("journey_ref", "first_seen"),
    partition=Partition.by_day(
        "last_seen_day", "unix_seconds(last_seen)", rows_move=True
    ),
)


def _build_alerts(readings: DataFrame) -> DataFrame:
    """Split each journey's readings after every recovery and return one alert per late segment.

    A segment is late if any of its readings is. Each input row represents ``weight`` readings.
    """
    late = f"delay_s >= {LATE_S}"
    recovered = f"delay_s < {RECOVERED_S}"
    segments = build_ordered_groups(readings, ["journey_ref"], ["ingest_ts"]).look_back(
        piece=sum_before(F.expr(f"int({recovered})")), place=sum_before(F.col("weight"))
    )
    alerts = segments.rows.groupBy("journey_ref", "piece").agg(
        F.expr(f"min(ingest_ts) FILTER (WHERE {late}) AS opened_at"),
        F.expr(f"max(ingest_ts) FILTER (WHERE {recovered}) AS closed_at"),
        F.max("delay_s").alias("peak_delay_s"),
        F.expr(
            f"max(place + weight) FILTER (WHERE NOT {recovered}) - min(place) FILTER (WHERE {late})"
        ).alias("n_readings"),
        F.max("ingest_ts").alias("last_reading_at"),
    )
    return alerts.where("opened_at IS NOT NULL")


def _alerts_to_readings(alerts: DataFrame) -> DataFrame:
    """Expand each alert into two rows that reproduce it: its last reading and all earlier ones."""
    return alerts.selectExpr(
        "journey_ref",
        """stack(2,
            opened_at, peak_delay_s, n_readings - int(closed_at IS NULL),
            last_reading_at, IF(closed_at IS NULL, peak_delay_s, 0), 1L
        ) AS (ingest_ts, delay_s, weight)""",
    )


def _is_final(readings: DataFrame, memory_s: int | None) -> Column:
    """Return a predicate for alerts that closed before the latest poll or have timed out.

    An alert closed by the latest poll is not final, because the rest of that poll may reopen it.
    """
    latest_ts = readings.select(F.max("ingest_ts")).scalar()
    is_final = F.col("closed_at") < latest_ts
    if memory_s is not None:
        is_final |= (
            F.timestamp_add("SECOND", F.lit(memory_s), "last_reading_at") < latest_ts
        )
    return F.coalesce(is_final, F.lit(False))


def delay_alerts(
    visits: DataFrame, out: Workspace, memory_s: int | None = None
) -> StreamJob:
    """Open an alert when a train becomes late and close it when the train recovers.

    Visits must arrive in time order. A reading is a journey's maximum delay in one poll. Each batch
    starts from the published non-final alerts, so state scales with open alerts, not journeys.
    With ``memory_s``, an alert with no readings for that long is finalized without being closed.
    """
    table = out.table(ALERTS)

    def is_batch_committed(batch_no: int) -> bool:
        committed_df = table.read([_CARRIED, batch_no]).where(
            F.col("batch_no") == batch_no
        )
        return table.version() > 0 and not committed_df.isEmpty()

    def update_alerts(batch_df: DataFrame, batch_no: int) -> None:
        if is_batch_committed(batch_no):
            return
        compact_batches(table, batch_no)
        prior_readings = _alerts_to_readings(table.read([_CARRIED]))
        readings = max_per_key(
            prior_readings.unionByName(batch_df), ["journey_ref", "ingest_ts"]
        )
        with cached(readings):
            metadata = {
                "batch_no": F.lit(batch_no),
                "is_final": _is_final(readings, memory_s),
            }
            table.replace_partitions(
                _build_alerts(readings).withColumns(metadata), also=[_CARRIED]
            )

    def read_alerts() -> DataFrame:
        return table.read().drop("last_reading_at", "batch_no", "is_final")

    delays = filter_measured_visits(visits.where("journey_ref IS NOT NULL")).selectExpr(
        "journey_ref", "ingest_ts", "delay_s", "1L AS weight"
    )
    return StreamJob(
        table.spec.name, out, foreach_batch_writer(delays, update_alerts), read_alerts
    )


def _merge_sessions(df: DataFrame, gap_us: int) -> DataFrame:
    """Merge each journey's sessions, including single visits, that are within ``gap_us``."""
    aggs = F.sum("n_visits").alias("n_visits"), F.max("max_delay_s").alias(
        "max_delay_s"
    )
    intervals = df.selectExpr(
        "*", "unix_micros(first_seen) start", "unix_micros(last_seen) end"
    )
    slotted_df = intervals.withColumn("slot", floor_to(F.col("start"), gap_us))
    slots = merge_intervals_by_slot(
        slotted_df, ["journey_ref"], "start", "end", *aggs, gap=gap_us
    )
    by_session = slots.groupBy(
        "journey_ref", F.timestamp_micros("spell_start").alias("first_seen")
    )
    return by_session.agg(
        F.timestamp_micros(F.max("slot_end")).alias("last_seen"), *aggs
    )


def _incremental_sessions_job(
    visits: DataFrame, out: Workspace, longest_gap_s: int
) -> StreamJob:
    table = out.table(SESSIONS)
    schema_ddl = f"{visits.schema.toDDL()}, batch_no int"
    visit_archive = DailyArchive(
        out.spark, out.path("session_visits"), schema_ddl, ["visit_id"]
    )

    def update_sessions(batch_df: DataFrame, batch_no: int) -> None:
        batch_col = F.lit(batch_no).alias("batch_no")
        in_batch = F.col("batch_no") == batch_no
        with cached(batch_df.select("*", batch_col).distinct()) as incoming_visits:
            visit_archive.add(incoming_visits)
            new_visits = visit_archive.read_days_of(incoming_visits).where(in_batch)
        new_sessions = new_visits.selectExpr(
            "journey_ref",
            "ingest_ts AS first_seen",
            "ingest_ts AS last_seen",
            "1L AS n_visits",
            "delay_s AS max_delay_s",
        )
        days = table.partitions_reached_by(new_sessions)
        existing_df = table.read(days)
        journeys = new_sessions.select("journey_ref").distinct()
        # A stored session with this batch number means the batch was already applied.
        if days and existing_df.where(in_batch).isEmpty():
            affected_df = null_safe_lookup(
                existing_df, journeys, ["journey_ref"], "left_semi"
            ).drop("batch_no")
            merged_df = _merge_sessions(
                affected_df.union(new_sessions), longest_gap_s * MICROS_PER_SECOND
            )
            unchanged_df = null_safe_lookup(
                existing_df, journeys, ["journey_ref"], "left_anti"
            )
            table.replace_partitions(
                unchanged_df.union(merged_df.select("*", batch_col)), also=days
            )

    writer = foreach_batch_writer(visits, update_sessions)
    return StreamJob(
        table.spec.name, out, writer, lambda: table.read().drop("batch_no")
    )


def _closed_sessions_job(
    visits: DataFrame, out: Workspace, longest_gap_s: int, lateness_s: int
) -> StreamJob:
    sessions_df = (
        apply_watermark(deduplicate_within_batches(visits), lateness_s)
        .dropDuplicates(["visit_id", "ingest_ts"])
        .groupBy(
            "journey_ref", F.session_window("ingest_ts", f"{longest_gap_s} seconds")
        )
        .agg(
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
            F.count("*").alias("n_visits"),
            F.max("delay_s").alias("max_delay_s"),
        )
        .drop("session_window")
    )
    # Merge sessions within each partition first, so a busy journey shuffles only a few rows.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return append_job("closed_journey_sessions", sessions_df, out, settings=settings)


def sessions(
    visits: DataFrame,
    out: Workspace,
    longest_gap_s: int = 900,
    lateness_s: int | None = None,
) -> StreamJob:
    """Sessionize each journey's visits. A late-arriving visit may merge two sessions.

    Each visit is counted once, however late it arrives: a batch is deduplicated against archived
    visits from the same days, then merged into its journeys' stored sessions. With ``lateness_s``,
    visits behind the watermark are dropped instead, and each session is appended once it closes.
    """
    journey_visits = with_times(visits.where("journey_ref IS NOT NULL"))
    journey_visits = journey_visits.select(
        "visit_id", "journey_ref", "ingest_ts", "delay_s"
    )
    if lateness_s is None:
        return _incremental_sessions_job(journey_visits, out, longest_gap_s)
    return _closed_sessions_job(journey_visits, out, longest_gap_s, lateness_s)
