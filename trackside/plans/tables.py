"""Jobs that build and maintain the stored tables: backfills, merges, exports and purges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.times import as_utc
from trackside.plans.moments import ARRIVAL_CUTOFFS, REPORT_TIME
from trackside.rail import legacy, passages, waits
from trackside.rail.messages import parse_visits
from trackside.rail.visits import FINAL_CALLS, compact_calls, filter_by_ingest_days
from trackside.sources.inputs import Inputs
from trackside.sources.workspace import Workspace


def backfill_hourly_wait(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild the wait table from the visit archive, either in full or only for ``days``."""
    visits = Inputs(spark, data_dir).visits()
    table = Workspace(spark, output_dir).table(waits.WAITS)
    if days is None:
        return table.publish(waits.hourly_waits(visits))
    rebuilt = waits.hourly_waits(filter_by_ingest_days(visits, days))
    table.replace_partitions(
        rebuilt, also=waits.get_partitions_for_periods(table, days)
    )
    return table.read()


def merge_hourly_wait(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrived_since: datetime = ARRIVAL_CUTOFFS[0],
) -> DataFrame:
    """Merge newly arrived visits into the wait table and return the changed rows.

    If the table does not exist, initialize it from visits that arrived before ``arrived_since``.
    """
    visits = Inputs(spark, data_dir).visits()
    is_new = F.col("arrived_at") >= as_utc(arrived_since)
    table = Workspace(spark, output_dir).table(waits.WAITS)
    if not table.version():
        table.replace(waits.hourly_waits(visits.where(~is_new)))
    return waits.merge_visits(table, visits.where(is_new))


def merge_passages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge messages into the passage table and return each row with its change status.

    If the table does not exist, initialize it from the visit archive.
    """
    inputs = Inputs(spark, data_dir)
    table = Workspace(spark, output_dir).table(passages.PASSAGES)
    if not table.version():
        table.replace(passages.aggregate_dated_passages(inputs.visits()))
    return passages.merge_visits(table, parse_visits(inputs.messages()))


def export_passages_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the passage table as quoted CSV and read back the result."""
    table = Workspace(spark, output_dir).table(passages.PASSAGES_AS_TEXT)
    return table.publish(passages.aggregate_passages(Inputs(spark, data_dir).visits()))


def import_unquoted_waits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the legacy unquoted text files in ``data_dir`` into the typed wait table."""
    workspace = Workspace(spark, output_dir)
    table = workspace.table(waits.WAITS)
    lines = spark.read.text(data_dir, lineSep="\n")
    legacy.load_unquoted_lines(lines, table, workspace.table(legacy.REJECTED_LINES))
    return table.read()


def newest_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest predicted passage times and how far the maximum prediction exceeds them."""
    return passages.get_latest_predictions(Inputs(spark, data_dir).visits())


def purge_finished_journeys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = REPORT_TIME,
) -> DataFrame:
    """Move journeys that ended over a day ago to history and return the union of both tables.

    If the passage table does not exist, initialize it from the visit archive.
    """
    workspace = Workspace(spark, output_dir)
    current = workspace.table(passages.PASSAGES)
    history = workspace.table(passages.PASSAGE_HISTORY)
    if not current.version():
        current.replace(
            passages.aggregate_dated_passages(Inputs(spark, data_dir).visits())
        )
    passages.purge_finished(current, history, now)
    retained = current.read().withColumn("stored_in", F.lit("current"))
    combined = retained.union(history.read().withColumn("stored_in", F.lit("history")))
    return passages.with_journey_last_active(combined)


def final_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact visits into a table with the latest record per journey and stop."""
    table = Workspace(spark, output_dir).table(FINAL_CALLS)
    return table.publish(compact_calls(Inputs(spark, data_dir).visits()))
