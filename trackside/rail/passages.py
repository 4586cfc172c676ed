"""The passage table: the expected times of each journey at each station.

Passages are keyed by station name rather than ``stop_ref``, so platforms that share a name are
merged. Each holds the maximum expected departure and arrival, aggregated independently.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import DAY_S, to_epoch_seconds
from trackside.operators.keyed import compare_versions, null_safe_lookup
from trackside.rail.visits import with_times
from trackside.sources.layout import UNDATED, Partition, TableSpec
from trackside.sources.tables import PublishedTable, StoredTable

PASSAGE_KEY = ("journey_ref", "stop_name", "destination")
PASSAGE_TIMES = ("departure_s", "arrival_s")

# Fully overwritten on each publish.
PASSAGE_SNAPSHOT = TableSpec(
    "passage_snapshot",
    """journey_ref string, stop_name string, destination string, departure_s bigint,
    arrival_s bigint""",
    key=PASSAGE_KEY,
)
PASSAGES_AS_TEXT = PASSAGE_SNAPSHOT.but(name="passages_text", format="csv")
# Merged incrementally: only the day partitions in which a batch's journeys were active are
# rewritten. Nearly every batch has null journey_ref rows, so those go in the undated partition.
PASSAGES = PASSAGE_SNAPSHOT.but(
    name="passages",
    columns=f"{PASSAGE_SNAPSHOT.columns}, last_active_s bigint",
    partition=Partition.by_day(
        "last_active_day",
        "IF(journey_ref IS NULL, NULL, last_active_s)",
        rows_move=True,
    ),
)
PASSAGE_HISTORY = PASSAGES.but(name="passage_history")


def max_time_aggregates() -> list[Column]:
    """Return the aggregates for a passage's maximum departure and arrival times."""
    return [F.max(time_col).alias(time_col) for time_col in PASSAGE_TIMES]


def aggregate_passages(visits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate a batch or stream of visits into passages, including any ``extra_aggs``.

    A prediction revised to an earlier time does not lower the maximum; see
    ``get_latest_predictions``.
    """
    return (
        with_times(visits)
        .groupBy(*PASSAGE_KEY)
        .agg(*max_time_aggregates(), *extra_aggs)
    )


def get_latest_predictions(visits: DataFrame) -> DataFrame:
    """Return each passage's latest valid predictions and how far the maximums exceed them."""
    latest_aggs = [
        F.expr(
            f"max_by({time_col}, struct(ingest_ts, visit_id)) FILTER (WHERE {time_col} IS NOT NULL)"
        ).alias(f"newest_{time_col}")
        for time_col in PASSAGE_TIMES
    ]
    return aggregate_passages(visits, *latest_aggs).selectExpr(
        *PASSAGE_KEY,
        "newest_departure_s AS departure_s",
        "newest_arrival_s AS arrival_s",
        "departure_s - newest_departure_s AS departure_excess_s",
        "arrival_s - newest_arrival_s AS arrival_excess_s",
    )


def last_activity() -> Column:
    """Return the ``last_active_s`` aggregate: the maximum of the expected and ingestion times."""
    return F.expr(
        "max(greatest(departure_s, arrival_s, unix_seconds(ingest_ts))) AS last_active_s"
    )


def aggregate_dated_passages(visits: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate visits into ``PASSAGES`` rows, including any ``extra_aggs``."""
    return aggregate_passages(visits, last_activity(), *extra_aggs)


def merge_visits(table: PublishedTable, visits: DataFrame) -> DataFrame:
    """Merge visits into a passage table and return all its rows with their ``change_type``."""
    before = table.read().drop("last_active_s")
    table.merge(aggregate_dated_passages(visits))
    return compare_versions(
        before, table.read().drop("last_active_s"), PASSAGE_KEY
    ).drop("old")


def _to_utc_date(epoch_s: int) -> str:
    return str(datetime.fromtimestamp(epoch_s, UTC).date())


def read_active_since(table: StoredTable, since_s: int) -> DataFrame:
    """Read only the partitions that may contain passages active at or after ``since_s``."""
    return table.read(
        [UNDATED, *(day for day in table.partitions() if day >= _to_utc_date(since_s))]
    )


def with_journey_last_active(passages: DataFrame) -> DataFrame:
    """Set ``last_active_s`` to its maximum per journey. Null ``journey_ref`` rows form one group."""
    journeys = passages.groupBy("journey_ref").agg(
        F.max("last_active_s").alias("last_active_s")
    )
    updated_passages = null_safe_lookup(
        passages.drop("last_active_s"), journeys, ["journey_ref"]
    )
    return updated_passages.select(passages.columns)


def _move_journeys(
    journeys: DataFrame, source: PublishedTable, target: PublishedTable
) -> None:
    """Move the passages of ``journeys`` from ``source`` to ``target``.

    Rows are upserted into the target first, so an interrupted move loses no data.
    """
    if partitions := source.partitions_holding(journeys):
        source_rows = source.read(partitions)
        journeys = journeys.select("journey_ref").distinct()
        target.merge(
            null_safe_lookup(source_rows, journeys, ["journey_ref"], "left_semi")
        )
        source.replace_partitions(
            null_safe_lookup(source_rows, journeys, ["journey_ref"], "left_anti"),
            partitions,
        )


def purge_finished(
    current: PublishedTable,
    history: PublishedTable,
    now: datetime | None = None,
    retention_s: int = DAY_S,
) -> None:
    """Archive whole journeys to ``history`` if last active over ``retention_s`` before ``now``.

    A journey can be in both tables if it reappeared or a purge was interrupted. It is first
    consolidated in ``current``, so that retention is evaluated across all its passages.
    """
    _move_journeys(current.index(), history, current)
    cutoff_s = to_epoch_seconds(now) - retention_s
    active_journeys = read_active_since(current, cutoff_s).where(
        F.col("last_active_s") >= cutoff_s
    )
    active_journeys = active_journeys.select("journey_ref").distinct()
    _move_journeys(
        null_safe_lookup(
            current.index(), active_journeys, ["journey_ref"], "left_anti"
        ),
        current,
        history,
    )
