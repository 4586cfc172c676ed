"""Builders for synthetic visits and messages, and helpers for comparing results."""

from __future__ import annotations

import io
import itertools
import json
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from trackside.operators import ordered
from trackside.plans.sql import inline_views
from trackside.rail.visits import TIME_COLUMNS
from trackside.session import scoped_settings
from trackside.sources.inputs import SCHEMAS
from trackside.streaming.job import StreamJob

# Tests specify times as offsets in seconds from this timestamp.
T0 = datetime(2020, 3, 22, 16, tzinfo=UTC)
T0_S = int(T0.timestamp())

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = itertools.count(1)


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def format_feed_time(seconds: float) -> str:
    return at(seconds).isoformat(timespec="milliseconds").replace("+00:00", "Z")


def make_visit(
    journey="j1", stop="s1", sent: float = 0, delay: int | None = None, **overrides
) -> dict:
    """Build a ``stop_visits`` row, formatting numeric times as feed timestamp strings."""
    row = {
        "visit_id": next(_ids),
        "ingest_ts": at(sent),
        "arrived_at": at(sent),
        "line_ref": "l1",
        "journey_ref": journey,
        "stop_ref": stop,
        "stop_name": stop and stop.upper(),
        "destination": "END",
    }
    if delay is not None:
        row |= {"aimed_departure": 1000, "expected_departure": 1000 + delay}
    row |= overrides
    numeric_columns = [
        name for name in TIME_COLUMNS.values() if isinstance(row.get(name), int | float)
    ]
    return row | {name: format_feed_time(row[name]) for name in numeric_columns}


def visit_to_json(row: dict) -> dict:
    """Convert a ``stop_visits`` row to SIRI JSON. A list of names produces one entry per name."""

    def wrap_value(field: str) -> dict | None:
        return None if row.get(field) is None else {"value": row[field]}

    def wrap_values(field: str) -> list:
        values = (
            row.get(field) if isinstance(row.get(field), list) else [row.get(field)]
        )
        return [{} if value is None else {"value": value} for value in values]

    def drop_nulls(**fields) -> dict:
        return {name: value for name, value in fields.items() if value is not None}

    call = drop_nulls(
        Order=row.get("call_order"),
        StopPointName=wrap_values("stop_name"),
        DestinationDisplay=wrap_values("destination"),
        VehicleAtStop=row.get("vehicle_at_stop"),
        AimedArrivalTime=row.get("aimed_arrival"),
        ExpectedArrivalTime=row.get("expected_arrival"),
        AimedDepartureTime=row.get("aimed_departure"),
        ExpectedDepartureTime=row.get("expected_departure"),
        ArrivalStatus=row.get("arrival_status"),
        ArrivalPlatformName=wrap_value("platform"),
    )
    journey = drop_nulls(
        LineRef=wrap_value("line_ref"),
        OperatorRef=wrap_value("operator_ref"),
        FramedVehicleJourneyRef={"DatedVehicleJourneyRef": row.get("journey_ref")},
        TrainNumbers={"TrainNumberRef": wrap_values("train_number")},
        JourneyNote=wrap_values("journey_note"),
        DestinationRef=wrap_value("destination_ref"),
        MonitoredCall=call,
    )
    return drop_nulls(
        RecordedAtTime=row.get("recorded_at"),
        MonitoringRef=wrap_value("stop_ref"),
        MonitoredVehicleJourney=journey,
    )


def make_siri_response(*deliveries: dict | None) -> dict:
    return {"Siri": {"ServiceDelivery": {"StopMonitoringDelivery": list(deliveries)}}}


def make_delivery(*visits: dict | None) -> dict:
    return {"MonitoredStopVisit": [row and visit_to_json(row) for row in visits]}


def make_payload(*visits: dict) -> str:
    return json.dumps({"data": [make_siri_response(make_delivery(*visits))]})


def make_envelope(text: str | None, sent: float = 0, **overrides) -> dict:
    """Build an ``envelopes`` row."""
    row = {
        "message_id": next(_ids),
        "feed": "l1",
        "ingest_ts": at(sent),
        "arrived_at": at(sent),
    }
    return row | {"payload": text} | overrides


def make_response_body(*visits: dict | None) -> str:
    return json.dumps(make_siri_response(make_delivery(*visits)))


def make_stop_response(
    poll_round: int, stop: str, text: str | None = "{}", fetched: float = 0, **overrides
) -> dict:
    """Build a ``stop_responses`` row."""
    row = {
        "response_id": next(_ids),
        "round_id": poll_round,
        "feed": "l1",
        "stop_ref": stop,
    }
    row |= {"attempt": 1, "fetched_at": at(fetched), "http_status": 200, "body": text}
    return row | overrides


def make_monitored_stops(feed: str, *stops: str) -> list[dict]:
    """Build the ``monitored_stops`` rows for a feed."""
    return [
        {"stop_ref": s, "feed": feed, "list_position": n}
        for n, s in enumerate(stops, 1)
    ]


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((n, _ARROW_TYPES[dtype]) for n, dtype in columns)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet", compression="none")
    return str(data_dir)


def make_visits_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("stop_visits", rows))


def make_envelopes_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table("envelopes", rows))


class FileStreamSource:
    """A streaming source backed by a directory that tests write to one file at a time."""

    def __init__(self, spark: SparkSession, base_dir: Path, table: str) -> None:
        self.path, self._table = base_dir / "inbox", table
        self.path.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.path))

    def put(self, *rows: dict) -> Path:
        staging_path = self.path / "_writing"
        pq.write_table(make_arrow_table(self._table, list(rows)), staging_path)
        return staging_path.rename(self.path / f"{next(_ids)}.parquet")


def run_and_count_state_rows(job: StreamJob) -> int:
    """Process all available input and return the number of rows left in the job's state stores."""
    query = job.start(until_caught_up=True)
    query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@contextmanager
def every_group_hot(spark: SparkSession) -> Iterator[None]:
    """Force ordered groups onto the skewed-key code path, with as many chunks as possible."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with pytest.MonkeyPatch.context() as patch, scoped_settings(
        spark, no_coalesce_conf
    ):
        patch.setattr(ordered, "TASK_ROWS", 0)
        patch.setattr(ordered, "SKEW_FACTOR", 0)
        yield


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query on the tables in ``data_dir``. The query may use the shared views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(inline_views(query)).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = [
        tuple(row.values())
        for row in table.select(columns or table.column_names).to_pylist()
    ]

    def get_sort_key(row: tuple) -> list:
        non_float_keys = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [*non_float_keys, [value for value in row if isinstance(value, float)]]

    return sorted(rows, key=get_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        approx_values = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)


def formatted_plan(df: DataFrame) -> str:
    """Return the physical plan before execution, with each scan's filters and columns in full."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
