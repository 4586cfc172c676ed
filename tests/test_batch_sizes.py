"""Streaming jobs return the same result however their input is split into files and batches."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import (
    FileStreamSource,
    make_arrow_table,
    query_duckdb,
    assert_same_rows,
    collect_sorted_rows,
    make_visit,
)
from trackside.plans import sql
from trackside.plans.catalog import JOBS
from trackside.sources import inputs
from trackside.streaming.job import append_job

N_FILES = 3
ORDER_INDEPENDENT_JOBS = [
    "run_consumer",
    "stream_distinct_predictions",
    "stream_hourly_wait",
    "stream_journey_sessions",
    "stream_passages",
    "stream_sliding_line_delay",
    "stream_station_hour_means",
]
ORDER_DEPENDENT_JOBS = [
    "stream_active_passages",
    "stream_closed_hours",
    "stream_delay_alerts",
    "stream_prediction_outcomes",
]


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory):
    """Split each edge-case table into files that are read as separate micro-batches."""
    data_dir = tmp_path_factory.mktemp("split")
    for name, rows in generate_edge_case_tables(seed=1).items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(N_FILES):
            pq.write_table(
                make_arrow_table(name, rows[part::N_FILES]),
                table_dir / f"{part}.parquet",
            )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "_BATCH_BYTES_PER_CORE", 1)
        # Pin the batch count: with this size limit, a replay would run hundreds of batches.
        patch.setattr(inputs.Inputs, "n_batches", lambda *_: N_FILES)
        yield str(data_dir)


def test_table_over_size_limit_is_read_in_multiple_batches(spark, split_dir, out):
    writer = (
        inputs.Inputs(spark, split_dir).stream("stop_visits").writeStream.format("noop")
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=out.path("checkpoint")
    )
    query.awaitTermination()
    assert len(query.recentProgress) == N_FILES


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS + ORDER_DEPENDENT_JOBS)
@pytest.mark.parametrize("folder", ["split_dir"])
def test_job_matches_reference_sql(job, odd_dir, result):
    assert_same_rows(result, query_duckdb(odd_dir, sql.query(job)))


@pytest.mark.parametrize("job", ORDER_DEPENDENT_JOBS)
def test_single_batch_can_exceed_size_limit(spark, job, split_dir, odd_dir):
    assert_same_rows(
        JOBS[job](spark, split_dir, n_batches=1), query_duckdb(odd_dir, sql.query(job))
    )


def test_month_old_file_is_read_after_restart(spark, tmp_path, out):
    source = FileStreamSource(spark, tmp_path, "stop_visits")
    stream_df = inputs.stream_files(
        spark, str(source.path), inputs.SCHEMAS["stop_visits"]
    )
    job = append_job("copy", stream_df, out)
    source.put(make_visit("fresh"))
    job.drain()
    month_ago = time.time() - 30 * 86400
    os.utime(source.put(make_visit("restored")), (month_ago, month_ago))
    assert collect_sorted_rows(job.drain().read(), "journey_ref") == [
        ("fresh",),
        ("restored",),
    ]
