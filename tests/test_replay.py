"""Tests for replaying stored rows: micro-batch splitting and batch-size-independent results."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    query_duckdb,
    assert_same_rows,
    at,
    make_envelope,
    make_payload,
    collect_sorted_rows,
    make_visit,
    make_visits_df,
    write_tables,
)
from trackside.plans import sql, streams
from trackside.plans.catalog import JOBS
from trackside.streaming.replay import Replay

ORDER_DEPENDENT_JOBS = [
    "stream_active_passages",
    "stream_closed_hours",
    "stream_delay_alerts",
    "stream_prediction_outcomes",
]


def test_batches_are_time_ordered_and_bursts_are_split(spark, out):
    rows = [make_visit(sent=sent) for sent in (*range(200, 0, -1), *[100] * 600)]
    replay = Replay.by_ingest_time(make_visits_df(spark, rows), out, n_batches=4)
    batches = [
        collect_sorted_rows(
            spark.read.parquet(f"{replay.inbox}/batch={batch}"), "ingest_ts"
        )
        for batch in replay.deliveries()
    ]
    assert [ts for batch in batches for (ts,) in batch] == sorted(
        r["ingest_ts"] for r in rows
    )
    assert len(batches) == 4
    assert max(map(len, batches)) < 300


@pytest.mark.parametrize("job", ORDER_DEPENDENT_JOBS)
def test_multi_batch_replay_matches_reference_sql(spark, odd_dir, job):
    assert_same_rows(
        JOBS[job](spark, odd_dir, n_batches=4), query_duckdb(odd_dir, sql.query(job))
    )


def test_interrupted_replay_resumes_with_same_batches(
    spark, tmp_path, output_dir, crash_after_writing
):
    envelopes = [
        make_envelope(make_payload(make_visit(delay=second)), second)
        for second in (1, 2, 3)
    ]
    job_args = (
        spark,
        write_tables(tmp_path / "data", envelopes=envelopes),
        output_dir,
        [at(2), at(3)],
    )
    crash_after_writing("hourly_wait_revisions")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        streams.stream_wait_revisions(*job_args)
    revisions_df = streams.stream_wait_revisions(*job_args)
    assert collect_sorted_rows(revisions_df, "batch_no", "delay_s") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
