"""Tests that input size scales task count, not task size, and no task buffers a JSON row group."""

from __future__ import annotations

import shutil
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    make_arrow_table,
    query_duckdb,
    assert_same_rows,
    final_plan,
    make_envelope,
    make_envelopes_df,
    collect_sorted_rows,
    make_visit,
    make_visits_df,
)
from trackside.operators.keyed import repartition_for_dedup
from trackside.plans import sql
from trackside.plans.catalog import JOBS
from trackside.plans.moments import ARRIVAL_CUTOFFS
from trackside.rail.messages import deduplicate_messages
from trackside.rail.quality import judge_by_rules
from trackside.rail.waits import BY_DAY
from trackside.session import limit_task_size
from trackside.sources.archive import DailyArchive
from trackside.sources.inputs import Inputs
from trackside.sources.workspace import Workspace
from trackside.streaming.archive import archive_messages
from trackside.streaming.replay import Replay
from trackside.streaming.waits import upserts

PADDING_MB = 40
JOBS_WITH_SQL = [
    "positions_as_known",
    "stream_wait_revisions",
    "prediction_history",
    "stream_train_positions",
    "delay_rollup",
    "prediction_coverage",
    "archive_visit_details",
    "stream_closed_hours",
    "dwell_times",
    "knock_on_chains",
    "validate_visits",
    "resume_consumer",
    "stream_wait_upsert",
    "journey_summary",
    "stream_delay_alerts",
    "headway_waits",
]
JOBS_WITHOUT_SQL = [
    "monitor_snapshot_freshness",
    "predict_late_arrival",
    "stream_by_template",
]
STATEFUL_JOBS = [
    "resume_consumer",
    "stream_wait_upsert",
    "stream_hourly_wait",
    "stream_distinct_predictions",
    "stream_prediction_outcomes",
]


@pytest.fixture(scope="module")
def padded_dir(tmp_path_factory, odd_dir) -> str:
    """Copy the edge-case tables and inflate their file size with a column that no job reads."""
    data_dir = shutil.copytree(odd_dir, str(tmp_path_factory.mktemp("padded") / "data"))
    for name in ("stop_visits", "envelopes"):
        table = pq.read_table(Path(odd_dir, f"{name}.parquet"))
        padding = pa.array([bytes((PADDING_MB << 20) // len(table))] * len(table))
        pq.write_table(
            table.append_column("padding", padding),
            Path(data_dir, f"{name}.parquet"),
            row_group_size=len(table) // 12,
            use_dictionary=False,
            compression="none",
        )
    return data_dir


@pytest.fixture
def coarse(spark):
    """Return a session defaulting to one scan task per padded table and two shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def next_job_id(spark) -> int:
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "marker")
    spark.range(1).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return max(context.statusTracker().getJobIdsForGroup("marker")) + 1


def max_stage_tasks_since(spark, first_job_id: int) -> int:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, range(first_job_id, next_job_id(spark) - 1))
    )
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    return max(stage.numCompletedTasks for stage in stages)


def get_pre_shuffle_plan(df) -> str:
    return final_plan(df).rpartition("Exchange")[2]


@pytest.mark.parametrize("name", JOBS_WITH_SQL + JOBS_WITHOUT_SQL)
def test_large_table_is_split_across_many_tasks(coarse, padded_dir, odd_dir, name):
    first_job_id = next_job_id(coarse)
    actual = JOBS[name](coarse, padded_dir).toArrow()
    assert max_stage_tasks_since(coarse, first_job_id) >= PADDING_MB // 8
    assert Inputs(coarse, padded_dir).visits().rdd.getNumPartitions() >= PADDING_MB // 8
    if name in JOBS_WITH_SQL:
        assert_same_rows(actual, query_duckdb(odd_dir, sql.query(name)))


@pytest.fixture
def coarse_out(coarse, tmp_path) -> Workspace:
    """Return a workspace with a per-test directory and database in the ``coarse`` session."""
    database_name = f"test_{uuid.uuid4().hex}"
    coarse.sql(f"CREATE DATABASE {database_name}")
    coarse.catalog.setCurrentDatabase(database_name)
    return Workspace(coarse, str(tmp_path))


def count_state_partitions(workspace: Workspace) -> int:
    return len(list(Path(workspace.root).glob("checkpoints/*/state/0/[0-9]*")))


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_large_table_uses_more_state_partitions(
    coarse, coarse_out, padded_dir, odd_dir, name
):
    actual = JOBS[name](coarse, padded_dir, coarse_out.root).toArrow()
    assert count_state_partitions(coarse_out) >= PADDING_MB // 8
    assert coarse.conf.get("spark.sql.shuffle.partitions") == "2"
    assert_same_rows(actual, query_duckdb(odd_dir, sql.query(name)))


def test_small_table_does_not_change_session_config(coarse, odd_dir):
    original_conf = coarse.conf.getAll
    Inputs(coarse, odd_dir).visits()
    assert coarse.conf.getAll == original_conf


def test_checkpoint_state_is_preserved_when_task_size_shrinks(
    coarse, coarse_out, odd_dir
):
    replay = Replay.by_arrival(
        Inputs(coarse, odd_dir).messages(), coarse_out, ARRIVAL_CUTOFFS
    )
    job = upserts(replay.stream, coarse_out, BY_DAY)
    for batch in replay.deliveries():
        limit_task_size(coarse, 1 << 20, n_partitions=3 + batch)
        job.drain()
    assert count_state_partitions(coarse_out) == 3
    assert_same_rows(job.read(), query_duckdb(odd_dir, sql.query("stream_wait_upsert")))


def test_stricter_task_size_settings_are_preserved(coarse, padded_dir):
    coarse.conf.set("spark.sql.files.maxPartitionBytes", "1MB")
    coarse.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    coarse.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4096")
    coarse.conf.set("spark.sql.shuffle.partitions", "500")
    original_conf = coarse.conf.getAll
    Inputs(coarse, padded_dir).visits()
    assert coarse.conf.getAll == original_conf


def test_archive_does_not_buffer_payloads_before_shuffle(spark, odd_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        DailyArchive, "add", lambda _, df: plans.append(get_pre_shuffle_plan(df))
    )
    archive_messages(
        Inputs(spark, odd_dir).stream("envelopes"), Workspace(spark)
    ).drain()
    assert plans and not any("Aggregate" in plan or "Sort" in plan for plan in plans)


def test_repartition_for_dedup_reduces_duplicates_and_preserves_bytes(spark):
    # Synthetic payload that is not valid UTF-8.
    duplicates_df = spark.range(5000, numPartitions=2).selectExpr(
        "1 AS key", "string(X'FF00C3') AS text"
    )
    assert (
        collect_sorted_rows(
            repartition_for_dedup(duplicates_df, "key").selectExpr("hex(text)")
        )
        == [("FF00C3",)] * 2
    )


def test_replay_writes_batches_without_sorting(spark, tmp_path):
    staging_dir = tmp_path / "replay" / "waiting"

    def add_open_file_count(batches):
        for batch in batches:
            n_open = len(list(staging_dir.rglob("part-*.parquet")))
            yield batch.append_column("n_open", pa.array([n_open] * len(batch)))

    # A sort would consume all input rows before any output file was opened.
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "id", "repeat('x', 200) AS text"
    )
    df = df.mapInArrow(add_open_file_count, "id long, text string, n_open long")
    Replay(df, Workspace(spark, str(tmp_path)), df["id"] % 3)
    written_df = spark.read.parquet(str(staging_dir))
    assert collect_sorted_rows(written_df.selectExpr("count(*)", "max(n_open)")) == [
        (300_000, 3)
    ]


def test_replay_does_not_change_shared_session_writer_config(spark, out, monkeypatch):
    original_write = DataFrameWriter.parquet
    observed_settings = []

    def spy_write(writer, path):
        observed_settings.append(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    df = spark.range(6)
    Replay(df, out, df["id"] % 3)
    assert observed_settings == ["0"]


def test_deduplicate_messages_does_not_sort_before_shuffle(spark):
    envelopes = [make_envelope("{}"), make_envelope(None)]
    deduplicated_df = deduplicate_messages(make_envelopes_df(spark, envelopes * 3))
    assert "Sort" not in get_pre_shuffle_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, make_arrow_table("envelopes", envelopes))


def test_replay_by_ingest_time_writes_requested_file_count(spark, out):
    n_files = 6 * spark.sparkContext.defaultParallelism
    df = spark.range(100 * n_files).selectExpr("timestamp_seconds(id) AS ingest_ts")
    replay = Replay.by_ingest_time(df, out, n_batches=2, n_files=n_files)
    batches = [
        spark.read.parquet(f"{replay.inbox}/batch={n}") for n in replay.deliveries()
    ]
    assert [len(batch.inputFiles()) for batch in batches] == [n_files // 2] * 2
    assert collect_sorted_rows(batches[0]) + collect_sorted_rows(
        batches[1]
    ) == collect_sorted_rows(df)


def test_validation_keeps_adjacent_visit_ids_in_same_partition(coarse):
    coarse.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    visits = [make_visit(visit_id=visit_id) for visit_id in range(100)]
    validated_df = judge_by_rules(make_visits_df(coarse, visits * 2))
    assert "Aggregate" not in get_pre_shuffle_plan(validated_df)
    visit_partitions = collect_sorted_rows(
        validated_df.selectExpr("visit_id", "spark_partition_id()")
    )
    assert visit_partitions == [
        (visit_id, visit_partitions[0][1]) for visit_id in range(100)
    ]
