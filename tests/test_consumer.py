"""Tests for the streaming consumer: concurrent outputs, failure recovery and the freshness log."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.support import (
    T0_S,
    FileStreamSource,
    make_envelope,
    make_payload,
    collect_sorted_rows,
    make_visit,
)
from trackside.plans.streams import monitor_snapshot_freshness
from trackside.sources.topics import FolderTopic
from trackside.streaming.consumer import Consumer
from trackside.streaming.freshness import FreshnessLog


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "envelopes")


def test_output_tables_exist_before_first_message(spark, inbox, out):
    consumer = Consumer(inbox.stream, out)
    assert [output.job.interval_s for output in consumer.outputs] == [60, 120]
    for output in consumer.outputs:
        table_df = spark.table(output.table.name)
        assert table_df.count() == 0
        assert table_df.drop("last_active_day").dtypes == output.table.read().dtypes


def test_schema_missing_required_fields_is_rejected_at_startup(inbox, out):
    with pytest.raises(ValueError, match="lacks journey_ref"):
        Consumer(
            inbox.stream,
            out,
            schema=StructType.fromDDL("data array<struct<other:string>>"),
        )


@pytest.mark.parametrize("failing", ["passages", "hourly_wait"])
def test_output_failure_stops_all_queries_without_data_loss(
    inbox, out, crash_after_writing, failing
):
    inbox.put(make_envelope(make_payload(make_visit(delay=30))))
    consumer = Consumer(inbox.stream, out, wait_interval_s=1, passage_interval_s=1)
    crash_after_writing(failing)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        consumer.run()
    assert not any(output.query.isActive for output in consumer.outputs)

    inbox.put(
        make_envelope(make_payload(make_visit(delay=20, expected_arrival=900)), -7200)
    )
    restarted = Consumer(inbox.stream, out)
    restarted.run(until_caught_up=True)
    assert collect_sorted_rows(restarted.waits.table.read(), "delay_s") == [
        (20,),
        (30,),
    ]
    assert collect_sorted_rows(restarted.passages.table.read()) == [
        ("j1", "S1", "END", T0_S + 1030, T0_S + 900, T0_S + 1030)
    ]


def test_overdue_status_requires_backlog_and_elapsed_trigger_interval(inbox, out):
    consumer = Consumer(inbox.stream, out)
    log = FreshnessLog(FolderTopic(str(inbox.path)), consumer, out)
    inbox.put(make_envelope(make_payload(make_visit()), 0), make_envelope("{}", 5))
    consumer.run(until_caught_up=True, watch=log.probe, watch_every_s=3600)
    inbox.put(make_envelope("{}", 10), make_envelope("{}", 40))
    log.probe(consumer.passages.table.published_at() + timedelta(seconds=119))
    log.probe(datetime.now(UTC) + timedelta(hours=1))
    probes = collect_sorted_rows(
        log.read(), "table_name", "probed_at", "status", "n_backlog", "lag_s"
    )
    assert [row[2:] for row in probes] == [
        *[
            ("starting", 2, 5),
            ("current", 0, 0),
            ("catching_up", 2, 30),
            ("overdue", 2, 30),
        ],
        *[
            ("starting", 2, 5),
            ("current", 0, 0),
            ("overdue", 2, 30),
            ("overdue", 2, 30),
        ],
    ]


def test_restart_on_idle_feed_reports_no_backlog(inbox, out):
    topic = FolderTopic(str(inbox.path))
    inbox.put(make_envelope(make_payload(make_visit())))
    consumer = Consumer(inbox.stream, out)
    consumer.run(until_caught_up=True, watch=FreshnessLog(topic, consumer, out).probe)
    restarted_log = FreshnessLog(topic, Consumer(inbox.stream, out), out)
    restarted_log.probe(datetime.now(UTC) + timedelta(hours=1))
    probes = collect_sorted_rows(
        restarted_log.read(), "probed_at", "n_batches", "status"
    )
    assert [probe[1:] for probe in probes[-2:]] == [(1, "current")] * 2


def test_backlog_counts_unread_messages_regardless_of_ingest_time(inbox, out):
    consumer = Consumer(inbox.stream, out)
    inbox.put(make_envelope(make_payload(make_visit())))
    consumer.run(until_caught_up=True)
    inbox.put(make_envelope(make_payload(make_visit())))
    consumer.passages.job.drain()
    inbox.put(make_envelope("{}", 0), make_envelope("{}", -60))
    log = FreshnessLog(FolderTopic(str(inbox.path)), consumer, out)
    log.probe(datetime.now(UTC) + timedelta(hours=1))
    assert collect_sorted_rows(
        log.read(), "table_name", "n_batches", "n_backlog", "status"
    ) == [
        ("hourly_wait", 1, 3, "overdue"),
        ("passages", 2, 2, "overdue"),
    ]


def test_archive_replay_ends_without_backlog(spark, small_dir):
    log_df = monitor_snapshot_freshness(spark, small_dir)
    probes = collect_sorted_rows(
        log_df, "probed_at", "n_batches", "n_backlog", "status"
    )
    assert probes[0][2] > 0
    assert [probe[1:] for probe in probes[-2:]] == [(2, 0, "current")] * 2
