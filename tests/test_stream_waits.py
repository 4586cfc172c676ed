"""Tests for the streaming wait jobs: late data, restarts, failure recovery and state eviction.

Each ``drain`` call starts a new query from the job's checkpoint, so it also exercises a restart.
"""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FileStreamSource,
    make_envelope,
    make_payload,
    collect_sorted_rows,
    run_and_count_state_rows,
    make_visit,
)
from trackside.sources.topics import FolderTopic
from trackside.streaming import archive, reports, waits

HOUR_16 = "2020-03-22 16:00:00"
HOUR_17 = "2020-03-22 17:00:00"


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "envelopes")


def make_delay_envelope(sent: float, delay: int | None, journey: str = "j1") -> dict:
    return make_envelope(make_payload(make_visit(journey, delay=delay)), sent)


def test_snapshot_includes_late_messages_and_is_queryable_by_name(spark, inbox, out):
    job = waits.snapshots(inbox.stream, out)
    inbox.put(
        make_delay_envelope(0, 10),
        make_delay_envelope(3600, None),
        make_delay_envelope(90_000, 1),
    )
    job.drain()
    inbox.put(make_delay_envelope(5, 70))
    job.drain()
    assert job.interval_s == 120
    assert all(path.endswith(".csv") for path in job.read().inputFiles())
    assert collect_sorted_rows(
        spark.table(out.public_name(job.name)), "window_start", "delay_s"
    ) == [
        (HOUR_16, 70),
        (HOUR_17, None),
        ("2020-03-23 17:00:00", 1),
    ]


def test_hourly_window_accepts_messages_within_ten_second_watermark(inbox, out):
    job = waits.upserts(inbox.stream, out)
    # A message without visits does not advance the watermark.
    inbox.put(
        make_delay_envelope(0, 10),
        make_delay_envelope(3609.999, 1),
        make_envelope("{}", 9000),
    )
    job.drain()
    inbox.put(make_delay_envelope(1, 20), make_delay_envelope(3610, 2))
    job.drain()
    inbox.put(make_delay_envelope(2, 30), make_delay_envelope(3601, 3))
    assert run_and_count_state_rows(job) == 1
    assert collect_sorted_rows(job.read(), "window_start", "delay_s") == [
        (HOUR_16, 20),
        (HOUR_17, 3),
    ]


def test_dropped_late_rows_are_logged(inbox, out, caplog):
    job = waits.counting_upserts(inbox.stream, out, lateness_s=60)
    inbox.put(make_delay_envelope(3660, 1))
    job.drain()
    inbox.put(make_delay_envelope(0, 10))
    assert collect_sorted_rows(job.drain().read(), "window_start") == [(HOUR_17,)]
    (warning,) = (
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    )
    assert "batch 2" in warning and "dropped 1 as late" in warning


def test_batch_retry_after_crash_is_idempotent(inbox, out, crash_after_writing):
    job = waits.counting_upserts(inbox.stream, out)
    duplicate_message = make_delay_envelope(0, 10)
    inbox.put(duplicate_message, duplicate_message)
    job.drain()
    inbox.put(make_delay_envelope(1, 5))
    crash_after_writing(job.name)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.drain()
    files = job.drain().read().inputFiles()
    assert collect_sorted_rows(job.read(), "delay_s", "n_sightings") == [(10, 3)]
    assert job.drain().read().inputFiles() == files


def test_revisions_are_appended_once_per_batch(inbox, out, crash_after_writing):
    job = waits.revisions(inbox.stream, out)
    inbox.put(make_delay_envelope(0, 10), make_delay_envelope(0, 1, "once"))
    job.drain()
    inbox.put(make_delay_envelope(1, 5))
    crash_after_writing(job.name)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.drain()
    assert collect_sorted_rows(
        job.drain().read(), "batch_no", "journey_ref", "delay_s"
    ) == [
        (1, "j1", 10),
        (1, "once", 1),
        (2, "j1", 10),
    ]


def test_closed_hourly_window_is_appended_and_its_state_evicted(inbox, out):
    job = waits.closed_hours(inbox.stream, out)
    inbox.put(make_delay_envelope(0, 10), make_delay_envelope(3609, 1))
    assert job.drain().read().count() == 0
    inbox.put(make_delay_envelope(3610, 2))
    assert run_and_count_state_rows(job) == 1
    assert collect_sorted_rows(job.drain().read(), "window_start", "delay_s") == [
        (HOUR_16, 10)
    ]


def test_increased_delay_replaces_previous_value_in_mean(inbox, out):
    job = reports.station_means(inbox.stream, out)
    inbox.put(
        make_delay_envelope(0, 10),
        make_delay_envelope(0, 30, "j2"),
        make_delay_envelope(3600, 7),
    )
    assert collect_sorted_rows(job.drain().read()) == [
        ("S1", HOUR_16, 20.0, 2),
        ("S1", HOUR_17, 7.0, 1),
    ]
    inbox.put(make_delay_envelope(1, 50), make_delay_envelope(1, None, "j3"))
    assert collect_sorted_rows(job.drain().read()) == [
        ("S1", HOUR_16, 40.0, 3),
        ("S1", HOUR_17, 7.0, 1),
    ]


def test_archive_deduplicates_messages_and_can_be_replayed(spark, inbox, out):
    job = archive.archive_messages(inbox.stream, out)
    duplicate_message = make_delay_envelope(0, 10)
    next_day_message = make_delay_envelope(86400, 20)
    inbox.put(
        duplicate_message, duplicate_message, make_envelope(None), make_envelope("")
    )
    job.drain()
    inbox.put(
        duplicate_message, duplicate_message | {"message_id": -1}, next_day_message
    )
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            archive.build_manifest(job.drain().read()), "n_bytes"
        )
    ]
    assert sizes == [None, 0, *[len(duplicate_message["payload"])] * 3]
    replay_stream = FolderTopic(out.path(archive.MESSAGE_ARCHIVE)).stream(spark)
    assert collect_sorted_rows(
        reports.station_means(replay_stream, out).drain().read(), "avg_delay_s"
    ) == [
        (10.0,),
        (20.0,),
    ]
