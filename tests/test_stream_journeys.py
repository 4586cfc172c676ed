"""Tests for the streaming journey jobs. Each ``drain`` call restarts from the checkpoint."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    T0_S,
    FileStreamSource,
    at,
    make_envelope,
    make_payload,
    collect_sorted_rows,
    run_and_count_state_rows,
    make_visit,
)
from trackside.streaming import journeys, passages, predictions, reports

DAY = 86400


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "stop_visits")


def test_alert_stays_open_across_job_failure_until_delay_recovers(
    inbox, out, crash_after_writing
):
    job = journeys.delay_alerts(inbox.stream, out)
    inbox.put(
        make_visit(sent=0, delay=299),
        make_visit(sent=1, delay=300),
        make_visit(sent=2, delay=0),
    )
    assert collect_sorted_rows(job.drain().read()) == [("j1", at(1), at(2), 300, 1)]
    # The rest of the poll at t=2s arrives in the next batch and shows the train was still delayed.
    inbox.put(make_visit(stop="s2", sent=2, delay=400), make_visit(sent=3, delay=120))
    crash_after_writing(job.name)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.drain()
    assert collect_sorted_rows(job.drain().read()) == [("j1", at(1), None, 400, 3)]
    inbox.put(make_visit(sent=4, delay=119), make_visit(sent=5, delay=500))
    assert collect_sorted_rows(job.drain().read()) == [
        ("j1", at(1), at(4), 400, 3),
        ("j1", at(5), None, 500, 1),
    ]


def test_alert_is_not_closed_after_state_ttl_expires(inbox, out):
    job = journeys.delay_alerts(inbox.stream, out, memory_s=60)
    inbox.put(
        make_visit("gone", delay=300),
        make_visit("kept", sent=1, delay=300),
        make_visit(sent=61, delay=0),
    )
    job.drain()
    inbox.put(
        make_visit("gone", sent=62, delay=0), make_visit("kept", sent=62, delay=0)
    )
    alerts_df = job.drain().read()
    assert collect_sorted_rows(alerts_df, "journey_ref", "closed_at") == [
        ("gone", None),
        ("kept", at(62)),
    ]


def test_late_visit_merges_sessions_and_duplicates_count_once(inbox, out):
    job = journeys.sessions(inbox.stream, out)
    first_visit = make_visit(sent=0, delay=5)
    inbox.put(first_visit, make_visit(sent=1800), make_visit(sent=2700.000001))
    assert job.drain().read().count() == 3
    inbox.put(first_visit, make_visit(sent=900))
    assert collect_sorted_rows(job.drain().read()) == [
        ("j1", at(0), at(1800), 3, 5),
        ("j1", at(2700.000001), at(2700.000001), 1, None),
    ]


def test_watermark_emits_closed_session_and_evicts_its_state(inbox, out):
    job = journeys.sessions(inbox.stream, out, lateness_s=60)
    first_visit = make_visit(sent=0, delay=5)
    inbox.put(first_visit, first_visit, make_visit(sent=900), make_visit(sent=DAY))
    # Only the last visit remains in state: one deduplication row and one open session.
    assert run_and_count_state_rows(job) == 2
    assert collect_sorted_rows(job.read()) == [("j1", at(0), at(900), 2, 5)]


def test_watermark_evicts_old_predictions_from_state(inbox, out):
    job = predictions.distinct(inbox.stream, out, lateness_s=60)
    inbox.put(
        make_visit(sent=0, delay=5),
        make_visit(sent=30, delay=5),
        make_visit(sent=DAY, delay=6),
    )
    assert run_and_count_state_rows(job) == 1
    assert collect_sorted_rows(job.read(), "departure_s") == [
        (T0_S + 1005,),
        (T0_S + 1006,),
    ]


def test_predictions_are_deduplicated_indefinitely_without_watermark(inbox, out):
    job = predictions.distinct(inbox.stream, out)
    inbox.put(
        make_visit(sent=0, delay=5), make_visit(sent=1, delay=5), make_visit(sent=2)
    )
    job.drain()
    inbox.put(make_visit(sent=9 * DAY, delay=5), make_visit(sent=-DAY, delay=6))
    assert collect_sorted_rows(job.drain().read(), "departure_s") == [
        (T0_S + 1005,),
        (T0_S + 1006,),
    ]


@pytest.mark.parametrize("n_salts", [1, 8])
def test_predictions_join_confirmations_across_batches_before_eviction(
    inbox, out, n_salts
):
    job = predictions.outcomes(inbox.stream, out, n_salts=n_salts)
    early_predictions = [
        make_visit(sent=sent, expected_arrival=1700, visit_id=sent)
        for sent in (-1, 0, 1800)
    ]
    inbox.put(*early_predictions, *early_predictions)
    job.drain()
    at_platform = {"vehicle_at_stop": True}
    inbox.put(
        make_visit(sent=1800, visit_id=7, **at_platform),
        make_visit(sent=DAY, **at_platform),
    )
    job.drain()
    inbox.put(make_visit(sent=DAY, expected_arrival=DAY))
    # Only the last two visits remain in state: in the two deduplication operators and in the
    # join, which replicates the confirmation across two time buckets and every salt.
    assert run_and_count_state_rows(job) <= 3 + 2 * n_salts
    assert collect_sorted_rows(
        job.read(), "prediction_id", "confirmation_id", "seen_after_s"
    ) == [(0, 7, 100)]


def test_skewed_join_key_is_spread_across_tasks(inbox, out):
    prediction_visits = (make_visit(expected_arrival=50) for _ in range(400))
    inbox.put(*prediction_visits, make_visit(sent=9, vehicle_at_stop=True))
    matches_df = predictions.outcomes(inbox.stream, out).drain().read()
    rows_per_task = [
        n for _, n in matches_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 200


def test_journey_state_expires_after_one_day_and_restarts_empty(inbox, out):
    job = passages.active(inbox.stream, out)
    inbox.put(
        make_visit("gone"),
        make_visit("back", delay=900),
        make_visit("kept", "s0"),
        make_visit("kept", sent=1),
    )
    assert job.drain().read().count() == 4
    inbox.put(make_visit("back", sent=DAY + 1, delay=5), make_visit(None, sent=9 * DAY))
    assert collect_sorted_rows(
        job.drain().read(), "journey_ref", "stop_name", "departure_s"
    ) == [
        ("back", "S1", T0_S + 1005),
        ("kept", "S0", None),
        ("kept", "S1", None),
    ]


def test_journey_counts_once_per_sliding_window(inbox, out):
    job = reports.sliding_line_delays(inbox.stream, out)
    inbox.put(make_visit(sent=900, delay=100))
    job.drain()
    inbox.put(make_visit(sent=0, delay=300))
    window_rows = collect_sorted_rows(
        job.drain().read(), "window_start", "n_journeys", "n_late"
    )
    assert [(start[11:16], *counts) for start, *counts in window_rows] == [
        *((start, 1, 1) for start in ("15:15", "15:30", "15:45", "16:00")),
        ("16:15", 1, 0),
    ]


def test_positions_use_earlier_batches_and_are_written_exactly_once(
    spark, tmp_path, out, crash_after_writing
):
    inbox = FileStreamSource(spark, tmp_path, "envelopes")
    job = passages.positions(inbox.stream, out)
    visits = make_visit(stop="a", expected_departure=0), make_visit(
        stop="b", expected_arrival=100
    )
    inbox.put(make_envelope(make_payload(*visits), 10))
    job.drain()
    inbox.put(make_envelope(make_payload(make_visit("another")), 60.5))
    crash_after_writing(job.name)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.drain()
    assert collect_sorted_rows(job.drain().read(), "batch_no", "progress_pct") == [
        (1, 10.0),
        (2, 60.0),
    ]
