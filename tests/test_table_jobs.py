"""Tests for the results and idempotency of backfill, merge, import and purge jobs."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    T0_S,
    InjectedFailure,
    at,
    make_envelope,
    make_payload,
    collect_sorted_rows,
    make_visit,
    write_tables,
)
from trackside.plans import feed_health, tables

DAY = 86400


def test_backfill_overwrites_only_requested_days(spark, tmp_path, output_dir):
    old_visits = [make_visit("old", sent=day * DAY, delay=day) for day in (-2, -1, 0)]
    tables.backfill_hourly_wait(
        spark, write_tables(tmp_path / "1", stop_visits=old_visits), output_dir
    )
    new_visits = [make_visit("new", sent=day * DAY, delay=day) for day in (-2, 0)]
    days = [date(2020, 3, 21), date(2020, 3, 22)]
    tables.backfill_hourly_wait(
        spark, write_tables(tmp_path / "2", stop_visits=new_visits), output_dir, days
    )
    assert collect_sorted_rows(
        spark.table("hourly_wait"), "window_day", "journey_ref"
    ) == [
        (date(2020, 3, 20), "old"),
        (date(2020, 3, 22), "new"),
    ]


def test_merge_reports_changes_once_and_skips_unaffected_days(
    spark, tmp_path, output_dir
):
    existing_delays = {"raised": 10, "filled": None, "lower": 50}
    late_updates = {"raised": 20, "filled": -5, "lower": 40, "new": None}
    rows = [
        make_visit("yesterday", sent=-DAY, delay=1),
        *(
            make_visit(journey, delay=delay)
            for journey, delay in existing_delays.items()
        ),
        *(
            make_visit(journey, delay=delay, arrived_at=at(9000))
            for journey, delay in late_updates.items()
        ),
    ]
    data_dir = write_tables(tmp_path / "data", stop_visits=rows)
    changes_df = tables.merge_hourly_wait(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        changes_df, "journey_ref", "old_delay_s", "delay_s", "change_type"
    ) == [
        ("filled", None, -5, "updated"),
        ("new", None, None, "inserted"),
        ("raised", 10, 20, "updated"),
    ]
    assert tables.merge_hourly_wait(spark, data_dir, output_dir).count() == 0
    merged_df = spark.table("hourly_wait")
    assert any(
        "version=1/window_day=2020-03-21" in path for path in merged_df.inputFiles()
    )
    rebuilt_df = tables.backfill_hourly_wait(spark, data_dir)
    assert collect_sorted_rows(merged_df, *rebuilt_df.columns) == collect_sorted_rows(
        rebuilt_df
    )


def test_merge_passages_is_idempotent(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path / "data",
        stop_visits=[make_visit(None, delay=5), make_visit("kept", delay=5)],
        envelopes=[
            make_envelope(
                make_payload(
                    make_visit(None, delay=9), make_visit("kept"), make_visit("new")
                )
            )
        ],
    )
    results = [tables.merge_passages(spark, data_dir, output_dir) for _ in range(2)]
    assert [
        [
            change_type
            for _, change_type in collect_sorted_rows(df, "journey_ref", "change_type")
        ]
        for df in results
    ] == [
        ["updated", "unchanged", "inserted"],
        ["unchanged"] * 3,
    ]


def test_interrupted_purge_completes_on_rerun(
    spark, tmp_path, output_dir, crash_after_writing
):
    rows = [
        make_visit("finished", sent=-DAY - 1),
        make_visit("on_the_limit", sent=-DAY),
        make_visit("long", "first", sent=-2 * DAY),
        make_visit("long", "last", sent=-2 * DAY, expected_arrival=0),
    ]
    data_dir = write_tables(tmp_path / "data", stop_visits=rows)
    crash_after_writing("passage_history")
    with pytest.raises(InjectedFailure):
        tables.purge_finished_journeys(spark, data_dir, output_dir, at(0))
    for _ in range(2):
        all_passages_df = tables.purge_finished_journeys(
            spark, data_dir, output_dir, at(0)
        )
        assert collect_sorted_rows(all_passages_df, "journey_ref", "stored_in") == [
            ("finished", "history"),
            ("long", "current"),
            ("long", "current"),
            ("on_the_limit", "current"),
        ]


def test_reactivated_journey_is_fully_restored_from_history(
    spark, tmp_path, output_dir
):
    old_visits = [
        make_visit(journey, stop, sent=-2 * DAY)
        for journey in ("back", None)
        for stop in "ab"
    ]
    reactivation_message = make_envelope(
        make_payload(make_visit("back", "a", expected_arrival=-DAY))
    )
    data_dir = write_tables(
        tmp_path / "data", stop_visits=old_visits, envelopes=[reactivation_message]
    )

    def run_purge(now_s: int) -> list[tuple]:
        all_passages_df = tables.purge_finished_journeys(
            spark, data_dir, output_dir, at(now_s)
        )
        return collect_sorted_rows(
            all_passages_df, "journey_ref", "stop_name", "last_active_s", "stored_in"
        )

    assert [row[-1] for row in run_purge(0)] == ["history"] * 4
    tables.merge_passages(spark, data_dir, output_dir)
    null_journey_rows = [(None, stop, T0_S - 2 * DAY, "history") for stop in "AB"]
    for now_s, stored_in in [(0, "current"), (DAY + 1, "history")]:
        assert run_purge(now_s) == null_journey_rows + [
            ("back", stop, T0_S, stored_in) for stop in "AB"
        ]


def import_wait_lines(spark, input_dir, output_dir: str, *lines: str) -> list[tuple]:
    input_dir.mkdir(exist_ok=True)
    (input_dir / "lines.txt").write_text("".join(f"{line}\n" for line in lines))
    return collect_sorted_rows(
        tables.import_unquoted_waits(spark, str(input_dir), output_dir)
    )


def test_each_legacy_line_is_loaded_or_rejected(spark, tmp_path, output_dir, caplog):
    window_bounds = ("2020-03-22 16:00:00", "2020-03-22 17:00:00")
    valid_line = ",".join([*window_bounds, r"\N", "", ' "Gare" ', "END", "-5"])
    # Synthetic bad records: an unquoted comma in a name, the tail of a record split by a
    # newline, and a record with null window bounds and a non-numeric delay.
    malformed_lines = [
        ",".join([*window_bounds, "j1", "s1", "Gare, Nord", "END", "5"]),
        "Nord,END,5",
        "",
    ]
    null_window_line = r"\N,\N,j1,s1,S1,END,late"
    assert import_wait_lines(
        spark,
        tmp_path / "old",
        output_dir,
        valid_line,
        *malformed_lines,
        null_window_line,
        valid_line,
    ) == [
        (None, None, "j1", "s1", "S1", "END", None),
        *[(*window_bounds, None, "", ' "Gare" ', "END", -5)] * 2,
    ]
    assert collect_sorted_rows(spark.table("rejected_wait_lines"), "line") == [
        (s,) for s in sorted(malformed_lines)
    ]
    assert "1 unreadable delays" in caplog.text


def test_import_is_incremental_and_idempotent(spark, tmp_path, output_dir):
    window_bounds = "2020-03-22 16:00:00,2020-03-22 17:00:00"
    first_batch = (
        f"{window_bounds},j1,s,S,E,1",
        f"{window_bounds},j2,s,S,E,2",
        "cut",
        "cut",
    )
    second_batch = f"{window_bounds},j2,s,S,E,3", "torn"
    for lines in (first_batch, second_batch, second_batch):
        loaded_rows = import_wait_lines(spark, tmp_path / "old", output_dir, *lines)
    assert [(row[2], row[-1]) for row in loaded_rows] == [("j1", 1), ("j2", 3)]
    assert collect_sorted_rows(spark.table("rejected_wait_lines"), "line") == [
        ("cut",),
        ("cut",),
        ("torn",),
    ]


def test_each_visit_is_either_valid_or_rejected(spark, odd_dir, output_dir):
    feed_health.validate_visits(spark, odd_dir, output_dir)
    valid_ids = collect_sorted_rows(spark.table("sound_visits"), "visit_id")
    rejected_ids = collect_sorted_rows(spark.table("rejected_visits"), "visit_id")
    source_df = spark.read.parquet(f"{odd_dir}/stop_visits.parquet")
    assert valid_ids and rejected_ids
    assert sorted(valid_ids + rejected_ids) == sorted(
        set(collect_sorted_rows(source_df, "visit_id"))
    )
