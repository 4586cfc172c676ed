"""Tests for train positions, using passage data small enough to verify by hand."""

from __future__ import annotations

import time

import pytest

from tests.support import (
    T0_S,
    assert_same_rows,
    at,
    formatted_plan,
    collect_sorted_rows,
    make_visit,
    make_visits_df,
)
from trackside.rail import dashboards, positions
from trackside.rail.passages import (
    PASSAGE_SNAPSHOT,
    get_latest_predictions,
    aggregate_passages,
)

SEGMENT_COLUMNS = ("stop_a", "stop_b", "progress_pct")


def passages(spark, *calls: tuple, journey: str | None = "j1"):
    """Build passages from (station, arrival, departure) tuples, with times in seconds from T0."""
    rows = [
        (
            journey,
            stop,
            "END",
            *(None if t is None else T0_S + t for t in (departure, arrival)),
        )
        for stop, arrival, departure in calls
    ]
    return spark.createDataFrame(rows, PASSAGE_SNAPSHOT.columns)


@pytest.fixture
def train(spark):
    return passages(spark, ("A", None, 0), ("B", 100, 120), ("C", 200, None))


@pytest.mark.parametrize(
    ("now", "expected"),
    [
        pytest.param(0, [], id="not before it has left"),
        pytest.param(25, [("A", "B", 25.0)], id="under way"),
        pytest.param(
            100, [("A", "C", 50.0)], id="an arrival at this second is not ahead"
        ),
        pytest.param(
            120, [("A", "C", 60.0)], id="a departure at this second is not behind"
        ),
        pytest.param(140, [("B", "C", 25.0)], id="on the next segment"),
        pytest.param(200, [], id="not once it has arrived"),
    ],
)
def test_positions_at_returns_segment_and_progress(train, now, expected):
    assert (
        collect_sorted_rows(positions.positions_at(train, at(now)), *SEGMENT_COLUMNS)
        == expected
    )


def test_tied_stops_fan_out_and_progress_is_summed(spark):
    tied_df = passages(
        spark, ("A", None, 0), (None, None, 0), ("B", 100, None), ("C", 100, None)
    )
    trains_df = tied_df.union(tied_df.replace("j1", "j2")).union(
        tied_df.replace("j1", None)
    )
    progress_df = dashboards.segment_progress(positions.positions_at(trains_df, at(75)))
    assert collect_sorted_rows(progress_df) == [
        ("END", a, b, 150.0, 2) for a in (None, "A") for b in "BC"
    ]


def test_positions_at_defaults_to_current_time(spark):
    now = int(time.time()) - T0_S
    passages_df = passages(spark, ("A", None, now - 3600), ("B", now + 3600, None))
    assert positions.positions_at(passages_df).first().progress_pct == pytest.approx(
        50, abs=2
    )


def test_departure_and_arrival_filters_are_pushed_down(out, train):
    stored_df = out.table(PASSAGE_SNAPSHOT).publish(train)
    plan = formatted_plan(positions.positions_at(stored_df, at(25)))
    assert f"LessThan(departure_s,{T0_S + 25})" in plan
    assert f"GreaterThan(arrival_s,{T0_S + 25})" in plan


def test_replay_matches_positions_at_each_timestamp(train):
    replayed_df = positions.replay_positions(train, range(T0_S, T0_S + 220, 20))
    assert [
        now_s - T0_S for (now_s,) in collect_sorted_rows(replayed_df, "now_s")
    ] == list(range(20, 200, 20))
    for now in (100, 140):
        assert_same_rows(
            replayed_df.where(f"now_s = {T0_S + now}"),
            positions.positions_at(train, at(now)),
        )


def test_point_in_time_positions_exclude_visits_not_yet_ingested(spark):
    rows = [
        make_visit(stop="a", expected_departure=-10),
        make_visit(stop="c", expected_arrival=990),
        make_visit(stop="b", expected_arrival=490, arrived_at=at(100.000001)),
    ]
    as_of_times = range(T0_S, T0_S + 300, 100)
    positions_df = positions.point_in_time_positions(
        make_visits_df(spark, rows), as_of_times
    )
    assert [
        row[1:] for row in collect_sorted_rows(positions_df, "now_s", *SEGMENT_COLUMNS)
    ] == [
        ("A", "C", 1.0),
        ("A", "C", 11.0),
        ("A", "B", 42.0),
    ]


def test_passage_keeps_max_time_when_prediction_moves_earlier(spark):
    visits_df = make_visits_df(
        spark,
        [
            make_visit(sent=0, expected_departure=600, expected_arrival=500),
            make_visit(
                sent=1,
                stop="s2",
                stop_name="S1",
                expected_departure=550,
                expected_arrival=520,
            ),
            make_visit(sent=2, aimed_departure=900),
        ],
    )
    assert collect_sorted_rows(aggregate_passages(visits_df)) == [
        ("j1", "S1", "END", T0_S + 600, T0_S + 520)
    ]
    latest_df = get_latest_predictions(visits_df)
    assert collect_sorted_rows(latest_df) == [
        ("j1", "S1", "END", T0_S + 550, T0_S + 520, 50, 0)
    ]
