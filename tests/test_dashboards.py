"""Tests for the delay dashboards, using a dataset small enough to verify by hand."""

from __future__ import annotations

import pytest

from tests.support import (
    T0,
    at,
    formatted_plan,
    collect_sorted_rows,
    make_visit,
    write_tables,
)
from trackside.plans import dashboards

HOUR_16 = "2020-03-22 16:00:00"
HOUR_17 = "2020-03-22 17:00:00"


@pytest.fixture(scope="module")
def two_hours(tmp_path_factory) -> str:
    rows = [
        *(
            make_visit("often_polled", "a", sent, delay)
            for sent, delay in [(0, 0), (1, 0), (2, 100)]
        ),
        make_visit("early", "a", 3599.999999, -40),
        make_visit("unpredicted", "a", 5),
        make_visit("j1", "b", 0, 200),
        make_visit("j1", "a", 3600, 900),
        make_visit("j1", "b", 3600, 10),
        make_visit("j1", None, 3600, 500),
        make_visit("j1", "c", 3600),
    ]
    return write_tables(tmp_path_factory.mktemp("two_hours"), stop_visits=rows)


def test_hourly_mean_uses_max_delay_per_train(spark, two_hours):
    dashboard_df = dashboards.hourly_wait_dashboard(spark, two_hours, hours=[T0])
    assert collect_sorted_rows(dashboard_df) == [
        (HOUR_16, pytest.approx((100 - 40 + 200) / 3), 4, 3)
    ]


def test_station_rank_is_constant_across_hours(spark, two_hours):
    assert collect_sorted_rows(dashboards.station_wait_dashboard(spark, two_hours)) == [
        (None, HOUR_17, 500.0, 1, 4),
        ("A", HOUR_16, 30.0, 3, 2),
        ("A", HOUR_17, 900.0, 1, 2),
        ("B", HOUR_16, 200.0, 1, 1),
        ("B", HOUR_17, 10.0, 1, 1),
        ("C", HOUR_17, None, 1, 3),
    ]


def test_ordering_hour_can_be_outside_selected_hours(spark, two_hours):
    dashboard_df = dashboards.station_wait_dashboard(
        spark, two_hours, hours=[T0], ordering_hour=at(3600)
    )
    assert collect_sorted_rows(
        dashboard_df, "stop_name", "window_start", "station_rank"
    ) == [
        ("A", HOUR_16, 1),
        ("B", HOUR_16, 3),
    ]


def test_matrix_pivots_selected_hours_and_pushes_down_filter(spark, two_hours):
    matrix_df = dashboards.station_hour_matrix(spark, two_hours, hours=[at(-86400), T0])
    assert matrix_df.columns == [
        "stop_name",
        "avg_20200321_16",
        "avg_20200322_16",
        "n_records",
    ]
    assert collect_sorted_rows(matrix_df) == [
        ("A", None, 30.0, 3),
        ("B", None, 200.0, 1),
    ]
    plan = formatted_plan(matrix_df)
    assert "GreaterThanOrEqual(ingest_ts," in plan
    assert "journey_note" not in plan
