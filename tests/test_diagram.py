"""Tests for line diagrams, using synthetic journeys over a known track topology."""

from __future__ import annotations

from tests.support import (
    query_duckdb,
    assert_same_rows,
    at,
    collect_sorted_rows,
    make_visit,
    make_visits_df,
    write_tables,
)
from trackside.plans.network import infer_line_diagram, positions_on_diagram
from trackside.rail.diagram import build_line_diagrams, place_trains
from trackside.sources.inputs import Inputs

# Seconds from the origin. The track is a-b-c, and forks at c to d-e and to x.
STOP_OFFSETS = {"a": 0, "b": 100, "c": 300, "d": 400, "e": 550, "x": 420, "lone": 0}


def make_journey(
    journey_ref: str, stops: list[str], line_ref: str | None = "l1"
) -> list[dict]:
    times = [abs(STOP_OFFSETS[stop] - STOP_OFFSETS[stops[0]]) for stop in stops]
    return [
        make_visit(
            journey_ref,
            stop,
            call_order=i,
            aimed_arrival=time,
            aimed_departure=time,
            line_ref=line_ref,
        )
        for i, (stop, time) in enumerate(zip(stops, times, strict=True))
    ]


def test_infers_one_topology_from_express_short_turn_and_reverse_routes(spark):
    routes = ["abcde", "ace", "abc", "edcba", "xcba", "ade"]
    rows = [row for route in routes for row in make_journey(route, list(route))]
    rows += make_journey("other line", ["lone"], "l2") + make_journey(
        "no line", ["e", "x"], None
    )
    columns = (
        "line_ref",
        "stop_ref",
        "stop_order",
        "previous_stop",
        "offset_s",
        "section",
    )
    assert collect_sorted_rows(
        build_line_diagrams(make_visits_df(spark, rows)), *columns, "terminus"
    ) == [
        ("l1", "a", 1, None, 0, "trunk", "e"),
        ("l1", "b", 2, "a", 100, "trunk", "e"),
        ("l1", "c", 3, "b", 300, "trunk", "e"),
        ("l1", "d", 4, "c", 400, "branch", "e"),
        ("l1", "e", 5, "d", 550, "branch", "e"),
        ("l1", "x", 4, "c", 420, "branch", "x"),
        ("l2", "lone", 1, None, 0, "trunk", "lone"),
    ]


def test_positions_are_interpolated_between_stops_on_outer_branch(spark):
    diagram_rows = [
        ("l1", stop, "a", STOP_OFFSETS[stop], "x" if stop == "x" else "e")
        for stop in "abcdex"
    ]
    diagrams_df = spark.createDataFrame(
        [*diagram_rows, ("l1", "lone", "lone", 0, "lone")],
        "line_ref string, stop_ref string, origin_stop string, offset_s bigint, terminus string",
    )
    segments = {
        "out": ("b", "c"),
        "back": ("x", "c"),
        "astray": ("a", "lone"),
        "lost": (None, "a"),
    }
    rows = [
        make_visit(journey, from_stop, expected_departure=0)
        for journey, (from_stop, _) in segments.items()
    ]
    rows += [
        make_visit(journey, to_stop, expected_arrival=100)
        for journey, (_, to_stop) in segments.items()
    ]
    positions_df = place_trains(make_visits_df(spark, rows * 2), diagrams_df, at(25))
    assert collect_sorted_rows(
        positions_df, "journey_ref", "terminus", "is_outbound", "offset_s"
    ) == [
        ("astray", "e", None, None),
        ("back", "x", False, 390.0),
        ("lost", None, None, None),
        ("out", "e", True, 150.0),
    ]


def test_train_with_tied_times_appears_once_on_stored_diagram(
    spark, tmp_path, output_dir
):
    times = [{"expected_departure": 0}] * 2 + [{"expected_arrival": 100}] * 2
    rows = [
        make_visit(stop=stop, call_order=n, **times[n]) for n, stop in enumerate("dcba")
    ]
    infer_line_diagram(
        spark, write_tables(tmp_path / "archive", stop_visits=rows), output_dir
    )
    today_dir = write_tables(
        tmp_path / "today", stop_visits=rows[1:] + [rows[0] | {"stop_ref": "z"}]
    )
    positions_df = positions_on_diagram(spark, today_dir, output_dir, at(50))
    assert collect_sorted_rows(positions_df, "origin_stop", "stop_a", "stop_b") == [
        ("d", "c", "b")
    ]


def test_edge_case_journeys_produce_one_tree_per_connected_component(spark, odd_dir):
    diagrams = build_line_diagrams(Inputs(spark, odd_dir).visits()).toArrow()
    from_clause = "FROM calls WHERE line_ref IS NOT NULL AND call_order IS NOT NULL"
    expected_stops = query_duckdb(
        odd_dir, f"SELECT DISTINCT line_ref, stop_ref {from_clause}"
    )
    assert_same_rows(diagrams.select(expected_stops.column_names), expected_stops)
    nodes = {(row["line_ref"], row["stop_ref"]): row for row in diagrams.to_pylist()}
    for (line, stop), node in nodes.items():
        if node["previous_stop"] is None:
            assert (node["origin_stop"], node["stop_order"], node["offset_s"]) == (
                stop,
                1,
                0,
            )
        else:
            parent = nodes[line, node["previous_stop"]]
            assert parent["origin_stop"] == node["origin_stop"]
            assert parent["stop_order"] == node["stop_order"] - 1
            assert parent["offset_s"] < node["offset_s"]
