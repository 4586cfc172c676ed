"""Graph analysis of the rail network inferred from journeys: stops are nodes, legs are edges."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import to_epoch_seconds
from trackside.operators.graph import (
    connected_components,
    propagate_min_labels,
    page_rank,
)
from trackside.operators.keyed import null_safe_lookup
from trackside.rail.visits import CALL_KEY, get_latest_calls, is_cancelled, build_legs
from trackside.scratch import materialize

_EDGE_COLUMNS = ("from_stop AS source", "to_stop AS target")


def find_stop_components(visits: DataFrame) -> DataFrame:
    """Return each stop with its connected component's ID (the minimum ``stop_ref``) and size.

    Linking each stop to its journey's minimum ``stop_ref`` gives the same connectivity as using
    the legs, but needs no sort and produces much shorter paths.
    """
    calls = get_latest_calls(visits).where("call_order IS NOT NULL").select(*CALL_KEY)
    min_stops = calls.groupBy("journey_ref").agg(F.min("stop_ref").alias("target"))
    edges = null_safe_lookup(calls, min_stops, ["journey_ref"]).selectExpr(
        "stop_ref AS source", "target"
    )
    stops = connected_components(edges).withColumnRenamed("node", "stop_ref")
    component_sizes = stops.groupBy("component").agg(F.count("*").alias("n_stops"))
    return null_safe_lookup(stops, component_sizes, ["component"])


def _search_from_busiest_stop(
    legs: DataFrame, initial_label: Column, extend_label: Callable[[Column], Column]
) -> DataFrame:
    """Run ``propagate_min_labels`` from the stop with the most calls.

    Only legs with a non-null ``ride`` are traversed.
    """
    edges = materialize(
        legs.groupBy("source", "target", "ride").agg(F.count("*").alias("n_calls"))
    )
    busiest_stop = (
        edges.groupBy("target")
        .agg(F.sum("n_calls").alias("n_calls"))
        .orderBy(F.desc("n_calls"), "target")
        .limit(1)
    )
    origin = busiest_stop.select(
        F.col("target").alias("node"), initial_label.alias("label")
    )
    return propagate_min_labels(
        origin, edges.where("ride IS NOT NULL").drop("n_calls"), extend_label
    )


def shortest_timetabled_times(visits: DataFrame) -> DataFrame:
    """Return the shortest timetabled time from the busiest stop to each stop, excluding waits."""
    legs = build_legs(
        get_latest_calls(visits), visits, ["aimed_departure_s"], ["aimed_arrival_s"]
    ).selectExpr(
        *_EDGE_COLUMNS,
        "nullif(greatest(aimed_arrival_s - aimed_departure_s, 0), 0) AS ride",
    )

    def extend_label(label: Column) -> Column:
        return F.struct(
            (label["travel_s"] + F.col("ride")).alias("travel_s"),
            (label["n_legs"] + 1).alias("n_legs"),
        )

    reachable_stops = _search_from_busiest_stop(
        legs, F.expr("struct(0L AS travel_s, 0L AS n_legs)"), extend_label
    )
    return reachable_stops.selectExpr("node AS stop_ref", "label.*")


def earliest_live_arrivals(
    visits: DataFrame, depart_at: datetime | None = None
) -> DataFrame:
    """Return the earliest arrival at each stop, starting from the busiest stop at ``depart_at``.

    Uses expected times, falling back to timetabled times. Cancelled calls are skipped.
    """
    start_s = to_epoch_seconds(depart_at)
    calls = get_latest_calls(visits).where(~is_cancelled())
    calls = calls.withColumns(
        {
            "leaves_s": F.coalesce("departure_s", "aimed_departure_s"),
            "ends_s": F.coalesce("arrival_s", "aimed_arrival_s"),
        }
    )
    is_usable_expr = f"ends_s > leaves_s AND leaves_s >= {start_s}"
    legs = build_legs(calls, visits, ["leaves_s"], ["ends_s"]).selectExpr(
        *_EDGE_COLUMNS, f"IF({is_usable_expr}, struct(leaves_s, ends_s), NULL) AS ride"
    )
    reachable_stops = _search_from_busiest_stop(
        legs,
        F.lit(start_s).cast("bigint"),
        lambda arrival_s: F.when(
            F.col("ride.leaves_s") >= arrival_s, F.col("ride.ends_s")
        ),
    )
    return reachable_stops.selectExpr(
        "node AS stop_ref", "label AS arrival_s", f"label - {start_s} AS travel_s"
    )


def centrality(
    visits: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each stop's PageRank, with edges weighted by train count."""
    legs = (
        build_legs(get_latest_calls(visits), visits)
        .where("from_stop IS NOT NULL")
        .selectExpr(*_EDGE_COLUMNS)
    )
    edges = legs.groupBy("source", "target").agg(F.count("*").alias("weight"))
    return page_rank(edges, n_iterations, damping).withColumnRenamed("node", "stop_ref")
