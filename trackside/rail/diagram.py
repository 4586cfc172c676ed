"""Build line diagrams (trunk, branches and stop order) from journey data alone.

Journeys run in both directions, skip stops, terminate early and have gaps, so a line's topology is
inferred from the legs of all its journeys. Shortest paths are computed from the stop where most
journeys start, with *squared* running times as edge weights. Squaring makes two short links cheaper
than the express link that bypasses their middle stop, so the paths follow the track and form a tree.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.operators.graph import propagate_min_labels
from trackside.operators.histogram import count_where, histogram, quantile
from trackside.operators.keyed import null_safe_lookup
from trackside.rail.passages import aggregate_passages
from trackside.rail.positions import positions_at
from trackside.rail.visits import get_latest_calls, build_legs
from trackside.scratch import materialize
from trackside.sources.layout import TableSpec

LINE_DIAGRAMS = TableSpec(
    "line_diagrams",
    """line_ref string, stop_ref string, origin_stop string, stop_order int, previous_stop string,
    offset_s bigint, section string, terminus string, n_calls bigint""",
)

# Default running time for links with no timetabled time. Set high so timed links are preferred.
UNTIMED_LINK_S = 900


def _build_links(visits: DataFrame) -> DataFrame:
    """Aggregate legs into directed links per line, with their median running time.

    ``source`` is null for a journey's first call on a line.
    """
    calls = (
        get_latest_calls(visits)
        .where("line_ref IS NOT NULL")
        .selectExpr("*", "line_ref AS from_line")
    )
    legs = build_legs(
        calls,
        visits,
        ["from_line", "aimed_departure_s"],
        ["line_ref", "aimed_arrival_s"],
    ).selectExpr(
        "IF(from_line = line_ref, struct(line_ref, from_stop AS stop_ref), NULL) AS source",
        "struct(line_ref, to_stop AS stop_ref) AS target",
        "nullif(greatest(aimed_arrival_s - aimed_departure_s, 0), 0) AS run_s",
    )
    return histogram(legs, ["source", "target"], "run_s").agg(
        F.coalesce(quantile("run_s", 50), F.lit(UNTIMED_LINK_S)).alias("run_s"),
        count_where().alias("n_calls"),
    )


def _extend_label(label: Column) -> Column:
    return F.struct(
        label["origin"].alias("origin"),
        (label["cost"] + F.pow("run_s", 2)).alias("cost"),
        (label["offset_s"] + F.col("run_s")).alias("offset_s"),
        F.array_append(label["path"], F.col("target.stop_ref")).alias("path"),
    )


def _build_shortest_path_trees(links: DataFrame) -> DataFrame:
    """Return each stop's shortest path from the origin of its connected component on the line.

    Every stop is initialized as its own origin. Labels compare by origin first, so the origin with
    the most journey starts propagates to all reachable stops in the iterations that find the paths.
    """
    stops = links.groupBy(F.col("target").alias("node")).agg(
        F.sum("n_calls").alias("n_calls"),
        F.expr("sum(IF(source IS NULL, n_calls, 0)) AS n_starts"),
    )
    origins = stops.selectExpr(
        "node",
        """struct(struct(-n_starts AS rank, node.stop_ref) AS origin, 0D AS cost, 0L AS offset_s,
            array(node.stop_ref) AS path) AS label""",
    )
    bidirectional_edges = links.where("source IS NOT NULL").selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "run_s"
    )
    shortest_paths = propagate_min_labels(
        origins, bidirectional_edges, _extend_label
    ).join(stops, "node")
    return shortest_paths.selectExpr(
        "node.*", "label.offset_s", "label.path", "n_calls"
    )


def build_line_diagrams(visits: DataFrame) -> DataFrame:
    """Return one row per line and stop, with the attributes needed to draw the diagram.

    ``stop_order`` and ``offset_s`` give the position relative to ``origin_stop``, in stops and in
    running time. ``previous_stop`` is the stop's parent in the tree. ``section`` is 'trunk' up to
    and including the first junction and 'branch' after it. ``terminus`` identifies the stop's
    branch by its busiest downstream terminus.
    """
    tree = _build_shortest_path_trees(materialize(_build_links(visits))).selectExpr(
        "*", "path[0] AS origin_stop", "try_element_at(path, -2) AS previous_stop"
    )
    parent_stops = tree.selectExpr("line_ref", "previous_stop AS stop_ref")
    leaf_stops = tree.join(parent_stops, ["line_ref", "stop_ref"], "left_anti")
    downstream_termini = (
        leaf_stops.selectExpr(
            "line_ref", "stop_ref AS terminus", "n_calls", "explode(path) AS stop_ref"
        )
        .groupBy("line_ref", "stop_ref")
        .agg(
            F.expr("min(struct(-n_calls, terminus)).terminus AS terminus"),
            F.count("*").alias("n_ends_beyond"),
        )
    )
    leaf_counts = downstream_termini.selectExpr(
        "line_ref", "stop_ref AS origin_stop", "n_ends_beyond AS n_ends"
    )
    stops_with_terminus = tree.join(downstream_termini, ["line_ref", "stop_ref"])
    return null_safe_lookup(
        stops_with_terminus, leaf_counts, ["line_ref", "origin_stop"]
    ).selectExpr(
        "line_ref",
        "stop_ref",
        "origin_stop",
        "size(path) AS stop_order",
        "previous_stop",
        "offset_s",
        "IF(n_ends_beyond = n_ends, 'trunk', 'branch') AS section",
        "terminus",
        "n_calls",
    )


def place_trains(
    visits: DataFrame, diagrams: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Locate each train running at ``now`` on the stored ``line_diagrams``.

    ``offset_s`` is interpolated between the train's two stops, on the branch of the stop further
    from the origin. It is null if the stops are not on the same diagram. Ties on time are broken
    by route order (last stop departed, first stop ahead), so each train has one row.
    """
    # Diagrams are keyed by stop and line, so substitute those for stop name and destination.
    rekeyed_visits = visits.withColumns(
        {"stop_name": F.col("stop_ref"), "destination": F.col("line_ref")}
    )
    passages = materialize(
        aggregate_passages(rekeyed_visits, F.max("call_order").alias("call_order"))
    )
    trains = positions_at(
        passages, now, ["call_order", "stop_name", "destination"]
    ).selectExpr(
        "destination AS line_ref", "journey_ref", "stop_a", "stop_b", "progress_pct"
    )
    for endpoint in ("a", "b"):
        position_expr = f"struct(origin_stop, offset_s, terminus) AS {endpoint}"
        stops = diagrams.selectExpr(
            "line_ref", f"stop_ref AS stop_{endpoint}", position_expr
        )
        trains = null_safe_lookup(
            trains, stops, ["line_ref", f"stop_{endpoint}"], "left"
        )
    return trains.withColumn(
        "b", F.expr("IF(a.origin_stop = b.origin_stop, b, NULL)")
    ).selectExpr(
        "line_ref",
        "journey_ref",
        "stop_a",
        "stop_b",
        "a.origin_stop",
        "greatest(a, b).terminus AS terminus",
        "b.offset_s > a.offset_s AS is_outbound",
        "a.offset_s + (b.offset_s - a.offset_s) * progress_pct / 100 AS offset_s",
    )
