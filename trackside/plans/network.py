"""Jobs that analyze the network topology derived from observed journeys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackside.plans.moments import PEAK_HOUR, REPORT_TIME
from trackside.rail import diagram, network
from trackside.sources.inputs import Inputs
from trackside.sources.workspace import Workspace


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop graph."""
    return network.find_stop_components(Inputs(spark, data_dir).visits())


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest scheduled running time from the busiest stop to each reachable stop."""
    return network.shortest_timetabled_times(Inputs(spark, data_dir).visits())


def earliest_arrivals(
    spark: SparkSession, data_dir: str, now: datetime | None = PEAK_HOUR
) -> DataFrame:
    """Find each stop's earliest arrival, including delays, leaving the busiest stop at ``now``."""
    return network.earliest_live_arrivals(Inputs(spark, data_dir).visits(), now)


def stop_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stop's centrality by how much of the network's traffic passes through it."""
    return network.centrality(Inputs(spark, data_dir).visits())


def infer_line_diagram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each line's trunk, branches and stop order for plotting train positions."""
    table = Workspace(spark, output_dir).table(diagram.LINE_DIAGRAMS)
    return table.publish(diagram.build_line_diagrams(Inputs(spark, data_dir).visits()))


def positions_on_diagram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = REPORT_TIME,
) -> DataFrame:
    """Return each train's position on its line diagram at ``now`` (the current time if None).

    Uses the diagrams published in the output directory, or infers them if there are none.
    """
    visits = Inputs(spark, data_dir).visits()
    workspace = Workspace(spark, output_dir)
    diagrams = workspace.filled(
        diagram.LINE_DIAGRAMS, lambda: diagram.build_line_diagrams(visits)
    )
    return diagram.place_trains(visits, diagrams.read(), now)
