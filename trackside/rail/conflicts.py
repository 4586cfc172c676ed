"""Detect conflicts between trains in the latest known arrival and departure times.

A conflict indicates either a delay that the source has not yet reported or a wrong prediction.
To avoid pairwise comparisons, the trains on each platform or segment are scanned once in time
order, tracking the preceding train with the latest end time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.operators.keyed import filter_without_pushdown
from trackside.operators.ordered import max_before, build_ordered_groups
from trackside.rail.visits import get_latest_calls, is_cancelled, build_legs
from trackside.scratch import materialize


def find_platform_conflicts(visits: DataFrame) -> DataFrame:
    """Find calls arriving at an occupied platform. ``blocked_s`` is the time until it is free."""
    platform_key = ("stop_ref", "platform")
    calls = get_latest_calls(visits).where(~is_cancelled()).where("platform <> ''")
    dwells = filter_without_pushdown(calls, "arrival_s < departure_s").select(
        *platform_key, "journey_ref", "arrival_s", "departure_s"
    )
    scanned = build_ordered_groups(
        dwells, platform_key, ["arrival_s", "journey_ref"], sized_by=visits
    ).look_back(last_to_leave=max_before(F.struct("departure_s", "journey_ref")))
    return scanned.rows.where("last_to_leave.departure_s > arrival_s").selectExpr(
        *platform_key,
        "journey_ref",
        "arrival_s",
        "last_to_leave.journey_ref AS blocking_journey_ref",
        "last_to_leave.departure_s - arrival_s AS blocked_s",
    )


def find_overtakes(visits: DataFrame) -> DataFrame:
    """Find legs that depart after another on the same segment but arrive ``lead_s`` before it."""
    segment_key = ("from_stop", "to_stop")
    legs = build_legs(
        get_latest_calls(visits).where(~is_cancelled()),
        visits,
        ["departure_s"],
        ["arrival_s"],
    )
    valid_legs = materialize(legs.where("departure_s < arrival_s"))
    scanned = build_ordered_groups(
        valid_legs, segment_key, ["departure_s", "arrival_s", "journey_ref"]
    ).look_back(last_to_arrive=max_before(F.struct("arrival_s", "journey_ref")))
    return scanned.rows.where("last_to_arrive.arrival_s > arrival_s").selectExpr(
        *segment_key,
        "journey_ref",
        "departure_s",
        "last_to_arrive.journey_ref AS overtaken_journey_ref",
        "last_to_arrive.arrival_s - arrival_s AS lead_s",
    )
