"""From nested stop-monitoring messages to flat rows.

A payload is ``{"data": [response, ...]}``. A response holds deliveries, and a delivery holds
visits. Everything here works on batches and on streams alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructType,
)

from trackside.functions.documents import count_json_leaves, parse_json_object
from trackside.functions.times import parse_feed_seconds
from trackside.operators.keyed import (
    first_per_key,
    repartition_for_dedup,
    filter_without_pushdown,
)
from trackside.rail.visits import TIME_COLUMNS
from trackside.sources.layout import TableSpec
from trackside.sources.templates import iter_leaf_fields

# Member paths of the SIRI stop-monitoring format; [] marks a list.
_DELIVERIES = "Siri.ServiceDelivery.StopMonitoringDelivery"
_VISITS = "MonitoredStopVisit"
_JOURNEY = "MonitoredVehicleJourney"
_CALL = f"{_JOURNEY}.MonitoredCall"
VISIT_PATHS = {
    "line_ref": f"{_JOURNEY}.LineRef.value",
    "operator_ref": f"{_JOURNEY}.OperatorRef.value",
    "journey_ref": f"{_JOURNEY}.FramedVehicleJourneyRef.DatedVehicleJourneyRef",
    "train_number": f"{_JOURNEY}.TrainNumbers.TrainNumberRef[].value",
    "journey_note": f"{_JOURNEY}.JourneyNote[].value",
    "stop_ref": "MonitoringRef.value",
    "stop_name": f"{_CALL}.StopPointName[].value",
    "destination_ref": f"{_JOURNEY}.DestinationRef.value",
    "destination": f"{_CALL}.DestinationDisplay[].value",
    "call_order": f"{_CALL}.Order",
    "aimed_arrival": f"{_CALL}.AimedArrivalTime",
    "expected_arrival": f"{_CALL}.ExpectedArrivalTime",
    "aimed_departure": f"{_CALL}.AimedDepartureTime",
    "expected_departure": f"{_CALL}.ExpectedDepartureTime",
    "arrival_status": f"{_CALL}.ArrivalStatus",
    "platform": f"{_CALL}.ArrivalPlatformName.value",
    "vehicle_at_stop": f"{_CALL}.VehicleAtStop",
    "recorded_at": "RecordedAtTime",
}
_NON_STRING_TYPES = {"call_order": LongType(), "vehicle_at_stop": BooleanType()}

# The fields that the consumer needs. The parser skips all others without building them.
CONSUMED_FIELDS = (
    "journey_ref",
    "stop_ref",
    "stop_name",
    "destination",
    "aimed_departure",
    "expected_arrival",
    "expected_departure",
)

VISIT_DETAIL_KEY = ("message_id", "response_no", "delivery_no", "visit_no")

QUARANTINE = TableSpec(
    "quarantined_messages",
    """message_id bigint, feed string, ingest_ts timestamp, reason string, n_bytes bigint,
    payload string""",
)
QUARANTINE_COUNTS = TableSpec("quarantine_counts", "reason string, n_messages bigint")


def _build_nested_type(leaves: Mapping[str, DataType]) -> DataType:
    """The type that has the given leaves at the given dotted paths."""
    if "" in leaves:
        return leaves[""]
    members = defaultdict(dict)
    for path, leaf in leaves.items():
        name, _, rest = path.partition(".")
        members[name][rest] = leaf
    struct = StructType()
    for name, below in members.items():
        inner = _build_nested_type(below)
        struct.add(
            name.removesuffix("[]"), ArrayType(inner) if name.endswith("[]") else inner
        )
    return struct


def _schema(prefix: str, fields: tuple[str, ...]) -> StructType:
    visit = f"{prefix}{_DELIVERIES}[].{_VISITS}[]"
    return _build_nested_type(
        {
            f"{visit}.{VISIT_PATHS[f]}": _NON_STRING_TYPES.get(f, StringType())
            for f in fields
        }
    )


MESSAGE_SCHEMA = _schema("data[].", CONSUMED_FIELDS)
_DETAILED_SCHEMA = _schema("data[].", tuple(VISIT_PATHS))
_RESPONSE_SCHEMA = _schema("", ("stop_ref",))


def _parent_array_path(field: str) -> str:
    """The path of the list whose entries hold ``field``."""
    return VISIT_PATHS[field].partition("[]")[0]


def _flatten_visits_sql(responses: str) -> str:
    """SQL for all visits in a list of responses. One null list would make ``flatten`` null."""
    deliveries = f"flatten(array_compact({responses}.{_DELIVERIES}))"
    return f"array_compact(flatten(array_compact({deliveries}.{_VISITS})))"


def _has_visit_field(schema: StructType, member: str) -> bool:
    """Whether the visits of a message schema have a member, as a leaf or as a list."""
    path = f"data[].{_DELIVERIES}[].{_VISITS}[].{member}"
    return any(
        leaf == path or leaf.startswith(f"{path}[]")
        for leaf, _ in iter_leaf_fields(schema)
    )


def find_missing_fields(schema: StructType) -> list[str]:
    """The ``CONSUMED`` fields that a message schema does not have."""
    return [
        field
        for field in CONSUMED_FIELDS
        if not _has_visit_field(schema, VISIT_PATHS[field])
    ]


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """One of the rows that share a ``message_id``; they are redeliveries and alike."""
    return first_per_key(
        repartition_for_dedup(messages, "message_id"), ["message_id"], ["ingest_ts"]
    )


def parse_visits(messages: DataFrame, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """One row per visit, stop name and destination, with its message's other columns.

    A payload that is not a JSON object gives no rows, nor does a missing or empty list. ``schema``
    may be one inferred from a template. Only its ``CONSUMED`` fields are built, and a member that
    it lacks counts as absent from every message.
    """
    kept = [name for name in messages.columns if name != "payload"]
    listed = ("stop_name", "destination")
    lacking = find_missing_fields(schema)
    has_lists = all(
        _has_visit_field(schema, _parent_array_path(field)) for field in listed
    )
    payload = F.col("payload") if has_lists else F.lit(None).cast("string")
    narrowed = _schema(
        "data[].", tuple(f for f in CONSUMED_FIELDS if f in listed or f not in lacking)
    )
    # An outer explode, because for an inner one the optimizer adds a filter that parses again.
    responses = F.explode_outer(parse_json_object(payload, narrowed)["data"])
    rows = (
        messages.select(*kept, responses.alias("response"))
        .selectExpr(*kept, f"explode(response.{_DELIVERIES}) AS delivery")
        .selectExpr(*kept, f"explode(delivery.{_VISITS}) AS visit")
    )
    for field in listed:
        rows = rows.withColumn(
            field, F.explode(f"visit.{_parent_array_path(field)}.value")
        )
    values = {
        f: f if f in listed else f"visit.{VISIT_PATHS[f]}" for f in CONSUMED_FIELDS
    }
    values |= dict.fromkeys(lacking, "string(NULL)")
    return rows.selectExpr(
        *kept, *(f"{value} AS {field}" for field, value in values.items())
    )


def parse_visit_details(messages: DataFrame) -> DataFrame:
    """One typed row per visit object, with every known field and its place in the message.

    Of a list the first entry is taken, so a visit neither multiplies nor vanishes.
    """
    responses = F.posexplode_outer(
        parse_json_object(F.col("payload"), _DETAILED_SCHEMA)["data"]
    )
    fields = [
        (
            f"get(visit.{_parent_array_path(field)}, 0).value AS {field}"
            if "[]" in path
            else f"visit.{path} AS {field}"
        )
        for field, path in VISIT_PATHS.items()
    ]
    places = [f"{place} + 1 AS {place}" for place in VISIT_DETAIL_KEY[1:]]
    return (
        messages.select(
            "message_id", "ingest_ts", responses.alias("response_no", "response")
        )
        .selectExpr(
            "*", f"posexplode(response.{_DELIVERIES}) AS (delivery_no, delivery)"
        )
        .selectExpr("*", f"posexplode(delivery.{_VISITS}) AS (visit_no, visit)")
        .where("visit IS NOT NULL")
        .selectExpr("message_id", *places, "ingest_ts", *fields)
        .withColumns(
            {
                t: F.timestamp_seconds(parse_feed_seconds(t))
                for t in TIME_COLUMNS.values()
            }
        )
    )


def with_visit_count(responses: DataFrame, body: Column) -> DataFrame:
    """Add ``n_visits``: the visit objects in one response, null if it is not a JSON object."""
    count = (
        f"IF(_response IS NULL, NULL, size({_flatten_visits_sql('array(_response)')}))"
    )
    parsed = responses.withColumn(
        "_response", parse_json_object(body, _RESPONSE_SCHEMA)
    )
    return parsed.withColumn("n_visits", F.expr(count)).drop("_response")


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """The messages for which ``visit_rows`` gives nothing, each once and with the reason."""
    named = f"size(v.{_parent_array_path('stop_name')}) > 0 AND size(v.{_parent_array_path('destination')}) > 0"
    reason = rf"""CASE
        WHEN payload IS NULL OR (parsed IS NULL AND btrim(payload, ' \t\r\n') = '') THEN 'blank'
        WHEN parsed IS NULL THEN 'malformed'
        WHEN parsed.data IS NULL THEN 'no_data'
        WHEN size(parsed.data) = 0 THEN 'empty_data'
        WHEN size(visits) = 0 THEN 'no_visits'
        WHEN exists(visits, v -> {named}) IS NOT TRUE THEN 'no_names'
    END"""
    judged = (
        messages.withColumn(
            "parsed", parse_json_object(F.col("payload"), MESSAGE_SCHEMA)
        )
        .withColumn("visits", F.expr(_flatten_visits_sql("parsed.data")))
        .withColumn("reason", F.expr(reason))
        .select("message_id", "feed", "ingest_ts", "reason", "payload")
    )
    lost = filter_without_pushdown(judged, "reason IS NOT NULL").distinct()
    return lost.withColumn("n_bytes", F.octet_length("payload").cast("bigint"))


def find_unknown_fields(messages: DataFrame, templates: DataFrame) -> DataFrame:
    """The leaf paths in payloads that no template ``document`` has, with how often and when."""
    known = templates.select(
        F.explode(count_json_leaves(F.col("document"))).alias("path", "n_leaves")
    )
    found = messages.select(
        "message_id",
        "ingest_ts",
        F.explode(count_json_leaves(F.col("payload"))).alias("path", "n_leaves"),
    )
    # Copies are removed after counting, so that counts are shuffled and payloads are not.
    paths = (
        found.distinct()
        .groupBy("path")
        .agg(
            F.sum("n_leaves").alias("n_values"),
            F.count("*").alias("n_messages"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
    )
    return paths.join(known, "path", "left_anti")
