"""Tests for time and JSON column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta, timezone
from random import Random

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.odd_data import INVALID_TIMESTAMPS, INVALID_PAYLOADS
from tests.support import T0_S, format_feed_time
from trackside.functions import times
from trackside.functions.documents import (
    is_json_object,
    count_json_leaves,
    parse_json_object,
)


def evaluate(
    spark, expression: Column, values: list, data_type: str = "string"
) -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [value for _, value in sorted(df.select("place", expression).collect())]


def test_feed_timestamps_parse_to_whole_epoch_seconds(spark):
    expected = {
        "2020-03-22T16:00:00.000Z": T0_S,
        "2020-03-22T16:00:00.999Z": T0_S,
        "2020-02-29T23:59:59.000Z": 1583020799,
        "1969-12-31T23:59:59.500Z": -1,
    }
    rng = Random(1)
    for offset in (rng.randint(-(10**10), 10**11) for _ in range(500)):
        expected[format_feed_time(offset)] = T0_S + offset
    assert evaluate(spark, times.parse_feed_seconds("value"), list(expected)) == list(
        expected.values()
    )


def test_invalid_timestamps_parse_to_null(spark):
    timestamps = [
        *INVALID_TIMESTAMPS,
        "2021-02-29T00:00:00.000Z",
        "2020-13-01T00:00:00.000Z",
        None,
    ]
    assert evaluate(spark, times.parse_feed_seconds("value"), timestamps) == [
        None
    ] * len(timestamps)


def test_time_functions_use_utc_before_and_after_epoch(spark):
    epoch_s = F.col("value")
    time_fields = F.struct(
        times.format_utc_timestamp(epoch_s),
        times.to_utc_date(epoch_s),
        times.utc_hour_of_day(epoch_s),
        times.floor_to(epoch_s, 60),
        times.ceil_to(epoch_s, 60),
    )
    assert [
        tuple(row) for row in evaluate(spark, time_fields, [-1, 0, 86399], "bigint")
    ] == [
        ("1969-12-31 23:59:59", date(1969, 12, 31), 23, -60, 0),
        ("1970-01-01 00:00:00", date(1970, 1, 1), 0, 0, 0),
        ("1970-01-01 23:59:59", date(1970, 1, 1), 23, 86340, 86400),
    ]


def test_naive_datetime_is_treated_as_utc():
    utc_plus_one = timezone(timedelta(hours=1))
    assert (
        times.to_epoch_seconds(datetime(2020, 3, 22, 16, microsecond=999_999)) == T0_S
    )
    assert times.format_window_label(
        datetime(2020, 3, 22, 17, tzinfo=utc_plus_one)
    ).endswith("16:00:00")
    assert abs(times.to_epoch_seconds() - datetime.now(UTC).timestamp()) < 60


def parses_as_object(text: str | None) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text or "", parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_json_validation_matches_strict_parser_on_fuzzed_input(spark):
    rng = Random(2)
    valid_json = json.dumps(
        {"a": [1, -2.5e3, None, True], "b": {"c": 'x"\\é\n'}, "d": []}
    )
    payloads = [
        *INVALID_PAYLOADS,
        valid_json,
        "{}",
        "{} {}",
        '{"a":NaN}',
        '{},{"_seal":1}',
        '{}],"x":[{}',
    ]
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(["", *"{}[]\",:\\ 0e.-'\n/"])
        payloads.append(
            valid_json[:offset]
            + inserted
            + valid_json[offset + rng.choice([0, 1, 1, 99]) :]
        )
    actual = evaluate(spark, is_json_object(F.col("value")), payloads)
    assert dict(zip(payloads, actual, strict=True)) == {
        text: parses_as_object(text) for text in payloads
    }


def test_type_mismatch_nulls_only_the_affected_field(spark):
    schema = StructType.fromDDL("items array<struct<name:string,tags:array<string>>>")
    payloads = [
        '{"items":[{"tags":7,"name":"a"},{"Name":"b","tags":["t"]}]}',
        '{"items":[{}],',
    ]
    mismatched, truncated = evaluate(
        spark, parse_json_object(F.col("value"), schema)["items"], payloads
    )
    assert [tuple(item) for item in mismatched] == [("a", None), (None, ["t"])]
    assert truncated is None


def test_json_leaves_are_counted_by_path(spark):
    payloads = [
        '{"a":[{"b":1},{"b":false,"B":""}],"c":[[1,null],[2]],"d":null,"e":{}}',
        "[1]",
        None,
    ]
    assert evaluate(spark, count_json_leaves(F.col("value")), payloads) == [
        {"a[].b": 2, "a[].B": 1, "c[][]": 2},
        {},
        {},
    ]
