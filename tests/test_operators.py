"""Test the relational operators against plain Python reference implementations."""

from __future__ import annotations

import math
from contextlib import nullcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import every_group_hot, final_plan, collect_sorted_rows
from trackside.operators import keyed, ordered
from trackside.operators.histogram import count_where, histogram, mean, quantile
from trackside.operators.spells import merge_intervals_by_slot


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return (key, position, value) rows. About half share a key; some keys and values are null."""
    rng = Random(3)
    return [
        (
            rng.choice(["hot"] * 4 + ["a", "b", "", None]),
            position,
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for position in range(300)
    ]


@pytest.fixture
def frame(spark, skewed):
    return spark.createDataFrame(skewed, "key string, place int, value bigint")


@pytest.mark.parametrize("is_hot", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_look_back_aggregates_exactly_the_preceding_rows(
    spark, skewed, frame, keys, is_hot
):
    value = F.col("value")
    with every_group_hot(spark) if is_hot else nullcontext():
        groups = ordered.build_ordered_groups(frame, keys, ["place"]).look_back(
            before=ordered.previous_row("place"),
            known=ordered.last_non_null(value),
            greatest=ordered.max_before(value),
            total=ordered.sum_before(value),
        )
        agg_cols = groups.rows.columns[4:]
    actual = collect_sorted_rows(
        groups.rows.selectExpr("place", "before.place AS p", *agg_cols)
    )
    expected = []
    for key, position, _ in skewed:
        preceding = [row for row in skewed[:position] if not keys or row[0] == key]
        values = [row[2] for row in preceding if row[2] is not None]
        last_position = (preceding or [(None, None)])[-1][1]
        last_value = (values or [None])[-1]
        expected.append(
            (
                position,
                last_position,
                last_value,
                max(values, default=None),
                sum(values),
            )
        )
    assert groups.is_split == (is_hot or not keys)
    assert actual == expected


def test_detects_skew_when_one_key_has_a_third_of_rows(spark):
    df = spark.range(900_000).selectExpr(
        "id", "id % 1000 AS even", "IF(id % 3 = 0, -1, id) AS hot"
    )
    assert not ordered.build_ordered_groups(df, ["even"], ["id"]).is_split
    assert ordered.build_ordered_groups(df, ["hot"], ["id"]).is_split


def test_key_skewed_only_before_aggregation_is_not_split(spark):
    raw_df = spark.range(900_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 1000) AS key"
    )
    assert ordered.build_ordered_groups(
        raw_df, ["key"], ["id"], sized_by=raw_df
    ).is_split
    aggregated_df = keyed.max_per_key(raw_df, ["key"])
    assert not ordered.build_ordered_groups(
        aggregated_df, ["key"], ["id"], sized_by=raw_df
    ).is_split


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed, frame):
    top_df = keyed.top_n_per_key(frame, ["key"], [F.desc("place")], 2, "rank")
    last_two = [
        [row[1] for row in skewed if row[0] == key][-2:]
        for key in {r[0] for r in skewed}
    ]
    assert collect_sorted_rows(top_df, "place") == sorted(
        (position,) for pair in last_two for position in pair
    )
    assert "row_number(), 2, Partial" in final_plan(top_df)


def test_first_per_key_keeps_all_tied_rows(spark):
    df = spark.createDataFrame(
        [("k", 1, "a"), ("k", 1, "b"), ("k", 2, "c")], "key string, v int, n string"
    )
    assert collect_sorted_rows(
        keyed.first_per_key_with_ties(df, ["key"], F.asc("v")), "n"
    ) == [("a",), ("b",)]


def test_compare_versions_uses_null_safe_equality(spark):
    schema = "key string, value int"
    before_df = spark.createDataFrame(
        [(None, None), ("raised", None), ("same", 1)], schema
    )
    after_df = spark.createDataFrame(
        [(None, None), ("raised", 2), ("same", 1), ("new", None)], schema
    )
    assert collect_sorted_rows(
        keyed.compare_versions(before_df, after_df, ["key"]), "key", "change_type"
    ) == [
        (None, "unchanged"),
        ("new", "inserted"),
        ("raised", "updated"),
        ("same", "unchanged"),
    ]


def test_batch_deduplication_keeps_distinct_rows_and_drops_most_duplicates(spark):
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, NULL, string(id % 10)) AS name",
        "timestamp_micros(id % 2) AS at",
    )
    deduplicated = collect_sorted_rows(keyed.deduplicate_within_batches(df))
    assert set(deduplicated) == set(collect_sorted_rows(df))
    assert len(deduplicated) < 100


def test_histogram_quantiles_are_exact(skewed, frame):
    bins = histogram(frame, ["key"], "value")
    stats_df = bins.agg(
        count_where(), mean("value"), quantile("value", 50), quantile("value", 95)
    )
    for key, n_rows, average, median, p95 in stats_df.collect():
        values = sorted(
            row[2] for row in skewed if row[0] == key and row[2] is not None
        )
        assert n_rows == sum(row[0] == key for row in skewed)
        assert average == pytest.approx(sum(values) / len(values))
        assert median == values[math.ceil(len(values) / 2) - 1]
        assert p95 == values[math.ceil(95 * len(values) / 100) - 1]


def test_adjacent_and_nested_intervals_are_merged(spark):
    intervals = [(0, 100), (10, 20), (50, 60), (100, 110), (111, 120)]
    df = spark.createDataFrame(intervals, "since int, until int").selectExpr(
        "*", "'k' AS key", "since DIV 10 AS slot"
    )
    merged_df = merge_intervals_by_slot(df, ["key"], "since", "until", gap=0)
    assert collect_sorted_rows(merged_df, "slot_start", "spell_start") == [
        (0, 0),
        (10, 0),
        (50, 0),
        (100, 0),
        (111, 111),
    ]
