"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import final_plan, formatted_plan
from trackside.operators.graph import propagate_min_labels
from trackside.operators.keyed import null_safe_lookup
from trackside.plans.catalog import JOBS
from trackside.session import scoped_settings
from trackside.sources.inputs import Inputs

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Shuffle count for each single-query job when no input is small enough to broadcast.
EXPECTED_SHUFFLES = {
    "visit_delays": 0,
    "newest_passages": 1,
    "platform_changes": 1,
    "prediction_history": 1,
    "fill_missing_delays": 2,
    "missed_connections": 2,
    "platform_conflicts": 2,
    "departure_board": 2,
    "monitored_visits": 2,
}


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_job_has_expected_shuffle_count_and_no_cross_join(spark, small_dir, job):
    with scoped_settings(spark, NO_BROADCAST):
        plan = formatted_plan(JOBS[job](spark, small_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == EXPECTED_SHUFFLES[job]
    )
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Broadcast|Python", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = formatted_plan(JOBS["station_hour_matrix"](spark, small_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ingest_ts", plan)
    assert "journey_note" not in plan and "expected_arrival" not in plan


def test_null_safe_lookup_uses_skew_join_for_hot_key(spark):
    small_scale_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "xxhash64(id) AS value"
    )
    max_df = df.groupBy("key").agg(F.max("value").alias("greatest"))
    joined_df = null_safe_lookup(df, max_df, ["key"]).selectExpr(
        "count_if(value = greatest)"
    )
    with scoped_settings(spark, NO_BROADCAST | small_scale_conf):
        assert "skew=true" in final_plan(joined_df)
        assert joined_df.first()[0] == 200_001


def test_validation_scans_visits_once(spark, small_dir, monkeypatch):
    visits_df = Inputs(spark, small_dir).visits()
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Inputs, "visits", lambda _: visits_df.mapInArrow(count_rows, visits_df.schema)
    )
    JOBS["validate_visits"](spark, small_dir).count()
    assert n_rows_read.value == visits_df.count()


def test_propagation_joins_only_updated_labels_to_edges(spark):
    n_traversals = spark.sparkContext.accumulator(0)

    @F.udf("long", useArrow=True)
    def increment_label(label: int) -> int:
        n_traversals.add(1)
        return label + 1

    edges_df = spark.range(12).selectExpr("id AS source", "id + 1 AS target")
    labels_df = propagate_min_labels(
        spark.sql("SELECT 0L AS node, 0L AS label"), edges_df, increment_label
    )
    assert labels_df.where("node = label").count() == 13
    # Joining all labels at every step would traverse 78 edges; Spark may evaluate a step twice.
    assert n_traversals.value <= 2 * 12
