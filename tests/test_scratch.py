"""Tests for scratch storage of intermediate results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from trackside import scratch
from trackside.files import HadoopPath
from trackside.session import scoped_settings


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.new_scratch_path(configured_session).startswith("hdfs:///shared/")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            scratch.new_scratch_path(make_fake_session(master, {}))


def test_loop_state_keeps_only_latest_iteration_in_scratch_dir(spark):
    state = scratch.LoopState(spark.range(3))
    totals = [
        state.advance(state.rows.selectExpr("id + 1 AS id"), F.sum("id"))
        for _ in range(3)
    ]
    assert totals == [6, 9, 12]
    assert collect_sorted_rows(state.rows) == [(3,), (4,), (5,)]
    loop_dir = state.rows.inputFiles()[0].rsplit("/", 2)[0]
    assert HadoopPath(spark, loop_dir).find("*") == ["step3"]
    scratch_root = HadoopPath(spark, scratch.get_scratch_root(spark)).path
    assert HadoopPath(spark, loop_dir).path.startswith(scratch_root)


def test_scoped_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(KeyError), scoped_settings(spark, overrides):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.caseSensitive", None) is None


def test_cleanup_deletes_only_data_materialized_inside_context(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.releasing_copies():
        inner_file, *_ = scratch.materialize(spark.range(1)).inputFiles()
    assert not HadoopPath(spark, inner_file).has("")
    assert outer_df.count() == 1
