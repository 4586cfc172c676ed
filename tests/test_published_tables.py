"""Tests for published tables: read isolation, merge scope and version retention."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.odd_data import EDGE_CASE_TEXTS
from tests.support import collect_sorted_rows
from trackside.files import HadoopPath
from trackside.sources import versions
from trackside.sources.layout import Partition, TableSpec
from trackside.sources.workspace import Workspace

UNPARTITIONED_SPEC = TableSpec(
    "readings", "part string, name string, value bigint", key=("part", "name")
)
PARTITIONED_SPEC = UNPARTITIONED_SPEC.but(partition=Partition("part", "string", "part"))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), UNPARTITIONED_SPEC.columns
    )


def read_and_verify_rows(spark, table) -> list[tuple]:
    """Return the table's sorted rows, asserting that ``read`` and ``spark.table`` agree."""
    table_rows = collect_sorted_rows(table.read())
    assert (
        collect_sorted_rows(spark.table(table.name), *table.read().columns)
        == table_rows
    )
    return table_rows


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=["plain", "divided"]
)
def test_replace_overwrites_all_rows_and_preserves_reader_snapshot(
    spark, out, rows, spec
):
    table = out.table(spec)
    assert read_and_verify_rows(spark, table) == []
    snapshot_df = table.publish(rows(("10:00", "a", 1), ("11:00", "b", 2)))
    table.replace(rows(("11:00", "c", 3)))
    assert read_and_verify_rows(spark, table) == [("11:00", "c", 3)]
    assert collect_sorted_rows(snapshot_df) == [("10:00", "a", 1), ("11:00", "b", 2)]


def test_failed_write_is_not_visible(spark, out, rows):
    table = out.table(PARTITIONED_SPEC)
    table.replace(rows(("p", "a", 1)))
    failing_df = rows(("p", "a", 2), ("p", "b", 0)).withColumn(
        "value", F.expr("6 DIV value")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert read_and_verify_rows(spark, out.table(PARTITIONED_SPEC)) == [("p", "a", 1)]
    table.merge(rows(("p", "b", 5)))
    assert read_and_verify_rows(spark, table) == [("p", "a", 1), ("p", "b", 5)]


def test_replace_partitions_clears_listed_partitions_without_new_rows(spark, out, rows):
    table = out.table(PARTITIONED_SPEC)
    table.replace(rows(("1 :", "a", 1), ("2 :", "b", 2), ("3 :", "c", 3)))
    table.replace_partitions(rows(("1 :", "d", 4)), also=["2 :"])
    assert read_and_verify_rows(spark, table) == [("1 :", "d", 4), ("3 :", "c", 3)]


def test_merge_keeps_max_value_and_skips_unaffected_partitions(spark, out, rows):
    table = out.table(PARTITIONED_SPEC)
    table.replace(
        rows(("old", "a", 1), ("new", None, 5), ("new", "b", None), ("new", "c", 7))
    )
    unaffected_files = table.read(["old"]).inputFiles()
    updates_df = rows(
        ("new", None, 6), ("new", "b", -1), ("new", "c", None), ("new", "d", None)
    )
    for _ in range(2):
        assert table.merge(updates_df) == ["new"]
        assert read_and_verify_rows(spark, table) == [
            ("new", None, 6),
            ("new", "b", -1),
            ("new", "c", 7),
            ("new", "d", None),
            ("old", "a", 1),
        ]
    assert set(unaffected_files) <= set(table.read().inputFiles())


def test_merge_moves_row_when_derived_partition_changes(spark, out, rows):
    tens_partition = Partition("tens", "bigint", "value DIV 10", rows_move=True)
    table = out.table(UNPARTITIONED_SPEC.but(partition=tens_partition))
    table.replace(rows((None, "rises", 1), ("q", "stays", 25), ("r", "untouched", 35)))
    unaffected_files = table.read([3]).inputFiles()
    assert table.merge(rows((None, "rises", 41), ("q", "stays", 11))) == [
        "0",
        "1",
        "2",
        "4",
    ]
    assert read_and_verify_rows(spark, table) == [
        (None, "rises", 41),
        ("q", "stays", 25),
        ("r", "untouched", 35),
    ]
    assert set(unaffected_files) <= set(table.read().inputFiles())


def test_other_session_sees_new_versions_without_refresh(spark, out, rows):
    table = out.table(UNPARTITIONED_SPEC)
    reader_session = spark.newSession()
    for value in (1, 2):
        table.replace(rows(("p", "a", value)))
        assert collect_sorted_rows(reader_session.table(table.name)) == [
            ("p", "a", value)
        ]


def test_sql_prunes_partitions_and_superseded_versions(spark, out, rows):
    table = out.table(PARTITIONED_SPEC)
    for value in (1, 2):
        table.replace(rows(("p", "a", value), ("q", "a", value)))
    filtered_df = spark.table(table.name).where("part = 'p'")
    assert sorted(filtered_df.inputFiles()) == sorted(table.read(["p"]).inputFiles())


def test_csv_table_round_trips_edge_case_values(spark, out, rows):
    texts = [*EDGE_CASE_TEXTS, None]
    input_df = rows(*((first, second, None) for first in texts for second in texts))
    table = out.table(UNPARTITIONED_SPEC.but(format="csv"))
    table.replace(input_df)
    assert read_and_verify_rows(spark, table) == collect_sorted_rows(input_df)


def test_writer_deletes_only_its_own_superseded_versions(
    spark, output_dir, rows, monkeypatch
):
    monkeypatch.setattr(versions, "READER_GRACE_S", 0)
    for _ in range(2):
        table = Workspace(spark, output_dir).table(UNPARTITIONED_SPEC)
        table.replace(rows(("p", "a", 1)))
        table.replace(rows(("p", "a", 2)))
    remaining_dirs = sorted(
        path.name for path in Path(output_dir, "readings").glob("version=*")
    )
    assert remaining_dirs == ["version=2", "version=4"]
    assert read_and_verify_rows(spark, table) == [("p", "a", 2)]


def test_cleanup_deletes_only_superseded_partitions(
    spark, output_dir, rows, monkeypatch
):
    monkeypatch.setattr(versions, "READER_GRACE_S", 0)
    table = Workspace(spark, output_dir).table(PARTITIONED_SPEC)
    table.replace(rows(("p", "a", 1), ("q", "a", 1)))
    table.merge(rows(("q", "a", 2)))
    remaining_dirs = sorted(
        path.parts[-2:] for path in Path(output_dir, "readings").glob("*/part=*")
    )
    assert remaining_dirs == [("version=1", "part=p"), ("version=2", "part=q")]
    assert read_and_verify_rows(spark, table) == [("p", "a", 1), ("q", "a", 2)]


def test_rejects_conflicting_table_location_or_name(spark, output_dir):
    Workspace(spark, output_dir).table(UNPARTITIONED_SPEC)
    with pytest.raises(ValueError, match="is marked"):
        Workspace(spark, output_dir).table(PARTITIONED_SPEC)
    with pytest.raises(ValueError, match="is taken"):
        Workspace(spark, f"{output_dir}-other").table(UNPARTITIONED_SPEC)


def test_stale_writer_raises_concurrent_write_error(spark, out, rows):
    stale_writer = out.table(PARTITIONED_SPEC)
    other_writer = out.table(PARTITIONED_SPEC)
    other_writer.merge(rows(("p", "a", 1)))
    with pytest.raises(versions.ConcurrentWriteError):
        stale_writer.replace(rows(("p", "b", 2)))
    assert read_and_verify_rows(spark, stale_writer) == [("p", "a", 1)]


def test_concurrent_commit_aborts_in_progress_write(spark, out, rows, monkeypatch):
    slow_writer = out.table(PARTITIONED_SPEC)
    original_write = slow_writer._write_pieces

    def write_after_concurrent_commit(*args):
        out.table(PARTITIONED_SPEC).replace(rows(("p", "quick", 1)))
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write_pieces", write_after_concurrent_commit)
    with pytest.raises(versions.ConcurrentWriteError):
        slow_writer.replace(rows(("q", "slow", 2)))
    assert read_and_verify_rows(spark, slow_writer) == [("p", "quick", 1)]


def test_listing_cost_per_write_does_not_grow_with_version_count(out, rows):
    table = out.table(PARTITIONED_SPEC)
    listing_counts = []
    original_find = HadoopPath.find

    def counting_find(directory: HadoopPath, pattern: str) -> list[str]:
        matches = original_find(directory, pattern)
        listing_counts[-1] += len(matches)
        return matches

    with patch.object(HadoopPath, "find", counting_find):
        for part in "abcdef":
            listing_counts.append(0)
            table.replace_partitions(rows((part, "a", 1)))
    assert listing_counts == [1] * 6


def test_superseded_versions_from_previous_runs_expire_after_grace_period(
    spark, output_dir, rows, monkeypatch
):
    workspace = Workspace(spark, output_dir)
    workspace.table(PARTITIONED_SPEC).replace(rows(("p:1", "a", 1), ("q:1", "a", 1)))
    for value in (2, 3):
        workspace.table(PARTITIONED_SPEC).merge(rows(("q:1", "a", value)))
    assert workspace.expired_versions() == []
    monkeypatch.setattr(versions, "READER_GRACE_S", 0)
    expired_paths = [
        path.removeprefix("file:") for path in workspace.expired_versions()
    ]
    assert expired_paths == [
        f"{output_dir}/readings/version={n}" for n in ("1/part=q%3A1", "2")
    ]
    for path in expired_paths:
        shutil.rmtree(path)
    table = workspace.table(PARTITIONED_SPEC)
    assert spark.sql("SHOW PARTITIONS readings_versions").count() == 2
    assert read_and_verify_rows(spark, table) == [("p:1", "a", 1), ("q:1", "a", 3)]


def test_reader_never_sees_empty_table_during_head_updates(spark, tmp_path):
    store = versions.VersionStore(HadoopPath(spark, str(tmp_path)))

    def begin_many_versions(head: versions.VersionHead) -> None:
        for _ in range(1000):
            head = store.begin(head)

    initial_head = store.publish(store.begin(store.open_for_writing()), [])
    observed_versions = set()
    with ThreadPoolExecutor(1) as pool:
        writer = pool.submit(begin_many_versions, initial_head)
        while not writer.done():
            observed_versions.add(store.head().published)
    assert writer.exception() is None and observed_versions == {1}


def test_concurrent_writers_never_claim_same_version(spark, tmp_path):
    store = versions.VersionStore(HadoopPath(spark, str(tmp_path)))
    store.open_for_writing()

    def try_claim_version(_: int) -> int | None:
        with suppress(versions.ConcurrentWriteError):
            return store.begin(store.head()).begun

    with ThreadPoolExecutor(4) as pool:
        claimed_versions = sorted(
            filter(None, pool.map(try_claim_version, range(1000)))
        )
    assert claimed_versions and claimed_versions == list(
        range(1, store.head().begun + 1)
    )


def test_missing_head_raises_instead_of_reading_as_empty(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "_HEAD_PATIENCE_S", 0.05)
    (tmp_path / "_head").mkdir()
    with pytest.raises(FileNotFoundError, match="lost its head"):
        versions.VersionStore(HadoopPath(spark, str(tmp_path))).head()
