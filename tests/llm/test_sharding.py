"""Tests for shard balancing with the largest differencing method (Karmarkar-Karp)."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_sorted_rows
from trackside.llm.sharding import assign_shards, largest_differencing, write_shards


@pytest.mark.parametrize(
    ("sizes", "loads", "expected"),
    [
        # Greedy assignment to the least-loaded shard would give 13 and 17.
        ([8, 7, 6, 5, 4], [0, 0], [14, 16]),
        ([8, 7, 6, 5, 4], [0, 0, 0], [8, 11, 11]),
        ([3, 3, 2, 2], [0, 10], [10, 10]),
        ([5], [0], [5]),
    ],
)
def test_known_partitions(sizes, loads, expected):
    shards = largest_differencing(np.array(sizes), np.array(loads))
    assert sorted(np.bincount(shards, sizes, len(loads)) + loads) == expected


def _get_shard_loads(assignments_df) -> Counter:
    loads, slots = Counter(), defaultdict(list)
    for shard, slot, size in collect_sorted_rows(
        assignments_df, "shard", "slot", "size"
    ):
        loads[shard] += size
        slots[shard].append(slot)
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots.values()
    )
    return loads


def test_balances_skewed_input_across_multiple_tasks(spark):
    rows = [(n, generate_text(n, 3 + n % 40)) for n in range(1500)]
    rows += [(2000 + n, generate_text(-1, 20)) for n in range(300)]
    assignments_df = assign_shards(make_documents_df(spark, rows), 4, task_groups=200)
    loads = _get_shard_loads(assignments_df).values()
    assert len(loads) == 4
    assert max(loads) - min(loads) < 0.001 * max(loads)
    reordered_df = assign_shards(
        make_documents_df(spark, rows[::-1]), 4, task_groups=200
    )
    assert collect_sorted_rows(reordered_df) == collect_sorted_rows(assignments_df)


def test_oversized_group_gets_dedicated_shard(spark):
    rows = [
        (n, generate_text(n, 20) if n % 3 else generate_text(0, 20)) for n in range(900)
    ]
    assignments_df = assign_shards(make_documents_df(spark, rows), 6, task_groups=100)
    (hot_shard, _), *other_shards = _get_shard_loads(assignments_df).most_common()
    hot_shard_rows = collect_sorted_rows(
        assignments_df.where(f"shard = {hot_shard}"), "doc_id"
    )
    assert hot_shard_rows == [(n,) for n in range(0, 900, 3)]
    assert other_shards[0][1] - other_shards[-1][1] < 0.03 * other_shards[0][1]


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assignments_df = assign_shards(docs_df, 3)
    assert _get_shard_loads(assignments_df).total() == sum(
        len((text or "").encode()) + 8 for _, text in EDGE_CASE_ROWS
    )
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "text") == collect_sorted_rows(
        docs_df, "doc_id", "text"
    )
    assert len(set(collect_sorted_rows(written_df, "text", "shard"))) == len(
        {text for _, text in EDGE_CASE_ROWS}
    )


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 3).count() == 0
