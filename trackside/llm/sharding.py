"""Balance shards by byte size using Karmarkar-Karp differencing, co-locating identical texts."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm.skew import add_row_number_per_key
from trackside.llm.tasks import Columns, map_groups
from trackside.operators.keyed import null_safe_lookup
from trackside.scratch import materialize

# Bytes used by a record's id, in addition to its text.
RECORD_OVERHEAD_BYTES = 8
# A group is light if this many groups of its size fit in one task's share of one shard.
_LIGHT_GROUPS_PER_PART = 8


def largest_differencing(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return a shard index for each item in ``sizes``, given the existing shard ``loads``.

    Each item starts as a partial partition with one non-empty subset, and the loads form another.
    The two with the largest spread are merged, largest subset with smallest, until one remains.
    """
    n, n_shards = len(sizes), len(loads)
    # A subset's root is its highest member index; shard s has index n + s, and -1 means empty.
    totals = np.zeros((n + 1, n_shards))
    roots = np.full((n + 1, n_shards), -1)
    totals[:n, -1], roots[:n, -1] = sizes, np.arange(n)
    totals[n], roots[n] = np.sort(loads), n + np.argsort(loads, kind="stable")
    parents = np.arange(n + n_shards + 1)
    spread_heap = list(
        zip((totals[:, 0] - totals[:, -1]).tolist(), range(n + 1), strict=True)
    )
    heapq.heapify(spread_heap)
    while len(spread_heap) > 1:
        (_, first), (_, second) = heapq.heappop(spread_heap), heapq.heappop(spread_heap)
        merged_totals = totals[first] + totals[second, ::-1]
        merged_roots = np.maximum(roots[first], roots[second, ::-1])
        parents[np.minimum(roots[first], roots[second, ::-1])] = merged_roots
        order = merged_totals.argsort(kind="stable")
        totals[first], roots[first] = merged_totals[order], merged_roots[order]
        heapq.heappush(
            spread_heap, (float(totals[first, 0] - totals[first, -1]), first)
        )
    while (parents[:n] < n).any():
        parents = parents[parents]
    return parents[:n] - n


def _balance_groups(groups: DataFrame, loads: np.ndarray, n_tasks: int) -> DataFrame:
    """Hash-partition groups into ``n_tasks`` batches that each balance their share of ``loads``."""

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        batch = batch.sort_by("digest")
        shards = largest_differencing(batch["size"].to_numpy(), loads / n_tasks)
        return batch["digest"], batch["size"], shards

    bucketed = groups.withColumn("lot", F.pmod(F.xxhash64("digest"), F.lit(n_tasks)))
    return map_groups(
        bucketed, ["lot"], assign_batch, "digest binary, size long, shard int"
    )


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, task_groups: int
) -> DataFrame:
    """Assign heavy groups first, as Karmarkar-Karp would, then balance the shards with light ones.

    A heavy group is at least twice the mean size, so each recursive call gets under half the groups.
    """
    n_groups, total_size = groups.agg(F.count("*"), F.sum("size")).first()
    n_tasks = math.ceil(n_groups / task_groups)
    loads = np.zeros(n_shards)
    if n_tasks <= 1:
        return _balance_groups(groups, loads, 1)
    threshold = max(
        2 * total_size / n_groups,
        total_size / (n_tasks * n_shards * _LIGHT_GROUPS_PER_PART),
    )
    is_heavy = F.col("size") > int(threshold)
    heavy_groups = materialize(
        _assign_groups_to_shards(groups.where(is_heavy), n_shards, task_groups)
    )
    for shard, load in heavy_groups.groupBy("shard").sum("size").collect():
        loads[shard] = load
    return heavy_groups.union(_balance_groups(groups.where(~is_heavy), loads, n_tasks))


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    extra_cols: Sequence[Column] = (),
    task_groups: int = 8192,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, text ``digest``, ``shard`` and contiguous ``slot``.

    Size is the text's UTF-8 byte length plus ``RECORD_OVERHEAD_BYTES``. Identical texts share a
    shard even if they exceed its target size, in which case the other shards are balanced among
    themselves. Null texts count as zero bytes and form one group; empty texts form another. Rows
    with duplicate or null ids still get a slot. Ties are broken by digest and id, not input order.

    Text is never shuffled, and each task balances about ``task_groups`` groups at a time.
    ``extra_cols`` lists additional named expressions over ``docs`` to include in the output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    size = F.zeroifnull(F.octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES
    records = materialize(
        docs.select("doc_id", size.alias("size"), _text_digest(), *extra_cols)
    )
    groups = materialize(records.groupBy("digest").agg(F.sum("size").alias("size")))
    shard_lookup = _assign_groups_to_shards(groups, n_shards, task_groups).drop("size")
    assignments = materialize(null_safe_lookup(records, shard_lookup, ["digest"]))
    return add_row_number_per_key(assignments, "shard", ["doc_id", "digest"], "slot")


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write the texts as Parquet to a new ``path``, partitioned by shard and sorted by slot."""
    join_keys = ["doc_id", "digest"]
    texts = docs.select("doc_id", _text_digest(), "text").dropDuplicates(join_keys)
    joined = null_safe_lookup(
        assignments.select(*join_keys, "shard", "slot"), texts, join_keys
    ).drop("digest")
    ordered = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
