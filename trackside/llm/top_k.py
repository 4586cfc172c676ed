"""Exact top-k maximum inner product search.

Each query block is paired with each candidate shard to form a tile. A tile computes a matrix
product and selects the top hits per query, and the partial hit lists are merged by tree
aggregation. Neither side is broadcast, so both can be arbitrarily large.

A hit is a ``struct(score, reverse_id)``, where ``reverse_id`` is the bitwise complement of the id.
A single descending sort therefore puts high scores first and breaks ties by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from trackside.llm import ragged
from trackside.llm.tasks import Columns, map_chunks, map_groups
from trackside.scratch import materialize

# Takes queries and candidates (same dimension, sorted by id) and k; returns a hit list per query.
SearchFunction = Callable[[pa.RecordBatch, pa.RecordBatch, int], pa.ListArray]

_SCORES_PER_BATCH = 1 << 19
_FAN_IN = 16
_INT64_INFO = np.iinfo(np.int64)
_FLOAT64_INFO = np.finfo(np.float64)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def clean_vectors(df: DataFrame) -> DataFrame:
    """Materialize the finite vectors with non-null ids, keeping the smallest vector per id.

    Duplicates are detected on the id column alone to avoid shuffling vectors with unique ids.
    """
    df = df.select(F.col("vec_id").cast("long"), "embedding")
    df = materialize(
        df.where(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
    )
    duplicate_ids = materialize(
        df.groupBy("vec_id").count().where("count > 1").select("vec_id")
    )
    if duplicate_ids.isEmpty():
        return df
    deduped = df.join(duplicate_ids, "vec_id").groupBy("vec_id").agg(F.min("embedding"))
    return materialize(df.join(duplicate_ids, "vec_id", "left_anti").union(deduped))


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products. A pair's score is identical in any tile."""
    left = queries.astype(float)
    right = candidates.astype(float)
    if "f" in (queries.dtype.kind, candidates.dtype.kind):
        # Avoid BLAS: it rounds sums differently at matrix edges, which breaks ties arbitrarily.
        return np.einsum("qd,cd->qc", left, right)
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0) < 2**52:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ candidates.astype(object).T
    return exact.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties go to the lower index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > kth_score
    tied = scores == kth_score
    n_remaining = k - above.sum(axis=1, keepdims=True)
    return above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))


def _prune_candidates(
    queries: np.ndarray, candidates: np.ndarray, max_abs: float, k: int
) -> np.ndarray:
    """Return the indices of the candidates that could be in the top ``k`` of any query.

    One fast matrix product prunes the rest, with a margin that exceeds the rounding error of any
    summation order. Both inputs must be float64, and ``max_abs`` must bound the absolute value of
    every candidate component.
    """
    if len(candidates) <= k:
        return np.arange(len(candidates))
    approx_scores = queries @ candidates.T
    score_bound = max_abs * np.abs(queries).sum(axis=1, keepdims=True)
    margin = (
        4
        * (queries.shape[1] + 2)
        * (_FLOAT64_INFO.eps * score_bound + _FLOAT64_INFO.tiny)
    )
    is_pruned = (
        approx_scores < np.partition(approx_scores, -k, axis=1)[:, -k, None] - margin
    )
    return np.flatnonzero(~is_pruned.all(axis=0))


def to_ids_and_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and embedding matrix of a non-empty batch of same-dimension vectors."""
    components = batch["embedding"].flatten().to_numpy()
    return batch["vec_id"].to_numpy(), components.reshape(
        len(batch), len(components) // len(batch)
    )


def build_hit_lists(
    scores: np.ndarray, ids: np.ndarray, n_hits: np.ndarray
) -> pa.ListArray:
    """Pack flat scores and ids into consecutive hit lists with lengths ``n_hits``."""
    hits = pa.record_batch({"score": scores, "reverse_id": ~ids}).to_struct_array()
    return ragged.to_list_array(hits, ragged.lengths_to_offsets(n_hits))


def _brute_force_search(
    asking: pa.RecordBatch, offered: pa.RecordBatch, k: int
) -> pa.ListArray:
    (query_ids, queries), (ids, candidates) = to_ids_and_matrix(
        asking
    ), to_ids_and_matrix(offered)
    candidates_f64 = candidates.astype(float)
    max_abs = np.abs(candidates_f64).max(initial=0)
    hit_lists = []
    for batch_slice in ragged.iter_batch_slices(
        np.full(len(queries), len(ids)), _SCORES_PER_BATCH
    ):
        # Select k + 1 because a query may match itself, and self-matches are dropped.
        shortlist = _prune_candidates(
            queries[batch_slice].astype(float), candidates_f64, max_abs, k + 1
        )
        scores = inner_products(queries[batch_slice], candidates[shortlist])
        is_hit = top_k_mask(scores, k + 1) & (
            query_ids[batch_slice, None] != ids[shortlist]
        )
        row, column = np.nonzero(is_hit)
        hit_lists.append(
            build_hit_lists(
                scores[row, column], ids[shortlist[column]], is_hit.sum(axis=1)
            )
        )
    return pa.concat_arrays(hit_lists)


def _hit_lists_schema(vectors: DataFrame) -> str:
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    hit_type = f"struct<score: {'long' if is_integral else 'double'}, reverse_id: long>"
    return f"query_id long, node long, hits array<{hit_type}>"


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_leaves: int,
    search: SearchFunction = _brute_force_search,
) -> DataFrame:
    """Run ``search`` on each tile and return the top ``k`` ``hits`` per ``query_id``.

    Both inputs have ``vec_id``, ``embedding`` and the composite tile key (``tile``, ``leaf``).
    ``leaf`` is the tile's position in the merge tree, in the range ``[0, n_leaves)``.
    """

    def search_tile(tile: pa.RecordBatch) -> Columns:
        tile = tile.sort_by("vec_id")
        query_batch = tile.filter(tile["asks"])
        candidate_batch = tile.filter(pc.invert(tile["asks"]))
        if not len(query_batch) or not len(candidate_batch):
            return [], [], []
        return (
            query_batch["vec_id"],
            query_batch["leaf"],
            search(query_batch, candidate_batch, k),
        )

    vectors = queries.withColumn("asks", F.lit(True)).unionByName(
        candidates.withColumn("asks", F.lit(False))
    )
    vectors = vectors.withColumn("n_dimensions", F.size("embedding"))
    hit_lists = map_groups(
        vectors,
        ["tile", "leaf", "n_dimensions"],
        search_tile,
        _hit_lists_schema(vectors),
    )
    return _merge_top_k(hit_lists, k, n_leaves)


def _merge_top_k(hit_lists: DataFrame, k: int, n_leaves: int) -> DataFrame:
    top_k_expr = f"slice(filter(hits, (hit, i) -> i = 0 OR hit <> get(hits, i - 1)), 1, {k:d}) AS hits"
    while True:
        by_parent = hit_lists.groupBy("query_id", F.expr(f"node DIV {_FAN_IN} AS node"))
        merged = by_parent.agg(
            F.expr("sort_array(flatten(collect_list(hits)), false) AS hits")
        )
        hit_lists = merged.selectExpr("query_id", "node", top_k_expr)
        n_leaves = math.ceil(n_leaves / _FAN_IN)
        if n_leaves <= 1:
            return hit_lists.drop("node")


def exact_hits(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return the exact top ``k`` ``hits`` per ``query_id``. Both inputs must already be cleaned."""
    n_blocks = max(math.ceil(queries.count() / tile_rows), 1)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(candidates.count() / tile_rows), math.ceil(n_cores / n_blocks)
    )

    def assign_bucket(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def replicate(n: int) -> Column:
        return F.expr(f"explode(sequence(0L, {n - 1}L))")

    blocks = queries.select(
        "*", assign_bucket(n_blocks).alias("tile"), replicate(n_shards).alias("leaf")
    )
    shards = candidates.select(
        "*", replicate(n_blocks).alias("tile"), assign_bucket(n_shards).alias("leaf")
    )
    return search_tiles(blocks, shards, k, n_shards)


def exact_top_k_broadcast(
    queries: pa.RecordBatch, candidates: DataFrame, k: int
) -> DataFrame:
    """Like ``exact_hits``, but broadcast a bounded query batch to avoid shuffling candidates."""
    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(queries)
    n_leaves = _FAN_IN**2

    def search_chunk(chunk: pa.RecordBatch) -> Columns:
        batches = (broadcast_queries.value, chunk.sort_by("vec_id"))
        query_ids = []
        hit_lists = []
        query_dims, candidate_dims = (
            batch["embedding"].value_lengths().to_numpy() for batch in batches
        )
        for n_dimensions in np.intersect1d(query_dims, candidate_dims):
            query_batch = batches[0].filter(query_dims == n_dimensions)
            query_ids += query_batch["vec_id"].to_pylist()
            hit_lists.append(
                _brute_force_search(
                    query_batch, batches[1].filter(candidate_dims == n_dimensions), k
                )
            )
        first_id = np.full(len(query_ids), batches[1]["vec_id"][0].as_py())
        return query_ids, first_id, pa.concat_arrays(hit_lists) if hit_lists else []

    hit_lists = map_chunks(
        candidates, search_chunk, _hit_lists_schema(candidates), "embedding"
    )
    leaf = F.pmod(F.xxhash64("node"), F.lit(n_leaves))
    return _merge_top_k(hit_lists.withColumn("node", leaf), k, n_leaves)


def explode_ranked_hits(hit_lists: DataFrame) -> DataFrame:
    """Explode hit lists into rows of ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``."""
    return hit_lists.selectExpr(
        "query_id", "posexplode(hits) AS (place, hit)"
    ).selectExpr(
        "query_id", "place + 1 AS rank", "~hit.reverse_id AS vec_id", "hit.score"
    )


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int = 16_384
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Each query is scored
    against every candidate of the same dimension except the one with its own id. If there are fewer
    than ``k``, all are returned. Ties go to the smaller id. Integer vectors get exact long scores,
    clamped to the int64 range; other vectors get double scores.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    keep only the smallest vector. Each task holds about ``tile_rows`` rows from each side.
    """
    return explode_ranked_hits(
        exact_hits(clean_vectors(queries), clean_vectors(candidates), k, tile_rows)
    )
