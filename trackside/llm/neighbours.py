"""Approximate nearest neighbour search using multiprobe cross-polytope LSH with exact reranking.

Each candidate is hashed to one bucket per table, and each query is scored against the buckets it
probes. The number of probes is calibrated against exact search on a sample of the queries.

Buckets whose ids differ only in their low bits form a region. A vector is shuffled once per region
along with its bucket ids in that region, and each region returns one list of hits per query.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm import ragged
from trackside.llm.cross_polytope import CrossPolytopeLSH
from trackside.llm.skew import find_skewed_keys, with_n_chunks
from trackside.llm.tasks import Columns, map_chunks
from trackside.llm.top_k import (
    exact_hits,
    exact_top_k_broadcast,
    build_hit_lists,
    to_ids_and_matrix,
    inner_products,
    explode_ranked_hits,
    search_tiles,
    top_k_mask,
    clean_vectors,
)
from trackside.scratch import materialize

_log = logging.getLogger(__name__)

_COMPONENTS_PER_BATCH = 1 << 16
# Queries probe a similar number of regions, so a few are enough to estimate shuffle volume.
_TRAFFIC_QUERIES = 8


@dataclass(frozen=True)
class BucketRegions:
    """Regions of ``2 ** n_bits`` consecutive LSH buckets, with ``n_probes`` probes per table."""

    tables: CrossPolytopeLSH
    n_probes: int
    n_bits: int
    tile_rows: int

    def __len__(self) -> int:
        return ((self.tables.n_tables << self.tables.n_bits) - 1 >> self.n_bits) + 1

    @property
    def n_probed(self) -> int:
        """Number of buckets probed per query across all tables."""
        return self.tables.n_tables * self.n_probes

    @property
    def query_rows(self) -> int:
        """Number of queries, with bucket lists, that use as much memory as ``tile_rows`` vectors."""
        n_dims = self.tables.n_dimensions
        n_buckets = min(self.n_probed, 1 << self.n_bits)
        return math.ceil(self.tile_rows * n_dims / (n_dims + n_buckets))

    def traffic(self, probes: np.ndarray, n_queries: int, n_candidates: int) -> float:
        """Estimate the number of values shuffled from sample ``probes`` (a sorted row per query)."""
        n_dims = self.tables.n_dimensions
        n_tables = self.tables.n_tables
        index_fanout = min(n_tables, len(self))
        query_fanout = 1 + np.count_nonzero(np.diff(probes >> self.n_bits)) / len(
            probes
        )
        query_chunks = math.ceil(n_queries * query_fanout / len(self) / self.query_rows)
        index_chunks = math.ceil(
            n_candidates * index_fanout / len(self) / self.tile_rows
        )
        query_volume = (
            n_queries * (query_fanout * n_dims + self.n_probed) * index_chunks
        )
        return (
            query_volume
            + n_candidates * (index_fanout * n_dims + n_tables) * query_chunks
        )

    @classmethod
    def cheapest(
        cls,
        tables: CrossPolytopeLSH,
        probes: np.ndarray,
        counts: tuple[int, int],
        tile_rows: int,
    ) -> BucketRegions:
        """Choose the region size that minimises shuffle volume, estimated from sample ``probes``.

        ``counts`` holds the total query and candidate counts. The choice does not affect results.
        """
        sorted_probes = np.sort(probes.reshape(len(probes), -1))
        bit_widths = range(tables.n_bits + tables.n_tables.bit_length() + 1)
        options = (
            cls(tables, probes.shape[2], n_bits, tile_rows) for n_bits in bit_widths
        )
        return min(options, key=lambda regions: regions.traffic(sorted_probes, *counts))


def _filter_nonzero_vectors(rows: DataFrame) -> DataFrame:
    return clean_vectors(rows.where("exists(embedding, x -> x <> 0)"))


def _configure_lsh_tables(
    candidates: DataFrame, n_tables: int, bucket_rows: int
) -> CrossPolytopeLSH:
    n_rows, n_dimensions, max_norm = candidates.selectExpr(
        "count(*)",
        "max(size(embedding))",
        "max(reduce(embedding, 0D, (r, x) -> hypot(r, x)))",
    ).first()
    n_bits = max((n_rows // bucket_rows).bit_length(), 4)
    return CrossPolytopeLSH(n_dimensions or 1, max_norm or 1.0, n_tables, n_bits)


def _compute_ground_truth_pairs(
    sample: pa.RecordBatch, candidates: DataFrame, k: int
) -> pa.Table:
    """Pair each sampled query vector with the vectors of its ``k`` exact nearest neighbours."""
    pairs = explode_ranked_hits(exact_top_k_broadcast(sample, candidates, k)).select(
        "query_id", "vec_id"
    )
    pairs = candidates.join(F.broadcast(pairs), "vec_id").toArrow()
    query_indices = pc.index_in(pairs["query_id"], sample["vec_id"])
    return pairs.append_column("query", sample["embedding"].take(query_indices))


def _estimate_n_probes(tables: CrossPolytopeLSH, pairs: pa.Table, recall: float) -> int:
    """Return the fewest probes per table that reach ``recall`` on the ground-truth pairs."""
    if not len(pairs):
        return 1
    _, first_rows, query_indices = np.unique(
        pairs["query_id"], return_index=True, return_inverse=True
    )
    queries = pairs["query"].take(first_rows).combine_chunks()
    neighbour_buckets = tables.buckets(pairs["embedding"].combine_chunks())
    min_probes = np.full(len(pairs), np.inf)
    n_probes = 4
    while np.isfinite(min_probes).mean() < recall:
        n_probes *= 4
        for batch in ragged.iter_batch_slices(np.full(len(queries), n_probes), 1 << 12):
            for query_idx, probes in enumerate(
                tables.probes(queries[batch], n_probes), batch.start
            ):
                mask = query_indices == query_idx
                matches = (probes == neighbour_buckets[mask, :, None]).any(axis=1)
                min_probes[mask] = np.where(
                    matches.any(axis=1), matches.argmax(axis=1) + 1, np.inf
                )
    n_probes = int(np.quantile(min_probes, recall, method="inverted_cdf"))
    _log.info(
        "probing %d of %d buckets per table, with a recall of %.3f on the sample",
        n_probes,
        1 << tables.n_bits,
        (min_probes <= n_probes).mean(),
    )
    return n_probes


def _assign_buckets(
    vectors: DataFrame, regions: BucketRegions, n_probes: int | None = None
) -> DataFrame:
    """Return a row per vector and ``region`` with the ``buckets`` the vector hashes to or probes."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        embeddings = batch["embedding"]
        tables = regions.tables
        buckets = (
            tables.probes(embeddings, n_probes)
            if n_probes
            else tables.buckets(embeddings)
        )
        buckets = np.sort(buckets.reshape(len(batch), -1))
        is_region_start = np.diff(buckets >> regions.n_bits, prepend=-1) > 0
        bucket_lists = ragged.to_list_array(
            buckets.ravel(),
            np.append(np.flatnonzero(is_region_start), is_region_start.size),
        )
        return *batch.columns, ragged.to_list_array(
            bucket_lists, ragged.lengths_to_offsets(is_region_start.sum(axis=1))
        )

    schema = f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, lists array<array<long>>"
    bucketed = map_chunks(
        vectors,
        hash_batch,
        schema,
        "embedding",
        _COMPONENTS_PER_BATCH // (n_probes or 1),
    )
    entries = materialize(bucketed).selectExpr(
        "vec_id", "embedding", "explode(lists) AS buckets"
    )
    return entries.withColumn(
        "region", F.shiftright(F.col("buckets")[0], regions.n_bits)
    )


def _salt_and_replicate(
    entries: DataFrame, skewed_keys: DataFrame, other_skewed_keys: DataFrame
) -> DataFrame:
    """Salt each entry into a chunk of its region and replicate it per chunk of the other side."""
    entries = with_n_chunks(entries, skewed_keys).withColumn(
        "own", F.expr("pmod(xxhash64(vec_id), n_chunks)")
    )
    return with_n_chunks(entries.drop("n_chunks"), other_skewed_keys).withColumn(
        "facing", F.expr("explode(sequence(0, n_chunks - 1))")
    )


def _rerank(asking: pa.RecordBatch, offered: pa.RecordBatch, k: int) -> pa.ListArray:
    """Score each query against the distinct candidates in its buckets and return the top ``k``."""
    ids, candidates = to_ids_and_matrix(offered)
    buckets = offered["buckets"].flatten().to_numpy()
    order = np.argsort(buckets, kind="stable")
    candidate_rows = ragged.parent_indices(
        offered["buckets"].value_lengths().to_numpy()
    )[order]
    buckets = buckets[order]
    top_scores = []
    top_ids = []
    for query_id, query, probes in zip(
        *to_ids_and_matrix(asking), asking["buckets"], strict=True
    ):
        starts, stops = np.searchsorted(buckets, probes.values.to_numpy() + [[0], [1]])
        is_match = np.zeros(len(ids), bool)
        is_match[candidate_rows[ragged.concat_ranges(starts, stops - starts)]] = True
        matched_rows = np.flatnonzero(is_match & (ids != query_id))
        scores = inner_products(query[None], candidates.take(matched_rows, axis=0))
        is_top_k = top_k_mask(scores, k)[0]
        top_scores.append(scores[0, is_top_k])
        top_ids.append(ids[matched_rows[is_top_k]])
    n_hits = np.fromiter(map(len, top_ids), int)
    return build_hit_lists(np.concatenate(top_scores), np.concatenate(top_ids), n_hits)


def _search_regions(
    queries: DataFrame, candidates: DataFrame, k: int, regions: BucketRegions
) -> DataFrame:
    """Return the top ``k`` hits for each query from the buckets it probes."""
    probes = _assign_buckets(queries, regions, regions.n_probes)
    index = _assign_buckets(candidates, regions)
    query_skew = find_skewed_keys(probes, regions.query_rows, "region")
    # Split a small index into more tiles than memory requires, so that every core gets one.
    rows_per_core = math.ceil(
        index.count() / index.sparkSession.sparkContext.defaultParallelism
    )
    index_skew = find_skewed_keys(
        index, max(min(regions.tile_rows, rows_per_core), 1), "region"
    )
    max_regions = min(regions.n_probed, len(regions))
    largest_regions = index_skew.orderBy(F.desc("n_chunks")).limit(max_regions)
    n_leaves = max_regions + (largest_regions.agg(F.sum("n_chunks")).first()[0] or 0)

    def assign_tiles(
        entries: DataFrame, query_chunk: str, index_chunk: str
    ) -> DataFrame:
        return entries.selectExpr(
            "vec_id",
            "embedding",
            "buckets",
            f"array(region, {query_chunk}, {index_chunk}) AS tile",
            f"pmod(xxhash64(region, {index_chunk}), {n_leaves}) AS leaf",
        )

    query_tiles = assign_tiles(
        _salt_and_replicate(probes, query_skew, index_skew), "own", "facing"
    )
    index_tiles = assign_tiles(
        _salt_and_replicate(index, index_skew, query_skew), "facing", "own"
    )
    return search_tiles(query_tiles, index_tiles, k, n_leaves, _rerank)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_queries: int = 256,
    n_tables: int = 12,
    bucket_rows: int = 256,
    tile_rows: int = 32_768,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product, in the ``exact_top_k`` schema.

    All candidates are indexed in ``n_tables`` LSH tables, averaging at most ``bucket_rows`` rows
    per bucket. The number of probes is calibrated to reach ``recall`` on up to ``sample_queries``
    queries. A region with more than ``tile_rows`` rows on either side is split into tiles and still
    searched in full. Queries with fewer than ``k`` hits fall back to exact search.

    Scores are exact, and ties go to the smaller id. A query only matches candidates of the same
    dimension, and never its own id. Rows are dropped if the id or vector is null, the vector is
    zero or empty, or a component is null or not finite. Rows are deduplicated by id, keeping the
    vector that sorts first.
    """
    if sample_queries < 1 or not 0 < recall <= 1:
        raise ValueError("need a query to sample, and a recall above 0 and at most 1")
    queries, candidates = (
        df.select("vec_id", "embedding") for df in (queries, candidates)
    )
    # The empty union widens the candidates' element type to that of the queries.
    queries, candidates = map(
        _filter_nonzero_vectors, (queries, candidates.union(queries.limit(0)))
    )
    tables = _configure_lsh_tables(candidates, n_tables, bucket_rows)
    queries = queries.where(F.size("embedding") <= tables.n_dimensions)
    sample = queries.orderBy(F.xxhash64("vec_id")).limit(sample_queries).toArrow()
    if not len(sample):
        return explode_ranked_hits(
            exact_hits(queries, candidates.limit(0), k, tile_rows)
        )
    sample = pa.concat_batches(sample.to_batches())
    n_probes = _estimate_n_probes(
        tables, _compute_ground_truth_pairs(sample, candidates, k), recall
    )
    probes = tables.probes(sample["embedding"][:_TRAFFIC_QUERIES], n_probes)
    regions = BucketRegions.cheapest(
        tables, probes, (queries.count(), candidates.count()), tile_rows
    )
    hits = _search_regions(queries, candidates, k, regions)
    hits = materialize(hits).where(F.size("hits") == k)
    fallback_queries = queries.join(
        hits, F.col("vec_id") == F.col("query_id"), "left_anti"
    )
    if not fallback_queries.isEmpty():
        hits = hits.union(exact_hits(fallback_queries, candidates, k, tile_rows))
    return explode_ranked_hits(hits)
