"""Near-duplicate clustering with SimHash fingerprints and bit-sliced Hamming distance.

Fingerprints are deduplicated first, then bucketed so that any two within the Hamming radius share
a bucket, which guarantees no false negatives. Each task emits only a spanning forest of the
matches it finds, rather than all pairs.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm import ragged
from trackside.llm.bit_slices import find_near_pairs
from trackside.llm.skew import find_skewed_keys, with_n_chunks
from trackside.llm.tasks import (
    Columns,
    map_groups,
    n_partitions,
    replace_column,
    select_texts,
)
from trackside.llm.texts import NOT_SPACE, TextArray
from trackside.operators.graph import connected_components
from trackside.operators.keyed import first_per_key, null_safe_lookup
from trackside.scratch import materialize

_SEED = 42
_TARGET_BUCKET_ROWS = 1024
_BATCH_ROWS = 1 << 17


def _compute_simhashes(texts: TextArray, shingle_words: int) -> np.ndarray:
    words, offsets = texts.lowered().words(NOT_SPACE)
    joined = np.insert(words.data, words.offsets[1:], ord(" ")).tobytes()
    starts = words.offsets + np.arange(len(words) + 1)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_idx = ragged.parent_indices(n_shingles)
    first_word = ragged.concat_ranges(offsets[:-1], n_shingles)
    stops = starts[first_word + np.minimum(n_words, shingle_words)[text_idx]] - 1
    shingles = map(
        joined.__getitem__,
        map(slice, memoryview(starts[first_word]), memoryview(stops)),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    fingerprints = np.zeros(len(texts), np.uint64)
    offsets = ragged.lengths_to_offsets(n_shingles)
    for bit in range(64):
        n_set = ragged.reduce_segments(np.add, hashes >> bit & 1, offsets)
        fingerprints |= (2 * n_set > n_shingles).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def _fingerprint_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(column: pa.Array) -> Columns:
        return [_compute_simhashes(TextArray.of(column), shingle_words)]

    return replace_column(
        texts, "text", fingerprint_batch, "fingerprint long", budget=1 << 19
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit SimHash ``fingerprint`` as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half the shingles, counting duplicates. A text shorter than ``shingle_words``
    forms a single shingle. A null text, or one with no words, has fingerprint 0.
    """
    return _fingerprint_texts(select_texts(docs), shingle_words)


def build_bucket_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Build signed-long bit masks so that fingerprints within ``radius`` match on at least one.

    Bits are assigned round-robin to blocks, and ``radius`` differing bits affect at most that many
    blocks. More blocks give more but wider masks, which keeps buckets small as the corpus grows.
    """
    target_bits = math.log2(max(n_fingerprints / _TARGET_BUCKET_ROWS, 1))
    blocks_per_mask = next(
        (n for n in (1, 2, 3) if 64 * n / (radius + n) >= target_bits), 4
    )
    n_blocks = radius + blocks_per_mask
    bit_values = [*(1 << bit for bit in range(63)), -(1 << 63)]
    block_masks = [sum(bit_values[block::n_blocks]) for block in range(n_blocks)]
    return [
        sum(selected)
        for selected in itertools.combinations(block_masks, blocks_per_mask)
    ]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return the union-find root of every node."""
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_spanning_edges(batch: pa.RecordBatch, radius: int) -> Columns:
    batch = batch.sort_by([("tile", "ascending"), ("fingerprint", "ascending")])
    tiles = batch["tile"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    tile_ends = np.searchsorted(tiles, tiles, "right")
    for left, right in find_near_pairs(fingerprints.view(np.uint64), tile_ends, radius):
        roots = _union_components(roots, node_idx[left], node_idx[right])
    has_parent = nodes[roots] != nodes
    return nodes[has_parent], nodes[roots[has_parent]]


def _build_edges(fingerprints: DataFrame, radius: int, chunk_rows: int) -> DataFrame:
    """Build edges between distinct fingerprints that give the same components as all near pairs."""
    n_fingerprints = fingerprints.count()
    masks = build_bucket_masks(radius, n_fingerprints)
    # Hash collisions only merge buckets or tiles, so no matches are lost.
    buckets = (
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    )
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    salted = with_n_chunks(bucketed, find_skewed_keys(bucketed, chunk_rows)).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), n_chunks) AS own",
        "explode(sequence(0, n_chunks - 1)) AS facing",
    )
    tiles = salted.selectExpr(
        "fingerprint",
        "xxhash64(bucket, least(own, facing), greatest(own, facing)) AS tile",
    )
    n_batches = max(
        math.ceil(tiles.count() / _BATCH_ROWS),
        4 * n_partitions(fingerprints.sparkSession),
    )
    batched = tiles.withColumn("lot", F.pmod("tile", F.lit(n_batches)))
    return map_groups(
        batched,
        ["lot"],
        lambda batch: _find_spanning_edges(batch, radius),
        "source long, target long",
    )


def group_fingerprints(
    fingerprinted: DataFrame, radius: int, chunk_rows: int = 8192
) -> DataFrame:
    """Assign a ``component_id`` to each row of ``doc_id`` and ``fingerprint``.

    The component id is the smallest ``doc_id`` reachable through edges of Hamming distance at most
    ``radius``. Buckets with more than ``chunk_rows`` distinct fingerprints are split into chunks,
    and each pair of chunks is compared as one tile.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    fingerprinted = materialize(fingerprinted.select("doc_id", "fingerprint"))
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(_build_edges(nodes, radius, chunk_rows)).toDF(
        "fingerprint", "root"
    )
    connected = nodes.join(roots, "fingerprint")
    min_ids = connected.groupBy("root").agg(F.min("first_id").alias("leader"))
    labeled = nodes.join(
        null_safe_lookup(roots, min_ids, ["root"]), "fingerprint", "left"
    )
    components = labeled.select(
        "fingerprint", F.coalesce("leader", "first_id").alias("component_id")
    )
    return null_safe_lookup(fingerprinted, components, ["fingerprint"])


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the cluster.

    Null, empty and blank texts have fingerprint 0 and are clustered like any other. Each input row
    yields one output row, even with a duplicate or null id. A cluster whose ids are all null has a
    null ``component_id``.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    and exact duplicates are reduced to one row. The list of rows to drop carries no text, so texts
    are shuffled only if Spark finds that list too large to broadcast.
    """
    key = {
        "unnamed": F.isnull("doc_id"),
        "id": F.zeroifnull("doc_id"),
        "hash": F.xxhash64("text"),
    }
    key_cols = [expr.alias(name) for name, expr in key.items()]
    fingerprinted = _fingerprint_texts(
        docs.select(F.struct(*key_cols).alias("doc_id"), "text"), shingle_words
    )
    flagged = group_fingerprints(fingerprinted, radius).selectExpr(
        "doc_id.*", "doc_id = component_id AS leads"
    )
    duplicate_keys = materialize(
        flagged.groupBy(*key, "leads").count().where("count > 1 OR NOT leads")
    )
    keyed = docs.select(*key_cols, F.struct("*").alias("row"))
    deduped = null_safe_lookup(keyed, duplicate_keys, list(key), "left_anti")
    tied_keys = duplicate_keys.where("leads")
    if not tied_keys.isEmpty():
        tied_rows = null_safe_lookup(keyed, tied_keys, list(key), "left_semi")
        deduped = deduped.union(first_per_key(tied_rows, list(key), ["id"]))
    return deduped.select("row.*")
