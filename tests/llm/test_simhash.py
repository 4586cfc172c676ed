"""Tests for SimHash fingerprints and near-duplicate grouping against brute-force references."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_on_whitespace,
)
from tests.support import formatted_plan, collect_sorted_rows
from trackside.llm.bit_slices import find_near_pairs
from trackside.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    group_near_duplicates,
)
from trackside.session import scoped_settings


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(text)
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    set_bits = [
        b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    ]
    return _to_signed_int64(sum(1 << b for b in set_bits))


def _make_near_duplicate_fingerprints(n: int) -> list[int]:
    """Generate fingerprints by flipping a few bits of earlier ones; a third cluster around the first."""
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    while len(fingerprints) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        fingerprints.append(
            (rng.choice(fingerprints) if len(fingerprints) % 3 else fingerprints[0])
            ^ flip_mask
        )
    return fingerprints


def test_edge_case_fingerprints_match_reference(spark):
    actual = collect_sorted_rows(
        compute_fingerprints(make_documents_df(spark, EDGE_CASE_ROWS), 4)
    )
    assert Counter(actual) == Counter(
        (doc_id, _reference_simhash(text)) for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_near_pairs_match_brute_force_within_each_tile(radius):
    fingerprints = _make_near_duplicate_fingerprints(300)
    tile_ends = np.repeat([1, 70, 128, 300], [1, 69, 58, 172])
    batches = find_near_pairs(np.array(fingerprints, np.uint64), tile_ends, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch, strict=True)) == [
        (i, j)
        for i, j in itertools.combinations(range(300), 2)
        if j < tile_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("n_prints", "n_masks"), [(10**3, 5), (10**9, 15), (10**11, 35)]
)
def test_fingerprints_at_hamming_distance_four_share_a_bucket(n_prints, n_masks):
    masks = build_bucket_masks(4, n_prints)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flip_mask & mask for mask in masks)


@pytest.mark.parametrize("chunk_rows", [16, 8192])
def test_groups_match_connected_components(spark, chunk_rows):
    fingerprints = _make_near_duplicate_fingerprints(500)
    component_ids = list(range(len(fingerprints)))
    for i, j in itertools.combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4:
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    rows = enumerate(map(_to_signed_int64, fingerprints))
    fingerprints_df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    groups_df = group_fingerprints(fingerprints_df, 4, chunk_rows)
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == list(
        enumerate(component_ids)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_text(20, 5000)
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (21, long_text + " and more"), (20, long_text)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (n,) for n in (None, -5, 1, 4, 5, 6, 8, 8, 20, 2**62)
    ]


def test_deduplication_shuffles_documents_once(spark):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = formatted_plan(
            drop_near_duplicates(
                make_documents_df(spark, [(1, "a"), (2, "b"), (3, "a")])
            )
        )
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 1


def test_small_duplicate_set_avoids_shuffle_and_sort(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [(1, "a"), (2, "b"), (3, "a")])
    )
    assert not re.search(r"\) (Exchange|Sort)\n", formatted_plan(deduplicated_df))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,), (2,)]


def test_keeps_one_copy_of_heavily_duplicated_row(spark):
    rows = (
        [(5, "hot")] * 300 + [(6, "hot")] * 2 + [(None, "other")] * 2 + [(7, "single")]
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "text"
        )
    assert actual == [(None, "other"), (5, "hot"), (7, "single")]


def test_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        group_near_duplicates(docs_df).count()
        == drop_near_duplicates(docs_df).count()
        == 0
    )
