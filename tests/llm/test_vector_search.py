"""Tests for exact and approximate vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import vectors
from tests.support import final_plan, collect_sorted_rows
from trackside.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from trackside.llm.neighbours import BucketRegions, nearest_neighbours
from trackside.llm.top_k import exact_top_k, inner_products

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (1, None),
    (2, [None, 1.0]),
    (3, [math.nan, 1.0]),
    (4, [math.inf, 1.0]),
    (None, [9.0, 9.0]),
    (5, [0.0, 0.0]),
    (6, [2.0, 5.0]),
    (-7, [2.0, -5.0]),
    (8, [-1.0, 0.0]),
    (9, [7.0, 7.0, 7.0]),
    (10, []),
]


def _brute_force_top_k(matrix: np.ndarray, step: int, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(matrix), step):
        scores = (matrix * matrix[query_id]).sum(axis=1).tolist()
        top_k = sorted((-score, n) for n, score in enumerate(scores) if n != query_id)[
            :k
        ]
        rows += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize("tile_rows", [12, 10_000])
def test_exact_search_breaks_ties_by_id_for_any_tile_size(spark, tile_rows):
    matrix = np.random.default_rng(0).integers(-2, 3, (300, 4))
    matrix[::3] = matrix[0]
    vectors_df = vectors(spark, enumerate(matrix.tolist()), "long")
    result_df = exact_top_k(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 5, tile_rows
    )
    assert collect_sorted_rows(result_df) == _brute_force_top_k(matrix, 10, 5)
    assert "Join" not in final_plan(result_df)


@pytest.mark.parametrize(
    ("kind", "base", "step"), [("double", 0.1, 2**-56), ("long", 2**55, 1)]
)
def test_exact_search_is_robust_to_rounding_error(spark, kind, base, step):
    rng = np.random.default_rng(5)
    matrix = base + step * rng.integers(-3, 4, (400, 24))
    query_matrix = rng.integers(-3, 4, (20, 24)).astype(matrix.dtype)
    expected = [
        (query_id, rank, n, scores[n])
        for query_id, scores in enumerate(inner_products(query_matrix, matrix), 1000)
        for rank, n in enumerate(np.argsort(-scores, kind="stable")[:3], 1)
    ]
    queries_df = vectors(spark, enumerate(query_matrix.tolist(), 1000), kind)
    result_df = exact_top_k(
        queries_df, vectors(spark, enumerate(matrix.tolist()), kind), 3
    )
    assert collect_sorted_rows(result_df) == expected


def test_integer_scores_are_exact_beyond_double_precision(spark):
    large_value = 2**30 + 1
    vectors_df = vectors(
        spark,
        [
            (0, [large_value, 1]),
            (1, [large_value, 1]),
            (2, [large_value, 2]),
            (3, [2**62, 0]),
        ],
        "long",
    )
    actual = collect_sorted_rows(
        exact_top_k(vectors_df.where("vec_id = 0"), vectors_df, 5)
    )
    assert actual == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, large_value**2 + 2),
        (0, 3, 1, large_value**2 + 1),
    ]


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (
            exact_top_k,
            [(0, 1, -7, 2.0), (0, 2, 6, 2.0), (0, 3, 5, 0.0), (0, 4, 8, -1.0)],
        ),
        (nearest_neighbours, [(0, 1, -7, 2.0), (0, 2, 6, 2.0), (0, 3, 8, -1.0)]),
    ],
)
def test_edge_case_vectors(spark, search, expected):
    vectors_df = vectors(spark, EDGE_CASE_VECTORS)
    assert (
        collect_sorted_rows(
            search(vectors_df.where("vec_id IN (0, 1, 2, 3, 4, 9, 10)"), vectors_df, 20)
        )
        == expected
    )


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_empty_queries_or_candidates(spark, search):
    vectors_df = vectors(spark, EDGE_CASE_VECTORS)
    empty_df = vectors(spark, [])
    assert (
        search(vectors_df, empty_df, 3).count()
        == search(empty_df, vectors_df, 3).count()
        == 0
    )


@pytest.mark.parametrize("shape", ["unit", "uneven lengths", "a third alike"])
def test_approximate_search_meets_recall_target(spark, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 12))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if shape == "uneven lengths":
        matrix *= rng.lognormal(0, 0.7, (1500, 1))
    if shape == "a third alike":
        matrix[::3] = matrix[0]
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    settings = {
        "sample_queries": 50,
        "n_tables": 6,
        "bucket_rows": 16,
        "tile_rows": 128,
    }
    actual = collect_sorted_rows(
        nearest_neighbours(
            vectors_df.where("vec_id % 2 = 0"), vectors_df, 10, **settings
        )
    )
    actual_pairs = {(query_id, n) for query_id, _, n, _ in actual}
    expected_pairs = {
        (query_id, n) for query_id, _, n, _ in _brute_force_top_k(matrix, 2, 10)
    }
    assert len(actual_pairs) == len(actual) == len(expected_pairs)
    assert len(actual_pairs & expected_pairs) >= 0.9 * len(expected_pairs)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [matrix[r[0]] @ matrix[r[2]] for r in actual]
    )


def test_approximate_results_are_independent_of_region_count(spark):
    vectors_df = vectors(
        spark, enumerate(np.random.default_rng(3).normal(size=(600, 12)).tolist())
    )
    settings = {"recall": 0.7, "sample_queries": 30, "n_tables": 3, "bucket_rows": 8}
    multi_region_rows, single_region_rows = (
        collect_sorted_rows(
            nearest_neighbours(
                vectors_df.where("vec_id % 4 = 0"),
                vectors_df,
                5,
                tile_rows=n,
                **settings,
            )
        )
        for n in (16, 10_000)
    )
    assert (
        multi_region_rows == single_region_rows and len(single_region_rows) == 150 * 5
    )


def test_supports_integer_queries_with_float_candidates(spark):
    query_df = vectors(spark, [(0, [1, 2])], "long")
    candidates_df = vectors(spark, [(1, [0.25, 0.25])])
    assert collect_sorted_rows(nearest_neighbours(query_df, candidates_df, 1)) == [
        (0, 1, 1, 0.75)
    ]


def test_region_count_grows_with_table_size():
    queries = pa.array(np.random.default_rng(4).normal(size=(8, 64)).tolist())

    def count_regions(n_rows: int) -> int:
        lsh = CrossPolytopeLSH(
            64, 1.0, n_tables=12, n_bits=(n_rows // 256).bit_length()
        )
        sizes = n_rows // 20, n_rows
        return len(BucketRegions.cheapest(lsh, lsh.probes(queries, 32), sizes, 32_768))

    assert count_regions(50_000) == 1 < count_regions(10**8) < count_regions(10**10)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / math.sqrt(8)
    )


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    matrix = np.random.default_rng(2).normal(size=(20, 7))
    unit_vectors = pa.array(
        (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist()
    )
    lsh = CrossPolytopeLSH(n_dimensions=7, longest=1.0, n_tables=2, n_bits=6)
    probes = lsh.probes(unit_vectors, 64)
    assert np.array_equal(probes[:, :, 0], lsh.buckets(unit_vectors))
    assert sorted(probes[0].ravel()) == list(range(128))
    assert np.array_equal(lsh.probes(unit_vectors, 5), probes[:, :, :5])
