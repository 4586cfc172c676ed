"""Test graph algorithms against plain Python, covering long chains, cycles and dangling nodes."""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from trackside.operators import graph

EDGE_SCHEMA = "source int, target int, weight bigint"


def random_edges(seed: int, n_nodes: int, n_edges: int) -> list[tuple[int, int, int]]:
    rng = Random(seed)
    pairs = {(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(n_edges)}
    return [(source, target, rng.randint(1, 9)) for source, target in sorted(pairs)]


def test_find_roots_resolves_long_chain(spark):
    chain = [(node, node - 1 if node else None) for node in range(70)]
    forest_df = spark.createDataFrame([*chain, (-1, None)], "node int, parent int")
    assert collect_sorted_rows(graph.find_roots(forest_df)) == [
        (-1, -1, 0),
        *((n, 0, n) for n in range(70)),
    ]


def test_connected_components_are_labeled_by_min_node(spark):
    path_nodes = Random(4).sample(range(100, 130), 30)
    edges = [
        *random_edges(4, 60, 40),
        *zip(path_nodes, path_nodes[1:], [1] * 29),
        (200, 200, 1),
    ]
    labels = {node: node for edge in edges for node in edge[:2]}
    for _ in labels:
        for source, target, _weight in edges:
            labels[source] = labels[target] = min(labels[source], labels[target])
    components_df = graph.connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    assert collect_sorted_rows(components_df) == sorted(labels.items())


def test_min_label_propagation_finds_shortest_paths_of_any_length(spark):
    detour = [(0, 100, 1), *((n, n + 1, 1) for n in range(100, 112)), (0, 112, 50)]
    edges = [*random_edges(5, 30, 60), *detour, (300, 0, 1)]
    costs = {0: 0}
    for _ in edges:
        for source, target, weight in edges:
            if source in costs:
                costs[target] = min(costs.get(target, math.inf), costs[source] + weight)
    origin_df = spark.createDataFrame([(0, 0)], "node int, label bigint")
    costs_df = graph.propagate_min_labels(
        origin_df,
        spark.createDataFrame(edges, EDGE_SCHEMA),
        lambda cost: cost + F.col("weight"),
    )
    assert costs[112] == 13
    assert collect_sorted_rows(costs_df) == sorted(costs.items())


@pytest.mark.parametrize("has_dead_ends", [True, False])
def test_page_rank_matches_reference_implementation(spark, has_dead_ends):
    edges = random_edges(6, 20, 30)
    nodes = sorted({node for edge in edges for node in edge[:2]})
    dangling_nodes = set(nodes) - {source for source, _, _ in edges}
    assert dangling_nodes
    if not has_dead_ends:
        edges += [(node, nodes[0], 1) for node in dangling_nodes]
    out_weights = {
        node: sum(w for source, _, w in edges if source == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    scores_df = graph.page_rank(spark.createDataFrame(edges, EDGE_SCHEMA), 6, 0.85)
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(scores)
