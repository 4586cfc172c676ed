"""Graph algorithms as iterative joins. Edges have the columns ``source`` and ``target``.

Nodes and edges stay distributed; each loop runs to completion and checkpoints its state to the
shared directory. Edges are joined to nodes with ``null_safe_lookup`` and are not pre-partitioned
by source, so the edges of a high-degree node can be split across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.operators.keyed import null_safe_lookup
from trackside.scratch import LoopState, materialize

# Iterations planned as one query between checkpoints.
_STEPS_PER_WRITE = 5
# Each relaxation references its labels twice, doubling the size of the query plan.
_RELAXATIONS_PER_WRITE = 2


def find_roots(forest: DataFrame) -> DataFrame:
    """Resolve ``node`` and ``parent`` (null for a root) to ``node``, ``root`` and ``n_links``.

    Pointer jumping doubles the distance covered in each iteration, so a chain of a million links
    takes twenty iterations. Every parent must also be a node, and the input must be acyclic.
    """
    state = LoopState(forest)
    n_unresolved = state.advance(
        forest.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "IF(parent IS NULL, 0L, 1L) AS n_links",
            "parent IS NULL AS arrived",
        ),
        F.expr("count_if(NOT arrived)"),
    )
    while n_unresolved:
        ancestors = state.rows.toDF("root", "next_root", "more_links", "arrived")
        updated = null_safe_lookup(
            state.rows.where("NOT arrived").drop("arrived"), ancestors, ["root"]
        )
        updated = updated.selectExpr(
            "node", "next_root", "n_links + more_links", "arrived"
        )
        n_unresolved = state.advance(
            state.rows.where("arrived").union(updated), F.expr("count_if(NOT arrived)")
        )
    return state.rows.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node weakly connected to it.

    Each iteration links every node to its smallest neighbour, if smaller than itself, and contracts
    the resulting trees to their roots. Two iterations at least halve the number of nodes that still
    have edges, regardless of graph diameter. Pass isolated nodes as self-loops.
    """
    canonical_edge = [
        "greatest(source, target) AS source",
        "least(source, target) AS target",
    ]
    count_unmerged = F.expr("count_if(source <> target)")
    graph = LoopState(edges)
    n_unmerged = graph.advance(
        edges.selectExpr(*canonical_edge).distinct(), count_unmerged
    )
    labels = None
    while labels is None or n_unmerged:
        endpoints = graph.rows.selectExpr(
            "explode(array(source, target)) AS node", "target"
        )
        parents = endpoints.groupBy("node").agg(
            F.expr("nullif(min(target), node) AS parent")
        )
        roots = find_roots(parents).select("node", "root")
        if labels is None:
            labels = roots.toDF("node", "component")
        else:
            labels = materialize(_relabel(labels, "component", roots))
        contracted = _relabel(_relabel(graph.rows, "source", roots), "target", roots)
        contracted = (
            contracted.where("source <> target").selectExpr(*canonical_edge).distinct()
        )
        n_unmerged = graph.advance(contracted, count_unmerged)
    return labels


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = null_safe_lookup(df, roots.toDF(column, "root"), [column], "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def propagate_min_labels(
    origins: DataFrame, edges: DataFrame, extend_label: Callable[[Column], Column]
) -> DataFrame:
    """Compute the minimum ``label`` for each ``node`` reachable from ``origins``.

    Uses Bellman-Ford relaxation. ``extend_label`` maps the label at an edge's source to the label
    at its target and may use the edge's columns. It must return null if the edge cannot be
    traversed, and must never decrease the label. A label is any sortable value, such as a time or
    a struct of cost and path. Only newly improved labels are joined to ``edges``, which is read in
    every iteration and should be materialized.
    """
    min_label = F.min("label")
    previous_label = F.min(F.when(F.col("held"), F.col("label")))
    state = LoopState(origins)
    n_improved = state.advance(
        origins.selectExpr("node AS source", "label", "true AS improved"),
        F.count_if("improved"),
    )
    while n_improved:
        labels = state.rows
        for _ in range(_RELAXATIONS_PER_WRITE):
            frontier_edges = null_safe_lookup(
                edges, labels.where("improved"), ["source"]
            )
            candidates = frontier_edges.select(
                "target", extend_label(F.col("label")), F.lit(False)
            )
            labels = (
                labels.selectExpr("source", "label", "true AS held")
                .union(candidates)
                .groupBy("source")
                .agg(
                    min_label.alias("label"),
                    (~min_label.eqNullSafe(previous_label)).alias("improved"),
                )
                .where("label IS NOT NULL")
            )
        n_improved = state.advance(labels, F.count_if("improved"))
    return state.rows.selectExpr("source AS node", "label")


def page_rank(edges: DataFrame, n_iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` after ``n_iterations``; edges need a ``weight``.

    Scores start uniform and sum to 1. The mass of dangling nodes is redistributed over all nodes.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, 0L) AS (source, weight)"
    )
    nodes = LoopState(edges)
    n_nodes, n_dangling = nodes.advance(
        endpoints.groupBy("source").agg(F.sum("weight").alias("total")),
        F.expr("struct(count(*), count_if(total = 0))"),
    )
    uniform_score = 1 / max(n_nodes, 1)
    transitions = null_safe_lookup(edges, nodes.rows, ["source"]).selectExpr(
        "source", "target", "weight / total AS share", "false AS dead_end"
    )
    # Add zero-weight self-loops so that nodes without incoming edges are not dropped.
    links = materialize(
        transitions.union(nodes.rows.selectExpr("source", "source", "0D", "total = 0"))
    )
    state = LoopState(nodes.rows.select("source", F.lit(uniform_score).alias("score")))
    dangling_mass = n_dangling * uniform_score
    # Each step needs the latest dangling mass, so steps are batched only without dangling nodes.
    steps_per_write = 1 if n_dangling else _STEPS_PER_WRITE
    for n_completed in range(0, n_iterations, steps_per_write):
        scores = state.rows
        incoming_score = damping * F.expr("sum(score * share)")
        score = incoming_score + (1 - damping + damping * dangling_mass) * uniform_score
        for _ in range(min(steps_per_write, n_iterations - n_completed)):
            contributions = null_safe_lookup(
                links, scores.select("source", "score"), ["source"]
            )
            scores = contributions.groupBy(F.col("target").alias("source")).agg(
                score.alias("score"), F.max("dead_end").alias("dead_end")
            )
        dangling_mass = (
            state.advance(scores, F.expr("sum(IF(dead_end, score, 0))")) or 0.0
        )
    return state.rows.selectExpr("source AS node", "score")
