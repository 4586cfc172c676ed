"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) on Spark DataFrames.

Each byte is decomposed into eight binary decisions. Every bit ``prefix``, encoded with a leading 1,
has a tree whose nodes are the contexts of 0 to ``depth`` preceding bytes. A node averages its
Krichevsky-Trofimov (KT) estimate with the product of its children's probabilities. Both depend only
on counts, not on sequence order, so the tree is built by aggregation, one level at a time.

A ``gram`` is an n-gram packed into a long. The predicted byte is the least significant, followed by
its context, most recent byte first.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm import ragged
from trackside.llm.texts import TextArray
from trackside.scratch import materialize

MAX_DEPTH = 6
# Never occurs in valid UTF-8. Used as start-of-text padding and as the predicted end-of-text marker.
BOUNDARY_BYTE = 0xFF

_NODE_KEYS = ["context", "prefix"]


def extract_byte_ngrams(texts: TextArray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed n-gram for every byte and end-of-text marker, plus per-text offsets."""
    padded = np.insert(texts.data, np.repeat(texts.offsets, 8), BOUNDARY_BYTE)
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1).astype(np.int64)
    starts = texts.offsets[:-1] + 8 * np.arange(len(texts)) + 1
    ngram_counts = texts.lengths + 1
    ngrams = windows[ragged.concat_ranges(starts, ngram_counts)]
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return ngrams, ragged.lengths_to_offsets(ngram_counts)


def _explode_bits(ngrams: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, one per ``bit``, with its ``context`` and ``prefix``."""
    return ngrams.selectExpr("*", "explode(sequence(0, 7)) AS place").selectExpr(
        *ngrams.columns,
        "shiftright(gram, 8) AS context",
        "int(shiftright(gram & 255 | 256, place + 1)) AS prefix",
        "shiftright(gram, place) & 1 AS bit",
    )


def _log_gamma(x: str) -> str:
    """Build a SQL log-gamma expression: Stirling's series at ``x + 8``, accurate to 11 digits."""
    z = f"({x} + 8)"
    rising_factorial = " * ".join(f"({x} + {n})" for n in range(8))
    series = f"(1D / 12 - (1D / 360 - (1D / 1260 - 1D / 1680 / {z} / {z}) / {z} / {z}) / {z} / {z})"
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} / {z} - ln({rising_factorial}))"


def _add_node_weights(nodes: DataFrame) -> DataFrame:
    """Add each node's log probability (``weighted``) and the weight of its KT estimate (``stop``).

    The input column ``below`` is the children's total log probability, and is null for leaves.
    """
    lgamma_zeros, lgamma_ones, lgamma_total = map(
        _log_gamma, ("zeros + 0.5D", "ones + 0.5D", "zeros + ones + 1D")
    )
    kt_estimates = nodes.withColumn(
        "own", F.expr(f"{lgamma_zeros} + {lgamma_ones} - {lgamma_total} - ln(pi())")
    )
    return kt_estimates.selectExpr(
        *_NODE_KEYS,
        "zeros",
        "ones",
        "coalesce(greatest(own, below) + log1p(exp(-abs(own - below))) - ln(2), own) AS weighted",
        "coalesce(1 / (1 + exp(below - own)), 1) AS stop",
    )


def _truncate_context_expr(depth: int) -> str:
    return f"context & {(1 << 8 * depth) - 1}"


def build_tree(counts: DataFrame, depth: int) -> DataFrame:
    """Build the tree nodes at every depth from n-gram counts (columns ``gram`` and ``n``).

    Each node's ``p_zero`` and ``p_one`` mix all estimates on the path from the root to that node.
    They apply to contexts that were not seen at any greater depth.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    bit_counts = F.expr("sum(n * (1 - bit)) AS zeros"), F.expr("sum(n * bit) AS ones")
    leaves = _explode_bits(counts).groupBy(*_NODE_KEYS).agg(*bit_counts)
    levels = {
        depth: materialize(
            _add_node_weights(leaves.withColumn("below", F.expr("double(NULL)")))
        )
    }
    sums = [F.sum(name).alias(name) for name in ("zeros", "ones")]
    for level in reversed(range(depth)):
        by_parent = levels[level + 1].groupBy(
            F.expr(f"{_truncate_context_expr(level)} AS context"), "prefix"
        )
        levels[level] = _add_node_weights(
            by_parent.agg(*sums, F.sum("weighted").alias("below"))
        )
    # Top-down pass: each node gets a fraction of `rest`, the weight not assigned to its ancestors.
    mixture_cols = {
        "p_zero": F.expr("p_zero + rest * stop * (zeros + 0.5D) / (zeros + ones + 1)"),
        "p_one": F.expr("p_one + rest * stop * (ones + 0.5D) / (zeros + ones + 1)"),
        "rest": F.expr("rest * (1 - stop)"),
    }
    mixtures = [
        levels[0]
        .selectExpr("*", "0D p_zero", "0D p_one", "1D rest")
        .withColumns(mixture_cols)
    ]
    for level in range(1, depth + 1):
        parents = mixtures[-1].selectExpr("context AS parent", "prefix", *mixture_cols)
        nodes = levels[level].withColumn(
            "parent", F.expr(_truncate_context_expr(level - 1))
        )
        mixtures.append(
            nodes.join(parents, ["parent", "prefix"]).withColumns(mixture_cols)
        )
    prob_exprs = [f"{p} + rest / 2 AS {p}" for p in ("p_zero", "p_one")]
    level_dfs = (
        nodes.selectExpr(f"{n} AS depth", *_NODE_KEYS, *prob_exprs)
        for n, nodes in enumerate(mixtures)
    )
    return reduce(lambda acc, df: acc.union(df), level_dfs)


def score_ngrams(ngrams: DataFrame, tree: DataFrame, depth: int) -> DataFrame:
    """Return each distinct ``gram`` with its ``score``, the log10 probability of its last byte."""
    decisions = _explode_bits(ngrams.select("gram")).withColumn(
        "p", F.expr("double(NULL)")
    )
    # Use the deepest matching node. Resolved rows get a per-gram join key that matches no node,
    # which avoids skew on the few shallow nodes.
    for level in range(depth, -1, -1):
        nodes = tree.where(F.col("depth") == level).withColumnRenamed(
            "context", "known"
        )
        keyed = decisions.withColumn(
            "known", F.expr(f"IF(p IS NULL, {_truncate_context_expr(level)}, ~gram)")
        )
        decisions = keyed.join(nodes, ["known", "prefix"], "left").selectExpr(
            "gram", *_NODE_KEYS, "bit", "coalesce(p, IF(bit = 1, p_one, p_zero)) AS p"
        )
    return decisions.groupBy("gram").agg(
        F.expr("sum(log10(coalesce(p, 0.5D))) AS score")
    )
