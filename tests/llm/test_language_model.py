"""Test the context tree against its recursive definition and the baseline against unigram counts."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lowered,
    generate_text,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows
from trackside.llm.context_tree import score_ngrams
from trackside.llm.language_model import fit_language_model, score_texts

DEPTH = 2
TRAINING_TEXTS = [generate_text(n, 12) for n in range(6)] + ["", None, "ABAB abab"]
SCORING_TEXTS = [TRAINING_TEXTS[0], generate_text(50, 6), "Zq 漢", "", None]


def _iter_bit_contexts(text: str | None):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\xff" * DEPTH + lowered(text) + b"\xff"
    for offset in range(DEPTH, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:n], data[offset - DEPTH : offset][::-1], bits[n]) for n in range(8)
        )


def _weighted_log_prob(events: list[tuple], depth: int = 0) -> float:
    kt_log_prob, bit_counts = 0.0, Counter()
    for _, _, bit in events:
        kt_log_prob += math.log((bit_counts[bit] + 0.5) / (bit_counts.total() + 1))
        bit_counts[bit] += 1
    if depth == DEPTH:
        return kt_log_prob
    children_log_prob = sum(
        _weighted_log_prob(
            [event for event in events if event[1][depth] == byte], depth + 1
        )
        for byte in {context[depth] for _, context, _ in events}
    )
    return np.logaddexp(kt_log_prob, children_log_prob) - math.log(2)


def _reference_tree_score(text: str | None) -> float:
    train_events = [
        event
        for train_text in TRAINING_TEXTS
        for event in _iter_bit_contexts(train_text)
    ]
    log_prob = 0.0
    for event in _iter_bit_contexts(text):
        tree_events = [
            train_event for train_event in train_events if train_event[0] == event[0]
        ]
        log_prob += _weighted_log_prob([*tree_events, event]) - _weighted_log_prob(
            tree_events
        )
    return log_prob / math.log(10)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, enumerate(TRAINING_TEXTS)), DEPTH
    )


@pytest.mark.parametrize("shared_keys", [0, 30, 10_000])
def test_scores_match_reference_for_any_shared_key_count(spark, model, shared_keys):
    scored = score_texts(
        make_documents_df(spark, enumerate(SCORING_TEXTS)), model, shared_keys
    )
    scores = [score for _, score in collect_sorted_rows(scored, "doc_id", "score")]
    assert scores == pytest.approx(
        [_reference_tree_score(text) for text in SCORING_TEXTS], rel=1e-8
    )


@pytest.mark.parametrize("context", [b"ab", b"?b", b"??"])
def test_next_byte_probabilities_sum_to_one(spark, model, context):
    ngrams = spark.range(256).selectExpr(f"{int.from_bytes(context) << 8} + id AS gram")
    scores = collect_sorted_rows(score_ngrams(ngrams, model.tree, DEPTH), "score")
    assert sum(10**score for (score,) in scores) == pytest.approx(1)


def test_baseline_matches_unigram_counts_on_edge_case_rows(spark):
    train_rows = EDGE_CASE_ROWS[::2]
    counts = Counter(
        token for _, text in train_rows for token in [*split_on_whitespace(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        token_counts = [counts[token] for token in [*split_on_whitespace(text), None]]
        base_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected[
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            round(base_score, 4),
        ] += 1
    fitted = fit_language_model(make_documents_df(spark, train_rows))
    rows = score_texts(
        make_documents_df(spark, EDGE_CASE_ROWS), fitted, shared_keys=200
    ).collect()
    assert Counter((*row[:4], round(row.base_score, 4)) for row in rows) == expected
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in rows}
    assert bits_per_byte[7] < 3 < 8 < bits_per_byte[5]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    empty_docs = make_documents_df(spark, [])
    untrained = fit_language_model(empty_docs)
    (row,) = score_texts(
        make_documents_df(spark, [(1, "two words")]), untrained
    ).collect()
    assert row == pytest.approx((1, 3, 0, 0, 0, -80 * math.log10(2), 8))
    assert score_texts(empty_docs, untrained).count() == 0
