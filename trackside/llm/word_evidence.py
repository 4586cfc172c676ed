"""Score words and word stems as indicators of toxicity, using counts from a training sample.

Text-level labels do not identify which tokens are toxic, so these scores give the network a prior
on where to look. Stems pool the counts of inflected forms that are too rare to score individually.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from trackside.llm import ragged
from trackside.llm.texts import TextArray, splitmix64

_STEM_LENGTHS = range(4, 11)
# Log-likelihood ratio thresholds: confidence is 0 up to the first and reaches 1 at the second.
_TEXT_RATIOS = (7, 12)
_FORM_RATIOS = (14, 22)
# A stem must occur in at least this many toxic texts, or it may just reflect one text's topic.
_MIN_TEXTS = 2
# Cap the count of each word form so that a single toxic word cannot dominate its stems' scores.
_MAX_PER_FORM = 2


def hash_stems(words: TextArray) -> np.ndarray:
    """Hash word prefixes, one row per stem length; 0 unless the word is longer than the stem."""
    data = np.append(words.data, np.uint8(0))
    starts = words.offsets[:-1]
    lengths = words.lengths
    hashes = np.zeros(len(words), np.uint64)
    stems = []
    for n in range(1, _STEM_LENGTHS.stop):
        hashes = splitmix64(hashes + data.take(starts + n - 1, mode="clip"))
        if n in _STEM_LENGTHS:
            stems.append(hashes * (lengths > n))
    return np.stack(stems)


def compute_dedup_weights(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Weight each text, given as word hashes, by the inverse of its MinHash near-duplicate count.

    Without this weight, every rare word in a heavily duplicated toxic text would score as toxic.
    """
    bigram_hashes = hashes + np.roll(hashes, 1)
    bucket_sizes = []
    for _ in range(5):
        bigram_hashes = splitmix64(bigram_hashes)
        min_hashes = ragged.reduce_segments(np.minimum, bigram_hashes, offsets)
        _, bucket_ids, counts = np.unique(
            min_hashes, return_inverse=True, return_counts=True
        )
        bucket_sizes.append(counts[bucket_ids])
    return 1 / np.median(bucket_sizes, axis=0)


@dataclass(frozen=True)
class WordEvidence:
    """Toxicity evidence scores, from 0 to 1, for each word and each of the hashed ``stems``.

    ``spread`` is the document frequency: the fraction of texts that contain the word.
    """

    by_word: np.ndarray
    spread: np.ndarray
    stems: np.ndarray
    by_stem: np.ndarray


def _distinct_pairs(left: np.ndarray, right: np.ndarray, n_right: int):
    pairs = np.sort(left * n_right + right)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_right)


def _confidence_score(
    n_total: np.ndarray, n_toxic: np.ndarray, prior: float, thresholds: tuple
) -> np.ndarray:
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1e-9) / np.maximum(n_total * rate, 1e-9))
        for count, rate in ((n_toxic, prior), (n_total - n_toxic, 1 - prior))
    )
    return np.interp(log_likelihood_ratio, thresholds, (0, 1))


def _purity_score(n_total: np.ndarray, n_toxic: np.ndarray, prior: float) -> np.ndarray:
    """Rescale the toxic fraction: 0 up to midway between ``prior`` and 1, and 1 if all toxic."""
    return np.interp(n_toxic / np.maximum(n_total, 1e-9), ((1 + prior) / 2, 1), (0, 1))


def _score_stems(
    hashes: np.ndarray,
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Score each word's stem in ``hashes``, given occurrences as paired text and word IDs."""
    stems, word_to_stem = np.unique(hashes, return_inverse=True)
    prior = np.average(labels, weights=weights)
    toxic_weights = weights * labels
    n_total, n_toxic = (
        np.bincount(word_ids, w[text_ids], len(hashes))
        for w in (weights, toxic_weights)
    )
    cap_factor = _MAX_PER_FORM / np.maximum(n_total, _MAX_PER_FORM)
    counts = np.bincount(word_to_stem, cap_factor * n_total), np.bincount(
        word_to_stem, cap_factor * n_toxic
    )
    is_toxic = toxic_weights[text_ids] > 0
    toxic_text_ids, stem_ids = _distinct_pairs(
        text_ids[is_toxic], word_to_stem[word_ids[is_toxic]], len(stems)
    )
    has_support = (
        np.bincount(stem_ids, toxic_weights[toxic_text_ids], len(stems)) >= _MIN_TEXTS
    )
    scores = _confidence_score(*counts, prior, _FORM_RATIOS) * _purity_score(
        *counts, prior
    )
    return (scores * (has_support & (stems > 0)))[word_to_stem]


def compute_word_evidence(
    words: TextArray,
    tokens: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> WordEvidence:
    """Score words and stems. ``tokens`` index into ``words``, and texts start at ``offsets``.

    Stems are also scored without the toxic texts that a word already explains. This surfaces
    toxic terms from rare languages among the few remaining texts.
    """
    n_words = len(words)
    prior = np.average(labels, weights=weights)
    text_ids, word_ids = _distinct_pairs(
        ragged.parent_indices(np.diff(offsets)), tokens, n_words
    )
    n_total, n_toxic = (
        np.bincount(word_ids, w[text_ids], n_words) for w in (weights, weights * labels)
    )
    purity = _purity_score(n_total, n_toxic, prior)
    word_scores = _confidence_score(n_total, n_toxic, prior, _TEXT_RATIOS) * purity
    residual_weights = weights * (
        1 - labels * ragged.reduce_segments(np.maximum, word_scores[tokens], offsets)
    )
    stems = hash_stems(words)
    stem_scores = np.zeros(stems.shape)
    for row, hashes in enumerate(stems):
        scores = (
            _score_stems(hashes, text_ids, word_ids, labels, w)
            for w in (weights, residual_weights)
        )
        stem_scores[row] = np.maximum(*scores)
    toxic_stems, first_indices = np.unique(stems[stem_scores > 0], return_index=True)
    word_scores = np.maximum(word_scores, stem_scores.max(axis=0) * purity)
    return WordEvidence(
        word_scores,
        n_total / weights.sum(),
        toxic_stems,
        stem_scores[stem_scores > 0][first_indices],
    )
