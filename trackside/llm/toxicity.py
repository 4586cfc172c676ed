"""Toxicity classification with a bidirectional GRU over sliding windows of text.

Each word is represented by its word embedding, falling back to its stem's, plus its character
n-gram embeddings. A text's score is the maximum over its windows, so a long text cannot dilute an
insult. Labels are only available per document (multiple-instance learning), so training alternates
between selecting each document's highest-scoring window and fitting on it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm import gru, ragged
from trackside.llm.learning import (
    Adam,
    Classifier,
    Parameters,
    fit_on_sample,
    iter_chunks,
    scatter_add_rows,
)
from trackside.llm.texts import ALPHANUMERIC, TextArray, splitmix64
from trackside.llm.word_evidence import (
    WordEvidence,
    compute_dedup_weights,
    hash_stems,
    compute_word_evidence,
)

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_EMBEDDING_SIZE = 6
_HIDDEN_SIZE = 12
_VOCABULARY_SIZE = 4096
_COMMON_WORD_FRACTION = 0.1
_NGRAM_BYTES = (3, 5)
_NGRAM_BUCKETS = 1 << 15
# Minimum divisor when averaging n-gram embeddings, so no single n-gram dominates a short word.
_MIN_NGRAMS = 16
_WINDOWS_PER_BATCH = 1024

_LEARNING_RATE_BY_EPOCH = (0.02, 0.01, 0.004)
_STEPS_PER_EPOCH = 120
_WINDOWS_PER_KIND = 48
# Fraction of training words represented only by character n-grams, to simulate misspellings.
_WORD_DROPOUT = 0.05
# Sample weight of a toxic-labeled text with no indicative word, which is probably mislabeled.
_UNSUPPORTED_WEIGHT = 0.001
# Fraction of toxic training windows whose indicative words are injected into a clean window.
_AUGMENTATION_RATE = 0.8


def _lowercase_unicode(texts: TextArray) -> TextArray:
    """Apply Unicode lowercasing, replacing any invalid UTF-8."""
    try:
        strings = texts.to_arrow().cast(pa.large_string())
    except pa.ArrowInvalid:
        strings = pa.array(
            [text.decode(errors="replace") for text in texts.to_arrow().to_pylist()]
        )
    return TextArray.of(pc.utf8_lower(strings))


def _hash_char_ngrams(words: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-grams and their count per word. N-grams may include boundary padding."""
    padded = np.insert(words.data, np.repeat(words.offsets, 8), ord(" "))
    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts = words.offsets[:-1] + 8 * np.arange(len(words)) + 7
    byte_windows = byte_windows[ragged.concat_ranges(starts, words.lengths)]
    ngrams = np.stack(
        [byte_windows & ((1 << 8 * n) - 1) for n in _NGRAM_BYTES], axis=1
    ).ravel()
    return (splitmix64(ngrams) % _NGRAM_BUCKETS).astype(np.intp), words.lengths * len(
        _NGRAM_BYTES
    )


@dataclass(frozen=True)
class SlidingWindows:
    """A batch of tokenized texts and the overlapping windows that cover them.

    ``tokens`` are indices into ``words``, whose last entry is an empty word that pads short windows.
    """

    words: TextArray
    tokens: np.ndarray
    token_offsets: np.ndarray
    matrix: np.ndarray
    window_offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextArray) -> SlidingWindows:
        """Split texts into sliding windows. A text with no words has no windows."""
        words, offsets = _lowercase_unicode(texts).words(ALPHANUMERIC)
        words, tokens = words.distinct()
        n_words = np.diff(offsets)
        n_windows = (n_words > 0) - (
            -np.maximum(n_words - WINDOW_WORDS, 0) // WINDOW_STRIDE
        )
        text_idx = ragged.parent_indices(n_windows)
        starts = offsets[text_idx] + WINDOW_STRIDE * ragged.concat_ranges(0, n_windows)
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        matrix = np.where(
            positions < offsets[text_idx + 1],
            tokens.take(positions, mode="clip"),
            len(words),
        )
        padded = TextArray(words.data, np.append(words.offsets, len(words.data)))
        return cls(
            padded, tokens, offsets, matrix, ragged.lengths_to_offsets(n_windows)
        )

    def is_real(self, matrix: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding tokens in ``matrix``."""
        return matrix < len(self.words) - 1

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window, skipping texts with none."""
        n_windows = np.diff(self.window_offsets)
        order = np.lexsort((-scores, ragged.parent_indices(n_windows)))
        return order[self.window_offsets[:-1][n_windows > 0]]


@dataclass(frozen=True)
class ToxicityNetwork:
    """The model's vocabulary (sorted word and stem hashes), embeddings and GRU weights."""

    vocabulary: np.ndarray
    vectors: Parameters
    weights: Parameters

    def _word_rows(self, words: TextArray) -> np.ndarray:
        """Look up each word's embedding row, falling back to its longest stem, then the OOV row."""
        rows = np.full(len(words), len(self.vocabulary))
        for hashes in (*hash_stems(words), words.hashes()):
            indices = np.searchsorted(self.vocabulary, hashes)
            rows = np.where(
                self.vocabulary.take(indices, mode="clip") == hashes, indices, rows
            )
        return rows

    def _spellings(self, ngrams: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        embeddings = np.ascontiguousarray(self.vectors["gram"].T).take(ngrams, axis=1)
        totals = ragged.reduce_segments(
            np.add, embeddings, ragged.lengths_to_offsets(ngram_counts)
        )
        return (totals / np.maximum(ngram_counts, _MIN_NGRAMS).astype(totals.dtype)).T

    def window_logits(self, windows: SlidingWindows) -> np.ndarray:
        """Return the toxicity logit of each window."""
        word_embeddings = self.vectors["word"][self._word_rows(windows.words)]
        ngram_embeddings = self._spellings(*_hash_char_ngrams(windows.words))
        gates = gru.project_inputs(
            self.weights, np.hstack((word_embeddings, ngram_embeddings))
        )
        logits = np.empty(windows.matrix.shape[1])
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            matrix = windows.matrix[:, batch_slice]
            logits[batch_slice] = gru.window_logits(
                self.weights, gates, matrix, windows.is_real(matrix)
            )
        return logits

    def logits(self, inputs: pa.RecordBatch) -> np.ndarray:
        """Return the maximum window logit of each text."""
        windows = SlidingWindows.of(TextArray.of(inputs["text"]))
        max_logits = ragged.reduce_segments(
            np.maximum, self.window_logits(windows), windows.window_offsets
        )
        return np.where(np.diff(windows.window_offsets), max_logits, -np.inf)

    def gradients(
        self,
        windows: SlidingWindows,
        matrix: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> Parameters:
        """Compute the loss gradients for a batch ``matrix`` of indices into ``windows.words``."""
        vocab_size = len(self.vocabulary)
        unique_tokens, word_idx = np.unique(matrix.ravel(), return_inverse=True)
        words = TextArray.of(windows.words.to_arrow().take(unique_tokens))
        is_dropped = rng.random(matrix.size) < _WORD_DROPOUT
        rows = np.where(is_dropped, vocab_size, self._word_rows(words)[word_idx])
        ngrams, ngram_counts = _hash_char_ngrams(words)
        inputs = np.hstack(
            (
                self.vectors["word"][rows],
                self._spellings(ngrams, ngram_counts)[word_idx],
            )
        )
        d_weights, d_inputs = gru.gradients(
            self.weights, inputs, windows.is_real(matrix), labels
        )
        d_word, d_ngram = np.hsplit(d_inputs, 2)
        d_ngram = scatter_add_rows(d_ngram, word_idx, len(words))
        d_ngram /= np.maximum(ngram_counts, _MIN_NGRAMS)[:, None]
        return d_weights | {
            "word": scatter_add_rows(d_word, rows, vocab_size + 1),
            "gram": scatter_add_rows(
                np.repeat(d_ngram, ngram_counts, axis=0), ngrams, _NGRAM_BUCKETS
            ),
        }


def _init_network(
    words: TextArray, evidence: WordEvidence, rng: np.random.Generator
) -> ToxicityNetwork:
    """Create a network with word embeddings initialized from the evidence scores.

    Indicative and common words get an embedding; other rare words are excluded to avoid memorizing
    the training texts. Benign words that start with an indicative stem also get their own, so that
    they do not fall back to the stem's.
    """
    has_stem = np.isin(hash_stems(words), evidence.stems).any(axis=0)
    is_eligible = (
        (evidence.by_word > 0) | has_stem | (evidence.spread > _COMMON_WORD_FRACTION)
    )
    ranking = np.lexsort((-evidence.spread, ~has_stem, -evidence.by_word))[
        :_VOCABULARY_SIZE
    ]
    word_idx = ranking[: max(np.count_nonzero(is_eligible), 1)]
    stem_idx = np.argsort(-evidence.by_stem, kind="stable")[:_VOCABULARY_SIZE]
    hashes = np.concatenate((words.hashes()[word_idx], evidence.stems[stem_idx]))
    evidence_scores = np.concatenate(
        (evidence.by_word[word_idx], evidence.by_stem[stem_idx])
    )
    vocabulary, first_idx = np.unique(hashes, return_index=True)
    embeddings = {
        name: rng.normal(0, 0.02, (n_rows, _EMBEDDING_SIZE)).astype(np.float32)
        for name, n_rows in (("word", len(vocabulary) + 1), ("gram", _NGRAM_BUCKETS))
    }
    embeddings["word"][:-1] += 2 * evidence_scores[first_idx, None]
    weights = gru.init_parameters(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
    return ToxicityNetwork(vocabulary, embeddings, weights)


def _inject_toxic_words(
    matrix: np.ndarray,
    clean_windows: np.ndarray,
    augment_mask: np.ndarray,
    evidence: WordEvidence,
) -> np.ndarray:
    """Inject the indicative words of the windows in ``augment_mask`` into ``clean_windows``.

    This keeps the model from learning spurious correlations with words that happen to appear next
    to an insult. Windows with no indicative word are left unchanged.
    """
    is_indicative = evidence.by_word[matrix] > 0.5
    return np.where(
        augment_mask & is_indicative.any(axis=0) & ~is_indicative, clean_windows, matrix
    )


def train_network(
    sample: pa.RecordBatch, labels: np.ndarray, seed: int = 0
) -> ToxicityNetwork:
    """Train on toxic texts' top windows, with hard and random negatives from clean texts."""
    rng = np.random.default_rng(seed)
    windows = SlidingWindows.of(TextArray.of(sample["text"]))
    dedup_weights = compute_dedup_weights(
        windows.words.hashes()[windows.tokens], windows.token_offsets
    )
    evidence = compute_word_evidence(
        windows.words, windows.tokens, windows.token_offsets, labels, dedup_weights
    )
    network = _init_network(windows.words, evidence, rng)
    optimizer = Adam(network.vectors | network.weights, epsilon=1e-5)
    text_idx = ragged.parent_indices(np.diff(windows.window_offsets))
    max_evidence = ragged.reduce_segments(
        np.maximum, evidence.by_word[windows.tokens], windows.token_offsets
    )
    label_confidence = np.where(labels == 1, max_evidence**2 + _UNSUPPORTED_WEIGHT, 1)
    is_toxic = labels[text_idx] == 1
    weights = (dedup_weights * label_confidence)[text_idx]
    scores = (
        evidence.by_word[windows.matrix].max(axis=0) + rng.random(len(text_idx)) / 10
    )
    for epoch, learning_rate in enumerate(
        _LEARNING_RATE_BY_EPOCH if len(text_idx) else ()
    ):
        if epoch:
            chunks = (
                SlidingWindows.of(TextArray.of(chunk["text"]))
                for chunk in iter_chunks(sample)
            )
            scores = np.concatenate([network.window_logits(chunk) for chunk in chunks])
        top_idx = windows.worst(scores)
        strata = (
            top_idx[is_toxic[top_idx]],
            top_idx[~is_toxic[top_idx]],
            np.flatnonzero(~is_toxic),
        )
        shape = _STEPS_PER_EPOCH, _WINDOWS_PER_KIND
        sampled_idx = [
            rng.choice(s, shape, p=weights[s] / weights[s].sum())
            for s in strata
            if len(s)
        ]
        for batch_idx in np.hstack(sampled_idx):
            # The last stratum holds the random negatives, sampled from all clean windows.
            clean_windows = windows.matrix[
                :, np.resize(batch_idx[-_WINDOWS_PER_KIND:], len(batch_idx))
            ]
            augment_mask = is_toxic[batch_idx] & (
                rng.random(len(batch_idx)) < _AUGMENTATION_RATE
            )
            matrix = _inject_toxic_words(
                windows.matrix[:, batch_idx], clean_windows, augment_mask, evidence
            )
            optimizer.step(
                network.gradients(windows, matrix, is_toxic[batch_idx], rng),
                learning_rate,
            )
    return network


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 16 << 20,
) -> Classifier:
    """Fit a classifier on up to ``sample_rows`` whole documents and ``sample_bytes`` of text.

    ``labels`` has ``doc_id`` and ``label``, where 1 means toxic. Null labels are skipped. If no
    document is labeled toxic, every score is 0.
    """
    return fit_on_sample(
        docs,
        labels,
        F.struct("text"),
        train_network,
        sample_rows,
        sample_bytes,
        usual_label=0,
    )


def toxicity_score(docs: DataFrame, classifier: Classifier) -> Column:
    """Return the toxicity probability of each row of ``docs``, computed over its full text.

    A trained network scores a text 0 if it is null, empty or has no words. Rows are scored
    independently and without a shuffle, so ids and duplicates do not affect the result.
    """
    return classifier.score(docs, F.struct("text"))
