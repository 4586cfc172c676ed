"""Score document quality with a factorisation machine over word, structure and metadata features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm import ragged
from trackside.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    train_factorisation_machine,
)
from trackside.llm.learning import Classifier, fit_on_sample, iter_chunks
from trackside.llm.texts import ALPHANUMERIC, TextArray, byte_class

_RANK = 6
_WORD_BUCKETS = 1 << 17
_METADATA_BUCKETS = 1 << 12
_N_STRUCTURE_FEATURES = 32
_N_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS + _N_STRUCTURE_FEATURES

# Uppercase letters, digits, punctuation, ! and ?, other symbols, newlines and non-ASCII bytes.
_BYTE_CLASSES = np.stack(
    [
        byte_class(pattern)
        for pattern in (
            rb"[A-Z]",
            rb"[0-9]",
            rb"[.,;:]",
            rb"[!?]",
            rb"[#$%&*+<=>@\\^_`{|}~]",
            rb"\n",
            rb"[\x80-\xFF]",
        )
    ],
    axis=1,
).astype(float)


def _extract_structure_features(
    texts: TextArray, words: TextArray, hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return per-text ratios of each byte class and of short, long and consecutive repeated words."""
    flat_indices = ragged.parent_indices(texts.lengths) * 256 + texts.data
    histograms = np.bincount(flat_indices, minlength=256 * len(texts)).reshape(-1, 256)
    n_words = np.diff(offsets)
    is_repeat = (hashes == np.roll(hashes, 1)) & (ragged.concat_ranges(0, n_words) > 0)
    word_flags = np.stack((words.lengths <= 3, words.lengths >= 16, is_repeat)).astype(
        np.int32
    )
    return np.hstack(
        (
            histograms @ _BYTE_CLASSES / np.maximum(texts.lengths, 1)[:, None],
            (
                ragged.reduce_segments(np.add, word_flags, offsets)
                / np.maximum(n_words, 1)
            ).T,
        )
    )


def extract_features(inputs: pa.RecordBatch) -> SparseRows:
    """Build a sparse feature vector from each row's ``text`` and hashed ``metadata`` list.

    Words are weighted by the square root of their relative frequency to normalise for text length.
    Structure ratios are also square-rooted, so that even a small amount of noise is detectable.
    """
    texts = TextArray.of(inputs["text"])
    words, offsets = texts.lowered().words(ALPHANUMERIC)
    hashes = words.hashes()
    n_words = np.maximum(np.diff(offsets), 1)
    flat_indices = ragged.parent_indices(np.diff(offsets)) * _WORD_BUCKETS + (
        hashes % _WORD_BUCKETS
    ).astype(int)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    text_idx, bucket = np.divmod(flat_indices, _WORD_BUCKETS)
    bag_of_words = SparseRows(
        bucket.astype(np.int32),
        np.sqrt(counts / n_words[text_idx]).astype(np.float32),
        np.searchsorted(text_idx, np.arange(len(texts) + 1)),
    )
    dense_features = np.column_stack(
        (
            np.ones(len(texts)),
            np.log10(n_words) / 2,
            2 * (1 - np.diff(bag_of_words.offsets) / n_words),
            4 * np.sqrt(_extract_structure_features(texts, words, hashes, offsets)),
        )
    )
    dense_indices = (
        _WORD_BUCKETS + _METADATA_BUCKETS + np.arange(dense_features.shape[1])
    )
    metadata = inputs["metadata"].flatten().to_numpy().reshape(len(texts), -1)
    hashed_features = bag_of_words.widened(
        _WORD_BUCKETS + metadata % _METADATA_BUCKETS, np.ones(metadata.shape)
    )
    return hashed_features.widened(
        np.broadcast_to(dense_indices, dense_features.shape), dense_features
    )


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine trained on the output of ``extract_features``."""

    machine: FactorisationMachine

    @classmethod
    def train(cls, sample: pa.RecordBatch, labels: np.ndarray) -> QualityModel:
        """Fit on the rows of ``sample``."""
        features = SparseRows.stacked(
            [extract_features(chunk) for chunk in iter_chunks(sample)]
        )
        return cls(train_factorisation_machine(features, labels, _N_FEATURES, _RANK))

    def logits(self, inputs: pa.RecordBatch) -> np.ndarray:
        """Return the log odds that each row is high quality."""
        return self.machine.logits(extract_features(inputs))


def _build_input_struct(metadata: Sequence[Column | str]) -> Column:
    hashed = F.array(
        *(F.xxhash64(F.lit(i), column) for i, column in enumerate(metadata))
    )
    return F.struct("text", hashed.cast("array<long>").alias("metadata"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    sample_rows: int = 8000,
    sample_bytes: int = 32 << 20,
) -> Classifier:
    """Train a classifier on up to ``sample_rows`` whole documents and ``sample_bytes`` of text.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality); null labels are skipped. If there
    are no negative examples, every score is 1. ``metadata`` lists categorical expressions over
    ``docs``, with null treated as a separate category.
    """
    inputs = _build_input_struct(metadata)
    train = QualityModel.train
    return fit_on_sample(
        docs, labels, inputs, train, sample_rows, sample_bytes, usual_label=1
    )


def quality_score(
    docs: DataFrame, classifier: Classifier, metadata: Sequence[Column | str] = ()
) -> Column:
    """Return the probability that each document is high quality; ``metadata`` must match training.

    A null text is treated as empty, so its score depends on its metadata and lack of structure.
    Rows are scored independently and without a shuffle, so ids and duplicates have no effect.
    """
    return classifier.score(docs, _build_input_struct(metadata))
