"""A factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trackside.llm import ragged
from trackside.llm.learning import sigmoid, scatter_add_rows

_N_STEPS = 600
_BATCH_ROWS = 48
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
# A nonzero initial AdaGrad accumulator keeps updates small for rare features with tiny gradients.
_INITIAL_ACCUMULATOR = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stacked(cls, parts: Sequence[SparseRows]) -> SparseRows:
        """Concatenate the rows of all ``parts``."""
        columns = zip(
            *((p.features, p.values, np.diff(p.offsets)) for p in parts), strict=True
        )
        features, values, lengths = map(np.concatenate, columns)
        return cls(features, values, ragged.lengths_to_offsets(lengths))

    def take(self, indices: np.ndarray) -> SparseRows:
        """Select rows by index."""
        lengths = np.diff(self.offsets)[indices]
        entries = ragged.concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.features[entries],
            self.values[entries],
            ragged.lengths_to_offsets(lengths),
        )

    def widened(self, features: np.ndarray, values: np.ndarray) -> SparseRows:
        """Return a copy with ``features[i]`` and ``values[i]`` appended to each row ``i``."""
        row_ends = np.repeat(self.offsets[1:], features.shape[1])
        return SparseRows(
            np.insert(self.features, row_ends, features.ravel()),
            np.insert(self.values, row_ends, values.ravel()),
            self.offsets + features.shape[1] * np.arange(len(self.offsets)),
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A second-order factorisation machine.

    ``weights`` has one column per feature: its linear weight, followed by its latent factors.
    A constant feature serves as the bias.
    """

    weights: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights.take(rows.features, axis=1) * rows.values
        sums = ragged.reduce_segments(np.add, terms, rows.offsets)
        sum_squares = ragged.reduce_segments(
            np.add, np.square(terms[1:]).sum(axis=0), rows.offsets
        )
        # Pairwise interactions in linear time: (square of the sum - sum of the squares) / 2.
        return (
            sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_squares) / 2,
            terms,
            sums,
        )

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features and the mean cross-entropy gradient for their weights."""
        logits, terms, sums = self._forward(rows)
        row_indices = ragged.parent_indices(np.diff(rows.offsets))
        entry_grads = sums.take(row_indices, axis=1) - terms
        entry_grads[0] = 1
        entry_grads *= (
            rows.values * ((sigmoid(logits) - labels) / len(labels))[row_indices]
        )
        features, inverse = np.unique(rows.features, return_inverse=True)
        return features, scatter_add_rows(entry_grads.T, inverse, len(features)).T


def train_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, n_features: int, rank: int, seed: int = 0
) -> FactorisationMachine:
    """Train a factorisation machine with AdaGrad on random mini-batches."""
    rng = np.random.default_rng(seed)
    weights = rng.normal(0, 0.01, (1 + rank, n_features)).astype(np.float32)
    model = FactorisationMachine(weights)
    accumulator = np.full_like(weights, _INITIAL_ACCUMULATOR)
    for batch in rng.integers(len(labels), size=(_N_STEPS, _BATCH_ROWS)):
        features, gradient = model.gradient(rows.take(batch), labels[batch])
        gradient += _WEIGHT_DECAY * weights[:, features]
        accumulator[:, features] += gradient * gradient
        weights[:, features] -= (
            _LEARNING_RATE * gradient / np.sqrt(accumulator[:, features])
        )
    return model
