"""Shared classifier utilities: bounded training samples, an optimizer, and scoring."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm import ragged
from trackside.llm.tasks import CHUNK_BYTES, prepare_workers, release_memory
from trackside.llm.texts import TextArray
from trackside.operators.keyed import first_per_key
from trackside.scratch import materialize

Parameters = dict[str, np.ndarray]

# Texts larger than 1 / _MIN_TEXTS of the byte budget are excluded from the sample.
_MIN_TEXTS = 16


class Model(Protocol):
    """A model that classifies documents from ``text`` and any other inputs it was fitted on."""

    def logits(self, inputs: pa.RecordBatch) -> np.ndarray:
        """Return the log odds of label 1 for each row."""


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * np.tanh(0.5 * logits) + 0.5


def scatter_add_rows(
    rows: np.ndarray, indices: np.ndarray, n_output_rows: int
) -> np.ndarray:
    """Sum ``rows`` by target index. This is the gradient of an embedding lookup."""
    return np.stack(
        [np.bincount(indices, column, n_output_rows) for column in rows.T], axis=1
    )


def iter_chunks(inputs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive chunks of bounded text size."""
    return (
        inputs[span]
        for span in ragged.iter_batch_slices(
            TextArray.of(inputs["text"]).lengths, CHUNK_BYTES
        )
    )


class Adam:
    """The Adam optimizer (Kingma and Ba) with default decay rates. Updates parameters in place."""

    def __init__(self, parameters: Parameters, epsilon: float = 1e-8) -> None:
        self._parameters = parameters
        self._epsilon = epsilon
        self._n_steps = 0
        self._moments = {
            name: np.zeros((2, *p.shape), p.dtype) for name, p in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Apply one gradient update to the parameters."""
        self._n_steps += 1
        learning_rate *= math.sqrt(1 - 0.999**self._n_steps) / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            gradient = gradient.astype(first_moment.dtype)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self._epsilon)
            )


@dataclass(frozen=True)
class Classifier:
    """A fitted model (``None`` if fitting was not possible) and an offset added to its logits."""

    model: Model | None
    offset: float

    def score(self, docs: DataFrame, inputs: Column) -> Column:
        """Predict the probability of label 1 for each row of ``docs`` from the struct ``inputs``."""
        prepare_workers(docs.sparkSession)
        # Safe to broadcast: the model's size is fixed by its hyperparameters.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.model)
        offset = self.offset

        @F.arrow_udf("double")
        def probability(rows: pa.Array) -> pa.Array:
            logits = np.zeros(len(rows))
            if broadcast_model.value and len(rows):
                chunks = iter_chunks(pa.RecordBatch.from_struct_array(rows))
                logits += np.concatenate(
                    [broadcast_model.value.logits(chunk) for chunk in chunks]
                )
            release_memory()
            return pa.array(sigmoid(logits + offset))

        return probability(inputs)


def _limit_by_bytes(
    batches: Iterator[pa.RecordBatch], n_bytes: int
) -> list[pa.RecordBatch]:
    """Return the rows that start within the first ``n_bytes`` of text."""
    selected = []
    for batch in batches:
        offsets = TextArray.of(batch["text"]).offsets
        if n_bytes > 0:
            selected.append(batch[: int(np.searchsorted(offsets, n_bytes))])
        n_bytes -= offsets[-1]
    return selected


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    inputs: Column,
    fit: Callable[[pa.RecordBatch, np.ndarray], Model],
    sample_rows: int,
    sample_bytes: int,
    usual_label: int,
) -> Classifier:
    """Fit a model in a single task on the struct ``inputs`` of a stratified sample of documents.

    ``labels`` has columns ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and 1
    takes precedence if an id has both. Each class contributes up to half of ``sample_rows``,
    selected by id hash, and the sample is truncated once its texts reach ``sample_bytes``. The
    classifier's offset corrects for sampling by restoring the true class prior.

    If only one class is labelled, the classifier always predicts it; with no labels, it predicts
    ``usual_label``. If the byte limit leaves fewer than two classes, it predicts the class prior.
    """
    labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    labels = materialize(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    class_counts = dict(labels.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return Classifier(
            None, math.inf if next(iter(class_counts), usual_label) else -math.inf
        )
    prior_log_odds = math.log(class_counts[1] / class_counts[0])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_batches = _limit_by_bytes(batches, sample_bytes)
        if (
            len(
                {
                    label
                    for batch in sample_batches
                    for label in batch["label"].to_pylist()
                }
            )
            < 2
        ):
            return
        sample = pa.concat_batches(sample_batches)
        targets = sample["label"].to_numpy()
        offset = prior_log_odds - math.log(targets.mean() / (1 - targets.mean()))
        yield pa.record_batch(
            {"fitted": [pickle.dumps(Classifier(fit(sample, targets), offset))]}
        )

    negatives, positives = (
        labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows // 2)
        for label in (0, 1)
    )
    rows = docs.select("doc_id", inputs.alias("inputs")).select("doc_id", "inputs.*")
    rows = rows.where(
        F.zeroifnull(F.octet_length("text")) <= sample_bytes // _MIN_TEXTS
    )
    # Safe to broadcast: at most sample_rows ids.
    labelled_rows = rows.join(F.broadcast(negatives.union(positives)), "doc_id")
    # Deduplicate by id so that texts sharing an id cannot push the sample over its row limit.
    sample = first_per_key(
        labelled_rows, ["doc_id"], [F.xxhash64(*rows.columns)]
    ).repartition(1)
    shuffled = sample.sortWithinPartitions(F.hash("doc_id"), *sample.columns)
    prepare_workers(docs.sparkSession)
    results = shuffled.mapInArrow(train, "fitted binary").collect()
    return (
        pickle.loads(results[0].fitted) if results else Classifier(None, prior_log_odds)
    )
