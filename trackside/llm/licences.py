"""Detect licence notices using a positional inverted index of their rarest words.

The first pass computes the document frequency of each template word. The second looks up the
highest-IDF words (anchors) in each document. Their postings vote for template start positions, and
candidates with at least two votes are verified against the template and its key phrases. Neither
pass shuffles text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from trackside.llm import ragged
from trackside.llm.licence_templates import TEMPLATES, LicenceTemplate
from trackside.llm.tasks import Columns, map_chunks, replace_column, select_texts
from trackside.llm.texts import ALPHANUMERIC, TextArray, lookup_indices

# Maximum shift, in words, allowed for insertions and deletions within a notice.
SLACK_WORDS = 4

_STARTS_PER_BATCH = 1 << 17
_MATCH_SCHEMA = (
    "struct<template: int, label: string, start: long, stop: long, score: double>"
)


def _split_words(text: str) -> list[bytes]:
    words, _ = TextArray.of(pa.array([text])).lowered().words(ALPHANUMERIC)
    return words.to_arrow().to_pylist()


def _encode_words(
    column: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary index (-1 if out of vocabulary), plus per-text offsets."""
    words, offsets = TextArray.of(column).lowered().words(ALPHANUMERIC)
    return lookup_indices(words.to_arrow(), vocabulary), offsets


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word over all documents."""
    n_words = len(vocabulary)

    def count_doc_freqs(chunk: pa.RecordBatch) -> Columns:
        word_ids, offsets = _encode_words(chunk["text"], vocabulary)
        doc_word_pairs = np.unique(
            (ragged.parent_indices(np.diff(offsets)) * n_words + word_ids)[
                word_ids >= 0
            ]
        )
        # The extra last entry holds the document count.
        counts = np.append(
            np.bincount(doc_word_pairs % n_words, minlength=n_words), len(chunk)
        )
        return np.arange(n_words + 1), counts

    counts = np.zeros(n_words + 1)
    for word_id, n in (
        map_chunks(texts, count_doc_freqs, "word int, n long")
        .groupBy("word")
        .sum("n")
        .collect()
    ):
        counts[word_id] = n
    return 1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as word ids, IDF weights and key phrase spans."""

    ids: np.ndarray
    weights: np.ndarray
    phrases: list[slice]
    slack: int

    @classmethod
    def of(
        cls, template: LicenceTemplate, vocabulary: pa.Array, idf: np.ndarray
    ) -> _CompiledTemplate:
        words = _split_words(template.text)
        phrase_spans = []
        for phrase in map(_split_words, template.key_phrases or [template.text]):
            spans = (slice(start, start + len(phrase)) for start in range(len(words)))
            matches = [span for span in spans if phrase and words[span] == phrase]
            if not matches:
                raise ValueError(f"a key phrase of {template.label} is not in its text")
            phrase_spans.append(matches[0])
        word_ids = lookup_indices(pa.array(words), vocabulary)
        return cls(
            word_ids,
            idf[word_ids],
            phrase_spans,
            SLACK_WORDS if template.key_phrases else 0,
        )

    def anchors(self, min_score: float) -> np.ndarray:
        """Return the positions of enough of the rarest words that any match contains two of them."""
        idf_order = np.argsort(-self.weights, kind="stable")
        max_missing_weight = (1 - min_score) * self.weights.sum() if self.slack else 0
        return idf_order[
            : 2
            + np.searchsorted(
                np.cumsum(self.weights[idf_order[1:]]), max_missing_weight, "right"
            )
        ]

    def verify(
        self, word_ids: np.ndarray, starts: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Score each candidate start by the IDF-weighted fraction of template words matched.

        The score is 0 if a key phrase is missing. The first key phrase must be at its exact
        position, so each notice matches at only one start.
        """
        positions = starts[:, None] + np.arange(-self.slack, len(self.ids) + self.slack)
        in_bounds = (bounds[:, :1] <= positions) & (positions < bounds[:, 1:])
        windows = np.where(in_bounds, word_ids.take(positions, mode="clip"), -1)
        matches_by_shift = (
            sliding_window_view(windows, len(self.ids), axis=1) == self.ids
        )
        has_key_phrases = matches_by_shift[:, self.slack, self.phrases[0]].all(axis=1)
        for phrase in self.phrases[1:]:
            has_key_phrases &= matches_by_shift[:, :, phrase].all(axis=2).any(axis=1)
        return has_key_phrases * (
            1 - ~matches_by_shift.any(axis=1) @ self.weights / self.weights.sum()
        )


class LicenceIndex:
    """An inverted index from each anchor word to its templates and its positions within them."""

    def __init__(
        self,
        templates: Sequence[LicenceTemplate],
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_score: float,
    ) -> None:
        self._labels = pa.array([template.label for template in templates])
        self._vocabulary = vocabulary
        self._min_score = min_score
        self._patterns = [
            _CompiledTemplate.of(template, vocabulary, idf) for template in templates
        ]
        postings = sorted(
            (pattern.ids[position], template_id, position + shift)
            for template_id, pattern in enumerate(self._patterns)
            for position in pattern.anchors(min_score)
            for shift in range(-pattern.slack, pattern.slack + 1)
        )
        word_ids, self._templates, self._places = np.array(postings).T
        self._offsets = np.searchsorted(word_ids, np.arange(len(vocabulary) + 1))

    def _votes(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the template id and implied start position for each posting of each anchor word."""
        positions = np.flatnonzero(word_ids >= 0)
        n_postings = np.diff(self._offsets)[word_ids[positions]]
        postings = ragged.concat_ranges(self._offsets[word_ids[positions]], n_postings)
        return (
            self._templates[postings],
            np.repeat(positions, n_postings) - self._places[postings],
        )

    def _agreed_starts(self, word_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each template id with the start positions that have enough votes, batch by batch.

        Batching bounds memory use: each word has many postings, so the votes for a long run of
        notices would not all fit at once.
        """
        max_position = int(self._places.max())
        for batch_start in range(
            -max_position, len(word_ids) + SLACK_WORDS, _STARTS_PER_BATCH
        ):
            offset = max(batch_start - SLACK_WORDS, 0)
            batch_stop = batch_start + _STARTS_PER_BATCH
            template_ids, candidate_starts = self._votes(
                word_ids[offset : batch_stop + max_position]
            )
            candidate_starts += offset
            in_batch = (batch_start <= candidate_starts) & (
                candidate_starts < batch_stop
            )
            for template_id, pattern in enumerate(self._patterns):
                template_starts = candidate_starts[
                    in_batch & (template_ids == template_id)
                ]
                starts, n_votes = np.unique(template_starts, return_counts=True)
                yield template_id, starts[n_votes >= min(len(pattern.ids), 2)]

    def scan(self, column: pa.Array) -> Columns:
        """Return the word count and licence matches for each text."""
        word_ids, offsets = _encode_words(column, self._vocabulary)
        matches = []
        for template_id, starts in self._agreed_starts(word_ids):
            pattern = self._patterns[template_id]
            text_indices = np.searchsorted(
                offsets[1:-1], starts + pattern.phrases[0].start, "right"
            )
            bounds = np.stack(
                (offsets[text_indices], offsets[text_indices + 1]), axis=1
            )
            scores = pattern.verify(word_ids, starts, bounds)
            candidates = {
                "text": text_indices,
                "template": np.full(len(text_indices), template_id, np.int32),
                "label": self._labels.take(np.full(len(text_indices), template_id)),
                "start": np.maximum(starts, bounds[:, 0]) - bounds[:, 0],
                "stop": np.minimum(starts + len(pattern.ids), bounds[:, 1])
                - bounds[:, 0],
                "score": scores,
            }
            matches.append(
                pa.record_batch(candidates).filter(scores >= self._min_score)
            )
        sort_keys = [(name, "ascending") for name in ("text", "start", "template")]
        matches = pa.concat_batches(matches).sort_by(sort_keys)
        match_offsets = np.searchsorted(matches["text"], np.arange(len(offsets)))
        matches_by_text = ragged.to_list_array(
            matches.drop_columns("text").to_struct_array(), match_offsets
        )
        return np.diff(offsets), matches_by_text


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and licence ``matches``, ordered by position.

    Each match has a ``template`` (an index into ``templates``), a ``label``, a word span from
    ``start`` to ``stop`` (exclusive), and a ``score`` of at least ``min_score``. The score is the
    IDF-weighted fraction of template words found near their expected positions.

    Words are alphanumeric runs, with ASCII letters lowercased. All overlapping matches are
    reported. Null or empty texts have no words and no matches. Each input row produces one output
    row, even with a duplicate or null id.
    """
    if not templates or not 0 < min_score <= 1:
        raise ValueError("need a template, and a min_score above 0 and at most 1")
    texts = select_texts(docs)
    vocabulary = pa.array(
        sorted({word for t in templates for word in _split_words(t.text)})
    )
    index = LicenceIndex(
        templates, vocabulary, _compute_idf(texts, vocabulary), min_score
    )
    return replace_column(
        texts, "text", index.scan, f"n_words long, matches array<{_MATCH_SCHEMA}>"
    )
