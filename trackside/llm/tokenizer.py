"""Tokenization from a ``tokenizers`` file, with token ids cached per distinct word."""

from __future__ import annotations

import itertools
import os
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trackside.llm.texts import NOT_SPACE, TextArray, byte_class

_REMEMBERED_WORDS = 1 << 20
_REMEMBERED_BYTES = 24 << 20
_MAX_CACHED_WORD_BYTES = 64

_LETTER = byte_class(rb"[A-Za-z]")
_CAN_START_WORD = ~NOT_SPACE | byte_class(rb"[!#$%&*,.:;?]")
# Per-word encoding is enabled only if it gives the same ids as encoding this text whole.
_PROBE_TEXT = "".join(
    map("".join, itertools.product(["a", "It's", "7", ".", " ", "\n"], repeat=4))
)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1))):
        *prefix, last_byte = char.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def _find_word_boundaries(texts: TextArray) -> np.ndarray:
    """Return offsets of text boundaries, whitespace run starts and punctuation after a letter."""
    positions = np.flatnonzero(_CAN_START_WORD[texts.data])
    prev2, prev1 = (texts.data.take(positions - lag, mode="clip") for lag in (2, 1))
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[positions] = np.where(
        NOT_SPACE[texts.data[positions]],
        _LETTER[prev1],
        ~_WHITESPACE_SUFFIX_TABLE[prev2, prev1],
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class _WordCache:
    """A cache of token ids per word in fixed-size flat arrays, using far less memory than a dict.

    Even entries hold words, and the following odd entries hold their token ids. Entry 0 is empty.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(2 * _REMEMBERED_WORDS, np.int32)
        self._data = np.empty(_REMEMBERED_BYTES, np.uint8)
        self._offsets = np.zeros(2 * _REMEMBERED_WORDS + 1, np.int64)
        self._n_entries = 2

    def ids_of(
        self, words: TextArray, tokenize: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return token ids as bytes for distinct words, calling ``tokenize`` on cache misses."""
        keys = words.to_arrow()
        slots = words.hashes() % len(self._slots)
        entries = TextArray(self._data, self._offsets[: self._n_entries + 1]).to_arrow()
        is_miss = pc.not_equal(entries.take(self._slots[slots]), keys)
        misses = np.flatnonzero(is_miss)
        strings = (
            keys.take(misses).cast(pa.large_string()).to_numpy(zero_copy_only=False)
        )
        new_ids = pa.array(tokenize(strings.tolist()), pa.large_binary())
        ids = pc.replace_with_mask(
            entries.take(self._slots[slots] + 1), is_miss, new_ids
        )
        # Frequent words tend to appear early, so a collision never evicts the cached word.
        cacheable = misses[
            (self._slots[slots[misses]] == 0)
            & (words.lengths[misses] <= _MAX_CACHED_WORD_BYTES)
        ]
        pairs = pa.concat_arrays([keys, ids]).take(
            (cacheable[:, None] + [0, len(words)]).ravel()
        )
        self._remember(slots[cacheable], TextArray.of(pairs))
        return ids

    def _remember(self, slots: np.ndarray, pairs: TextArray) -> None:
        next_entry = self._n_entries
        start = self._offsets[self._n_entries]
        if next_entry + len(pairs) >= len(self._offsets) or start + len(
            pairs.data
        ) > len(self._data):
            # The cache is full: evict the newer half to make room for future words.
            self._n_entries = max(next_entry // 4 * 2, 2)
            self._slots[self._slots >= self._n_entries] = 0
            return
        self._data[start : start + len(pairs.data)] = pairs.data
        self._offsets[next_entry : next_entry + len(pairs) + 1] = start + pairs.offsets
        self._slots[slots] = next_entry + 2 * np.arange(len(slots))
        self._n_entries += len(pairs)


class Encoder:
    """Encodes text with ``tokenizers``, without added special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordCache()
        self._by_word = True
        self._by_word = (
            self.encode_one(_PROBE_TEXT).tobytes() == self._ask([_PROBE_TEXT])[0]
        )

    def _ask(self, words: list[str]) -> list[bytes]:
        return [
            array("i", encoding.ids).tobytes()
            for batch in itertools.batched(words, 512)
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]

    def encode(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        boundaries = (
            _find_word_boundaries(texts) if self._by_word else np.unique(texts.offsets)
        )
        words, word_idx = TextArray(texts.data, boundaries).distinct()
        encoded = TextArray.of(self._memory.ids_of(words, self._ask).take(word_idx))
        word_offsets = np.searchsorted(boundaries, texts.offsets)
        return encoded.data.view(np.int32), encoded.offsets[word_offsets] // 4

    def encode_one(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return self.encode(TextArray.of(pa.array([text])))[0]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, whose word cache persists across tasks."""
    return Encoder(definition)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Read a tokenizer file on the driver and broadcast it to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
