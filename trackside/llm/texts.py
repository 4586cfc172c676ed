"""Texts stored in one contiguous UTF-8 buffer, for vectorized processing without per-word loops."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackside.llm import ragged


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a lookup table of which of the 256 byte values match a regular expression."""
    return np.array([bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)])


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits using the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


_POSITION_WEIGHTS = splitmix64(np.arange(1, 257))


@dataclass(frozen=True)
class TextArray:
    """An array of byte strings in which element ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextArray:
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The size of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy Arrow view of the texts."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> TextArray:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return TextArray(self.data | (is_upper.view(np.uint8) << 5), self.offsets)

    def words(self, word_bytes: np.ndarray) -> tuple[TextArray, np.ndarray]:
        """Split into maximal runs of ``word_bytes``; return the words and per-text word offsets."""
        in_word = word_bytes[self.data]
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        words = TextArray(
            self.data[in_word], ragged.lengths_to_offsets(ends - starts + 1)
        )
        return words, np.searchsorted(starts, self.offsets)

    def distinct(self) -> tuple[TextArray, np.ndarray]:
        """Dictionary-encode the texts, returning the distinct values and each text's index."""
        encoded = pc.dictionary_encode(self.to_arrow())
        return TextArray.of(encoded.dictionary), encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per text, suitable for feature hashing but not as a unique key."""
        weights = _POSITION_WEIGHTS[
            ragged.concat_ranges(0, self.lengths).astype(np.uint8)
        ]
        weights *= self.data
        return splitmix64(ragged.reduce_segments(np.add, weights, self.offsets))


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()
