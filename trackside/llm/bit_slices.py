"""Bit-sliced Hamming distance search: each machine word holds one bit from 64 fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from trackside.llm import ragged

_BITS = _BLOCK = 64
_ALL = np.uint64(2**64 - 1)
_COMPARISONS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, _BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit ``j`` of ``planes[b, n]`` is bit ``b`` of fingerprint ``64 * n + j``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _BLOCK))
    columns = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(columns, axis=1, bitorder="little").view(np.uint64)


def _match_within_radius(
    planes: np.ndarray, queries: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and fingerprint indices of matches within Hamming distance ``radius``.

    ``queries[i]`` is compared with all 64 fingerprints in ``blocks[i]``. Distances accumulate in
    bit-sliced counters, one word per counter bit. The counters are initialized to overflow after
    ``radius + 1`` differences, and a block is pruned once all of its counters have overflowed.
    """
    counter_width = max(radius.bit_length(), 1)
    initial_count = (1 << counter_width) - radius - 1
    counter_bits = [
        np.full(len(blocks), _ALL * (initial_count >> i & 1), np.uint64)
        for i in range(counter_width)
    ]
    overflow, query_indices = np.zeros(len(blocks), np.uint64), np.arange(len(blocks))
    for bit in range(0, _BITS, 2):
        first_diff, second_diff = (
            planes[b, blocks] ^ -(queries >> b & 1) for b in (bit, bit + 1)
        )
        # A carry-save adder sums two planes at once, so only its carry propagates to higher bits.
        partial_sum = first_diff ^ second_diff
        carry = (first_diff & second_diff) | (partial_sum & counter_bits[0])
        counter_bits[0] ^= partial_sum
        for i in range(1, counter_width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        overflow |= carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_indices = np.flatnonzero(overflow != _ALL)
            query_indices, queries, blocks, overflow, *counter_bits = (
                values[active_indices]
                for values in (query_indices, queries, blocks, overflow, *counter_bits)
            )
    match_indices, lanes = np.nonzero(_unpack_bits(~overflow))
    return query_indices[match_indices], blocks[match_indices] * _BLOCK + lanes


def find_near_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs ``i < j < ends[i]`` within Hamming distance ``radius``, in bounded batches."""
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    n_blocks = np.where(starts < ends, (ends - 1) // _BLOCK - starts // _BLOCK + 1, 0)
    for batch_slice in ragged.iter_batch_slices(n_blocks, _COMPARISONS_PER_BATCH):
        query_indices = batch_slice.start + ragged.parent_indices(n_blocks[batch_slice])
        blocks = ragged.concat_ranges(
            starts[batch_slice] // _BLOCK, n_blocks[batch_slice]
        )
        match_indices, right = _match_within_radius(
            planes, fingerprints[query_indices], blocks, radius
        )
        left = query_indices[match_indices]
        in_range = (left < right) & (right < ends[left])
        yield left[in_range], right[in_range]
