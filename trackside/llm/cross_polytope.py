"""Cross-polytope LSH (Andoni et al., 2015): hash a rotated vector to its nearest signed axis."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trackside.llm import ragged

# Three rounds of random sign flips and a Hadamard transform approximate a random rotation.
_ROTATION_STEPS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column."""
    height, width = columns.shape
    result = np.ascontiguousarray(columns / np.float32(np.sqrt(height)))
    stride = 1
    while stride < height:
        pairs = result.reshape(height // (2 * stride), 2, stride * width)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    return result


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH for maximum inner product search, using ``n_tables`` tables of ``2 ** n_bits`` buckets.

    Vectors have up to ``n_dimensions`` components and a norm of at most ``longest``. Bucket ids are
    unique across tables.
    """

    n_dimensions: int
    longest: float
    n_tables: int
    n_bits: int
    seed: int = 0

    @property
    def height(self) -> int:
        """The padded dimension for rotations: the smallest power of two above ``n_dimensions``."""
        return 1 << self.n_dimensions.bit_length()

    def _columns(self, vectors: pa.ListArray) -> np.ndarray:
        lengths = vectors.value_lengths().to_numpy()
        columns = np.zeros((self.height, len(vectors)))
        columns[ragged.concat_ranges(0, lengths), ragged.parent_indices(lengths)] = (
            vectors.flatten().to_numpy()
        )
        return columns

    def _nearness(self, columns: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield a (vector, signed axis) similarity matrix for each polytope of a table."""
        rng = np.random.default_rng([self.seed, table])
        bits_per_polytope = self.height.bit_length()
        for bit_offset in range(0, self.n_bits, bits_per_polytope):
            rotated = columns.astype(np.float32)
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_STEPS, self.height, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            # Truncate the last polytope to the axes that the remaining bits can encode.
            axes = rotated[
                : 1 << (min(bits_per_polytope, self.n_bits - bit_offset) - 1)
            ].T
            yield np.hstack((axes, -axes))

    def buckets(self, vectors: pa.ListArray) -> np.ndarray:
        """Return each candidate vector's bucket id in each table.

        Candidates are scaled by a common factor, then padded to unit norm along an extra axis on
        which queries are 0. The smallest angle then corresponds to the largest inner product.
        """
        columns = self._columns(vectors) / self.longest
        columns[-1] = np.sqrt(np.maximum(1 - np.square(columns).sum(axis=0), 0))
        buckets = np.tile(np.arange(self.n_tables), (len(vectors), 1))
        for table in range(self.n_tables):
            for similarity in self._nearness(columns, table):
                buckets[:, table] = buckets[:, table] * similarity.shape[
                    1
                ] + similarity.argmax(axis=1)
        return buckets

    def probes(self, vectors: pa.ListArray, n_probes: int) -> np.ndarray:
        """Return the top ``n_probes`` buckets for each query and table, by descending score."""
        columns = self._columns(vectors)
        n_queries = len(vectors)
        columns /= np.abs(columns).max(axis=0)
        probes_by_table = []
        for table in range(self.n_tables):
            buckets, scores = np.full((n_queries, 1), table), np.zeros(
                (n_queries, 1), np.float32
            )
            for similarity in self._nearness(columns, table):
                axes = np.argsort(-similarity, axis=1, kind="stable")[
                    :, None, :n_probes
                ]
                axis_scores = np.take_along_axis(similarity[:, None], axes, axis=2)
                scores = (scores[:, :, None] + axis_scores).reshape(n_queries, -1)
                buckets = (buckets[:, :, None] * similarity.shape[1] + axes).reshape(
                    n_queries, -1
                )
                top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
                scores, buckets = (
                    np.take_along_axis(x, top_indices, 1) for x in (scores, buckets)
                )
            probes_by_table.append(buckets)
        return np.stack(probes_by_table, axis=1)
