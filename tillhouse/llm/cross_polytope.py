"""Cross-polytope locality-sensitive hashing (LSH): map a randomly rotated unit vector to its nearest signed axis."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_NUM_TRANSFORMS = 3
# With fewer dimensions, a Hadamard transform has too few outcomes to approximate a random rotation.
_MIN_DIMENSIONS = 16


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    size, stride = len(columns), 1
    result = np.ascontiguousarray(columns * columns.dtype.type(size**-0.5))
    while stride < size:
        low, high = result.reshape(
            size // (2 * stride), 2, stride * columns.shape[1]
        ).swapaxes(0, 1)
        low[:], high[:] = low + high, low - high
        stride *= 2
    return result


@dataclass(frozen=True)
class CrossPolytope:
    """Hash functions for several LSH tables. A bucket ID combines hashes, the i-th using the first ``axes[i]`` axes."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(cls, dimensions: int, tables: int, buckets: int, seed: int) -> Self:
        """Sample hash functions for at least ``buckets`` buckets per table: one full cross-polytope, more if needed."""
        padded_dim = max(1 << (dimensions - 1).bit_length(), _MIN_DIMENSIONS)
        axes = [padded_dim]
        remaining_factor = -(-buckets // (2 * padded_dim))
        while remaining_factor > 1:
            axes.append(min(-(-remaining_factor // 2), padded_dim))
            remaining_factor = -(-remaining_factor // (2 * axes[-1]))
        signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (tables, len(axes), _NUM_TRANSFORMS, padded_dim, 1)
        )
        return cls(signs, tuple(axes))

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        return len(self.signs)

    @property
    def buckets(self) -> int:
        """The number of buckets in each table."""
        return int(np.prod(2 * np.array(self.axes)))

    def probe(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the buckets most likely to contain each vector's neighbors, indexed by vector, table and rank.

        Bucket IDs are unique across tables. Probing another signed axis costs the squared gap between its projection
        and the largest one. Combinations are ranked by ascending cost, so the vector's own bucket comes first.
        """
        columns = np.zeros((self.signs.shape[3], len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        buckets_by_table = []
        for table, rotations in enumerate(self.signs):
            buckets = np.full((len(vectors), 1), table)
            costs = np.zeros((len(vectors), 1), np.float32)
            for signs, num_axes in zip(rotations, self.axes):
                projections = _rotate(columns, signs)[:num_axes].T
                projections = np.hstack([projections, -projections])
                axis_ids, axis_costs = _select_lowest_costs(
                    np.square(projections.max(axis=1, keepdims=True) - projections),
                    num_probes,
                )
                # Prune by rank: the pair of the i-th and j-th cheapest is dominated by i * j - 1 other pairs.
                rank_products = np.outer(
                    np.arange(1, costs.shape[1] + 1),
                    np.arange(1, axis_costs.shape[1] + 1),
                )
                prefix_idx, axis_idx = np.nonzero(rank_products <= num_probes)
                best, costs = _select_lowest_costs(
                    costs[:, prefix_idx] + axis_costs[:, axis_idx], num_probes
                )
                buckets = np.take_along_axis(
                    buckets[:, prefix_idx] * 2 * num_axes + axis_ids[:, axis_idx],
                    best,
                    axis=1,
                )
            buckets_by_table.append(buckets)
        return np.stack(buckets_by_table, axis=1)


def _rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    for sign_flips in signs:
        columns = hadamard(columns * sign_flips)
    return columns


def _select_lowest_costs(
    costs: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    order = (
        costs.argmin(axis=1, keepdims=True)
        if count == 1
        else np.argsort(costs, axis=1, kind="stable")[:, :count]
    )
    return order, np.take_along_axis(costs, order, axis=1)
