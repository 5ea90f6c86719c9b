"""Multi-probe cross-polytope LSH.

A unit vector is pseudo-rotated by three rounds of random signs and a fast Hadamard transform, and
hashed to the nearest signed axis. A query also probes the next closest axes (Andoni et al.,
"Practical and optimal LSH for angular distance", 2015).
"""

from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """``tables`` hash tables, each keyed by the axes of ``hashes`` independent rotations.

    A vector is hashed by its direction from ``centre``. Centring preserves distances and spreads
    out vectors clustered far from the origin, which would otherwise share one bucket.
    """

    dimensions: int
    tables: int
    hashes: int
    centre: tuple[float, ...] = (0.0,)

    @property
    def axes(self) -> int:
        """The number of signed axes. Vectors are padded to a power of two."""
        return 2 << (self.dimensions - 1).bit_length()

    @property
    def buckets_per_table(self) -> int:
        """The number of buckets in each table. Probing all of them is an exhaustive search."""
        return self.axes**self.hashes

    def buckets(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return bucket keys indexed by ``[vector, table, probe]``, most likely bucket first.

        The first probe is the bucket that the vector itself hashes to.
        """
        batch_size = max(
            1, _VALUES_PER_BATCH // (self.axes * (num_probes if self.hashes > 1 else 1))
        )
        batches = []
        for start in range(0, len(vectors), batch_size):
            unit_vectors = _to_unit_vectors(
                vectors[start : start + batch_size], np.array(self.centre)
            )
            batches.append(
                [
                    self._probe(unit_vectors, table, num_probes)
                    for table in range(self.tables)
                ]
            )
        return np.concatenate(batches, axis=1).swapaxes(0, 1)

    def rotate(self, unit_vectors: np.ndarray, table: int, part: int) -> np.ndarray:
        """Apply a deterministic pseudo-rotation to each row, preserving lengths and angles."""
        padded_dims = self.axes // 2
        columns = np.zeros((padded_dims, len(unit_vectors)))
        columns[: self.dimensions] = unit_vectors.T
        for signs in np.random.RandomState([table, part]).choice(
            [-1, 1], (_ROTATION_ROUNDS, padded_dims, 1)
        ):
            columns = _hadamard_transform(columns * signs)
        return columns.T

    def _probe(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Return the keys of each vector's lowest-cost buckets in one table.

        A bucket's cost sums, over its axes, the squared gap to the largest projection.
        """
        row_idx = np.arange(len(unit_vectors))[:, None]
        keys = np.full((len(unit_vectors), 1), table)
        costs = np.zeros((len(unit_vectors), 1))
        for part in range(self.hashes):
            rotated = self.rotate(unit_vectors, table, part)
            projections = np.hstack([rotated, -rotated])
            axes, axis_costs = _select_lowest_costs(
                (projections.max(axis=1)[:, None] - projections) ** 2, num_probes
            )
            total_costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            pair_idx, costs = _select_lowest_costs(total_costs, num_probes)
            key_idx, axis_idx = np.divmod(pair_idx, axes.shape[1])
            keys = keys[row_idx, key_idx] * self.axes + axes[row_idx, axis_idx]
        return keys


def _select_lowest_costs(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` lowest costs, breaking ties by index."""
    if k == 1:
        indices = costs.argmin(axis=1)[:, None]
    else:
        indices = costs.argsort(axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(costs, indices, axis=1)


def _to_unit_vectors(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Centre and normalize vectors, scaling them first to prevent overflow.

    A vector equal to ``centre`` maps to the normalized all-ones vector.
    """
    centred = vectors / 2 - centre / 2
    centred[~centred.any(axis=1)] = 1
    scaled = centred / np.abs(centred).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _hadamard_transform(columns: np.ndarray) -> np.ndarray:
    dimensions, num_vectors = columns.shape
    for level in range(dimensions.bit_length() - 1):
        upper, lower = columns.reshape(-1, 2, num_vectors << level).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(dimensions, num_vectors) / np.sqrt(dimensions)
