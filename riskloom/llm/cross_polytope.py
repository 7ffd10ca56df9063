"""Cross-polytope LSH with fast pseudo-random rotations and multiprobe (Andoni et al., 2015)."""

from __future__ import annotations

import math

import numpy as np

ROTATION_ROUNDS = 3
MIN_WIDTH = 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(log n) passes."""
    result, stride = columns, 1
    while stride < len(columns):
        upper, lower = result.reshape(len(columns) // (2 * stride), 2, -1).swapaxes(
            0, 1
        )
        result = np.stack([upper + lower, upper - lower], axis=1)
        stride = 2 * stride
    return result.reshape(columns.shape) / math.sqrt(len(columns))


class CrossPolytopeLSH:
    """Hash tables that bucket each vector by its nearest signed axis after a rotation.

    A single rotation yields only two buckets per dimension. If `min_buckets` requires more, hashes from additional
    rotations are concatenated, with the last one using fewer axes.
    """

    def __init__(self, dimensions: int, tables: int, min_buckets: float, seed: int):
        self.width = max(1 << (dimensions - 1).bit_length(), MIN_WIDTH)
        self.axes, self.buckets = [self.width], 2 * self.width
        while self.buckets < min_buckets:
            self.axes.append(min(self.width, math.ceil(min_buckets / self.buckets / 2)))
            self.buckets *= 2 * self.axes[-1]
        shape = (tables, len(self.axes), ROTATION_ROUNDS, self.width, 1)
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def probe(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return each vector's top `n_probes` buckets per table, its own first. Bucket IDs are unique across tables."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.pad(
            scaled.T / np.linalg.norm(scaled, axis=1),
            ((0, self.width - vectors.shape[1]), (0, 0)),
        )
        return np.hstack(
            [
                table * self.buckets + self._likeliest(unit_vectors, signs, n_probes)
                for table, signs in enumerate(self.signs)
            ]
        )

    def _likeliest(
        self, unit_vectors: np.ndarray, rotations: np.ndarray, n_probes: int
    ) -> np.ndarray:
        """Return the lowest-cost buckets, where cost sums the squared gaps to each rotation's largest projection."""
        n_vectors = unit_vectors.shape[1]
        buckets = np.zeros((n_vectors, 1), np.int64)
        costs = np.zeros((n_vectors, 1))
        for n_axes, rounds in zip(self.axes, rotations):
            rotated = unit_vectors
            for signs in rounds:
                rotated = hadamard_transform(rotated * signs)
            projections = np.vstack([rotated[:n_axes], -rotated[:n_axes]]).T
            squared_gaps = (projections.max(axis=1, keepdims=True) - projections) ** 2
            costs = (costs[:, :, None] + squared_gaps[:, None, :]).reshape(
                n_vectors, -1
            )
            best = (
                costs.argmin(axis=1, keepdims=True)
                if n_probes == 1
                else costs.argsort(kind="stable")[:, :n_probes]
            )
            buckets = np.take_along_axis(
                buckets, best // (2 * n_axes), axis=1
            ) * 2 * n_axes + best % (2 * n_axes)
            costs = np.take_along_axis(costs, best, axis=1)
        return buckets
