"""Summarize a point set as cells with a size, mean and variance, used to bound sums of distances to its points."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ballspark.kernels.distances import chunk_slices, squared_distances


@dataclass(frozen=True)
class Cells:
    """Disjoint sets of points. A cell's variance is the mean squared distance of its points from their mean."""

    means: np.ndarray
    sizes: np.ndarray
    variances: np.ndarray

    def distance_sums(self, coords: np.ndarray) -> np.ndarray:
        """Return lower and upper bounds on the sum of distances from each query point to all points in the cells.

        By Jensen's inequality, the mean distance to a cell is at least the distance to its mean, and at most the
        root mean squared distance.
        """
        bounds = np.empty((2, coords.shape[1]))
        for chunk in chunk_slices(coords.shape[1], len(self.sizes)):
            sq_dists = squared_distances(coords[:, chunk, None], self.means[:, None, :])
            bounds[:, chunk] = (
                np.sqrt(sq_dists) @ self.sizes,
                np.sqrt(sq_dists + self.variances) @ self.sizes,
            )
        return bounds

    def condensed(self, max_cells: int) -> Cells:
        """Summarize the same points in at most ``max_cells`` cells.

        Starting from a single cell, repeatedly split the cells with the largest error (size times standard deviation)
        at the mean of their highest-variance axis. This adapts to clusters and outliers at any scale.
        """
        labels, n_cells, indices = (
            np.zeros(len(self.sizes), np.int64),
            1,
            np.arange(len(self.sizes)),
        )
        while True:
            # Measure offsets from a member of each cell, so that coincident points have a spread of exactly 0.
            sizes = np.bincount(labels, self.sizes)
            anchors = np.empty(n_cells, np.int64)
            anchors[labels] = indices
            deltas = self.means - self.means.take(anchors[labels], 1)
            mean_deltas = (
                np.array([np.bincount(labels, self.sizes * delta) for delta in deltas])
                / sizes
            )
            deltas -= mean_deltas.take(labels, 1)
            sum_squares = np.array(
                [np.bincount(labels, self.sizes * delta * delta) for delta in deltas]
            )
            errors = np.sqrt(sizes * sum_squares.sum(axis=0))
            should_split = np.zeros(n_cells, bool)
            should_split[np.argsort(-errors)[: max_cells - n_cells]] = True
            should_split &= errors * max_cells > errors.sum()
            child_labels = 2 * labels + (
                should_split[labels]
                & (deltas[sum_squares.argmax(axis=0)[labels], indices] > 0)
            )
            dense_ranks = np.cumsum(np.bincount(child_labels) > 0)
            if dense_ranks[-1] == n_cells:
                variances = (
                    sum_squares.sum(axis=0)
                    + np.bincount(labels, self.sizes * self.variances)
                ) / sizes
                return Cells(
                    self.means.take(anchors, 1) + mean_deltas, sizes, variances
                )
            labels, n_cells = dense_ranks[child_labels] - 1, dense_ranks[-1]
