"""Greedy center selection within one block of points. The input order is used to break ties."""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np

from ballspark.kernels.balls import sum_within_balls
from ballspark.kernels.distances import (
    ROUNDING_MARGIN,
    update_nearest_center,
    first_occurrence_indices,
    min_positive_distance,
    nearest,
    squared_radius_bound,
    chunk_slices,
    squared_distances,
)

# Grid steps per doubling in a fine search for the minimum feasible radius, which finds it within a factor of 1.1.
FINE_SEARCH_STEPS = 8

# Summing the same weights in a different order can change the last bits. A sum within this
# factor of the maximum is treated as a tie, so that the earliest point is still selected. Counts of
# up to ten trillion points remain distinguishable.
TIE_FACTOR = 1 - 1e-13


@dataclass(frozen=True)
class FarthestFirstResult:
    """The centers selected by farthest-first traversal and each point's nearest center. All distances are squared."""

    picks: np.ndarray
    gaps: np.ndarray
    owner: np.ndarray
    squares: np.ndarray


def farthest_first_traversal(coords: np.ndarray, k: int) -> FarthestFirstResult:
    """Select up to k centers: the first point, then repeatedly the point farthest from all centers so far."""
    labels = np.zeros(coords.shape[1], dtype=np.int64)
    sq_dists = np.full(coords.shape[1], np.inf)
    center_indices, center_sq_dists = [], []
    for rank in range(k):
        farthest = sq_dists.argmax()
        if sq_dists[farthest] == 0:
            break
        center_indices.append(farthest)
        center_sq_dists.append(sq_dists[farthest])
        for chunk in chunk_slices(len(sq_dists), 4):
            update_nearest_center(
                coords[:, chunk],
                coords[:, farthest],
                rank,
                labels[chunk],
                sq_dists[chunk],
            )
    return FarthestFirstResult(
        np.array(center_indices), np.array(center_sq_dists), labels, sq_dists
    )


def cluster_weights_and_radii(
    labels: np.ndarray, sq_dists: np.ndarray, weights: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and the radius of each cluster."""
    max_sq_dists = np.zeros(n_clusters)
    np.maximum.at(max_sq_dists, labels, sq_dists)
    return np.bincount(labels, weights, n_clusters), np.sqrt(max_sq_dists)


@dataclass(frozen=True)
class RadiusGuess:
    """A candidate radius and the two radii derived from it: one for scoring centers and one for covering points.

    ``alpha`` enlarges both radii to compensate for points that represent other nearby points.
    """

    radius: float
    alpha: float = 0.0

    @property
    def scoring_radius(self) -> float:
        return (1 + 2 * self.alpha) * self.radius

    @property
    def covering_radius(self) -> float:
        return (3 + 4 * self.alpha) * self.radius

    def doubled(self) -> RadiusGuess:
        return RadiusGuess(2 * self.radius or math.ulp(0.0), self.alpha)


@dataclass(frozen=True)
class CoverResult:
    """The centers selected for one radius guess, and the weight left uncovered."""

    guess: RadiusGuess
    picks: list[int]
    uncovered: float


def argmax_weight(weights: np.ndarray) -> int:
    """Return the index of the largest weight, the first on ties."""
    return int((weights >= TIE_FACTOR * weights.max()).argmax())


def greedy_cover(
    coords: np.ndarray, weights: np.ndarray, k: int, guess: RadiusGuess
) -> CoverResult:
    """Up to k times, select the point with the most uncovered weight in its scoring ball and cover the points around it.

    Scores never increase, so stale scores near a center are recomputed lazily, only when one of them is the maximum.
    """
    sq_scoring_radii = np.full(len(weights), squared_radius_bound(guess.scoring_radius))
    sq_covering_radius = squared_radius_bound(guess.covering_radius)
    scores = np.full(len(weights), np.inf)
    stale = np.ones(len(weights), dtype=bool)
    uncovered, center_indices = weights > 0, []
    while len(center_indices) < k and uncovered.any():
        if stale[argmax_weight(scores)]:
            (scores[stale],) = sum_within_balls(
                coords[:, stale],
                sq_scoring_radii[stale],
                coords.compress(uncovered, 1),
                weights[None, uncovered],
            )
            stale[:] = False
        center_indices.append(argmax_weight(scores))
        sq_dists = squared_distances(coords, coords[:, center_indices[-1]])
        affected, fully_covered = find_affected_balls(
            np.sqrt(sq_dists), guess.scoring_radius, guess.covering_radius
        )
        scores[fully_covered] = 0.0
        uncovered = uncovered & (sq_dists > sq_covering_radius)
        stale = (stale | affected) & (scores > 0)
    return CoverResult(guess, center_indices, float(weights[uncovered].sum()))


def find_affected_balls(
    distances: np.ndarray, radii: np.ndarray | float, covering_radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """For balls at ``distances`` from a new center, return masks of those it may overlap and those it fully covers."""
    return (
        distances <= (radii + covering_radius) * ROUNDING_MARGIN,
        (distances + radii) * ROUNDING_MARGIN <= covering_radius,
    )


def initial_radius_guesses(
    coords: np.ndarray, weights: np.ndarray, k: int, z: int, alpha: float
) -> list[RadiusGuess]:
    """Return the doubling sequence of guesses, up to and including the first that is not provably infeasible."""
    prefix_size = k + z + 1
    min_distance = min_positive_distance(
        coords[:, :prefix_size]
    ) or min_positive_distance(
        coords[:, first_occurrence_indices(coords)[:prefix_size]]
    )
    # Balls too small to contain two of k+z+1 points must leave z+1 of them uncovered, so those radii can be skipped.
    center_sq_dists = (
        farthest_first_traversal(coords.compress(weights >= 1, 1), prefix_size).gaps
        if (weights >= 1).sum() >= prefix_size
        else []
    )
    lower_bound = (
        math.sqrt(min(center_sq_dists[-1], sys.float_info.max)) / (2 * ROUNDING_MARGIN)
        if len(center_sq_dists) == prefix_size
        else 0.0
    )
    guesses = [RadiusGuess(min_distance / 2, alpha)]
    while guesses[-1].covering_radius < lower_bound:
        guesses.append(guesses[-1].doubled())
    return guesses


def doubling_cover(
    coords: np.ndarray, weights: np.ndarray, k: int, z: int, alpha: float
) -> tuple[list[RadiusGuess], CoverResult]:
    """Double the radius until the uncovered weight is at most z. Return all guesses and the final cover."""
    guesses = initial_radius_guesses(coords, weights, k, z, alpha)
    while (cover := greedy_cover(coords, weights, k, guesses[-1])).uncovered > z:
        guesses.append(guesses[-1].doubled())
    return guesses, cover


def search_min_radius(
    try_radius: Callable[[float], list | None], initial_radius: float, steps: int
) -> tuple[float, list]:
    """Return a feasible radius and its centers. The radius is 0, or one grid step above an infeasible one.

    The grid is geometric: the powers of two, with ``steps - 1`` radii between each pair. An exponential search from
    ``initial_radius``, with a first stride of ``steps`` doublings, is followed by a binary search. The result
    depends only on what ``try_radius`` returns: the centers, or None if the radius is infeasible.
    """

    def radius_at(grid_index: int) -> float:
        return (
            2.0 ** (grid_index / steps)
            if grid_index < sys.float_info.max_exp * steps
            else math.inf
        )

    try_cached = cache(try_radius)
    if try_cached(0.0) is not None:
        return 0.0, try_cached(0.0)
    low = high = math.ceil(
        steps
        * math.log2(min(max(initial_radius, sys.float_info.min), sys.float_info.max))
    )
    stride = steps * steps
    while try_cached(radius_at(high)) is None:
        low = high
        high = high + stride
        stride = 2 * stride
    while try_cached(radius_at(low)) is not None:
        high, low, stride = low, low - stride, 2 * stride
    high = low + bisect_left(
        range(low, high),
        True,
        key=lambda grid_index: try_cached(radius_at(grid_index)) is not None,
    )
    return radius_at(high), try_cached(radius_at(high))


def find_min_radius_cover(
    coords: np.ndarray, weights: np.ndarray, k: int, z: float, alpha: float
) -> tuple[float, list[int]]:
    """Run ``search_min_radius`` for an uncovered weight of at most z, starting at the bounding box's longest side."""

    def try_radius(radius: float) -> list[int] | None:
        cover = greedy_cover(coords, weights, k, RadiusGuess(radius, alpha))
        return cover.picks if cover.uncovered <= z else None

    return search_min_radius(
        try_radius, float(np.ptp(coords, axis=1).max()), FINE_SEARCH_STEPS
    )


def trimmed_radius(
    coords: np.ndarray, weights: np.ndarray, center_indices: list[int], z: float
) -> float:
    """Return the largest distance to the nearest center after dropping the farthest points, up to total weight z."""
    _, sq_dists = nearest(coords, coords[:, center_indices])
    order = np.argsort(-sq_dists)
    inliers = order[np.cumsum(weights[order]) > z]
    return math.sqrt(sq_dists[inliers[0]]) if len(inliers) else 0.0
