"""Distance computations within a block of points."""

from __future__ import annotations

import math

import numpy as np

# Distances are computed in chunks of about this many values, so that they fit in the CPU cache.
SLAB_VALUES = 1 << 16

# Products of coordinates up to this magnitude cannot overflow.
HUGE_MAGNITUDE = 1e150

# Bounds derived from the triangle inequality are widened by this factor to allow for rounding error.
ROUNDING_MARGIN = 1 + 1e-9


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return squared distances between points whose coordinates run along the first axis."""
    total = np.square(a[0] - b[0])
    for x, y in zip(a[1:], b[1:], strict=True):
        diff = x - y
        diff *= diff
        total += diff
    return total


def squared_box_distances(
    coords: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum squared distance from each point to a shared or per-point box."""
    min_sq_dists, max_sq_dists = np.zeros((2, coords.shape[1]))
    for x, start, end in zip(coords, low, high, strict=True):
        below, above = start - x, x - end
        min_sq_dists += np.square(np.maximum(np.maximum(below, above), 0.0))
        max_sq_dists += np.square(np.minimum(below, above))
    return min_sq_dists, max_sq_dists


def chunk_slices(n_rows: int, row_width: int) -> list[slice]:
    """Split ``n_rows`` rows of ``row_width`` values into slices of about ``SLAB_VALUES`` values each."""
    chunk_size = max(1, SLAB_VALUES // max(1, row_width))
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]


def pairwise_squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per point of ``a`` and one column per point of ``b``."""
    matrix = np.empty((a.shape[1], b.shape[1]))
    for chunk in chunk_slices(*matrix.shape):
        matrix[chunk] = squared_distances(a[:, chunk, None], b[:, None, :])
    return matrix


def min_positive_distance(coords: np.ndarray) -> float:
    """Return the smallest positive distance between two points, or 0 if there is none."""
    blocks = (
        squared_distances(coords[:, chunk, None], coords[:, None, :])
        for chunk in chunk_slices(coords.shape[1], coords.shape[1])
    )
    return math.sqrt(
        min(
            (sq_dists[sq_dists > 0].min() for sq_dists in blocks if sq_dists.any()),
            default=0.0,
        )
    )


def first_occurrence_indices(coords: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct point, in ascending order."""
    return np.sort(np.unique(coords, axis=1, return_index=True)[1])


def deduplicate_points(coords: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct points in lexicographic order, and the index of each input point among them."""
    order = np.lexsort(coords[::-1])
    sorted_coords = coords.take(order, 1)
    inverse = np.empty_like(order)
    is_new = np.append(
        True, (sorted_coords[:, 1:] != sorted_coords[:, :-1]).any(axis=0)
    )
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_coords.compress(is_new, 1), inverse


def update_nearest_center(
    coords: np.ndarray,
    center: np.ndarray,
    center_index: int,
    labels: np.ndarray,
    min_sq_dists: np.ndarray,
) -> None:
    """Reassign points that are closer to ``center`` than to their current center, updating the arrays in place."""
    sq_dists = squared_distances(coords, center)
    np.putmask(labels, sq_dists < min_sq_dists, center_index)
    np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)


def nearest(coords: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center (the first on ties) and the squared distance to it."""
    labels = np.zeros(coords.shape[1], dtype=np.int64)
    min_sq_dists = np.full(coords.shape[1], np.inf)
    for chunk in chunk_slices(len(min_sq_dists), 4):
        for center_index, center in enumerate(centers.T):
            update_nearest_center(
                coords[:, chunk],
                center,
                center_index,
                labels[chunk],
                min_sq_dists[chunk],
            )
    return labels, min_sq_dists


def two_nearest(
    coords: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``nearest``, with a second row of squared distances to the second-nearest center, if there is one."""
    labels, (best, second_best) = np.zeros(coords.shape[1], dtype=np.int64), np.full(
        (2, coords.shape[1]), np.inf
    )
    for center_index, center in enumerate(centers.T):
        sq_dists = squared_distances(coords, center)
        np.putmask(labels, sq_dists < best, center_index)
        best, second_best = np.minimum(best, sq_dists), np.minimum(
            second_best, np.maximum(best, sq_dists)
        )
    return labels, np.array([best, second_best][: centers.shape[1]])


def accumulate_distances(
    initial: np.ndarray, coords: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return ``initial`` plus each point's distances to the centers, summed in center order."""
    return sum(
        (np.sqrt(squared_distances(coords, center)) for center in centers.T), initial
    )


def k_nearest_neighbors(
    queries: np.ndarray, coords: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of up to ``k`` nearest neighbors of each query.

    Neighbors are selected with a matrix product, which is much faster in high dimensions but may break
    near ties either way. Their distances are then computed exactly.
    """
    k = min(k, coords.shape[1])
    neighbors = np.empty((queries.shape[1], k), dtype=np.int64)
    origin = np.median(coords, axis=1, keepdims=True)
    centered_queries, centered_coords = (
        np.clip(points - origin, -HUGE_MAGNITUDE, HUGE_MAGNITUDE)
        for points in (queries, coords)
    )
    half_sq_norms = np.square(centered_coords).sum(axis=0) / 2
    for chunk in chunk_slices(len(neighbors), len(half_sq_norms) // 4):
        scores = centered_queries[:, chunk].T @ centered_coords
        scores -= half_sq_norms
        for rank in range(k):
            neighbors[chunk, rank] = scores.argmax(axis=1)
            scores[np.arange(len(scores)), neighbors[chunk, rank]] = -np.inf
    return neighbors, np.column_stack(
        [squared_distances(queries, coords.take(indices, 1)) for indices in neighbors.T]
    )


def squared_radius_bound(radius: float) -> float:
    """Return the largest squared distance whose square root is at most ``radius``.

    Simply squaring the radius can round either way and move a point across the boundary of a closed ball.
    """
    bound = float(radius) * float(radius)
    while math.sqrt(bound) > radius:
        bound = math.nextafter(bound, 0.0)
    while bound < math.inf and math.sqrt(math.nextafter(bound, math.inf)) <= radius:
        bound = math.nextafter(bound, math.inf)
    return bound


def top_k_indices(values: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values in descending order, breaking ties by lowest id."""
    threshold = np.partition(values, -k - 1)[-k - 1] if k < len(values) else -np.inf
    candidates = np.flatnonzero(values >= threshold)
    return candidates[np.lexsort((ids[candidates], -values[candidates]))[:k]]
