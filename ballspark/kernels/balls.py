"""Range-sum queries over balls within one block of points."""

from __future__ import annotations

import numpy as np

from ballspark.kernels.distances import (
    SLAB_VALUES,
    squared_box_distances,
    chunk_slices,
    squared_distances,
)

# Break-even group size: splitting this many centers costs about as much as it saves.
FEWEST_CENTERS = 24


def sum_within_balls(
    centers: np.ndarray,
    reach: np.ndarray,
    axes: np.ndarray,
    values: np.ndarray,
    enough: float = np.inf,
) -> np.ndarray:
    """Sum each row of ``values`` over the points within each center's squared radius ``reach``.

    The centers are recursively split into groups with tighter bounding boxes. Each group adds the points
    inside all of its balls in bulk, prunes those outside all of them, and passes the rest to its children.
    A group may stop early once its sum for the first row of ``values`` reaches ``enough``.
    """
    if max(len(reach), axes.shape[1]) <= 4 * FEWEST_CENTERS or not len(reach):
        return _brute_force_sums(centers, reach, axes, values)
    totals = np.zeros((len(values), len(reach)))
    centers = np.ascontiguousarray(centers)
    stack = [(np.arange(len(reach)), axes, values)]
    while stack:
        group, axes, values = stack.pop()
        group_centers = centers.take(group, 1)
        group_sq_radii = reach[group]
        low = group_centers.min(axis=1)
        high = group_centers.max(axis=1)
        min_sq_dist, max_sq_dist = squared_box_distances(axes, low, high)
        inside = max_sq_dist <= group_sq_radii.min()
        if inside.any():
            totals[:, group] += (values @ inside)[:, None]
        candidates = np.flatnonzero((min_sq_dist <= group_sq_radii.max()) & ~inside)
        if not len(candidates) or totals[0, group[0]] >= enough:
            continue
        axes = axes.take(candidates, 1)
        values = values.take(candidates, 1)
        split_axis = (high - low).argmax()
        if (
            len(group) > max(FEWEST_CENTERS, SLAB_VALUES // len(candidates))
            and low[split_axis] < high[split_axis]
        ):
            is_left = (
                group_centers[split_axis] - low[split_axis]
                <= high[split_axis] - group_centers[split_axis]
            )
            stack += [(group[is_left], axes, values), (group[~is_left], axes, values)]
        else:
            totals[:, group] += _brute_force_sums(
                group_centers, group_sq_radii, axes, values
            )
    return totals


def _brute_force_sums(
    centers: np.ndarray, reach: np.ndarray, axes: np.ndarray, values: np.ndarray
) -> np.ndarray:
    totals = np.empty((len(values), len(reach)))
    for chunk in chunk_slices(len(reach), axes.shape[1]):
        inside = (
            squared_distances(centers[:, chunk, None], axes[:, None, :])
            <= reach[chunk, None]
        )
        totals[:, chunk] = values @ inside.astype(np.float64).T
    return totals
