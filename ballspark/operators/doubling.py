"""Weighted summaries whose size does not depend on the dimension (Charikar, Chekuri, Feder and Motwani, 1997).

A summary holds representatives that are more than ``2 ** level`` apart. New points within that distance are merged
into them, and the level increases only when more than ``capacity`` would remain. If ``capacity`` balls of radius r
cover all points, two of those representatives shared a ball, so the new distance is below 4 r. A point is displaced
once on insertion and once per level increase, by less than 8 r in total.

Each batch is first reduced by a distributed traversal, which adds up to 2 r of displacement. Every point therefore
stays within 10 r of its representative, regardless of the number of batches. Unlike the grid summaries in
``summaries``, the result depends on how the points were batched.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.kernels import distances
from ballspark.kernels.arrays import to_axes
from ballspark.limits import Limits
from ballspark.operators.points import get_dimension, with_dimension
from ballspark.operators.summaries import COARSEST_LEVEL, FINEST_LEVEL, SUMMARY_SCHEMA
from ballspark.operators.traversal import weighted_representatives


def summarize_by_doubling(
    points: DataFrame, capacity: int, earlier: DataFrame | None = None
) -> DataFrame:
    """Summarize ``points``, merging in an optional ``earlier`` summary built by this function at the same capacity.

    The two summaries are merged in a single task, so a capacity above half of ``task_rows`` raises ValueError.
    """
    require_integer("capacity", capacity, 1)
    dimension = get_dimension(points)
    if capacity > (max_capacity := Limits.of(points, dimension).task_rows // 2):
        raise ValueError(
            f"a summary in {dimension} dimensions holds at most {max_capacity} rows, not {capacity}"
        )

    def merge_summaries(table: pa.Table) -> pa.Table:
        return _downsample(table, capacity)

    representatives = weighted_representatives(points, capacity).withColumn(
        "level", F.lit(FINEST_LEVEL)
    )
    if earlier is not None:
        representatives = representatives.unionByName(earlier)
    return with_dimension(
        representatives.groupBy().applyInArrow(merge_summaries, SUMMARY_SCHEMA),
        dimension,
    )


def _select_separated_points(
    axes: np.ndarray, level: int, max_points: int
) -> list[int]:
    """Return the indices of the first ``max_points`` points more than ``2 ** level`` from all earlier selections."""
    with np.errstate(over="ignore"):
        sq_separation = np.ldexp(1.0, 2 * level)
    remaining, selected = np.arange(axes.shape[1]), []
    while len(remaining) and len(selected) < max_points:
        selected.append(int(remaining[0]))
        remaining = remaining[
            distances.squared_distances(axes.take(remaining, 1), axes[:, remaining[0]])
            > sq_separation
        ]
    return selected


def _downsample(table: pa.Table, capacity: int) -> pa.Table:
    # Sort the earlier summary first so that its points are retained unless the level increases.
    table = table.sort_by([("level", "descending"), ("point_id", "ascending")])
    axes = to_axes(table["coords"])
    level = table["level"][0].as_py()

    def fits_capacity(candidate_level: int) -> bool:
        return (
            len(_select_separated_points(axes, candidate_level, capacity + 1))
            <= capacity
        )

    if not fits_capacity(level):
        level += 1 + bisect_left(
            range(level + 1, COARSEST_LEVEL), True, key=fits_capacity
        )
    selected = _select_separated_points(axes, level, capacity)
    assignments, _ = distances.nearest(axes, axes[:, selected])
    weights = np.bincount(assignments, table["weight"].to_numpy())
    levels = np.full(len(selected), level, np.int32)
    representatives = table.select(["point_id", "coords"]).take(selected)
    return representatives.append_column("weight", [weights]).append_column(
        "level", [levels]
    )
