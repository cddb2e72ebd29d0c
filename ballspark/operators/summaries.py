"""Bounded-size weighted summaries that can be merged without losing accuracy.

Space is divided by nested grids whose cell side doubles from one ``level`` to the next. A summary uses
the finest grid with at most ``capacity`` occupied cells and represents each cell by its lowest-id point
and its total weight. Merging summaries gives the same result as summarizing all their points at once,
so the error does not grow with the number of merges or depend on their order.

If m balls of radius r cover the points, a capacity of ``m * (cuts + 1) ** dimension`` keeps the
cell side below ``4 * r / cuts``, because a grid with half that side would already fit the capacity.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.kernels.arrays import to_axes
from ballspark.limits import Limits
from ballspark.operators.partitioning import fold_partitions, merge_summaries
from ballspark.operators.points import (
    get_dimension,
    with_dimension,
    with_default_weights,
)

SUMMARY_SCHEMA = "point_id long, coords array<double>, weight double, level int"

# The finest level separates all distinct doubles; the coarsest puts them all in one cell.
FINEST_LEVEL = -1075
COARSEST_LEVEL = 1027


def required_capacity(points: DataFrame, num_balls: int, error: float) -> int:
    """Return the capacity that keeps every point within ``error`` times the ball radius of its representative.

    The capacity grows exponentially with the dimension. Raises ``ValueError`` if it exceeds the per-task
    row limit, since a smaller summary would give no error guarantee.
    """
    dimension = get_dimension(points)
    cuts = max(2, math.ceil(4 * math.sqrt(dimension) / error))
    capacity = num_balls * (cuts + 1) ** dimension
    max_rows = Limits.of(points, dimension).task_rows
    if capacity > max_rows:
        raise ValueError(
            f"the error bound for {num_balls} centers in {dimension} dimensions needs a summary of {capacity} rows, "
            f"but a task holds {max_rows}; ask for fewer, raise task_rows, or summarize by doubling"
        )
    return capacity


def summarize(
    points: DataFrame, capacity: int, earlier: DataFrame | None = None
) -> DataFrame:
    """Summarize ``points``, optionally merging in an ``earlier`` summary of the same capacity.

    Each partition is summarized locally, so only the partial summaries are shuffled.
    """
    require_integer("capacity", capacity, 1)
    coarsen = partial(_coarsen, capacity=capacity)
    weighted_df = with_default_weights(points).select(
        F.col("point_id").cast("long"),
        "coords",
        "weight",
        F.lit(FINEST_LEVEL).alias("level"),
    )
    summaries_df = fold_partitions(weighted_df, coarsen)
    if earlier is not None:
        summaries_df = summaries_df.unionByName(earlier)
    return with_dimension(
        merge_summaries(summaries_df, coarsen, capacity), get_dimension(points)
    )


def _assign_cell_ids(axes: np.ndarray, level: int) -> np.ndarray:
    """Return each point's grid cell at ``level`` as a dense, 0-based id."""
    # Offset grid lines by a third of a cell, alternating direction per level. The grids still nest, but
    # no line is shared by all levels, so points around the origin eventually fall into one cell.
    with np.errstate(over="ignore"):
        scaled = np.ldexp(axes, -level)
        corners = np.where(
            np.abs(scaled) < 2.0**52,
            np.ldexp(np.floor(scaled + (1 + level % 2) / 3), level),
            axes,
        )
    order = np.lexsort(corners)
    is_new_cell = (corners[:, order[1:]] != corners[:, order[:-1]]).any(axis=0)
    cell_ids = np.zeros(len(order), dtype=np.int64)
    cell_ids[order[1:]] = is_new_cell.cumsum()
    return cell_ids


def _coarsen(rows: pa.Table, capacity: int) -> pa.Table:
    rows = rows.sort_by("point_id")
    axes = to_axes(rows["coords"])
    level = int(rows["level"].to_numpy().max())
    cell_ids = _assign_cell_ids(axes, level)
    if cell_ids.max() >= capacity:
        level += bisect_left(
            range(level, COARSEST_LEVEL),
            True,
            key=lambda candidate: _assign_cell_ids(axes, candidate).max() < capacity,
        )
        cell_ids = _assign_cell_ids(axes, level)
    representatives = rows.take(np.unique(cell_ids, return_index=True)[1])
    weights = np.bincount(cell_ids, rows["weight"].to_numpy())
    levels = np.full(representatives.num_rows, level, np.int32)
    return pa.table(
        [representatives["point_id"], representatives["coords"], weights, levels],
        schema=rows.schema,
    )
