"""Fixed-radius clustering (r-nets): well-separated centers whose balls cover every point."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_non_negative
from ballspark.checkpoints import checkpoint
from ballspark.kernels.arrays import to_axes
from ballspark.kernels.boxes import KDTree, aggregate_bottom_up
from ballspark.kernels.distances import squared_radius_bound, pairwise_squared_distances
from ballspark.limits import Limits
from ballspark.operators.centers import assign_nearest, uncovered_points
from ballspark.operators.partitioning import repartition_and_group, union_all
from ballspark.operators.tiles import SMALLEST_TILE, Tiling

# Maximum number of points compared pairwise at once when selecting a tile's centers.
THINNING_BATCH_SIZE = 512


def net_centers(points: DataFrame, radius: float) -> DataFrame:
    """Select centers more than ``radius`` apart whose balls cover all points, as ``center_id`` and ``coords``.

    Tiles select centers in parallel. To avoid conflicts, each tile gets a random priority and skips
    points within ``radius`` of a higher-priority tile. Points that remain uncovered, mostly along
    tile boundaries, are retiled in the next iteration.
    """
    require_non_negative("radius", radius)
    remaining = points.select("point_id", "coords")
    centers = [
        remaining.withColumnRenamed("point_id", "center_id").filter(F.lit(False))
    ]
    for iteration in count():
        # Use large tiles after the first iteration to reduce the number of boundaries.
        tiling = Tiling.of(
            remaining,
            smallest_tile=(
                Limits.of(remaining).tile_rows if iteration else SMALLEST_TILE
            ),
        )
        if tiling is None:
            break
        centers.append(
            checkpoint(
                _select_net_centers(tiling, squared_radius_bound(radius), iteration)
            )
        )
        if len(tiling.sizes) == 1 and tiling.sizes[0] <= tiling.limits.task_rows:
            break
        remaining = uncovered_points(tiling.locations, centers[-1], radius, "center_id")
    return union_all(centers)


def radius_net(points: DataFrame, radius: float) -> DataFrame:
    """Assign each point to its nearest center from ``net_centers``, adding ``center_id`` and the distance."""
    return assign_nearest(points, net_centers(points, radius), "center_id")


def _select_net_centers(tiling: Tiling, squared_radius: float, seed: int) -> DataFrame:
    boxes = tiling.boxes
    tile_ranks = np.where(
        tiling.sizes > 0,
        np.random.default_rng(seed).permutation(len(tiling.sizes)),
        len(tiling.sizes),
    )
    min_subtree_rank = aggregate_bottom_up(tile_ranks, np.minimum)

    def select_tile_centers(members: pa.Table) -> pa.Table:
        members = members.sort_by("point_id")
        axes = to_axes(members["coords"])
        tile_rank = tile_ranks[members["tile"][0].as_py()]
        eligible = np.ones(members.num_rows, dtype=bool)

        def should_visit(query, node, min_squared_dist, max_squared_dist):
            return (
                eligible[query]
                & (min_squared_dist <= squared_radius)
                & (min_subtree_rank[node] < tile_rank)
            )

        for row, _ in boxes.walk(axes, should_visit):
            eligible[row] = False
        selected = _select_separated_rows(
            axes, np.flatnonzero(eligible), squared_radius
        )
        return (
            members.select(["point_id", "coords"])
            .take(selected)
            .rename_columns(["center_id", "coords"])
        )

    # Sample tiles that are too large for one task; their other points are deferred to later iterations.
    num_buckets = F.greatest(F.ceil(F.col("size") / tiling.limits.task_rows), F.lit(1))
    members_with_size = tiling.members.join(F.broadcast(tiling.size_table), "tile")
    sampled = members_with_size.filter(
        F.pmod(F.xxhash64(F.lit(seed), "point_id"), num_buckets) == 0
    )
    return repartition_and_group(sampled, ["tile"], "tile").applyInArrow(
        select_tile_centers, "center_id long, coords array<double>"
    )


def _select_separated_rows(
    axes: np.ndarray, rows: np.ndarray, squared_radius: float
) -> np.ndarray:
    """Greedily select each of ``rows`` that lies outside the radius of all previously selected rows."""
    if len(rows) > THINNING_BATCH_SIZE:
        first_half, second_half = np.array_split(rows, 2)
        selected = _select_separated_rows(axes, first_half, squared_radius)
        nearest_indices, _ = KDTree(axes[:, selected]).nearest(
            axes[:, second_half], bound=squared_radius
        )
        return np.concatenate(
            [
                selected,
                _select_separated_rows(
                    axes, second_half[nearest_indices < 0], squared_radius
                ),
            ]
        )
    is_separated = (
        pairwise_squared_distances(axes[:, rows], axes[:, rows]) > squared_radius
    )
    keep_mask = np.ones(len(rows), dtype=bool)
    for row in range(len(rows)):
        if keep_mask[row]:
            keep_mask[row + 1 :] &= is_separated[row, row + 1 :]
    return rows[keep_mask]
