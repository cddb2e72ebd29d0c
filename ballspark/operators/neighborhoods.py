"""Range and nearest-neighbor joins between large point tables. All balls are closed."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer, require_non_negative
from ballspark.checkpoints import checkpoint
from ballspark.functions.vectors import MAX_SNAP_ERROR, snap_to_grid
from ballspark.kernels.arrays import iter_blocks, to_axes
from ballspark.kernels.boxes import KDTree
from ballspark.kernels.distances import squared_radius_bound
from ballspark.operators.balls import ball_sums, build_balls, ball_sums_by_tile
from ballspark.operators.partitioning import lookup_join
from ballspark.operators.points import (
    get_dimension,
    with_dimension,
    with_unit_weights,
    with_default_weights,
)
from ballspark.operators.tiles import Tiling, nearest_members


def ball_weights(
    candidates: DataFrame,
    points: DataFrame,
    radius: float,
    candidate_id: str = "point_id",
) -> DataFrame:
    """Return the count (``n_points``) and total ``ball_weight`` of the points within ``radius`` of each candidate."""
    require_non_negative("radius", radius)
    balls = build_balls(
        candidates.select(F.col(candidate_id).alias("point_id"), "coords"), radius
    )
    return ball_sums(
        balls,
        with_default_weights(points).withColumn("rows", F.lit(1)),
        ["rows", "weight"],
    ).select(
        F.col("point_id").alias(candidate_id),
        F.get("sums", 0).cast("long").alias("n_points"),
        F.get("sums", 1).alias("ball_weight"),
    )


def isolated_points(points: DataFrame, radius: float, min_neighbors: int) -> DataFrame:
    """Return the points with fewer than ``min_neighbors`` other points within ``radius``, and their neighbor counts.

    Points with enough neighbors in their own block are filtered out before the shuffle. For the rest,
    counting stops early at the threshold, so dense regions are cheaper than sparse ones.
    """
    require_non_negative("radius", radius)
    require_integer("min_neighbors", min_neighbors, 1)
    tiling = Tiling.of(with_unit_weights(points), ["weight"])
    if tiling is None:
        return points.select("point_id", F.lit(0).cast("long").alias("n_neighbors"))
    squared_radius = squared_radius_bound(radius)
    points = points.select("point_id", "coords")

    def prefilter_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            axes = to_axes(block["coords"])
            tree = KDTree(axes)
            for rows, leaf, squared_dists in tree.home_squares(axes):
                local_counts = (
                    (squared_dists <= squared_radius) & tree.real[leaf]
                ).sum(axis=1)
                yield from block.take(rows[local_counts <= min_neighbors]).to_batches()

    balls = build_balls(points.mapInArrow(prefilter_candidates, points.schema), radius)
    sums = ball_sums_by_tile(balls, tiling, enough=min_neighbors + 1)
    counts = sums.select(
        "point_id", (F.get("sums", 0).cast("long") - 1).alias("n_neighbors")
    )
    return counts.filter(F.col("n_neighbors") < min_neighbors)


def nearest_neighbors(points: DataFrame) -> DataFrame:
    """Return each point's nearest neighbor at a different location, as ``neighbor_id`` and ``distance``.

    The search runs once per distinct location, using its lowest point id. Duplicate points are then joined onto
    the results by that id. If a location may exceed the task row limit, a skew-safe lookup join is used instead.
    """
    tiling = Tiling.of(points.withColumn("copies", F.lit(1)), ["copies"])
    if tiling is None:
        return points.select(
            "point_id",
            F.col("point_id").alias("neighbor_id"),
            F.lit(0.0).alias("distance"),
        )
    neighbors = nearest_members(tiling.locations, tiling, tiling.count, elsewhere=True)
    neighbors = neighbors.withColumnRenamed("nearest_id", "neighbor_id")
    duplicate_counts = tiling.totals[0] - tiling.sizes
    if not duplicate_counts.any():
        return neighbors
    repeated_locations = tiling.locations.filter("copies > 1").drop("copies")
    copies = points.select(F.col("point_id").alias("copy_id"), "coords")
    if duplicate_counts.max() < tiling.limits.task_rows:
        # A repeated location with n points has n - 1 duplicates, so twice the duplicate count bounds n.
        join_hint = (
            "broadcast"
            if 2 * duplicate_counts.sum() <= tiling.limits.broadcast_rows
            else "merge"
        )
        copies = copies.join(repeated_locations.hint(join_hint), "coords").drop(
            "coords"
        )
        joined = neighbors.join(copies.hint(join_hint), "point_id", "left")
        return joined.withColumn("point_id", F.coalesce("copy_id", "point_id")).drop(
            "copy_id"
        )
    neighbors = checkpoint(neighbors)
    joined = lookup_join(
        copies,
        repeated_locations.join(neighbors, "point_id"),
        ["coords"],
        width=get_dimension(points),
    )
    return neighbors.union(
        joined.filter("copy_id != point_id").select(
            "copy_id", "neighbor_id", "distance"
        )
    )


def approx_ball_weights(
    points: DataFrame, radius: float, tolerance: float = 0.1
) -> DataFrame:
    """Estimate each point's ball weight, bounded by the exact weights at radii ``(1 +/- tolerance) * radius``.

    Points are snapped to a grid that keeps the distance error within the tolerance, and the join runs
    on the occupied cells. Its cost scales with the occupied volume rather than the number of points.
    """
    require_non_negative("radius", radius)
    require_non_negative("tolerance", tolerance)
    dimension = get_dimension(points)
    cell = snap_to_grid(
        "coords",
        dimension,
        0.999 * tolerance * radius / (2 * MAX_SNAP_ERROR * math.sqrt(dimension)),
    )
    snapped = with_dimension(
        with_default_weights(points).select("point_id", cell.alias("coords"), "weight"),
        dimension,
    )
    tiling = Tiling.of(snapped, ["weight"])
    if tiling is None:
        return snapped.select("point_id", F.col("weight").alias("ball_weight_estimate"))
    cell_sums = ball_sums_by_tile(build_balls(tiling.locations, radius), tiling).join(
        tiling.locations, "point_id"
    )
    estimates = cell_sums.select(
        "coords", F.get("sums", 0).alias("ball_weight_estimate")
    )
    return lookup_join(snapped, estimates, ["coords"], width=dimension).select(
        "point_id", "ball_weight_estimate"
    )
