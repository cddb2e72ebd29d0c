"""Distance range join that aggregates the matches per ball instead of returning them.

A ball table has a unique ``point_id``, the ``coords`` of the center and the squared radius
``reach``. A small ball table is broadcast, so the points are scanned without a shuffle. A large
one is joined to the points by tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.functions.vectors import in_box, per_axis_array
from ballspark.kernels.arrays import iter_blocks, to_axes, columns_to_matrix, to_vectors
from ballspark.kernels.balls import sum_within_balls
from ballspark.kernels.distances import ROUNDING_MARGIN, squared_radius_bound
from ballspark.limits import Limits
from ballspark.operators.points import get_dimension
from ballspark.operators.tiles import Tiling

# The balls are regrouped for every block, so use larger blocks than usual to amortize the cost.
SCAN_BLOCK_BYTES = 8 << 20


def build_balls(points: DataFrame, radius: float) -> DataFrame:
    """Return the closed ball of ``radius`` around every point."""
    return points.select(
        F.col("point_id").cast("long"),
        "coords",
        F.lit(squared_radius_bound(radius)).alias("reach"),
    )


def ball_sums(
    balls: DataFrame, points: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``sum_cols`` over the points in each ball, returning its ``point_id`` and the array ``sums``."""
    dimension = get_dimension(balls)
    radius_sql = f"sqrt(reach) * {ROUNDING_MARGIN!r}D"
    bounds = (
        per_axis_array(f"{agg}(coords[{{i}}] {sign} {radius_sql})", dimension)
        for agg, sign in (("min", "-"), ("max", "+"))
    )
    count, low, high = balls.agg(F.count("*"), *bounds).first()
    if 0 < count <= Limits.of(balls, dimension).scanned_balls:
        local_balls = balls.toArrow()
        sums = to_vectors(
            ball_sums_by_scan(
                to_axes(local_balls["coords"]),
                local_balls["reach"].to_numpy(),
                points,
                sum_cols,
            )
        )
        return balls.sparkSession.createDataFrame(
            local_balls.select(["point_id"]).append_column("sums", sums)
        )
    if count and (
        tiling := Tiling.of(points.filter(in_box("coords", low, high)), sum_cols)
    ):
        return ball_sums_by_tile(balls, tiling)
    return balls.select(
        "point_id", F.array_repeat(F.lit(0.0), len(sum_cols)).alias("sums")
    )


def ball_sums_by_scan(
    centers: np.ndarray,
    squared_radii: np.ndarray,
    points: DataFrame,
    sum_cols: Sequence[str],
) -> np.ndarray:
    """Compute the sums for a bounded, non-empty set of balls in one scan, with shape ``(columns, balls)``."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(sum_cols), len(squared_radii)))
        for block in iter_blocks(batches, SCAN_BLOCK_BYTES):
            totals += sum_within_balls(
                centers,
                squared_radii,
                to_axes(block["coords"]),
                columns_to_matrix(block, sum_cols),
            )
        nonzero_balls = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            {
                "ball": nonzero_balls,
                **dict(zip(sum_cols, totals[:, nonzero_balls], strict=True)),
            }
        )

    radii = np.sqrt(squared_radii) * ROUNDING_MARGIN
    candidates = points.filter(
        in_box("coords", (centers - radii).min(axis=1), (centers + radii).max(axis=1))
    )
    schema = ", ".join(["ball long", *(f"`{name}` double" for name in sum_cols)])
    partial_sums = candidates.select("coords", *sum_cols).mapInArrow(
        sum_partition, schema
    )
    ball_totals = (
        partial_sums.groupBy("ball")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
    )
    result = np.zeros((len(sum_cols), len(squared_radii)))
    result[:, ball_totals["ball"].to_numpy()] = columns_to_matrix(ball_totals, sum_cols)
    return result


def ball_sums_by_tile(
    balls: DataFrame, tiling: Tiling, enough: float = np.inf
) -> DataFrame:
    """Compute ``ball_sums`` for any number of balls, over the sum columns of a tiled table.

    ``enough`` is an early-stopping threshold: once a ball's first sum reaches it, that sum may be
    incomplete, but is never below the threshold.
    """
    boxes = tiling.boxes
    sum_cols = tiling.sums
    totals = tiling.totals
    nonempty_tiles = np.flatnonzero(tiling.sizes)

    def route_to_tiles(block: pa.Table) -> Iterator[dict]:
        axes = to_axes(block["coords"])
        squared_radii = block["reach"].to_numpy()
        rows = np.arange(len(squared_radii))
        contained_sums = np.zeros((len(sum_cols), len(squared_radii)))
        # Defer one probe row per ball to carry the precomputed totals of the tiles it fully contains. A ball
        # that partially overlaps no tile emits a placeholder row instead, whose negative reach matches no points.
        deferred_tile = np.full(len(rows), -1)
        for row, tile in boxes.cut_leaves(axes, squared_radii, totals, contained_sums):
            is_unassigned = deferred_tile[row] < 0
            deferred_tile[row[is_unassigned]] = tile[is_unassigned]
            emit_now = tile != deferred_tile[row]
            null_sums = pa.nulls(np.count_nonzero(emit_now), pa.list_(pa.float64()))
            yield {
                "row": row[emit_now],
                "tile": tile[emit_now],
                "reach": squared_radii[row[emit_now]],
                "inside": null_sums,
            }
        is_placeholder = deferred_tile < 0
        deferred_tile[is_placeholder] = nonempty_tiles[
            rows[is_placeholder] % len(nonempty_tiles)
        ]
        yield {
            "row": rows,
            "tile": deferred_tile,
            "reach": np.where(is_placeholder, -1.0, squared_radii),
            "inside": to_vectors(contained_sums),
        }

    def sum_tile(probes: pa.Table, members: pa.Table) -> pa.Table:
        squared_radii = probes["reach"].to_numpy()
        sums = np.zeros((len(sum_cols), probes.num_rows))
        if members.num_rows:
            is_active = squared_radii >= 0
            centers = to_axes(probes["coords"]).compress(is_active, 1)
            axes = to_axes(members["coords"])
            sums[:, is_active] = sum_within_balls(
                centers,
                squared_radii[is_active],
                axes,
                columns_to_matrix(members, sum_cols),
                enough,
            )
        return probes.select(["point_id", "inside"]).append_column(
            "sums", to_vectors(sums)
        )

    schema = "point_id long, inside array<double>, sums array<double>"
    partial_sums = tiling.join(
        balls,
        route_to_tiles,
        sum_tile,
        schema,
        carried="inside array<double>",
        outer=True,
    )
    return partial_sums.groupBy("point_id").agg(
        per_axis_array("sum(sums[{i}]) + max(inside[{i}])", len(sum_cols)).alias("sums")
    )
