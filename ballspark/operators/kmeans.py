"""Trimmed k-means: refine the given centers by moving them to their cluster means."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint
from ballspark.functions.vectors import per_axis_array
from ballspark.kernels import distances
from ballspark.kernels.arrays import iter_blocks, to_axes, to_vectors
from ballspark.limits import Limits
from ballspark.operators.centers import CenterSet
from ballspark.operators.evaluation import cluster_members
from ballspark.operators.partitioning import merge_summaries, create_local_table
from ballspark.operators.points import get_dimension, with_dimension


def mean_coords(dimension: int) -> Column:
    """Return an aggregate expression for the centroid, aliased as ``coords``."""
    return per_axis_array("avg(coords[{i}])", dimension).alias("coords")


def trimmed_kmeans(
    points: DataFrame, centers: DataFrame, z: int, iterations: int
) -> DataFrame:
    """Iteratively move each center to the mean of its cluster, excluding the z farthest points.

    Returns ``center_rank``, ``coords`` and ``n_members``, the number of points averaged in the last iteration.
    The center of an empty cluster is left unchanged. Each iteration is one scan, and the loop stops early on
    convergence.
    """
    require_integer("z", z, 0)
    require_integer("iterations", iterations, 1)
    dimension = get_dimension(centers)
    centers = centers.select("center_rank", "coords")
    broadcast_limit = Limits.of(centers, dimension).broadcast_rows
    rows = centers.take(broadcast_limit + 1)
    if not 0 < len(rows) <= broadcast_limit - z:
        for _ in range(iterations):
            centers = checkpoint(
                _update_centers_distributed(points, centers, z, dimension)
            )
        return centers
    current = CenterSet.of(rows)
    for _ in range(iterations):
        counts, sums = _trimmed_sums(points, current, z)
        means = np.where(counts > 0, sums / np.maximum(counts, 1), current.axes)
        if np.array_equal(means, current.axes):
            break
        current = CenterSet(current.ids, means)
    result_rows = zip(
        current.ids.tolist(),
        current.axes.T.tolist(),
        counts.astype(np.int64).tolist(),
        strict=True,
    )
    schema = "center_rank int, coords array<double>, n_members long"
    return with_dimension(
        create_local_table(points.sparkSession, result_rows, schema), dimension
    )


def _update_centers_distributed(
    points: DataFrame, centers: DataFrame, z: int, dimension: int
) -> DataFrame:
    """Run one iteration when there are too many centers and outliers to collect to the driver."""
    clusters = cluster_members(points, centers, z).groupBy("center_rank")
    means = clusters.agg(mean_coords(dimension), F.count("*").alias("n_members"))
    updated = (
        centers.select("center_rank", F.col("coords").alias("unmoved"))
        .join(means, "center_rank", "left")
        .select(
            "center_rank", F.coalesce("coords", "unmoved").alias("coords"), "n_members"
        )
    )
    return with_dimension(updated.fillna({"n_members": 0}), dimension)


def _trimmed_sums(
    points: DataFrame, centers: CenterSet, z: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each cluster's size and coordinate sums in a single scan, excluding the z farthest points.

    A point is added to its cluster's totals as soon as z farther points have been seen. Nothing
    is ever subtracted, so an extreme outlier cannot degrade the precision of a mean.
    """
    find_nearest = centers.finder()
    n_clusters = len(centers.ids)

    def aggregate_inliers(rows: pa.Table) -> pa.Table:
        """Return one aggregate row per cluster, marked with distance -1, followed by the z farthest points."""
        labels, dists, ids = (
            rows[name].to_numpy() for name in ("owner", "distance", "point_id")
        )
        sums = to_axes(rows["sums"])
        farthest = distances.top_k_indices(dists, ids, z)
        outliers = farthest[dists[farthest] >= 0]
        totals = [
            np.bincount(
                np.delete(labels, outliers), np.delete(values, outliers), n_clusters
            )
            for values in sums
        ]
        agg_cols = [
            np.arange(n_clusters),
            np.full(n_clusters, -1.0),
            np.zeros(n_clusters, int),
            to_vectors(np.array(totals)),
        ]
        return pa.concat_tables(
            [pa.table(agg_cols, schema=rows.schema), rows.take(outliers)]
        )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = []
        for block in iter_blocks(batches):
            axes = to_axes(block["coords"])
            labels, sq_dists = find_nearest(axes)
            sums = to_vectors(np.vstack([np.ones(len(labels)), axes]))
            rows = pa.table(
                {
                    "owner": labels,
                    "distance": np.sqrt(sq_dists),
                    "point_id": block["point_id"],
                    "sums": sums,
                }
            )
            summary = aggregate_inliers(
                pa.Table.from_batches(summary + rows.to_batches())
            ).to_batches()
        yield from summary

    schema = "owner long, distance double, point_id long, sums array<double>"
    partial_sums = points.select(F.col("point_id").cast("long"), "coords").mapInArrow(
        summarize_partition, schema
    )
    merged = (
        merge_summaries(partial_sums, aggregate_inliers, n_clusters + z)
        .toArrow()
        .slice(0, n_clusters)
    )
    totals = (
        to_axes(merged["sums"])
        if merged.num_rows
        else np.zeros((1 + len(centers.axes), n_clusters))
    )
    return totals[0], totals[1:]
