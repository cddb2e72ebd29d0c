"""Approximate per-point silhouette scores with guaranteed error bounds, without computing all pairwise distances.

A point's silhouette is (b - a) / max(a, b), where a is its mean distance to the other points in its cluster
and b is its smallest mean distance to another cluster. All points of each cluster are summarized into a bounded
number of cells (``kernels.cells``). The cells give lower and upper bounds on a and b, and thus on the silhouette.
Points whose bounds are too wide are recomputed with more cells until all of them meet the tolerance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer, require_non_negative
from ballspark.checkpoints import checkpoint_with_count
from ballspark.kernels.arrays import (
    iter_blocks,
    iter_groups,
    to_axes,
    columns_to_matrix,
    to_vectors,
)
from ballspark.kernels.cells import Cells
from ballspark.kernels.distances import ROUNDING_MARGIN
from ballspark.limits import Limits
from ballspark.operators.centers import with_nearest
from ballspark.operators.cogroup import TiledRows
from ballspark.operators.partitioning import (
    MERGE_FAN_IN,
    merge_layer_widths,
    spread,
    union_all,
)
from ballspark.operators.points import get_dimension

BOUND_COLUMNS = ("a_low", "a_high", "b_low", "b_high")
BOUND_FIELDS = ", ".join(f"{name} double" for name in BOUND_COLUMNS)
CELL_SCHEMA = "center_rank long, coords array<double>, size double, variance double"

REFINEMENT_FACTOR = 8
CONDENSED_BYTES = 16 << 20


def approx_silhouettes(
    points: DataFrame, centers: DataFrame, tolerance: float = 0.01, cells: int = 256
) -> DataFrame:
    """Return each point's ``center_rank``, ``silhouette_estimate`` and the ``max_error`` of that estimate.

    The error never exceeds ``tolerance``. The silhouette is 0 for a singleton cluster or if there is only one
    cluster. Each cluster starts with ``cells`` cells and needs more as its intrinsic dimension grows. Raises
    ``ValueError`` if meeting the tolerance would take more than ``task_rows`` cells per cluster.
    """
    require_non_negative("tolerance", tolerance)
    require_integer("cells", cells, 1)
    dimension = get_dimension(points)
    limits = Limits.of(points, dimension)
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    coords_df = spread(
        points.select(F.col("point_id").cast("long"), "coords"), parallelism
    )
    assigned_df, num_pending = checkpoint_with_count(
        with_nearest(coords_df, centers).drop("distance")
    )
    pending_df = assigned_df
    is_pending = F.col("coords").isNotNull()
    converged_dfs = []
    while True:
        bounds_df = _with_bounds(
            pending_df, num_pending, _summarize_clusters(assigned_df, cells), limits
        )
        estimates_df, num_pending = checkpoint_with_count(
            _estimate_silhouettes(bounds_df, dimension, tolerance), is_pending
        )
        converged_dfs.append(estimates_df.filter(~is_pending).drop("coords"))
        if not num_pending:
            return union_all(converged_dfs)
        if cells >= limits.task_rows:
            raise ValueError(
                f"{cells} cells per cluster leave {num_pending} silhouettes beyond a tolerance of {tolerance}"
            )
        pending_df = estimates_df.filter(is_pending).select(*assigned_df.columns)
        cells = min(REFINEMENT_FACTOR * cells, limits.task_rows)


def _to_cells(table: pa.Table) -> Cells:
    return Cells(
        to_axes(table["coords"]), *columns_to_matrix(table, ["size", "variance"])
    )


def _summarize_clusters(assigned_df: DataFrame, max_cells: int) -> DataFrame:
    """Summarize each cluster in at most ``max_cells`` cells, pre-aggregating map-side so only cells are shuffled."""

    def condense_cluster(rank: int, table: pa.Table) -> pa.Table:
        summary = _to_cells(table).condensed(max_cells)
        columns = [
            np.full(len(summary.sizes), rank),
            to_vectors(summary.means),
            summary.sizes,
            summary.variances,
        ]
        return pa.table(columns, ["center_rank", "coords", "size", "variance"])

    def condense_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for block in iter_blocks(batches, CONDENSED_BYTES)
            for chunk in iter_groups(block, "center_rank")
        )
        for rank, cluster_chunks in groupby(chunks, itemgetter(0)):
            first, *rest = (condense_cluster(*chunk) for chunk in cluster_chunks)
            yield from (
                condense_cluster(rank, pa.concat_tables([first, *rest]))
                if rest
                else first
            ).to_batches()

    def condense_partitions(cells: DataFrame) -> DataFrame:
        return cells.sortWithinPartitions("center_rank").mapInArrow(
            condense_batches, CELL_SCHEMA
        )

    summaries_df = condense_partitions(
        assigned_df.selectExpr("center_rank", "coords", "1D AS size", "0D AS variance")
    )
    for num_salts in [*merge_layer_widths(assigned_df, MERGE_FAN_IN), 1]:
        salted_df = summaries_df.withColumn("salt", F.spark_partition_id() % num_salts)
        summaries_df = condense_partitions(salted_df.repartition("center_rank", "salt"))
    return summaries_df


def _with_bounds(
    points: DataFrame, num_points: int, cells: DataFrame, limits: Limits
) -> DataFrame:
    """Add ``BOUND_COLUMNS`` to checkpointed points, using a shuffle if the cells exceed the broadcast limit."""
    cells, num_cells = checkpoint_with_count(cells)
    if num_cells <= limits.broadcast_rows:
        cell_table = cells.toArrow()

        @F.arrow_udf(BOUND_FIELDS)
        def bounds_udf(coords: pa.Array, ranks: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                _compute_bounds(to_axes(coords), ranks.to_numpy(), cell_table),
                BOUND_COLUMNS,
            )

        return points.select(
            "*", F.inline(F.array(bounds_udf("coords", "center_rank")))
        )

    def compute_partial_bounds(queries: pa.Table, members: pa.Table) -> pa.Table:
        bounds = _compute_bounds(
            to_axes(queries["coords"]), queries["center_rank"].to_numpy(), members
        )
        return pa.table([queries["point_id"], *bounds], ["point_id", *BOUND_COLUMNS])

    # Members are partitioned by id, so using the cluster rank as the id keeps a cluster's cells together.
    tiled_cells = TiledRows(
        cells.selectExpr("*", "center_rank AS point_id", "0L AS tile"),
        num_cells,
        limits,
    )
    partial_df = tiled_cells.meet(
        points.selectExpr("*", "0L AS tile"),
        num_points,
        compute_partial_bounds,
        f"point_id long, {BOUND_FIELDS}",
    )
    return points.join(
        partial_df.groupBy("point_id").agg(
            *(F.min(name).alias(name) for name in BOUND_COLUMNS)
        ),
        "point_id",
    )


def _compute_bounds(
    axes: np.ndarray, ranks: np.ndarray, cells: pa.Table
) -> list[pa.Array]:
    """Compute ``BOUND_COLUMNS`` from a subset of complete clusters, with null where they give no bound.

    Clusters that cannot be a point's nearest other cluster are pruned before summing distances.
    """
    clusters = {
        rank: _to_cells(group) for rank, group in iter_groups(cells, "center_rank")
    }
    coarse_clusters = {rank: cluster.condensed(1) for rank, cluster in clusters.items()}
    (a, b), upper_bound = np.full((2, 2, len(ranks)), np.inf), np.full(
        len(ranks), np.inf
    )
    for rank, coarse in coarse_clusters.items():
        np.minimum(
            upper_bound,
            coarse.distance_sums(axes)[1] / coarse.sizes,
            out=upper_bound,
            where=ranks != rank,
        )
    for rank, cluster in clusters.items():
        in_cluster, (size,) = ranks == rank, coarse_clusters[rank].sizes
        if size > 1:
            a[:, in_cluster] = cluster.distance_sums(axes[:, in_cluster]) / (size - 1)
        is_candidate = ~in_cluster & (
            coarse_clusters[rank].distance_sums(axes)[0] / size
            <= np.minimum(upper_bound, b[1]) * ROUNDING_MARGIN
        )
        b[:, is_candidate] = np.minimum(
            b[:, is_candidate], cluster.distance_sums(axes[:, is_candidate]) / size
        )
    return [pa.array(bound, mask=np.isinf(bound)) for bound in (*a, *b)]


def _estimate_silhouettes(
    bounds_df: DataFrame, dimension: int, tolerance: float
) -> DataFrame:
    """Estimate each point's silhouette and error. ``coords`` is null unless the error exceeds ``tolerance``."""

    def silhouette(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))

    a_low, a_high, b_low, b_high = map(F.col, BOUND_COLUMNS)
    # For a distant cell, radial spread averages out, so only the other dimensions increase the mean distance.
    raw_estimate = silhouette(
        a_high - (a_high - a_low) / dimension, b_high - (b_high - b_low) / dimension
    )
    intervals_df = bounds_df.withColumns(
        {"low": silhouette(a_high, b_low), "high": silhouette(a_low, b_high)}
    )
    low, high, estimate = map(F.col, ["low", "high", "silhouette_estimate"])
    clamped_estimate = F.least(
        F.greatest(raw_estimate, high - tolerance), low + tolerance
    )
    return intervals_df.withColumn("silhouette_estimate", clamped_estimate).select(
        "point_id",
        "center_rank",
        estimate,
        F.least(F.greatest(high - estimate, estimate - low), F.lit(tolerance)).alias(
            "max_error"
        ),
        F.when(high - low > 2 * tolerance, F.col("coords")).alias("coords"),
    )
