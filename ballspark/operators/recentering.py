"""Exact search for the member that minimizes each cluster's radius, without comparing all pairs.

A few extreme members serve as witnesses: a candidate's distance to the farthest witness is a lower
bound on its radius. The exact radius is computed for the candidate with the lowest bound. If it equals
the bound, the candidate is optimal. Otherwise, the member farthest from it is added as a witness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.checkpoints import checkpoint
from ballspark.kernels import distances
from ballspark.kernels.arrays import iter_blocks, iter_groups, to_axes
from ballspark.limits import Limits, get_shuffle_partitions
from ballspark.operators.evaluation import cluster_members
from ballspark.operators.groups import select_per_group, split_large_groups
from ballspark.operators.partitioning import create_local_table, union_all
from ballspark.operators.points import get_dimension
from ballspark.operators.ranking import top_per_group

RESULT_SCHEMA = (
    "center_rank int, old_radius double, new_center_id long, new_radius double"
)

# Candidates evaluated per pass for a large cluster, and a conservative estimate of the number of passes.
NUM_TRIALS = 16
EXPECTED_PASSES = 8

# Maps a block of one cluster's members to one or more score arrays.
Scorer = Callable[[np.ndarray], Iterable[np.ndarray]]


def recenter_clusters(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Find the member that minimizes each cluster's radius, excluding the z farthest points overall.

    Returns ``old_radius``, ``new_center_id`` and ``new_radius``. A cluster within ``task_rows`` is
    searched in one task; larger clusters stay distributed and are batched to share scans.
    """
    limits = Limits.of(points, get_dimension(points))
    members = cluster_members(points, centers, z)
    clusters_per_batch = max(1, limits.broadcast_rows // (NUM_TRIALS * EXPECTED_PASSES))
    small_clusters, large_batches = split_large_groups(
        members, ["center_rank"], limits.task_rows, clusters_per_batch
    )
    fields_ddl = "old_radius double, new_radius double"
    num_partitions = get_shuffle_partitions(points)
    selected = select_per_group(
        small_clusters,
        ["center_rank"],
        F.col("point_id"),
        _find_best_center,
        fields_ddl,
        num_partitions,
        amount="distance",
    )
    small_results = selected.selectExpr(
        "center_rank", "old_radius", "bigint(point_id) AS new_center_id", "new_radius"
    )
    return union_all(
        [small_results, *(_recenter_distributed(batch) for _, batch in large_batches)]
    )


def _find_best_center(axes: np.ndarray, old_distances: np.ndarray) -> tuple[list, ...]:
    lower_bounds = np.zeros(axes.shape[1])
    while True:
        best = lower_bounds.argmin()
        squared_dists = distances.squared_distances(axes, axes[:, best])
        if squared_dists.max() <= lower_bounds[best]:
            return [best], [old_distances.max()], [np.sqrt(lower_bounds[best])]
        np.maximum(
            lower_bounds,
            distances.squared_distances(axes, axes[:, squared_dists.argmax()]),
            out=lower_bounds,
        )


def _recenter_distributed(members: DataFrame) -> DataFrame:
    members = checkpoint(members.sortWithinPartitions("center_rank"))
    old_radii = dict(members.groupBy("center_rank").agg(F.max("distance")).collect())
    witnesses = {rank: set() for rank in old_radii}
    results = []
    while witnesses:
        candidates = _top_members_per_cluster(
            members,
            {
                rank: partial(_negated_bounds, coords)
                for rank, coords in witnesses.items()
            },
            NUM_TRIALS,
        )
        distance_scorers = {
            rank: partial(_squared_distances_to_targets, table["coords"].to_pylist())
            for rank, table in candidates.items()
        }
        for rank, farthest in _top_members_per_cluster(
            members, distance_scorers, 1
        ).items():
            best = candidates[rank].to_pylist()[0]
            squared_radius = farthest["score"][0].as_py()
            witnesses[rank].update(map(tuple, farthest["coords"].to_pylist()))
            if squared_radius <= -best["score"]:
                results.append(
                    (rank, old_radii[rank], best["point_id"], np.sqrt(squared_radius))
                )
                del witnesses[rank]
    return create_local_table(members.sparkSession, results, RESULT_SCHEMA)


def _squared_distances_to_targets(
    targets: Iterable, axes: np.ndarray
) -> Iterator[np.ndarray]:
    return (distances.squared_distances(axes, target) for target in targets)


def _negated_bounds(witnesses: Iterable, axes: np.ndarray) -> list[np.ndarray]:
    lower_bounds = np.zeros(axes.shape[1])
    for squared_dists in _squared_distances_to_targets(witnesses, axes):
        np.maximum(lower_bounds, squared_dists, out=lower_bounds)
    return [-lower_bounds]


def _top_members_per_cluster(
    members: DataFrame, scorers: dict[int, Scorer], count: int
) -> dict[int, pa.Table]:
    """Return each cluster's top ``count`` members for each score array in order. Ties go to the lowest ``point_id``."""

    def select_top_per_block(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            for rank, cluster_rows in iter_groups(block, "center_rank"):
                for score_index, scores in enumerate(
                    scorers[rank](to_axes(cluster_rows["coords"]))
                ):
                    top_indices = distances.top_k_indices(
                        scores, cluster_rows["point_id"].to_numpy(), count
                    )
                    selected = cluster_rows.take(top_indices).append_column(
                        "number", pa.repeat(score_index, len(top_indices))
                    )
                    yield from selected.append_column(
                        "score", pa.array(scores[top_indices])
                    ).to_batches()

    active_members = members.filter(F.col("center_rank").isin(*scorers)).select(
        "center_rank", "point_id", "coords"
    )
    partial_results = active_members.mapInArrow(
        select_top_per_block,
        f"{active_members.schema.toDDL()}, number long, score double",
    )
    top_members = top_per_group(
        partial_results, ["center_rank", "number"], [F.desc("score"), "point_id"], count
    ).toArrow()
    return dict(
        iter_groups(
            top_members.sort_by([("number", "ascending"), ("rank", "ascending")]),
            "center_rank",
        )
    )
