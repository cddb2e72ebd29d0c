"""Farthest-first traversal: a 2-approximation for k-center without outliers (Gonzalez, 1985).

The first center is the first point in sort order. Each subsequent center is the point farthest from
all previous centers, with ties broken by sort order, until there are k centers or every point
coincides with a center.

The algorithm is sequential, but it does not need one scan per center. In each scan, every block emits
its farthest points as candidates for each step of a draft center sequence, or of its own local
traversal if there is no draft yet. Traversing all candidates so far produces the next draft, which is
correct up to and including the first incorrect step of the previous one. Once a draft stops changing,
it is exact. Convergence takes two to four scans in practice, and at most k+1.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint_with_count
from ballspark.kernels import distances, greedy
from ballspark.kernels.arrays import (
    BLOCK_BYTES,
    iter_blocks,
    iter_groups,
    to_axes,
    to_vectors,
)
from ballspark.limits import Limits, get_shuffle_partitions
from ballspark.operators.groups import GROUP_COL, select_per_group, split_large_groups
from ballspark.operators.partitioning import union_all
from ballspark.operators.points import (
    get_dimension,
    with_dimension,
    with_default_weights,
)

PICK_SCHEMA = "center_rank int, point_id long, coords array<double>, gap double"
SCAN_SCHEMA = f"{GROUP_COL} int, point_id long, coords array<double>, weight double, radius double"

# Keeping extra candidates saves scans: a runner-up often becomes the farthest point once an earlier step is corrected.
NOMINEES_PER_BLOCK = 32

# The block size scales with the number of groups sharing a block, up to this factor.
LARGEST_BLOCK_FACTOR = 8

# Maps each group id to its draft centers, in rank order.
Drafts = dict[int, pa.Table]


def _order(seed: int | None) -> Column:
    return F.col("point_id") if seed is None else F.xxhash64(F.lit(seed), "point_id")


def farthest_first(points: DataFrame, k: int, seed: int | None = None) -> DataFrame:
    """Select up to k centers, returning a zero-based ``center_rank``, ``point_id``, ``coords`` and ``gap``.

    ``gap`` is the distance to the nearest previous center, or null for the first. With a ``seed``, points
    are ordered randomly instead of by id. The input is scanned a few times and never shuffled.
    """
    require_integer("k", k, 1)
    dimension = get_dimension(points)
    single_group = points.select(
        F.lit(0).alias(GROUP_COL), F.col("point_id").cast("long"), "coords"
    )
    centers, _ = _DistributedTraversal(1, k, seed, Limits.of(points, dimension)).settle(
        single_group, {}
    )
    return with_dimension(
        points.sparkSession.createDataFrame(
            centers.drop_columns(GROUP_COL), PICK_SCHEMA
        ),
        dimension,
    )


def farthest_first_by(
    points: DataFrame,
    keys: Sequence[str],
    k: int,
    seed: int | None = None,
    numbered: int | None = None,
) -> DataFrame:
    """Run a farthest-first traversal for each group of ``keys``, handling skewed group sizes.

    In addition to the ``farthest_first`` columns, each center has the total ``weight`` of its assigned
    points and their maximum distance as ``radius``. Groups of up to ``task_rows`` rows run in a single
    task; larger groups stay distributed and share their scans. If the only key is a sequential group
    id, pass the number of groups as ``numbered`` to partition them more evenly.
    """
    require_integer("k", k, 1)
    dimension = get_dimension(points)
    limits = Limits.of(points, dimension)
    rows = with_default_weights(points).select(
        *keys, F.col("point_id").cast("long"), "coords", "weight"
    )
    small_groups, large_batches = split_large_groups(
        rows, keys, limits.task_rows, max(1, limits.broadcast_rows // k)
    )
    results = [_traverse_in_tasks(small_groups, keys, k, seed, numbered)]
    for group_keys, group_rows in large_batches:
        selected, last_scan = _DistributedTraversal(
            len(group_keys.collect()), k, seed, limits
        ).settle(group_rows, {})
        centers = group_keys.join(
            points.sparkSession.createDataFrame(
                selected, f"{GROUP_COL} int, {PICK_SCHEMA}"
            ),
            GROUP_COL,
        )
        agg_exprs = F.sum("weight").alias("weight"), F.max("radius").alias("radius")
        cluster_stats = (
            last_scan.dropna(subset="weight")
            .groupBy(GROUP_COL, "point_id")
            .agg(*agg_exprs)
        )
        results.append(
            centers.join(cluster_stats, [GROUP_COL, "point_id"], "left").drop(GROUP_COL)
        )
    return with_dimension(union_all(results), dimension)


def weighted_representatives(points: DataFrame, k: int) -> DataFrame:
    """Return each farthest-first center's ``point_id``, ``coords`` and the total ``weight`` assigned to it."""
    centers = farthest_first_by(points.withColumn("whole", F.lit(True)), ["whole"], k)
    return centers.select("point_id", "coords", "weight")


def _traverse_in_tasks(
    rows: DataFrame, keys: Sequence[str], k: int, seed: int | None, numbered: int | None
) -> DataFrame:
    def traverse_group(axes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
        traversal = greedy.farthest_first_traversal(axes, k)
        totals = greedy.cluster_weights_and_radii(
            traversal.owner, traversal.squares, weights, len(traversal.picks)
        )
        return (
            traversal.picks,
            np.arange(len(traversal.picks)),
            np.sqrt([np.nan, *traversal.gaps[1:]]),
            *totals,
        )

    output_fields = "center_rank int, gap double, weight double, radius double"
    centers = select_per_group(
        rows, keys, _order(seed), traverse_group, output_fields, numbered
    )
    return centers.select(
        *keys, "center_rank", "point_id", "coords", "gap", "weight", "radius"
    )


@dataclass(frozen=True)
class _DistributedTraversal:
    """Distributed traversal of ``count`` numbered groups. Only draft centers are collected to the driver."""

    count: int
    k: int
    seed: int | None
    limits: Limits

    def settle(
        self, rows: DataFrame, drafts: Drafts, per_task: bool = False
    ) -> tuple[pa.Table, DataFrame]:
        """Refine the drafts until they converge on ``rows``, and return the centers and the last scan.

        Candidates that do not fit in one task are processed recursively with ``per_task`` set, so each
        task emits candidates only once. Each group is salted across few enough partitions that the
        resulting candidates fit in one task.
        """
        scans, total_rows = [], 0
        while True:
            scan_df, row_count = checkpoint_with_count(
                self._scan(rows, drafts, per_task)
            )
            scans = [scan_df] if per_task else [*scans, scan_df]
            total_rows = total_rows + row_count
            candidates = (
                union_all(scans)
                .filter(F.col("weight").isNull())
                .drop("weight", "radius")
            )
            if per_task or total_rows <= self.limits.task_rows:
                centers_df = _traverse_in_tasks(
                    with_default_weights(candidates),
                    [GROUP_COL],
                    self.k,
                    self.seed,
                    self.count,
                )
                centers = centers_df.drop("weight", "radius").toArrow()
            else:
                salt = F.pmod(
                    F.xxhash64("point_id"),
                    max(1, self.limits.task_rows // (self.k * NOMINEES_PER_BLOCK)),
                )
                centers, _ = self.settle(
                    candidates.repartition(
                        get_shuffle_partitions(rows), GROUP_COL, salt
                    ),
                    drafts,
                    True,
                )
            previous, drafts = drafts, dict(
                iter_groups(centers.sort_by("center_rank"), GROUP_COL)
            )
            if all(
                group in previous and previous[group]["point_id"] == draft["point_id"]
                for group, draft in drafts.items()
            ):
                return centers, scan_df

    def _scan(self, rows: DataFrame, drafts: Drafts, per_task: bool) -> DataFrame:
        """Return candidates and, for weighted rows, the draft centers with per-block ``weight`` and ``radius``."""
        order_col = "point_id" if self.seed is None else "_order"
        weight_cols = ["weight"] if drafts and "weight" in rows.columns else []

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            candidates: dict[int, pa.Table] = {}
            for block in iter_blocks(
                batches, BLOCK_BYTES * min(self.count, LARGEST_BLOCK_FACTOR)
            ):
                for group, group_rows in iter_groups(block, GROUP_COL):
                    combined = (
                        pa.concat_tables([candidates[group], group_rows])
                        if group in candidates
                        else group_rows
                    )
                    draft = to_axes(drafts[group]["coords"]).T if drafts else []
                    state = _replay_draft(
                        draft,
                        to_axes(combined["coords"]),
                        combined[order_col].to_numpy(),
                        self.k,
                    )
                    candidates[group] = combined.take(state.nominees)
                    if not per_task:
                        yield _build_scan_batch(candidates.pop(group))
                    if weight_cols:
                        totals = greedy.cluster_weights_and_radii(
                            state.owner,
                            state.squares,
                            group_rows["weight"].to_numpy(),
                            self.k,
                        )
                        yield _build_scan_batch(
                            drafts[group], [total[: len(draft)] for total in totals]
                        )
            yield from map(_build_scan_batch, candidates.values())

        required_cols = dict.fromkeys(
            [GROUP_COL, "point_id", "coords", order_col, *weight_cols]
        )
        return (
            rows.withColumn(order_col, _order(self.seed))
            .select(*required_cols)
            .mapInArrow(scan_partition, SCAN_SCHEMA)
        )


class _TraversalState(NamedTuple):
    """Indices of the candidates from all steps, plus each point's nearest center and squared distance to it."""

    nominees: np.ndarray
    owner: np.ndarray
    squares: np.ndarray


def _replay_draft(
    draft: Sequence[np.ndarray], axes: np.ndarray, order: np.ndarray, k: int
) -> _TraversalState:
    """Replay the draft centers on a block, then continue with the block's farthest point as each next center."""
    assignments = np.zeros(len(order), dtype=np.int64)
    sq_distances = np.full(len(order), np.inf)
    farthest = []
    while len(farthest) < k and sq_distances.max() > 0:
        step = len(farthest)
        farthest.append(
            distances.top_k_indices(sq_distances, order, NOMINEES_PER_BLOCK)
            if step
            else [order.argmin()]
        )
        distances.update_nearest_center(
            axes,
            draft[step] if step < len(draft) else axes[:, farthest[-1][0]],
            step,
            assignments,
            sq_distances,
        )
    return _TraversalState(
        np.unique(np.concatenate(farthest)), assignments, sq_distances
    )


def _build_scan_batch(
    points: pa.Table, totals: Sequence[np.ndarray] = ()
) -> pa.RecordBatch:
    weight, radius = totals or [pa.nulls(points.num_rows, pa.float64())] * 2
    id_columns = {name: points[name].to_numpy() for name in (GROUP_COL, "point_id")}
    coords = to_vectors(to_axes(points["coords"]))
    return pa.record_batch(
        {**id_columns, "coords": coords, "weight": weight, "radius": radius}
    )
