"""Two-round k-center with outliers (Ceccarello, Pietracaprina and Pucci, 2019).

The first round reduces each shard to k+z+1 weighted representatives, and the second solves the
problem on that coreset. Shards are logical: they affect the result, but not the physical partitioning.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ballspark.arguments import validate_kcenter_params, require_non_negative
from ballspark.checkpoints import checkpoint, checkpoint_with_count
from ballspark.functions.columns import explode_range
from ballspark.kernels import greedy
from ballspark.kernels.arrays import to_axes
from ballspark.limits import Limits
from ballspark.operators.centers import with_nearest
from ballspark.operators.cover import find_tightest_cover
from ballspark.operators.densest import Ball
from ballspark.operators.evaluation import farthest_first_order
from ballspark.operators.kcenter import kcenter_outliers, solve_in_tasks
from ballspark.operators.partitioning import (
    assign_shards,
    repartition_and_group,
    lookup_join,
    create_local_table,
)
from ballspark.operators.points import collapse_locations, get_dimension, with_dimension
from ballspark.operators.ranking import first_rows
from ballspark.operators.summaries import summarize
from ballspark.operators.traversal import farthest_first_by

# A representative can be up to twice the optimal radius from its points; this alpha accounts for that error.
CORESET_ALPHA = 2.0
CANDIDATE_ALPHAS = (0.0, CORESET_ALPHA)

PREVIEW_CELLS = 2048

CENTER_SCHEMA = "center_rank int, point_id long, coords array<double>"


def weighted_coreset(
    points: DataFrame, size: int, shards: int, seed: int | None = None
) -> DataFrame:
    """Select up to ``size`` farthest-first representatives per ``shard``, with ``weight`` and ``radius``.

    Without a seed, points are sharded by id modulo ``shards`` and each traversal starts at the shard's
    lowest id. With a seed, both the shards and their starting points are chosen by hash.
    """
    return farthest_first_by(
        assign_shards(points, shards, seed=seed), ["shard"], size, seed, shards
    ).drop("gap")


def multi_seed_coresets(
    points: DataFrame, size: int, shards: int, seeds: Sequence[int]
) -> DataFrame:
    """Build a ``weighted_coreset`` per ``seed``, using unseeded shards and starting points chosen by hash.

    All seeds are processed in the same scans. Point ids must be non-negative.
    """
    seed_col = F.get(F.lit(list(seeds)), "run")
    runs = assign_shards(points.select("point_id", "coords"), shards).withColumn(
        "run", explode_range(len(seeds))
    )
    runs = runs.withColumn("part", F.col("run") * shards + F.col("shard"))
    start_ids = runs.groupBy("part").agg(
        F.min_by("point_id", F.xxhash64(seed_col, "point_id")).alias("start")
    )
    # A traversal starts at the lowest id, so temporarily replace each start id with its (negative) bitwise complement.
    id_col = F.col("point_id")
    complement_id = F.bitwise_not("point_id")
    traversal_id = F.when(id_col == F.col("start"), complement_id).otherwise(id_col)
    rekeyed = lookup_join(runs, start_ids, ["part"]).withColumn(
        "point_id", traversal_id
    )
    representatives = farthest_first_by(
        rekeyed, ["part"], size, numbered=shards * len(seeds)
    )
    restored_cols = {
        "run": F.expr(f"int(part div {shards})"),
        "shard": F.col("part") % shards,
        "point_id": F.greatest(id_col, complement_id),
    }
    return (
        representatives.withColumns(restored_cols)
        .withColumn("seed", seed_col)
        .drop("run", "part", "gap")
    )


def solve_coreset(
    coreset: DataFrame, k: int, z: int, shards: int, alpha: float = CORESET_ALPHA
) -> DataFrame:
    """Run the second round: ``kcenter_outliers`` on the representatives, ordered by shard and rank."""
    validate_kcenter_params(k, z)
    require_non_negative("alpha", alpha)
    size = k + z + 1
    sort_key = F.col("shard").cast("long") * size + F.col("center_rank")
    if shards * size <= Limits.of(coreset).solver_rows:
        solution = solve_in_tasks(coreset, [], sort_key, k, z, alpha).drop(
            "n_points", "objective"
        )
    else:
        rekeyed = checkpoint(
            coreset.withColumns({"own_id": F.col("point_id"), "point_id": sort_key})
        )
        centers = kcenter_outliers(rekeyed, k, z, alpha)
        restored = centers.join(
            rekeyed.select("point_id", "own_id"), "point_id"
        ).withColumn("point_id", F.col("own_id"))
        solution = restored.select(*centers.columns)
    return with_dimension(solution, get_dimension(coreset))


def kcenter_outliers_coreset(
    points: DataFrame,
    k: int,
    z: int,
    shards: int,
    alpha: float = CORESET_ALPHA,
    seed: int | None = None,
) -> DataFrame:
    """Build the coreset and solve it. The result has the same columns as ``kcenter_outliers``."""
    validate_kcenter_params(k, z)
    return solve_coreset(
        weighted_coreset(points, k + z + 1, shards, seed), k, z, shards, alpha
    )


def fit_centers(summary: DataFrame, k: int, z: int) -> DataFrame:
    """Fit centers to a summary with integer weights, without strictly following the radius-doubling rule.

    If every point is within twice the optimal radius of its representative, the objective on the
    points is within 24 times the optimum. The radius is found by bisection, once with wide balls for
    that guarantee and once with narrow balls, which usually score better; the centers with the lower
    objective are returned. A summary larger than ``solver_rows`` stays distributed and yields the same centers.
    """
    validate_kcenter_params(k, z)
    locations, count = checkpoint_with_count(collapse_locations(summary))
    if count <= Limits.of(summary).solver_rows:
        scored_covers = _solve_covers_in_tasks(locations, k, z)
    else:
        covers = (
            find_tightest_cover(locations, count, k, z, alpha, greedy.FINE_SEARCH_STEPS)
            for alpha in CANDIDATE_ALPHAS
        )
        center_sets = (_build_center_table(locations, picks) for picks in covers)
        scored_covers = [
            (_trimmed_radius(locations, centers, z), centers) for centers in center_sets
        ]
    return (
        min(scored_covers, key=itemgetter(0))[1]
        if scored_covers
        else _build_center_table(locations, [])
    )


def _build_center_table(points: DataFrame, picks: Sequence[Ball | Row]) -> DataFrame:
    rows = [(rank, pick.point_id, pick.coords) for rank, pick in enumerate(picks)]
    return with_dimension(
        create_local_table(points.sparkSession, rows, CENTER_SCHEMA),
        get_dimension(points),
    )


def _solve_covers_in_tasks(
    locations: DataFrame, k: int, z: int
) -> list[tuple[float, DataFrame]]:
    """Return the objective and centers of the minimum-radius cover for each of the ``CANDIDATE_ALPHAS``."""

    def solve_trial(group: pa.Table) -> pa.Table:
        group = group.sort_by("point_id")
        axes = to_axes(group["coords"])
        weights = group["weight"].to_numpy()
        _, picks = greedy.find_min_radius_cover(
            axes, weights, k, z, CANDIDATE_ALPHAS[group["trial"][0].as_py()]
        )
        centers = group.select(["trial", "point_id", "coords"]).take(
            np.array(picks, np.int64)
        )
        objective = np.full(len(picks), greedy.trimmed_radius(axes, weights, picks, z))
        return centers.append_column(
            "center_rank", [np.arange(len(picks))]
        ).append_column("objective", [objective])

    replicated = locations.withColumn("trial", explode_range(len(CANDIDATE_ALPHAS)))
    schema = "trial int, point_id long, coords array<double>, center_rank long, objective double"
    rows = (
        repartition_and_group(replicated, ["trial"], "trial")
        .applyInArrow(solve_trial, schema)
        .collect()
    )
    rows.sort(key=itemgetter("trial", "center_rank"))
    trials = (list(trial_rows) for _, trial_rows in groupby(rows, itemgetter("trial")))
    return [
        (picks[0].objective, _build_center_table(locations, picks)) for picks in trials
    ]


def _trimmed_radius(locations: DataFrame, centers: DataFrame, z: int) -> float:
    """Return the maximum distance after dropping the farthest z units of weight. Assumes weights of at least 1."""
    order = farthest_first_order()
    farthest = first_rows(
        with_nearest(locations.filter("weight > 0"), centers), order, z + 1
    )
    cumulative = farthest.withColumn(
        "dropped", F.sum("weight").over(Window.orderBy(*order))
    )
    return (
        cumulative.filter(F.col("dropped") > z).agg(F.max("distance")).first()[0] or 0.0
    )


def kcenter_outlier_share(points: DataFrame, k: int, z: int) -> DataFrame:
    """Find a 6-approximation when z is too large (e.g. 1% of the points) for a k+z+1 coreset to be useful.

    Greedy cover runs on all points, with every point as a candidate, until it succeeds at a radius r such
    that r / 2 is below the optimum; the centers then cover within 3 r. The lower bound is proven either by
    well-separated heavy cells or by a failed attempt at r / 2. A coarse grid summary only provides the
    initial radius, which is often the only one that has to be run.
    """
    validate_kcenter_params(k, z)
    locations, count = checkpoint_with_count(
        collapse_locations(points.select("point_id", "coords"))
    )
    if not count:
        return _build_center_table(locations, [])
    preview = summarize(locations, PREVIEW_CELLS).toArrow()
    start_radius, _ = greedy.find_min_radius_cover(
        to_axes(preview["coords"]), preview["weight"].to_numpy(), k, z, 0.0
    )
    start_radius = start_radius or 2.0 ** min(
        preview["level"][0].as_py() - 2, sys.float_info.max_exp - 1
    )
    return _build_center_table(
        locations,
        find_tightest_cover(
            locations, count, k, z, 0.0, 1, start_radius, stop_at_optimum=True
        ),
    )
