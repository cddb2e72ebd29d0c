"""Weighted k-center with outliers: double the radius until a greedy cover leaves at most z weight uncovered.

The initial guess is half the minimum positive distance among the first k+z+1 points. If those all
coincide, the first k+z+1 distinct locations are used instead. With a single location the guess is 0.

A solution has one row per center: ``center_rank``, ``point_id`` and ``coords``, along with the
``initial_radius``, ``final_radius``, number of ``guesses`` and ``uncovered_weight`` of the run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import validate_kcenter_params, require_non_negative
from ballspark.checkpoints import checkpoint, checkpoint_with_count
from ballspark.kernels import distances, greedy
from ballspark.kernels.arrays import to_axes
from ballspark.kernels.greedy import RadiusGuess
from ballspark.limits import Limits
from ballspark.operators.cover import HeavyCells, cover_within
from ballspark.operators.group_solver import solve_groups
from ballspark.operators.groups import select_per_group
from ballspark.operators.neighborhoods import nearest_neighbors
from ballspark.operators.partitioning import (
    group_sizes,
    lookup_join,
    create_local_table,
)
from ballspark.operators.points import (
    collapse_locations,
    get_dimension,
    with_dimension,
    with_default_weights,
)
from ballspark.operators.ranking import first_rows

RUN_SCHEMA = (
    "initial_radius double, final_radius double, guesses int, uncovered_weight double"
)
SOLUTION_SCHEMA = f"center_rank int, point_id long, coords array<double>, {RUN_SCHEMA}"


def initial_radius(points: DataFrame, k: int, z: int) -> float:
    """Return the initial radius guess."""
    validate_kcenter_params(k, z)
    points = points.select("point_id", "coords")
    return (
        _min_pairwise_distance(points, k + z + 1)
        or _min_pairwise_distance(collapse_locations(points), k + z + 1)
    ) / 2


def _min_pairwise_distance(points: DataFrame, count: int) -> float:
    first_points = first_rows(points, ["point_id"], count)
    if count > Limits.of(points).solver_rows:
        return (
            nearest_neighbors(checkpoint(first_points))
            .agg(F.min("distance"))
            .first()[0]
            or 0.0
        )
    coords = first_points.toArrow()["coords"]
    return distances.min_positive_distance(to_axes(coords)) if len(coords) else 0.0


def kcenter_outliers(
    points: DataFrame, k: int, z: int, alpha: float = 0.0
) -> DataFrame:
    """Solve k-center with outliers directly on a whole table, using spatial joins.

    Weights default to 1 if there is no ``weight`` column. Guesses that no k balls could satisfy are counted but
    skipped, which usually leaves one or two to run. Returns no centers if no weight is positive.
    """
    validate_kcenter_params(k, z)
    require_non_negative("alpha", alpha)
    locations, count = checkpoint_with_count(collapse_locations(points))
    rows = (
        _solve(locations, count, k, z, RadiusGuess(initial_radius(points, k, z), alpha))
        if count
        else []
    )
    return with_dimension(
        create_local_table(points.sparkSession, rows, SOLUTION_SCHEMA),
        get_dimension(locations),
    )


def _solve(
    locations: DataFrame, count: int, k: int, z: int, initial_guess: RadiusGuess
) -> list[tuple]:
    """Return the solution rows. A guess is rejected as soon as the heavy cells show that it will fail."""
    guess = initial_guess
    n_guesses = 1
    cells = HeavyCells.of(locations, initial_guess)
    while not (cover := cover_within(locations, count, k, z, guess, cells)):
        guess, n_guesses = guess.doubled(), n_guesses + 1
        if not (cells.complete or cells.rule_out(guess, k, z)):
            cells = HeavyCells.of(locations, guess)
    centers, uncovered_weight = cover
    run_stats = (initial_guess.radius, guess.radius, n_guesses, uncovered_weight)
    return [
        (rank, center.point_id, center.coords, *run_stats)
        for rank, center in enumerate(centers)
    ]


def kcenter_outliers_by(
    points: DataFrame, keys: Sequence[str], k: int, z: int, alpha: float = 0.0
) -> DataFrame:
    """Solve each group of ``keys``, adding the group's ``n_points`` and ``objective`` to every solution row.

    Groups may differ in dimension, and their size only affects the execution strategy. Groups with at most
    ``solver_rows`` rows are each solved in one task. Larger groups are tiled and solved together in shared jobs.
    """
    validate_kcenter_params(k, z)
    require_non_negative("alpha", alpha)
    rows = with_default_weights(points).select(
        *keys, F.col("point_id").cast("long"), "coords", "weight"
    )
    # Wrap the join keys in a struct for null-safe equality.
    keyed = rows.select(F.struct(*keys).alias("key"), *rows.drop(*keys).columns)
    sizes = group_sizes(keyed, ["key"]).filter(
        F.col("_rows") > Limits.of(points).solver_rows
    )
    large_groups, n_large = checkpoint_with_count(
        sizes.withColumn("group", F.monotonically_increasing_id())
    )
    if not n_large:
        return solve_in_tasks(rows, keys, F.col("point_id"), k, z, alpha)
    with_group_id = checkpoint(
        lookup_join(keyed, large_groups.drop("_rows"), ["key"], "left")
    )
    small = with_group_id.filter("group IS NULL").select(
        "key.*", *rows.drop(*keys).columns
    )
    small = solve_in_tasks(small, keys, F.col("point_id"), k, z, alpha)
    solved = solve_groups(
        with_group_id.filter("group IS NOT NULL"),
        large_groups.agg(F.max("_rows")).first()[0],
        k,
        z,
        alpha,
    )
    solved_with_keys = solved.join(
        large_groups.withColumnRenamed("_rows", "n_points"), "group"
    )
    return small.unionByName(
        solved_with_keys.select("key.*", *small.drop(*keys).columns)
    )


def solve_in_tasks(
    points: DataFrame, keys: Sequence[str], order: Column, k: int, z: int, alpha: float
) -> DataFrame:
    """Like ``kcenter_outliers_by``, for groups known to fit within ``solver_rows``, with points sorted by ``order``."""

    def solve_group(axes: np.ndarray, weights: np.ndarray) -> list[Sequence]:
        guesses, cover = greedy.doubling_cover(axes, weights, k, z, alpha)
        objective = greedy.trimmed_radius(axes, np.ones(len(weights)), cover.picks, z)
        run_stats = (
            guesses[0].radius,
            guesses[-1].radius,
            len(guesses),
            cover.uncovered,
            len(weights),
            objective,
        )
        return [
            cover.picks,
            np.arange(len(cover.picks)),
            *(np.full(len(cover.picks), value) for value in run_stats),
        ]

    fields = f"center_rank int, {RUN_SCHEMA}, n_points long, objective double"
    centers = select_per_group(points, keys, order, solve_group, fields)
    return centers.select(*dict.fromkeys([*keys, "center_rank", *centers.columns]))
