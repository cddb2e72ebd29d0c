"""Tests for the direct solver on groups too large for a single task, and for partitioning those groups into tiles."""

from functools import partial
from unittest import mock

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ballspark.kernels import greedy
from ballspark.kernels.arrays import to_vectors
from ballspark.operators import group_solver
from ballspark.operators.group_tiles import GroupTiles, explode_tiles
from ballspark.operators.kcenter import kcenter_outliers_by
from ballspark.operators.partitioning import union_all
from ballspark.plans.clustering import run_kcenter_file_reports
from tests import brute_force
from tests.conftest import override_limits
from tests.helpers import (
    assert_rows_equal,
    make_blobs,
    make_lines_df,
    make_collinear_points,
    make_points_df,
    make_random_weights,
    run_and_measure_shuffle_bytes,
)


def make_group_df(spark, coords, name):
    arrow_table = pa.table(
        {"point_id": np.arange(coords.shape[1]), "coords": to_vectors(coords)}
    )
    return spark.createDataFrame(arrow_table).withColumn("name", F.lit(name))


def make_gaussian_clusters(n_points, dimension):
    """Generate five slightly overlapping Gaussian clusters. Increasing n_points only appends points."""
    rng = np.random.default_rng(dimension)
    cluster_means = rng.uniform(0, 12, (5, dimension))
    return (
        cluster_means[np.arange(n_points) % 5] + rng.normal(size=(n_points, dimension))
    ).T


def solve_locally(coords, name, k, z):
    weights = np.ones(coords.shape[1])
    guesses, final_cover = greedy.doubling_cover(coords, weights, k, z, 0.0)
    metrics = (
        guesses[0].radius,
        guesses[-1].radius,
        len(guesses),
        final_cover.uncovered,
        len(weights),
    )
    score = greedy.trimmed_radius(coords, weights, final_cover.picks, z)
    return [
        (name, rank, center_id, *metrics, score)
        for rank, center_id in enumerate(final_cover.picks)
    ]


def test_weighted_groups_of_any_dimension_match_brute_force(spark):
    k, z, alpha = 2, 9, 0.5
    groups = {
        f"blobs in {dimension}": make_blobs(dimension, 260, dimension)
        for dimension in (1, 2, 9)
    }
    groups |= {
        None: make_collinear_points(*[5] * 20, 6, 9, 40, 41, 300),
        "one location": make_collinear_points(*[3] * 30),
    }
    groups |= {
        "lattice": {i: (float(i % 15), float(i // 15)) for i in range(225)},
        "weightless": make_blobs(4, 30),
    }
    group_dfs, expected = [], []
    for name, points in groups.items():
        weights = (
            dict.fromkeys(points, 0.0)
            if name == "weightless"
            else make_random_weights(k, points)
        )
        group_dfs.append(
            make_points_df(spark, points, weights).withColumn(
                "name", F.lit(name).cast("string")
            )
        )
        if rows := brute_force.solve_k_center(points, weights, k, z, alpha):
            score = brute_force.objective(
                points, {rank: points[i] for rank, i, *_ in rows}, z
            )
            expected += [(name, *row, len(points), score) for row in rows]
    with override_limits(spark, solver_rows=10, tile_rows=40):
        assert_rows_equal(
            kcenter_outliers_by(union_all(group_dfs), ["name"], k, z, alpha).drop(
                "coords"
            ),
            expected,
        )


def test_multilevel_cell_refinement_matches_local_solver(spark):
    coords = make_gaussian_clusters(20_000, 2)
    with override_limits(spark, scanned_balls=100):
        result_df = kcenter_outliers_by(
            make_group_df(spark, coords, "a"), ["name"], 2, 1
        )
    assert_rows_equal(result_df.drop("coords"), solve_locally(coords, "a", 2, 1))


def test_infeasible_guess_terminates_early_after_first_center(spark):
    """At the first radius guess, three balls could cover all points, but the densest is at its cluster's edge and misses 4 and 5."""
    points = make_collinear_points(0, 2, 100, 200, *[0] * 9, 4, 5, 101, 201)
    weights = dict.fromkeys(points, 1.0)
    points_df = make_points_df(spark, points, weights).withColumn("name", F.lit("a"))
    patcher = mock.patch.object(
        group_solver, "_with_next_pick", wraps=group_solver._with_next_pick
    )
    with override_limits(spark, solver_rows=5), patcher as next_pick_spy:
        result_df = kcenter_outliers_by(points_df, ["name"], 3, 0)
    assert_rows_equal(
        result_df.drop("name", "coords", "n_points", "objective"),
        brute_force.solve_k_center(points, weights, 3, 0, 0.0),
    )
    assert result_df.first().guesses == 2 and next_pick_spy.call_count == 1 + 3


def test_shuffle_bytes_scale_linearly_with_point_count(spark, tmp_path):
    def solve(coords):
        return (
            kcenter_outliers_by(make_group_df(spark, coords, "a"), ["name"], 1, 1)
            .drop("coords")
            .collect()
        )

    shuffle_sizes = []
    for coords in (
        make_gaussian_clusters(17_000, 3),
        make_gaussian_clusters(68_000, 3),
    ):
        result_rows, shuffle_bytes = run_and_measure_shuffle_bytes(
            spark, partial(solve, coords), tmp_path
        )
        assert_rows_equal(result_rows, solve_locally(coords, "a", 1, 1))
        shuffle_sizes.append(shuffle_bytes)
    assert shuffle_sizes[0] < shuffle_sizes[1] < 4.5 * shuffle_sizes[0]


def test_tiles_are_balanced_despite_ties_and_not_reshuffled(spark):
    coords = np.array([np.arange(6000) // 5000 * 1e6, np.arange(6000.0)])
    locations_df = make_group_df(spark, coords, "a").selectExpr(
        "1L group", "point_id", "coords", "1D weight", "1L copies"
    )
    with override_limits(spark, tile_rows=200):
        group_tiles = GroupTiles.of(locations_df)
    tile_sizes = [size for (size,) in group_tiles.tiles.select(F.size("ids")).collect()]
    assert sum(tile_sizes) == 6000 and max(tile_sizes) < 300
    all_tiles_df = (
        group_tiles.directories().checkpoint().select("group", explode_tiles())
    )
    result_df = group_tiles.visit(
        all_tiles_df, lambda tile: [{"point_id": tile.ids}], "point_id long"
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert_rows_equal(result_df, [(point_id, 1) for point_id in range(6000)])


def test_file_reports_match_for_tiled_and_single_task_solvers(spark, tmp_path):
    points_by_file = {
        f"{size}.txt": make_blobs(size, size, 1 + size % 4).values()
        for size in (1, 12, 90, 151)
    }
    lines_df = make_lines_df(
        spark,
        {
            name: ["x,y", *(",".join(map(str, p)) for p in points)]
            for name, points in points_by_file.items()
        },
    )
    with override_limits(spark, solver_rows=20):
        tiled_df = run_kcenter_file_reports(lines_df, f"{tmp_path}/tiled")
    assert_rows_equal(tiled_df, run_kcenter_file_reports(lines_df, f"{tmp_path}/whole"))
