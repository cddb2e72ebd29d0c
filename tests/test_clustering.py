"""Tests for center selection: farthest-first traversal, greedy cover, and the direct and coreset solvers."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from ballspark.kernels.greedy import RadiusGuess
from ballspark.operators import coresets, cover, kcenter, traversal
from ballspark.operators.densest import BallSearch, Demand
from ballspark.plans import clustering
from ballspark.sources.outputs import SnapshotTable
from tests import brute_force
from tests.conftest import override_limits
from tests.helpers import (
    assert_rows_equal,
    make_blobs,
    make_lines_df,
    with_row_counter,
    make_collinear_points,
    make_points_df,
    collect_rows,
    make_random_weights,
    run_and_count_jobs,
)

POINTS = make_blobs(6, 200)
WEIGHTS = make_random_weights(6, POINTS)
THREE_CLUSTERS = make_collinear_points(0, 2, 4, 100, 102, 110, 200, 201, 209, 1000)


def test_traversal_is_exact_with_one_candidate_per_block(spark, monkeypatch):
    monkeypatch.setattr(traversal, "NOMINEES_PER_BLOCK", 1)
    rng = random.Random(7)
    points = {
        i: (float(rng.randrange(30)), float(rng.randrange(30))) for i in range(500)
    }
    expected = [
        (rank, *center) for rank, center in enumerate(brute_force.traversal(points, 15))
    ]
    assert_rows_equal(
        traversal.farthest_first(make_points_df(spark, points), 15).drop("coords"),
        expected,
    )


def test_coreset_is_exact_when_candidates_exceed_task_row_limit(spark):
    expected = brute_force.build_coreset(POINTS, 6, WEIGHTS)
    with override_limits(spark, task_rows=40):
        result_df = coresets.weighted_coreset(
            make_points_df(spark, POINTS, WEIGHTS), 6, shards=1
        )
    assert_rows_equal(result_df.drop("shard", "coords"), expected)


def test_traversal_stops_when_all_points_coincide_with_centers(spark):
    centers_df = traversal.farthest_first(
        make_points_df(spark, make_collinear_points(3, 3, 8, 8)), 5
    )
    assert_rows_equal(centers_df.drop("coords"), [(0, 0, None), (1, 2, 5.0)])
    assert traversal.farthest_first(make_points_df(spark, {}), 5).isEmpty()


def test_seed_changes_start_point_consistently_for_traversal_and_coreset(spark):
    points_df = make_points_df(spark, POINTS)
    traversal_df = traversal.farthest_first(points_df, 4, seed=11).select(
        "center_rank", "point_id"
    )
    assert traversal_df.filter("center_rank = 0").first().point_id != min(POINTS)
    assert_rows_equal(
        coresets.weighted_coreset(points_df, 4, shards=1, seed=11).select(
            "center_rank", "point_id"
        ),
        traversal_df,
    )


def test_grouped_traversal_handles_skewed_groups(spark, either_route):
    def get_group_key(point_id):
        return point_id % 3 if point_id % 4 else 3 + point_id % 7

    points_df = make_points_df(spark, POINTS, WEIGHTS)
    points_df = points_df.withColumn(
        "grp",
        F.expr("if(pmod(point_id, 4) > 0, pmod(point_id, 3), 3 + pmod(point_id, 7))"),
    )
    expected = [
        (group, *row)
        for group in set(map(get_group_key, POINTS))
        for row in brute_force.build_coreset(
            {i: coords for i, coords in POINTS.items() if get_group_key(i) == group},
            4,
            WEIGHTS,
        )
    ]
    assert_rows_equal(
        traversal.farthest_first_by(points_df, ["grp"], 4).drop("coords", "gap"),
        expected,
    )


@pytest.mark.parametrize(("radius", "alpha"), [(0, 0), (3, 0), (40, 2)])
def test_greedy_cover(spark, either_route, radius, alpha):
    result_df = cover.greedy_cover(
        make_points_df(spark, POINTS, WEIGHTS), 4, radius, alpha
    )
    assert_rows_equal(
        result_df.drop("coords"),
        brute_force.greedy_cover(POINTS, WEIGHTS, 4, radius, alpha),
    )


def test_covered_point_can_be_selected_as_center(spark):
    result_df = cover.greedy_cover(
        make_points_df(spark, make_collinear_points(0, 0, 0, 3, 4)), 5, 1
    )
    assert_rows_equal(
        result_df.drop("coords"), [(0, 0, 3.0, 4.0, 1.0), (1, 3, 1.0, 1.0, 0.0)]
    )


def test_greedy_cover_with_more_centers_than_scanned_balls_limit(spark):
    expected = brute_force.greedy_cover(THREE_CLUSTERS, [1.0] * 10, 9, 1)
    with override_limits(spark, scanned_balls=2):
        assert_rows_equal(
            cover.greedy_cover(make_points_df(spark, THREE_CLUSTERS), 9, 1).drop(
                "coords"
            ),
            expected,
        )


def test_densest_ball(spark):
    points_df = make_points_df(
        spark, make_collinear_points(0, 5, 10, 50), [1.0, 0.0, 1.5, 2.0]
    )
    assert_rows_equal(cover.densest_ball(points_df, 5), [(1, 2.5)])
    assert_rows_equal(
        cover.densest_ball(
            points_df, 5, make_points_df(spark, make_collinear_points(-90, 55, 45))
        ),
        [(1, 2.0)],
    )
    assert cover.densest_ball(points_df.withColumn("weight", F.lit(0.0)), 5).isEmpty()


def test_greedy_cover_is_exact_when_candidates_are_pruned_by_cell(spark):
    rng = random.Random(16)
    points = {
        i: (rng.choice([0, 900]) + rng.gauss(0, 9), rng.gauss(0, 9)) for i in range(500)
    }
    points |= {
        i: (rng.uniform(-200, 1100), rng.uniform(-200, 200)) for i in range(500, 580)
    }
    with override_limits(spark, task_rows=200, tile_rows=100, scanned_balls=50):
        result_df = cover.greedy_cover(make_points_df(spark, points), 2, 150)
        assert_rows_equal(
            result_df.drop("coords"),
            brute_force.greedy_cover(points, [1.0] * len(points), 2, 150),
        )


@pytest.mark.parametrize(("scanned_balls", "radius"), [(400, 6), (400, 90), (40, 30)])
def test_greedy_cover_is_exact_when_bounds_are_reused_across_iterations(
    spark, scanned_balls, radius
):
    rng = random.Random(radius)
    cluster_means = [(rng.uniform(0, 900), rng.uniform(0, 300)) for _ in range(50)]
    points = {
        i: tuple(round(x + rng.gauss(0, 1.5), 1) for x in rng.choice(cluster_means))
        for i in range(450)
    }
    weights = make_random_weights(radius, points)
    with override_limits(spark, scanned_balls=scanned_balls):
        result_df = cover.greedy_cover(
            make_points_df(spark, points, weights), 5, radius
        )
    assert_rows_equal(
        result_df.drop("coords"), brute_force.greedy_cover(points, weights, 5, radius)
    )


@pytest.mark.parametrize("seed", [20, 21, 22])
def test_feasible_radius_guess_is_never_pruned(spark, seed):
    points = make_blobs(seed, 30)
    cells = cover.HeavyCells.of(
        make_points_df(spark, points, dict.fromkeys(points, 1.0)), RadiusGuess(8.0)
    )
    for k, z in [(1, 0), (2, 1), (3, 4)]:
        optimum = brute_force.optimal_objective(points, k, z)
        assert not cells.rule_out(RadiusGuess(optimum / 3), k, z)
        assert cells.rule_out(RadiusGuess(optimum / 30), k, z)


def test_floating_point_error_does_not_affect_tie_breaking(spark):
    points_df = make_points_df(spark, make_collinear_points(0, 50, 51), [0.3, 0.1, 0.2])
    assert_rows_equal(cover.densest_ball(points_df, 5), [(0, 0.3)])


@pytest.mark.parametrize(
    ("points", "weights", "k", "z", "chosen", "run"),
    [
        pytest.param(
            THREE_CLUSTERS, None, 3, 1, [0, 3, 6], (1.0, 4.0, 3, 1.0), id="three groups"
        ),
        pytest.param(
            make_collinear_points(0, 10, 100, 102),
            [5.0, 1.0, 1.0, 1.0],
            1,
            2,
            [0],
            (1.0, 4.0, 3, 2.0),
            id="weighted",
        ),
        pytest.param(
            make_collinear_points(0, 10, 100, 102),
            None,
            1,
            2,
            [2],
            (1.0, 2.0, 2, 2.0),
            id="unweighted",
        ),
        pytest.param(
            make_collinear_points(5, 5, 5, 9, 6),
            None,
            1,
            0,
            [0],
            (2.0, 2.0, 1, 0.0),
            id="first points coincide",
        ),
        pytest.param(
            make_collinear_points(5, 5),
            None,
            3,
            0,
            [0],
            (0.0, 0.0, 1, 0.0),
            id="one location",
        ),
        pytest.param(
            make_collinear_points(1, 2), [0.0, 0.0], 3, 0, [], (), id="no weight"
        ),
        pytest.param({}, None, 3, 0, [], (), id="no points"),
    ],
)
def test_direct_solver_on_hand_computed_examples(
    spark, points, weights, k, z, chosen, run
):
    result_df = kcenter.kcenter_outliers(make_points_df(spark, points, weights), k, z)
    assert_rows_equal(
        result_df.drop("coords"),
        [(rank, point_id, *run) for rank, point_id in enumerate(chosen)],
    )


def test_direct_solver_skips_only_infeasible_guesses(spark, either_route):
    result_df = kcenter.kcenter_outliers(make_points_df(spark, POINTS, WEIGHTS), 3, 20)
    assert_rows_equal(
        result_df.drop("coords"), brute_force.solve_k_center(POINTS, WEIGHTS, 3, 20)
    )


def test_groups_of_any_size_and_dimension_are_solved_independently(spark):
    groups = {
        "large": make_blobs(8, 70, 3),
        "small": THREE_CLUSTERS,
        "single": {4: (1.0,)},
    }
    group_dfs = [
        make_points_df(spark, points).withColumn("name", F.lit(name))
        for name, points in groups.items()
    ]
    expected = []
    for name, points in groups.items():
        rows = brute_force.solve_k_center(points, dict.fromkeys(points, 1.0), 3, 1)
        score = brute_force.objective(
            points, {rank: points[i] for rank, i, *_ in rows}, 1
        )
        expected += [(name, *row, len(points), score) for row in rows]
    with override_limits(spark, solver_rows=50):
        assert_rows_equal(
            kcenter.kcenter_outliers_by(
                group_dfs[0].union(group_dfs[1]).union(group_dfs[2]), ["name"], 3, 1
            ).drop("coords"),
            expected,
        )


@pytest.mark.parametrize(
    ("shards", "size", "radius"), [(1, 5, 4.5), (2, 10, 2.0), (40, 10, 1.0)]
)
def test_coreset_report_on_hand_computed_example(spark, shards, size, radius):
    report_df = clustering.coreset_report(
        make_points_df(spark, THREE_CLUSTERS), 3, 1, shards
    )
    assert_rows_equal(
        report_df,
        [(3, 1, shards, size, 10, radius, radius, 1, 3, 10.0 if shards == 40 else 9.0)],
    )


def test_coreset_solver(spark, either_route):
    result_df = coresets.kcenter_outliers_coreset(
        make_points_df(spark, POINTS), k=2, z=3, shards=4
    )
    assert_rows_equal(
        result_df.drop("coords"), brute_force.solve_two_round(POINTS, 2, 3, 4)
    )


def test_reports_handle_empty_input(spark):
    assert_rows_equal(
        clustering.kcenter_report(make_points_df(spark, {})),
        [(0, 3, 1, 0.0, 0.0, 1, 0, 0.0)],
    )
    assert_rows_equal(
        clustering.coreset_report(make_points_df(spark, {}), 3, 1, 2),
        [(3, 1, 2, 0, 0, 0.0, 0.0, 1, 0, 0.0)],
    )


@pytest.mark.parametrize(
    "points",
    [make_blobs(9, 40), make_collinear_points(0, 0, 0, 1, 1, 1, 2, 500)],
    ids=["blobs", "optimum of zero"],
)
def test_cluster_and_label_meets_approximation_bound_and_matches_distributed_solver(
    spark, tmp_path, points
):
    labelled_df = clustering.cluster_and_label(
        make_points_df(spark, points), str(tmp_path), k=2, z=2, shards=3
    )
    centers = dict(collect_rows(SnapshotTable(spark, tmp_path / "centers").read()))
    assert 1 <= len(centers) <= 2 and all(
        tuple(coords) == points[i] for i, coords in centers.items()
    )
    assert_rows_equal(
        labelled_df,
        [
            (*row, index < 2)
            for index, row in enumerate(brute_force.assign_points(points, centers))
        ],
    )
    assert brute_force.objective(
        points, centers, 2
    ) <= 24 * brute_force.optimal_objective(points, 2, 2)
    with override_limits(spark, solver_rows=2):
        assert_rows_equal(
            clustering.find_centers(make_points_df(spark, points), k=2, z=2, shards=3),
            centers.items(),
        )


def test_many_outliers_solver_covers_small_distant_cluster(spark):
    rng = random.Random(10)
    cluster_means = {0: (0.0, 0.0), 1: (5e3, 0.0), 2: (0.0, 9e5)}
    points = {
        i: tuple(x + rng.uniform(-9, 9) for x in cluster_means[i % 2 if i > 5 else 2])
        for i in range(3, 12_000)
    }
    points |= cluster_means | {
        -i: (rng.uniform(-1e6, 1e6), rng.uniform(-1e6, 1e6)) for i in range(1, 121)
    }
    center_rows = collect_rows(
        coresets.kcenter_outlier_share(make_points_df(spark, points), 3, 120)
    )
    centers = {point_id: coords for _, point_id, coords in center_rows}
    assert len(centers) <= 3 and all(
        tuple(coords) == points[i] for i, coords in centers.items()
    )
    # The noise points exhaust the outlier budget, so each cluster (a square of side 18) must be fully covered.
    assert brute_force.objective(points, centers, 120) <= 6 * 12
    with override_limits(spark, solver_rows=256):
        assert_rows_equal(
            coresets.kcenter_outlier_share(make_points_df(spark, points), 3, 120),
            center_rows,
        )


@pytest.mark.parametrize(
    "points",
    [
        {},
        make_collinear_points(4),
        make_collinear_points(1, 1, 2, 2, 3),
        make_collinear_points(1e-9, 2e-9, 5e-9, 1e9, 2e9),
    ],
)
def test_many_outliers_solver_handles_small_inputs(spark, points):
    centers = dict(
        collect_rows(
            coresets.kcenter_outlier_share(make_points_df(spark, points), 2, 1).drop(
                "center_rank"
            )
        )
    )
    assert brute_force.objective(
        points, centers, 1
    ) <= 6 * brute_force.optimal_objective(points, 2, 1)


def test_spark_job_count_does_not_scale_with_number_of_large_groups(spark):
    points, job_counts = make_blobs(3, 70), {}
    solution = brute_force.solve_k_center(points, dict.fromkeys(points, 1.0), 3, 1)
    score = brute_force.objective(
        points, {rank: points[i] for rank, i, *_ in solution}, 1
    )
    for n_groups, task_rows in [(2, 1000), (8, 1000), (1, 60)]:
        points_df = make_points_df(spark, points).withColumn(
            "name", F.explode(F.lit([None, *range(1, n_groups)]).cast("array<int>"))
        )
        with override_limits(spark, solver_rows=20, task_rows=task_rows):
            solve = partial(kcenter.kcenter_outliers_by, points_df, ["name"], 3, 1)
            result_df, job_counts[n_groups] = run_and_count_jobs(spark, solve)
        assert_rows_equal(
            result_df.drop("coords"),
            [
                (name or None, *row, 70, score)
                for name in range(n_groups)
                for row in solution
            ],
        )
    assert job_counts[8] <= job_counts[2] + 2


def test_restarts_match_brute_force_from_same_start_points(spark, tmp_path):
    points = dict(enumerate(make_blobs(4, 120).values()))
    lines_df, rows_read = with_row_counter(
        make_lines_df(spark, {"a": ["x,y", *(f"{x},{y}" for x, y in points.values())]})
    )
    runs = collect_rows(
        clustering.run_coreset_restarts(
            lines_df, str(tmp_path), k=2, z=3, shards=3, seeds=[7, -1, 12]
        )
    )
    assert rows_read.value == 121 and len({tuple(run[2]) for run in runs}) == 3
    for seed, n_points, start_ids, center_ids, score, is_best in runs:
        solution = brute_force.solve_two_round(points, 2, 3, 3, start_ids)
        assert [start_id % 3 for start_id in start_ids] == [0, 1, 2] and center_ids == [
            row[1] for row in solution
        ]
        assert (n_points, score) == (
            120,
            brute_force.objective(points, {i: points[i] for i in center_ids}, 3),
        )
        assert is_best == ((score, seed) == min((run[4], run[0]) for run in runs))
        if is_best:
            expected = [
                (rank, i, points[i], *metrics, seed) for rank, i, *metrics in solution
            ]
            assert_rows_equal(
                SnapshotTable(spark, tmp_path / "centers").read(), expected
            )
    rerun_df = clustering.run_coreset_restarts(
        lines_df.repartition(2), str(tmp_path), k=2, z=3, shards=3, seeds=[12]
    )
    assert_rows_equal(
        rerun_df.drop("is_best"), [run[:-1] for run in runs if run[0] == 12]
    )


def test_restarts_handle_empty_input_and_reject_invalid_seeds(spark, tmp_path):
    run_restarts = partial(
        clustering.run_coreset_restarts,
        make_lines_df(spark, {"a": ["x"]}),
        str(tmp_path),
        2,
        1,
        2,
    )
    assert_rows_equal(
        run_restarts([4, 3]), [(3, 0, [], [], 0.0, True), (4, 0, [], [], 0.0, False)]
    )
    for seeds in ([], [1, 1], [0.5], [2**31]):
        with pytest.raises(ValueError, match="seed"):
            run_restarts(seeds)


def test_solver_comparison(spark):
    comparison_df = clustering.compare_solvers(
        make_points_df(spark, THREE_CLUSTERS), k=3, z=1, shards=2
    )
    assert comparison_df.filter("seconds > 0").count() == 3
    assert_rows_equal(
        comparison_df.drop("seconds"),
        [
            ("direct", 3, 10.0, 10 / 9, 800.0, 1, 1, "9"),
            ("two_round", 3, 9.0, 1.0, 791.0, 1, 1, "9"),
            ("farthest_first", 3, 100.0, 100 / 9, 102.0, 1, 0, "4"),
        ],
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"k": 0},
        {"k": 2.5},
        {"z": -1},
        {"shards": 0},
        {"alpha": -1},
        {"alpha": float("nan")},
    ],
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        coresets.kcenter_outliers_coreset(
            make_points_df(spark, THREE_CLUSTERS),
            **{"k": 2, "z": 1, "shards": 2, **arguments},
        )


def test_ball_search_refresh_stores_only_changed_bounds(spark):
    points = {i: (float(i % 20), float(i // 20)) for i in range(400)}
    points_df = make_points_df(spark, points, dict.fromkeys(points, 1.0)).checkpoint()
    centers = []
    with override_limits(spark, scanned_balls=100):
        search, demand = BallSearch(points_df, 400, 1.0), Demand(points_df, 3, 3.0)
        for _ in range(3):
            centers.append(search.densest(demand))
            demand = demand.after(centers[-1])
    expected = brute_force.greedy_cover(points, dict.fromkeys(points, 1.0), 3, 1.0)
    assert [(center.point_id, center.weight) for center in centers] == [
        row[1:3] for row in expected
    ]
    base_count, *delta_counts = (cells_df.count() for cells_df, _ in search.layers)
    assert base_count == 400 and len(delta_counts) == 2 and max(delta_counts) < 50

    uncovered_ids = set(points).difference(
        *(
            brute_force.points_within_radius(points, center.coords, 3.0)
            for center in centers[:2]
        )
    )
    weights = {
        i: len(brute_force.points_within_radius(points, coords, 1.0) & uncovered_ids)
        for i, coords in points.items()
    }
    assert_rows_equal(
        search.cells.select("point_id", "bound"),
        [row for row in weights.items() if row[1]],
    )
