"""Tests for point validation, center assignment, center evaluation and center refinement."""

import math
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ballspark.operators import centers, evaluation, kmeans, points, recentering
from tests import brute_force
from tests.conftest import override_limits
from tests.helpers import (
    assert_rows_equal,
    make_blobs,
    make_center_sets_df,
    make_centers_df,
    make_collinear_points,
    make_points_df,
    collect_rows,
    make_random_weights,
)

POINTS = make_blobs(1, 240)
LOCATIONS = list(dict.fromkeys(POINTS.values()))

# Ranks are non-contiguous, two centers share a location, and one center has no points assigned to it.
CENTERS = {
    3 * rank: coords
    for rank, coords in enumerate([*LOCATIONS[:8], LOCATIONS[2], (1e6, 1e6)])
}
CENTER_SETS = {"many": CENTERS, "one": {0: (0.0, 0.0)}}
EXPECTED_ASSIGNMENTS = brute_force.assign_points(POINTS, CENTERS)


@pytest.fixture
def tables(spark):
    return make_points_df(spark, POINTS), make_centers_df(spark, CENTERS)


def test_valid_points_require_finite_coords_and_matching_dimension(spark):
    invalid_coords = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    points_df = make_points_df(
        spark, dict(enumerate([[1e308, -1e308], *invalid_coords]))
    )
    assert_rows_equal(
        points.filter_valid_points(points_df, 2).select("point_id"), [(0,)]
    )
    assert points.infer_dimension(points_df.filter("point_id > 0")) == 1
    with pytest.raises(PySparkException, match="not 2 finite coordinates"):
        points.filter_valid_points(points_df, 2, strict=True).count()


def test_only_finite_non_negative_weights_are_valid(spark):
    points_df = make_points_df(
        spark,
        make_collinear_points(*range(6)),
        [0.0, 2.5, -1.0, None, math.nan, math.inf],
    )
    valid_df = points.filter_valid_weighted_points(points_df, 2)
    assert_rows_equal(valid_df.select("point_id"), [(0,), (1,)])
    assert_rows_equal(points.total_weight(valid_df), [(2.5,)])
    assert_rows_equal(points.total_weight(valid_df.filter("false")), [(0.0,)])


@pytest.mark.parametrize("dimension", [2, 20])
def test_distances_and_location_deduplication_in_any_dimension(spark, dimension):
    padding = [0.0] * (dimension - 2)
    points_df = make_points_df(
        spark,
        {5: [-0.0, 0.0, *padding], 6: [0.0, -0.0, *padding], 7: [3.0, -4.0, *padding]},
    )
    origin = [0.0] * dimension
    assert_rows_equal(
        points.with_distance(points_df, origin).drop("coords"),
        [(5, 0.0), (6, 0.0), (7, 5.0)],
    )
    assert_rows_equal(
        points.with_squared_distance(points_df, F.col("coords"))
        .select("squared_distance")
        .distinct(),
        [(0.0,)],
    )
    assert_rows_equal(
        points.with_distance(points_df, [0.0]).select("distance").distinct(), [(None,)]
    )
    assert points.ball_membership(points_df, origin, 5).filter("in_ball").count() == 3
    deduplicated_rows = (
        points.collapse_locations(points_df).orderBy("point_id").collect()
    )
    formatted_rows = [
        (row.point_id, str(row.coords[:2]), row.weight) for row in deduplicated_rows
    ]
    assert formatted_rows == [(5, "[0.0, 0.0]", 2), (7, "[3.0, -4.0]", 1)]
    assert_rows_equal(
        points.non_center_points(points_df, make_centers_df(spark, {0: origin})),
        [([3.0, -4.0, *padding],)],
    )


def test_center_distances_handles_signed_zeros(spark):
    center_coords = dict(
        enumerate(
            [
                (2e3, 3.0, 0.0),
                (1e-9, -0.0, -0.0),
                (-0.0, 0.0, 0.0),
                (5.0, 3.0, 0.0),
                (0.0, 4.0, -0.0),
            ]
        )
    )
    result_df = centers.center_distances(
        make_points_df(spark, {1: (50.0, 3.0, 0.0)}),
        make_centers_df(spark, center_coords),
    )
    assert_rows_equal(
        result_df,
        [
            (1, rank, math.dist(coords, (50, 3, 0)))
            for rank, coords in center_coords.items()
        ],
    )


def test_assign_nearest_skips_duplicate_centers(spark):
    # Comparing every duplicate point with every duplicate center would take many minutes.
    points_df = spark.range(150_000).selectExpr(
        "id AS point_id", "array(if(id % 3 = 0, double(id), -1D)) AS coords"
    )
    assigned_df = centers.assign_nearest(
        points_df, points_df.withColumnRenamed("point_id", "site_id"), "site_id"
    )
    assert (
        assigned_df.filter(
            "site_id = if(point_id % 3 = 0, point_id, 1) AND distance = 0"
        ).count()
        == 150_000
    )


@pytest.mark.parametrize("count", [5, 100, 400])
def test_assign_nearest_matches_brute_force_across_center_counts(spark, count):
    center_coords = dict(enumerate(make_blobs(1, count).values()))
    assert_rows_equal(
        centers.assign_nearest(
            make_points_df(spark, POINTS), make_centers_df(spark, center_coords)
        ),
        brute_force.assign_points(POINTS, center_coords),
    )


def test_center_joins_match_brute_force(tables, either_route):
    pairs = [
        (i, rank, brute_force.distance(a, b))
        for i, a in POINTS.items()
        for rank, b in CENTERS.items()
    ]
    assert_rows_equal(centers.assign_nearest(*tables), EXPECTED_ASSIGNMENTS)
    assert_rows_equal(centers.center_distances(*tables), pairs)
    assert_rows_equal(
        centers.distance_sums(*tables),
        [(i, sum(dist for j, _, dist in pairs if i == j)) for i in POINTS],
    )
    assert_rows_equal(
        centers.uncovered_points(*tables, 5),
        [(i, POINTS[i]) for i, _, dist in EXPECTED_ASSIGNMENTS if dist > 5],
    )


@pytest.mark.parametrize(
    ("dimension", "count"),
    [(2, 170), (90, 5)],
    ids=["long pages", "a page of one wide center"],
)
def test_physical_plan_contains_only_one_page_of_centers(spark, dimension, count):
    point_coords = make_blobs(7, 12, dimension)
    center_coords = dict(enumerate(make_blobs(7, count, dimension).values()))
    distances = {
        i: [brute_force.distance(coords, center) for center in center_coords.values()]
        for i, coords in point_coords.items()
    }
    input_dfs = make_points_df(spark, point_coords), make_centers_df(
        spark, center_coords
    )
    expected = {
        centers.center_distances: [
            (i, rank, dist)
            for i, dists in distances.items()
            for rank, dist in enumerate(dists)
        ],
        centers.distance_sums: [(i, sum(dists)) for i, dists in distances.items()],
        centers.two_nearest: [
            (dists.index(min(dists)), *sorted(dists)[:2])
            for dists in distances.values()
        ],
    }
    for join_fn, expected_rows in expected.items():
        with override_limits(spark, broadcast_rows=60):
            result_df = join_fn(*input_dfs)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == 1
        assert_rows_equal(result_df, expected_rows)


def test_operators_handle_empty_centers(spark):
    points_df = make_points_df(spark, make_collinear_points(1, 2))
    empty_centers_df = make_centers_df(spark, {})
    assert centers.uncovered_points(points_df, empty_centers_df, 5).count() == 2
    assert_rows_equal(
        centers.distance_sums(points_df, empty_centers_df), [(0, 0.0), (1, 0.0)]
    )
    assert centers.center_distances(points_df, empty_centers_df).isEmpty()
    assert evaluation.cluster_radii(points_df, empty_centers_df, 1).isEmpty()
    assert evaluation.kcenter_objective(
        points_df, make_center_sets_df(spark, {}), 1
    ).isEmpty()
    assert evaluation.center_removal_impact(
        points_df, make_centers_df(spark, make_collinear_points(0)), 1
    ).isEmpty()


@pytest.mark.parametrize(
    ("positions", "chosen", "z", "expected"),
    [
        pytest.param(
            (0, 5, 100, 101, 200, 201, 202),
            (0, 100, 200),
            1,
            2,
            id="drops the farthest point overall",
        ),
        pytest.param((0, 1, 50, 50), (0,), 1, 50, id="counts every copy"),
        pytest.param((0, 1, 100), (0, 100), 1, 0, id="allows a lone center"),
        pytest.param((0, 1, 100), (7,), 3, 0, id="drops everything"),
    ],
)
def test_objective(spark, positions, chosen, z, expected):
    points_df = make_points_df(spark, make_collinear_points(*positions))
    assert (
        evaluation.objective(
            points_df, make_centers_df(spark, make_collinear_points(*chosen)), z
        )
        == expected
    )


def test_objective_with_large_outlier_count(spark, tiny_limits):
    points_df = make_points_df(spark, POINTS)
    single_center_df = make_centers_df(spark, CENTER_SETS["one"])
    assert evaluation.objective(
        points_df, single_center_df, 30
    ) == brute_force.objective(POINTS, CENTER_SETS["one"], 30)
    assert evaluation.objective(points_df, single_center_df, len(POINTS)) == 0


def test_metrics_for_multiple_center_sets(spark, either_route):
    weights = make_random_weights(1, POINTS)
    points_df = make_points_df(spark, POINTS, weights)
    center_sets_df = make_center_sets_df(spark, CENTER_SETS)
    assignments = {
        name: brute_force.assign_points(POINTS, center_set)
        for name, center_set in CENTER_SETS.items()
    }
    cluster_sizes = Counter(
        (name, rank) for name, rows in assignments.items() for _, rank, _ in rows
    )
    scores = sorted((rows[6][2], name) for name, rows in assignments.items())
    uncovered_weights = {
        (name, r): [weights[i] for i, _, dist in rows if dist > r]
        for name, rows in assignments.items()
        for r in (5, 500)
    }
    assert_rows_equal(
        evaluation.center_weights(points_df, center_sets_df),
        [
            (name, rank, cluster_sizes[name, rank])
            for name in CENTER_SETS
            for rank in CENTER_SETS[name]
        ],
    )
    assert_rows_equal(
        evaluation.farthest_point(points_df, center_sets_df),
        [(name, *rows[0]) for name, rows in assignments.items()],
    )
    assert_rows_equal(
        evaluation.kcenter_objective(points_df, center_sets_df, 6),
        [
            (name, len(CENTER_SETS[name]), score, rank)
            for rank, (score, name) in enumerate(scores, 1)
        ],
    )
    assert_rows_equal(
        evaluation.coverage_by_radius(points_df, center_sets_df, [500, 5]),
        [
            (*key, len(uncovered), sum(uncovered), sum(weights.values()))
            for key, uncovered in uncovered_weights.items()
        ],
    )


def test_approx_objective_has_rank_error_of_at_most_one(spark):
    estimates = collect_rows(
        evaluation.approx_objective(
            make_points_df(spark, POINTS),
            make_center_sets_df(spark, CENTER_SETS),
            [1, 50],
        )
    )
    assert sorted(row[:3] for row in estimates) == [
        ("many", 1, 0),
        ("many", 50, 12),
        ("one", 1, 0),
        ("one", 50, 12),
    ]
    for name, _, z, estimate in estimates:
        lower, upper = (
            brute_force.objective(POINTS, CENTER_SETS[name], n_outliers)
            for n_outliers in (z + 1, max(z - 1, 0))
        )
        assert lower <= estimate <= upper


def test_tie_at_outlier_cutoff_marks_lower_point_id_as_outlier(spark):
    points_df = make_points_df(spark, make_collinear_points(105, 5, -5, 100))
    centers_df = make_centers_df(spark, make_collinear_points(0, 100))
    assert_rows_equal(
        evaluation.farthest_outliers(points_df, centers_df, 2),
        [(1, 0, 1, 5.0), (2, 1, 0, 5.0)],
    )
    assert_rows_equal(
        evaluation.cluster_radii(points_df, centers_df, 2),
        [(0, 1, 1, 5.0), (1, 1, 1, 0.0)],
    )
    assert_rows_equal(
        evaluation.cluster_radii(points_df, centers_df, 0),
        [(0, 2, 0, 5.0), (1, 2, 0, 5.0)],
    )
    assert_rows_equal(
        evaluation.farthest_per_cluster(points_df, centers_df),
        [(0, 1, 5.0), (1, 0, 5.0)],
    )


def test_center_removal_impact(tables, either_route):
    expected = []
    for removed_rank in CENTERS:
        remaining_centers = {
            rank: coords for rank, coords in CENTERS.items() if rank != removed_rank
        }
        extra_distances = [
            brute_force.nearest(POINTS[i], remaining_centers)[0] - dist
            for i, rank, dist in EXPECTED_ASSIGNMENTS
            if rank == removed_rank
        ]
        expected.append(
            (
                removed_rank,
                len(extra_distances),
                max(extra_distances, default=0.0),
                brute_force.objective(POINTS, remaining_centers, 20),
            )
        )
    assert_rows_equal(evaluation.center_removal_impact(*tables, 20), expected)


def test_recentering_selects_member_with_smallest_radius(spark, either_route):
    initial_centers = dict(enumerate(LOCATIONS[:3]))
    expected = []
    for rank in initial_centers:
        members = {
            i: dist
            for i, assigned_rank, dist in brute_force.assign_points(
                POINTS, initial_centers
            )[10:]
            if assigned_rank == rank
        }
        radius, best_id = min(
            (max(brute_force.distance(POINTS[a], POINTS[b]) for b in members), a)
            for a in members
        )
        expected.append((rank, max(members.values()), best_id, radius))
    assert_rows_equal(
        recentering.recenter_clusters(
            make_points_df(spark, POINTS), make_centers_df(spark, initial_centers), 10
        ),
        expected,
    )


@pytest.mark.parametrize("z", [0, 9])
def test_trimmed_kmeans(tables, either_route, z):
    centroids = dict(CENTERS)
    for _ in range(2):
        inliers = brute_force.assign_points(POINTS, centroids)[z:]
        members = {
            rank: [
                POINTS[i] for i, assigned_rank, _ in inliers if assigned_rank == rank
            ]
            for rank in centroids
        }
        centroids |= {
            rank: [sum(axis) / len(cluster) for axis in zip(*cluster, strict=True)]
            for rank, cluster in members.items()
            if cluster
        }
    assert_rows_equal(
        kmeans.trimmed_kmeans(*tables, z, 2),
        [(rank, centroids[rank], len(members[rank])) for rank in centroids],
    )
