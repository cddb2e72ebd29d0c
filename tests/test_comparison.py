"""Tests for lower bounds against the exact optimum, and clustering agreement against brute-force pair counting."""

from itertools import combinations

import pytest

from ballspark.operators.comparison import (
    _rand_indexes,
    clustering_agreement,
    optimality_gaps,
)
from ballspark.queries import evaluation, inputs
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    make_blobs,
    make_center_sets_df,
    with_row_counter,
    make_collinear_points,
    make_points_df,
    collect_rows,
)

POINTS = make_blobs(11, 150)
LOCATIONS = list(dict.fromkeys(POINTS.values()))
CENTER_SETS = {
    "first": dict(enumerate(LOCATIONS[:4])),
    "Renumbered": dict(enumerate(LOCATIONS[:4], -9)),
    "ödd": dict(enumerate([*LOCATIONS[4:13], LOCATIONS[4]])),
    "single": {0: LOCATIONS[1]},
}


def min_pairwise_distance(points, ids):
    return min(
        brute_force.distance(points[a], points[b]) for a, b in combinations(ids, 2)
    )


def agreement(points, centers_a, centers_b, z):
    labels_a, labels_b = (
        {i: rank for i, rank, _ in brute_force.assign_points(points, centers)[z:]}
        for centers in (centers_a, centers_b)
    )
    same_cluster = [
        (labels_a[i] == labels_a[j], labels_b[i] == labels_b[j])
        for i, j in combinations(labels_a.keys() & labels_b.keys(), 2)
    ]
    n_pairs = len(same_cluster)
    pairs_a = sum(x for x, _ in same_cluster)
    pairs_b = sum(y for _, y in same_cluster)
    denominator = n_pairs * (pairs_a + pairs_b) - 2 * pairs_a * pairs_b
    adjusted_rand_index = (
        2 * (n_pairs * sum(map(all, same_cluster)) - pairs_a * pairs_b) / denominator
        if denominator
        else 1.0
    )
    return (
        len(points.keys() - labels_a.keys() - labels_b.keys()),
        len(labels_a.keys() & labels_b.keys()),
        adjusted_rand_index,
    )


@pytest.mark.parametrize("seed", range(3))
def test_lower_bound_is_valid_and_within_factor_two_of_best_witness_bound(spark, seed):
    points, z = make_blobs(seed, 18), 2
    center_sets = {
        f"first {k}": dict(enumerate(list(points.values())[:k])) for k in (1, 2, 3)
    }
    for row in optimality_gaps(
        make_points_df(spark, points), make_center_sets_df(spark, center_sets), z
    ).collect():
        assert (
            row.witnesses == sorted(row.witnesses)
            and len({points[i] for i in row.witnesses}) == row.k + z + 1
        )
        assert (
            row.lower_bound
            == min_pairwise_distance(points, row.witnesses) / 2
            <= brute_force.optimal_objective(points, row.k, z)
        )
        assert 4 * row.lower_bound >= max(
            min_pairwise_distance(points, ids)
            for ids in combinations(points, row.k + z + 1)
        )
        assert (
            row.gap
            == brute_force.objective(points, center_sets[row.set_name], z)
            / row.lower_bound
        )


def test_optimality_gaps_with_optimal_centers_and_too_few_locations(spark):
    center_sets_df = make_center_sets_df(
        spark, {"best": make_collinear_points(5), "many": make_collinear_points(1, 2)}
    )
    result_df = optimality_gaps(
        make_points_df(spark, make_collinear_points(0, 10, 10, 500)), center_sets_df, 1
    )
    assert_rows_equal(
        result_df,
        [("best", 1, 5.0, [0, 1, 3], 5.0, 1.0), ("many", 2, 8.0, [], 0.0, None)],
    )
    expected_without_points = [
        ("best", 1, 0.0, [], 0.0, None),
        ("many", 2, 0.0, [], 0.0, None),
    ]
    assert_rows_equal(
        optimality_gaps(make_points_df(spark, {}), center_sets_df, 1),
        expected_without_points,
    )
    assert_rows_equal(
        optimality_gaps(
            make_points_df(spark, POINTS), make_center_sets_df(spark, {}), 1
        ),
        [],
    )


def test_optimality_gaps_query_returns_valid_witnesses(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.001"
    points = dict(
        collect_rows(inputs.points(spark, dataset_dir).select("point_id", "coords"))
    )
    rows = evaluation.optimality_gaps(spark, dataset_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        evaluation.kcenter_objective(spark, dataset_dir).drop("rank"),
    )
    for row in rows:
        assert len(row.witnesses) == row.k + 41
        assert (
            0
            < row.lower_bound
            == min_pairwise_distance(points, row.witnesses) / 2
            <= row.objective
        )


@pytest.mark.parametrize("z", [0, 70])
def test_agreement_matches_brute_force(spark, either_route, z):
    """With z=70, the last outlier ties with other points at the same location."""
    expected = [
        (a, b, *agreement(POINTS, CENTER_SETS[a], CENTER_SETS[b], z))
        for a, b in combinations(sorted(CENTER_SETS), 2)
    ]
    assert expected[0] == ("Renumbered", "first", z, 150 - z, 1.0)
    assert_rows_equal(
        clustering_agreement(
            make_points_df(spark, POINTS), make_center_sets_df(spark, CENTER_SETS), z
        ),
        expected,
    )


def test_agreement_scans_points_twice_regardless_of_center_set_count(spark):
    points_df, rows_read = with_row_counter(make_points_df(spark, POINTS))
    assert (
        len(
            clustering_agreement(
                points_df, make_center_sets_df(spark, CENTER_SETS), 3
            ).collect()
        )
        == 6
    )
    assert rows_read.value == 2 * len(POINTS)


@pytest.mark.parametrize(
    "points, shared",
    [({}, 0), (make_collinear_points(1, 2, 3), 3)],
    ids=["no points", "only outliers"],
)
def test_agreement_without_inliers(spark, points, shared):
    center_sets = {"a": make_collinear_points(0), "b": make_collinear_points(0, 9)}
    points_df = make_points_df(spark, points)
    assert_rows_equal(
        clustering_agreement(points_df, make_center_sets_df(spark, center_sets), 5),
        [("a", "b", shared, 0, 1.0)],
    )
    for too_few_sets in ({}, {"a": center_sets["a"]}):
        assert_rows_equal(
            clustering_agreement(
                points_df, make_center_sets_df(spark, too_few_sets), 5
            ),
            [],
        )


def test_rand_index_preserves_precision_with_large_counts(spark):
    counts_df = spark.createDataFrame(
        [([0, 0], 10**12), ([1, 1], 1), ([0, 2], 1)], "labels array<int>, count long"
    )
    assert_rows_equal(_rand_indexes(counts_df), [(0, 1, 0, 10**12 + 2, 2 / 3)])
