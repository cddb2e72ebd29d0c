"""Test approximate silhouette scores against a brute-force pairwise computation."""

import numpy as np
import pytest

from ballspark.kernels.cells import Cells
from ballspark.operators.silhouettes import approx_silhouettes
from tests import brute_force
from tests.conftest import override_limits
from tests.helpers import (
    assert_rows_equal,
    make_blobs,
    make_centers_df,
    make_collinear_points,
    make_points_df,
)


def to_point_dict(coords):
    return dict(enumerate(map(tuple, np.asarray(coords, float).tolist())))


def make_clusters(centers, sizes, std_devs, seed=0):
    noise = np.random.default_rng(seed).normal(size=(sum(sizes), len(centers[0])))
    return (
        np.repeat(centers, sizes, axis=0) + noise * np.repeat(std_devs, sizes)[:, None]
    )


def make_random_clusters(seed, dimension):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(12, dimension)) * 10 ** rng.uniform(0, 3, (12, 1))
    return make_clusters(
        centers, rng.integers(1, 200, 12), 10 ** rng.uniform(-3, 1.5, 12), seed
    )


def assert_errors_within_tolerance(rows, points, tolerance):
    ids, clusters, estimates, error_bounds = map(np.array, zip(*rows, strict=True))
    errors = np.abs(
        estimates
        - brute_force.silhouette_scores(np.array([points[i] for i in ids]), clusters)
    )
    assert (
        sorted(ids) == sorted(points)
        and (errors <= error_bounds + 1e-9).all()
        and error_bounds.max() <= tolerance
    )


HEAVY_TAILED_POINTS = to_point_dict(np.random.default_rng(1).standard_t(2, (3000, 3)))


@pytest.mark.parametrize("seed", range(12))
def test_repeatedly_condensed_cells_bound_exact_distance_sums(seed):
    coords = make_random_clusters(seed, 1 + seed % 4)
    exact_sums = np.linalg.norm(coords[::7, None] - coords, axis=2).sum(axis=1)
    cells = Cells(coords.T, np.ones(len(coords)), np.zeros(len(coords)))
    for max_cells in (10**6, 100, 7, 1):
        cells = cells.condensed(max_cells)
        lower_bounds, upper_bounds = cells.distance_sums(coords[::7].T)
        assert len(cells.sizes) == min(
            max_cells, len(coords)
        ) and cells.sizes.sum() == len(coords)
        assert (lower_bounds <= exact_sums * (1 + 1e-12)).all() and (
            exact_sums <= upper_bounds * (1 + 1e-12)
        ).all()


@pytest.mark.parametrize(
    "points",
    [HEAVY_TAILED_POINTS, make_blobs(2, 1500), make_blobs(3, 40, 3)],
    ids=["one cloud", "blobs", "few"],
)
def test_estimates_within_tolerance_for_adjacent_clusters(spark, points):
    centers = dict(enumerate(list(points.values())[:7]))
    with override_limits(spark, broadcast_rows=1000, task_rows=2000):
        rows = approx_silhouettes(
            make_points_df(spark, points), make_centers_df(spark, centers)
        ).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [row[:2] for row in brute_force.assign_points(points, centers)],
    )
    assert_errors_within_tolerance(rows, points, 0.01)


def test_estimates_within_tolerance_for_multimodal_cluster(spark):
    blob_centers = [(0, 0, 0), (65, 1, 1), (95, 31, 31), (130, 60, 60)]
    points = to_point_dict(
        make_clusters(blob_centers, [600, 200, 200, 100], [0.01] * 4)
    )
    centers = to_point_dict([(80, 16, 16), blob_centers[3]])
    rows = approx_silhouettes(
        make_points_df(spark, points), make_centers_df(spark, centers)
    ).collect()
    assert_errors_within_tolerance(rows, points, 0.001)


@pytest.mark.parametrize(
    "dimension, tolerance", [(2, 0.001), (3, 0.01), (8, 0.05), (3, 0)]
)
def test_cells_are_refined_until_error_bound_meets_tolerance(
    spark, dimension, tolerance
):
    points = to_point_dict(make_random_clusters(dimension, dimension))
    centers_df = make_centers_df(spark, dict(enumerate(list(points.values())[::300])))
    rows = approx_silhouettes(
        make_points_df(spark, points), centers_df, tolerance, cells=4
    ).collect()
    assert_errors_within_tolerance(rows, points, tolerance)


def test_raises_when_tolerance_cannot_be_guaranteed(spark):
    with override_limits(spark, task_rows=30), pytest.raises(
        ValueError, match="tolerance"
    ):
        approx_silhouettes(
            make_points_df(spark, HEAVY_TAILED_POINTS),
            make_centers_df(
                spark, {0: HEAVY_TAILED_POINTS[0], 1: HEAVY_TAILED_POINTS[1]}
            ),
            cells=30,
        )


@pytest.mark.parametrize(
    "centers, expected",
    [
        ((), []),
        ((0, 500), [(0, 0, 0.0), (1, 0, 0.0), (2, 0, 0.0)]),
        ((0, 9), [(0, 0, 1.0), (1, 0, 1.0), (2, 1, 0.0)]),
    ],
)
def test_handles_no_centers_single_cluster_and_singletons(spark, centers, expected):
    result_df = approx_silhouettes(
        make_points_df(spark, make_collinear_points(1, 1, 8)),
        make_centers_df(spark, make_collinear_points(*centers)),
    )
    assert_rows_equal(result_df, [(*row, 0.0) for row in expected])
