"""Property-based tests comparing the kernels with brute force on point sets with many ties."""

import math
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ballspark.kernels import balls, distances, greedy
from ballspark.kernels.boxes import KDTree
from ballspark.kernels.linking import connected_components_within
from tests import brute_force

hypothesis_settings = settings(
    max_examples=80, deadline=None, derandomize=True, database=None
)
radius_strategy = st.sampled_from([0.0, 1.0, math.sqrt(2), 3.0, 5.0, 40.0])


def point_set_strategy(max_points):
    def coords_strategy(dimension):
        coordinate = st.one_of(st.integers(-8, 8), st.integers(-300, 300)).map(float)
        return st.integers(1, max_points).flatmap(
            lambda n: st.lists(
                st.tuples(*[coordinate] * dimension), min_size=n, max_size=n
            )
        )

    return (
        st.integers(1, 4)
        .flatmap(coords_strategy)
        .map(lambda coords: dict(enumerate(coords)))
    )


def to_axes_array(points):
    return np.array(list(points.values())).T


@hypothesis_settings
@given(st.floats(min_value=0, allow_infinity=False))
def test_squared_radius_bound_is_largest_value_within_radius(radius):
    bound = distances.squared_radius_bound(radius)
    assert math.sqrt(bound) <= radius < math.sqrt(math.nextafter(bound, math.inf))


@hypothesis_settings
@given(point_set_strategy(120), radius_strategy, radius_strategy)
def test_sum_within_balls_matches_brute_force(points, even_radius, odd_radius):
    axes = to_axes_array(points)
    values = np.array([np.ones(len(points)), np.arange(len(points))])
    radii = [odd_radius if point_id % 2 else even_radius for point_id in points]
    expected = [
        brute_force.points_within_radius(points, coords, radii[point_id])
        for point_id, coords in points.items()
    ]
    squared_radii = np.array(
        [distances.squared_radius_bound(radius) for radius in radii]
    )
    with patch.multiple(balls, FEWEST_CENTERS=2, SLAB_VALUES=1):
        totals, early_stop_totals = (
            balls.sum_within_balls(axes, squared_radii, axes, values, threshold)
            for threshold in (np.inf, 3)
        )
    assert totals.T.tolist() == [[len(ball), sum(ball)] for ball in expected]
    assert np.minimum(early_stop_totals[0], 3).tolist() == [
        min(len(ball), 3) for ball in expected
    ]


@hypothesis_settings
@given(point_set_strategy(120))
def test_kdtree_nearest_excludes_coincident_points(points):
    indices, squared_distances = KDTree(to_axes_array(points)).nearest(
        to_axes_array(points), elsewhere=True
    )
    for point_id, coords in points.items():
        candidates = {
            other_id: other_coords
            for other_id, other_coords in points.items()
            if other_coords != coords
        }
        expected = (
            brute_force.nearest(coords, candidates) if candidates else (math.inf, -1)
        )
        assert (math.sqrt(squared_distances[point_id]), indices[point_id]) == expected


@hypothesis_settings
@given(point_set_strategy(120), radius_strategy)
def test_connected_components_match_brute_force(points, radius):
    roots = connected_components_within(
        to_axes_array(points), distances.squared_radius_bound(radius)
    )
    assert roots.tolist() == [
        root for _, root, _ in sorted(brute_force.components(points, radius))
    ]


@hypothesis_settings
@given(
    point_set_strategy(25),
    st.integers(1, 4),
    st.integers(0, 4),
    st.sampled_from([0, 2]),
    st.randoms(),
)
def test_doubling_cover_matches_brute_force(points, k, z, alpha, rng):
    weights = [1.0] + [rng.choice([0.0, 0.5, 1.0, 3.0]) for _ in range(len(points) - 1)]
    guesses, final_cover = greedy.doubling_cover(
        to_axes_array(points), np.array(weights), k, z, alpha
    )
    run_stats = (
        guesses[0].radius,
        guesses[-1].radius,
        len(guesses),
        final_cover.uncovered,
    )
    actual = [
        (rank, center_id, *run_stats)
        for rank, center_id in enumerate(final_cover.picks)
    ]
    assert actual == brute_force.solve_k_center(points, weights, k, z, alpha)


@hypothesis_settings
@given(point_set_strategy(9), st.integers(1, 3))
def test_farthest_first_traversal_is_within_twice_the_optimum(points, k):
    traversal = greedy.farthest_first_traversal(to_axes_array(points), k)
    assert traversal.picks.tolist() == [
        center_id for center_id, _ in brute_force.traversal(points, k)
    ]
    assert (
        math.sqrt(traversal.squares.max())
        <= 2 * brute_force.optimal_objective(points, k, 0) + 1e-9
    )


@hypothesis_settings
@given(point_set_strategy(9), st.integers(1, 3), st.integers(0, 3))
def test_min_radius_cover_is_within_approximation_factor(points, k, z):
    _, center_ids = greedy.find_min_radius_cover(
        to_axes_array(points), np.ones(len(points)), k, z, 0.0
    )
    objective = brute_force.objective(
        points, {center_id: points[center_id] for center_id in center_ids}, z
    )
    assert objective <= 3 * 1.1 * brute_force.optimal_objective(points, k, z)
