"""Tests that the many-outliers solver stops as soon as its 6-approximation bound is proven."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballspark.kernels.greedy import RadiusGuess
from ballspark.operators import cover
from ballspark.operators.coresets import kcenter_outlier_share
from ballspark.operators.points import collapse_locations
from tests import brute_force
from tests.helpers import make_collinear_points, make_points_df

TWO_CLUSTERS_WITH_OUTLIERS = make_collinear_points(
    *range(0, 40, 2), *range(500, 540, 2), 3000, -7000
)


def optimal_objective(points, k, z):
    center_sets = combinations(points.values(), min(k, len(points)))
    return min(
        brute_force.objective(points, dict(enumerate(centers)), z)
        for centers in center_sets
    )


@pytest.fixture
def radii_run(monkeypatch):
    radii = []
    original_cover_within = cover.cover_within

    def cover_within_spy(locations, count, k, z, guess, cells):
        radii.append(guess.radius)
        return original_cover_within(locations, count, k, z, guess, cells)

    monkeypatch.setattr(cover, "cover_within", cover_within_spy)
    return radii


def test_stops_after_one_radius_when_cells_prove_approximation_factor(spark, radii_run):
    centers = kcenter_outlier_share(
        make_points_df(spark, TWO_CLUSTERS_WITH_OUTLIERS), 2, 2
    ).collect()
    objective = brute_force.objective(
        TWO_CLUSTERS_WITH_OUTLIERS, {row.point_id: row.coords for row in centers}, 2
    )
    (radius,) = radii_run
    assert (
        objective
        <= 3 * radius
        < 6 * optimal_objective(TWO_CLUSTERS_WITH_OUTLIERS, 2, 2)
    )


def test_search_continues_when_initial_radius_is_far_above_optimum(spark, radii_run):
    locations_df = collapse_locations(
        make_points_df(spark, TWO_CLUSTERS_WITH_OUTLIERS)
    ).checkpoint()
    cover.find_tightest_cover(
        locations_df,
        len(TWO_CLUSTERS_WITH_OUTLIERS),
        2,
        2,
        0.0,
        1,
        start=1024,
        stop_at_optimum=True,
    )
    assert radii_run[0] == 1024 and min(radii_run) < 2 * optimal_objective(
        TWO_CLUSTERS_WITH_OUTLIERS, 2, 2
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=9),
    st.integers(1, 3),
    st.integers(0, 3),
)
def test_cells_never_rule_out_the_optimal_radius(positions, k, z):
    points = make_collinear_points(*positions)
    cells = cover.HeavyCells(
        np.array(list(points.values())).T,
        np.ones(len(points)),
        spread=0.0,
        complete=True,
    )
    assert not cells.rule_out(
        RadiusGuess(optimal_objective(points, k, z) / 3, 0.0), k, z
    )
