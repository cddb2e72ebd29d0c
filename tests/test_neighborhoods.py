"""Tests comparing spatial joins and the operators built on them with brute force."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from ballspark.operators import components, neighborhoods, nets, similarity, tiles
from ballspark.operators.centers import assign_nearest
from ballspark.operators.partitioning import create_local_table
from ballspark.operators.points import collapse_locations
from ballspark.queries.inputs import feature_vectors
from tests import brute_force
from tests.conftest import override_limits
from tests.helpers import (
    assert_rows_equal,
    make_blobs,
    make_centers_df,
    with_row_counter,
    make_collinear_points,
    make_points_df,
    collect_rows,
    make_random_weights,
)

POINTS = make_blobs(2, 400)
WEIGHTS = make_random_weights(2, POINTS)


def weight_within_radius(center, radius):
    return (
        sum(
            WEIGHTS[i] for i in brute_force.points_within_radius(POINTS, center, radius)
        )
        + 0.0
    )


@pytest.mark.parametrize("radius", [0, 5, 2500])
def test_ball_weights(spark, either_route, radius):
    sites = {**make_blobs(2, 90), 10_000: (1e7, 1e7)}
    expected = [
        (
            i,
            len(brute_force.points_within_radius(POINTS, site, radius)),
            weight_within_radius(site, radius),
        )
        for i, site in sites.items()
    ]
    assert_rows_equal(
        neighborhoods.ball_weights(
            make_points_df(spark, sites), make_points_df(spark, POINTS, WEIGHTS), radius
        ),
        expected,
    )


def test_ball_weights_when_balls_contain_whole_tiles(spark):
    grid = dict(enumerate(itertools.product(map(float, range(24)), repeat=2)))
    counts = {
        i: len(brute_force.points_within_radius(grid, coords, 25))
        for i, coords in grid.items()
    }
    with override_limits(spark, tile_rows=10, task_rows=6, scanned_balls=10):
        actual_df = neighborhoods.ball_weights(
            make_points_df(spark, grid).filter("point_id % 12 = 0"),
            make_points_df(spark, grid),
            25,
        )
        assert_rows_equal(
            actual_df,
            [(i, count, float(count)) for i, count in counts.items() if i % 12 == 0],
        )


def test_isolated_points(spark, either_route):
    neighbor_counts = [
        (i, len(brute_force.points_within_radius(POINTS, coords, 2)) - 1)
        for i, coords in POINTS.items()
    ]
    assert_rows_equal(
        neighborhoods.isolated_points(make_points_df(spark, POINTS), 2, 3),
        [row for row in neighbor_counts if row[1] < 3],
    )


@pytest.mark.parametrize("dimension", [1, 6])
def test_nearest_neighbors(spark, either_route, dimension):
    points = make_blobs(3, 300, dimension)
    expected = [
        (
            i,
            *reversed(
                brute_force.nearest(
                    coords, {j: other for j, other in points.items() if other != coords}
                )
            ),
        )
        for i, coords in points.items()
    ]
    assert_rows_equal(
        neighborhoods.nearest_neighbors(make_points_df(spark, points)), expected
    )


def test_single_location_has_no_neighbor(spark):
    assert_rows_equal(
        neighborhoods.nearest_neighbors(
            make_points_df(spark, make_collinear_points(4, 4))
        ),
        [(0, None, None), (1, None, None)],
    )


def test_empty_tables(spark):
    empty_df = make_points_df(spark, {})
    single_point_df = make_points_df(spark, make_collinear_points(1))
    assert_rows_equal(
        neighborhoods.ball_weights(single_point_df, empty_df, 1), [(0, 0, 0.0)]
    )
    assert neighborhoods.ball_weights(empty_df, single_point_df, 1).isEmpty()
    assert neighborhoods.nearest_neighbors(empty_df).isEmpty()
    assert neighborhoods.isolated_points(empty_df, 1, 1).isEmpty()
    assert neighborhoods.approx_ball_weights(empty_df, 1).isEmpty()
    assert components.radius_components(empty_df, 1).isEmpty()
    assert nets.radius_net(empty_df, 1).isEmpty()
    assert similarity.approx_nearest_vectors(empty_df).isEmpty()


def test_approx_ball_weights_are_bounded_by_inner_and_outer_balls(spark, either_route):
    estimates = dict(
        collect_rows(
            neighborhoods.approx_ball_weights(
                make_points_df(spark, POINTS, WEIGHTS), 20, 0.2
            )
        )
    )
    assert estimates.keys() == POINTS.keys()
    assert all(
        weight_within_radius(coords, 16)
        <= estimates[i]
        <= weight_within_radius(coords, 24)
        for i, coords in POINTS.items()
    )


def test_radius_components_connect_a_long_chain(spark, either_route):
    ids = random.Random(4).sample(range(5000, 6000), 300)
    points = POINTS | {i: (3.0 * step - 400, 4.0 * step) for step, i in enumerate(ids)}
    assert_rows_equal(
        components.radius_components(make_points_df(spark, points), 5),
        brute_force.components(points, 5),
    )


@pytest.mark.parametrize("gap", [5, 5.25], ids=["touching", "apart"])
def test_dense_clusters_are_connected_through_unsampled_points(spark, monkeypatch, gap):
    monkeypatch.setattr(tiles, "FEWEST_SAMPLES", 1)
    monkeypatch.setattr(tiles, "SAMPLES_PER_TILE", 3)
    cluster = [(x / 4, y / 4) for x in range(-14, 0) for y in range(-7, 7)]
    mirrored = [(2 + gap - x, y) for x, y in cluster[40:]]
    points = dict(
        enumerate(
            [
                *cluster,
                *mirrored,
                (1.0, 0.0),
                (1.0 + gap, 0.0),
                (-8.5, 0.0),
                (-13.5, 0.0),
                (99.0, 0.0),
                cluster[0],
            ]
        )
    )
    with override_limits(spark, tile_rows=25):
        assert_rows_equal(
            components.radius_components(make_points_df(spark, points), 5),
            brute_force.components(points, 5),
        )


def test_graph_exceeding_task_row_limit_is_contracted(spark, tiny_limits):
    path = [(n, n + 1) for n in range(90)]
    star = [(1000, n) for n in range(1001, 1060)]
    edges_df = create_local_table(
        spark, [*path, *star, (-5, -6), (-6, -5), (7, 7)], "a long, b long"
    )
    nodes_by_label = defaultdict(list)
    for node, label in sorted(collect_rows(components.connected_components(edges_df))):
        nodes_by_label[label].append(node)
    assert sorted(nodes_by_label.values()) == [
        [-6, -5],
        list(range(91)),
        list(range(1000, 1060)),
    ]


@pytest.mark.parametrize(
    ("radius", "limits"),
    [(3, {}), (3, {"tile_rows": 60}), (15, {"tile_rows": 40, "task_rows": 30})],
)
def test_radius_net_separates_centers_and_covers_points(spark, radius, limits):
    with override_limits(spark, **limits):
        rows = collect_rows(nets.radius_net(make_points_df(spark, POINTS), radius))
    centers = {center_id: POINTS[center_id] for _, center_id, _ in rows}
    assert_rows_equal(rows, brute_force.assign_points(POINTS, centers))
    assert max(distance for _, _, distance in rows) <= radius
    assert all(
        brute_force.distance(a, b) > radius
        for a, b in itertools.combinations(centers.values(), 2)
    )


@pytest.mark.parametrize("broadcast_pivots", [4096, 8], ids=["one level", "two levels"])
def test_approx_neighbors_are_within_tolerance_for_most_points(
    spark, monkeypatch, broadcast_pivots
):
    monkeypatch.setattr(similarity, "LARGEST_CELL", 24)
    monkeypatch.setattr(similarity, "BROADCAST_PIVOTS", broadcast_pivots)
    rng = np.random.default_rng(5)
    vectors = (
        rng.normal(size=(1500, 20))
        + 6 * rng.normal(size=(5, 20))[rng.integers(5, size=1500)]
    )
    vectors[:200] = vectors[0]
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    rows = sorted(
        collect_rows(
            similarity.approx_nearest_vectors(
                make_points_df(spark, dict(enumerate(vectors.tolist())))
            )
        )
    )
    assert [point for point, _, _ in rows] == list(range(1500))
    assert [distance for _, _, distance in rows] == pytest.approx(
        [distances[point, neighbor] for point, neighbor, _ in rows]
    )
    assert (
        np.mean(
            [distance <= 1.1 * distances[point].min() for point, _, distance in rows]
        )
        >= 0.93
    )


def test_approx_neighbors_on_tiny_tables(spark):
    assert_rows_equal(
        similarity.approx_nearest_vectors(
            make_points_df(spark, make_collinear_points(1))
        ),
        [(0, None, None)],
    )
    assert_rows_equal(
        similarity.approx_nearest_vectors(
            make_points_df(spark, make_collinear_points(1, 1))
        ),
        [(0, 1, 0.0), (1, 0, 0.0)],
    )


def test_each_location_is_tiled_once_and_searched_once(spark, monkeypatch):
    points, row_counters = make_blobs(5, 300), {}

    def count_input_rows(name, func):
        def wrapper(df, *args, **kwargs):
            df, row_counters[name] = with_row_counter(df)
            return func(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        tiles, "_with_tile", count_input_rows("tiled", tiles._with_tile)
    )
    monkeypatch.setattr(
        neighborhoods,
        "nearest_members",
        count_input_rows("neighbors", tiles.nearest_members),
    )
    monkeypatch.setattr(
        tiles, "nearest_members", count_input_rows("sites", tiles.nearest_members)
    )
    assert (
        len(neighborhoods.nearest_neighbors(make_points_df(spark, points)).collect())
        == 300
    )
    assert (
        row_counters["tiled"].value
        == row_counters["neighbors"].value
        == len(set(points.values()))
        < 210
    )

    sites = dict(enumerate(make_blobs(5, 60).values()))
    with override_limits(spark, broadcast_rows=10, task_rows=50):
        assigned_df = assign_nearest(
            make_points_df(spark, points), make_centers_df(spark, sites)
        )
        assert_rows_equal(assigned_df, brute_force.assign_points(points, sites))
    assert row_counters["sites"].value == len(set(points.values()))


def test_positive_and_negative_zero_are_the_same_location(spark, either_route):
    actual_df = neighborhoods.nearest_neighbors(
        make_points_df(spark, make_collinear_points(-0.0, 0.0, 2, -0.0))
    )
    assert_rows_equal(actual_df, [(0, 2, 2.0), (1, 2, 2.0), (2, 0, 2.0), (3, 2, 2.0)])


def test_approx_fifth_neighbor_distance_is_exact_for_90_percent_of_readings(
    spark, data_dir
):
    locations_df = collapse_locations(
        feature_vectors(spark, f"{data_dir}/sf0.1")
    ).checkpoint()
    ids, coords = map(
        np.array, zip(*locations_df.select("point_id", "coords").collect(), strict=True)
    )
    approx_distances = dict(
        collect_rows(
            similarity.approx_neighbor_distances(locations_df, len(ids), 5).drop(
                "coords"
            )
        )
    )
    sample_indices = np.flatnonzero(ids % 20 == 0)
    exact_distances = [
        np.partition(np.linalg.norm(coords - coords[i], axis=1), 5)[5]
        for i in sample_indices
    ]
    ratios = (
        np.array([approx_distances[ids[i]] for i in sample_indices]) / exact_distances
    )
    assert ratios.min() > 1 - 1e-9 and np.isclose(ratios, 1).mean() >= 0.9


@pytest.mark.parametrize(
    ("limits", "broadcasts", "stores_answers"),
    [
        ({}, True, False),
        ({"broadcast_rows": 10}, False, False),
        ({"task_rows": 50}, True, True),
    ],
    ids=["few copies", "many copies", "crowded location"],
)
def test_join_strategy_depends_on_duplicate_count_and_skew(
    spark, limits, broadcasts, stores_answers
):
    points = make_blobs(6, 300) | {-900: (0.0, -0.0), -901: (-0.0, 0.0)}
    with override_limits(spark, **limits):
        actual_df = neighborhoods.nearest_neighbors(make_points_df(spark, points))
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan, "FlatMapCoGroupsInArrow" not in plan) == (
        broadcasts,
        stores_answers,
    )
    expected = [
        (
            i,
            *reversed(
                brute_force.nearest(
                    coords, {j: other for j, other in points.items() if other != coords}
                )
            ),
        )
        for i, coords in points.items()
    ]
    assert_rows_equal(actual_df, expected)
