"""Tests for the nearest-member search used for billions of points, which searches each point's own tile first."""

from collections import Counter
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ballspark.kernels.boxes import KDTree
from ballspark.kernels.distances import pairwise_squared_distances
from ballspark.limits import Limits, get_shuffle_partitions
from ballspark.operators import tiles
from ballspark.operators.centers import assign_nearest, with_nearest
from ballspark.operators.cogroup import TiledRows
from ballspark.operators.neighborhoods import nearest_neighbors
from ballspark.operators.partitioning import create_local_table
from tests import brute_force
from tests.conftest import override_limits
from tests.helpers import (
    assert_rows_equal,
    make_blobs,
    make_centers_df,
    make_points_df,
    collect_rows,
    run_and_measure_shuffle_bytes,
)

# Every point has up to four equidistant neighbors, and tile boundaries pass through whole rows of points.
LATTICE = {(37 * i) % 400: (float(i % 20), float(i // 20)) for i in range(400)}


@pytest.fixture
def visits(monkeypatch):
    """Reduce the tiling sample size and record the number of probe rows in each search pass."""
    probe_counts, original_meet = [], TiledRows.meet

    def meet_spy(self, df, *args):
        probe_counts.append(df.count())
        return original_meet(self, df, *args)

    monkeypatch.setattr(tiles, "FEWEST_SAMPLES", 1)
    monkeypatch.setattr(tiles, "SAMPLES_PER_TILE", 2)
    monkeypatch.setattr(TiledRows, "meet", meet_spy)
    return probe_counts


@pytest.mark.parametrize(
    "points", [LATTICE, make_blobs(8, 300, 3)], ids=["lattice", "blobs"]
)
def test_finds_neighbors_and_breaks_ties_across_tile_boundaries(
    spark, visits, tiny_limits, points
):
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
    assert_rows_equal(nearest_neighbors(make_points_df(spark, points)), expected)
    assert len(visits) == 2


def test_assigns_points_whose_tile_has_no_sites(spark, visits, tiny_limits):
    sites = dict(enumerate((float(x), y / 100) for x in (0, 500) for y in range(60)))
    points = make_blobs(9, 200) | {5000: (250.0, 0.0), 5001: (-1e7, 1e7)}
    assigned_df = assign_nearest(
        make_points_df(spark, points), make_centers_df(spark, sites)
    )
    assert_rows_equal(assigned_df, brute_force.assign_points(points, sites))
    assert len(visits) == 2


def test_searching_own_tile_first_avoids_most_probes(spark, visits, monkeypatch):
    coords_expr = (
        "array(double(hash(id, 1)), double(hash(id, 2)), double(hash(id, 3))) AS coords"
    )
    points_df = spark.range(40_000).selectExpr("id AS point_id", coords_expr)
    with override_limits(spark, tile_rows=800, broadcast_rows=64):
        two_pass_result = nearest_neighbors(points_df).toArrow().sort_by("point_id")
        monkeypatch.setattr(tiles, "DENSE_SAMPLES", 0)
        assert (
            nearest_neighbors(points_df).toArrow().sort_by("point_id")
            == two_pass_result
        )
    own_tile_probes, cross_tile_probes, single_pass_probes = visits
    assert own_tile_probes == 40_000 and cross_tile_probes < single_pass_probes / 4


def test_assignment_to_many_sites_shuffles_points_about_once(spark, tmp_path):
    coords_expr = "array(double(hash(id, 1)), double(hash(id, 2))) AS coords"
    points_df = spark.range(100_000).selectExpr("id AS point_id", coords_expr)
    sites_df = spark.range(-4000, 0).selectExpr("id AS site_id", coords_expr)

    def run_assignment():
        return (
            assign_nearest(points_df, sites_df, "site_id").toArrow().sort_by("point_id")
        )

    expected = run_assignment()
    _, baseline_bytes = run_and_measure_shuffle_bytes(
        spark, lambda: points_df.repartition("point_id").toArrow(), tmp_path
    )
    with override_limits(spark, broadcast_rows=1000):
        actual, shuffle_bytes = run_and_measure_shuffle_bytes(
            spark, run_assignment, tmp_path
        )
    assert actual.to_pydict() == expected.to_pydict()
    assert shuffle_bytes < 2 * baseline_bytes


def test_hot_tile_sites_are_not_reshuffled_per_salt_bucket(spark, tmp_path):
    coords_expr = "array(double(hash(id, 1)), double(hash(id, 2))) AS coords"
    points_df = spark.range(200_000).selectExpr("id AS point_id", coords_expr)
    sites_df = spark.range(-4000, 0).selectExpr("id AS site_id", coords_expr)

    def run_assignment():
        return (
            assign_nearest(points_df, sites_df, "site_id").toArrow().sort_by("point_id")
        )

    expected = run_assignment()
    _, baseline_bytes = run_and_measure_shuffle_bytes(
        spark, lambda: points_df.repartition("point_id").toArrow(), tmp_path
    )
    with override_limits(spark, broadcast_rows=1000, tile_rows=1200):
        actual, shuffle_bytes = run_and_measure_shuffle_bytes(
            spark, run_assignment, tmp_path
        )
    assert actual.to_pydict() == expected.to_pydict()
    assert shuffle_bytes < 1.35 * baseline_bytes


@pytest.mark.parametrize("outer", [False, True])
@pytest.mark.parametrize(
    "max_tiles", [2, 100], ids=["crowded tiles listed", "all tiles listed"]
)
def test_salting_with_shared_members_balances_hot_tile(spark, max_tiles, outer):
    members_df = spark.range(40).selectExpr("39 - id AS point_id", "id % 4 AS tile")
    probes_df = spark.range(6000).selectExpr(
        "int(id) AS point_id", "if(id < 500, id % 5, 1) AS tile"
    )

    def attach_member_ids(probes, member_ids):
        return pa.table(
            {
                "point_id": probes["point_id"],
                "seen": pa.array([member_ids] * probes.num_rows, pa.list_(pa.int64())),
            }
        )

    tiled_members = TiledRows(
        members_df, 40, Limits(task_rows=100, tile_rows=50, max_tiles=max_tiles)
    )
    result_df = tiled_members.meet(
        probes_df,
        6000,
        attach_member_ids,
        "point_id int, seen array<long>",
        outer,
        lambda members: members[0].to_pylist(),
    )
    actual = collect_rows(result_df.select("*", F.spark_partition_id()))
    expected = [
        (i, [j for j in range(40) if (39 - j) % 4 == tile])
        for i, tile in collect_rows(probes_df)
    ]
    assert_rows_equal(
        [row[:2] for row in actual], [row for row in expected if outer or row[1]]
    )
    partition_sizes = Counter(partition_id for _, _, partition_id in actual)
    assert max(partition_sizes.values()) < 1.2 * len(actual) / get_shuffle_partitions(
        probes_df
    )


@pytest.mark.parametrize(
    ("depth", "in_python"), [(0, False), (5, False), (14, False), (15, True)]
)
def test_tile_lookup_uses_python_only_for_deep_trees(spark, capsys, depth, in_python):
    edge_cases = [(-0.0, 0.0), (0.1 + 0.2, 0.3), (0.3, 5e-324), (-1e150, 1e150)]
    points = LATTICE | dict(enumerate(edge_cases * 3, 1000))
    axes = np.array(list(points.values())).T
    splits = KDTree(axes, depth).splits
    tiled_df = tiles._with_tile(make_points_df(spark, points), splits).filter(
        "tile IS NOT NULL"
    )
    assert_rows_equal(
        tiled_df.drop("coords"), zip(points, splits.leaf_of(axes).tolist(), strict=True)
    )
    tiled_df.explain()
    assert ("Python" in capsys.readouterr().out) == in_python


@pytest.mark.parametrize("coords", [None, [], [None, None]])
def test_missing_coordinates_raise_instead_of_dropping_the_row(spark, coords):
    splits = KDTree(np.array(list(LATTICE.values())).T, 3).splits
    with pytest.raises(PySparkException):
        tiles._with_tile(
            make_points_df(spark, LATTICE | {1000: coords}), splits
        ).collect()


def test_overlapping_tiles_leave_few_probes_for_second_pass(spark, visits):
    coords_expr = (
        "array(double(hash(id, 1)), double(hash(id, 2)), double(hash(id, 3))) AS coords"
    )
    points_df = spark.range(50_000).selectExpr("id AS point_id", coords_expr)
    sites_df = spark.range(-40_000, 0).selectExpr("id AS site_id", coords_expr)
    expected = (
        assign_nearest(points_df, sites_df, "site_id").toArrow().sort_by("point_id")
    )
    with override_limits(spark, broadcast_rows=1000, tile_rows=6000):
        actual = (
            assign_nearest(points_df, sites_df, "site_id").toArrow().sort_by("point_id")
        )
    assert actual.to_pydict() == expected.to_pydict()
    own_tile_probes, cross_tile_probes = visits
    assert own_tile_probes == 50_000 and cross_tile_probes < own_tile_probes / 50


@pytest.mark.parametrize(
    "task_rows",
    [1000, 150, 50],
    ids=["whole tiles", "sub-tiles", "tiles beyond a task"],
)
def test_finds_sites_and_breaks_ties_across_tile_boundaries(spark, task_rows):
    sites = {(37 * i) % 576: (float(i % 24), float(i // 24)) for i in range(576)}
    half_step_grid = {i: (i % 49 / 2 - 0.5, i // 49 / 2 - 0.5) for i in range(49 * 49)}
    points = (
        half_step_grid
        | dict.fromkeys(range(-200, 0), (11.5, 11.5))
        | {5000: (-1e7, 1e7)}
    )
    with override_limits(spark, broadcast_rows=8, tile_rows=150, task_rows=task_rows):
        assigned_df = assign_nearest(
            make_points_df(spark, points), make_centers_df(spark, sites)
        )
        assert_rows_equal(assigned_df, brute_force.assign_points(points, sites))


def test_tiles_at_task_row_limit_do_not_overlap(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MOST_SUB_TILES", 1)
    points = {i: (i % 41 / 2 - 0.5, i // 41 / 2 - 0.5) for i in range(41 * 41)}
    with override_limits(spark, broadcast_rows=8, tile_rows=150):
        tiling = tiles.Tiling.of(make_points_df(spark, LATTICE))
        with override_limits(spark, task_rows=int(tiling.sizes.max())):
            assigned_df = assign_nearest(
                make_points_df(spark, points), make_centers_df(spark, LATTICE)
            )
            assert_rows_equal(assigned_df, brute_force.assign_points(points, LATTICE))


@pytest.mark.parametrize("count", [0, 120])
def test_tiled_search_matches_broadcast_on_edge_cases_and_extra_columns(spark, count):
    rows = [
        (
            i % 50 or None,
            [i % 40 / 2, i // 7 / 1],
            [None, "", "é"][i % 3],
            date(2024, 1, 1) if i % 2 else None,
            [i],
        )
        for i in range(count)
    ]
    schema = "point_id int, coords array<double>, tile string, part date, squared array<long>"
    points_df = create_local_table(spark, rows + rows[:9], schema)
    sites_df = make_centers_df(spark, LATTICE)
    expected_df = with_nearest(points_df, sites_df)
    with override_limits(spark, broadcast_rows=8, tile_rows=100):
        actual_df = with_nearest(points_df, sites_df)
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows_equal(actual_df, expected_df)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-5, 5), st.floats(-1e6, 1e6)), min_size=1, max_size=40
    ),
    st.integers(0, 4),
)
def test_clearance_is_lower_bound_on_distance_to_other_leaves(points, depth):
    axes = np.array(points, dtype=np.float64).T
    splits = KDTree(axes, depth).splits
    in_different_leaf = np.not_equal.outer(splits.leaf_of(axes), splits.leaf_of(axes))
    assert (pairwise_squared_distances(axes, axes) >= splits.clearance(axes)[:, None])[
        in_different_leaf
    ].all()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-5, 5), st.floats(-1e6, 1e6)), min_size=1, max_size=60
    ),
    st.integers(0, 4),
)
def test_overlapping_leaf_contains_each_point_within_clearance_once(points, depth):
    axes = np.array(points, dtype=np.float64).T
    splits = KDTree(axes[:, ::2], depth).splits
    margins = splits.margins(axes[:, ::2], len(points))
    membership_counts = np.zeros((len(points), 1 << depth))
    np.add.at(membership_counts, splits.leaves_holding(axes, margins), 1)
    outside_leaf = membership_counts[:, splits.leaf_of(axes)].T == 0
    assert membership_counts.max() == 1 and not outside_leaf.diagonal().any()
    assert (
        pairwise_squared_distances(axes, axes)
        >= splits.clearance(axes, margins)[:, None]
    )[outside_leaf].all()
