"""Tests for the physical plan properties that the queries need in order to scale."""

import re
from types import SimpleNamespace

import pytest

from ballspark.checkpoints import get_checkpoint_dir
from ballspark.operators.centers import center_distances
from ballspark.operators.evaluation import center_removal_impact
from ballspark.plans.clustering import run_coreset_report
from ballspark.plans.retail import run_retail_report
from ballspark.queries.catalog import all_queries
from ballspark.sources.outputs import SnapshotTable
from tests.helpers import (
    assert_rows_equal,
    make_centers_df,
    make_lines_df,
    with_row_counter,
    make_collinear_points,
    make_points_df,
)

# The JVM does not JIT-compile methods above this size, which makes them many times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(name, mode="simple"):
        query_df = all_queries()[name](spark, f"{data_dir}/sf0.001")
        if mode == "codegen":
            query_df.collect()
        query_df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("product_customer_pairs", "formatted")
    assert (
        "EqualTo(country,Ostrevia)" in plan_text
        and "GreaterThan(quantity,0)" in plan_text
    )
    assert "description" not in plan_text


@pytest.mark.parametrize(
    "name",
    ["assign_nearest", "center_distances", "uncovered_points", "ball_membership"],
)
def test_small_center_sets_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Join|Python|Arrow", plan(name))


@pytest.mark.parametrize("name", ["uncovered_points", "cluster_radii"])
def test_inlined_distance_expressions_stay_below_jit_limit(plan, name):
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(name, "codegen"))))
        < JIT_LIMIT_BYTES
    )


@pytest.mark.parametrize("name", ["top_products", "farthest_outliers"])
def test_top_n_avoids_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and not re.search(
        "rangepartitioning|SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    "name",
    ["ball_weights", "nearest_neighbors", "shared_buyer_products", "center_weights"],
)
def test_joins_avoid_cartesian_products(plan, name):
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan(name))


def test_retail_report_and_quarantine_share_one_scan(spark, tmp_path):
    # Synthetic retail export.
    lines_df, rows_read = with_row_counter(
        make_lines_df(spark, {"a": ["", "1,A,x,1,d,1,10,N", "", "oops"]})
    )
    assert_rows_equal(
        run_retail_report(lines_df, str(tmp_path), 1), [(1, "A", 1, 4, 3, 1)]
    )
    assert_rows_equal(
        SnapshotTable(spark, tmp_path / "quarantine").read().select("line"),
        [("",), ("",), ("oops",)],
    )
    assert rows_read.value == 4


def test_coreset_report_scans_input_once_and_writes_centers(spark, tmp_path):
    lines_df, rows_read = with_row_counter(
        make_lines_df(spark, {"a": ["x", "0", "1", "50", "51", "1,2"]})
    )
    report = run_coreset_report(
        lines_df, str(tmp_path), k=2, z=0, shards=2, seed=5
    ).first()
    assert SnapshotTable(spark, tmp_path / "centers").read().count() == report.n_centers
    assert (report.n_points, rows_read.value) == (4, 6)


def test_large_center_sets_scan_points_once_per_query(spark):
    points_df, rows_read = with_row_counter(
        make_points_df(spark, make_collinear_points(0.25, 1100))
    )
    centers_df = make_centers_df(spark, make_collinear_points(*range(1200)))
    expected = [
        (i, rank, abs(x - rank))
        for i, x in enumerate([0.25, 1100.0])
        for rank in range(1200)
    ]
    assert_rows_equal(center_distances(points_df, centers_df), expected)
    assert_rows_equal(
        center_removal_impact(points_df, centers_df, 0).filter("n_moved > 0"),
        [(0, 1, 0.5, 0.75), (1100, 1, 1.0, 1.0)],
    )
    assert rows_read.value == 4


def test_missing_checkpoint_dir_raises_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
