"""Test that jobs return the same result when shuffle output is lost mid-run and must be recomputed."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from ballspark.operators.kcenter import kcenter_outliers_by
from ballspark.queries import files, neighborhoods, retail
from tests.conftest import override_limits
from tests.helpers import assert_recovers_from_shuffle_loss, make_blobs, make_points_df

QUERIES = [
    retail.popularity_listing,
    files.coreset_report,
    neighborhoods.nearest_neighbors,
    neighborhoods.densest_ball,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_recovers_from_shuffle_loss(spark, data_dir, query, tmp_path):
    with override_limits(spark, task_rows=500, tile_rows=200):
        assert_recovers_from_shuffle_loss(
            spark, partial(query, spark, f"{data_dir}/sf0.001"), tmp_path
        )


def test_solver_on_tiled_groups_recovers_from_shuffle_loss(spark, tmp_path):
    points_df = make_points_df(spark, make_blobs(0, 200)).withColumn(
        "name", F.col("point_id") % 2
    )
    with override_limits(spark, solver_rows=10):
        assert_recovers_from_shuffle_loss(
            spark, partial(kcenter_outliers_by, points_df, ["name"], 1, 1), tmp_path
        )
