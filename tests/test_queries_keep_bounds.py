"""Test that approximate and non-deterministic queries stay within their error bounds on the standard tables."""

import math

import duckdb
import numpy as np
import pytest

from ballspark.kernels import greedy
from ballspark.queries import sql_parts
from ballspark.queries.catalog import all_queries
from ballspark.queries.retail import PRODUCT_POPULARITY_SQL
from ballspark.sources.tables import SCHEMAS, get_table_path
from tests import brute_force


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture
def ask(spark, folder):
    """Yield a helper that runs a query and registers its output in DuckDB as ``result``.

    The helper returns a function that executes SQL with the given CTEs and fetches the first row.
    """
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(get_table_path(folder, table)).create_view(table)

        def run_query(query_name, *ctes):
            connection.register(
                "result", all_queries()[query_name](spark, folder).toArrow()
            )
            return lambda statement: connection.sql(
                f"WITH RECURSIVE {', '.join(ctes)} {statement}"
            ).fetchall()[0]

        yield run_query


def build_lower_bound_sql(num_centers):
    """Build CTEs for a lower bound on the optimal radius with ``num_centers`` centers.

    The bound is half the distance to the next point of a farthest-first traversal.
    """
    traversal_cte = sql_parts.build_farthest_first_cte(
        "picks", "SELECT *, 0 AS grp, 1 AS weight FROM p", num_centers
    )
    return (
        f"{traversal_cte}, bound AS (SELECT max(radius) / 2 AS least_radius FROM picks)"
    )


def test_approx_popularity_within_tolerance(ask):
    exact_cte = f"exact AS ({PRODUCT_POPULARITY_SQL})"
    exceeds_tolerance = (
        "abs(popularity_estimate - popularity) > greatest(1, 0.05 * popularity)"
    )
    fetch_popularity_row = ask("approx_product_popularity", exact_cte)
    mismatch_count_sql = f"SELECT count(*) FROM result FULL JOIN exact USING (product_id) WHERE ({exceeds_tolerance}) IS NOT false"
    assert fetch_popularity_row(mismatch_count_sql) == (0,)
    fetch_top_products_row = ask("approx_top_products", exact_cte)
    num_ranked, min_ranked_popularity, max_unranked_popularity = fetch_top_products_row(
        "SELECT count(rank), min(popularity) FILTER (rank > 0), max(popularity) FILTER (rank IS NULL) "
        "FROM exact LEFT JOIN result USING (product_id)"
    )
    assert num_ranked == 20 and max_unranked_popularity <= 1.05 * min_ranked_popularity


def test_approx_objective_within_tolerance(ask):
    fetch_row = ask(
        "approx_objective",
        sql_parts.POINTS_CTE,
        sql_parts.ALL_CENTERS_CTE,
        sql_parts.ASSIGNMENTS_CTE,
    )
    row_count, all_within_tolerance = fetch_row(
        """SELECT count(*), bool_and(close) FROM (
            SELECT z = count(*) * outliers_per_mille // 1000
                   AND count(*) FILTER (distance > objective_estimate) <= z + 2
                   AND count(*) FILTER (distance >= objective_estimate) >= z - 1 AS close
            FROM result JOIN nearest USING (set_name) GROUP BY set_name, outliers_per_mille, z, objective_estimate
        )"""
    )
    assert row_count == 30 and all_within_tolerance


def test_approx_ball_weights_within_bounds(ask):
    fetch_row = ask("approx_ball_weights", sql_parts.WEIGHTED_POINTS_CTE)
    assert (
        fetch_row(
            """SELECT bool_and(coalesce(ball_weight_estimate BETWEEN least AND most, false)) FROM result FULL JOIN (
            SELECT a.point_id, sum(b.weight) FILTER (list_distance(a.coords, b.coords) <= 900) AS least,
                   sum(b.weight) AS most
            FROM p a, p b WHERE list_distance(a.coords, b.coords) <= 1100 GROUP BY a.point_id
        ) USING (point_id)"""
        )
        == (True,)
    )


def test_approx_nearest_neighbor_recall(ask):
    fetch_row = ask(
        "approx_nearest_vector",
        sql_parts.build_valid_points_cte("v", "feature_vectors", dimension=24),
    )
    (recall,) = fetch_row(
        """SELECT avg(coalesce(distance <= 1.1 * least, false)::INT) FROM result FULL JOIN (
            SELECT a.vector_id, min(list_distance(a.coords, b.coords)) AS least
            FROM v a, v b WHERE a.vector_id <> b.vector_id GROUP BY a.vector_id
        ) USING (vector_id)"""
    )
    assert recall >= 0.93


def test_radius_net_covers_points_with_separated_centers(ask):
    fetch_row = ask(
        "radius_net",
        sql_parts.POINTS_CTE,
        "net AS MATERIALIZED (FROM p WHERE point_id IN (SELECT center_id FROM result))",
    )
    assert fetch_row(
        "SELECT max(distance) <= 200, count(*) = (SELECT count(*) FROM p) FROM result"
    ) == (True, True)
    (min_center_distance,) = fetch_row(
        "SELECT min(list_distance(a.coords, b.coords)) FROM net a, net b WHERE a.point_id < b.point_id"
    )
    assert min_center_distance > 200


def test_cluster_and_label_points_within_approximation_factor(ask):
    fetch_row = ask(
        "cluster_and_label_points", sql_parts.POINTS_CTE, build_lower_bound_sql(8 + 40)
    )
    num_centers, num_outliers, ratio = fetch_row(
        "SELECT count(DISTINCT center_id), count_if(is_outlier), max(distance / least_radius) FILTER (NOT is_outlier) "
        "FROM result, bound"
    )
    assert num_centers <= 8 and num_outliers == 40 and ratio <= 24


def test_stream_kcenter_within_approximation_factor(ask):
    fetch_row = ask(
        "stream_kcenter_outliers", sql_parts.POINTS_CTE, build_lower_bound_sql(8 + 40)
    )
    (ratio,) = fetch_row(
        "SELECT min(list_distance(coords, [x1, x2, x3]) / least_radius) AS ratio FROM p, result, bound "
        "GROUP BY p.point_id ORDER BY ratio DESC OFFSET 40"
    )
    assert ratio <= 24


def test_outlier_fraction_objective_is_exact_and_within_approximation_factor(ask):
    fetch_row = ask("kcenter_outlier_share", sql_parts.POINTS_CTE)
    reported_objective, exact_objective = fetch_row(
        "SELECT max(objective), min(list_distance(coords, [x1, x2, x3])) AS gap FROM p, result "
        "GROUP BY p.point_id ORDER BY gap DESC OFFSET (SELECT count(*) // 50 FROM p)"
    )
    assert math.isclose(reported_objective, exact_objective)
    # Greedy cover fails only below the optimal radius.
    axes = np.array(fetch_row("SELECT list(coords) FROM p")[0]).T.copy()
    assert (
        greedy.greedy_cover(
            axes, np.ones(axes.shape[1]), 8, greedy.RadiusGuess(reported_objective / 6)
        ).uncovered
        > axes.shape[1] // 100
    )


def test_approx_silhouettes_within_tolerance(ask):
    fetch_row = ask(
        "approx_silhouettes",
        sql_parts.POINTS_CTE,
        sql_parts.CURRENT_CENTERS_CTE,
        sql_parts.ASSIGNMENTS_CTE,
    )
    (rows,) = fetch_row(
        "SELECT list((coords, center_rank, silhouette_estimate)) "
        "FROM nearest FULL JOIN result USING (point_id, center_rank)"
    )
    coords, clusters, estimates = map(np.array, zip(*rows, strict=True))
    errors = np.abs(estimates - brute_force.silhouette_scores(coords, clusters))
    assert errors.max() <= 0.05 and np.quantile(errors, 0.95) <= 0.01


def test_shards_are_balanced(ask):
    fetch_row = ask(
        "assign_shards",
        "sizes AS (SELECT shard, count(*) AS size FROM result FULL JOIN points USING (point_id) GROUP BY ALL)",
    )
    shards, min_size, max_size, mean_size = fetch_row(
        "SELECT list(shard ORDER BY shard), min(size), max(size), avg(size) FROM sizes"
    )
    assert shards == list(range(16)) and max(
        mean_size - min_size, max_size - mean_size
    ) <= 1 + 5 * math.sqrt(mean_size)


def test_approx_pair_counts_within_tolerance(ask):
    exact_cte = """exact AS (
        SELECT country, date_trunc('month', invoice_ts)::DATE AS month, count(DISTINCT customer_id) AS customers,
               count(DISTINCT (product_id, customer_id)) AS pairs
        FROM purchases WHERE country IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY CUBE (1, 2)
    )"""
    all_within_loose_tolerance, fraction_within_tight_tolerance = ask(
        "approx_pair_counts", sql_parts.PURCHASES_CTE, exact_cte
    )(
        """SELECT bool_and(coalesce(abs(guess - truth) <= greatest(5, 0.1 * truth), false)),
                  avg((abs(guess - truth) <= greatest(1, 0.05 * truth))::INT)
        FROM (
            SELECT unnest([customers_estimate, pairs_estimate]) AS guess, unnest([customers, pairs]) AS truth
            FROM result r FULL JOIN exact e
            ON r.country IS NOT DISTINCT FROM e.country AND month_start IS NOT DISTINCT FROM month
        )"""
    )
    assert all_within_loose_tolerance and fraction_within_tight_tolerance >= 0.95


def test_customer_outliers_are_buyers_ranked_by_distance(ask):
    fetch_row = ask("customer_outliers", sql_parts.PURCHASES_CTE)
    assert fetch_row(
        "SELECT list(outlier_rank ORDER BY distance DESC, customer_id), count(DISTINCT typical_customer_id) <= 8, "
        "bool_and(customer_id <> typical_customer_id) FROM result SEMI JOIN purchases USING (customer_id)"
    ) == (list(range(1, 21)), True, True)


def test_solvers_within_approximation_factors(ask):
    (objectives,) = ask("solver_comparison", sql_parts.POINTS_CTE)(
        "SELECT map(list(solver), list(objective)) FROM result"
    )
    assert objectives.keys() == {"direct", "two_round", "farthest_first"}
    assert objectives["direct"] <= 6 * min(objectives.values())
    assert objectives["two_round"] <= 24 * min(objectives.values())
