"""Queries based on spatial joins and self-joins of large point tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballspark.operators import components, cover, neighborhoods, nets
from ballspark.operators.centers import assign_nearest
from ballspark.operators.similarity import approx_nearest_vectors
from ballspark.queries.inputs import feature_vectors, points, weighted_points
from ballspark.queries.sql_parts import (
    POINTS_CTE,
    WEIGHTED_POINTS_CTE,
    build_valid_points_cte,
)

BALL_WEIGHTS_SQL = f"""WITH {WEIGHTED_POINTS_CTE}, {build_valid_points_cte("s", "sites")}
SELECT site_id, count(point_id) AS n_points, coalesce(sum(weight), 0) AS ball_weight
FROM s LEFT JOIN p ON list_distance(s.coords, p.coords) <= 50 GROUP BY site_id"""


def ball_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the point weights within radius 50 of each candidate site."""
    return neighborhoods.ball_weights(
        points(spark, sf_dir, "sites"), weighted_points(spark, sf_dir), 50, "site_id"
    )


DENSEST_BALL_SQL = f"""WITH {WEIGHTED_POINTS_CTE}
SELECT a.point_id, sum(b.weight) AS ball_weight FROM p a, p b WHERE list_distance(a.coords, b.coords) <= 50
GROUP BY a.point_id HAVING ball_weight > 0 ORDER BY ball_weight DESC, a.point_id LIMIT 1"""


def densest_ball(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weighted point with the highest total weight within radius 50."""
    return cover.densest_ball(weighted_points(spark, sf_dir), 50)


NEAREST_NEIGHBORS_SQL = f"""WITH {POINTS_CTE}, closest AS (
    SELECT a.point_id, a.coords, min(nullif(list_distance(a.coords, b.coords), 0)) AS distance
    FROM p a, p b GROUP BY ALL
)
SELECT closest.point_id, min(p.point_id) AS neighbor_id, distance
FROM closest LEFT JOIN p ON list_distance(closest.coords, p.coords) = distance GROUP BY ALL"""


def nearest_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each point's nearest neighbor, excluding points with identical coordinates."""
    return neighborhoods.nearest_neighbors(points(spark, sf_dir))


NEAREST_SITES_SQL = f"""WITH {POINTS_CTE}, {build_valid_points_cte("s", "sites")}, closest AS (
    SELECT point_id, min(list_distance(p.coords, s.coords)) AS distance FROM p, s GROUP BY point_id
)
SELECT point_id, min(site_id) AS site_id, distance
FROM closest JOIN p USING (point_id) JOIN s ON list_distance(p.coords, s.coords) = distance GROUP BY ALL"""


def nearest_sites(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each point's nearest site; the result is exact for any number of sites."""
    return assign_nearest(
        points(spark, sf_dir), points(spark, sf_dir, "sites"), "site_id"
    )


ISOLATED_POINTS_SQL = f"""WITH {POINTS_CTE}
SELECT a.point_id, count(*) - 1 AS n_neighbors FROM p a, p b WHERE list_distance(a.coords, b.coords) <= 5
GROUP BY a.point_id HAVING n_neighbors < 3"""


def isolated_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find outlier candidates without using centers: points with fewer than three neighbors within radius 5."""
    return neighborhoods.isolated_points(
        points(spark, sf_dir), radius=5, min_neighbors=3
    )


RADIUS_COMPONENTS_SQL = f"""WITH RECURSIVE {POINTS_CTE}, links AS MATERIALIZED (
    SELECT a.point_id, b.point_id AS other FROM p a, p b WHERE list_distance(a.coords, b.coords) <= 5
), reached AS (
    SELECT point_id, point_id AS origin FROM links GROUP BY point_id HAVING point_id = min(other)
    UNION SELECT other, origin FROM reached JOIN links USING (point_id)
)
SELECT point_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY point_id"""


def radius_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the connected components of the graph that links points within distance 5 of each other."""
    return components.radius_components(points(spark, sf_dir), 5)


def radius_net(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each point to its nearest r-net center; centers are over 200 apart and cover all points within 200."""
    return nets.radius_net(points(spark, sf_dir), 200)


def approx_ball_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the weights within a radius of approximately 1000 of each weighted point."""
    return neighborhoods.approx_ball_weights(
        weighted_points(spark, sf_dir), 1000, tolerance=0.1
    )


def approx_nearest_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find an approximate nearest neighbor for each feature vector; matches are almost always exact or close."""
    return approx_nearest_vectors(feature_vectors(spark, sf_dir)).withColumnRenamed(
        "point_id", "vector_id"
    )
