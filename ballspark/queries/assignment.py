"""Per-point queries, including joins against a given set of centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.functions.vectors import is_valid_point
from ballspark.operators import centers, partitioning, points
from ballspark.queries import inputs
from ballspark.queries.inputs import SPACE_DIMENSION
from ballspark.queries.sql_parts import (
    ASSIGNMENTS_CTE,
    CURRENT_CENTERS_CTE,
    POINTS_CTE,
    WEIGHTED_POINTS_CTE,
    build_valid_points_cte,
)
from ballspark.sources.tables import read_table

EMBEDDING_DIMENSION = 64
ORIGIN = (0.0, 0.0, 0.0)


def assign_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deterministically assign each row of the points table to one of 16 roughly equal-sized shards."""
    return partitioning.assign_shards(
        read_table(spark, sf_dir, "points").select("point_id"), 16, seed=0
    )


WITH_UNIT_WEIGHTS_SQL = f"WITH {POINTS_CTE} SELECT point_id, 1::DOUBLE AS weight FROM p"


def with_unit_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign weight 1 to each point for use with the weighted solver."""
    return points.with_unit_weights(inputs.points(spark, sf_dir)).select(
        "point_id", "weight"
    )


TOTAL_WEIGHT_SQL = (
    f"WITH {WEIGHTED_POINTS_CTE} SELECT coalesce(sum(weight), 0) AS total_weight FROM p"
)


def total_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the weights of all weighted points."""
    return points.total_weight(inputs.weighted_points(spark, sf_dir))


WITH_DISTANCE_SQL = f"WITH {POINTS_CTE} SELECT point_id, sqrt(list_sum([x * x FOR x IN coords])) AS distance FROM p"


def with_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each point's Euclidean distance from the origin."""
    return points.with_distance(inputs.points(spark, sf_dir), ORIGIN).select(
        "point_id", "distance"
    )


WITH_SQUARED_DISTANCE_SQL = f"""WITH {POINTS_CTE}
SELECT point_id, list_sum([x * x FOR x IN coords]) AS squared_distance FROM p"""


def with_squared_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each point's squared Euclidean distance from the origin."""
    return points.with_squared_distance(inputs.points(spark, sf_dir), ORIGIN).select(
        "point_id", "squared_distance"
    )


DISTANCE_TO_TARGET_SQL = f"""
WITH {build_valid_points_cte("usable", "(SELECT vec_id, embedding::DOUBLE[] AS coords FROM embeddings)", dimension=EMBEDDING_DIMENSION)},
measured AS (
    SELECT vec_id, list_distance(coords, (SELECT arg_min(coords, vec_id) FROM usable)) AS distance FROM usable
)
SELECT vec_id, distance * distance AS squared_distance, distance FROM embeddings LEFT JOIN measured USING (vec_id)"""


def distance_to_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each embedding's distance to the first valid embedding; invalid embeddings get null."""
    coords = F.col("embedding").cast("array<double>")
    valid_coords = F.when(is_valid_point(coords, EMBEDDING_DIMENSION), coords)
    vectors_df = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", valid_coords.alias("coords")
    )
    target = (
        points.first_location(vectors_df.dropna(subset="coords"), "vec_id")
        or [0.0] * EMBEDDING_DIMENSION
    )
    distances_df = points.with_squared_distance(vectors_df, target)
    return distances_df.select(
        "vec_id", "squared_distance", F.sqrt("squared_distance").alias("distance")
    )


BALL_MEMBERSHIP_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}
SELECT point_id, list_distance(p.coords, center.coords) <= 2000 AS in_ball
FROM p, (FROM c ORDER BY center_rank LIMIT 1) center"""


def ball_membership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag points within radius 2000 of the first current center; return no rows if there is no center."""
    center = points.first_location(
        inputs.load_centers(spark, sf_dir, "current"), "center_rank"
    )
    flagged_df = points.ball_membership(
        inputs.points(spark, sf_dir), center or ORIGIN, 2000
    )
    return flagged_df.filter(F.lit(center is not None)).select("point_id", "in_ball")


CENTER_DISTANCES_SQL = f"""WITH {POINTS_CTE}, {build_valid_points_cte("c", "centers", "set_name = 'regional'")}
SELECT point_id, center_rank, list_distance(p.coords, c.coords) AS distance FROM p, c"""


def center_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the pairwise distances between points and regional centers."""
    return centers.center_distances(
        inputs.points(spark, sf_dir), inputs.load_centers(spark, sf_dir, "regional")
    )


ASSIGN_NEAREST_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT point_id, center_rank, distance FROM assigned"""


def assign_nearest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point's nearest current center and the distance to it."""
    return centers.assign_nearest(
        inputs.points(spark, sf_dir), inputs.load_centers(spark, sf_dir, "current")
    )


UNCOVERED_POINTS_SQL = f"""WITH {WEIGHTED_POINTS_CTE}, {CURRENT_CENTERS_CTE}
SELECT point_id, coords[1] AS x1, coords[2] AS x2, coords[3] AS x3, weight
FROM p WHERE NOT EXISTS (FROM c WHERE list_distance(p.coords, c.coords) <= 2000)"""


def uncovered_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the weighted points that are not within radius 2000 of any current center."""
    centers_df = inputs.load_centers(spark, sf_dir, "current")
    uncovered_df = centers.uncovered_points(
        inputs.weighted_points(spark, sf_dir), centers_df, 2000
    )
    return points.with_axes(uncovered_df, SPACE_DIMENSION)


DISTANCE_SUMS_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}
SELECT point_id, coalesce(sum(list_distance(p.coords, c.coords)), 0) AS distance_sum
FROM p LEFT JOIN c ON true GROUP BY point_id"""


def distance_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each point's distances to all current centers."""
    return centers.distance_sums(
        inputs.points(spark, sf_dir), inputs.load_centers(spark, sf_dir, "current")
    )


NON_CENTER_POINTS_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}
SELECT coords[1] AS x1, coords[2] AS x2, coords[3] AS x3 FROM (SELECT coords FROM p EXCEPT SELECT coords FROM c)"""


def non_center_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct point coordinates that do not match any current center."""
    non_centers_df = points.non_center_points(
        inputs.points(spark, sf_dir), inputs.load_centers(spark, sf_dir, "current")
    )
    return points.with_axes(non_centers_df, SPACE_DIMENSION)


COLLAPSE_TO_WEIGHTED_POINTS_SQL = f"""WITH {POINTS_CTE}
SELECT min(point_id) AS point_id, coords[1] AS x1, coords[2] AS x2, coords[3] AS x3, count(*)::DOUBLE AS weight
FROM p GROUP BY ALL"""


def collapse_to_weighted_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate points by coordinates, using each location's point count as its weight."""
    return points.with_axes(
        points.collapse_locations(inputs.points(spark, sf_dir)), SPACE_DIMENSION
    )
