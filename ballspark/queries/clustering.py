"""Queries that select cluster centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.checkpoints import new_scratch_dir
from ballspark.operators import coresets, cover, kcenter, traversal
from ballspark.operators.evaluation import objective
from ballspark.operators.partitioning import create_local_table
from ballspark.operators.points import with_axes
from ballspark.plans import clustering
from ballspark.queries import sql_parts as sql
from ballspark.queries.inputs import (
    FEATURE_DIMENSION,
    SPACE_DIMENSION,
    feature_vectors,
    points,
    weighted_points,
)
from ballspark.sources.tables import read_table

SHARD_COUNTS = [4, 8, 16, 32]

FARTHEST_FIRST_SQL = f"""WITH RECURSIVE {sql.build_valid_points_cte("v", "feature_vectors", dimension=FEATURE_DIMENSION)},
{sql.build_farthest_first_cte("picks", "SELECT 0 AS grp, vector_id AS point_id, coords, 1 AS weight FROM v", 20)}
SELECT center_rank, point_id AS vector_id,
       (SELECT max(gap) FROM picks_walk WHERE step = center_rank AND step > 0) AS gap
FROM picks"""


def farthest_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 20 well-separated feature vectors by farthest-first traversal."""
    centers_df = traversal.farthest_first(feature_vectors(spark, sf_dir), 20)
    return centers_df.select("center_rank", F.col("point_id").alias("vector_id"), "gap")


FARTHEST_FIRST_PER_SOURCE_SQL = f"""WITH RECURSIVE {sql.POINTS_CTE},
{sql.build_farthest_first_cte("picks", "SELECT *, source_id AS grp, 1 AS weight FROM p WHERE source_id IS NOT NULL", 4)}
SELECT grp AS source_id, center_rank, point_id, weight::BIGINT AS n_points, radius FROM picks"""


def farthest_first_per_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select four centers per source by farthest-first traversal."""
    centers_df = traversal.farthest_first_by(
        points(spark, sf_dir).dropna(subset="source_id"), ["source_id"], 4
    )
    return centers_df.selectExpr(
        "source_id", "center_rank", "point_id", "bigint(weight) AS n_points", "radius"
    )


WEIGHTED_CORESET_SQL = f"""WITH RECURSIVE {sql.POINTS_CTE},
{sql.build_farthest_first_cte("picks", "SELECT *, (point_id % 16 + 16) % 16 AS grp, 1 AS weight FROM p", 49)}
SELECT grp::INT AS shard, center_rank, point_id, coords[1] AS x1, coords[2] AS x2, coords[3] AS x3, weight, radius
FROM picks"""


def weighted_coreset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a weighted coreset with 49 points from each of 16 shards."""
    return with_axes(
        coresets.weighted_coreset(points(spark, sf_dir), size=49, shards=16),
        SPACE_DIMENSION,
    )


GREEDY_COVER_SQL = f"""WITH RECURSIVE {sql.WEIGHTED_POINTS_CTE}, input AS (SELECT *, 0 AS grp, point_id AS place FROM p),
{sql.PAIRWISE_DISTANCES_CTE}, guesses AS (SELECT 0 AS grp, 1 AS guess, 500 AS r), {sql.build_greedy_cover_cte(k=8, alpha=0)}
SELECT step - 1 AS center_rank, place AS point_id, ball_weight,
       lag(uncovered) OVER (ORDER BY step) - uncovered AS covered_weight, uncovered AS uncovered_weight
FROM steps QUALIFY step > 0"""


def greedy_cover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedily select up to eight centers, each maximizing the uncovered weight within radius 500."""
    return cover.greedy_cover(weighted_points(spark, sf_dir), k=8, radius=500).drop(
        "coords"
    )


_DIRECT_SOLVER = f"""WITH RECURSIVE {sql.WEIGHTED_POINTS_CTE},
{sql.build_solver_cte("SELECT *, 0 AS grp FROM p", "point_id", k=8, z=40, alpha=0)}"""

INITIAL_RADIUS_SQL = f"{_DIRECT_SOLVER} SELECT coalesce(max(initial_radius), 0) AS initial_radius FROM start"


def initial_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the solver's initial radius guess for the weighted points."""
    radius = kcenter.initial_radius(weighted_points(spark, sf_dir), k=8, z=40)
    return create_local_table(spark, [(radius,)], "initial_radius double")


KCENTER_OUTLIERS_SQL = f"{_DIRECT_SOLVER} SELECT * EXCLUDE (grp, coords) FROM solution"


def kcenter_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select up to eight centers with the direct solver, leaving a total weight of at most 40 uncovered."""
    return kcenter.kcenter_outliers(weighted_points(spark, sf_dir), k=8, z=40).drop(
        "coords"
    )


KCENTER_REPORT_SQL = f"""
WITH RECURSIVE {sql.build_valid_points_cte("p", "(SELECT 0 AS grp, point_id, coords, 1 AS weight FROM weighted_points)")},
{sql.build_solver_cte("FROM p", "point_id", k=3, z=1, alpha=0)}, {sql.build_reports_cte("FROM p", z=1)}
SELECT n_points, 3 AS k, 1 AS z, initial_radius, final_radius, guesses, n_centers, objective FROM reports
UNION ALL SELECT 0, 3, 1, 0, 0, 1, 0, 0 WHERE NOT EXISTS (FROM p)"""


def kcenter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the direct solver on the weighted points, treating every weight as 1, and return its report."""
    points_df = read_table(spark, sf_dir, "weighted_points")
    return clustering.run_kcenter_report(
        points_df, new_scratch_dir(spark, "kcenter-report"), SPACE_DIMENSION, k=3, z=1
    )


KCENTER_OUTLIERS_CORESET_SQL = f"""WITH RECURSIVE {sql.POINTS_CTE},
{sql.build_farthest_first_cte("coreset", "SELECT *, (point_id % 32 + 32) % 32 AS grp, 1 AS weight FROM p", 46)},
{sql.build_solver_cte("SELECT * REPLACE (0 AS grp), grp AS shard FROM coreset", "shard, center_rank", k=5, z=40, alpha=2)}
SELECT center_rank, point_id, final_radius, uncovered_weight FROM solution"""


def kcenter_outliers_coreset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select up to five centers with the two-round coreset solver, using 32 shards and 40 outliers."""
    solution_df = coresets.kcenter_outliers_coreset(
        points(spark, sf_dir), k=5, z=40, shards=32
    )
    return solution_df.select(
        "center_rank", "point_id", "final_radius", "uncovered_weight"
    )


SHARD_COUNT_SWEEP_SQL = f"""WITH RECURSIVE {sql.POINTS_CTE}, runs AS (SELECT unnest({SHARD_COUNTS}) AS grp),
{sql.build_farthest_first_cte("picks", "SELECT p.*, [grp, (point_id % grp + grp) % grp] AS grp, 1 AS weight FROM p, runs", 49)},
coresets AS (SELECT * REPLACE (grp[1] AS grp), grp[2] AS shard FROM picks),
{sql.build_solver_cte("FROM coresets", "shard, center_rank", k=8, z=40, alpha=2)}, {sql.build_reports_cte("FROM p, runs", z=40)}
SELECT runs.grp AS n_shards, (SELECT count(*) FROM coresets WHERE grp = runs.grp) AS coreset_size,
       coalesce(final_radius, 0) AS final_radius, coalesce(objective, 0) AS objective
FROM runs LEFT JOIN reports USING (grp)"""


def shard_count_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the two-round solver's coreset size and objective across shard counts from 4 to 32."""
    runs_df = clustering.shard_count_sweep(
        points(spark, sf_dir), k=8, z=40, shard_counts=SHARD_COUNTS
    )
    return runs_df.select("n_shards", "coreset_size", "final_radius", "objective")


def cluster_and_label_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each point to one of eight clusters and flag the 40 outliers."""
    return clustering.cluster_and_label(
        points(spark, sf_dir), new_scratch_dir(spark, "labels"), k=8, z=40, shards=16
    )


def solver_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the direct solver, the two-round solver and plain farthest-first traversal."""
    return clustering.compare_solvers(
        points(spark, sf_dir, "weighted_points"), k=8, z=40, shards=16
    )


def kcenter_outlier_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select and score eight centers with a 2% outlier budget, for data with up to 1% outliers."""
    points_df = points(spark, sf_dir)
    z = points_df.count() // 50
    centers_df = coresets.kcenter_outlier_share(points_df, k=8, z=z)
    objective_col = F.lit(objective(points_df, centers_df, z)).alias("objective")
    return with_axes(
        centers_df.select("point_id", "coords", objective_col), SPACE_DIMENSION
    )
