"""Queries that evaluate, profile and refine the stored center sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballspark.operators import comparison, evaluation, kmeans, recentering, silhouettes
from ballspark.operators.points import with_axes
from ballspark.operators.traversal import farthest_first
from ballspark.queries.inputs import (
    SPACE_DIMENSION,
    load_centers,
    points,
    weighted_points,
)
from ballspark.queries.sql_parts import (
    ALL_CENTERS_CTE,
    ASSIGNMENTS_CTE,
    CURRENT_CENTERS_CTE,
    POINTS_CTE,
    WEIGHTED_POINTS_CTE,
    build_farthest_first_cte,
)

OUTLIERS = 40
RADII = [250, 500, 1000, 2000, 4000, 8000, 16000]
OUTLIER_BUDGETS = [0, 10, 100, 1000]

CENTER_WEIGHTS_SQL = f"""WITH {POINTS_CTE}, {ALL_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT set_name, center_rank, count(point_id) AS weight
FROM c LEFT JOIN assigned USING (set_name, center_rank) GROUP BY ALL"""


def center_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the points assigned to each center in each center set."""
    return evaluation.center_weights(points(spark, sf_dir), load_centers(spark, sf_dir))


KCENTER_OBJECTIVE_SQL = f"""WITH {POINTS_CTE}, {ALL_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT set_name, count(*)::INT AS n_centers, coalesce(max(distance), 0) AS objective,
       row_number() OVER (ORDER BY objective, set_name)::INT AS rank
FROM c LEFT JOIN (FROM assigned WHERE far_rank = {OUTLIERS + 1}) USING (set_name) GROUP BY set_name"""


def kcenter_objective(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and rank the center sets by the k-center objective with outliers."""
    return evaluation.kcenter_objective(
        points(spark, sf_dir), load_centers(spark, sf_dir), OUTLIERS
    )


CLUSTER_RADII_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT center_rank, count(*) FILTER (far_rank > {OUTLIERS}) AS n_members,
       count(*) FILTER (far_rank <= {OUTLIERS}) AS n_outliers,
       coalesce(max(distance) FILTER (far_rank > {OUTLIERS}), 0) AS radius
FROM c LEFT JOIN assigned USING (center_rank) GROUP BY center_rank"""


def cluster_radii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the size and radius of each current cluster, excluding outliers."""
    return evaluation.cluster_radii(
        points(spark, sf_dir), load_centers(spark, sf_dir, "current"), OUTLIERS
    )


FARTHEST_PER_CLUSTER_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT center_rank, arg_min(point_id, far_rank) AS point_id, max(distance) AS distance FROM assigned GROUP BY ALL"""


def farthest_per_cluster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the member farthest from the center of each current cluster."""
    return evaluation.farthest_per_cluster(
        points(spark, sf_dir), load_centers(spark, sf_dir, "current")
    )


FARTHEST_POINT_SQL = f"""WITH {POINTS_CTE}, {ALL_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT set_name, point_id, center_rank, distance FROM assigned WHERE far_rank = 1"""


def farthest_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the point farthest from its nearest center for each center set."""
    return evaluation.farthest_point(points(spark, sf_dir), load_centers(spark, sf_dir))


FARTHEST_OUTLIERS_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT far_rank::INT AS outlier_rank, point_id, center_rank, distance FROM assigned WHERE far_rank <= {OUTLIERS}"""


def farthest_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outliers of the current clustering, ranked by descending distance."""
    return evaluation.farthest_outliers(
        points(spark, sf_dir), load_centers(spark, sf_dir, "current"), OUTLIERS
    )


OBJECTIVE_BY_K_AND_Z_SQL = f"""WITH RECURSIVE {POINTS_CTE},
{build_farthest_first_cte("picks", "SELECT *, 0 AS grp, 1 AS weight FROM p", 30)}, gaps AS (
    SELECT step AS k, list(gap ORDER BY gap DESC) AS gaps FROM picks_walk
    WHERE step BETWEEN 1 AND (SELECT count(*) FROM picks) GROUP BY step
)
SELECT k, z, coalesce(gaps[z + 1], 0) AS objective FROM gaps, unnest({OUTLIER_BUDGETS}) AS t(z)"""


def objective_by_k_and_z(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the objective for 1 to 30 farthest-first centers and four outlier budgets, to help tune k and z."""
    points_df = points(spark, sf_dir)
    return evaluation.objective_by_prefix(
        points_df, farthest_first(points_df, 30), OUTLIER_BUDGETS
    )


COVERAGE_BY_RADIUS_SQL = f"""WITH {WEIGHTED_POINTS_CTE}, {ALL_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT set_name, radius, count(*) FILTER (distance > radius) AS n_uncovered,
       coalesce(sum(weight) FILTER (distance > radius), 0) AS uncovered_weight, coalesce(sum(weight), 0) AS total_weight
FROM (SELECT DISTINCT set_name, unnest({RADII}) AS radius FROM c) LEFT JOIN assigned USING (set_name) GROUP BY ALL"""


def coverage_by_radius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the uncovered weight for each center set at each radius in ``RADII``."""
    return evaluation.coverage_by_radius(
        weighted_points(spark, sf_dir), load_centers(spark, sf_dir), RADII
    )


CLUSTER_PROFILES_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT center_rank, count(*) AS n_points, count(DISTINCT source_id) AS n_sources,
       avg(coords[1]) AS mean_x1, avg(coords[2]) AS mean_x2, avg(coords[3]) AS mean_x3,
       list(distance ORDER BY distance)[(count(*) + 1) // 2] AS median_distance,
       list(distance ORDER BY distance)[(95 * count(*) + 99) // 100] AS p95_distance
FROM assigned GROUP BY center_rank"""


def cluster_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each current cluster's size, distinct source count, centroid, and median and p95 distances."""
    return evaluation.cluster_profiles(
        points(spark, sf_dir), load_centers(spark, sf_dir, "current")
    )


CENTER_REMOVAL_IMPACT_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}, {ASSIGNMENTS_CTE}, remaining AS (
    SELECT gone.center_rank AS removed, point_id, min(list_distance(p.coords, c.coords)) AS new_distance
    FROM p, c, c gone WHERE c.center_rank <> gone.center_rank GROUP BY ALL
)
SELECT gone.center_rank, count(*) FILTER (assigned.center_rank = removed) AS n_moved,
       coalesce(max(new_distance - distance), 0) AS max_added_distance,
       coalesce(list(new_distance ORDER BY new_distance DESC)[{OUTLIERS + 1}], 0) AS objective_without
FROM c gone LEFT JOIN (remaining JOIN assigned USING (point_id)) ON removed = gone.center_rank
WHERE (SELECT count(*) FROM c) > 1 GROUP BY gone.center_rank"""


def center_removal_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the leave-one-out impact of each current center to identify redundant centers."""
    return evaluation.center_removal_impact(
        points(spark, sf_dir), load_centers(spark, sf_dir, "current"), OUTLIERS
    )


RECENTER_CLUSTERS_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}, {ASSIGNMENTS_CTE},
members AS MATERIALIZED (FROM assigned WHERE far_rank > {OUTLIERS})
SELECT center_rank, max(b.distance) AS old_radius, a.point_id AS new_center_id,
       max(list_distance(a.coords, b.coords)) AS new_radius
FROM members a JOIN members b USING (center_rank) GROUP BY center_rank, a.point_id
QUALIFY row_number() OVER (PARTITION BY center_rank ORDER BY new_radius, new_center_id) = 1"""


def recenter_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the member that would minimize each current cluster's radius as its center, with that radius."""
    return recentering.recenter_clusters(
        points(spark, sf_dir), load_centers(spark, sf_dir, "current"), OUTLIERS
    )


TRIMMED_KMEANS_SQL = f"""WITH RECURSIVE {POINTS_CTE}, {CURRENT_CENTERS_CTE}, moving AS (
    SELECT 0 AS iteration, center_rank, coords, 0::BIGINT AS n_members FROM c
    UNION ALL
    SELECT iteration + 1, center_rank, coalesce(mean, coords), coalesce(members, 0)
    FROM moving LEFT JOIN (
        SELECT center_rank, [avg(coords[1]), avg(coords[2]), avg(coords[3])] AS mean, count(*) AS members
        FROM (
            SELECT point_id, p.coords, center_rank, list_distance(p.coords, moving.coords) AS distance FROM p, moving
            QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, center_rank) = 1
            ORDER BY distance DESC, point_id OFFSET {OUTLIERS}
        ) GROUP BY center_rank
    ) USING (center_rank) WHERE iteration < 10
)
SELECT center_rank, coords[1] AS x1, coords[2] AS x2, coords[3] AS x3, n_members FROM moving WHERE iteration = 10"""


def trimmed_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine the current centers with ten k-means iterations, excluding outliers from each update."""
    centroids_df = kmeans.trimmed_kmeans(
        points(spark, sf_dir),
        load_centers(spark, sf_dir, "current"),
        OUTLIERS,
        iterations=10,
    )
    return with_axes(centroids_df, SPACE_DIMENSION)


def approx_objective(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each center set's objective at outlier rates of 0.1%, 1% and 5%."""
    return evaluation.approx_objective(
        points(spark, sf_dir), load_centers(spark, sf_dir), per_mille=[1, 10, 50]
    )


def approx_silhouettes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each point's silhouette coefficient under the current centers to within 0.01."""
    return silhouettes.approx_silhouettes(
        points(spark, sf_dir), load_centers(spark, sf_dir, "current")
    ).drop("max_error")


def optimality_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an upper bound on each center set's optimality gap, with the witness points that certify it."""
    return comparison.optimality_gaps(
        points(spark, sf_dir), load_centers(spark, sf_dir), OUTLIERS
    )


CLUSTERING_AGREEMENT_SQL = f"""WITH {POINTS_CTE}, {ALL_CENTERS_CTE}, {ASSIGNMENTS_CTE}, sets AS (SELECT DISTINCT set_name FROM c),
side_by_side AS (
    SELECT x.set_name AS set_a, y.set_name AS set_b, x.center_rank AS in_a, y.center_rank AS in_b,
           (x.far_rank <= {OUTLIERS})::INT + (y.far_rank <= {OUTLIERS})::INT AS left_out
    FROM assigned x JOIN assigned y ON x.point_id = y.point_id AND x.set_name < y.set_name
), companions AS (
    SELECT set_a, set_b, left_out,
           count(*) OVER (PARTITION BY set_a, set_b, left_out) - 1 AS n,
           count(*) OVER (PARTITION BY set_a, set_b, left_out, in_a) - 1 AS a,
           count(*) OVER (PARTITION BY set_a, set_b, left_out, in_b) - 1 AS b,
           count(*) OVER (PARTITION BY set_a, set_b, left_out, in_a, in_b) - 1 AS t
    FROM side_by_side
), counts AS (
    SELECT set_a, set_b, count(*) FILTER (left_out = 2) AS shared, count(*) FILTER (left_out = 0) AS members,
           sum(COLUMNS('^[nabt]$')) FILTER (left_out = 0)
    FROM companions GROUP BY set_a, set_b
)
SELECT set_a, set_b, coalesce(shared, 0) AS shared_outliers, coalesce(members, 0) AS n_points,
       coalesce(2 * (n * t - a * b) / nullif(n * (a + b) - 2 * a * b, 0), 1) AS agreement
FROM sets x(set_a) JOIN sets y(set_b) ON set_a < set_b LEFT JOIN counts USING (set_a, set_b)"""


def clustering_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the adjusted Rand index and shared outlier count for each pair of center sets."""
    return comparison.clustering_agreement(
        points(spark, sf_dir), load_centers(spark, sf_dir), OUTLIERS
    )
