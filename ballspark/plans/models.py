"""Small center-based models that are fitted on a table, stored, and applied in a single scan."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint, checkpoint_with_count
from ballspark.operators.centers import assign_nearest, with_nearest
from ballspark.operators.kmeans import mean_coords
from ballspark.operators.partitioning import (
    hash_sample,
    collect_to_local_table,
    lookup_join,
)
from ballspark.operators.points import collapse_locations, get_dimension, with_dimension
from ballspark.operators.ranking import exact_quantiles
from ballspark.operators.similarity import approx_neighbor_distances
from ballspark.operators.traversal import farthest_first

# Local density is estimated from the distance to the nearest neighbor of this rank.
NEIGHBOR_RANK = 5

# Neighbor distances are larger in rare modes. This factor relaxes the threshold so they are not dropped as sparse.
RARE_MODE_ALLOWANCE = 1.25


def fit_prototypes(
    training: DataFrame, size: int, max_rows: int | None = 1000
) -> DataFrame:
    """Select up to ``size`` training points as prototypes, returning ``prototype_id``, ``coords`` and ``label``.

    Prototypes are chosen by farthest-first traversal of a uniform sample of at most ``max_rows`` training
    points, or of all points if it is None. Each outlier uses up a prototype, so about five rows per
    prototype works best. Each prototype is then labeled by majority vote of the training points assigned
    to it, which tolerates occasional label noise.
    """
    require_integer("size", size, 1)
    sample = training
    if max_rows is not None:
        require_integer("max_rows", max_rows, 1)
        sample = hash_sample(training, "point_id", max_rows, training.count())
    prototypes = farthest_first(sample, size).select(
        F.col("point_id").alias("prototype_id"), "coords"
    )
    label_counts = (
        with_nearest(training, prototypes, "prototype_id")
        .groupBy("prototype_id", "label")
        .count()
    )
    majority_labels = label_counts.groupBy("prototype_id").agg(
        F.min(F.struct(-F.col("count"), "label"))["label"].alias("label")
    )
    return prototypes.join(majority_labels, "prototype_id")


def classify(points: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Return each point's nearest ``prototype_id`` and ``predicted_label``, or nulls if there are no prototypes."""
    if prototypes.isEmpty():
        return points.selectExpr(
            "point_id",
            "bigint(null) AS prototype_id",
            "string(null) AS predicted_label",
        )
    labels = prototypes.select("prototype_id", F.col("label").alias("predicted_label"))
    nearest = assign_nearest(points, prototypes, "prototype_id")
    return lookup_join(nearest, labels, ["prototype_id"]).select(
        "point_id", "prototype_id", "predicted_label"
    )


def fit_inlier_centers(
    points: DataFrame, k: int, outlier_fraction: float = 0.1
) -> DataFrame:
    """Select up to k points at the centers of dense regions, returning ``center_id`` and ``coords``.

    Each distinct location is scored by its nearest-neighbor distance. Locations well above the
    ``1 - outlier_fraction`` quantile are dropped, and a farthest-first traversal of the rest places a seed
    in every mode. The location nearest to the centroid of each seed's cluster becomes the center.
    ``outlier_fraction`` only needs to exceed the true fraction of outliers.
    """
    require_integer("k", k, 1)
    if not 0 <= outlier_fraction < 1:
        raise ValueError(
            f"outlier_share must be at least 0 and below 1, not {outlier_fraction}"
        )
    dimension = get_dimension(points)
    locations, n_locations = checkpoint_with_count(
        collapse_locations(points.select("point_id", "coords"))
    )
    knn_distances = checkpoint(
        approx_neighbor_distances(locations, n_locations, NEIGHBOR_RANK).withColumn(
            "whole", F.lit(True)
        )
    )
    quantiles = {"usual": Fraction(1 - outlier_fraction).limit_denominator()}
    threshold = (
        exact_quantiles(knn_distances, ["whole"], "distance", quantiles).first().usual
        if n_locations
        else 0.0
    )
    inliers = knn_distances.filter(
        F.col("distance") <= RARE_MODE_ALLOWANCE * threshold
    ).select("point_id", "coords")
    seeds = farthest_first(inliers, k).select(
        F.col("point_id").alias("seed_id"), "coords"
    )
    centroids = (
        with_nearest(inliers, seeds, "seed_id")
        .groupBy("seed_id")
        .agg(mean_coords(dimension))
    )
    centroids = collect_to_local_table(with_dimension(centroids, dimension))
    nearest_point = F.min(F.struct("distance", "point_id", "coords")).alias("middle")
    centers = (
        with_nearest(inliers, centroids, "seed_id")
        .groupBy("seed_id")
        .agg(nearest_point)
    )
    return with_dimension(
        centers.select(F.col("middle.point_id").alias("center_id"), "middle.coords"),
        dimension,
    )


def outlier_scores(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return each point's nearest ``center_id``, with the distance to it as ``score``."""
    return assign_nearest(points, centers, "center_id").withColumnRenamed(
        "distance", "score"
    )
