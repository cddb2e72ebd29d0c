"""Evaluation metrics and descriptive statistics for a clustering, given its points and centers.

The k-center objective with z outliers is the maximum distance from a point to its nearest center
after dropping the z largest distances, or 0 if no points remain. Each row counts once regardless of
its weight, and a point that coincides with a center is an ordinary member at distance 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint
from ballspark.functions.vectors import axis_names
from ballspark.kernels import distances
from ballspark.kernels.arrays import iter_blocks, to_axes
from ballspark.limits import Limits
from ballspark.operators.centers import (
    CenterSet,
    assign_nearest,
    nearest_per_set,
    two_nearest,
    with_nearest,
)
from ballspark.operators.points import get_dimension
from ballspark.operators.ranking import (
    SKETCH_ACCURACY,
    exact_quantiles,
    first_rows,
    top_per_group,
    top_rows,
)


def farthest_first_order() -> list[Column]:
    """Return the sort order for outliers: descending distance, then ascending point id."""
    return [F.desc("distance"), F.asc("point_id")]


def validate_outlier_count(points: DataFrame, z: int) -> None:
    """Raise ValueError unless z outliers fit in a single row."""
    require_integer("z", z, 0)
    if z >= (row_limit := Limits.of(points).task_rows):
        raise ValueError(
            f"z must be below task_rows, {row_limit}, where outliers are listed, not {z}"
        )


def count_centers_per_set(centers: DataFrame) -> DataFrame:
    """Count the centers per ``set_name`` as ``n_centers``."""
    return centers.groupBy("set_name").agg(F.count("*").cast("int").alias("n_centers"))


def farthest_outliers(
    points: DataFrame, centers: DataFrame, z: int, center_id: str = "center_rank"
) -> DataFrame:
    """Return the z points farthest from their centers, with a 1-based ``outlier_rank``."""
    require_integer("z", z, 0)
    assigned = assign_nearest(points, centers, center_id)
    return top_rows(assigned, "distance", "point_id", z, "outlier_rank").select(
        "outlier_rank", *assigned.columns
    )


def with_outlier_flag(assigned: DataFrame, z: int) -> DataFrame:
    """Add ``is_outlier``, which is true for the z rows with the largest ``distance``.

    Only the last outlier is collected to the driver; it is then used as a cutoff, so flagging needs no shuffle.
    """
    require_integer("z", z, 0)
    outliers = top_rows(
        assigned.select("point_id", "distance"), "distance", "point_id", z
    ).drop("rank")
    cutoff = outliers.orderBy("distance", F.desc("point_id")).first()
    if cutoff is None:
        return assigned.withColumn("is_outlier", F.lit(False))
    is_tied_outlier = (F.col("distance") == cutoff.distance) & (
        F.col("point_id") <= cutoff.point_id
    )
    return assigned.withColumn(
        "is_outlier", (F.col("distance") > cutoff.distance) | is_tied_outlier
    )


def cluster_members(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Return all points except the z outliers, with their ``center_rank`` and ``distance``."""
    assigned = with_nearest(points.select("point_id", "coords"), centers)
    return (
        with_outlier_flag(assigned, z).filter(~F.col("is_outlier")).drop("is_outlier")
    )


def objective(
    points: DataFrame, centers: DataFrame, z: int, center_id: str = "center_rank"
) -> float:
    """Compute the objective of one center set, using an exact quantile once z reaches the broadcast limit."""
    require_integer("z", z, 0)
    assigned = assign_nearest(points, centers, center_id).select("distance")
    if z < Limits.of(points).broadcast_rows:
        farthest = first_rows(assigned, [F.desc("distance")], z + 1)
        result = farthest.agg(
            F.when(F.count("*") > z, F.min("distance")).otherwise(0.0).alias("distance")
        ).first()
    elif (count := points.count()) > z:
        single_group = assigned.withColumn("whole", F.lit(True))
        result = exact_quantiles(
            single_group,
            ["whole"],
            "distance",
            {"distance": Fraction(count - z, count)},
        ).first()
    else:
        result = None
    return result.distance if result else 0.0


def _distance_at_rank(rank: int) -> Column:
    return F.coalesce(
        F.max(F.when(F.col("rank") == rank, F.col("distance"))), F.lit(0.0)
    )


def farthest_per_set(points: DataFrame, centers: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` points farthest from each center set, with a 1-based ``rank``."""
    candidates = nearest_per_set(points, centers, ["point_id"], farthest=count)
    return top_per_group(candidates, ["set_name"], farthest_first_order(), count)


def kcenter_objective(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Compute the objective of each center set and its 1-based ``rank``, lowest objective first."""
    require_integer("z", z, 0)
    scores = (
        farthest_per_set(points, centers, z + 1)
        .groupBy("set_name")
        .agg(_distance_at_rank(z + 1).alias("objective"))
    )
    scored = (
        count_centers_per_set(centers)
        .join(scores, "set_name", "left")
        .fillna({"objective": 0.0})
    )
    return scored.withColumn(
        "rank", F.row_number().over(Window.orderBy("objective", "set_name"))
    )


def farthest_point(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the point farthest from each center set, which is where the next center would be placed."""
    return farthest_per_set(points, centers, 1).select(
        "set_name", "point_id", "center_rank", "distance"
    )


def center_weights(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Count the points assigned to each center of each set as ``weight``."""
    center_keys = ["set_name", "center_rank"]
    counts = (
        nearest_per_set(points, centers)
        .groupBy(*center_keys)
        .agg(F.count("*").alias("weight"))
    )
    return (
        centers.select(*center_keys)
        .join(counts, center_keys, "left")
        .fillna({"weight": 0})
    )


def coverage_by_radius(
    points: DataFrame, centers: DataFrame, radii: Sequence[float]
) -> DataFrame:
    """Compute the count and weight of uncovered points for each center set and radius."""

    def sum_weight_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("weight"))), F.lit(0.0))

    def build_coverage_struct(radius: float) -> Column:
        is_uncovered = F.col("exceeded") > sorted(radii).index(radius)
        return F.struct(
            F.lit(radius).alias("radius"),
            F.sum(F.when(is_uncovered, F.col("points")).otherwise(0)).alias(
                "n_uncovered"
            ),
            sum_weight_if(is_uncovered).alias("uncovered_weight"),
            sum_weight_if(F.lit(True)).alias("total_weight"),
        )

    num_radii_exceeded = sum(
        (F.col("distance") > radius).cast("int") for radius in radii
    )
    distance_buckets = (
        nearest_per_set(points, centers, ["weight"])
        .groupBy("set_name", num_radii_exceeded.alias("exceeded"))
        .agg(F.count("*").alias("points"), F.sum("weight").alias("weight"))
    )
    grouped_by_set = (
        count_centers_per_set(centers)
        .join(distance_buckets, "set_name", "left")
        .groupBy("set_name")
    )
    return grouped_by_set.agg(
        F.array(*map(build_coverage_struct, radii)).alias("radii")
    ).select("set_name", F.inline("radii"))


def approx_objective(
    points: DataFrame, centers: DataFrame, per_mille: Sequence[int]
) -> DataFrame:
    """Estimate each set's objective with a quantile sketch, with ``z`` given in thousandths of the point count.

    The estimate equals the exact objective for some number of outliers within ``1 + n / 10000`` of z.
    """
    quantiles = F.percentile_approx(
        "distance", [1 - rate / 1000 for rate in per_mille], SKETCH_ACCURACY
    )
    set_quantiles = (
        nearest_per_set(points, centers)
        .groupBy("set_name")
        .agg(F.count("*").alias("n"), quantiles.alias("at"))
    )
    estimates = (
        F.struct(
            F.lit(rate).alias("outliers_per_mille"),
            F.expr(f"n * {rate:d} div 1000").alias("z"),
            F.get("at", index).alias("objective_estimate"),
        )
        for index, rate in enumerate(per_mille)
    )
    return set_quantiles.select("set_name", F.inline(F.array(*estimates)))


def objective_by_prefix(
    points: DataFrame, centers: DataFrame, z_values: Sequence[int]
) -> DataFrame:
    """Compute the objective of the first ``k`` centers for every k and every ``z`` in ``z_values``, in one scan."""
    max_centers = Limits.of(centers, get_dimension(centers)).broadcast_rows
    rows = centers.select("center_rank", "coords").take(max_centers + 1)
    if len(rows) > max_centers:
        raise ValueError(f"objectives are listed for at most {max_centers} values of k")
    ordered_centers = CenterSet.of(rows).axes.T if rows else []
    top_n = max(z_values) + 1

    def compute_top_distances(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_sq_dists = [np.empty(0)] * len(ordered_centers)
        for block in iter_blocks(batches):
            axes, sq_dists = to_axes(block["coords"]), np.inf
            for index, center in enumerate(ordered_centers):
                sq_dists = np.minimum(
                    sq_dists, distances.squared_distances(axes, center)
                )
                merged = np.concatenate([top_sq_dists[index], sq_dists])
                top_sq_dists[index] = (
                    np.partition(merged, -top_n)[-top_n:]
                    if len(merged) > top_n
                    else merged
                )
        for index, sq_dists in enumerate(top_sq_dists):
            yield pa.record_batch(
                {
                    "k": np.full(len(sq_dists), index + 1, np.int32),
                    "distance": np.sqrt(sq_dists),
                }
            )

    top_per_partition = points.select("coords").mapInArrow(
        compute_top_distances, "k int, distance double"
    )
    objectives = (
        F.struct(F.lit(z).alias("z"), _distance_at_rank(z + 1).alias("objective"))
        for z in z_values
    )
    return (
        top_per_group(top_per_partition, ["k"], [F.desc("distance")], top_n)
        .groupBy("k")
        .agg(F.array(*objectives).alias("objectives"))
        .select("k", F.inline("objectives"))
    )


def cluster_radii(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Compute each cluster's member count, outlier count and radius, with the z farthest points overall as outliers."""
    is_member = ~F.col("is_outlier")
    clusters = (
        with_outlier_flag(assign_nearest(points, centers), z)
        .groupBy("center_rank")
        .agg(
            F.count_if(is_member).alias("n_members"),
            F.count_if(~is_member).alias("n_outliers"),
            F.max(F.when(is_member, F.col("distance"))).alias("radius"),
        )
    )
    return centers.select("center_rank").join(clusters, "center_rank", "left").fillna(0)


def farthest_per_cluster(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the farthest member of each non-empty cluster."""
    farthest = F.min(
        F.struct((-F.col("distance")).alias("negated"), "point_id", "distance")
    )
    clusters = (
        assign_nearest(points, centers)
        .groupBy("center_rank")
        .agg(farthest.alias("farthest"))
    )
    return clusters.select("center_rank", "farthest.point_id", "farthest.distance")


def cluster_profiles(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute each cluster's size, distinct source count, centroid and exact distance quantiles."""
    axes = axis_names(get_dimension(points))
    assigned = checkpoint(
        with_nearest(points.select("point_id", "coords", "source_id"), centers)
    )
    profiles = assigned.groupBy("center_rank").agg(
        F.count("*").alias("n_points"),
        F.count_distinct("source_id").alias("n_sources"),
        *(
            F.avg(F.get("coords", axis)).alias(f"mean_{name}")
            for axis, name in enumerate(axes)
        ),
    )
    quantiles = {"median_distance": Fraction(1, 2), "p95_distance": Fraction(95, 100)}
    return profiles.join(
        exact_quantiles(assigned, ["center_rank"], "distance", quantiles), "center_rank"
    )


def center_removal_impact(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Compute the leave-one-out impact of each center: points reassigned, maximum added distance and new objective.

    Only the removed center's members are reassigned, and their distances never decrease. The z+1 largest
    distances after removal are therefore among its members' z+1 largest new distances and the current z+1 largest.
    """
    validate_outlier_count(points, z)
    assigned = checkpoint(two_nearest(points, centers))
    reassignment_stats = assigned.groupBy("center_rank").agg(
        F.count("*").alias("n_moved"),
        F.max(F.col("second_distance") - F.col("distance")).alias("max_added_distance"),
    )
    reassigned_top = (
        top_per_group(assigned, ["center_rank"], [F.desc("second_distance")], z + 1)
        .groupBy("center_rank")
        .agg(F.collect_list("second_distance").alias("moved"))
    )
    current_top = first_rows(assigned, [F.desc("distance")], z + 1).agg(
        F.collect_list(F.struct("center_rank", "distance"))
    )
    current_top_json = current_top.select(F.to_json(current_top[0])).first()[0]
    unaffected_top = F.filter(
        F.from_json(F.lit(current_top_json), current_top.schema[0].dataType),
        lambda row: row.center_rank != F.col("center_rank"),
    )
    sorted_distances = F.sort_array(
        F.concat(unaffected_top.distance, F.coalesce("moved", F.array())), asc=False
    )
    removable_centers = centers.select("center_rank").filter(
        F.lit(len(centers.take(2)) == 2)
    )
    return (
        removable_centers.join(
            reassignment_stats.join(reassigned_top, "center_rank"),
            "center_rank",
            "left",
        )
        .select(
            "center_rank",
            "n_moved",
            "max_added_distance",
            F.get(sorted_distances, z).alias("objective_without"),
        )
        .fillna(0)
    )
