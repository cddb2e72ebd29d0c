"""Customer segmentation and outlier detection on features derived from transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.checkpoints import checkpoint
from ballspark.operators.centers import with_nearest
from ballspark.operators.points import collapse_locations, with_dimension
from ballspark.operators.popularity import filter_purchases
from ballspark.operators.ranking import top_rows
from ballspark.operators.traversal import farthest_first
from ballspark.plans.clustering import find_centers

LEVEL_SOURCE_COLUMNS = {
    "product_level": "n_products",
    "invoice_level": "n_invoices",
    "quantity_level": "total_quantity",
}


def customer_profiles(transactions: DataFrame) -> DataFrame:
    """Aggregate purchases per customer: distinct product and invoice counts, and total and maximum quantity."""
    return (
        filter_purchases(transactions)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("product_id").alias("n_products"),
            F.count_distinct("invoice_no").alias("n_invoices"),
            F.sum("quantity").alias("total_quantity"),
            F.max("quantity").alias("max_quantity"),
        )
    )


def _log2_bucket(count_col: str) -> Column:
    """Compute ``floor(log2(1 + count))`` using exact integer arithmetic."""
    return F.length(F.bin(F.col(count_col) + 1)) - 1


def _profiles_to_points(profiles: DataFrame, features: list[Column]) -> DataFrame:
    coords = F.array(*features).cast("array<double>")
    points = profiles.withColumns({"point_id": F.col("customer_id"), "coords": coords})
    return checkpoint(with_dimension(points, len(features)))


def customer_segments(transactions: DataFrame, n_segments: int) -> DataFrame:
    """Return each customer's three activity levels, ``segment`` and ``distance`` to the segment center.

    Levels are integers, so there are few distinct coordinates and the traversal runs on deduplicated points.
    """
    levels = [
        _log2_bucket(count_col).alias(level_col)
        for level_col, count_col in LEVEL_SOURCE_COLUMNS.items()
    ]
    points = _profiles_to_points(
        customer_profiles(transactions).select("customer_id", *levels),
        list(map(F.col, LEVEL_SOURCE_COLUMNS)),
    )
    centers = farthest_first(checkpoint(collapse_locations(points)), n_segments)
    assigned = with_nearest(
        points, centers.withColumnRenamed("center_rank", "segment"), "segment"
    )
    return assigned.select("customer_id", *LEVEL_SOURCE_COLUMNS, "segment", "distance")


def customer_outliers(
    transactions: DataFrame, k: int, z: int, shards: int
) -> DataFrame:
    """Return the z customers farthest from k typical customers, with their profile and nearest typical customer.

    Profiles are compared on a log2 scale, so a distance of 1 corresponds to a factor of two in one feature.
    """
    profiles = customer_profiles(transactions)
    points = _profiles_to_points(
        profiles, [F.log2(F.col(name) + 1.0) for name in profiles.columns[1:]]
    )
    assigned = with_nearest(points, find_centers(points, k, z, shards), "center_id")
    return top_rows(assigned, "distance", "point_id", z, "outlier_rank").select(
        "outlier_rank",
        *profiles.columns,
        F.col("center_id").alias("typical_customer_id"),
        "distance",
    )
