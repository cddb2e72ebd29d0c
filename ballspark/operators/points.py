"""Cleaning and row-wise operators for point tables.

A point table has ``coords`` and a unique ``point_id``, which defines the order and breaks all ties.
A weighted table also has ``weight``. Other operators expect input validated by ``filter_valid_points``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer, require_non_negative
from ballspark.functions import vectors

DIMENSION_KEY = "dimension"


def with_dimension(points: DataFrame, dimension: int) -> DataFrame:
    """Store the dimension in the ``coords`` column metadata, so later operators need not read the data."""
    return points.withMetadata("coords", {DIMENSION_KEY: dimension})


def get_dimension(points: DataFrame) -> int:
    """Return the number of coordinates per point, or 1 for an empty table without dimension metadata."""
    metadata_dimension = points.schema["coords"].metadata.get(DIMENSION_KEY)
    if metadata_dimension:
        return metadata_dimension
    first_row = points.select(F.size("coords")).first()
    return first_row[0] if first_row else 1


def infer_dimension(df: DataFrame) -> int:
    """Infer the dimension of an unvalidated table from its first finite vector, or return 1 if it has none."""
    first_coords = first_location(df.filter(vectors.is_finite_vector(F.col("coords"))))
    return len(first_coords) if first_coords else 1


def filter_valid_points(
    df: DataFrame, dimension: int, strict: bool = False
) -> DataFrame:
    """Keep rows whose ``coords`` are ``dimension`` finite numbers. If ``strict``, invalid rows fail the job."""
    require_integer("dimension", dimension, 1)
    is_valid = vectors.is_valid_point(F.col("coords"), dimension)
    if strict:
        error_message = F.format_string(
            f"not {dimension} finite coordinates: %s", F.col("coords").cast("string")
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return with_dimension(df.filter(is_valid), dimension)


def filter_valid_weighted_points(df: DataFrame, dimension: int) -> DataFrame:
    """Keep valid points whose ``weight`` is finite and non-negative."""
    return filter_valid_points(df, dimension).filter(
        vectors.is_valid_weight(F.col("weight"))
    )


def with_unit_weights(points: DataFrame) -> DataFrame:
    """Set every point's weight to 1."""
    return points.withColumn("weight", F.lit(1.0))


def with_default_weights(points: DataFrame) -> DataFrame:
    """Cast ``weight`` to double, defaulting to 1 if the column is missing."""
    if "weight" in points.columns:
        return points.withColumn("weight", F.col("weight").cast("double"))
    return with_unit_weights(points)


def total_weight(points: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the sum of the weights, which is 0 for empty input."""
    return points.agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total_weight"))


def with_squared_distance(
    points: DataFrame, target: Sequence[float] | Column
) -> DataFrame:
    """Add the ``squared_distance`` to a point, or to a vector column."""
    return points.withColumn(
        "squared_distance", vectors.squared_distance("coords", target)
    )


def with_distance(points: DataFrame, target: Sequence[float] | Column) -> DataFrame:
    """Add the Euclidean ``distance`` to a point, or to a vector column."""
    return points.withColumn("distance", vectors.distance("coords", target))


def ball_membership(
    points: DataFrame, center: Sequence[float], radius: float
) -> DataFrame:
    """Add ``in_ball``: whether the point lies in the closed ball around ``center``."""
    require_non_negative("radius", radius)
    return points.withColumn("in_ball", vectors.distance("coords", center) <= radius)


def first_location(
    points: DataFrame, order_col: str = "point_id"
) -> list[float] | None:
    """Return the coordinates of the first point by ``order_col``, or None for an empty table."""
    first_row = points.orderBy(order_col).select("coords").first()
    return first_row.coords if first_row else None


def aggregate_by_location(points: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per distinct location, with ``coords`` and the given aggregates. Normalizes -0 to 0."""
    dimension = get_dimension(points)
    if dimension > vectors.MAX_UNROLLED_DIMENSION:
        return with_dimension(points.groupBy("coords").agg(*aggregates), dimension)
    # Scalar keys aggregate about three times as fast as one array key.
    axis_names = vectors.axis_names(dimension)
    grouped = points.groupBy(*vectors.axis_columns(dimension)).agg(*aggregates)
    return with_dimension(
        grouped.withColumn("coords", F.array(*axis_names)).drop(*axis_names), dimension
    )


def collapse_locations(points: DataFrame) -> DataFrame:
    """Deduplicate points by location, keeping the lowest ``point_id`` and summing the weights."""
    merged = aggregate_by_location(
        with_default_weights(points),
        F.min("point_id").alias("point_id"),
        F.sum("weight").alias("weight"),
    )
    return merged.select("point_id", "coords", "weight")


def with_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Add ``cell``, a hash of the point's cell in a square grid. Hash collisions are rare but possible."""
    return points.withColumn(
        "cell",
        F.xxhash64(vectors.snap_to_grid("coords", get_dimension(points), cell_size)),
    )


def aggregate_by_cell(
    points: DataFrame, cell_size: float, *aggregates: Column
) -> DataFrame:
    """Return one row per occupied ``cell``, with the given aggregates.

    ``point_id`` and ``earliest`` are the id and location of the cell's lowest-id point. ``coords`` is the
    center of its points' bounding box, and ``spread`` is the distance from that center to a corner.
    """
    dimension = get_dimension(points)
    cells = with_cell(points, cell_size).groupBy("cell")
    boxes = cells.agg(
        F.min("point_id").alias("point_id"),
        vectors.per_axis_array("min_by(coords[{i}], point_id)", dimension).alias(
            "earliest"
        ),
        vectors.per_axis_array("min(coords[{i}])", dimension).alias("low"),
        vectors.per_axis_array("max(coords[{i}])", dimension).alias("high"),
        *aggregates,
    )
    centered = boxes.withColumn(
        "coords",
        vectors.per_axis_array("low[{i}] + (high[{i}] - low[{i}]) / 2", dimension),
    )
    squared_terms = (
        f"pow(greatest(high[{i}] - coords[{i}], coords[{i}] - low[{i}]), 2)"
        for i in range(dimension)
    )
    with_spread = centered.withColumn(
        "spread", F.sqrt(F.expr(" + ".join(squared_terms)))
    )
    return with_dimension(with_spread.drop("low", "high"), dimension)


def non_center_points(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the distinct locations in ``points`` that are not in ``centers``, using a single aggregation."""
    flagged = points.select("coords", F.lit(False).alias("taken")).unionByName(
        centers.select("coords", F.lit(True).alias("taken"))
    )
    return (
        aggregate_by_location(flagged, F.bool_or("taken").alias("taken"))
        .filter(~F.col("taken"))
        .select("coords")
    )


def with_axes(points: DataFrame, dimension: int) -> DataFrame:
    """Expand ``coords`` into the scalar columns ``x1``, ``x2``, ..., preserving column order."""
    coords_index = points.columns.index("coords")
    return points.select(
        *points.columns[:coords_index],
        *vectors.axis_columns(dimension),
        *points.columns[coords_index + 1 :],
    )
