"""Loaders for the standard query input tables. Rows with invalid points are filtered out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.operators.points import filter_valid_points, filter_valid_weighted_points
from ballspark.sources.tables import read_table, stream_table

SPACE_DIMENSION = 3
FEATURE_DIMENSION = 24


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed transactions table."""
    return read_table(spark, data_dir, "invoice_lines")


def points(spark: SparkSession, data_dir: str, table_name: str = "points") -> DataFrame:
    """Load the valid rows of a table of three-dimensional points."""
    return filter_valid_points(read_table(spark, data_dir, table_name), SPACE_DIMENSION)


def load_point_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid points as a streaming DataFrame."""
    return filter_valid_points(stream_table(spark, data_dir, "points"), SPACE_DIMENSION)


def weighted_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weighted points (demand locations) that have valid coordinates and a valid weight."""
    return filter_valid_weighted_points(
        read_table(spark, data_dir, "weighted_points"), SPACE_DIMENSION
    )


def load_centers(
    spark: SparkSession, data_dir: str, set_name: str | None = None
) -> DataFrame:
    """Load the named center set, or all sets if ``set_name`` is None."""
    centers_df = points(spark, data_dir, "centers")
    return (
        centers_df
        if set_name is None
        else centers_df.filter(F.col("set_name") == set_name)
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid feature vectors (machine readings) as a point table with labels."""
    vectors_df = read_table(spark, data_dir, "feature_vectors")
    return filter_valid_points(vectors_df, FEATURE_DIMENSION).withColumnRenamed(
        "vector_id", "point_id"
    )
