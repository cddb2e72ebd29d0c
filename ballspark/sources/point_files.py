"""Parse text files with one point per line, given as comma-separated decimals of any dimension.

The dimension is inferred from the first numeric line. Numeric lines with a different field count are ragged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballspark.checkpoints import checkpoint_with_count, observe_count
from ballspark.functions.columns import evaluate_once
from ballspark.functions.parsing import is_blank, parse_decimals
from ballspark.functions.vectors import is_finite_vector
from ballspark.operators.points import with_dimension
from ballspark.operators.ranking import SLICE_COL, with_position, with_slices
from ballspark.sources.lines import (
    filter_accepted_lines,
    read_lines,
    raise_on_rejected_lines,
    filter_rejected_lines,
    with_line_numbers,
)
from ballspark.timing import log

# Sentinel ``width`` values for lines that do not contain a point.
BLANK_LINE_WIDTH = 0
MALFORMED_LINE_WIDTH = -1


def _parse_point_lines(lines: DataFrame) -> DataFrame:
    """Add ``coords`` (null for non-numeric lines) and ``width`` (the field count, or a sentinel value)."""
    values = F.col("_values")
    is_numeric = is_finite_vector(values)
    width = (
        F.when(is_numeric, F.size(values))
        .when(is_blank(F.col("line")), BLANK_LINE_WIDTH)
        .otherwise(MALFORMED_LINE_WIDTH)
    )
    parsed_df = lines.withColumn(
        "_values", evaluate_once(parse_decimals(F.col("line")))
    )
    return parsed_df.select(
        *lines.columns, F.when(is_numeric, values).alias("coords"), width.alias("width")
    )


def _infer_dimension(keys: list[str]) -> Column:
    """Return a window expression for the width of the first numeric line. Expects rows aggregated by width."""
    return F.min_by("width", F.when(F.col("width") > 0, F.col("first_line"))).over(
        Window.partitionBy(*keys)
    )


def numbered_points(
    lines: DataFrame, per_file: bool = True, dimension: int | None = None
) -> DataFrame:
    """Parse a line table, adding a 1-based line number and a rejection ``reason`` or 0-based ``point_no``.

    With ``per_file``, each file is a separate point set; otherwise all files form one. Lines are numbered
    within ``line_id`` range slices, and per-slice aggregates supply the offsets and the dimension, so even
    a single large file is processed in parallel.
    """
    keys = ["file_name"] if per_file else []
    slice_keys = [*keys, SLICE_COL]
    parsed_df = _parse_point_lines(with_slices(lines, lines.count(), F.col("line_id")))
    is_valid = F.col("width").eqNullSafe(F.col("dimension"))
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        parsed_df.groupBy(*slice_keys, "width")
        .agg(F.min("line_id").alias("first_line"), F.count("*").alias("size"))
        .withColumn(
            "dimension", F.lit(dimension) if dimension else _infer_dimension(keys)
        )
        .groupBy(*slice_keys, "dimension")
        .agg(
            F.sum("size").alias("lines"),
            F.sum(F.when(is_valid, F.col("size"))).alias("points"),
        )
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(offset_window), F.lit(0))
                for name in ("lines", "points")
            }
        )
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reason = F.when(F.col("width") == BLANK_LINE_WIDTH, "blank").when(
        F.col("width") == MALFORMED_LINE_WIDTH, "unreadable"
    )
    return parsed_df.join(offsets_df, slice_keys).select(
        *lines.columns,
        "coords",
        reason.when(~is_valid, "ragged").alias("reason"),
        (F.col("lines") + F.count("*").over(slice_window)).alias(
            "line_no" if per_file else "line_no_overall"
        ),
        (F.col("points") + F.count_if(is_valid).over(slice_window) - 1).alias(
            "point_no"
        ),
    )


def parse_points_per_file(lines: DataFrame) -> DataFrame:
    """Parse each file as a separate point set: ``file_name``, a consecutive 0-based ``point_no`` and ``coords``."""
    return filter_accepted_lines(numbered_points(lines)).select(
        "file_name", "point_no", "coords"
    )


def parse_point_set(lines: DataFrame, dimension: int | None = None) -> DataFrame:
    """Parse all files as a single point set: a 0-based ``point_id`` in line order, and ``coords``."""
    points = filter_accepted_lines(
        numbered_points(lines, per_file=False, dimension=dimension)
    )
    points = points.select(F.col("point_no").alias("point_id"), "coords")
    return with_dimension(points, dimension) if dimension else points


def materialize_point_set(lines: DataFrame, dimension: int | None = None) -> DataFrame:
    """Like ``parse_point_set``, but checkpoint the result for reuse. The text is read and parsed only once."""
    lines, get_line_count = observe_count(lines.select("line_id", "line"))
    width = F.col("width")
    is_candidate = width == dimension if dimension else width > 0
    numeric_df, count = checkpoint_with_count(
        _parse_point_lines(lines).filter(is_candidate).drop("line")
    )
    dimension = (
        dimension or numeric_df.agg(F.min_by("width", "line_id")).first()[0] or 1
    )
    numbered_df = with_position(
        numeric_df.filter(width == dimension), count, F.col("line_id")
    )
    points, count = checkpoint_with_count(
        numbered_df.select((F.col("position") - 1).alias("point_id"), "coords")
    )
    log.info("skipped %d lines that hold no point", get_line_count() - count)
    return with_dimension(points, dimension)


def get_rejected_point_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are blank, malformed or ragged for their file, with their line numbers."""
    return filter_rejected_lines(numbered_points(lines))


def audit_point_files(lines: DataFrame) -> DataFrame:
    """Report each file's dimension and its counts of lines, points, distinct locations and rejections by reason."""
    by_location = _parse_point_lines(lines).groupBy("file_name", "width", "coords")
    width_stats_df = (
        by_location.agg(
            F.min("line_id").alias("first_line"), F.count("*").alias("size")
        )
        .groupBy("file_name", "width")
        .agg(
            F.min("first_line").alias("first_line"),
            F.sum("size").alias("size"),
            F.count("*").alias("locations"),
        )
        .withColumn("dimension", _infer_dimension(["file_name"]))
    )
    width = F.col("width")
    is_valid = F.col("width") == F.col("dimension")

    def sum_if(condition: Column, value_col: str = "size") -> Column:
        return F.sum(F.when(condition, F.col(value_col)).otherwise(0))

    return width_stats_df.groupBy("file_name", "dimension").agg(
        F.sum("size").alias("n_lines"),
        sum_if(is_valid).alias("n_points"),
        sum_if((width > 0) & ~is_valid).alias("n_ragged"),
        sum_if(width == BLANK_LINE_WIDTH).alias("n_blank"),
        sum_if(width == MALFORMED_LINE_WIDTH).alias("n_unreadable"),
        sum_if(is_valid, "locations").alias("n_locations"),
    )


def read_points(
    spark: SparkSession, path: str, dimension: int | None = None, strict: bool = False
) -> DataFrame:
    """Read point files as a single point set. Invalid lines are skipped, or raise an error if ``strict``."""
    lines = read_lines(spark, path)
    if strict:
        raise_on_rejected_lines(
            numbered_points(
                with_line_numbers(lines), per_file=False, dimension=dimension
            )
        )
    return parse_point_set(lines, dimension)
