"""Expressions over vectors stored as ``array<double>``.

Squared differences are summed left to right, both here and in the NumPy kernels, so that results are
bit-identical and ties between equal distances break the same way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballspark.functions.columns import array_literal

# Distance expressions are unrolled up to this dimension, which keeps them in whole-stage codegen.
MAX_UNROLLED_DIMENSION = 16

# Half a grid cell, plus a tolerance for rounding error.
MAX_SNAP_ERROR = 0.5001


def is_finite_vector(vector: Column) -> Column:
    """Return true for a non-empty array without null, NaN or infinity, and false otherwise."""
    # array_contains returns null, not false, when the array contains a null.
    has_no_missing = ~F.array_contains(vector, math.nan)
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return F.coalesce(has_no_missing & is_bounded, F.lit(False))


def is_valid_point(vector: Column, dimension: int) -> Column:
    """Check whether a vector has exactly ``dimension`` elements, all finite."""
    return (F.size(vector) == dimension) & is_finite_vector(vector)


def is_valid_weight(weight: Column) -> Column:
    """Check whether a weight is finite and non-negative."""
    return (weight >= 0) & (weight < math.inf)


def sum_of_squares_sql(terms: Sequence[str], target: Sequence[float]) -> str:
    """Build SQL for the squared distance between scalar SQL ``terms`` and a constant point."""
    # Adding 0.0 normalizes -0.0. With both as literals, Spark's subexpression elimination can drop a term.
    diffs = (
        f"({term} - ({float(value) + 0.0!r}D))"
        for term, value in zip(terms, target, strict=True)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def squared_distance(vector_col: str, target: Sequence[float] | Column) -> Column:
    """Compute the squared Euclidean distance from the named column to a point or another column.

    Returns null if the vectors differ in length.
    """
    if not isinstance(target, Column):
        if len(target) <= MAX_UNROLLED_DIMENSION:
            terms = [f"get(`{vector_col}`, {axis})" for axis in range(len(target))]
            return F.when(
                F.size(vector_col) == len(target),
                F.expr(sum_of_squares_sql(terms, target)),
            )
        target = array_literal([float(value) for value in target], "double")
    squared_diffs = F.zip_with(vector_col, target, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def distance(vector_col: str, target: Sequence[float] | Column) -> Column:
    """Compute the Euclidean distance from the named column to a point or another column."""
    return F.sqrt(squared_distance(vector_col, target))


def in_box(vector_col: str, low: Sequence[float], high: Sequence[float]) -> Column:
    """Check whether a vector lies in the bounding box from ``low`` to ``high``, inclusive."""
    bounds = enumerate(zip(low, high, strict=True))
    return F.expr(
        " AND ".join(
            f"`{vector_col}`[{axis}] BETWEEN double('{a}') AND double('{b}')"
            for axis, (a, b) in bounds
        )
    )


def per_axis_array(template: str, length: int) -> Column:
    """Build an array by expanding a SQL ``template``, such as ``"avg(coords[{i}])"``, for each index ``{i}``.

    Aggregates over scalars can use hash aggregation, whereas aggregates over whole arrays cannot.
    """
    return F.expr(
        f"array({', '.join(template.format(i=index) for index in range(length))})"
    )


def snap_to_grid(vector_col: str, dimension: int, cell_size: float) -> Column:
    """Round a vector to the nearest grid point. No coordinate moves by more than ``MAX_SNAP_ERROR * cell_size``."""

    def snap(value: Column) -> Column:
        # Values too large to snap accurately are left unchanged. Adding 0.0 normalizes -0.0.
        snapped = F.rint(F.try_divide(value, F.lit(cell_size))) * cell_size
        return (
            F.when(
                F.abs(snapped - value) <= MAX_SNAP_ERROR * cell_size, snapped
            ).otherwise(value)
            + 0.0
        )

    return F.array(*(snap(F.get(vector_col, axis)) for axis in range(dimension)))


def axis_names(dimension: int) -> list[str]:
    """Return the scalar coordinate column names ``x1``, ``x2``, ..."""
    return [f"x{axis + 1}" for axis in range(dimension)]


def axis_columns(dimension: int, vector_col: str = "coords") -> list[Column]:
    """Expand a vector into scalar columns ``x1``, ``x2``, ..."""
    return [
        F.get(vector_col, axis).alias(name)
        for axis, name in enumerate(axis_names(dimension))
    ]
