"""Small general-purpose column builders."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id stores the row index within a partition in this many low bits.
ROW_BITS = 33


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def explode_range(count: int) -> Column:
    """Explode each row into ``count`` rows, numbered from 0."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expensive expression once per row, for use in ``select`` or ``withColumn``.

    The optimizer inlines a projected expression into every predicate that references it. It does not
    inline through a generator, so exploding a one-element array prevents repeated evaluation.
    """
    return F.explode_outer(F.array(expression))
