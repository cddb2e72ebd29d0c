"""Document keys, and helpers for joining per-document results back to the input rows.

A document is keyed by its ``doc_id`` and a 63-bit hash of its text. Rows that match on both are treated
as one document and get the same result, while different texts stay distinct even if millions share an ID.
Null IDs sort last.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ballspark.limits import Limits
from ballspark.llm.storage import materialize
from ballspark.llm.texts import text_bytes

MAX_DOC_ID = 2**63 - 1
DOC_KEY = ("id", "text_hash")
DOC_KEY_FIELDS = "id long, text_hash long"

# Per-row broadcast overhead, excluding the payload. Converts the session's row limit into a byte limit.
ROW_BYTES = 64


def key_columns() -> list[Column]:
    """Build the ``DOC_KEY`` columns from ``doc_id`` and ``text``. The hash is negative unless ``doc_id`` is null."""
    key_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    sign_bit = F.shiftleft(F.col("doc_id").isNotNull().cast("long"), 63)
    return [
        key_id.alias("id"),
        F.shiftrightunsigned(F.xxhash64(text_bytes()), 1)
        .bitwiseOR(sign_bit)
        .alias("text_hash"),
    ]


def doc_id_from_key(struct_column: str | None = None) -> Column:
    """Recover ``doc_id`` from the key columns, or from the key fields of ``struct_column`` if given."""
    key_id, text_hash = (
        F.col(struct_column)[field] if struct_column else F.col(field)
        for field in DOC_KEY
    )
    return F.when(text_hash < 0, key_id)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text`` as bytes."""
    return docs.select(*key_columns(), text_bytes().alias("text"))


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def materialize_and_check_broadcast(
    df: DataFrame, payload_bytes: Column | int = 0
) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and return it along with whether its observed size is small enough to broadcast."""
    metrics = Observation()
    materialized = materialize(
        df.observe(
            metrics, F.sum(F.lit(ROW_BYTES).cast("long") + payload_bytes).alias("bytes")
        )
    )
    return (
        materialized,
        (metrics.get["bytes"] or 0) <= Limits.of(df).broadcast_rows * ROW_BYTES,
    )


def join_as_struct(
    docs: DataFrame, results: DataFrame, column: str, how: str = "left"
) -> DataFrame:
    """Join ``results``, which has at most one row per key, to ``docs`` as a struct named ``column``."""
    join_condition = [
        key == F.col(column)[field]
        for key, field in zip(key_columns(), DOC_KEY, strict=True)
    ]
    return docs.join(results.select(F.struct("*").alias(column)), join_condition, how)


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Flatten a struct column into top-level columns, replacing existing columns with the same names."""
    fields = df.schema[column].dataType.names
    return df.withColumns({field: F.col(column)[field] for field in fields}).drop(
        column
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct expression as columns, replacing existing columns with the same names."""
    temp_column = unique_column_name(df)
    return flatten_struct(df.withColumn(temp_column, struct), temp_column)
