"""Schemas and batch and streaming readers for the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_TABLE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "invoice_lines": (
        "invoice_no string, product_id string, description string, quantity int, invoice_ts timestamp_ntz, "
        "unit_price double, customer_id bigint, country string, load_date date"
    ),
    "invoice_text": LINE_TABLE_SCHEMA,
    "point_text": LINE_TABLE_SCHEMA,
    "point_files": LINE_TABLE_SCHEMA,
    "points": "point_id bigint, coords array<double>, source_id bigint, seen_ts timestamp_ntz",
    "weighted_points": "point_id bigint, coords array<double>, weight double",
    "sites": "site_id bigint, coords array<double>",
    "centers": "center_id bigint, set_name string, center_rank int, coords array<double>",
    "feature_vectors": "vector_id bigint, coords array<double>, label string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table under ``data_dir``, either a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data using the schema of the named standard table."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from ``data_dir``."""
    return read_parquet(spark, get_table_path(data_dir, table), table)


def stream_parquet(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` using the schema of the named standard table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from ``data_dir`` as a stream."""
    # The file stream source rejects a single-file path but accepts a glob pattern matching only that file.
    return stream_parquet(spark, get_table_path(data_dir, f"{{{table}}}"), table)
