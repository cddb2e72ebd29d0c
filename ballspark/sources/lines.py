"""Read raw text into a line table with columns ``line_id``, ``file_name`` and ``line``.

``line_id`` is unique and increases by file name, then by line order within the file. It is not consecutive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.checkpoints import checkpoint_with_count
from ballspark.functions.columns import ROW_BITS, row_index_in_partition
from ballspark.operators.partitioning import lookup_join
from ballspark.operators.ranking import with_position


class MalformedLineError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a line table whose IDs follow file order, however Spark assigns splits to tasks.

    Only the list of splits is sorted. Each line ID holds the split number in its high bits and the
    row index within the input partition in its low bits.
    """
    split_keys = ["file_name", "split_start"]
    raw_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        row_index_in_partition().alias("place"),
        F.col("value").alias("line"),
    )
    splits_df = with_position(
        *checkpoint_with_count(raw_df.select(*split_keys).distinct()),
        F.struct(*split_keys),
        name="split_no",
    )
    line_id = F.shiftleft("split_no", ROW_BITS) + F.col("place")
    return lookup_join(raw_df, splits_df, split_keys, "left").select(
        line_id.alias("line_id"), "file_name", "line"
    )


def _select_file_name_and_line(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_unordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name`` and ``line`` only, which saves a scan when order does not matter."""
    return _select_file_name_and_line(spark.read.text(path))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the text files arriving under ``path`` as a stream with columns ``file_name`` and ``line``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_file_name_and_line(reader.text(path))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file."""
    return with_position(
        lines, lines.count(), F.col("line_id"), ["file_name"], "line_no"
    )


def filter_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines, i.e. those with a null rejection ``reason``."""
    return parsed_df.filter(F.col("reason").isNull())


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their file name, line number (if available), reason and raw text."""
    columns = [
        name
        for name in ("file_name", "line_no", "reason", "line")
        if name in parsed_df.columns
    ]
    return parsed_df.filter(F.col("reason").isNotNull()).select(*columns)


def clear_accepted_text(parsed_df: DataFrame) -> DataFrame:
    """Set the raw ``line`` text to null for successfully parsed lines."""
    return parsed_df.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )


def raise_on_rejected_lines(numbered_df: DataFrame) -> None:
    """Raise MalformedLineError for the first rejected line, if any. The input must be parsed and numbered."""
    first_rejected = (
        filter_rejected_lines(numbered_df).orderBy("file_name", "line_no").first()
    )
    if first_rejected is not None:
        raise MalformedLineError(
            f"{first_rejected.file_name}, line {first_rejected.line_no}: {first_rejected.reason}: {first_rejected.line!r}"
        )
