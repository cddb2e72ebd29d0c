"""Partitioning utilities, plus joins and aggregations that tolerate key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint_with_count
from ballspark.kernels.arrays import iter_blocks
from ballspark.limits import Limits, get_shuffle_partitions, estimate_task_count

# Maximum number of partial results merged by one task.
MERGE_FAN_IN = 256

# Maximum length of an intermediate array built for explode.
EXPLODE_BATCH_SIZE = 65_536


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def extend_schema(df: DataFrame, columns: Sequence[str], fields_ddl: str) -> StructType:
    """Build a schema from the given columns of ``df`` followed by the fields in ``fields_ddl``."""
    return StructType(
        [*(df.schema[name] for name in columns), *StructType.fromDDL(fields_ddl)]
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which Spark reads without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_to_local_table(df: DataFrame) -> DataFrame:
    """Collect a table whose size is bounded by parameters, such as k centers, into a local relation."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count, ``n_rows``."""
    return df.agg(F.count("*").alias("n_rows"))


def replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering copies from 1. Counts must be positive but may be very large."""
    batch_starts = df.withColumn(
        index_col, F.explode(F.sequence(F.lit(1), count_col, F.lit(EXPLODE_BATCH_SIZE)))
    )
    return batch_starts.withColumn(
        index_col,
        F.explode(
            F.sequence(
                index_col,
                F.least(count_col, F.col(index_col) + (EXPLODE_BATCH_SIZE - 1)),
            )
        ),
    )


def spread(scan: DataFrame, min_partitions: int) -> DataFrame:
    """Ensure a scan has at least ``min_partitions`` partitions, shuffling only if it has fewer."""
    require_integer("partitions", min_partitions, 1)
    return (
        scan
        if scan.rdd.getNumPartitions() >= min_partitions
        else scan.repartition(min_partitions)
    )


def assign_shards(
    df: DataFrame, num_shards: int, id_col: str = "point_id", seed: int | None = None
) -> DataFrame:
    """Add a 0-based ``shard`` derived only from the id, so it is stable across reruns and partitionings.

    Without a seed, the shard is the id modulo ``num_shards``. With a seed, the id is hashed first,
    which keeps shards balanced when ids follow a pattern.
    """
    require_integer("shards", num_shards, 1)
    shard_key = F.col(id_col) if seed is None else F.xxhash64(F.lit(seed), id_col)
    return df.withColumn("shard", F.pmod(shard_key, num_shards).cast("int"))


def approx_hash_sample(
    df: DataFrame, key: str, size: int, rows: int, seed: int = 0
) -> DataFrame:
    """Take a deterministic uniform sample of slightly more than ``size`` rows. ``rows`` is the input row count."""
    fraction = (1.25 * size + 32) / max(rows, 1)
    return (
        df
        if fraction >= 1
        else df.where(F.xxhash64(key, F.lit(seed)) < int((fraction - 0.5) * 2**64))
    )


def hash_sample(
    df: DataFrame, key: str, size: int, rows: int, seed: int = 0
) -> DataFrame:
    """Limit ``approx_hash_sample`` to at most ``size`` rows, so that it is safe to collect."""
    return (
        approx_hash_sample(df, key, size, rows, seed)
        .orderBy(F.xxhash64(key, F.lit(seed)))
        .limit(size)
    )


def repartition_and_group(
    df: DataFrame, keys: Sequence[str], partition_expr: str | None = None
) -> GroupedData:
    """Group by ``keys`` for expensive Python UDFs, using all of the session's shuffle partitions.

    Adaptive query execution would otherwise coalesce small but slow groups into one task. Groups with
    consecutive values of the SQL ``partition_expr`` go to different tasks; without it, the keys are hashed.
    """
    num_partitions = get_shuffle_partitions(df)
    partition_id = F.pmod(
        F.xxhash64(*keys) if partition_expr is None else F.expr(partition_expr),
        num_partitions,
    ).cast("int")
    return (
        df.withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .groupBy("_task", *keys)
    )


def fold_partitions(
    df: DataFrame, summarize: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Reduce each partition to a bounded-size summary, loading only one block at a time.

    ``summarize`` receives the current summary followed by new rows, and returns the updated summary.
    """

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for block in iter_blocks(batches):
            summary = summarize(
                block if summary is None else pa.concat_tables([summary, block])
            )
        if summary is not None:
            yield from summary.to_batches()

    return df.mapInArrow(fold, df.schema)


def merge_layer_widths(partial_results: DataFrame, fan_in: int) -> list[int]:
    """Return the partition count of each merge layer needed to reduce one result per task to at most ``fan_in``."""
    fan_in = max(2, fan_in)
    widths = [estimate_task_count(partial_results)]
    while widths[-1] > fan_in:
        widths.append(-(-widths[-1] // fan_in))
    return widths[1:]


def gather_partitions(df: DataFrame, width: int) -> DataFrame:
    """Shuffle whole input partitions into ``width`` partitions. The mapping is stable under recomputation."""
    return (
        df.withColumn("_from", F.spark_partition_id())
        .repartitionById(width, "_from")
        .drop("_from")
    )


def merge_summaries(
    summaries: DataFrame, summarize: Callable[[pa.Table], pa.Table], rows: int
) -> DataFrame:
    """Tree-reduce per-partition summaries, of up to ``rows`` rows each, into a single summary."""
    for width in merge_layer_widths(
        summaries, min(MERGE_FAN_IN, Limits.of(summaries).task_rows // rows)
    ):
        summaries = fold_partitions(gather_partitions(summaries, width), summarize)
    return fold_partitions(summaries.repartition(1), summarize)


def deduplicate_within_blocks(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each block. Unlike a partial aggregate, this works on streams.

    Each block is also sorted, since shuffle data compresses better when equal values are adjacent.
    """
    sort_keys = [(name, "ascending") for name in df.columns]

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield from block.group_by(block.column_names, use_threads=False).aggregate(
                []
            ).sort_by(sort_keys).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    width: int = 1,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, tolerating key skew in ``rows``.

    The lookup is broadcast if it fits the broadcast limit for rows of ``width`` values. Otherwise only
    its hot keys are broadcast, to avoid shuffling their rows, and the other keys use a sort-merge join.
    """
    lookup, lookup_count = checkpoint_with_count(lookup)
    if lookup_count <= Limits.of(rows, width).broadcast_rows:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return skewed_join(rows, lookup, group_sizes(rows, keys), how, width)


def skewed_join(
    rows: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    how: str = "inner",
    width: int = 1,
) -> DataFrame:
    """Run the shuffle path of ``lookup_join``, given the ``group_sizes`` of at least the hot keys of ``rows``."""
    keys = key_counts.drop("_rows").columns
    limits = Limits.of(rows, width)
    oversized_groups = key_counts.where(F.col("_rows") > limits.task_rows).orderBy(
        F.desc("_rows"), *keys
    )
    hot_keys, num_hot_keys = checkpoint_with_count(
        oversized_groups.limit(limits.broadcast_rows).select(*keys)
    )
    if not num_hot_keys:
        return rows.join(lookup.hint("merge"), keys, how)
    hot_keys = F.broadcast(hot_keys)
    hot_rows = rows.join(hot_keys, keys, "semi").join(
        F.broadcast(lookup.join(hot_keys, keys, "semi")), keys, how
    )
    return hot_rows.unionByName(
        rows.join(hot_keys, keys, "anti").join(lookup.hint("merge"), keys, how)
    )


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count of each group as ``_rows``."""
    return df.groupBy(*keys).agg(F.count("*").alias("_rows"))
