"""Top-N, row numbering and exact quantiles that avoid sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ballspark.checkpoints import checkpoint_with_count
from ballspark.functions.columns import (
    array_literal,
    explode_range,
    row_index_in_partition,
)
from ballspark.limits import Limits, get_shuffle_partitions, estimate_task_count
from ballspark.operators.partitioning import (
    gather_partitions,
    hash_sample,
    lookup_join,
    merge_layer_widths,
    replicate_rows,
)

SLICE_COL = "_slice"
SAMPLES_PER_SLICE = 20
SKETCH_ACCURACY = 10_000
# Number of evenly spaced quantiles read from a sketch. The spacing is much wider than the sketch error.
SKETCH_STEPS = 1000

# Sorts can spill, so an extra merge layer is not worthwhile for fewer partial results than this.
MIN_MERGE_FAN_IN = 16


def _merge_fan_in(df: DataFrame, count: int) -> int:
    return max(MIN_MERGE_FAN_IN, Limits.of(df).task_rows // max(1, count))


def first_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order``.

    Each task emits only its local top rows. Intermediate merge layers are added if these would overload one task.
    """
    for width in merge_layer_widths(df, _merge_fan_in(df, count)):
        df = gather_partitions(
            df.sortWithinPartitions(*order).filter(row_index_in_partition() < count),
            width,
        )
    return df.orderBy(*order).limit(count)


def top_rows(
    df: DataFrame, score_col: str, key_col: str, count: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``count`` rows by ``score_col``, ranked from 1. Ties go to the lowest ``key_col``.

    If ``count`` is too large to sort in one task, a quantile sketch prunes scores that cannot qualify
    and the rest are ranked per slice. ``key_col`` must be unique, and neither column may be null.
    """
    if count <= Limits.of(df).small_rows:
        order = [F.desc(score_col), F.asc(key_col)]
        return first_rows(df, order, count).withColumn(
            rank_col, F.row_number().over(Window.orderBy(*order))
        )
    probabilities = array_literal(
        [step / SKETCH_STEPS for step in range(SKETCH_STEPS)], "double"
    )
    num_rows, quantiles = df.agg(
        F.count("*"), F.percentile_approx(score_col, probabilities, SKETCH_ACCURACY)
    ).first()
    cutoff_index = SKETCH_STEPS * (num_rows - count) // max(num_rows, 1) - 1
    candidates = (
        df.filter(F.col(score_col) >= quantiles[cutoff_index])
        if cutoff_index > 0
        else df
    )
    ranked = with_position(
        *checkpoint_with_count(candidates),
        F.struct((-F.col(score_col)).alias("negated"), key_col),
        name=rank_col,
    )
    return ranked.filter(F.col(rank_col) <= count).withColumn(
        rank_col, F.col(rank_col).cast("int" if count < 2**31 else "long")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows of each group sorted by ``order``, ranked from 1.

    Spark applies the per-group limit before the shuffle if ``count`` is within its window group-limit
    threshold. Above that, or with very many tasks, salted stages run first so that the final stage
    sorts only a few partial top-N results.
    """

    def limit_per_group(rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        numbered = rows.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order)),
        )
        return numbered.filter(F.col(rank_col) <= count)

    layer_widths = merge_layer_widths(df, _merge_fan_in(df, count))
    if count > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        layer_widths.insert(0, estimate_task_count(df))
    for depth, width in enumerate(layer_widths):
        salt_source = F.col("_salt") if depth else F.spark_partition_id()
        df = limit_per_group(
            df.withColumn("_salt", salt_source % width), [*keys, "_salt"]
        )
    return limit_per_group(df.drop("_salt"), keys)


def with_slices(df: DataFrame, num_rows: int, sort_key: Column) -> DataFrame:
    """Add ``SLICE_COL``, the index of the ``sort_key`` range that each row falls in.

    The ranges, one per shuffle partition, are estimated from a sample and embedded as literals, so
    slice assignment is stable under recomputation. A small table is a single slice.
    """
    if num_rows <= Limits.of(df).small_rows:
        return df.withColumn(SLICE_COL, F.lit(0))
    values = df.select(sort_key.alias("value"))
    sample = hash_sample(
        values, "value", SAMPLES_PER_SLICE * get_shuffle_partitions(df), num_rows
    )
    sorted_sample = F.sort_array(F.collect_list("value"))
    split_points = F.filter(
        sorted_sample, lambda _, i: (i > 0) & (i % SAMPLES_PER_SLICE == 0)
    )
    bounds_json, num_bounds = sample.agg(
        F.to_json(split_points), F.size(split_points)
    ).first()
    bounds = F.from_json(F.lit(bounds_json), ArrayType(values.schema["value"].dataType))
    strides = array_literal(
        [1 << bit for bit in reversed(range(num_bounds.bit_length()))], "int"
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        return F.when(
            sort_key >= F.get(bounds, index + stride - 1), index + stride
        ).otherwise(index)

    return df.withColumn(
        SLICE_COL,
        F.coalesce(F.aggregate(strides, F.lit(0), binary_search_step), F.lit(0)),
    )


def with_position(
    df: DataFrame,
    num_rows: int,
    sort_key: Column,
    keys: Sequence[str] = (),
    name: str = "position",
    times: str | None = None,
) -> DataFrame:
    """Add each row's 1-based position within its group, by ascending ``sort_key``.

    ``sort_key`` must be unique within a group, and neither it nor a group key may be null. A large table
    is numbered per slice and offset by the sizes of the preceding slices. If the ``times`` column is
    given, each row counts as that many copies and gets the position of its last copy.
    """
    row_weight = F.col(times) if times else F.lit(1)

    def running_total(partition_cols: Sequence[str]) -> Column:
        return F.sum(row_weight).over(
            Window.partitionBy(*partition_cols)
            .orderBy(sort_key)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    if num_rows <= Limits.of(df).small_rows:
        return df.withColumn(name, running_total(keys))
    sliced = with_slices(df, num_rows, sort_key)
    slice_keys = [*keys, SLICE_COL]
    slice_offset = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy(SLICE_COL)
    ) - F.col("_size")
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum(row_weight).alias("_size"))
        .select(*slice_keys, slice_offset.alias("_earlier"))
    )
    return sliced.join(offsets, slice_keys, "left").select(
        *df.columns, (F.col("_earlier") + running_total(slice_keys)).alias(name)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], name: str = "position"
) -> DataFrame:
    """Like ``with_position``, but allow ties, duplicates and nulls. Orders by all non-key columns, nulls first."""
    # Give duplicate rows distinct indices so that the sort can spread them across range partitions.
    copies = replicate_rows(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies")), "_copies", "_copy"
    )
    ordered = copies.orderBy(*keys, *df.drop(*keys).columns, "_copy").select(
        *df.columns
    )
    checkpointed, num_rows = checkpoint_with_count(
        ordered.withColumn("_place", F.monotonically_increasing_id())
    )
    return with_position(checkpointed, num_rows, F.col("_place"), keys, name).drop(
        "_place"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Compute exact quantiles per group, one column per probability p: the value at position ``ceil(p * n)`` of n.

    A sketch gives lower and upper bounds for each quantile, and a second pass clamps values to those bounds
    and counts them. Only the distinct values within the bounds, under 0.1% of the rows, are sorted.
    """
    margin = 4 / SKETCH_ACCURACY
    bound_probabilities = [
        min(1.0, max(0.0, float(p) + offset))
        for p in probabilities.values()
        for offset in (-margin, margin)
    ]
    bounds = df.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.percentile_approx(value_col, bound_probabilities, SKETCH_ACCURACY).alias(
            "_ends"
        ),
    )
    quantile_index = F.col("_share")
    clamped = F.least(
        F.greatest(value_col, F.get("_ends", 2 * quantile_index)),
        F.get("_ends", 2 * quantile_index + 1),
    )
    value_counts = (
        lookup_join(
            df.select(*keys, value_col), bounds, keys, width=len(bound_probabilities)
        )
        .withColumn("_share", explode_range(len(probabilities)))
        .groupBy(*keys, "_share", "_n", clamped.alias(value_col))
        .agg(F.count("*").alias("_times"))
    )
    ranked = with_position(
        *checkpoint_with_count(value_counts),
        F.col(value_col),
        [*keys, "_share"],
        times="_times",
    )

    def quantile_expr(index: int, p: Fraction) -> Column:
        position, total = (
            F.col(name).cast("decimal(19, 0)") for name in ("position", "_n")
        )
        reaches_quantile = position * p.denominator >= total * p.numerator
        return F.min(
            F.when((quantile_index == index) & reaches_quantile, F.col(value_col))
        )

    return ranked.groupBy(*keys).agg(
        *(
            quantile_expr(index, p).alias(name)
            for index, (name, p) in enumerate(probabilities.items())
        )
    )
