"""Tests for sharding, skew-safe joins and distributed ranking."""

import math
import random
import re
import tracemalloc
from collections import Counter
from datetime import date
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ballspark.limits import Limits
from ballspark.operators import partitioning, ranking
from ballspark.operators.cogroup import TiledRows
from ballspark.operators.groups import select_per_group, split_large_groups
from ballspark.operators.partitioning import create_local_table
from tests.conftest import TINY_LIMITS, configured
from tests.helpers import assert_rows_equal, collect_rows, run_and_measure_shuffle_bytes

RNG = random.Random(1)
SKEWED_ROWS = [
    (row, "hot" if row % 3 == 0 else f"key{row % 20}", float(RNG.randrange(40)))
    for row in range(600)
]


@pytest.fixture
def skewed(spark):
    return create_local_table(
        spark, SKEWED_ROWS, "row long, key string, value double"
    ).repartition(4)


def test_hashed_shards_are_balanced_for_strided_ids(spark):
    ids_df = spark.range(0, 16 * 8000, 16).toDF("point_id")
    sharded_df = partitioning.assign_shards(ids_df, 16, seed=0)
    shard_sizes = Counter(shard for _, shard in sharded_df.collect())
    assert sorted(shard_sizes) == list(range(16))
    assert all(abs(size - 500) <= 5 * math.sqrt(500) for size in shard_sizes.values())
    assert_rows_equal(
        partitioning.assign_shards(ids_df.repartition(5), 16, seed=0), sharded_df
    )


def test_modulo_shards_are_never_negative(spark):
    assert_rows_equal(
        partitioning.assign_shards(spark.range(-2, 2).toDF("point_id"), 3),
        [(-2, 1), (-1, 2), (0, 0), (1, 1)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_lookup_join_matches_regular_join(spark, skewed, tiny_limits, how):
    lookup_df = create_local_table(
        spark,
        [("hot", 0), *((f"key{n}", n) for n in range(15))],
        "key string, extra int",
    )
    assert_rows_equal(
        partitioning.lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_large_groups_are_split_into_batches(skewed):
    keyed_df = skewed.withColumn(
        "key",
        F.when(F.col("row") >= 10, F.nullif(F.col("row") % 3, F.lit(0))).otherwise(9),
    )
    small_groups_df, batches = split_large_groups(
        keyed_df, ["key"], max_rows=10, batch_size=2
    )
    assert small_groups_df.count() == 10
    assert [groups_df.count() for groups_df, _ in batches] == [2, 1]
    assert sum(rows_df.count() for _, rows_df in batches) == 590


def test_small_groups_output_is_empty_when_every_group_is_large(skewed):
    small_groups_df, [(groups_df, rows_df)] = split_large_groups(
        skewed, ["key"], max_rows=5, batch_size=100
    )
    assert (small_groups_df.count(), groups_df.count(), rows_df.count()) == (0, 21, 600)


def test_groups_stay_complete_and_ordered_across_block_boundaries(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id < 150000 THEN -1 ELSE id div 500 END AS key"
    df = spark.range(300_000).selectExpr(
        "id AS point_id", "array(double(id)) AS coords", "1D AS weight", key_expr
    )

    def select_last_point(axes, weights):
        return [len(weights) - 1], [weights.sum()]

    selected_df = select_per_group(
        df, ["key"], -F.col("point_id"), select_last_point, "size double"
    )
    assert_rows_equal(
        selected_df,
        df.groupBy("key").agg(F.min("point_id"), F.min("coords"), F.sum("weight")),
    )


def test_large_groups_with_hash_collisions_stay_separate_and_preserve_ids(spark):
    # Spark skips nulls when hashing, so (1, null) and (null, 1) collide.
    key_exprs = (
        "if(id % 2 = 0, 1, NULL) AS a",
        "if(id % 2 = 1, 1, NULL) AS b",
        "double('nan') AS c",
    )
    point_id_expr = f"nullif(id, 0) + {2**62} AS point_id"
    coords_expr = "array_repeat(double(id), int(1 + id % 2)) AS coords"
    df = spark.range(150_000).selectExpr(
        "id", point_id_expr, coords_expr, "1D AS weight", *key_exprs
    )

    def select_first_two(axes, weights):
        return [0, 1], [weights.sum()] * 2

    selected_df = (
        select_per_group(
            df, ["a", "b", "c"], F.col("id"), select_first_two, "size double"
        )
        .filter("isnan(c)")
        .drop("c")
    )
    even_rows = [(1, None, None, [0.0]), (1, None, 2**62 + 2, [2.0])]
    odd_rows = [(None, 1, 2**62 + 1, [1.0, 1.0]), (None, 1, 2**62 + 3, [3.0, 3.0])]
    assert_rows_equal(selected_df, [(*row, 75_000.0) for row in even_rows + odd_rows])


def test_peak_task_memory_stays_below_twice_the_group_size(spark, monkeypatch):
    group_size = 400_000
    columns = (
        "id AS point_id",
        "array_repeat(double(id), 3) AS coords",
        "1D AS weight",
    )
    df = spark.range(3 * group_size).selectExpr(*columns, "int(id % 3) AS key")
    peak_bytes = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(df).mapInArrow

    def profiled_map_in_arrow(input_df, func, schema):
        def track_peak_memory(batches):
            baseline_bytes = pa.total_allocated_bytes()
            arrow_bytes = 0
            tracemalloc.start()
            try:
                for batch in func(batches):
                    arrow_bytes = max(
                        arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
                    )
                    yield batch
                peak_bytes.add(arrow_bytes + tracemalloc.get_traced_memory()[1])
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(input_df, track_peak_memory, schema)

    def select_first_point(axes, weights):
        return [0], [weights.sum()]

    monkeypatch.setattr(type(df), "mapInArrow", profiled_map_in_arrow)
    with configured(spark, {"spark.sql.shuffle.partitions": 1}):
        selected_df = select_per_group(
            df,
            ["key"],
            F.col("point_id"),
            select_first_point,
            "size double",
            numbered=3,
        )
        assert_rows_equal(
            selected_df,
            [(key, key, [float(key)] * 3, float(group_size)) for key in range(3)],
        )
    # Each point has six 8-byte values: its id, sort key, weight and three coordinates.
    group_bytes = group_size * 6 * 8
    assert group_bytes / 2 < peak_bytes.value < 2 * group_bytes


def test_first_rows_with_intermediate_merge_layer_on_large_cluster(
    spark, skewed, tiny_limits
):
    with configured(spark, {"spark.sql.shuffle.partitions": 400}):
        first_rows_df = ranking.first_rows(skewed, [F.desc("value"), "row"], 30)
    assert (
        collect_rows(first_rows_df)
        == sorted(SKEWED_ROWS, key=lambda row: (-row[2], row[0]))[:30]
    )


@pytest.mark.parametrize("count", [0, 5, 7, 301, 599, 600, 10**10])
def test_top_rows_match_full_sort(skewed, either_route, count):
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (-row[2], row[0]))[:count]
    assert_rows_equal(
        ranking.top_rows(skewed, "value", "row", count),
        [(*row, n) for n, row in enumerate(sorted_rows, 1)],
    )


def test_large_top_n_does_not_shuffle_rows_to_a_single_partition(spark, tiny_limits):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 50000, id) AS score")
    top_df = ranking.top_rows(df, "score", "id", 10_000)
    sorted_rows = sorted(collect_rows(df), key=lambda row: (-row[1], row[0]))[:10_000]
    assert sorted(collect_rows(top_df), key=lambda row: row[2]) == [
        (*row, n) for n, row in enumerate(sorted_rows, 1)
    ]
    plan = top_df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrdered" not in plan
    # Only the row counts, one row per slice, are shuffled to a single partition.
    assert all(
        "HashAggregate(keys=[_slice" in child_node
        for child_node in re.findall(r"SinglePartition.*\n(.*)", plan)
    )
    assert ranking.top_rows(df.filter("id < 0"), "score", "id", 10_000).isEmpty()


def test_merge_layer_widths_depend_on_input_partition_count(spark, tmp_path):
    spark.range(20_000).selectExpr("xxhash64(id) AS id").write.parquet(
        f"{tmp_path}/ids"
    )
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": 200, "spark.sql.files.maxPartitionBytes": 256},
    ):
        assert partitioning.merge_layer_widths(spark.range(9), 256) == []
        assert partitioning.merge_layer_widths(
            spark.range(0, 10**6, 1, 100_000).filter("id > 0"), 256
        ) == [391, 2]
        assert partitioning.merge_layer_widths(
            spark.read.parquet(f"{tmp_path}/ids"), 256
        ) == [3]


def test_merge_summaries_bounds_fan_in_per_task(spark, tiny_limits):
    def merge(table):
        return pa.table(
            {
                "id": [sum(table["id"].to_pylist())],
                "held": [max(table.num_rows, *table["held"].to_pylist())],
            }
        )

    summaries_df = spark.range(0, 40, 1, 40).withColumn("held", F.lit(0).cast("long"))
    assert_rows_equal(
        partitioning.merge_summaries(summaries_df, merge, rows=5), [(780, 5)]
    )


def test_hot_tile_processes_each_pair_once_in_bounded_batches(spark):
    def make_single_tile_df(size):
        return spark.range(size).select(
            F.col("id").alias("point_id"), F.lit(0).cast("long").alias("tile")
        )

    def count_rows(probes, members):
        return pa.table({"visitors": [probes.num_rows], "members": [members.num_rows]})

    tiled_members = TiledRows(make_single_tile_df(100), 100, Limits(**TINY_LIMITS))
    batch_sizes = collect_rows(
        tiled_members.meet(
            make_single_tile_df(300), 300, count_rows, "visitors long, members long"
        )
    )
    assert (
        sum(num_probes * num_members for num_probes, num_members in batch_sizes)
        == 300 * 100
    )
    assert max(map(max, batch_sizes)) <= 2 * TINY_LIMITS["task_rows"]


def test_positions_match_full_sort(spark, skewed, either_route):
    key_counts, expected = Counter(), []
    for row, key, value in sorted(SKEWED_ROWS, key=lambda row: (-row[2], row[0])):
        key_counts[key] += 1
        expected.append((row, key, value, key_counts[key]))
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.optimizer.windowGroupLimitThreshold": 2,
        },
    ):
        assert_rows_equal(
            ranking.with_position(
                skewed,
                len(SKEWED_ROWS),
                F.struct((-F.col("value")).alias("negated"), "row"),
                ["key"],
            ),
            expected,
        )
        top_df = ranking.top_per_group(skewed, ["key"], [F.desc("value"), "row"], 5)
        assert_rows_equal(top_df, [row for row in expected if row[3] <= 5])


def test_quantiles_are_exact_beyond_sketch_accuracy(spark, either_route):
    values_df = spark.range(150_000).select(
        (F.col("id") < 7).alias("few"), (F.xxhash64("id") % 40_000 / 8).alias("value")
    )
    quantiles = {
        "low": Fraction(1, 10**6),
        "median": Fraction(1, 2),
        "high": Fraction(95, 100),
        "top": Fraction(1),
    }
    expected, rows = [], collect_rows(values_df)
    for is_small_group in (False, True):
        sorted_values = sorted(value for key, value in rows if key == is_small_group)
        expected.append(
            (
                is_small_group,
                *(
                    sorted_values[math.ceil(q * len(sorted_values)) - 1]
                    for q in quantiles.values()
                ),
            )
        )
    assert_rows_equal(
        ranking.exact_quantiles(values_df, ["few"], "value", quantiles), expected
    )


def test_row_numbers_order_by_all_columns_and_count_duplicates(spark, either_route):
    rows = [(key, value if value > 5 else None) for _, key, value in SKEWED_ROWS]
    key_counts, expected = Counter(), []
    for key, value in sorted(rows, key=lambda row: (row[0], row[1] or 0)):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    assert_rows_equal(
        ranking.with_row_number(
            create_local_table(spark, rows, "key string, value double"), ["key"]
        ),
        expected,
    )


def test_block_deduplication_keeps_each_edge_case_row_once(spark):
    days = [date(2024, 3, 1), None]
    products = ["é", "e\u0301", "a ", "a", "A", "", None]
    rows = [
        (day, product, customer)
        for customer in (2**40, None, -1)
        for product in products
        for day in days
    ]
    for distinct_rows in (rows, []):
        df = create_local_table(
            spark, distinct_rows * 2, "day date, product string, customer long"
        ).coalesce(1)
        assert_rows_equal(partitioning.deduplicate_within_blocks(df), distinct_rows)


def test_block_deduplication_reduces_shuffle_bytes_even_for_distinct_rows(
    spark, tmp_path
):
    product_expr = (
        "string(hash(int(pow(1000, pmod(hash(id), 1000) / 1000)))) AS product"
    )
    distinct_df = spark.range(0, 100_000, 1, 2).selectExpr(
        product_expr, "id * 7919 % 100003 AS customer"
    )

    def measure_shuffle(df):
        return run_and_measure_shuffle_bytes(
            spark, lambda: df.repartition(*df.columns).toArrow(), tmp_path
        )

    (expected, baseline_bytes), (actual, shuffle_bytes) = measure_shuffle(
        distinct_df
    ), measure_shuffle(partitioning.deduplicate_within_blocks(distinct_df))
    assert (
        actual.sort_by("customer").to_pydict()
        == expected.sort_by("customer").to_pydict()
    )
    assert shuffle_bytes < 0.8 * baseline_bytes


@pytest.mark.parametrize(
    "task_rows",
    [10_000, 100, 10],
    ids=["small tables", "shared lanes", "tiles in parts"],
)
def test_callback_receives_member_index_with_every_cogroup_strategy(spark, task_rows):
    def make_two_tile_df(count):
        return spark.range(count).selectExpr("id AS point_id", "id % 2 AS tile")

    def sum_member_ids(probes, member_ids):
        return pa.table({"pairs": [probes.num_rows * sum(member_ids)]})

    tiled_members = TiledRows(
        make_two_tile_df(60), 60, Limits(task_rows=task_rows, tile_rows=20)
    )
    result_df = tiled_members.meet(
        make_two_tile_df(300),
        300,
        sum_member_ids,
        "pairs long",
        index=lambda members: members["point_id"].to_pylist(),
    )
    assert sum(row.pairs for row in result_df.collect()) == 150 * sum(range(60))
