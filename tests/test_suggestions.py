"""Tests for buyer suggestions: correctness for light and heavy buyers, shuffle volume and skew handling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballspark.operators import suggestions
from ballspark.operators.partitioning import create_local_table
from ballspark.operators.popularity import distinct_pairs
from ballspark.operators.suggestions import buyer_suggestions
from tests.conftest import configured, override_limits
from tests.helpers import assert_rows_equal, collect_rows, run_and_measure_shuffle_bytes

SCHEMA = "customer_id long, country string, product_id string, quantity int"


def brute_force_suggestions(sales, top_n):
    purchases = {
        row[:3]
        for row in sales
        if (row[3] or 0) > 0 and row[0] is not None and row[2] is not None
    }
    popularity = Counter((country, product) for _, country, product in purchases)
    ranking = sorted(popularity, key=lambda entry: (-popularity[entry], entry[1]))
    for buyer in {
        customer for customer, country, _ in purchases if country is not None
    }:
        buyer_purchases = [
            (country, product)
            for customer, country, product in purchases
            if customer == buyer
        ]
        country_counts, purchased_products = Counter(
            country for country, _ in buyer_purchases if country is not None
        ), {product for _, product in buyer_purchases}
        home_country = min(
            country_counts, key=lambda country: (-country_counts[country], country)
        )
        candidates = [
            product
            for country, product in ranking
            if country == home_country and product not in purchased_products
        ]
        for rank, product in enumerate(candidates[:top_n], 1):
            yield buyer, rank, home_country, product, popularity[home_country, product]


def make_large_sales_df(spark, customer_id_expr):
    product_id_expr = (
        "string(int(pow(8000, pmod(hash(id, 1), 100000) / 100000))) AS product_id"
    )
    sales_df = spark.range(120_000).selectExpr(
        f"{customer_id_expr} AS customer_id", product_id_expr, "1 AS quantity"
    )
    return sales_df.withColumn("country", F.expr("concat('country ', customer_id % 3)"))


@pytest.mark.parametrize(
    "broadcast_rows",
    [200_000, 2048, 8],
    ids=["light buyers", "both kinds", "heavy buyers"],
)
def test_matches_brute_force_with_edge_cases_and_duplicates(spark, broadcast_rows):
    rng = random.Random(4)
    products = ["", "a", "A", "é", *map(str, range(20))]
    column_values = (
        [None, *range(40)],
        [None, "", "North", "North", "north"],
        [None, *products],
        [1, 1, 2, 3, 0, -1, None],
    )
    sales = [tuple(map(rng.choice, column_values)) for _ in range(500)]
    # Buyer 100 bought every product, 101 bought nearly all of them with a null country, and 102 has only a null country.
    sales += [(100, "North", product, 1) for product in products]
    sales += [(101, None, product, 1) for product in products[2:]] + [
        (101, "North", "0", 1),
        (102, None, "a", 1),
    ]
    with override_limits(spark, broadcast_rows=broadcast_rows):
        assert_rows_equal(
            buyer_suggestions(create_local_table(spark, sales + sales[:60], SCHEMA), 3),
            brute_force_suggestions(sales, 3),
        )


def test_shuffles_purchases_about_once_when_buyers_and_rankings_exceed_broadcast_limit(
    spark, tmp_path
):
    sales_df = make_large_sales_df(spark, "id div 20")
    expected = collect_rows(buyer_suggestions(sales_df, 5))
    _, baseline_bytes = run_and_measure_shuffle_bytes(
        spark, lambda: distinct_pairs(sales_df, by=["country"]).toArrow(), tmp_path
    )
    with override_limits(spark, broadcast_rows=5500), configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        actual, shuffle_bytes = run_and_measure_shuffle_bytes(
            spark, lambda: collect_rows(buyer_suggestions(sales_df, 5)), tmp_path
        )
    assert_rows_equal(actual, expected)
    assert shuffle_bytes < 2.5 * baseline_bytes


def test_heavy_buyer_purchases_are_spread_across_all_partitions(spark, monkeypatch):
    partition_ids = set()
    original_suggest = suggestions._suggest

    def suggest_spy(pairs_df, *args):
        partition_ids.update(
            collect_rows(
                pairs_df.filter("customer_id = 0").select(F.spark_partition_id())
            )
        )
        return original_suggest(pairs_df, *args)

    monkeypatch.setattr(suggestions, "_suggest", suggest_spy)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        suggestions_df = buyer_suggestions(
            make_large_sales_df(spark, "if(id % 5 = 0, 0, id div 20)"), 5
        )
    assert suggestions_df.filter("customer_id = 0").count() == 5
    assert len(partition_ids) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
