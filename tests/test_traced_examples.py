"""Tests against hand-computed results for small synthetic tables, covering ties, nulls, duplicates and empty input."""

from datetime import date, datetime

import pytest

from ballspark.operators import popularity
from ballspark.operators.evaluation import cluster_profiles
from ballspark.operators.partitioning import row_count, create_local_table
from ballspark.operators.suggestions import buyer_suggestions
from ballspark.plans.clustering import shard_count_sweep
from tests.helpers import (
    assert_rows_equal,
    make_centers_df,
    make_collinear_points,
    make_points_df,
)

SCHEMA = "product_id string, customer_id long, quantity int, country string, invoice_ts timestamp_ntz"
DECEMBER = datetime(2023, 12, 31, 23, 59)
JANUARY = datetime(2024, 1, 1)
MARCH = datetime(2024, 3, 15)

# Buyers per product. North: A {1, 2}, 10 {1}, 9 {3}. South: A {3, 4}, 9 {4, 5}, B {5}. Null country: B {6, 7, 8}.
SALES = [
    ("A", 1, 1, "North", DECEMBER),
    ("A", 1, 1, "North", DECEMBER),
    ("A", 2, 5, "North", JANUARY),
    ("10", 1, 1, "North", DECEMBER),
    ("9", 3, 1, "North", DECEMBER),
    ("A", 3, 1, "South", JANUARY),
    ("A", 4, 1, "South", MARCH),
    ("9", 4, 2, "South", JANUARY),
    ("9", 5, 1, "South", JANUARY),
    ("B", 5, 1, "South", JANUARY),
    ("B", 6, 1, None, None),
    ("B", 7, 1, None, None),
    ("B", 8, 1, None, MARCH),
    ("10", 2, -1, "North", JANUARY),
    ("10", 3, 0, "North", JANUARY),
    ("10", None, 1, "South", JANUARY),
    (None, 1, 1, "South", JANUARY),
    (None, None, None, None, None),
]

RETAIL_CASES = {
    "row_count": (row_count, [(18,)], [(0,)]),
    # A is tied between North and South, and B's three buyers with a null country are excluded.
    "max_popularity": (
        lambda sales_df: popularity.max_popularity(
            popularity.popularity_per_country(sales_df)
        ),
        [("A", 2, "North"), ("10", 1, "North"), ("9", 2, "South"), ("B", 1, "South")],
        [],
    ),
    # Overall, A and B have four buyers each, 9 has three and 10 has one. IDs sort as strings: "10" < "9" < "A".
    "top_products_per_country": (
        lambda sales_df: popularity.top_products_per_country(sales_df, 2),
        [
            ("North", 1, "A", 2, 1),
            ("North", 2, "10", 1, 4),
            ("South", 1, "9", 2, 3),
            ("South", 2, "A", 2, 1),
        ],
        [],
    ),
    # A ranks third in December, outside the top 2. February has no sales, so March's previous ranks are null.
    "monthly_top_products": (
        lambda sales_df: popularity.monthly_top_products(sales_df, 2),
        [
            (date(2023, 12, 1), 1, "10", 1, None),
            (date(2023, 12, 1), 2, "9", 1, None),
            (date(2024, 1, 1), 1, "9", 2, 2),
            (date(2024, 1, 1), 2, "A", 2, 3),
            (date(2024, 3, 1), 1, "A", 1, None),
            (date(2024, 3, 1), 2, "B", 1, None),
        ],
        [],
    ),
    # Buyer 3's home country tie resolves to North. A is not suggested because they already bought it in South.
    "buyer_suggestions": (
        lambda sales_df: buyer_suggestions(sales_df, 2),
        [
            (1, 1, "North", "9", 1),
            (2, 1, "North", "10", 1),
            (2, 2, "North", "9", 1),
            (3, 1, "North", "10", 1),
            (4, 1, "South", "B", 1),
            (5, 1, "South", "A", 2),
        ],
        [],
    ),
}


@pytest.mark.parametrize("name", RETAIL_CASES)
def test_retail_metrics(spark, either_route, name):
    operator, expected, _ = RETAIL_CASES[name]
    assert_rows_equal(operator(create_local_table(spark, SALES, SCHEMA)), expected)


@pytest.mark.parametrize("name", RETAIL_CASES)
def test_retail_metrics_on_empty_input(spark, name):
    operator, _, expected = RETAIL_CASES[name]
    assert_rows_equal(operator(create_local_table(spark, [], SCHEMA)), expected)


def test_cluster_profiles(spark):
    """The equidistant point at x = 5 is assigned to center 0. Center 2 duplicates center 1; center 3 has no points."""
    readings = [((0, 0), 7), ((0, 3), 7), ((0, 3), None), ((5, 0), 8), ((10, -2), None)]
    rows = [
        (point_id, list(map(float, coords)), source_id)
        for point_id, (coords, source_id) in enumerate(readings)
    ]
    schema = "point_id long, coords array<double>, source_id long"
    centers_df = make_centers_df(spark, make_collinear_points(0, 10, 10, 99))
    expected = [(0, 4, 2, 1.25, 1.5, 3.0, 5.0), (1, 1, 0, 10.0, -2.0, 2.0, 2.0)]
    assert_rows_equal(
        cluster_profiles(create_local_table(spark, rows, schema), centers_df), expected
    )
    assert_rows_equal(
        cluster_profiles(create_local_table(spark, [], schema), centers_df), []
    )


def test_shard_count_sweep(spark):
    """With k = z = 1, each shard selects three points; a center is scored within radius 5r and covers radius 11r.

    A single shard selects 0, 1000 and 30, so r = 15, and 0 wins the tie with 30. With two shards, the first selects
    0, 29 and 2, so r = 1. Point 29 then scores higher than 0 and does not cover it until r = 4.
    """
    points_df = make_points_df(spark, make_collinear_points(0, 28, 2, 30, 29, 1000))
    expected = [
        (1, 1, 1, 3, 6, 15.0, 15.0, 1, 1, 30.0),
        (1, 1, 2, 6, 6, 1.0, 4.0, 3, 1, 29.0),
    ]
    assert_rows_equal(shard_count_sweep(points_df, 1, 1, [1, 2]), expected)
    expected_for_empty_input = [
        (1, 1, num_shards, 0, 0, 0.0, 0.0, 1, 0, 0.0) for num_shards in (1, 2)
    ]
    assert_rows_equal(
        shard_count_sweep(make_points_df(spark, {}), 1, 1, [1, 2]),
        expected_for_empty_input,
    )
