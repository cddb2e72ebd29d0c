"""Test product popularity, reports and audience analysis on synthetic transactions."""

import random
from collections import defaultdict
from datetime import date, datetime

import pytest

from ballspark.operators import audiences, popularity, sketches
from ballspark.operators.partitioning import create_local_table
from ballspark.plans import customers
from ballspark.plans.retail import add_pair_sketches, retail_report
from tests.helpers import assert_rows_equal, make_lines_df, collect_rows

LINES = [
    "1,A,x,2,d,1.0,10,Italy",
    "2,A,x,1,d,1.0,10,Italy",
    "3,A,x,5,d,1.0,11,France",
    "4,B,x,1,d,1.0,10,Italy",
    "5,B,x,-1,d,1.0,12,Italy",
    "6,B,x,3,d,1.0,13,Italy",
    "7,C,x,0,d,1.0,10,Italy",
    "8,10,x,1,d,1.0,14,italy",
    "9,9,x,1,d,1.0,14,France",
    "10,A,x,1,d,1.0,12,France",
    "11,D,x,1,d,1.0,,France",
    "12,D,x,1,d,1.0,guest,France",
]
SCHEMA = "product_id string, customer_id long, quantity int, country string, invoice_ts timestamp_ntz, invoice_no string"


def make_skewed_transactions(seed, num_rows):
    """Generate transactions with hot product and customer keys, returns, and nulls in every column."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(
                ["hot", "hot", "", None, *(str(rng.randrange(60)) for _ in range(4))]
            ),
            rng.choice([7, 7, None, *(rng.randrange(150) for _ in range(3))]),
            rng.choice([1, 2, 30, 1, 0, -1, None]),
            rng.choice(["North", "South", "all", "", None]),
            rng.choice(
                [
                    None,
                    *(datetime(2024, month, rng.randint(1, 28)) for month in (1, 2, 4)),
                ]
            ),
            rng.choice([None, str(rng.randrange(300))]),
        )
        for _ in range(num_rows)
    ]


def filter_purchase_rows(rows):
    return [
        row
        for row in rows
        if row[0] is not None and row[1] is not None and (row[2] or 0) > 0
    ]


def group_buyers_by_product(rows):
    buyers = defaultdict(set)
    for product, customer, *_ in filter_purchase_rows(rows):
        buyers[product].add(customer)
    return buyers


@pytest.mark.parametrize(
    ("top", "country", "pairs", "listed"),
    [
        (12, "all", 7, [(1, "A", 3), (2, "B", 2), (3, "10", 1), (4, "9", 1)]),
        (1, "Italy", 3, [(1, "B", 2)]),
        (0, "all", 7, [(1, "10", 1), (2, "9", 1), (3, "A", 3), (4, "B", 2)]),
        (0, "Spain", 0, [(None, None, None)]),
        (-1, "all", 7, [(None, None, None)]),
    ],
)
def test_retail_report(spark, top, country, pairs, listed):
    report_df = retail_report(make_lines_df(spark, {"shop": LINES}), top, country)
    assert collect_rows(report_df) == [(*row, 12, 1, pairs) for row in listed]


def test_summary_distinguishes_grand_total_from_country_named_all(spark):
    rows = [
        ("A", 1, 1, "all", None, None),
        ("A", 1, 1, None, None, None),
        ("B", None, 1, "North", None, None),
    ]
    assert_rows_equal(
        popularity.country_summary(create_local_table(spark, rows, SCHEMA)),
        [
            (False, "all", 1, 1, 1, 1, 1),
            (False, "North", 1, 0, 0, 0, 0),
            (True, "all", 3, 2, 1, 1, 1),
        ],
    )
    assert_rows_equal(
        popularity.country_summary(create_local_table(spark, [], SCHEMA)),
        [(True, "all", 0, 0, 0, 0, 0)],
    )


def test_trailing_weeks_end_on_sunday_and_skip_gaps(spark):
    purchase_times = [
        (1, datetime(2024, 1, 7, 23, 59)),
        (2, datetime(2024, 1, 8)),
        (1, datetime(2024, 1, 9)),
        (1, datetime(2024, 3, 1)),
    ]
    transactions_df = create_local_table(
        spark,
        [("A", customer, 1, None, time, None) for customer, time in purchase_times],
        SCHEMA,
    )
    expected = [
        ((1, 7), 1, 1),
        ((1, 14), 2, 2),
        ((1, 21), 2, 2),
        ((3, 3), 1, 2),
        ((3, 10), 1, 2),
    ]
    assert_rows_equal(
        popularity.trailing_popularity(transactions_df, weeks=2),
        [("A", date(2024, *day), *counts) for day, *counts in expected],
    )


def test_similar_products_are_ranked_by_jaccard_similarity(spark, either_route):
    rows = make_skewed_transactions(1, 1500)
    buyers = group_buyers_by_product(rows)
    expected = []
    for anchor in sorted(buyers, key=lambda product: (-len(buyers[product]), product))[
        :4
    ]:
        shared_counts = {
            other: len(other_buyers & buyers[anchor])
            for other, other_buyers in buyers.items()
            if other != anchor
        }
        ranked_candidates = sorted(
            (-count / len(buyers[other] | buyers[anchor]), other)
            for other, count in shared_counts.items()
            if count
        )
        expected += [
            (anchor, rank, other, shared_counts[other], -negated_jaccard)
            for rank, (negated_jaccard, other) in enumerate(ranked_candidates[:3], 1)
        ]
    assert_rows_equal(
        audiences.shared_buyer_products(
            popularity.distinct_pairs(create_local_table(spark, rows, SCHEMA)), 4, 3
        ),
        expected,
    )


@pytest.mark.parametrize(("size", "count"), [(900, 6), (60, 50)])
def test_max_coverage_matches_greedy_reference(spark, size, count):
    rows = make_skewed_transactions(2, size)
    buyers, covered_buyers, expected = group_buyers_by_product(rows), set(), []
    while len(expected) < count and any(
        product_buyers - covered_buyers for product_buyers in buyers.values()
    ):
        negated_gain, product = min(
            (-len(product_buyers - covered_buyers), product)
            for product, product_buyers in buyers.items()
        )
        covered_buyers |= buyers[product]
        expected.append(
            (len(expected) + 1, product, -negated_gain, len(covered_buyers))
        )
    assert_rows_equal(
        audiences.select_max_coverage_products(
            popularity.distinct_pairs(create_local_table(spark, rows, SCHEMA)), count
        ),
        expected,
    )


def test_approx_popularity_is_accurate_at_low_and_high_cardinality(spark):
    buyer_counts = {"": 1, "few": 9, "some": 700, "many": 60_000}
    rows = [
        (product, customer, 1)
        for product, size in buyer_counts.items()
        for customer in range(size)
    ]
    transactions_df = create_local_table(
        spark,
        [*rows, *rows[:50], ("returned", 1, -1), ("guest", None, 1)],
        "product_id string, customer_id long, quantity int",
    )
    estimates = dict(collect_rows(sketches.approx_product_popularity(transactions_df)))
    assert estimates == pytest.approx(buyer_counts, rel=0.03)
    assert collect_rows(
        sketches.approx_top_products(transactions_df, 2).select("rank", "product_id")
    ) == [(1, "many"), (2, "some")]


def test_stored_sketches_roll_up_and_ignore_duplicates(spark, tmp_path):
    rows = make_skewed_transactions(3, 1200)
    pairs_by_group = defaultdict(set)
    for product, customer, _, country, time, _ in filter_purchase_rows(rows):
        if country is not None and time is not None:
            for key in [
                (country_key, month)
                for country_key in (country, None)
                for month in (time.date().replace(day=1), None)
            ]:
                pairs_by_group[key].add((product, customer))
    add_pair_sketches(create_local_table(spark, rows[:800], SCHEMA), str(tmp_path))
    estimates_df = add_pair_sketches(
        create_local_table(spark, rows[500:], SCHEMA), str(tmp_path)
    )
    assert_rows_equal(
        estimates_df,
        [
            (*key, len({customer for _, customer in pairs}), len(pairs))
            for key, pairs in pairs_by_group.items()
        ],
    )


def test_segment_levels_increment_exactly_at_powers_of_two(spark):
    rows = [
        ("A", customer, quantity, None, None, None)
        for customer, quantity in enumerate([6, 7, 2**29 - 2, 2**29 - 1])
    ]
    segments_df = customers.customer_segments(
        create_local_table(spark, rows, SCHEMA), 2
    )
    assert_rows_equal(
        segments_df,
        [
            (0, 1, 0, 2, 0, 0.0),
            (1, 1, 0, 3, 0, 1.0),
            (2, 1, 0, 28, 1, 1.0),
            (3, 1, 0, 29, 1, 0.0),
        ],
    )


def test_customer_outliers_detects_atypical_buyers(spark):
    typical_rows = [
        (str(n), customer, 2, None, None, f"{customer}")
        for customer in range(100)
        for n in range(2 + customer % 3)
    ]
    high_quantity_rows = [("A", 500, 1_000_000, None, None, None)]
    many_product_rows = [(str(n), 600, 1, None, None, f"c{n}") for n in range(900)]
    transactions_df = create_local_table(
        spark,
        [
            *typical_rows,
            *high_quantity_rows,
            *many_product_rows,
            ("A", None, 10**9, None, None, None),
        ],
        SCHEMA,
    )
    outliers = (
        customers.customer_outliers(transactions_df, k=1, z=2, shards=4)
        .orderBy("outlier_rank")
        .collect()
    )
    assert [
        (row.customer_id, row.n_products, row.total_quantity) for row in outliers
    ] == [(500, 1, 1_000_000), (600, 900, 900)]
    assert all(row.typical_customer_id < 100 for row in outliers)
