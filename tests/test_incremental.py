"""Tests for incremental, idempotent updates to stored results."""

from datetime import date, datetime

import pytest

from ballspark.operators.partitioning import create_local_table
from ballspark.plans.incremental import (
    AssignmentStore,
    DailyCoresetStore,
    PopularityStore,
)
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    make_blobs,
    make_centers_df,
    make_collinear_points,
    make_points_df,
)

DELIVERIES = [
    ("North", "A", 1, 1, date(2023, 12, 31)),
    ("North", "A", 1, 1, date(2023, 12, 31)),
    ("North", "B", 1, 1, date(2023, 12, 1)),
    ("North", "A", 2, 1, date(2024, 1, 1)),
    ("South", "A", 1, 1, date(2024, 1, 9)),
    (None, "A", 3, 1, date(2024, 1, 9)),
    ("North", "B", 1, 1, date(2024, 3, 5)),
    ("North", "B", 4, -1, date(2024, 3, 5)),
]
POPULARITY = [
    ("North", "A", 2, date(2024, 1, 1)),
    ("North", "B", 1, date(2023, 12, 1)),
    ("South", "A", 1, date(2024, 1, 1)),
]


def deliveries(spark, rows):
    return create_local_table(
        spark,
        rows,
        "country string, product_id string, customer_id long, quantity int, load_date date",
    )


def test_catch_up_after_partial_month_or_day_loses_no_rows(spark, tmp_path):
    late_rows = [
        ("North", "A", 7, 1, date(2024, 3, 5)),
        ("South", "A", 8, 1, date(2023, 12, 2)),
    ]
    store = PopularityStore(spark, str(tmp_path))
    for rows in (DELIVERIES[:4], DELIVERIES, DELIVERIES + late_rows):
        popularity_df = store.catch_up(deliveries(spark, rows))
    assert_rows_equal(
        popularity_df,
        [
            ("North", "A", 3, date(2024, 3, 1)),
            POPULARITY[1],
            ("South", "A", 2, date(2024, 1, 1)),
        ],
    )
    versions = store.buyers.versions()
    store.catch_up(deliveries(spark, DELIVERIES + late_rows))
    assert store.buyers.versions() == versions


def test_popularity_recovers_from_crash_and_month_merge_is_idempotent(
    spark, tmp_path, monkeypatch
):
    deliveries_df = deliveries(spark, DELIVERIES)
    store = PopularityStore(spark, str(tmp_path))
    assert store.catch_up(deliveries_df, before=date(2024, 1, 20)).count() == 2

    def failing_write(df, version):
        raise OSError("simulated crash")

    monkeypatch.setattr(store.popularity, "write", failing_write)
    with pytest.raises(OSError, match="simulated"):
        store.catch_up(deliveries_df)
    restarted_store = PopularityStore(spark, str(tmp_path))
    assert_rows_equal(
        restarted_store.catch_up(deliveries_df.filter("load_date >= '2024-01-01'")),
        POPULARITY,
    )
    restarted_store.merge_month(
        deliveries_df.filter("month(load_date) = 1"), date(2024, 1, 1)
    )
    assert_rows_equal(restarted_store.popularity.read(), POPULARITY)


def test_catch_up_upserts_only_products_with_new_buyers_and_skips_dates_before_cutoff(
    spark, tmp_path
):
    store = PopularityStore(spark, str(tmp_path))
    store.catch_up(deliveries(spark, DELIVERIES[:3]))
    rows_before_cutoff = [("North", "B", 9, 1, date(2023, 12, 31))]
    assert_rows_equal(
        store.catch_up(
            deliveries(spark, DELIVERIES + rows_before_cutoff), since=date(2024, 1, 1)
        ),
        POPULARITY,
    )
    upserted_df = store.popularity.read_versions(store.popularity.versions()[1:])
    assert_rows_equal(upserted_df.drop("version"), [POPULARITY[0], POPULARITY[2]])


def test_refresh_rebuilds_coresets_only_for_dates_with_new_points(spark, tmp_path):
    points = make_blobs(14, 150)
    rows = [
        (i, coords, datetime(2024, 5, 1 + i % 4, 23, 59) if i % 9 else None)
        for i, coords in points.items()
    ]
    points_df = create_local_table(
        spark, rows, "point_id long, coords array<double>, seen_ts timestamp_ntz"
    )
    new_points_df = points_df.filter(
        "day(seen_ts) = 4 OR (day(seen_ts) = 2 AND point_id > 300)"
    )
    store = DailyCoresetStore(spark, str(tmp_path), size=5)
    store.refresh(points_df.subtract(new_points_df))
    store.refresh(points_df, new_points_df)
    assert_rows_equal(
        store.days.read_versions([1]).selectExpr("day(seen_date)").distinct(),
        [(2,), (4,)],
    )
    points_by_day = [
        {i: coords for i, coords in points.items() if i % 9 and i % 4 == day}
        for day in range(4)
    ]
    weights = {
        i: weight
        for day_points in points_by_day
        for _, i, weight, _ in brute_force.build_coreset(day_points, 5)
    }
    expected = brute_force.build_coreset({i: points[i] for i in weights}, 5, weights)
    assert_rows_equal(store.summary().drop("coords"), [row[:3] for row in expected])


def test_roll_out_upserts_only_changed_assignments(spark, tmp_path):
    store = AssignmentStore(spark, str(tmp_path))
    store.assign(
        make_points_df(spark, make_collinear_points(1, 40, 99)),
        make_centers_df(spark, make_collinear_points(0, 100)),
    )
    for _ in range(2):
        store.roll_out(make_centers_df(spark, make_collinear_points(0, 70)))
        assert_rows_equal(
            store.read(),
            [(0, 0, 0, 1.0, False), (1, 0, 1, 30.0, True), (2, 1, 1, 29.0, False)],
        )
    assert store.table.versions() == [0, 1]
    assert store.table.read_versions([1]).count() == 2
    store.roll_out(make_centers_df(spark, make_collinear_points(1, 70)))
    assert_rows_equal(
        store.read(),
        [(0, 0, 0, 0.0, False), (1, 1, 1, 30.0, False), (2, 1, 1, 29.0, False)],
    )
