"""Test that streaming jobs match batch results across multiple micro-batches, a restart and a batch replay."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as parquet
import pytest

from ballspark.operators.doubling import summarize_by_doubling
from ballspark.operators.partitioning import collect_to_local_table, create_local_table
from ballspark.operators.points import filter_valid_points
from ballspark.operators.summaries import summarize
from ballspark.sources.lines import stream_lines
from ballspark.sources.outputs import AppendTable
from ballspark.sources.tables import SCHEMAS, stream_parquet
from ballspark.streaming import clustering, monitoring, retail
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    make_blobs,
    make_centers_df,
    make_points_df,
    collect_rows,
)

RNG = random.Random(15)
POINTS = make_blobs(15, 300)
CENTERS = dict(enumerate(list(dict.fromkeys(POINTS.values()))[:3]))
EXPECTED_ASSIGNMENTS = brute_force.assign_points(POINTS, CENTERS)
EVENT_TIMES = {
    i: datetime(2024, 3, 1) + timedelta(hours=RNG.randrange(400)) if i % 10 else None
    for i in POINTS
}
READINGS = [
    *((i, coords, i % 3 or None, EVENT_TIMES[i]) for i, coords in POINTS.items()),
    (9999, [1.0], 1, None),
]
SALES = [
    (
        None,
        RNG.choice("AABC"),
        None,
        RNG.choice([1, 1, -1]),
        RNG.choice([None, datetime(2024, 1, 1 + n % 3)]),
        None,
        RNG.choice([None, *range(9)]),
        None,
        None,
    )
    for n in range(150)
]
PURCHASES = [
    (row[4], row[1], row[6]) for row in SALES if row[3] > 0 and row[6] is not None
]


@pytest.fixture
def interrupted(tmp_path, monkeypatch):
    """Return a helper that runs a job on three input files, with a crash and restart after the second batch's write."""

    def run_with_restart(write_input_file, start_job):
        input_dir = tmp_path / "in"
        output_dir = str(tmp_path / "out")
        original_write = AppendTable.write
        input_dir.mkdir()

        def write_then_crash(table, df, version=None):
            original_write(table, df, version)
            if version == 1:
                raise OSError("simulated crash")

        write_input_file(input_dir / "first", 0)
        write_input_file(input_dir / "second", 1)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(AppendTable, "write", write_then_crash)
            start_job(str(input_dir), output_dir).result()
        write_input_file(input_dir / "third", 2)
        return start_job(str(input_dir), output_dir).result()

    return run_with_restart


@pytest.fixture
def streamed(spark, interrupted):
    def run_streaming_job(table_name, rows, job, dimension=2):
        def write_input_file(path, batch_index):
            parquet.write_table(
                create_local_table(
                    spark, rows[batch_index::3], SCHEMAS[table_name]
                ).toArrow(),
                path,
            )

        def start_job(input_dir, output_dir):
            stream_df = stream_parquet(spark, input_dir, table_name, files_per_batch=1)
            return job(
                (
                    filter_valid_points(stream_df, dimension)
                    if table_name == "points"
                    else stream_df
                ),
                output_dir,
            )

        return interrupted(write_input_file, start_job)

    return run_streaming_job


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def test_product_popularity_from_text_stream(spark, interrupted, tmp_path):
    # Synthetic CSV exports, each with one malformed line.
    file_contents = [
        "1,A,x,1,d,1,10,N\nheader\n2,B,x,1,d,1,10,N",
        "3,A,x,1,d,1,+10,N\n\n4,A,x,1,d,1,11,N",
        "5,A,x,1,d,1,11,N\n6,C,x,1,d,1,12,N\n7,B,x,many",
    ]
    result_df = interrupted(
        lambda path, batch_index: path.write_text(file_contents[batch_index]),
        lambda input_dir, output_dir: retail.stream_product_popularity(
            stream_lines(spark, input_dir, 1), output_dir
        ),
    )
    assert_rows_equal(result_df, [("A", 2), ("B", 1), ("C", 1)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/popularity/version=2"), [("C", 1)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("line"),
        [("header",), ("",), ("7,B,x,many",)],
    )


def test_each_pair_is_emitted_once(streamed):
    assert_rows_equal(
        streamed("invoice_lines", SALES, retail.stream_distinct_pairs),
        {row[1:] for row in PURCHASES},
    )


def test_late_arriving_rows_update_daily_popularity(streamed):
    daily_buyers = group_by_key(
        ((time.date(), product), customer)
        for time, product, customer in PURCHASES
        if time
    )
    assert_rows_equal(
        streamed("invoice_lines", SALES, retail.stream_daily_popularity),
        [(*key, len(set(buyers))) for key, buyers in daily_buyers],
    )


def test_outlier_alerts(spark, streamed):
    centers_df = make_centers_df(spark, CENTERS)
    alerts_df = streamed(
        "points",
        READINGS,
        lambda stream_df, output_dir: monitoring.stream_outlier_alerts(
            stream_df, centers_df, 13, output_dir
        ),
    )
    assert_rows_equal(
        alerts_df,
        [
            (i, i % 3 or None, rank, distance)
            for i, rank, distance in EXPECTED_ASSIGNMENTS
            if distance > 13
        ],
    )


def test_cluster_load(spark, streamed):
    centers_df = make_centers_df(spark, CENTERS)
    cluster_load_df = streamed(
        "points",
        READINGS,
        lambda stream_df, output_dir: monitoring.stream_cluster_load(
            stream_df, centers_df, output_dir
        ),
    )
    daily_cluster_distances = group_by_key(
        ((EVENT_TIMES[i].date(), rank), distance)
        for i, rank, distance in EXPECTED_ASSIGNMENTS
        if EVENT_TIMES[i]
    )
    assert_rows_equal(
        cluster_load_df,
        [
            (*key, len(distances), max(distances))
            for key, distances in daily_cluster_distances
        ],
    )


def test_micro_batch_pushes_down_date_filter_to_stored_rows(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], AppendTable.write

    def capture_plan_and_write(table, df, version=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(table, df, version)

    monkeypatch.setattr(AppendTable, "write", capture_plan_and_write)
    days = [datetime(2024, 3, 1), datetime(2024, 5, 5), None, datetime(2024, 3, 1)]
    centers = {0: (0.0, 0.0)}
    for point_id, day in enumerate(days):
        reading_df = create_local_table(
            spark, [(point_id, [float(point_id), 0.0], None, day)], SCHEMAS["points"]
        )
        reading_df.write.parquet(f"{tmp_path}/in", "append")
        stream_df = filter_valid_points(
            stream_parquet(spark, f"{tmp_path}/in", "points"), 2
        )
        cluster_load_df = monitoring.stream_cluster_load(
            stream_df, make_centers_df(spark, centers), str(tmp_path)
        ).result()
    assert_rows_equal(
        cluster_load_df, [(days[0].date(), 0, 2, 3.0), (days[1].date(), 0, 1, 1.0)]
    )
    assert "GreaterThanOrEqual(seen_date,2024-05-05)" in plans[1]
    assert "GreaterThanOrEqual(seen_date,2024-03-01)" in plans[3]


def test_weekly_objective(spark, streamed):
    centers_df = make_centers_df(spark, CENTERS)
    weekly_df = streamed(
        "points",
        READINGS,
        lambda stream_df, output_dir: monitoring.stream_weekly_objective(
            stream_df, centers_df, 4, output_dir
        ),
    )
    weekly_distances = group_by_key(
        (EVENT_TIMES[i].date() - timedelta(EVENT_TIMES[i].weekday()), distance)
        for i, _, distance in EXPECTED_ASSIGNMENTS
        if EVENT_TIMES[i]
    )
    assert_rows_equal(
        weekly_df,
        [
            (week_start, len(distances), distances[:5], distances[4])
            for week_start, distances in weekly_distances
        ],
    )


def test_coreset_covers_all_points(streamed):
    rows = collect_rows(
        streamed(
            "points",
            READINGS,
            lambda stream_df, output_dir: clustering.stream_coreset(
                stream_df, 6, output_dir
            ),
        )
    )
    # The distance to the next point of a farthest-first traversal is at most twice the optimal radius.
    max_radius = 3 * brute_force.traversal(POINTS, 7)[-1][1]
    assert len({POINTS[i] for i, _, _ in rows}) == len(rows) == 6
    assert sum(weight for _, _, weight in rows) == len(POINTS)
    assert all(
        tuple(coords) == POINTS[i]
        and 0
        < weight
        <= len(brute_force.points_within_radius(POINTS, coords, max_radius))
        for i, coords, weight in rows
    )
    assert (
        brute_force.objective(POINTS, {i: coords for i, coords, _ in rows}, 0)
        <= max_radius
    )


def test_kcenter_within_approximation_factor_with_bounded_summary(
    spark, streamed, tmp_path
):
    rows = collect_rows(
        streamed(
            "points",
            READINGS,
            lambda stream_df, output_dir: clustering.stream_kcenter_outliers(
                stream_df, 1, 30, output_dir
            ),
        )
    )
    assert [tuple(coords) for _, _, coords in rows] == [POINTS[rows[0][1]]]
    assert brute_force.objective(
        POINTS, {0: rows[0][2]}, 30
    ) <= 24 * brute_force.optimal_objective(POINTS, 1, 30)
    assert (
        spark.read.parquet(f"{tmp_path}/out/centers_summary/version=2").count()
        <= 25 + 30
    )


def test_coreset_bound_holds_in_7_dimensions_with_cluster_on_grid_corner(streamed):
    rng = random.Random(7)
    centers = [(2**20 * 2 / 3,) * 7, (0.0,) * 7, (-5e5,) * 7]
    points = {
        i: tuple(x + rng.uniform(-1, 1) for x in centers[i % 3]) for i in range(9000)
    }
    readings = [(i, coords, None, None) for i, coords in points.items()]
    rows = collect_rows(
        streamed(
            "points",
            readings,
            lambda stream_df, output_dir: clustering.stream_coreset(
                stream_df, 3, output_dir
            ),
            7,
        )
    )
    assert sorted((i % 3, weight) for i, _, weight in rows) == [
        (0, 3000),
        (1, 3000),
        (2, 3000),
    ]


@pytest.mark.parametrize(
    "job, sizes",
    [(clustering.stream_coreset, [3]), (clustering.stream_kcenter_outliers, [3, 1])],
)
def test_raises_when_bound_cannot_be_guaranteed(spark, tmp_path, job, sizes):
    with pytest.raises(ValueError, match="24 dimensions"):
        job(
            filter_valid_points(stream_parquet(spark, str(tmp_path), "points"), 24),
            *sizes,
            str(tmp_path / "out"),
        )


@pytest.fixture
def wide_points():
    """Three tight clusters in 24 dimensions, one of them on a grid corner."""
    rng = random.Random(24)
    centers = [(2**20 * 2 / 3,) * 24, (0.0,) * 24, (-5e5,) * 24]
    return {
        i: tuple(x + rng.uniform(-1, 1) for x in centers[i // 200]) for i in range(600)
    }


def test_doubling_coreset_separates_clusters_in_24_dimensions(streamed, wide_points):
    readings = [(i, coords, None, None) for i, coords in wide_points.items()]
    job = partial(clustering.stream_coreset, size=3, doubling=True)
    rows = collect_rows(
        streamed(
            "points",
            readings,
            lambda stream_df, output_dir: job(stream_df, output=output_dir),
            24,
        )
    )
    assert sorted((i // 200, weight) for i, _, weight in rows) == [
        (0, 200),
        (1, 200),
        (2, 200),
    ]


def test_doubling_centers_ignore_outliers_in_24_dimensions(streamed, wide_points):
    points = wide_points | {-1: (9e9,) * 24, 600: (-9e9,) * 24}
    readings = [(i, coords, None, None) for i, coords in points.items()]
    job = partial(clustering.stream_kcenter_outliers, k=3, z=2, doubling=True)
    rows = collect_rows(
        streamed(
            "points",
            readings,
            lambda stream_df, output_dir: job(stream_df, output=output_dir),
            24,
        )
    )
    assert sorted(i // 200 for _, i, _ in rows) == [0, 1, 2]


def test_doubling_summary_bound_holds_under_data_drift(spark, either_route):
    summary_df, seen_points = None, {}
    for batch_index in range(6):
        points = {
            i: (float(i), 0.0) for i in range(30 * batch_index, 30 * batch_index + 30)
        }
        summary_df = collect_to_local_table(
            summarize_by_doubling(make_points_df(spark, points), 8, summary_df)
        )
        seen_points = seen_points | points
        rows = sorted(collect_rows(summary_df))
        # For collinear points, assigning them to representatives in sorted order is optimal.
        representatives = [
            coords for _, coords, weight, _ in rows for _ in range(int(weight))
        ]
        assert len(rows) <= 8 and len(representatives) == len(seen_points)
        assert (
            max(map(math.dist, representatives, seen_points.values()))
            <= 10 * (math.ceil(len(seen_points) / 8) - 1) / 2
        )
    assert_rows_equal(
        summarize_by_doubling(make_points_df(spark, {}), 8, summary_df), rows
    )


def test_stream_retains_only_latest_versions(spark, tmp_path):
    create_local_table(spark, READINGS, SCHEMAS["points"]).repartition(5).write.parquet(
        f"{tmp_path}/in"
    )
    stream_df = filter_valid_points(
        stream_parquet(spark, f"{tmp_path}/in", "points", files_per_batch=1), 2
    )
    assert (
        sum(
            row.weight
            for row in clustering.stream_coreset(stream_df, 4, str(tmp_path))
            .result()
            .collect()
        )
        == 300
    )
    assert [
        AppendTable(spark, tmp_path / name).versions()
        for name in ("coreset", "coreset_summary")
    ] == [[3, 4]] * 2


@pytest.mark.parametrize("capacity", [1, 20, 1000])
def test_summaries_do_not_depend_on_order_or_batching(spark, capacity):
    points_df = make_points_df(spark, POINTS)
    merged_df = None
    for batch_index in (2, 0, 1):
        merged_df = summarize(
            points_df.filter(f"pmod(point_id, 3) = {batch_index}"), capacity, merged_df
        )
    single_batch_rows = collect_rows(summarize(points_df.coalesce(1), capacity))
    assert len(single_batch_rows) <= min(capacity, len(set(POINTS.values())))
    assert sum(row[2] for row in single_batch_rows) == len(POINTS)
    assert_rows_equal(merged_df, single_batch_rows)
