"""Test helpers for building small DataFrames and comparing rows."""

import json
import math
import random
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame

from ballspark.operators.partitioning import create_local_table
from ballspark.sources.tables import LINE_TABLE_SCHEMA


def make_points_df(spark, points, weights=None, num_partitions=3):
    """Build a DataFrame from ``{point_id: coords}``, hash-partitioned so that row order is arbitrary."""
    if weights is None:
        df = create_local_table(
            spark, points.items(), "point_id long, coords array<double>"
        )
    else:
        rows = [
            (point_id, coords, weights[point_id]) for point_id, coords in points.items()
        ]
        df = create_local_table(
            spark, rows, "point_id long, coords array<double>, weight double"
        )
    return df.repartition(num_partitions, "point_id")


def make_centers_df(spark, centers):
    """Build a DataFrame from ``{center_rank: coords}``."""
    return create_local_table(
        spark, centers.items(), "center_rank int, coords array<double>"
    )


def make_center_sets_df(spark, center_sets):
    """Build a DataFrame from ``{set_name: {center_rank: coords}}``."""
    rows = [
        (name, rank, coords)
        for name, centers in center_sets.items()
        for rank, coords in centers.items()
    ]
    return create_local_table(
        spark, rows, "set_name string, center_rank int, coords array<double>"
    )


def make_lines_df(spark, files):
    """Build a lines DataFrame from ``{file_name: lines}``, with non-consecutive line IDs."""
    lines = [(name, line) for name, file_lines in files.items() for line in file_lines]
    return create_local_table(
        spark, [(7 * index, *row) for index, row in enumerate(lines)], LINE_TABLE_SCHEMA
    ).repartition(3, "line_id")


def make_collinear_points(*positions):
    """Return 2D points on the x-axis, with IDs starting at 0."""
    return {point_id: (float(x), 0.0) for point_id, x in enumerate(positions)}


def make_blobs(seed, num_points, dimension=2):
    """Generate integer-valued points with many ties: three blobs, a few outliers, and a third at one location."""
    rng = random.Random(seed)
    centers = [[rng.randrange(-200, 200) for _ in range(dimension)] for _ in range(3)]

    def sample_point():
        sample = rng.random()
        if sample < 0.33:
            return centers[0]
        if sample < 0.4:
            return [rng.randrange(-3000, 3000) for _ in range(dimension)]
        return [value + rng.randrange(-12, 13) for value in rng.choice(centers)]

    return {
        point_id: tuple(map(float, sample_point()))
        for point_id in sorted(rng.sample(range(-50, 5 * num_points), num_points))
    }


def make_random_weights(seed, points):
    rng = random.Random(seed)
    return {point_id: rng.choice([0.0, 0.5, 1.0, 1.0, 2.0, 7.0]) for point_id in points}


def with_row_counter(df):
    """Return an instrumented copy of ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def run_and_count_jobs(spark, action):
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def run_and_measure_shuffle_bytes(spark, action, log_dir):
    """Run ``action`` and return its result and shuffle bytes written, measured from an event log in ``log_dir``."""
    jvm = spark._jvm
    scala_sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    log_conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, attempt_id, log_uri, log_conf
    )
    listener.start()
    scala_sc.listenerBus().waitUntilEmpty()
    scala_sc.addSparkListener(listener)
    try:
        result = action()
        scala_sc.listenerBus().waitUntilEmpty()
    finally:
        scala_sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / log_name).read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return result, sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )


@contextmanager
def losing_shuffles(spark, every):
    """Simulate executor loss by discarding all shuffle output at intervals of ``every`` jobs."""
    scala_sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    get_job_count = scala_sc.dagScheduler().numTotalJobs
    output_tracker = scala_sc.env().mapOutputTracker()

    def drop_shuffle_output():
        job_count_at_last_drop = get_job_count()
        while not stop_event.wait(0.005):
            if (job_count := get_job_count()) >= job_count_at_last_drop + every:
                output_tracker.removeOutputsOnExecutor("driver")
                job_count_at_last_drop = job_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def assert_recovers_from_shuffle_loss(spark, query, log_dir):
    """Assert that shuffle loss does not change a query's rows, raising the loss rate until it forces recomputation."""
    expected, baseline_bytes = run_and_measure_shuffle_bytes(
        spark, lambda: collect_rows(query()), log_dir
    )
    assert expected
    for every in (3, 2, 1):
        with losing_shuffles(spark, every):
            actual, shuffle_bytes = run_and_measure_shuffle_bytes(
                spark, lambda: collect_rows(query()), log_dir
            )
        assert_rows_equal(actual, expected)
        if shuffle_bytes > baseline_bytes:
            return
    raise AssertionError("nothing had to be computed again")


def collect_rows(data):
    return [
        tuple(row) for row in (data.collect() if isinstance(data, DataFrame) else data)
    ]


def _normalize_value(value):
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row):
    return [
        (
            (0,)
            if value is None
            else (1, float(f"{value:.9g}") if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            (tuple(map(_normalize_value, row)) for row in collect_rows(data)),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]} / {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
