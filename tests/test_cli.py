"""End-to-end CLI tests on synthetic input files."""

import logging

import pytest

from ballspark.cli import main
from ballspark.sources.outputs import SnapshotTable
from tests.helpers import (
    assert_rows_equal,
    make_center_sets_df,
    make_collinear_points,
    make_points_df,
)

POSITIONS = [0, 2, 4, 100, 102, 110, 200, 201, 209, 1000]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, lines, options, table_name):
        (tmp_path / "input.txt").write_text("\n".join(lines))
        main([job, str(tmp_path / "input.txt"), str(tmp_path / job), *options.split()])
        return SnapshotTable(spark, tmp_path / job / table_name).read()

    return run_job


def test_retail_report_can_be_rerun(spark, run, tmp_path):
    lines = [
        "header",
        "1,9,x,2,d,1.0,10,Italy",
        "2,10,x,1,d,1.0,10,Italy",
        "3,9,x,1,d,1.0,11,France",
    ]
    assert_rows_equal(
        run("retail-report", lines, "--top 1 --partitions 2", "report"),
        [(1, "9", 2, 4, 1, 3)],
    )
    assert_rows_equal(
        run("retail-report", lines, "--top 0 --country Italy", "report"),
        [(1, "10", 1, 4, 1, 2), (2, "9", 1, 4, 1, 2)],
    )
    assert_rows_equal(
        SnapshotTable(spark, tmp_path / "retail-report/quarantine")
        .read()
        .select("reason", "line"),
        [("too_short", "header")],
    )


def test_weighted_centers_job_uses_point_weights(spark, tmp_path):
    make_points_df(
        spark, make_collinear_points(0, 10, 100, 102, 7), [5.0, 1.0, 1.0, 1.0, -3.0]
    ).write.parquet(f"{tmp_path}/demand")
    main(
        [
            "weighted-centers",
            f"{tmp_path}/demand",
            str(tmp_path),
            "--k",
            "1",
            "--z",
            "2",
        ]
    )
    assert_rows_equal(
        SnapshotTable(spark, tmp_path / "centers").read(),
        [(0, 0, [0.0, 0.0], 1.0, 4.0, 3, 2.0)],
    )


def test_point_reports_log_timings_and_skipped_lines(run, caplog):
    lines = ["x,y", *(f"{x},0" for x in POSITIONS)]
    with caplog.at_level(logging.INFO, "ballspark"):
        assert_rows_equal(
            run("kcenter-report", lines, "--text", "report"),
            [(10, 3, 1, 1.0, 4.0, 3, 3, 10.0)],
        )
        assert_rows_equal(
            run("kcenter-file-reports", lines, "", "reports").drop("file_name"),
            [(10, 1.0, 4.0, 3, 3, 10.0)],
        )
        assert_rows_equal(
            run("coreset-report", lines, "--k 3 --z 1 --shards 2", "report"),
            [(3, 1, 2, 10, 10, 2.0, 2.0, 1, 3, 9.0)],
        )
    assert caplog.text.count("skipped 1 lines") == 3
    assert all(
        step in caplog.text
        for step in ("reading points took", "first round", "second round", "objective")
    )


def test_query_job_runs_predefined_query(spark, data_dir, tmp_path):
    main(["query", f"{data_dir}/sf0.001", str(tmp_path), "--name", "top_products"])
    assert SnapshotTable(spark, tmp_path / "top_products").read().count() == 10


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "retail-report in out",
        "retail-report in out --top many",
        "retail-report in out --top 3 --partitions 0",
        "coreset-report in out --k 3 --z 1",
        "coreset-report in out --k 0 --z 1 --shards 2",
        "label-points in out --k 3 --z -1 --shards 2",
        "stream-alerts in out --dimension 2 --centers c --set-name s --radius nan",
        "query in out --name unknown",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_optimality_gaps_and_clustering_agreement_jobs(spark, tmp_path):
    make_points_df(spark, make_collinear_points(0, 2, 10, 12)).write.parquet(
        f"{tmp_path}/points"
    )
    make_center_sets_df(
        spark, {"one": make_collinear_points(6), "two": make_collinear_points(0, 12)}
    ).write.parquet(f"{tmp_path}/centers")
    options = [
        f"{tmp_path}/points",
        str(tmp_path),
        "--centers",
        f"{tmp_path}/centers",
        "--dimension",
        "2",
        "--z",
        "0",
    ]
    main(["optimality-gaps", *options])
    main(["clustering-agreement", *options])
    assert_rows_equal(
        SnapshotTable(spark, tmp_path / "gaps").read().select("set_name", "gap"),
        [("one", 1.0), ("two", 2.0)],
    )
    assert_rows_equal(
        SnapshotTable(spark, tmp_path / "agreement").read(), [("one", "two", 0, 4, 0.0)]
    )
