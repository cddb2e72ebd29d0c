"""Test raw text ingestion and table writes. All input lines are synthetic, and many are deliberately malformed."""

import gzip

import pytest

from ballspark.operators.partitioning import create_local_table
from ballspark.plans.loading import load_points, load_transactions
from ballspark.sources import point_files, transactions
from ballspark.sources.lines import MalformedLineError, read_lines
from ballspark.sources.outputs import (
    AppendTable,
    BucketedTable,
    SnapshotTable,
    UpsertTable,
)
from tests.conftest import configured, override_limits
from tests.helpers import assert_rows_equal, make_lines_df

TRANSACTION_CASES = [
    ("no,code,text,quantity,time,price,customer,country", "bad_quantity"),
    ("1,A,x,2,d,1.0,10,Italy", ("A", 2, 10, "Italy")),
    ("1,,x,+007,d,1.0,-0,", ("", 7, 0, None)),
    ('1,"A,x",-3', ('"A', -3, None, None)),
    (
        "1,A,x,2147483647,d,1.0,9223372036854775807, Italy ,more,fields",
        ("A", 2**31 - 1, 2**63 - 1, " Italy "),
    ),
    ("", "blank"),
    ("   ", "blank"),
    ("\t", "too_short"),
    ("1,A,x", "too_short"),
    ("1,A,x,", "bad_quantity"),
    ("1,A,x, 2,d,1.0,10,Italy", "bad_quantity"),
    ("1,A,x,2.0,d,1.0,10,Italy", "bad_quantity"),
    ("1,A,x,2147483648,d,1.0,10,Italy", "bad_quantity"),
    ("1,A,x,\N{ARABIC-INDIC DIGIT TWO},d,1.0,10,Italy", "bad_quantity"),
    ("1,A,x,2\N{LINE SEPARATOR},d,1.0,10,Italy", "bad_quantity"),
    ("1,A,x,2,d,1.0,9223372036854775808,Italy", "bad_customer"),
    ("1,A,x,2,d,1.0, ,Italy", "bad_customer"),
    ("1,A,x,2,d,1.0,+,Italy", "bad_customer"),
]

POINT_CASES = [
    ("x,y", "unreadable"),
    (" 1 ,-2.5", (1.0, -2.5)),
    ("1e0,-25E-1", (1.0, -2.5)),
    ("+.5,5.", (0.5, 5.0)),
    ("0,1e-999", (0.0, 0.0)),
    ("-0,0", (0.0, 0.0)),
    ("  ", "blank"),
    ("3", "ragged"),
    (",".join(["1.5"] * 3000), "ragged"),
    *(
        (line, "unreadable")
        for line in [
            "1,",
            "nan,1",
            "1,-inf",
            "1e999,1",
            "1d,2",
            "0x1p1,2",
            "1;2",
            "1 2,3",
            ".,1",
            "\t1,2",
        ]
    ),
]


def filter_cases_by_outcome(cases, outcome_type):
    return [
        (line_no, line, outcome)
        for line_no, (line, outcome) in enumerate(cases, 1)
        if isinstance(outcome, outcome_type)
    ]


def test_transaction_lines_are_parsed_or_rejected(spark, either_route):
    lines_df = make_lines_df(
        spark, {"a": ["first,file"], "b": [line for line, _ in TRANSACTION_CASES]}
    )
    expected_parsed = [
        ("b", line_no, *fields)
        for line_no, _, fields in filter_cases_by_outcome(TRANSACTION_CASES, tuple)
    ]
    expected_rejected = [
        ("b", line_no, reason, line)
        for line_no, line, reason in filter_cases_by_outcome(TRANSACTION_CASES, str)
    ]
    assert_rows_equal(transactions.get_typed_transactions(lines_df), expected_parsed)
    assert_rows_equal(
        transactions.get_rejected_transaction_lines(lines_df),
        [("a", 1, "too_short", "first,file"), *expected_rejected],
    )


def test_point_lines_are_assigned_ids_or_rejected(spark):
    lines_df = make_lines_df(
        spark,
        {"a": [line for line, _ in POINT_CASES], "b": ["7", "8,9"], "c": ["words"]},
    )
    expected_points = [
        ("a", point_id, coords)
        for point_id, (_, _, coords) in enumerate(
            filter_cases_by_outcome(POINT_CASES, tuple)
        )
    ]
    expected_rejected = [
        ("a", line_no, reason, line)
        for line_no, line, reason in filter_cases_by_outcome(POINT_CASES, str)
    ]
    assert_rows_equal(
        point_files.parse_points_per_file(lines_df), [*expected_points, ("b", 0, [7.0])]
    )
    assert_rows_equal(
        point_files.get_rejected_point_lines(lines_df),
        [
            *expected_rejected,
            ("b", 2, "ragged", "8,9"),
            ("c", 1, "unreadable", "words"),
        ],
    )
    assert_rows_equal(
        point_files.audit_point_files(lines_df),
        [
            ("a", 2, 19, 5, 2, 1, 11, 3),
            ("b", 1, 2, 1, 1, 0, 0, 1),
            ("c", None, 1, 0, 0, 0, 1, 0),
        ],
    )


def test_parse_point_set_combines_all_files(spark):
    lines_df = make_lines_df(spark, {"a": ["x", "1,2", "3"], "b": ["4", "5,6"]})
    assert_rows_equal(
        point_files.parse_point_set(lines_df), [(0, [1.0, 2.0]), (1, [5.0, 6.0])]
    )
    assert_rows_equal(
        point_files.parse_point_set(lines_df, dimension=1), [(0, [3.0]), (1, [4.0])]
    )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, either_route):
    lines = [f"{number},{-number}\n" for number in range(3000)]
    (tmp_path / "a.txt").write_text("".join(lines[:40]))
    (tmp_path / "b.txt").write_text("".join(lines[40:2500]))
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("".join(lines[2500:]).encode()))
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert_rows_equal(
            point_files.read_points(spark, str(tmp_path)),
            [(n, [n, -n]) for n in range(3000)],
        )


def test_strict_mode_reports_first_malformed_line(spark, tmp_path):
    (tmp_path / "a.txt").write_text("1,2,3,4\n1,2\n\n")
    assert transactions.read_transactions(spark, str(tmp_path)).count() == 1
    with pytest.raises(MalformedLineError, match="line 2: too_short"):
        transactions.read_transactions(spark, str(tmp_path), strict=True)
    with pytest.raises(MalformedLineError, match="line 2: ragged"):
        point_files.read_points(spark, str(tmp_path), strict=True)


def test_incremental_load_ingests_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("1,A,x,2,d,1.0,10,Italy\nheader\n")
    assert load_transactions(read_lines(spark, str(input_dir)), output_dir).count() == 1
    assert load_transactions(read_lines(spark, str(input_dir)), output_dir).count() == 1
    (input_dir / "b.csv").write_text("2,B,x,1,d,1.0,11,Italy\n")
    loaded_df = load_transactions(
        read_lines(spark, str(input_dir)), output_dir, strict=True
    )
    assert_rows_equal(loaded_df.select("product_id"), [("A",), ("B",)])
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/quarantine").select("line_no", "line"),
        [(2, "header")],
    )


def test_interrupted_load_completes_on_rerun(spark, tmp_path, monkeypatch):
    files = {"a": ["1,2", "x"]}
    output_dir = str(tmp_path)
    original_write = AppendTable.write

    def crash_on_points_write(table, df, version=None):
        if table.path.endswith("/points"):
            raise OSError("simulated crash")
        original_write(table, df, version)

    with pytest.raises(MalformedLineError):
        load_points(make_lines_df(spark, files), output_dir, strict=True)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(AppendTable, "write", crash_on_points_write)
        load_points(make_lines_df(spark, files), output_dir)
    assert_rows_equal(
        load_points(make_lines_df(spark, {**files, "b": ["3"]}), output_dir),
        [("a", 0, [1.0, 2.0]), ("b", 0, [3.0])],
    )
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == 1


def test_table_writes_are_idempotent_per_version(spark, tmp_path):
    schema = "name string, amount int"
    append_table = AppendTable(spark, tmp_path / "a", schema)
    snapshot_table = SnapshotTable(spark, tmp_path / "s", schema)
    for table in (append_table, snapshot_table):
        assert table.read().isEmpty()
        for version, amount in [(1, 1), (5, 2), (5, 3)]:
            table.write(create_local_table(spark, [("a", amount)], schema), version)
        with pytest.raises(ValueError, match="version 3"):
            table.write(table.read(), 3)
    assert_rows_equal(append_table.read(), [("a", 1), ("a", 2)])
    assert_rows_equal(snapshot_table.read(), [("a", 2)])


def test_upsert_replaces_all_rows_for_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "MERGED_VERSIONS", 2)
    table = UpsertTable(spark, tmp_path, "name string, amount int", ["name"])
    for rows in [
        [("a", 1), ("a", 2), ("b", 1)],
        [("c", 1)],
        [("a", 3)],
        [],
        [("c", 2), ("c", 3)],
        [("d", 1)],
    ]:
        table.write(create_local_table(spark, rows, table.schema))
    assert_rows_equal(table.read(), [("a", 3), ("b", 1), ("c", 2), ("c", 3), ("d", 1)])
    assert all(
        "version=4" in path or "version=5" in path for path in table.read().inputFiles()
    )


def test_owned_table_deletes_only_its_own_superseded_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "MERGED_VERSIONS", 2)
    schema = "name int, amount int"
    SnapshotTable(spark, tmp_path / "latest").write(
        create_local_table(spark, [(0, 0)], schema)
    )
    snapshot_table = SnapshotTable(spark, tmp_path / "latest", schema, owned=True)
    upsert_table = UpsertTable(
        spark, tmp_path / "by_name", schema, ["name"], owned=True
    )
    for version in range(1, 8):
        for table in (snapshot_table, upsert_table):
            table.write(
                create_local_table(spark, [(min(version, 3), version)], schema), version
            )
    assert [
        AppendTable(spark, table.path).versions()
        for table in (snapshot_table, upsert_table)
    ] == [[0, 6, 7], [5, 6, 7]]
    assert_rows_equal(snapshot_table.read(), [(3, 7)])
    assert_rows_equal(upsert_table.read(), [(1, 1), (2, 2), (3, 7)])


def test_add_new_does_not_shuffle_existing_rows(spark, tmp_path, monkeypatch, capsys):
    table = BucketedTable(spark, tmp_path / "it's here", "id bigint")
    table.add_new(spark.range(50).selectExpr("int(id) AS id"))
    with configured(spark, {"spark.sql.shuffle.partitions": 7}):
        table.add_new(spark.range(30, 80))
        assert_rows_equal(table.read_versions([1]).drop("version"), spark.range(50, 80))
        monkeypatch.setattr(table, "write", lambda df, version: df.explain())
        table.add_new(spark.range(99))
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange" not in plan[plan.index("Range") :]
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(
    ("task_rows", "sorts"),
    [(40, False), (10, True)],
    ids=["hashed", "too many to hash"],
)
def test_add_new_does_not_sort_existing_rows_for_small_batch(
    spark, tmp_path, monkeypatch, capsys, task_rows, sorts
):
    table = BucketedTable(spark, tmp_path / "ids", "id bigint")
    with override_limits(spark, task_rows=task_rows):
        table.add_new(spark.range(50), most_rows=50)
        table.add_new(spark.range(30, 80).union(spark.range(45, 55)), most_rows=60)
        assert_rows_equal(table.read_versions([1]).drop("version"), spark.range(50, 80))
        monkeypatch.setattr(table, "write", lambda df, version: df.explain())
        table.add_new(spark.range(99), most_rows=99)
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange" not in plan[plan.index("Range") :]
    assert ("Sort" in plan, "LeftOuter, BuildLeft" in plan) == (sorts, not sorts)


def test_read_transactions_supports_header_and_quote_options(spark, tmp_path):
    # Synthetic CSV export; the last two lines contain unescaped quotes.
    lines = [
        "invoice,product,description,quantity,time,price,customer,country",
        '1,"A ""B""","cup, red",2,d,1,"7","Korea, South"',
        '2,,"",3,d,1,"",',
        '3,C,12" plate,4,d,1,8,Peru',
        '4,"D,"odd" one,5,d,1,9,Peru',
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    transactions_df = transactions.read_transactions(
        spark, str(tmp_path), strict=True, header=True, quote='"'
    )
    assert_rows_equal(
        transactions_df.drop("file_name"),
        [
            (2, 'A "B"', 2, 7, "Korea, South"),
            (3, "", 3, None, None),
            (4, "C", 4, 8, "Peru"),
            (5, '"D', 5, 9, "Peru"),
        ],
    )
