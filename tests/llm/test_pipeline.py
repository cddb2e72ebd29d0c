"""Tests for the corpus pipeline stages and for queries that have a SQL equivalent."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ballspark.llm import queries, stages, statements
from ballspark.llm.stages import run_stages
from ballspark.llm.texts import TextBlock
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    read_rows,
)

# ID of a contaminated document, which quotes a benchmark item.
QUOTING = 150


def connect_database(folder, **overrides):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.register(
            table, overrides.get(table, pq.read_table(f"{folder}/{table}.parquet"))
        )
    return connection


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.common_lines, statements.COMMON_LINES_SQL),
        (queries.benchmark_overlaps, statements.BENCHMARK_OVERLAPS_SQL),
    ],
    ids=["common_lines", "benchmark_overlaps"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    actual = query(spark, folder)
    expected = connect_database(folder).sql(statement).to_arrow_table()
    assert actual.columns == expected.column_names and expected.num_rows
    assert_rows_equal(actual, zip(*expected.to_pydict().values()))


def test_each_stage_processes_previous_stage_output(
    spark, folder, standard_texts, tmp_path
):
    token_rows = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    tables = [
        pq.read_table(next(Path(tmp_path, name).glob("version=*")))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in tables
    )
    filtered, cleaned, unique, decontaminated = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()} for table in tables
    )

    assert filtered.items() < standard_texts.items()
    labels = read_rows(folder, "labels", "doc_id", "quality")
    assert sum((doc_id in filtered) == label for doc_id, label in labels) > 0.98 * len(
        labels
    )
    deduplicated = brute_force.remove_common_lines(
        list(filtered.items()), 10, keep_first=True
    )
    assert (
        filtered
        != cleaned
        == {doc_id: text for doc_id, text, *_ in deduplicated if text.strip()}
    )
    assert all(row["n_chars"] == len(row["text"]) for row in tables[1].to_pylist())
    assert (
        cleaned
        != unique
        == {
            canonical_id: cleaned[canonical_id]
            for *_, canonical_id in brute_force.simhash_groups(list(cleaned.items()))
        }
    )
    contaminated_ids = {
        row[0]
        for row in connect_database(folder, documents=tables[2])
        .sql(statements.BENCHMARK_OVERLAPS_SQL)
        .fetchall()
    }
    assert (
        unique
        != decontaminated
        == {
            doc_id: text
            for doc_id, text in unique.items()
            if doc_id not in contaminated_ids
        }
    )
    assert sorted(
        row.doc_id for row in token_rows if row.round_trip and row.n_tokens
    ) == sorted(decontaminated)


def test_failed_run_resumes_from_last_completed_stage(spark, folder, tmp_path):
    def failing_stage(*_):
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        run_stages(
            spark,
            folder,
            [
                ("a", lambda _, docs, __: docs.filter("doc_id < 5")),
                ("b", failing_stage),
            ],
            str(tmp_path),
        )
    assert (
        run_stages(
            spark,
            folder,
            [("a", failing_stage), ("b", lambda _, docs, __: docs)],
            str(tmp_path),
        ).count()
        == 5
    )


def test_resume_rejects_changed_input_parameters_or_stages(
    spark, tmp_path, monkeypatch
):
    def run(*names):
        return run_stages(
            spark,
            str(tmp_path),
            [(name, lambda _, docs, __: docs) for name in names],
            f"{tmp_path}/out",
        )

    make_docs_df(spark, {1: "one"}).write.parquet(f"{tmp_path}/documents.parquet")
    assert run("a").count() == run("a", "b").count() == 1
    with pytest.raises(ValueError, match="other input"):
        run("b")
    with monkeypatch.context() as patch, pytest.raises(ValueError, match="other input"):
        patch.setitem(stages.NEAR_DEDUP_PARAMS, "max_distance", 2)
        run("a")
    make_docs_df(spark, {2: "two"}).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(ValueError, match="other input"):
        run("a")


def test_dedup_stages_keep_one_intact_copy_of_duplicated_text(spark, folder):
    docs = make_docs_df(
        spark,
        dict.fromkeys(range(5, 25), make_random_text(1, 200))
        | {30: make_random_text(2, 50)},
    )
    for stage in (stages.drop_common_lines, stages.drop_near_copies):
        docs = stage(spark, docs, folder)
    assert_rows_equal(
        docs, [(5, make_random_text(1, 200)), (30, make_random_text(2, 50))]
    )


def expected_stage_output(spark, folder, stage_name, rows):
    """Return the ``(doc_id, text)`` rows expected from a filtering stage."""
    if stage_name == "quality_classifier":
        scores = stages.fit_quality_model(spark, folder).probabilities(
            TextBlock.of(pa.array([text or "" for _, text in rows]))
        )
        return [row for row, score in zip(rows, scores) if score >= 0.5]
    if stage_name == "line_dedup":
        cleaned = brute_force.remove_common_lines(rows, 10, keep_first=True)
        return [
            (doc_id, text)
            for doc_id, text, _, dropped in cleaned
            if not dropped or text.strip()
        ]
    if stage_name == "simhash_near_dedup":
        return {
            row
            for row, (doc_id, _, canonical_id) in zip(
                rows, brute_force.simhash_groups(rows)
            )
            if doc_id == canonical_id
        }
    return [row for row in rows if row[0] != QUOTING]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, data_dir, name, stage):
    folder = f"{data_dir}/sf0.001"
    input_rows = [
        *make_edge_case_docs(),
        (QUOTING, *read_rows(folder, "benchmark", "text")[0]),
    ]
    input_rows += [
        (200 + i, "Home" + f"\n{make_random_text(i, 20)}" * (i % 2)) for i in range(12)
    ]
    docs = make_docs_df(spark, input_rows, clashing=True).withColumns(
        {"n_chars": F.lit(None).cast("long"), "row": F.lit(1)}
    )
    result = stage(spark, docs, folder)
    rows = result.collect()
    if name == corpus_pipeline.STAGES[-1][0]:
        assert_rows_equal(
            [(row.doc_id, row.n_tokens > 0) for row in rows],
            [(doc_id, bool(text)) for doc_id, text in input_rows],
        )
    else:
        assert result.dtypes == docs.dtypes
        assert {(row.score, row.n_dropped, row.row) for row in rows} == {
            ("theirs", "theirs", 1)
        }
        assert_rows_equal(
            [row[:2] for row in rows],
            expected_stage_output(spark, folder, name, input_rows),
        )
    assert_rows_equal(stage(spark, docs.limit(0), folder), [])
