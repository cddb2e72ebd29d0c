"""Tests that run the text processing jobs through the CLI on synthetic files."""

import pytest
from pyspark.sql import functions as F

from ballspark.llm.cli import main
from ballspark.sources.outputs import SnapshotTable
from tests.helpers import assert_rows_equal
from tests.llm.corpora import make_docs_df, make_random_text

TEXTS = {1: make_random_text(1, 60), 2: make_random_text(1, 60), 3: "short"}


@pytest.fixture
def run(spark, tmp_path):
    make_docs_df(spark, TEXTS).withColumns(
        {"lang": F.lit("xx"), "source": F.lit("web")}
    ).write.parquet(f"{tmp_path}/in")

    def run_job(job, *options, source="in", table="documents"):
        main([job, f"{tmp_path}/{source}", f"{tmp_path}/{job}", *options])
        return table and SnapshotTable(spark, tmp_path / job / table).read()

    return run_job


def test_filter_and_dedup_jobs(spark, run, tmp_path):
    make_docs_df(spark, {9: make_random_text(1, 20)}).toDF(
        "item_id", "text"
    ).write.parquet(f"{tmp_path}/items")
    assert_rows_equal(
        run("decontaminate", "--benchmark", f"{tmp_path}/items").select("doc_id"),
        [(3,)],
    )
    assert_rows_equal(run("dedup-documents").select("doc_id"), [(1,), (3,)])
    assert_rows_equal(
        run("dedup-similar", "--threshold", "0.9").select("doc_id"), [(1,), (3,)]
    )
    assert_rows_equal(run("apply-quality-rules").select("doc_id"), [(1,), (2,)])
    assert_rows_equal(
        run("dedup-lines").select("doc_id", "text"), (TEXTS | {2: ""}).items()
    )
    assert_rows_equal(
        run("dedup-substrings").selectExpr("doc_id", "string(kept)"),
        (TEXTS | {2: ""}).items(),
    )


def test_scoring_jobs(spark, run, tmp_path):
    spark.range(1, 4).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    ).write.parquet(f"{tmp_path}/labels")
    assert (
        run("score-quality", "--labels", f"{tmp_path}/labels")
        .filter("predicted = 1")
        .count()
        == 3
    )
    assert (
        run("score-toxicity", "--labels", f"{tmp_path}/labels")
        .filter("predicted = 0")
        .count()
        == 3
    )
    run("train-language-model", "--order", "2", table=None)
    scored_df = run("score-perplexity", "--model", f"{tmp_path}/train-language-model")
    assert scored_df.filter("score > base_score").count() == 3


def test_encode_decode_round_trip(run):
    assert "text" not in run("encode", table="tokens").columns
    assert_rows_equal(
        run("decode", source="encode/tokens/version=0").select("doc_id", "text"),
        TEXTS.items(),
    )


def test_format_chats_reports_unknown_schemas_separately(spark, run, tmp_path):
    (tmp_path / "chats.jsonl").write_text(
        '{"prompt": "a", "completion": "b"}\n{"odd": [1]}'
    )
    chats_df = run("format-chats", source="chats.jsonl", table="chats")
    assert_rows_equal(
        chats_df,
        [("prompt_completion", "<|user|>\na</s>\n<|assistant|>\nb</s>\n", [(29, 30)])],
    )
    assert SnapshotTable(
        spark, tmp_path / "format-chats/unknown_schemas"
    ).read().first().paths == ["odd[]"]


def test_repair_chats_and_whiten_embeddings_jobs(spark, run, tmp_path):
    spark.sql("SELECT 1L conv_id, 0 turn, 'user' role, 'Hi.' text").write.parquet(
        f"{tmp_path}/chats"
    )
    assert_rows_equal(
        run("repair-chats", source="chats", table="reports").select("cost", "audit"),
        [(2, "KI")],
    )
    spark.range(2).selectExpr("array(float(id)) AS v").write.parquet(
        f"{tmp_path}/vectors"
    )
    whitened_df = run(
        "whiten-embeddings",
        "--components",
        "1",
        "--column",
        "v",
        source="vectors",
        table="vectors",
    )
    assert_rows_equal(
        whitened_df.select("v", "whitened"), [([0.0], [-1.0]), ([1.0], [1.0])]
    )
