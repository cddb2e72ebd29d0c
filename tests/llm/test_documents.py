"""Tests that findings join to the correct rows, even when different texts share an id. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from ballspark.llm.delivery import join_findings
from ballspark.llm.documents import key_columns
from ballspark.llm.line_dedup import drop_common_lines
from ballspark.llm.substring_dedup import remove_duplicate_spans
from tests.conftest import configured
from tests.helpers import assert_rows_equal
from tests.llm.corpora import make_docs_df


def test_32_bit_hash_collision_does_not_mix_up_results(spark):
    texts_df = spark.range(300_000).select(
        F.sha2(F.col("id").cast("string"), 512).alias("text")
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("copied"), F.max("text").alias("unique")
    )
    _, duplicated_text, unique_text = (
        hash_groups_df.filter("copied < unique").orderBy("copied").first()
    )
    docs_df = make_docs_df(
        spark, [(1, duplicated_text), (None, duplicated_text), (None, unique_text)]
    )
    expected = [(1, duplicated_text), (None, ""), (None, unique_text)]
    assert_rows_equal(drop_common_lines(docs_df).select("doc_id", "text"), expected)
    assert_rows_equal(
        remove_duplicate_spans(docs_df).select("doc_id", F.col("kept").cast("string")),
        expected,
    )


@pytest.mark.parametrize(
    "moved", [False, True], ids=["same partitions", "other partitions"]
)
def test_join_findings_matches_rows_without_shuffling_text(spark, tmp_path, moved):
    spark.range(300, numPartitions=6).selectExpr(
        "id % 200 AS doc_id", "string(id % 100) AS text"
    ).write.parquet(f"{tmp_path}/docs")
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    findings_df = (
        docs_df.filter("doc_id % 3 = 0")
        .select(*key_columns(), F.array("text").alias("notes"))
        .distinct()
    )
    joined_df = join_findings(docs_df, findings_df, "found")
    with configured(spark, {"spark.sql.files.minPartitionNum": 1} if moved else {}):
        result_df = joined_df.select("doc_id", "found.notes")
        assert_rows_equal(
            result_df,
            [(i % 200, None if i % 200 % 3 else [str(i % 100)]) for i in range(300)],
        )
        assert (
            "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
        )
