"""Tests for line deduplication against a brute-force reference implementation."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ballspark.llm import queries
from ballspark.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from tests.conftest import configured
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_edge_case_docs

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 9,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def run_line_dedup(docs_df, *args):
    return drop_common_lines(docs_df, *args).select(
        "doc_id", "text", "n_lines", "n_dropped"
    )


def test_query_matches_brute_force(spark, folder, standard_texts):
    expected = [
        (doc_id, n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, n_lines, n_dropped in brute_force.remove_common_lines(
            list(standard_texts.items()), 10
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(queries.common_lines(spark, folder), expected)


@pytest.mark.parametrize("arguments", [(2, 1, True), (2, 0, False), (1, 4, True)])
def test_edge_case_rows(spark, either_route, arguments):
    rows = make_edge_case_docs()
    assert_rows_equal(
        run_line_dedup(make_docs_df(spark, rows, True), *arguments),
        brute_force.remove_common_lines(rows, *arguments),
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_counts_keys_across_range_partitions(spark, keep_first):
    doc_frequencies = {"Home": 60, "nine": 9, "ten": 10, "eleven": 11, "É": 12}
    formatters = [str, str.swapcase, " {}\t\r".format]
    rows = [
        (
            i,
            "\n".join(
                formatters[i % 3](key) for key, n in doc_frequencies.items() if i < n
            )
            + "\nhome",
        )
        for i in range(60)
    ]
    with configured(spark, MANY_PARTITIONS_CONF):
        actual_df = run_line_dedup(make_docs_df(spark, rows), 10, 1, keep_first)
        assert_rows_equal(
            actual_df, brute_force.remove_common_lines(rows, 10, 1, keep_first)
        )


def test_hot_key_spanning_blocks_keeps_only_first_occurrence(spark):
    docs_df = spark.range(400).select(
        F.col("id").alias("doc_id"),
        F.concat(F.repeat(F.lit("a\n"), 900), "id").alias("text"),
    )
    expected = [
        (i, str(i) if i else "a\n0", 901, 900 if i else 899) for i in range(400)
    ]
    assert_rows_equal(run_line_dedup(docs_df, 3), expected)


def test_bitmaps_have_one_bit_per_line(spark):
    bitmap_rows = build_keep_bitmaps(
        make_docs_df(spark, {1: "a\nb", 2: "c\nA\nd", 3: "e"})
    ).collect()
    assert [
        (row.id, row.n_dropped, zlib.decompress(row.keep)) for row in bitmap_rows
    ] == [(2, 1, bytes([0b10100000]))]


def test_empty_table(spark):
    assert_rows_equal(run_line_dedup(make_docs_df(spark, [])), [])
