"""Tests for containment search against a brute-force comparison of every document with every benchmark item."""

import random
import re

import pytest

from ballspark.llm import queries
from ballspark.llm.decontamination import drop_contaminated, find_contamination
from ballspark.operators.partitioning import create_local_table
from tests.conftest import override_limits
from tests.helpers import assert_rows_equal, run_and_measure_shuffle_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_edge_case_docs,
    make_random_text,
    read_rows,
)


def make_items_df(spark, items):
    return create_local_table(
        spark,
        [(*item, "theirs") for item in items],
        "item_id long, text string, words string",
    )


def brute_force_overlaps(rows, items, percent):
    def get_shingles(text, width):
        words = re.findall(
            r"[^\W_]+", re.sub("[\u3040-\u9fff]", r" \g<0> ", text or "").lower()
        )
        return set(zip(*(words[offset:] for offset in range(width))))

    shingles_by_doc = {
        row: set().union(*(get_shingles(row[1], width) for width in range(1, 6)))
        for row in set(rows)
    }
    item_shingle_sets = [
        (
            i,
            next(
                filter(
                    None, (get_shingles(text, 5 - reduction) for reduction in range(5))
                ),
                set(),
            ),
        )
        for i, text in set(items)
    ]
    counts = (
        (row[0], item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for row, doc_shingles in shingles_by_doc.items()
        for item_id, item_shingles in item_shingle_sets
    )
    return [
        (*ids, size, shared, shared / size)
        for *ids, size, shared in counts
        if size and 100 * shared >= percent * size
    ]


@pytest.mark.parametrize("percent", [80, 50, 100])
def test_finds_all_matches_across_item_sizes(spark, percent):
    rng = random.Random(percent)
    items = [
        (size, make_random_text(size, size))
        for size in [*range(1, 40), 68, 69, 132, 133, 700]
    ]
    items += [
        (1000 + i, f"{make_random_text(0, 30)} {make_random_text(-i - 999, 6)}")
        for i in range(12)
    ]
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        prefix_len = min(
            len(words),
            round((len(words) - 4) * percent / 100) + 4 + rng.choice([-1, 0, 0, 1, 99]),
        )
        rows.append(
            (
                doc_id,
                f"{make_random_text(5000 + doc_id, 50)} {', '.join(words[:prefix_len]).upper()}.\n{make_random_text(doc_id + 6000, 9)}",
            )
        )
    expected = brute_force_overlaps(rows, items, percent)
    assert len(expected) > 100
    assert_rows_equal(
        find_contamination(
            make_docs_df(spark, rows),
            make_items_df(spark, items),
            threshold=percent / 100,
        ),
        expected,
    )


def test_query_matches_brute_force(spark, folder, standard_texts):
    expected = brute_force_overlaps(
        standard_texts.items(), read_rows(folder, "benchmark", "item_id", "text"), 80
    )
    assert expected
    assert_rows_equal(queries.benchmark_overlaps(spark, folder), expected)


def test_matches_short_items_and_scripts_without_spaces(spark):
    # Synthetic questions in Chinese and Thai, and documents that quote them inline.
    items = [
        (1, "Boiling point?"),
        (2, "photosynthesis"),
        (3, "水的沸点是多少度？"),
        (4, "น้ำเดือดที่กี่องศา"),
    ]
    rows = {
        10: "The boiling\npoint of photosynthesis",
        11: "老师问水的沸点是多少度然后下课",
        12: "ครูถามว่าน้ำเดือดที่กี่องศาครับ",
    }
    rows |= {13: "A point of boiling photosynthesises", 14: "水的冰点是多少度"}
    matches_df = find_contamination(
        make_docs_df(spark, rows), make_items_df(spark, items)
    )
    assert_rows_equal(
        matches_df.filter("containment = 1").select("doc_id", "item_id"),
        [(10, 1), (10, 2), (11, 3), (12, 4)],
    )
    assert matches_df.count() == 4


def test_document_containing_thousands_of_items(spark):
    items = [
        (item_id, " ".join(f"q{item_id}w{position}" for position in range(24)))
        for item_id in range(3000)
    ]
    doc_text = "\n".join(
        " ".join(text.split()[item_id % 6 :]) for item_id, text in items
    )
    expected = [
        (1, item_id, 20, 20 - item_id % 6, (20 - item_id % 6) / 20)
        for item_id, _ in items
        if item_id % 6 <= 4
    ]
    docs_df = make_docs_df(spark, [(1, doc_text), (2, make_random_text(0, 99))])
    assert_rows_equal(
        find_contamination(docs_df, make_items_df(spark, items)), expected
    )


def test_clean_texts_are_not_shuffled_when_matches_exceed_broadcast_limit(
    spark, tmp_path
):
    rng = random.Random(0)
    item_text = make_random_text(1, 12)
    rows = [
        (
            doc_id,
            rng.randbytes(3000).hex(" ", 30) + f" {item_text}" * (doc_id % 10 == 0),
        )
        for doc_id in range(1000)
    ]
    make_docs_df(spark, rows).write.parquet(f"{tmp_path}/docs")

    def decontaminate():
        return drop_contaminated(
            spark.read.parquet(f"{tmp_path}/docs"),
            make_items_df(spark, [(1, item_text)]),
        ).collect()

    with override_limits(spark, broadcast_rows=50):
        clean_rows, shuffle_bytes = run_and_measure_shuffle_bytes(
            spark, decontaminate, tmp_path
        )
    assert_rows_equal(clean_rows, [row for row in rows if row[0] % 10])
    assert shuffle_bytes < sum(len(text) for _, text in rows) / 5


def test_edge_case_rows(spark, either_route):
    rows = make_edge_case_docs()
    suffix = " ".join(make_random_text(3, 120_000).split()[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, suffix),
        (None, make_random_text(2, 20)),
        (3, make_random_text(4, 30)),
        (3, "ab " * 9),
    ]
    items += list(enumerate(EDGE_CASE_TEXTS[:7], 10))
    docs_df = make_docs_df(spark, rows, clashing=True)
    expected = brute_force_overlaps(rows, items, 80)
    assert_rows_equal(
        find_contamination(docs_df, make_items_df(spark, items)), expected
    )
    clean_df = drop_contaminated(docs_df, make_items_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in rows if not brute_force_overlaps([row], items, 80)],
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_empty_tables(spark, rows, items):
    assert_rows_equal(
        drop_contaminated(make_docs_df(spark, rows), make_items_df(spark, items)), rows
    )
