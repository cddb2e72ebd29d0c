"""Tests for the column-wise suffix index and substring deduplication against brute-force references."""

import hashlib
import os
import random

import pyarrow as pa
import pytest

from ballspark.llm import queries
from ballspark.llm.bwt import StringCollection, build_transforms
from ballspark.llm.storage import working_folder
from ballspark.llm.substring_dedup import remove_duplicate_spans
from ballspark.llm.texts import TextBlock
from tests.conftest import override_limits
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_edge_case_docs, make_random_text


def assert_matches_brute_force(spark, rows, window, **options):
    cleaned_df = remove_duplicate_spans(
        make_docs_df(spark, rows, clashing=True), window, **options
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "spans", "kept"),
        brute_force.remove_repeated_substrings(rows, window),
    )


@pytest.mark.parametrize(
    "alphabet, longest", [(b"ab\0", 12), (b"a\xff", 12), (b"aaaaaaaaab", 300)]
)
def test_bwt_and_lcp_match_sorted_suffixes(tmp_path, alphabet, longest):
    rng = random.Random(longest)
    string_lists = [
        [
            bytes(rng.choices(alphabet, k=rng.randrange(longest)))
            for _ in range(1 + n % 6)
        ]
        for n in range(30)
    ]
    collections = [
        StringCollection(TextBlock.of(pa.array(strings))) for strings in string_lists
    ]
    with working_folder(str(tmp_path)) as folder:
        transforms = list(build_transforms(collections, folder))
    assert not os.listdir(tmp_path)
    for strings, collection, rows in zip(
        string_lists, collections, transforms, strict=True
    ):
        suffixes = sorted(
            (string[start:], i, start)
            for i, string in enumerate(strings)
            for start in range(len(string) + 1)
        )
        symbols = [
            strings[i][start - 1] if start else collection.start_mark
            for _, i, start in suffixes
        ]
        lcp = [
            0,
            *(
                len(os.path.commonprefix([a[0], b[0]]))
                for a, b in zip(suffixes, suffixes[1:])
            ),
        ]
        assert [
            divmod(row, 1 << collection.symbol_bits) for row in rows.tolist()
        ] == list(zip(lcp, symbols))
        windows = [
            string[start : start + 4]
            for string in strings
            for start in range(len(string) - 3)
        ]
        assert collection.repeated_windows(rows, 4).tolist() == [
            window in windows[:i] for i, window in enumerate(windows)
        ]


def test_query_matches_brute_force(spark, folder, standard_texts):
    expected = [
        (
            i,
            size := len(standard_texts[i].encode()),
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for i, spans, retained_bytes in brute_force.remove_repeated_substrings(
            list(standard_texts.items()), 100
        )
    ]
    assert_rows_equal(queries.repeated_substrings(spark, folder), expected)


def test_handles_edge_case_rows_above_broadcast_threshold(spark):
    rows = [*make_edge_case_docs(), (95, make_random_text(3, 120_000)[500_000:] + "!")]
    with override_limits(spark, broadcast_rows=2, task_rows=10_000):
        assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize("window", [1, 7, 24])
def test_handles_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    rows = [(i, "".join(rng.choices("aaaab", k=rng.randrange(400)))) for i in range(40)]
    assert_matches_brute_force(spark, rows, window, anchor_fragments=20)


def test_deduplicates_passage_repeated_in_many_contexts(spark):
    passage = make_random_text(0, 40)
    rows = [
        (
            i,
            make_random_text(i, 25)
            + passage[: 96 + i % 60]
            + make_random_text(-i, 25)[::-1],
        )
        for i in range(1, 600)
    ]
    assert_matches_brute_force(spark, rows, 100, anchor_fragments=16)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, 100)
