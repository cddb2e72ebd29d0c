"""Tests for text statistics and per-group adaptive quality limits."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ballspark.llm import queries, texts
from ballspark.llm.quality_rules import (
    BUCKET_GROWTH_FACTOR,
    STANDARD_RULES,
    QualityRule,
    compute_adaptive_limits,
    filter_documents,
    evaluate_documents,
    merge_sketches,
    sketch_ratios,
)
from ballspark.llm.tables import read_table
from ballspark.llm.text_statistics import (
    COUNT_COLUMNS,
    _compute_counts,
    with_text_statistics,
)
from ballspark.operators.partitioning import create_local_table
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    make_docs_df,
    hypothesis_settings,
    make_edge_case_docs,
    measure_peak_memory,
    make_random_text,
    read_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counts_of(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols, n_uppercase = (
        len(re.findall(pattern, text)) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    n_adjacent_repeats = sum(a == b for a, b in zip(words, words[1:]))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        len(lines),
        n_uppercase,
        n_adjacent_repeats,
    )


def test_query_matches_reference_counts_and_labels(spark, folder, standard_texts):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, folder).collect()
    }
    assert {i: row[1:6] for i, row in results.items()} == {
        i: counts_of(text)[:5] for i, text in standard_texts.items()
    }
    for row in results.values():
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and not row.failed_rules)
    labels = read_rows(folder, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                results[i].kept
                for i, is_good in labels
                if is_good and not results[i].base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([results[i].kept for i, is_good in labels if not is_good]) < 0.03


def test_verdicts_match_reference_iqr_fences(spark, folder):
    """The sketch rounds each ratio to its bucket midpoint, so the reference does the same."""

    def round_to_bucket(ratio):
        return ratio and BUCKET_GROWTH_FACTOR ** math.ceil(
            math.log(ratio) / math.log(BUCKET_GROWTH_FACTOR)
        ) * 2 / (1 + BUCKET_GROWTH_FACTOR)

    rows = read_rows(folder, "documents", "doc_id", "text", "lang", "source")
    ratios = {}
    ratios_by_group = defaultdict(list)
    for doc_id, text, *group in rows:
        counts = dict(zip(COUNT_COLUMNS, counts_of(text)))
        ratios[doc_id] = [
            counts[rule.count] / max(counts[rule.per], 1) for rule in STANDARD_RULES
        ]
        for depth in range(3):
            ratios_by_group[tuple(group[:depth])].append(
                list(map(round_to_bucket, ratios[doc_id]))
            )
    expected = []
    for doc_id, text, *group in rows:
        group_ratios = next(
            candidate
            for depth in (2, 1, 0)
            if len(candidate := ratios_by_group[tuple(group[:depth])]) >= 50
        )
        lower, upper = np.quantile(
            group_ratios, [0.25, 0.75], axis=0, method="inverted_cdf"
        )
        margin = 4 * np.maximum(
            upper - lower, [rule.least_range for rule in STANDARD_RULES]
        )
        too_low = (ratios[doc_id] < lower - margin) & [
            rule.two_sided for rule in STANDARD_RULES
        ]
        n_words, *_, n_repeat_words = counts_of(text)[:5]
        base_failed = n_words < 10 or 5 * n_repeat_words > n_words
        expected.append(
            (
                doc_id,
                base_failed,
                not (
                    base_failed or (too_low | (ratios[doc_id] > upper + margin)).any()
                ),
            )
        )
    assert (False, False) in {row[1:] for row in expected}
    assert_rows_equal(
        queries.quality_verdicts(spark, folder).select("doc_id", "base_failed", "kept"),
        expected,
    )


def compute_counts(block):
    return [
        tuple(row.values())
        for row in _compute_counts(texts.TextBlock.of(pa.array(block))).to_pylist()
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a a a ", "B#", "é", "\n"]), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_are_independent_of_batching_and_chunking(block):
    expected = list(map(counts_of, block))
    assert compute_counts(block * 2) == expected * 2
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(texts, "BLOCK_BYTES", 7)
        assert [compute_counts([text])[0] for text in block] == expected


def test_long_text_uses_bounded_memory_per_word():
    text = texts.TextBlock.of(pa.array([make_random_text(1, 20_000) * 100]))
    assert measure_peak_memory(lambda: _compute_counts(text)) < 40 * 2_000_000


def test_limits_are_per_group_with_language_fallback_for_small_groups(
    spark, either_route
):
    def make_markup_text(seed):
        return make_random_text(seed, 60).replace(" ", "* ")

    rows = [(i, make_random_text(i, 60), "en", "news") for i in range(200)]
    rows += [(i, make_markup_text(i), None, "wiki") for i in range(200, 260)]
    rows += [
        (300, make_markup_text(1), "en", "news"),
        (301, make_markup_text(2), "en", None),
        (302, make_markup_text(3), None, None),
    ]
    docs = create_local_table(
        spark,
        [*rows, (303, make_markup_text(4), "xx", "wiki")],
        "doc_id long, text string, lang string, source string",
    )
    filtered_df = filter_documents(docs.withColumn("kept", F.lit("theirs")))
    assert_rows_equal(
        filtered_df, [(*row, "theirs") for row in rows if row[0] not in (300, 301)]
    )


def test_sketches_merge_and_estimate_quartiles_within_one_percent(spark, folder):
    rules = [QualityRule("line_words", "n_words", "n_lines", 0)]
    stats_df = with_text_statistics(
        read_table(spark, folder, "documents").withColumn("source", F.lit("all"))
    )
    merged = merge_sketches(
        *(
            sketch_ratios(stats_df.filter(f"doc_id % 2 = {parity}"), rules)
            for parity in (0, 1)
        )
    )
    assert_rows_equal(merged, sketch_ratios(stats_df, rules))
    values = stats_df.select("lang", rules[0].value).collect()
    for row in compute_adaptive_limits(merged, rules, fence=0).collect():
        exact = np.quantile(
            [value for lang, value in values if lang == row.lang],
            [0.25, 0.75],
            method="inverted_cdf",
        )
        assert tuple(row.limits["line_words"]) == pytest.approx(tuple(exact), rel=0.01)


@pytest.mark.parametrize(
    "rows", [make_edge_case_docs(), [(1, "a b c")], []], ids=["odd", "short", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    docs = make_docs_df(spark, rows, clashing=True).withColumns(
        dict.fromkeys(["lang", "source"], F.lit(None).cast("string"))
    )
    assert_rows_equal(
        evaluate_documents(docs).select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *counts_of(text)) for doc_id, text in rows],
    )
