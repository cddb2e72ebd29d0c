"""Tests for the Kneser-Ney language model against a dictionary-based reference implementation."""

import math

import numpy as np
import pytest

from ballspark.llm import queries
from ballspark.llm.hashing import sequence_hashes
from ballspark.llm.language_model import (
    LanguageModel,
    score_documents,
    train_language_model,
)
from ballspark.llm.ngram_counts import NUM_SLOTS, NgramPartitioner
from ballspark.llm.storage import FETCHED_BYTES
from tests.conftest import configured, override_limits
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import END, START, KneserNey
from tests.llm.corpora import (
    make_docs_df,
    assign_fold,
    make_edge_case_docs,
    make_random_text,
)

SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def test_query_matches_brute_force(spark, folder, standard_texts):
    reference = KneserNey(
        [text for i, text in standard_texts.items() if assign_fold(i, 7) != 2], 3
    )
    scored_rows = queries.language_model_scores(spark, folder).collect()
    expected = [(i, *reference.scores(text)) for i, text in standard_texts.items()]
    assert_rows_equal(
        [[row[name] for name in SCORE_COLUMNS] for row in scored_rows], expected
    )
    assert {row.train_tokens for row in scored_rows} == {reference.unigrams.total()}
    assert all(row.held_out == (assign_fold(row.doc_id, 7) == 2) for row in scored_rows)
    assert all(
        math.isclose(row.perplexity, 10 ** (-row.score / row.n_tokens))
        for row in scored_rows
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0


@pytest.mark.parametrize("order", [1, 2, 5])
def test_edge_case_rows_at_non_default_orders(spark, tmp_path, order):
    rows = make_edge_case_docs()
    training_rows = rows[::2] + rows[-8:]
    with override_limits(spark, task_rows=5000):
        train_language_model(
            make_docs_df(spark, training_rows, clashing=True), order, str(tmp_path)
        )
    scored_df = score_documents(
        make_docs_df(spark, rows, clashing=True),
        LanguageModel.load(spark, str(tmp_path)),
    )
    reference = KneserNey([text for _, text in training_rows], order)
    assert_rows_equal(
        scored_df.select(*SCORE_COLUMNS),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


def test_counts_and_scores_across_token_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr("ballspark.llm.ngram_counts.BLOCK_TOKENS", 7)
    monkeypatch.setattr("ballspark.llm.language_model.MOST_SCORED_TOKENS", 5)
    rows = {
        seed: make_random_text(seed, size, vocabulary=12)
        for seed, size in enumerate([0, 1, 2, 4, 9, 13, 0, 150, 400])
    }
    scored_df = score_documents(
        make_docs_df(spark, rows),
        train_language_model(make_docs_df(spark, rows), order=4),
    )
    reference = KneserNey(rows.values(), 4)
    assert_rows_equal(
        scored_df.select(*SCORE_COLUMNS),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows.items()],
    )


def test_ngram_discounted_to_zero_is_still_treated_as_seen(spark):
    rows = {1: "a x b x c x", 2: "a y b y"}
    reference = KneserNey(rows.values(), 3)
    assert reference.discounts[1][3] == 3
    scored_df = score_documents(
        make_docs_df(spark, rows), train_language_model(make_docs_df(spark, rows))
    )
    assert_rows_equal(
        scored_df.select(*SCORE_COLUMNS),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows.items()],
    )


def test_reference_probabilities_sum_to_one():
    reference = KneserNey(
        [make_random_text(seed, 200, vocabulary=80) for seed in range(20)], 3
    )
    for context in [
        (START,),
        (START, b"lo"),
        (b"lo", b"mi"),
        (b"unseen", b"lo"),
        (b"lo", b"unseen"),
    ]:
        assert END in reference.unigrams
        assert math.isclose(
            sum(
                reference.probability((*context, word))
                for word in [*reference.unigrams, b"unknown"]
            ),
            1,
        )


def test_partitioner_spreads_skewed_word_across_shards():
    rng = np.random.default_rng(0)
    ngram_columns = list(rng.integers(2, 50_000, (3, 300_000)))
    ngram_columns[0][::3] = ngram_columns[1][::3] = 7
    partitioner = NgramPartitioner.of(
        30, np.bincount(ngram_columns[1] % NUM_SLOTS, minlength=NUM_SLOTS)
    )
    assert (
        np.bincount(
            partitioner.shard(ngram_columns, sequence_hashes(ngram_columns))
        ).max()
        < 11_000
    )


def test_tasks_fetch_remote_model_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr("ballspark.llm.storage.mounted_path", lambda uri: None)
    monkeypatch.setattr(spark.sparkContext, "addFile", None)
    rows = {seed: make_random_text(seed, 100) for seed in range(5)}
    model = train_language_model(make_docs_df(spark, rows))
    reference = KneserNey(rows.values(), 3)
    scored_df = score_documents(make_docs_df(spark, rows), model)
    assert_rows_equal(
        scored_df.select(*SCORE_COLUMNS),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows.items()],
    )
    with configured(spark, {FETCHED_BYTES: 1000}), pytest.raises(
        ValueError, match="would have to fetch"
    ):
        score_documents(make_docs_df(spark, rows), model)


def test_empty_table(spark):
    model = train_language_model(make_docs_df(spark, []))
    assert_rows_equal(score_documents(make_docs_df(spark, []), model), [])
    assert_rows_equal(
        score_documents(make_docs_df(spark, {1: "a b"}), model).select(*SCORE_COLUMNS),
        [(1, 3, 0, 0.0, 0.0)],
    )
