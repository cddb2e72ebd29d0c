"""Tests that operators return the same result when shuffle output is lost and recomputed."""

from functools import partial

import pytest

from ballspark.llm import queries
from tests.helpers import assert_recovers_from_shuffle_loss

QUERIES = [
    queries.language_model_scores,
    queries.simhash_groups,
    queries.repeated_substrings,
    queries.common_lines,
    queries.benchmark_overlaps,
    queries.minhash_groups,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_recovers_from_shuffle_loss(spark, folder, query, tmp_path):
    assert_recovers_from_shuffle_loss(spark, partial(query, spark, folder), tmp_path)
