"""Tests for HyperMinHash sketches, and for grouping against exact all-pairs Jaccard similarity. All texts are synthetic."""

import random
from functools import partial

import numpy as np
import pytest

from ballspark.llm import queries
from ballspark.llm.hyperminhash import (
    BUCKETS,
    ShingleSets,
    SimilarityConfig,
    Sketches,
    expected_collisions,
    estimate_jaccard,
)
from ballspark.llm.minhash import drop_similar, find_similar_groups
from ballspark.llm.texts import sizes_to_offsets
from tests.conftest import override_limits
from tests.helpers import assert_rows_equal, run_and_measure_shuffle_bytes
from tests.llm.brute_force import jaccard_groups
from tests.llm.corpora import make_docs_df, make_edge_case_docs


def make_sketches(hash_sets):
    return Sketches.of(
        ShingleSets(
            np.concatenate([np.sort(hashes) for hashes in hash_sets]),
            sizes_to_offsets(list(map(len, hash_sets))),
        )
    )


def make_overlapping_sketches(num_pairs, num_shared, num_unique):
    """Return the left and right sketches for pairs of random sets with ``num_shared`` elements in common."""
    hashes = np.random.default_rng(num_shared).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    return make_sketches(hashes[:, : num_shared + num_unique]), make_sketches(
        hashes[:, num_unique:]
    )


def words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def apply_random_edits(rng, base_words, num_edits):
    positions = rng.sample(range(len(base_words)), num_edits)
    return " ".join(
        f"new{rng.randrange(3)}" if i in positions else word
        for i, word in enumerate(base_words)
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    hashes = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    expected = [0] * BUCKETS
    for bits in sorted((f"{value:064b}" for value in hashes), reverse=True):
        leading_zeros, remaining_bits = bits[8:].split("1", 1)
        expected[int(bits[:8], 2)] = (len(leading_zeros) + 1) << 10 | int(
            remaining_bits[:10], 2
        )
    sketch = make_sketches([hashes])
    assert Sketches.from_arrow(sketch.to_arrow(), sketch.sizes).registers.tolist() == [
        expected
    ]


def test_bias_correction_matches_collision_rate_of_disjoint_sets():
    left, right = make_overlapping_sketches(400, 0, 3000)
    num_matching, num_occupied = (counts.ravel() for counts in left.agreement(right))
    assert num_matching.mean() == pytest.approx(
        expected_collisions(left.sizes, right.sizes)[0], rel=0.05
    )
    sizes = np.full(len(num_matching), 3000)
    assert (
        estimate_jaccard(num_matching, num_occupied, sizes, sizes).mean()
        < (num_matching / num_occupied).mean()
    )


@pytest.mark.parametrize("shared, own", [(12, 1), (34, 3), (340, 30), (3400, 300)])
def test_pairs_at_threshold_share_lsh_band_and_pass_estimate_filter(shared, own):
    config, (left, right) = SimilarityConfig(0.85), make_overlapping_sketches(
        500, shared, own
    )
    band_width = config.band_registers
    register_matches = (left.densified() == right.densified())[
        :, : BUCKETS // band_width * band_width
    ]
    assert register_matches.reshape(500, -1, band_width).all(axis=2).any(axis=1).all()
    left_indices, right_indices = config.plausible_pairs(
        left, right, np.ones((500, 500), bool)
    )
    assert left_indices.tolist() == right_indices.tolist() == list(range(500))
    estimates = estimate_jaccard(
        *map(np.diag, left.agreement(right)), left.sizes, right.sizes
    )
    assert estimates.mean() == pytest.approx(shared / (shared + 2 * own), abs=0.004)


def test_query_matches_brute_force(spark, folder, standard_texts):
    expected = [
        (*row, row[0] == row[2])
        for row in jaccard_groups(list(standard_texts.items()), 3, 85)
    ]
    assert any(
        standard_texts[doc_id] != standard_texts[group_id]
        for doc_id, _, group_id, _ in expected
    )
    assert_rows_equal(queries.minhash_groups(spark, folder), expected)


def test_edge_case_rows_and_threshold_boundary(spark):
    """Sharing 16 of 20 shingles meets the threshold; 15 does not. Grouping is transitive, so it can link dissimilar texts."""
    prefixes = [
        words("a", 24),
        words("a", 20),
        words("a", 17),
        words("b", 24),
        words("B", 19),
    ]
    rows = make_edge_case_docs() + list(enumerate(map(" ".join, prefixes), 100))
    expected = jaccard_groups(rows, 5, 80)
    assert [row[2] for row in expected[-5:]] == [100, 100, 100, 103, 104]
    assert_rows_equal(
        find_similar_groups(make_docs_df(spark, rows, clashing=True)), expected
    )


def test_large_candidate_groups_match_brute_force(spark):
    """Cover near-duplicates on both sides of the threshold, texts that only share a passage, and many exact duplicates."""
    rng = random.Random(0)
    base_words = words("w", 90)
    passage = words("p", 70)
    texts = [
        apply_random_edits(rng, base_words, rng.randrange(1, 5)) for _ in range(400)
    ]
    texts += [
        " ".join(passage + words(f"own{i // 2}.", rng.randrange(3, 25)))
        for i in range(200)
    ]
    rows = list(enumerate(rng.sample(texts + texts[:1] * 300, 900)))
    expected = jaccard_groups(rows, 3, 85)
    assert 100 < len({row[2] for row in expected}) < 500
    with override_limits(spark, task_rows=6000, broadcast_rows=20):
        assert_rows_equal(
            find_similar_groups(make_docs_df(spark, rows), 3, 0.85), expected
        )


def template_pages(count):
    """Return near-duplicate page pairs, each with 0.82 similarity to all other pages, and each page's group id."""
    texts = [
        words("t", 110) + words(f"topic{page // 2}.", 11) + [f"page{page}"]
        for page in range(count)
    ]
    return texts, [page - page % 2 for page in range(count)]


def two_versions(count):
    """Return two large groups of near-duplicate pages with 0.82 similarity between groups, and each page's group id."""
    texts = [
        words("t", 110) + words(f"version{page % 2}.", 11) + [f"page{page}"]
        for page in range(count)
    ]
    return texts, [page % 2 for page in range(count)]


@pytest.mark.parametrize("corpus", [template_pages, two_versions])
def test_avoids_quadratic_shuffle_for_texts_just_below_threshold(
    spark, corpus, tmp_path
):
    def collect_groups(texts):
        return find_similar_groups(
            make_docs_df(spark, list(enumerate(map(" ".join, texts)))), 3, 0.85
        ).collect()

    shuffle_sizes = []
    for texts, group_ids in (corpus(600), corpus(2400)):
        with override_limits(spark, task_rows=10_000):
            actual, shuffle_bytes = run_and_measure_shuffle_bytes(
                spark, partial(collect_groups, texts), tmp_path
            )
        assert_rows_equal(
            actual, [(page, 120, group_id) for page, group_id in enumerate(group_ids)]
        )
        shuffle_sizes.append(shuffle_bytes)
    assert shuffle_sizes[1] < 5.5 * shuffle_sizes[0], shuffle_sizes


@pytest.mark.parametrize("percent", [70, 85])
def test_partitioning_preserves_matches_between_sets_of_different_sizes(spark, percent):
    """Each page is a common template, possibly truncated, plus up to three of 60 shared passages."""
    rng = random.Random(percent)
    passages = [
        words(f"passage{i}.", rng.randrange(4, 100 - percent)) for i in range(60)
    ]
    texts = [
        sum(rng.sample(passages, rng.randint(1, 3)), words("t", rng.randint(52, 60)))
        for _ in range(500)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    expected = jaccard_groups(rows, 3, percent)
    assert 20 < len({row[2] for row in expected}) < 480
    with override_limits(spark, task_rows=2000, broadcast_rows=20):
        assert_rows_equal(
            find_similar_groups(make_docs_df(spark, rows), 3, percent / 100), expected
        )


def test_drop_similar_keeps_one_row_per_group(spark, tiny_limits):
    near_duplicates = {
        doc_id: " ".join(words("w", 60) + [f"end{doc_id}"]) for doc_id in range(10, 50)
    }
    docs_df = make_docs_df(
        spark,
        [
            *near_duplicates.items(),
            (10, near_duplicates[10]),
            (1, None),
            (2, ""),
            (3, "other"),
        ],
        clashing=True,
    )
    deduplicated_df = drop_similar(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "leader"),
        [(doc_id, "theirs") for doc_id in (1, 2, 3, 10)],
    )


def test_empty_table(spark):
    assert_rows_equal(find_similar_groups(make_docs_df(spark, [])), [])
