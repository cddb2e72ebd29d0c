"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random

import pyarrow as pa
import pytest

from ballspark.llm import queries, texts
from ballspark.llm.hamming import HammingBalls, _assign_buckets, build_hamming_edges
from ballspark.llm.simhash import (
    _compute_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ballspark.operators.partitioning import create_local_table
from tests.conftest import override_limits
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_edge_case_docs,
    measure_peak_memory,
    make_random_text,
)


def make_fingerprints_df(spark, fingerprints):
    return create_local_table(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << position for position in rng.sample(range(64), n_bits))


def test_query_matches_brute_force(spark, folder, standard_texts):
    expected = [
        (i, f"{fingerprint:016x}", canonical_id)
        for i, fingerprint, canonical_id in brute_force.simhash_groups(
            list(standard_texts.items())
        )
    ]
    assert_rows_equal(queries.simhash_groups(spark, folder), expected)


@pytest.mark.parametrize(
    "radius, task_rows",
    [(0, 50), (1, 900), (2, 900), (3, 9000), (3, 10**6), (4, 30_000)],
)
def test_connected_components_match_all_pairs_reference(spark, radius, task_rows):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints += [
        flip_random_bits(rng, fingerprints[5], rng.randrange(2, 6)) for _ in range(250)
    ]
    for _ in range(350):
        fingerprints.append(
            flip_random_bits(
                rng,
                rng.choice(fingerprints),
                rng.choice([1, radius, radius, radius + 1]),
            )
        )
    fingerprints = set(fingerprints)
    with override_limits(spark, task_rows=task_rows):
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in build_hamming_edges(
                make_fingerprints_df(spark, fingerprints), len(fingerprints), radius
            ).collect()
        ]
    assert brute_force.connected_components(
        fingerprints, edges
    ) == brute_force.hamming_groups(fingerprints, radius)


def test_finds_pairs_across_skewed_cells(spark):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(48) for _ in range(200)]
    pairs = {
        frozenset([value, value ^ 1 << rng.randrange(58, 64) ^ 3 << rng.randrange(57)])
        for value in fingerprints
    }
    with override_limits(spark, task_rows=20_000):
        edges = build_hamming_edges(
            make_fingerprints_df(spark, frozenset().union(*pairs)), 400, 3
        ).collect()
    assert {frozenset(endpoint % 2**64 for endpoint in edge) for edge in edges} == pairs


def test_large_near_duplicate_group_is_split_across_buckets(spark):
    rng, balls = random.Random(0), HammingBalls(3, 6)
    fingerprints = {flip_random_bits(rng, 12345, 3) for _ in range(300)}
    assignments = _assign_buckets(
        make_fingerprints_df(spark, fingerprints), balls, 20_000
    ).toPandas()
    variant_counts = [
        (balls.flips_within_cell[flips_used][1] % n_slices == slice_index).sum()
        for flips_used, slice_index, n_slices in zip(
            assignments.spent, assignments.part, assignments.slices
        )
    ]
    bucket_sizes = (
        assignments.assign(variants=variant_counts).groupby("bucket").variants.sum()
    )
    assert (
        bucket_sizes.sum() == 2081 * len(fingerprints) and bucket_sizes.max() < 30_000
    )


@pytest.mark.parametrize("width", [1, 3, 5])
@pytest.mark.parametrize("part_bytes", [1, 40])
def test_fingerprint_is_independent_of_chunking(monkeypatch, width, part_bytes):
    monkeypatch.setattr(texts, "BLOCK_BYTES", part_bytes)
    for text in [
        *EDGE_CASE_TEXTS[1:-1],
        make_random_text(5, 60),
        "far" + " " * 200 + "apart",
    ]:
        (fingerprint,) = _compute_fingerprints(
            texts.TextBlock.of(pa.array([text])), width
        ).tolist()
        assert fingerprint % 2**64 == brute_force.simhash(text, width)


def test_long_text_peak_memory_is_below_input_size():
    text = texts.TextBlock.of(pa.array([make_random_text(1, 20_000) * 150]))
    assert measure_peak_memory(lambda: _compute_fingerprints(text, 3)) < len(text.data)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_docs()
    with override_limits(spark, broadcast_rows=2):
        groups = find_near_duplicate_groups(
            make_docs_df(spark, rows, clashing=True)
        ).collect()
    assert_rows_equal(
        [
            (i, fingerprint % 2**64, canonical_id)
            for i, fingerprint, canonical_id in groups
        ],
        brute_force.simhash_groups(rows),
    )


def test_keeps_one_row_per_group(spark):
    long_text = make_random_text(1, 3000)
    other_text = make_random_text(2, 200)
    rows = [
        (5, long_text + " more"),
        (7, long_text),
        (8, long_text.upper().replace("É", "é")),
        (2, other_text),
        (2, other_text),
        (None, other_text),
    ]
    docs = make_docs_df(
        spark,
        [*rows, (3, None), (4, ""), (9, "alone"), (9, "by itself")],
        clashing=True,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [rows[0], (2, other_text), (3, None), (9, "alone"), (9, "by itself")],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(drop_near_duplicates(make_docs_df(spark, [])), [])
