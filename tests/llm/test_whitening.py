"""Tests for embedding whitening against exact integer arithmetic and an SVD reference."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from ballspark.llm import queries
from ballspark.llm.scatter import bit_planes, exact_moments, plane_products
from ballspark.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from ballspark.operators.partitioning import create_local_table
from tests.helpers import assert_rows_equal
from tests.llm.corpora import hypothesis_settings, read_rows

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0, 4.0],
    [1.0, None, 2.0],
    [math.nan] * 3,
    [0.0, -math.inf, 0.0],
    [1e30] * 3,
]


def make_embeddings_df(spark, vectors):
    return create_local_table(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def quantize_vectors(vectors, offset=0):
    return np.array(
        [[math.floor(1024 * entry) + offset for entry in vector] for vector in vectors],
        object,
    )


def scaled_squared_deviations(x):
    return ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)


def whiten_with_svd(x, n_components):
    centered = ((len(x) * x - x.sum(axis=0)) / len(x)).astype(float)
    left_vectors, singular_values, _ = np.linalg.svd(centered, full_matrices=False)
    return (
        left_vectors[:, :n_components] * math.sqrt(len(x)),
        (singular_values**2 / (centered**2).sum())[:n_components],
    )


def assert_close_up_to_sign(actual, expected):
    actual = np.array(actual)
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-8
    )


@hypothesis_settings
@given(
    arrays(np.uint64, array_shapes(min_dims=2, max_dims=2, max_side=70)),
    st.integers(0, 63),
)
def test_bit_plane_products_match_exact_gram_matrix(values, shift):
    axes = values[:4] >> shift
    assert (
        plane_products(bit_planes(axes)) == axes.astype(object) @ axes.astype(object).T
    ).all()


def test_moments_are_exact_over_full_int64_range(spark):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, (300, 3))
    values[:2] = [[-(2**63)] * 3, [2**63 - 1] * 3]
    moments = exact_moments(
        create_local_table(spark, zip(values.tolist()), "vector array<long>"),
        3,
        lambda axes: axes,
    )
    exact = values.astype(object)
    assert moments.count == 300 and (moments.sums == exact.sum(axis=0)).all()
    assert (moments.products == exact.T @ exact).all()


def test_query_matches_brute_force(spark, folder):
    ids, vectors = zip(*sorted(read_rows(folder, "embeddings", "vec_id", "embedding")))
    x = quantize_vectors(vectors, 100_000)
    expected, explained = whiten_with_svd(x, 8)
    result = queries.whitened_embeddings(spark, folder)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    rows = sorted(result.collect())
    expected_stats = [
        (i, component + 1, len(x), deviation, explained[component])
        for i, deviation in zip(ids, scaled_squared_deviations(x))
        for component in range(8)
    ]
    assert_rows_equal([(*row[:4], row.explained) for row in rows], expected_stats)
    assert_close_up_to_sign(
        np.reshape([row.whitened for row in rows], (-1, 8)), expected
    )
    (error,) = {row.identity_error for row in rows}
    assert error < 1e-12


@pytest.mark.parametrize(
    "middle, spread",
    [(0, 1), (1e12, 0.01), (0, 1e13)],
    ids=["usual", "far from 0", "wide"],
)
def test_drops_invalid_vectors_and_counts_duplicates(spark, middle, spread):
    valid_vectors = (
        middle + spread * np.random.default_rng(1).normal(size=(40, 3)) * [1, 2, 3]
    ).tolist()
    valid_vectors += valid_vectors[:1] * 20
    conflicting_columns = dict.fromkeys(
        ["vector", "whitened", "_work0"], F.lit("theirs")
    )
    df = make_embeddings_df(spark, valid_vectors + INVALID_VECTORS).withColumns(
        conflicting_columns
    )
    rows = sorted(whiten(df, fit_whitening(df, 8)).collect())
    expected = [
        (i, deviation, "theirs", "theirs")
        for i, deviation in enumerate(
            scaled_squared_deviations(quantize_vectors(valid_vectors))
        )
    ]
    assert [
        (row.vec_id, row.deviation, row.vector, row["_work0"]) for row in rows
    ] == expected
    assert_close_up_to_sign(
        [row.whitened for row in rows],
        whiten_with_svd(quantize_vectors(valid_vectors), 3)[0],
    )


def test_model_is_independent_of_partitioning(spark):
    df = make_embeddings_df(
        spark, np.random.default_rng(2).normal(size=(200, 5)).tolist()
    )
    model_a, model_b = (
        fit_whitening(df.repartition(n_partitions), 5) for n_partitions in (1, 7)
    )
    assert (model_a.components == model_b.components).all() and (
        model_a.variances == model_b.variances
    ).all()


def test_tied_eigenvalues_and_drift(spark):
    square = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    model = fit_whitening(make_embeddings_df(spark, square), 2)
    assert model.explained == [0.5, 0.5]
    for factor, expected_error in [(1, 0), (2, 3)]:
        whitened_df = whiten(
            make_embeddings_df(spark, (factor * np.array(square) + 5).tolist()), model
        )
        assert identity_error(whitened_df, model) == pytest.approx(
            expected_error, abs=1e-12
        )


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None, []], []),
        ([[1.0, 2.0]] * 2, [((), 0)] * 2),
        ([[0.0, 0.0], [3.0, 4.0]], [([-1.0], 25), ([1.0], 25)]),
    ],
    ids=["empty", "nothing usable", "one location", "a line"],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df, 2, grid=QuantizationGrid(scale=1))
    whitened_df = whiten(df, model)
    assert_rows_equal(
        whitened_df.select(
            F.transform("whitened", lambda value: F.round(value, 9)), "deviation"
        ),
        expected,
    )
    assert identity_error(whitened_df, model) < 1e-12
