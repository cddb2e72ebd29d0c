"""Compute exact first and second moments of integer vectors using bit slicing.

Within a block, each dimension is shifted so that its minimum is 0, and each of its bit planes is packed
across rows into 64-bit words. The cross-product of two dimensions is then a weighted sum of popcounts, where
the AND of planes p and q has weight 2 ** (p + q). There is no rounding, so the result is independent of
partitioning, and centring loses no precision however far the vectors are from the origin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.kernels.arrays import iter_blocks, to_axes
from ballspark.kernels.distances import chunk_slices

WORD_BITS = 64
# Arbitrary-precision sums are shuffled as digits of this many bits, which Spark aggregates as decimals.
DIGIT_BITS = 62
# Enough rows to amortize the fixed overhead per pair of dimensions over the popcounts.
BLOCK_ROWS = 8192
MAX_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class Moments:
    """The per-dimension ``sums`` and summed pairwise ``products`` of ``count`` vectors, as Python integers."""

    count: int
    sums: np.ndarray
    products: np.ndarray

    def scatter(self) -> np.ndarray:
        """Return the covariance matrix scaled by ``count ** 2``, as exact integers."""
        return self.count * self.products - np.outer(self.sums, self.sums)


def exact_moments(
    vectors: DataFrame, dimension: int, to_integers: Callable[[np.ndarray], np.ndarray]
) -> Moments:
    """Compute the moments of a single-column DataFrame of vectors of length ``dimension`` in one scan.

    ``to_integers`` converts a block of values to 64-bit integers. The vectors are not shuffled: each task emits
    an upper triangle of partial sums, and only the totals are collected to the driver.
    """
    triu_idx = np.triu_indices(dimension + 1)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(triu_idx[0]), object)
        for block in iter_blocks(
            batches, min(4 * dimension * BLOCK_ROWS, MAX_BLOCK_BYTES)
        ):
            total += _augmented_gram_matrix(to_integers(to_axes(block[0])))[triu_idx]
        yield from _to_digit_rows(total)

    digits_df = vectors.mapInArrow(
        aggregate_partition, "cell long, place long, digit long"
    )
    summed_df = digits_df.groupBy("cell", "place").agg(
        F.sum(F.col("digit").cast("decimal(28, 0)")).alias("digit")
    )
    total = np.zeros(len(triu_idx[0]), object)
    for cell, place, digit in zip(
        *summed_df.toArrow().to_pydict().values(), strict=True
    ):
        total[cell] += int(digit) << (DIGIT_BITS * place)
    gram_matrix = np.zeros((dimension + 1, dimension + 1), object)
    gram_matrix[triu_idx] = gram_matrix.T[triu_idx] = total
    return Moments(gram_matrix[0, 0], gram_matrix[0, 1:], gram_matrix[1:, 1:])


def bit_planes(axes: np.ndarray) -> np.ndarray:
    """Pack unsigned values (one row per dimension) into words indexed by plane, dimension and group of 64 vectors."""
    dimension, count = axes.shape
    planes = np.zeros(
        (int(axes.max()).bit_length(), dimension, -(-count // WORD_BITS)), np.uint64
    )
    for bit, plane in enumerate(planes):
        packed = np.packbits((axes >> bit).astype(np.uint8) & 1, axis=1)
        plane.view(np.uint8)[:, : packed.shape[1]] = packed
    return planes


def plane_products(planes: np.ndarray) -> np.ndarray:
    """Compute the dot product of every pair of dimensions from the output of ``bit_planes``."""
    bit_depth, dimension, n_words = planes.shape
    products = np.zeros((dimension, dimension), object)
    for exponent in range(2 * bit_depth - 1):
        pair_counts = np.zeros((dimension, dimension), np.int64)
        for low_bit in range(max(0, exponent - bit_depth + 1), exponent // 2 + 1):
            left, right = planes[low_bit], planes[exponent - low_bit]
            popcounts = (
                np.bitwise_count(left[rows, None] & right)
                for rows in chunk_slices(dimension, dimension * n_words)
            )
            counts = np.vstack(
                [chunk.sum(axis=2, dtype=np.int32) for chunk in popcounts]
            )
            pair_counts += counts if 2 * low_bit == exponent else counts + counts.T
        products += pair_counts.astype(object) << exponent
    return products


def _augmented_gram_matrix(axes: np.ndarray) -> np.ndarray:
    """Compute a block's Gram matrix with a leading constant-1 dimension, whose row holds the count and the sums."""
    minima, count = axes.min(axis=1), axes.shape[1]
    # The difference may overflow as a signed integer, but is correct when reinterpreted as unsigned.
    planes = bit_planes((axes - minima[:, None]).view(np.uint64))
    shift = minima.astype(object)
    shifted_sums = np.zeros(len(axes), object)
    for bit, plane in enumerate(planes):
        shifted_sums += (
            np.bitwise_count(plane).sum(axis=1, dtype=np.int64).astype(object) << bit
        )
    sums = shifted_sums + count * shift
    products = (
        plane_products(planes) + np.outer(shift, sums) + np.outer(shifted_sums, shift)
    )
    return np.vstack([np.append(count, sums), np.column_stack([sums, products])])


def _to_digit_rows(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Encode Python integers as rows of ``cell`` (value index), ``place`` (digit position) and signed ``digit``."""
    signs = np.where(values < 0, -1, 1)
    remaining = np.abs(values)
    place = 0
    while len(cells := np.flatnonzero(remaining)):
        digits = (remaining[cells] % (1 << DIGIT_BITS)).astype(np.int64) * signs[cells]
        yield pa.record_batch(
            {"cell": cells, "place": np.full(len(cells), place), "digit": digits}
        )
        remaining = remaining >> DIGIT_BITS
        place = place + 1
