"""Word shingle sets and their HyperMinHash sketches (Yu and Weber, "MinHash in LogLog space", 2017).

The leading bits of a shingle's hash select one of 256 buckets. For the minimum hash in each bucket, a 16-bit register
stores the number of leading zeros after those bits and the ten bits that follow the first set bit. The probability
that a register matches between two sets is approximately their Jaccard similarity, plus a small rate of random
collisions that the estimator corrects for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ballspark.kernels.distances import chunk_slices
from ballspark.llm.hashing import mix64, sequence_hashes
from ballspark.llm.texts import (
    TextBlock,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS
# Number of hash bits used after the bucket prefix; a double represents them exactly.
FRACTION_BITS = 53
REGISTER_BYTES = 2
# A serialized sketch holds its registers, densified for LSH banding, and a bitmap of the originally non-empty ones.
SKETCH_BYTES = REGISTER_BYTES * BUCKETS + BUCKETS // 8


@dataclass(frozen=True)
class ShingleSets:
    """Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``, the 64-bit hashes of its shingles in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock, shingle_words: int) -> ShingleSets:
        """Compute the distinct shingles of each text. A non-empty text that is too short is padded to one shingle."""
        words, n_words = texts.word_hashes(TextBlock.lower)
        padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
        words = np.insert(words, np.repeat(np.cumsum(n_words), padding), 0)
        counts = np.maximum(n_words + padding - shingle_words + 1, 0)
        starts = concat_ranges(sizes_to_offsets(n_words + padding)[:-1], counts)
        offsets = sizes_to_offsets(counts)
        hashes = sequence_hashes(words.take(starts + i) for i in range(shingle_words))
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_distinct = run_start_mask(hashes)
        is_distinct[offsets[:-1][counts > 0]] = True
        return cls(
            hashes[is_distinct], sizes_to_offsets(segment_sums(is_distinct, offsets))
        )

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> ShingleSets:
        """Deserialize a binary column produced by ``to_arrow``."""
        serialized = TextBlock.of(column)
        return cls(serialized.data.view(np.uint64), serialized.offsets // 8)

    def to_arrow(self) -> pa.Array:
        """Serialize the sets to a binary column."""
        return TextBlock(self.hashes.view(np.uint8), 8 * self.offsets).to_arrow()

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def checksums(self) -> list[np.ndarray]:
        """Return two 64-bit checksums per set, which together identify it."""
        return [
            segment_sums(values, self.offsets, np.uint64).view(np.int64)
            for values in (self.hashes, mix64(self.hashes))
        ]


@dataclass(frozen=True)
class Sketches:
    """One row of ``registers`` per set, with 0 for an empty bucket, and the exact ``sizes`` of the sets."""

    registers: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets) -> Sketches:
        register_idx = sets.owners * BUCKETS + (sets.hashes >> (64 - BUCKET_BITS)).view(
            np.int64
        )
        min_idx = np.flatnonzero(run_start_mask(register_idx))
        fraction, bit_length = np.frexp(
            ((sets.hashes[min_idx] << BUCKET_BITS) >> (64 - FRACTION_BITS)) | 1
        )
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        registers = np.zeros((len(sets.sizes), BUCKETS), np.uint16)
        registers.put(
            register_idx[min_idx],
            (FRACTION_BITS - bit_length + 1) << MANTISSA_BITS | mantissa,
        )
        return cls(registers, sets.sizes)

    @classmethod
    def from_arrow(
        cls, column: pa.Array | pa.ChunkedArray, sizes: np.ndarray
    ) -> Sketches:
        """Deserialize a binary column produced by ``to_arrow``."""
        registers, bitmap = np.split(
            TextBlock.of(column).data.reshape(-1, SKETCH_BYTES),
            [REGISTER_BYTES * BUCKETS],
            1,
        )
        return cls(registers.view(np.uint16) * np.unpackbits(bitmap, axis=1), sizes)

    def to_arrow(self) -> pa.Array:
        """Serialize the sketches to a binary column, in which any contiguous registers can serve as an LSH band."""
        serialized = np.hstack(
            [self.densified().view(np.uint8), np.packbits(self.registers > 0, axis=1)]
        )
        return TextBlock(
            serialized.ravel(), SKETCH_BYTES * np.arange(len(serialized) + 1)
        ).to_arrow()

    def take(self, rows: np.ndarray | slice) -> Sketches:
        return Sketches(self.registers[rows], self.sizes[rows])

    def densified(self) -> np.ndarray:
        """Return the registers, filling each empty one from the first non-empty bucket in its random probe order.

        Otherwise all short texts would collide on their empty bands (Shrivastava, "Optimal densification", 2017).
        """
        dense, n_probed = self.registers.copy(), 0
        row, bucket = np.nonzero((dense == 0) & (self.sizes > 0)[:, None])
        while len(row):
            probes = DENSIFICATION_ORDER[bucket, n_probed : 2 * n_probed + 2]
            values = self.registers.take(row[:, None] * BUCKETS + probes)
            first_hit = np.arange(len(row)), (values > 0).argmax(axis=1)
            dense[row, bucket] = values[first_hit] ^ (probes[first_hit] << BUCKET_BITS)
            row = row[values[first_hit] == 0]
            bucket = bucket[values[first_hit] == 0]
            n_probed = 2 * n_probed + 2
        return dense

    def agreement(self, other: Sketches) -> tuple[np.ndarray, np.ndarray]:
        """Count, for every pair with ``other``, the matching non-empty registers and those non-empty in either."""
        n_matching, n_occupied = np.empty(
            (2, len(self.sizes), len(other.sizes)), np.int16
        )
        other_registers = np.where(
            other.registers > 0, other.registers, np.iinfo(np.uint16).max
        )
        bitmaps = [
            np.packbits(sketches.registers > 0, axis=1).view(np.uint64)
            for sketches in (self, other)
        ]
        for rows in chunk_slices(len(self.sizes), len(other.sizes) * BUCKETS // 8):
            n_matching[rows] = np.bitwise_count(
                (self.registers[rows, None] == other_registers).view(np.uint64)
            ).sum(2, np.int16)
            n_occupied[rows] = np.bitwise_count(
                bitmaps[0][rows, None] | bitmaps[1]
            ).sum(2, np.int16)
        return n_matching, n_occupied


DENSIFICATION_ORDER = (
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(BUCKETS, -1)
    .argsort()
    .astype(np.uint16)
)


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint, non-empty sets of the given sizes.

    The minimum hash in a bucket is exponentially distributed, so the mantissa probabilities for a given number of
    leading zeros form a geometric series.
    """
    totals, inverse = np.unique(size_a + size_b, return_inverse=True)
    rates = totals[:, None] / BUCKETS
    lower_bounds = 0.5 ** np.arange(1, FRACTION_BITS + 1)
    terms = (
        lower_bounds
        / (1 << MANTISSA_BITS)
        * (np.exp(-rates * lower_bounds) - np.exp(-2 * rates * lower_bounds))
    )
    return size_a * size_b / (size_a + size_b) * terms.sum(axis=1)[inverse]


def estimate_jaccard(
    n_matching: np.ndarray,
    n_occupied: np.ndarray,
    size_a: np.ndarray,
    size_b: np.ndarray,
) -> np.ndarray:
    """Estimate Jaccard similarity from the ``agreement`` counts and set sizes, correcting for random collisions."""
    return (
        np.maximum(
            n_matching
            - (1 - n_matching / n_occupied) * expected_collisions(size_a, size_b),
            0,
        )
        / n_occupied
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching sets whose Jaccard similarity is at least ``threshold``.

    LSH banding and the estimate filter are each tuned to a false negative rate of at most ``miss`` at the threshold.
    """

    threshold: float = 0.8
    miss: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss < 1):
            raise ValueError(
                f"threshold must be in (0, 1] and miss in (0, 1), not {self.threshold} and {self.miss}"
            )
        if (1 - self.threshold) ** BUCKETS > self.miss:
            raise ValueError(
                f"a threshold of {self.threshold} is too low to be found by {BUCKETS} registers"
            )

    @property
    def band_registers(self) -> int:
        """The largest band width whose false negative rate is within ``miss``, which minimizes false positives."""
        widths = range(1, BUCKETS + 1)
        return max(
            width
            for width in widths
            if (1 - self.threshold**width) ** (BUCKETS // width) <= self.miss
        )

    def surplus(self, intersection, union):
        """Return ``intersection - threshold * union``, scaled to an exact integer. Accepts arrays and columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator - union * ratio.numerator

    def reached(self, intersection, union):
        """Return whether ``intersection / union`` meets the threshold."""
        return self.surplus(intersection, union) >= 0

    def plausible_pairs(
        self, left: Sketches, right: Sketches, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs in ``pair_mask`` that are not ruled out by their set sizes or Jaccard estimate."""
        n_matching, n_occupied = left.agreement(right)
        min_sizes = np.minimum.outer(left.sizes, right.sizes)
        max_sizes = np.maximum.outer(left.sizes, right.sizes)
        i, j = np.nonzero(pair_mask & self.reached(min_sizes, max_sizes))
        estimate = estimate_jaccard(
            n_matching[i, j], n_occupied[i, j], left.sizes[i], right.sizes[j]
        )
        # Chernoff bound on the probability that a pair at the threshold gets an estimate this low.
        expected = min(self.threshold, 1 - 1e-9)
        observed = np.clip(estimate, 1e-9, expected)
        kl_divergence = observed * np.log(observed / expected) + (
            1 - observed
        ) * np.log((1 - observed) / (1 - expected))
        is_plausible = n_occupied[i, j] * kl_divergence <= -math.log(self.miss)
        return i[is_plausible], j[is_plausible]
