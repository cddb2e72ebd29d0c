"""Hamming-distance similarity join on 64-bit fingerprints, using meet-in-the-middle ball hashing.

Two fingerprints within ``radius`` of each other share a *variant* that is at most half the radius,
rounded up, from both. Each fingerprint therefore emits its Hamming ball of variants, equal variants
are grouped, and the colliding candidate pairs are verified.

A ball is large (2,081 variants at radius 3), so it is only expanded after the shuffle. Variants are
partitioned by their leading bits, the *cell*; a fingerprint emits one row per cell that its ball
intersects, and the receiving task expands that part of the ball. A skewed cell is subpartitioned into
*slices* by a checksum of the variants' remaining bits. A single variant is shared by at most one ball
of fingerprints, so even a very large cluster of near-duplicates is distributed evenly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.functions.columns import array_literal
from ballspark.kernels.arrays import iter_groups, iter_key_aligned_blocks
from ballspark.kernels.linking import union_components
from ballspark.limits import Limits, get_shuffle_partitions
from ballspark.llm.hashing import P1, mix64
from ballspark.llm.texts import concat_ranges, run_start_mask
from ballspark.operators.partitioning import lookup_join

FINGERPRINT_BITS = 64
MAX_CELL_BITS = 32
CHECKSUM_BITS = 24
# Bit i of a checksum is the parity of the bits selected by the i-th mask, so checksums are linear under XOR.
CHECKSUM_MASKS = mix64(np.arange(1, CHECKSUM_BITS + 1, dtype=np.uint64))


def build_hamming_edges(
    fingerprints: DataFrame, n_fingerprints: int, radius: int
) -> DataFrame:
    """Return sparse edges ``(a, b)`` with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` holds ``n_fingerprints`` distinct values of ``fingerprint``, and is scanned more than once.
    """
    variants_per_bucket = Limits.of(fingerprints).task_rows
    target_cells = max(
        1.0, 2 * n_fingerprints * HammingBalls(radius, 0).size() / variants_per_bucket
    )
    balls = HammingBalls(
        radius, min(MAX_CELL_BITS, max(1, math.ceil(math.log2(target_cells))))
    )

    def build_bucket_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_key_aligned_blocks(batches, "bucket"):
            edges = [balls.links(bucket) for _, bucket in iter_groups(block, "bucket")]
            yield pa.record_batch(list(np.hstack(edges).view(np.int64)), ["a", "b"])

    bucketed = _assign_buckets(
        fingerprints.select("fingerprint"), balls, variants_per_bucket
    )
    partitioned = bucketed.repartition(get_shuffle_partitions(bucketed), "bucket")
    return partitioned.sortWithinPartitions("bucket", "fingerprint").mapInArrow(
        build_bucket_edges, "a long, b long"
    )


def _assign_buckets(
    fingerprints: DataFrame, balls: HammingBalls, variants_per_bucket: int
) -> DataFrame:
    """Return one row per fingerprint and ``bucket`` (a slice of a cell) in which it has variants.

    ``spent`` is the number of bits flipped to reach the cell. ``part`` is the checksum, modulo ``slices``,
    that the remaining flips must have for a variant to fall in the slice.
    """
    flip_masks = array_literal(
        _flip_masks(balls.cell_bits, balls.reach).tolist(), "long"
    )
    cell_rows = fingerprints.withColumn("flip", F.explode(flip_masks)).select(
        "fingerprint",
        F.shiftrightunsigned("fingerprint", FINGERPRINT_BITS - balls.cell_bits)
        .bitwiseXOR(F.col("flip"))
        .alias("cell"),
        F.bit_count("flip").alias("spent"),
    )
    sizes = F.array(
        *(F.lit(balls.size(cell_flips)) for cell_flips in range(balls.reach + 1))
    )
    cell_loads = cell_rows.groupBy("cell").agg(
        (F.sum(sizes[F.col("spent")]) / variants_per_bucket).alias("load")
    )
    n_slices = F.pow(2, F.least(F.ceil(F.log2("load")), F.lit(CHECKSUM_BITS))).cast(
        "int"
    )
    skewed_cells = cell_loads.filter("load > 1").select(
        "cell", n_slices.alias("slices")
    )
    cell_rows = lookup_join(cell_rows, skewed_cells, ["cell"], "left").fillna(
        {"slices": 1}
    )

    slice_mask = F.col("slices") - 1
    checksums = array_literal(
        [values.tolist() for _, values in balls.flips_within_cell], "array<int>"
    )
    parts = F.array_distinct(
        F.transform(
            checksums[F.col("spent")], lambda value: value.bitwiseAND(slice_mask)
        )
    )
    slice_rows = cell_rows.withColumn(
        "part", F.explode(F.when(slice_mask == 0, F.array(F.lit(0))).otherwise(parts))
    )
    slice_id = (
        _suffix_checksum(balls.cell_bits)
        .bitwiseXOR(F.col("part"))
        .bitwiseAND(slice_mask)
    )
    bucket = F.shiftleft("cell", CHECKSUM_BITS) + F.when(slice_mask == 0, 0).otherwise(
        slice_id
    )
    return slice_rows.select(
        bucket.alias("bucket"), "fingerprint", "spent", "part", "slices"
    )


class HammingBalls:
    """Hamming balls of half of ``radius``, partitioned into cells by their leading ``cell_bits`` bits.

    Attributes:
        reach: the maximum Hamming distance between a variant and its fingerprint.
        flips_within_cell: the remaining flip masks and their checksums, indexed by the flips used to reach a cell.
    """

    def __init__(self, radius: int, cell_bits: int):
        self.radius = radius
        self.cell_bits = cell_bits
        self.reach = (radius + 1) // 2
        mask_sets = [
            _flip_masks(FINGERPRINT_BITS - cell_bits, self.reach - n_flips)
            for n_flips in range(self.reach + 1)
        ]
        self.flips_within_cell = [(masks, _checksums(masks)) for masks in mask_sets]

    def size(self, cell_flips: int = 0) -> int:
        """Return the number of variants a fingerprint has in a cell that is ``cell_flips`` bit flips away."""
        return len(self.flips_within_cell[cell_flips][0])

    def links(self, bucket: pa.Table) -> np.ndarray:
        """Return the edge endpoints of a spanning forest over the matching fingerprints in one bucket.

        The fingerprint nearest to a variant, if within half the radius rounded down, is linked to all others that
        share the variant. Every pair within the radius has such a variant, so no other pairs need to be checked.
        """
        fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
        source_rows, variants, distances = self._unfold(bucket, fingerprints)
        candidates = _approximate_isin_indices(
            variants, variants[distances <= self.radius // 2]
        )
        candidates = candidates[
            np.lexsort((distances[candidates], variants[candidates]))
        ]
        is_first = run_start_mask(variants[candidates])
        src = source_rows[candidates[is_first]][np.cumsum(is_first) - 1]
        dst = source_rows[candidates]
        within_radius = (
            np.bitwise_count(fingerprints[src] ^ fingerprints[dst]) <= self.radius
        )
        roots = np.arange(len(fingerprints))
        union_components(roots, src[within_radius], dst[within_radius])
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        return np.stack([fingerprints[roots[non_roots]], fingerprints[non_roots]])

    def _unfold(
        self, bucket: pa.Table, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand a bucket into variants, returning each one's source row, suffix bits and Hamming distance."""
        cell_flips = bucket["spent"].to_numpy()
        part = bucket["part"].to_numpy()
        slice_mask = bucket["slices"][0].as_py() - 1
        expanded = []
        for n_flips, (masks, checksums) in enumerate(self.flips_within_cell):
            rows = np.flatnonzero(cell_flips == n_flips)
            order = np.argsort(checksums & slice_mask)
            low, high = (
                np.searchsorted(checksums[order] & slice_mask, part[rows], side)
                for side in ("left", "right")
            )
            selected_masks = masks[order].take(concat_ranges(low, high - low))
            variants = (
                np.repeat(fingerprints[rows], high - low) ^ selected_masks
            ) << self.cell_bits
            expanded.append(
                (
                    np.repeat(rows, high - low),
                    variants,
                    np.bitwise_count(selected_masks) + n_flips,
                )
            )
        return tuple(np.concatenate(arrays) for arrays in zip(*expanded, strict=True))


def _flip_masks(n_bits: int, max_flips: int) -> np.ndarray:
    """Return all masks of width ``n_bits`` with at most ``max_flips`` bits set."""
    bit_sets = (
        positions
        for size in range(max_flips + 1)
        for positions in combinations(range(n_bits), size)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_sets], np.uint64
    )


def _checksums(values: np.ndarray) -> np.ndarray:
    return (np.bitwise_count(values[:, None] & CHECKSUM_MASKS) & 1) @ (
        1 << np.arange(CHECKSUM_BITS)
    )


def _suffix_checksum(cell_bits: int) -> Column:
    """Return the checksum of the fingerprint bits that follow the cell prefix."""
    masks = enumerate((CHECKSUM_MASKS << cell_bits >> cell_bits).tolist())
    return F.expr(
        " + ".join(
            f"shiftleft(bit_count(fingerprint & {mask}L) & 1, {bit})"
            for bit, mask in masks
        )
    )


def _approximate_isin_indices(values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of all ``values`` that are in ``targets``, with a false positive rate of about 2%."""
    bits = min(24, len(targets).bit_length() + 5)
    bitmap = np.zeros(1 << bits, bool)
    bitmap[(targets * P1) >> (FINGERPRINT_BITS - bits)] = True
    return np.flatnonzero(
        bitmap.take(((values * P1) >> (FINGERPRINT_BITS - bits)).view(np.int64))
    )
