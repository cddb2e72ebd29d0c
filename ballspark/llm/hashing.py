"""Vectorized 64-bit hashing of byte ranges and of sequences of hashes."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

# Same seed as Spark's xxhash64, so hashes computed in Python match those computed in SQL.
SEED = 42

# The five primes of the XXH64 specification.
P1 = 0x9E3779B185EBCA87
P2 = 0xC2B2AE3D27D4EB4F
P3 = 0x165667B19E3779F9
P4 = 0x85EBCA77C2B2AE63
P5 = 0x27D4EB2F165667C5

STRIPE_BYTES = 32
# For ranges at least this long, one xxhash call per range is faster than the vectorized path.
LONG_RANGE_BYTES = 256


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def _xxh64_round(acc: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(acc + lane * P2, 31) * P1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step, a bijection on uint64 in which every input bit affects every output bit."""
    values = values ^ (values >> 33)
    values *= P2
    values ^= values >> 29
    values *= P3
    values ^= values >> 32
    return values


def sequence_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return one hash per row of the given integer columns. The hash depends on column order."""
    state = P5
    for column in columns:
        state += (
            column.view(np.uint64) if column.itemsize == 8 else column.astype(np.uint64)
        )
        state *= P1
        state ^= state >> 32
    return mix64(state)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start:end]``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    state = np.full(len(starts), SEED + P5, np.uint64)
    striped_rows = np.flatnonzero(
        (lengths >= STRIPE_BYTES) & (lengths < LONG_RANGE_BYTES)
    )
    state[striped_rows] = _process_stripes(
        lanes, starts[striped_rows], lengths[striped_rows] // STRIPE_BYTES
    )
    state += lengths.astype(np.uint64)

    tail_len = lengths.astype(np.uint8) & (STRIPE_BYTES - 1)
    for offset in (0, 8, 16):
        rows = np.flatnonzero(tail_len >= offset + 8)
        state[rows] = (
            _rotate_left(
                state[rows]
                ^ _xxh64_round(0, lanes[ends[rows] - tail_len[rows] + offset]),
                27,
            )
            * P1
            + P4
        )
    rows = np.flatnonzero((tail_len & 4) > 0)
    half_lane = lanes[ends[rows] - (tail_len[rows] & 7)] & 0xFFFFFFFF
    state[rows] = _rotate_left(state[rows] ^ (half_lane * P1), 23) * P2 + P3
    byte_terms = np.arange(256, dtype=np.uint64) * P5
    for remaining in (3, 2, 1):
        rows = np.flatnonzero((tail_len & 3) >= remaining)
        state[rows] = (
            _rotate_left(
                state[rows] ^ byte_terms.take(padded[ends[rows] - remaining]), 11
            )
            * P1
        )

    hashes = mix64(state)
    for row in np.flatnonzero(lengths >= LONG_RANGE_BYTES):
        hashes[row] = xxhash.xxh64_intdigest(padded[starts[row] : ends[row]], SEED)
    return hashes


def _process_stripes(
    lanes: np.ndarray, starts: np.ndarray, n_stripes: np.ndarray
) -> np.ndarray:
    accumulators = [
        np.full(len(starts), (SEED + offset) % 2**64, np.uint64)
        for offset in (P1 + P2, P2, 0, -P1)
    ]
    for stripe in range(n_stripes.max(initial=0)):
        rows = np.flatnonzero(n_stripes > stripe)
        stripe_starts = starts[rows] + stripe * STRIPE_BYTES
        for lane, acc in enumerate(accumulators):
            acc[rows] = _xxh64_round(acc[rows], lanes[stripe_starts + 8 * lane])
    state = sum(
        _rotate_left(acc, bits)
        for acc, bits in zip(accumulators, (1, 7, 12, 18), strict=True)
    )
    for acc in accumulators:
        state = (state ^ _xxh64_round(0, acc)) * P1 + P4
    return state
