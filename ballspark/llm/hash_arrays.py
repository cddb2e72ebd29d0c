"""Read-only maps from 64-bit hashes to rows of integers, stored as sorted arrays that workers memory-map.

Each file is one shard. The leading bits of a hash index a directory that points to a small bucket of
the sorted array, so only the bits after them are stored. Rows are dictionary-encoded, since most
n-grams share the same few small counts.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ballspark.llm.hashing import sequence_hashes
from ballspark.llm.packets import rows_by_shard
from ballspark.llm.storage import mmap_or_read_file, write_file_atomically
from ballspark.llm.texts import sizes_to_offsets

HEADER_BYTES = 256
ALIGNMENT = 8
# A directory entry covers 4 to 8 hashes on average.
BUCKET_SIZE_BITS = 3
# A process is typically limited to 65,530 memory mappings, and a model has several of these tables.
MAX_MAPPED_SHARDS = 8192


def write_shard(
    uri: str,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    check_type: type = np.uint32,
) -> None:
    """Write a shard of non-negative ``columns`` keyed by distinct ``hashes``, which should ideally be pre-sorted.

    With 32 check bits, about one lookup in a billion is a false positive; 64 check bits preserve the full hash.
    """
    prefix_bits = max(1, len(hashes).bit_length() - BUCKET_SIZE_BITS)
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes.take(order)
    encoded = pa.array(sequence_hashes(columns)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_by_code = np.empty(len(encoded.dictionary), np.int64)
    row_by_code[codes] = np.arange(len(codes))
    # A trailing sentinel keeps the search in bounds, and its all-zero row is returned for missing hashes.
    arrays = [
        _downcast(
            sizes_to_offsets(
                np.bincount(
                    (sorted_hashes >> (64 - prefix_bits)).view(np.int64),
                    minlength=1 << prefix_bits,
                )
            )
        ),
        np.append(
            _check_bits(sorted_hashes, prefix_bits, np.dtype(check_type)), check_type(0)
        ),
        _downcast(np.append(codes.take(order), len(row_by_code))),
        _downcast(
            np.stack(
                [np.append(column.take(row_by_code), 0) for column in columns], axis=1
            )
        ),
    ]
    header = (
        json.dumps([prefix_bits, [(array.dtype.str, array.shape) for array in arrays]])
        .encode()
        .ljust(HEADER_BYTES)
    )
    write_file_atomically(
        uri,
        [
            header,
            *(array.tobytes() + bytes(-array.nbytes % ALIGNMENT) for array in arrays),
        ],
    )


class ShardedHashTable:
    """A hash table whose shards are files in a shared folder, each opened lazily with ``mmap_or_read_file``."""

    def __init__(self, folder: str, n_columns: int):
        self.n_columns = n_columns
        self._mapped = lru_cache(MAX_MAPPED_SHARDS)(
            lambda shard_id: _mmap_shard(f"{folder}/{shard_id}")
        )

    def lookup(self, shard_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash from its corresponding shard, or zeros if the hash is missing."""
        order, shards = rows_by_shard(shard_ids)
        hashes, rows = hashes.take(order), np.empty(
            (len(hashes), self.n_columns), np.int64
        )
        for shard_id, shard_rows in shards:
            rows[shard_rows] = _probe(*self._mapped(shard_id), hashes[shard_rows])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return rows.take(inverse_order, axis=0)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _check_bits(
    hashes: np.ndarray, prefix_bits: int, check_type: np.dtype
) -> np.ndarray:
    return ((hashes << prefix_bits) >> (64 - 8 * check_type.itemsize)).astype(
        check_type, copy=False
    )


def _mmap_shard(uri: str) -> tuple:
    buffer = mmap_or_read_file(uri)
    prefix_bits, layout = json.loads(buffer[:HEADER_BYTES].to_pybytes())
    arrays, offset = [], HEADER_BYTES
    for dtype, shape in layout:
        arrays.append(np.ndarray(shape, dtype, buffer, offset))
        offset += arrays[-1].nbytes + -arrays[-1].nbytes % ALIGNMENT
    return prefix_bits, *arrays


def _probe(
    prefix_bits: int,
    directory: np.ndarray,
    checks: np.ndarray,
    codes: np.ndarray,
    rows: np.ndarray,
    hashes: np.ndarray,
) -> np.ndarray:
    """Look up all hashes with a vectorized binary search within their buckets."""
    buckets = (hashes >> (64 - prefix_bits)).view(np.int64)
    targets = _check_bits(hashes, prefix_bits, checks.dtype)
    positions = directory.take(buckets)
    sizes = directory[1:].take(buckets) - positions
    for _ in range((int(sizes.max()) - 1).bit_length()):
        half = sizes >> 1
        sizes -= half
        half *= checks.take(positions + half) <= targets
        positions += half
    positions[(checks.take(positions) != targets) | (sizes == 0)] = len(codes) - 1
    return rows.take(codes.take(positions), axis=0)
