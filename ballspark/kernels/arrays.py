"""Conversion between Arrow data and NumPy blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Large enough to amortize NumPy call overhead, small enough for temporary arrays to fit in the CPU cache.
BLOCK_BYTES = 2 << 20


def to_axes(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to an array of shape ``(dimension, n)``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.ascontiguousarray(
        vectors.flatten().to_numpy().reshape(len(vectors), -1).T
    )


def make_axes_reader(vectors: pa.ChunkedArray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that gathers vectors by row index into a ``(dimension, n)`` array.

    The column may be ragged, but the vectors selected in one call must have the same length.
    """
    vectors = vectors.combine_chunks()
    values = vectors.values.to_numpy()
    offsets = vectors.offsets.to_numpy()
    return lambda rows: values[
        offsets[rows] + np.arange(offsets[rows[0] + 1] - offsets[rows[0]])[:, None]
    ]


def to_vectors(axes: np.ndarray) -> pa.ListArray:
    """Convert a ``(dimension, n)`` array to an Arrow list array; the inverse of ``to_axes``."""
    dimension, count = axes.shape
    return pa.ListArray.from_arrays(
        np.arange(count + 1, dtype=np.int32) * dimension, axes.T.ravel()
    )


def columns_to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack numeric columns into a float64 matrix with one row per input column."""
    return np.array([table[name].to_numpy() for name in columns], dtype=np.float64)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Coalesce the batches of a partition into non-empty tables of about ``block_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        if batch.num_rows:
            pending.append(batch)
            pending_bytes += batch.nbytes
        if pending_bytes >= block_bytes:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def iter_key_aligned_blocks(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Like ``iter_blocks``, but split only at key boundaries. The partition must be sorted by ``key``."""
    pending = []
    for block in iter_blocks(batches):
        keys = block[key].to_numpy()
        if last_key_start := int(keys.searchsorted(keys[-1])):
            yield pa.concat_tables(
                [*pending, block.slice(0, last_key_start)]
            ).combine_chunks()
            pending = []
        elif pending and pending[-1][key][0].as_py() != keys[0]:
            yield pa.concat_tables(pending).combine_chunks()
            pending = []
        pending.append(block.slice(last_key_start))
    if pending:
        yield pa.concat_tables(pending).combine_chunks()


def group_row_indices(table: pa.Table, keys: Sequence[str]) -> list[np.ndarray]:
    """Group a non-empty table by ``keys`` and return the row indices of each group."""
    indexed = table.select(keys).append_column(
        "_row", pa.array(np.arange(table.num_rows))
    )
    groups = (
        indexed.group_by(keys, use_threads=False)
        .aggregate([("_row", "list")])["_row_list"]
        .combine_chunks()
    )
    return np.split(groups.values.to_numpy(), groups.offsets.to_numpy()[1:-1])


def iter_groups(table: pa.Table, key: str) -> Iterator[tuple[int, pa.Table]]:
    """Yield each value of an integer ``key`` with its rows, preserving row order within the group."""
    keys = table[key].to_numpy()
    order = np.argsort(keys, kind="stable")
    for indices in filter(
        len, np.split(order, np.flatnonzero(np.diff(keys[order])) + 1)
    ):
        yield int(keys[indices[0]]), (
            table if len(indices) == len(keys) else table.take(indices)
        )
