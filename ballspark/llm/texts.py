"""Columnar text blocks backed by one byte array, and helpers to process a Spark column in such blocks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ballspark.llm.hashing import range_hashes

# Vectorized operations are fastest on blocks that fit in the CPU cache. A longer text gets its own block.
BLOCK_BYTES = 1 << 18

SPACE = ord(" ")
WHITE_SPACE = re.compile(rb"\s")


@dataclass(frozen=True)
class TextBlock:
    """A batch of UTF-8 texts in one buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBlock:
        """Create a view of a string or binary column, which must not contain nulls."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def parts(self) -> Iterator[TextBlock]:
        """Split a single text at whitespace into chunks of about ``BLOCK_BYTES``; yield a multi-text block as is."""
        start = 0
        while len(self) == 1 and (
            separator := WHITE_SPACE.search(self.data, start + BLOCK_BYTES)
        ):
            yield TextBlock(
                self.data[start : separator.end()],
                np.array([0, separator.end() - start]),
            )
            start = separator.end()
        yield TextBlock(self.data[start:], np.maximum(self.offsets - start, 0))

    def lower(self) -> TextBlock:
        """Return the texts with ASCII letters lowercased."""
        return TextBlock(
            self.data | ((self.data - ord("A") < 26).view(np.uint8) << 5), self.offsets
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
        return (self.data != SPACE) & (self.data - ord("\t") > 4)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start and end offsets in ``data``, and the word count of each text."""
        word_mask = np.concatenate([[False], self.in_word(), [False]])
        is_boundary = word_mask[1:] != word_mask[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & word_mask[1:])
        ends = np.flatnonzero(is_boundary & word_mask[:-1])
        return starts, ends, np.diff(np.searchsorted(starts, self.offsets))

    def word_hashes(
        self, normalize: Callable[[TextBlock], TextBlock]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Normalize the texts chunk by chunk, and return each word's hash and the word count of each text."""
        hashes, n_words = [], 0
        for part in map(normalize, self.parts()):
            starts, ends, counts = part.words()
            hashes.append(range_hashes(part.data, starts, ends))
            n_words += counts
        return np.concatenate(hashes), n_words


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values`` between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def block_bounds(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Yield half-open ranges of segments totalling at most ``size`` items. A larger segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield start, end
        start = end


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Split record batches into blocks by the byte size of their ``text`` column."""
    for batch in batches:
        for start, end in block_bounds(
            TextBlock.of(batch["text"]).offsets, block_bytes
        ):
            block = batch.slice(start, end - start)
            yield block, TextBlock.of(block["text"])


def text_bytes(text: Column | str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    compute: Callable[[TextBlock], pa.Array],
    result_type: str,
    text: Column | str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``compute`` block by block to produce one value per text. Null texts are treated as empty."""

    @F.arrow_udf(result_type)
    def map_blocks(column: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": column})], block_bytes)
        result = pa.concat_arrays([compute(texts) for _, texts in blocks])
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return result

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return map_blocks.asNondeterministic()(text_bytes(text))
