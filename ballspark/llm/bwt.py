"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of string collections by column.

This follows Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of
string collections" (2013), and its extension to LCP arrays by Cox, Garofalo, Rosone and
Sciortino (2016). Round j inserts one symbol per string: the one preceding its suffix of length j. The
partial arrays are stored in a file that each round reads once, sequentially, while writing the next file.

Each *row* represents one suffix, in sorted order. Its low half stores the symbol preceding that suffix and
its high half stores the LCP length with the previous row. Every string has its own empty suffix, so no
common prefix extends past the end of a string.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ballspark.llm.texts import TextBlock, sizes_to_offsets

MAX_STRING_LENGTH = 2**16 - 1


class StringCollection:
    """BWT construction state. Between rounds, only the row index of each string's longest suffix stays in memory."""

    def __init__(self, strings: TextBlock):
        self.strings = strings
        self.lengths = np.diff(strings.offsets)
        # UTF-8 never uses the byte 255, so it can serve as the start-of-string sentinel.
        fits_uint8 = max(strings.data.max(initial=0), self.lengths.max()) < 255
        self.symbol_type, self.row_type = (
            (np.uint8, np.uint16) if fits_uint8 else (np.uint16, np.uint32)
        )
        self.symbol_bits, self.start_mark = (
            np.iinfo(self.symbol_type).bits,
            np.iinfo(self.symbol_type).max,
        )
        self.n_rows = self.n_complete = 0
        self.owners = self.places = np.arange(len(strings))

    def read(self, stream: pa.NativeFile) -> np.ndarray:
        """Read this collection's rows from the previous round's file."""
        return np.frombuffer(
            stream.read(self.n_rows * np.dtype(self.row_type).itemsize), self.row_type
        )

    def insert_column(self, rows: np.ndarray, suffix_length: int) -> np.ndarray:
        """Return ``rows`` with the suffixes of ``suffix_length`` inserted. It must already hold all shorter suffixes."""
        if suffix_length == 0:
            return self._with_symbols(
                np.zeros(len(self.strings), self.row_type), suffix_length
            )
        if not len(self.owners):
            return rows
        # Suffixes extended by the same symbol keep their order, so a stable sort maps old rows to new ones.
        symbols = rows.astype(self.symbol_type)
        order = np.argsort(symbols, kind="stable")[: len(rows) - self.n_complete]
        is_active = np.zeros(len(rows), bool)
        is_active[self.places] = True
        ranks = np.flatnonzero(is_active.take(order))
        string_id_by_row = np.empty(len(rows), np.int32)
        string_id_by_row[self.places] = self.owners
        self.owners, self.places = string_id_by_row.take(
            order.take(ranks)
        ), ranks + len(self.strings)

        is_existing = np.ones(len(rows) + len(ranks), bool)
        is_existing[self.places] = False
        merged_rows = np.zeros(len(is_existing), self.row_type)
        merged_rows[is_existing] = rows
        # LCP values change only at an inserted row and at the existing row that follows it.
        next_ranks = ranks[ranks + 1 < len(order)] + 1
        affected = np.concatenate(
            [
                ranks[ranks > 0],
                next_ranks[is_existing.take(next_ranks + len(self.strings))],
            ]
        )
        lcp = self._shared_prefixes(
            rows, symbols, order.take(affected - 1), order.take(affected)
        )
        affected += len(self.strings)
        merged_rows[affected] = (merged_rows.take(affected) & self.start_mark) | (
            lcp << self.symbol_bits
        )
        return self._with_symbols(merged_rows, suffix_length)

    def _shared_prefixes(
        self,
        rows: np.ndarray,
        symbols: np.ndarray,
        prev_indices: np.ndarray,
        curr_indices: np.ndarray,
    ):
        """Return the LCP length for each pair of existing rows after prepending each row's symbol to its suffix."""
        lcp = np.zeros(len(prev_indices), self.row_type)
        # In descending order, the reduceat segments between the requested ranges are empty and cost nothing.
        matching = np.flatnonzero(
            symbols.take(prev_indices) == symbols.take(curr_indices)
        )[::-1]
        bounds = np.stack(
            [prev_indices.take(matching) + 1, curr_indices.take(matching)], axis=1
        )
        range_min = np.minimum(
            np.minimum.reduceat(rows, bounds.ravel())[::2], rows.take(bounds[:, 1])
        )
        lcp[matching] = (range_min >> self.symbol_bits) + 1
        return lcp

    def _with_symbols(self, rows: np.ndarray, suffix_length: int) -> np.ndarray:
        """Store the preceding symbol in each new row, and mark strings with no symbols left as complete."""
        is_active = self.lengths.take(self.owners) > suffix_length
        rows[self.places[~is_active]] |= self.start_mark
        self.owners, self.places = self.owners[is_active], self.places[is_active]
        rows[self.places] |= self.strings.data.take(
            self.strings.offsets[1:].take(self.owners) - (suffix_length + 1)
        )
        self.n_rows, self.n_complete = len(rows), len(self.strings) - len(self.owners)
        return rows

    def repeated_windows(self, rows: np.ndarray, window_size: int) -> np.ndarray:
        """Return a mask over all windows of all strings, in order, marking duplicates of an earlier window.

        Equal windows are prefixes of the suffixes in a run of rows whose LCP is at least ``window_size``.
        Traversing the finished BWT backwards with the LF mapping gives the row of each window.
        """
        order = np.argsort(rows.astype(self.symbol_type), kind="stable")
        lf_mapping = np.empty(len(rows), np.int64)
        lf_mapping[order] = np.arange(len(rows)) + len(self.strings)
        last_window = (
            sizes_to_offsets(np.maximum(self.lengths - window_size + 1, 0))[1:] - 1
        )
        row_by_window = np.empty(last_window[-1] + 1, np.int64)
        string_ids = row_indices = np.arange(len(self.strings))
        for suffix_length in range(1, self.lengths.max() + 1):
            is_active = self.lengths.take(string_ids) >= suffix_length
            string_ids = string_ids[is_active]
            row_indices = lf_mapping.take(row_indices[is_active])
            if suffix_length >= window_size:
                row_by_window[
                    last_window.take(string_ids) - (suffix_length - window_size)
                ] = row_indices

        run_ids = np.cumsum((rows >> self.symbol_bits) < window_size).take(
            row_by_window
        )
        window_indices = np.arange(len(run_ids))
        first_occurrence = np.full(len(rows) + 1, len(run_ids))
        np.minimum.at(first_occurrence, run_ids, window_indices)
        return first_occurrence.take(run_ids) < window_indices


def build_transforms(
    collections: Sequence[StringCollection], scratch_fs: fs.FileSystem
) -> Iterator[np.ndarray]:
    """Yield the final rows of each collection. All are built together, using one file per round in ``scratch_fs``."""
    n_rounds = max(collection.lengths.max() for collection in collections) + 1
    scratch_fs.open_output_stream("0").close()
    for suffix_length in range(n_rounds):
        with scratch_fs.open_input_stream(
            str(suffix_length)
        ) as reader, scratch_fs.open_output_stream(str(suffix_length + 1)) as writer:
            for collection in collections:
                writer.write(
                    collection.insert_column(collection.read(reader), suffix_length)
                )
        scratch_fs.delete_file(str(suffix_length))
    with scratch_fs.open_input_stream(str(n_rounds)) as final_reader:
        for collection in collections:
            yield collection.read(final_reader)
