"""Per-document text statistics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ballspark.llm.documents import with_struct_fields
from ballspark.llm.hashing import range_hashes, sequence_hashes
from ballspark.llm.texts import (
    TextBlock,
    sizes_to_offsets,
    map_texts,
    run_start_mask,
    segment_sums,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_stutters",
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts to every row, replacing columns of the same name. All are 0 for a null text.

    - ``n_words``: words separated by ASCII whitespace, and ``word_chars``: the code points in them
    - ``n_symbols``: the characters ``#*$%&|<>``, and ``n_capitals``: the letters A to Z
    - ``n_lines``: non-blank lines, and ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text
    - ``n_stutters``: words equal to the preceding word
    """
    return with_struct_fields(
        docs,
        map_texts(_compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)),
    )


def _compute_counts(texts: TextBlock) -> pa.Array:
    word_hashes, (n_words, word_chars, n_symbols, n_capitals) = _scan_texts(texts)
    offsets = sizes_to_offsets(n_words)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    n_lines, n_distinct_lines = np.array(
        [(len(lines), len(set(lines))) for lines in lines_per_text]
    ).T
    counts = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(_repeated_window_mask(word_hashes), offsets),
        "n_lines": n_lines,
        "n_capitals": n_capitals,
        "n_stutters": segment_sums(~run_start_mask(word_hashes), offsets),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _scan_texts(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each (word, text index) pair and per-text counts of words, word characters, symbols and capitals.

    A long text is scanned in chunks, so only the hashes are held in memory for the whole text.
    """
    hashes, totals = zip(*map(_scan_chunk, texts.parts()), strict=True)
    return np.concatenate(hashes), sum(totals)


def _scan_chunk(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    data = texts.data
    starts, ends, n_words = texts.words()
    word_hashes = sequence_hashes(
        [range_hashes(data, starts, ends), np.repeat(np.arange(len(texts)), n_words)]
    )
    word_chars = segment_sums(
        ends - starts, sizes_to_offsets(n_words)
    ) - count_per_text(data & 0xC0 == 0x80)
    n_symbols = count_per_text(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    return word_hashes, np.array(
        [n_words, word_chars, n_symbols, count_per_text(data - ord("A") < 26)]
    )


def _repeated_window_mask(word_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once.

    Each hash includes the word's text index, so a window that crosses a text boundary is always unique.
    """
    n_windows = max(0, len(word_hashes) - REPEAT_WINDOW_WORDS + 1)
    window_hashes = sequence_hashes(
        word_hashes[offset : offset + n_windows]
        for offset in range(REPEAT_WINDOW_WORDS)
    )
    order = np.argsort(window_hashes)
    is_first = run_start_mask(window_hashes.take(order))
    is_repeated = np.empty(n_windows, bool)
    is_covered = np.zeros(len(word_hashes), bool)
    is_repeated[order] = ~(is_first & np.roll(is_first, -1))
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[offset : offset + n_windows] |= is_repeated
    return is_covered
