"""Split documents into fragments so that identical byte windows can be grouped together.

The *anchor* of a window is its minimizer, the fixed-length substring with the lowest hash, so identical
windows have identical anchors. Consecutive windows with the same anchor form a *fragment*. Fragments are
shuffled by anchor, without their text, to determine which ones are worth indexing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ballspark.kernels.arrays import iter_blocks
from ballspark.limits import Limits
from ballspark.llm.documents import DOC_KEY, DOC_KEY_FIELDS
from ballspark.llm.hashing import P1, P2, range_hashes, sequence_hashes
from ballspark.llm.packets import PACKET_FIELDS, ShardRouter, unpack_packets
from ballspark.llm.storage import materialize
from ballspark.llm.texts import TextBlock, run_start_mask, iter_text_blocks

RUN_FIELDS = f"{DOC_KEY_FIELDS}, start int, windows int"

# COPY: exact duplicate of an earlier fragment. SHARED: other fragments have the same anchor. CROWDED: hot anchor.
COPY, SHARED, CROWDED = range(3)

SEGMENT_BYTES = 1 << 15
SPLIT_BLOCK_BYTES = 1 << 19
PACKED_BYTES = 16 << 20

# Sample one in this many documents to predict hot anchors. This only affects how work is distributed.
SAMPLE_INTERVAL = 64


class WindowRuns(NamedTuple):
    """Runs of ``windows`` consecutive windows, each run beginning at byte offset ``start`` of a document."""

    id: np.ndarray
    text_hash: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> WindowRuns:
        return cls(*(table[name].to_numpy() for name in cls._fields))

    def take(self, rows: np.ndarray) -> WindowRuns:
        return WindowRuns(*(column[rows] for column in self))

    def to_arrow(self, **extra_columns: np.ndarray) -> pa.RecordBatch:
        downcast = {
            name: column.astype(np.int32)
            for name, column in self._asdict().items()
            if name not in DOC_KEY
        }
        return pa.record_batch({**self._asdict(), **downcast, **extra_columns})

    def joined(self, window: int) -> WindowRuns:
        """Merge into the fewest runs that cover the same bytes, grouped by document and sorted by start."""
        runs = self.take(np.argsort(sequence_hashes([self.id, self.text_hash])))
        doc_offsets = np.cumsum(run_start_mask(runs.id, runs.text_hash)) << 32
        runs = runs.take(np.argsort(doc_offsets + runs.start))
        starts = doc_offsets + runs.start
        max_ends = np.maximum.accumulate(starts + runs.windows - 1)
        first_rows = np.flatnonzero(
            starts > np.concatenate([[0], max_ends[:-1]]) + window
        )
        return runs.take(first_rows)._replace(
            windows=np.maximum.reduceat(max_ends, first_rows) - starts[first_rows] + 1
        )


def classify_fragments(
    chunks: DataFrame, window: int, anchor_bytes: int, max_per_anchor: int
) -> DataFrame:
    """Return the fragments whose anchor is not unique, as runs with ``kind``, ``anchor`` and ``anchor_at``.

    ``chunks`` holds a document key and the document's bytes ``text`` from offset ``start``. Identical
    fragments are detected by 128 bits of hash, and all but the first are marked ``COPY``; large groups are
    mostly deduplicated map-side. An anchor is hot (``CROWDED``) if it has more than ``max_per_anchor``
    distinct fragments. Fragments of anchors predicted to be hot are partitioned by content instead, to avoid skew.
    """
    n_windows, hot_anchors = _sample_hot_anchors(
        chunks, window, anchor_bytes, max_per_anchor
    )
    n_fragments = 2 * n_windows / (window - anchor_bytes + 2)
    router = ShardRouter.of(chunks, n_fragments, columns=8)

    def pack_runs(
        runs: WindowRuns, shard_hash: np.ndarray, *extra_columns: np.ndarray
    ) -> pa.RecordBatch:
        columns = [*runs, *extra_columns]
        return router.pack(columns, shard_hash.view(np.uint64) % router.count)

    def shard_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(
            _iter_fragments(batches, window, anchor_bytes), PACKED_BYTES
        ):
            runs = WindowRuns.of(block)
            anchor, content, anchor_at = (
                block[name].to_numpy() for name in ("anchor", "content", "anchor_at")
            )
            originals, duplicates = _find_originals_and_duplicates(
                runs, anchor, content
            )
            originals = np.sort(originals)
            duplicates = runs.take(duplicates).joined(window)
            shard_key = np.where(_isin_sorted(anchor, hot_anchors), content, anchor)[
                originals
            ]
            kind = np.full(len(originals), SHARED)
            yield pack_runs(
                runs.take(originals),
                shard_key,
                kind,
                anchor[originals],
                anchor_at[originals],
                content[originals],
            )
            yield pack_runs(duplicates, sequence_hashes(duplicates))

    def classify_and_shard_by_document(
        _: int, packets: list[bytes]
    ) -> Iterator[pa.RecordBatch]:
        runs, kind, anchor, anchor_at, content = _unpack_runs(packets, 4)
        rows = np.flatnonzero(kind != COPY)
        originals, duplicates = (
            rows[idx]
            for idx in _find_originals_and_duplicates(
                runs.take(rows), anchor[rows], content[rows]
            )
        )
        _, group, sizes = np.unique(
            anchor[originals], return_inverse=True, return_counts=True
        )
        is_hot = (sizes[group] > max_per_anchor) | _isin_sorted(
            anchor[originals], hot_anchors
        )
        kind[originals[is_hot]] = CROWDED
        rows = originals[is_hot | (sizes[group] > 1)]
        candidates = runs.take(rows)
        duplicates = runs.take(
            np.sort(np.append(duplicates, np.flatnonzero(kind == COPY)))
        )
        yield pack_runs(
            candidates,
            sequence_hashes(candidates[:2]),
            kind[rows],
            anchor[rows],
            anchor_at[rows],
        )
        yield pack_runs(duplicates, sequence_hashes(duplicates[:2]))

    def unpack_to_rows(_: int, packets: list[bytes]) -> Iterator[pa.RecordBatch]:
        runs, kind, anchor, anchor_at = _unpack_runs(packets, 3)
        is_original = kind != COPY
        duplicates = runs.take(kind == COPY).joined(window)
        yield runs.take(is_original).to_arrow(
            kind=kind[is_original],
            anchor=anchor[is_original],
            anchor_at=anchor_at[is_original],
        )
        zeros = np.zeros(len(duplicates.id), np.int64)
        yield duplicates.to_arrow(kind=zeros + COPY, anchor=zeros, anchor_at=zeros)

    classified = router.reduce(
        chunks.mapInArrow(shard_by_anchor, PACKET_FIELDS),
        classify_and_shard_by_document,
        PACKET_FIELDS,
    )
    return materialize(
        router.reduce(
            classified,
            unpack_to_rows,
            f"{RUN_FIELDS}, kind long, anchor long, anchor_at long",
        )
    )


def _sample_hot_anchors(
    chunks: DataFrame, window: int, anchor_bytes: int, max_per_anchor: int
) -> tuple[int, np.ndarray]:
    """Return the total window count and the anchors that are hot in a sample, capped at the broadcast row limit."""

    def extract_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.select(["anchor", "content"])
            for batch in _iter_fragments(batches, window, anchor_bytes)
        )

    metrics = Observation()
    window_count = F.greatest(F.length("text") - (window - 1), F.lit(0))
    observed = chunks.observe(metrics, F.sum(window_count).alias("windows"))
    sample = observed.filter(F.pmod(F.xxhash64(*DOC_KEY), SAMPLE_INTERVAL) == 0)
    fragments = materialize(
        sample.mapInArrow(extract_fragments, "anchor long, content long")
    )
    counts = fragments.distinct().groupBy("anchor").count()
    hot_anchors = counts.filter(
        F.col("count") > max(1, 2 * max_per_anchor / SAMPLE_INTERVAL)
    )
    top_anchors = hot_anchors.orderBy(F.desc("count"), "anchor").limit(
        Limits.of(chunks).broadcast_rows
    )
    return metrics.get["windows"] or 0, np.sort(
        top_anchors.toArrow()["anchor"].to_numpy()
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _unpack_runs(packets: list[bytes], n_extra_columns: int) -> tuple:
    key_id, text_hash, start, windows, *extra = unpack_packets(
        packets, len(WindowRuns._fields) + n_extra_columns
    )
    return WindowRuns(key_id, text_hash, start, windows), *extra


def _find_originals_and_duplicates(
    runs: WindowRuns, anchor: np.ndarray, content: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each distinct fragment's first occurrence, and of its duplicates at other positions."""
    order = np.argsort(content)
    is_run_start = run_start_mask(content[order])
    is_unique = is_run_start & np.append(is_run_start[1:], True)
    rows = order[~is_unique]
    sort_keys = pa.table(
        [column[rows] for column in (content, anchor, *runs[:3])], [*"abcde"]
    )
    rows = rows[
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        ).to_numpy()
    ]
    is_first = run_start_mask(content[rows], anchor[rows])
    return (
        np.append(order[is_unique], rows[is_first]),
        rows[~is_first & run_start_mask(*runs.take(rows)[:3])],
    )


def _iter_fragments(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments of all text chunks. Very long texts are processed in overlapping slices."""
    for block, texts in iter_text_blocks(batches, SPLIT_BLOCK_BYTES):
        for offset in range(0, len(texts.data) - window + 1, SPLIT_BLOCK_BYTES):
            text_slice = TextBlock(
                texts.data[offset : offset + SPLIT_BLOCK_BYTES + window - 1],
                texts.offsets - offset,
            )
            yield _split_into_fragments(block, text_slice, window, anchor_bytes)


def _split_into_fragments(
    block: pa.RecordBatch, texts: TextBlock, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    data, offsets = texts.data, texts.offsets
    segments = (
        data[pos : pos + SEGMENT_BYTES + window - 1]
        for pos in range(0, len(data) - window + 1, SEGMENT_BYTES)
    )
    positions = np.concatenate(
        [
            _minimizer_positions(segment, window, anchor_bytes) + i * SEGMENT_BYTES
            for i, segment in enumerate(segments)
        ]
    )
    is_start = run_start_mask(positions)
    boundaries = np.concatenate([offsets, offsets - window + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(positions))]] = True
    starts = np.flatnonzero(is_start)
    sizes, text_idx = (
        np.diff(starts, append=len(positions)),
        np.searchsorted(offsets, starts, "right") - 1,
    )
    in_bounds = starts + window <= offsets[text_idx + 1]
    starts, sizes, text_idx = starts[in_bounds], sizes[in_bounds], text_idx[in_bounds]
    anchor_starts = positions[starts].astype(np.int64)
    key_id, text_hash, chunk_start = (
        block[name].to_numpy()[text_idx] for name in (*DOC_KEY, "start")
    )
    return WindowRuns(
        key_id, text_hash, chunk_start + starts - offsets[text_idx], sizes
    ).to_arrow(
        anchor=range_hashes(data, anchor_starts, anchor_starts + anchor_bytes).view(
            np.int64
        ),
        anchor_at=anchor_starts - starts,
        # Invert the bytes so this hash is independent of the anchor hash when both cover the same range.
        content=range_hashes(~data, starts, starts + sizes + window - 1).view(np.int64),
    )


def _minimizer_positions(
    data: np.ndarray, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return, for each sliding window, the start of its lowest-hash substring. Ties go to the leftmost."""
    hashes = data.astype(np.uint32) * (P1 >> 32)
    width = 1
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        hashes = ((hashes[:-step] ^ (hashes[:-step] >> 15)) + hashes[step:]) * (
            P2 >> 32
        )
        width += step
    minima = (hashes.astype(np.uint64) << 32) | np.arange(len(hashes), dtype=np.uint64)
    while width < window:
        step = min(width - anchor_bytes + 1, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima.astype(np.uint32)
