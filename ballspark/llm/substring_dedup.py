"""Exact substring deduplication using suffix indexes.

A *window* is a string of ``window`` bytes within one document. A byte is removed if it is covered by a
window that also occurs earlier, either in a document with a lower id or earlier in the same document.
Duplicates are detected in the original input, not in the text that remains after removal.

A single index over the whole corpus would need one cluster-wide pass per column of its longest text.
Documents are therefore split into short fragments such that equal windows fall in fragments with the same
anchor (see ``fragments``). Each task then builds the Burrows-Wheeler transform and the common prefixes of
its anchors' fragments, column by column (see ``bwt``), and derives the duplicates from them. Identical
fragments are indexed only once, and a fragment with a unique anchor needs no comparison.

A skewed anchor, with too many distinct fragments for one index, is split without losing matches: its
fragments are split again with the whole window as the anchor, leaving only single windows and their copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import new_scratch_dir
from ballspark.kernels.arrays import iter_key_aligned_blocks
from ballspark.limits import get_shuffle_partitions
from ballspark.llm.bwt import MAX_STRING_LENGTH, StringCollection, build_transforms
from ballspark.llm.delivery import join_findings
from ballspark.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    select_keyed_texts,
    unique_column_name,
)
from ballspark.llm.fragments import (
    COPY,
    CROWDED,
    RUN_FIELDS,
    SHARED,
    WindowRuns,
    classify_fragments,
)
from ballspark.llm.storage import materialize, working_folder
from ballspark.llm.texts import (
    TextBlock,
    block_bounds,
    sizes_to_offsets,
    run_start_mask,
    text_bytes,
)
from ballspark.operators.partitioning import union_all

COLLECTION_SYMBOLS = 1 << 16
ANCHOR_CODE_BYTES = 10


def find_duplicate_spans(
    docs: DataFrame, window: int = 100, anchor_fragments: int = 256
) -> DataFrame:
    """Return the key and ``spans``, the maximal ``(start, end)`` ranges, of each document with duplicated bytes.

    ``anchor_fragments`` is the maximum number of fragments per anchor in one index. It balances the
    load and does not affect the result.
    """
    require_integer("window", window, 1)
    require_integer("anchor_fragments", anchor_fragments, 2)
    if 2 * window >= MAX_STRING_LENGTH:
        raise ValueError(f"window must be below {MAX_STRING_LENGTH // 2}, not {window}")
    anchor_bytes = (window + 1) // 2
    kind = F.col("kind")
    full_texts = select_keyed_texts(docs).withColumn("start", F.lit(0))
    fragments = classify_fragments(full_texts, window, anchor_bytes, anchor_fragments)
    candidates = materialize(
        _with_fragment_text(docs, fragments.filter(kind != COPY), window)
    )
    duplicate_runs = [
        fragments.filter(kind == COPY),
        _find_duplicate_runs_by_anchor(
            candidates.filter(kind == SHARED), window, anchor_bytes
        ),
    ]
    if not (skewed := candidates.filter(kind == CROWDED)).isEmpty():
        duplicate_runs.append(
            classify_fragments(skewed, window, window, anchor_fragments).filter(
                kind == COPY
            )
        )
    return _spans(
        union_all(runs.select(*WindowRuns._fields) for runs in duplicate_runs), window
    )


def remove_duplicate_spans(
    docs: DataFrame, window: int = 100, anchor_fragments: int = 256
) -> DataFrame:
    """Add the removed ``spans`` and ``kept``, the concatenated remaining bytes, to every row of ``docs``.

    ``kept`` is binary, since a span may end inside a multi-byte character. A null text is treated as empty, a
    text shorter than a window is unchanged, and a very long text is fragmented in chunks. Duplicate rows count
    as one document and get the same result. Other columns pass through unless a new column has the same name,
    and empty input returns no rows.
    """
    findings_name = unique_column_name(docs)
    findings = F.col(findings_name)
    cleaned = join_findings(
        docs,
        find_duplicate_spans(docs, window, anchor_fragments),
        findings_name,
        _remove_spans,
    )
    columns = {
        "spans": F.coalesce(findings["spans"], F.array()),
        "kept": F.coalesce(findings["rewritten"], text_bytes()),
    }
    return cleaned.withColumns(columns).drop(findings_name)


def _with_fragment_text(
    docs: DataFrame, fragments: DataFrame, window: int
) -> DataFrame:
    """Add each fragment's ``text``, extracted from its document."""
    fragment_struct = F.struct("start", "windows", "kind", "anchor", "anchor_at")
    fragments_by_doc = fragments.groupBy(*DOC_KEY).agg(
        F.collect_list(fragment_struct).alias("parts")
    )
    joined = join_findings(docs.select("doc_id", "text"), fragments_by_doc, "found")
    exploded = joined.select("found.*", text_bytes().alias("text")).select(
        *DOC_KEY, "text", F.inline("parts")
    )
    return exploded.withColumn(
        "text", F.substring("text", F.col("start") + 1, F.col("windows") + (window - 1))
    )


def _find_duplicate_runs_by_anchor(
    fragments: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Find runs of windows that duplicate an earlier window in a fragment with the same anchor."""
    scratch_dir = new_scratch_dir(fragments.sparkSession, "suffix-index")
    if anchor_bytes > ANCHOR_CODE_BYTES:
        # Every window of a fragment contains the whole anchor, so replacing it with a short code saves iterations.
        anchor_code = F.substring(
            F.base64(F.unhex(F.lpad(F.hex("anchor"), 16, "0"))), 1, ANCHOR_CODE_BYTES
        ).cast("binary")
        anchor_offset = F.col("anchor_at").cast("int")
        prefix = F.substring("text", 1, anchor_offset)
        suffix = F.substring("text", anchor_offset + anchor_bytes + 1, window)
        fragments = fragments.withColumn("text", F.concat(prefix, anchor_code, suffix))
        window += ANCHOR_CODE_BYTES - anchor_bytes

    def index_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_key_aligned_blocks(batches, "anchor"):
            rows = block.filter(run_start_mask(*WindowRuns.of(block)))
            group_offsets = np.append(
                np.flatnonzero(run_start_mask(rows["anchor"].to_numpy())), rows.num_rows
            )
            bounds = block_bounds(
                TextBlock.of(rows["text"]).offsets[group_offsets], COLLECTION_SYMBOLS
            )
            collections = [
                StringCollection(
                    TextBlock.of(
                        rows["text"][group_offsets[first] : group_offsets[last]]
                    )
                )
                for first, last in bounds
            ]
            with working_folder(scratch_dir) as folder:
                indexed = zip(
                    collections, build_transforms(collections, folder), strict=True
                )
                is_duplicate = np.concatenate(
                    [
                        collection.repeated_windows(index, window)
                        for collection, index in indexed
                    ]
                )
            yield _filter_runs(WindowRuns.of(rows), is_duplicate).to_arrow()

    partitioned = fragments.select("anchor", *WindowRuns._fields, "text").repartition(
        get_shuffle_partitions(fragments), "anchor"
    )
    return partitioned.sortWithinPartitions("anchor", *DOC_KEY, "start").mapInArrow(
        index_fragments, RUN_FIELDS
    )


def _filter_runs(runs: WindowRuns, mask: np.ndarray) -> WindowRuns:
    """Return the segments of ``runs`` in which ``mask`` is true for every window."""
    offsets = sizes_to_offsets(runs.windows)
    is_start = run_start_mask(mask)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    starts, sizes = (
        starts[mask[starts]],
        np.diff(starts, append=len(mask))[mask[starts]],
    )
    run_indices = np.searchsorted(offsets, starts, "right") - 1
    return runs.take(run_indices)._replace(
        start=runs.start[run_indices] + starts - offsets[run_indices], windows=sizes
    )


def _spans(runs: DataFrame, window: int) -> DataFrame:
    """Merge each document's runs into maximal byte spans."""

    def merge_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_key_aligned_blocks(batches, "document"):
            merged = WindowRuns.of(block).joined(window)
            doc_starts = np.flatnonzero(run_start_mask(merged.id, merged.text_hash))
            ends = (merged.start + merged.windows + window - 1).astype(np.int32)
            flat_spans = pa.StructArray.from_arrays(
                [merged.start, ends], ["start", "end"]
            )
            spans = pa.ListArray.from_arrays(
                np.append(doc_starts, len(flat_spans)), flat_spans
            )
            yield merged.take(doc_starts).to_arrow(spans=spans).select(
                [*DOC_KEY, "spans"]
            )

    partitioned = (
        runs.repartition(*DOC_KEY)
        .withColumn("document", F.xxhash64(*DOC_KEY))
        .sortWithinPartitions("document")
    )
    return partitioned.mapInArrow(
        merge_spans, f"{DOC_KEY_FIELDS}, spans array<struct<start: int, end: int>>"
    )


def _remove_spans(texts: pa.Array, findings: pa.StructArray) -> pa.Array:
    spans = findings.field("spans")
    flat_spans = spans.flatten()
    starts = flat_spans.field("start").to_pylist()
    ends = flat_spans.field("end").to_pylist()
    offsets = sizes_to_offsets(spans.value_lengths().to_numpy()).tolist()

    def strip_spans(text: pa.Scalar, first: int, last: int) -> bytes:
        data = text.as_py()
        gaps = zip(
            [0, *ends[first:last]], [*starts[first:last], len(data)], strict=True
        )
        return b"".join(data[start:end] for start, end in gaps)

    return pa.array(map(strip_spans, texts, offsets[:-1], offsets[1:]), pa.binary())
