"""Line-level deduplication: remove lines shared by many documents, such as menus and license notices.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and
position, so a very common line is spread over many tasks and each task can process its rows in
a streaming pass. The keep/drop decisions are returned as one compressed bitmap per document.

Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line
with leading and trailing ASCII whitespace stripped and A-Z lowercased.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.kernels.arrays import iter_blocks
from ballspark.llm.delivery import join_findings
from ballspark.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    select_keyed_texts,
    unique_column_name,
)
from ballspark.llm.storage import materialize
from ballspark.llm.texts import run_start_mask, iter_text_blocks

LINE_HASH_COLUMNS = ("high", "low")
LINE_FIELDS = f"high long, low long, {DOC_KEY_FIELDS}, line int, n_lines int"

BLOCK_BYTES = 4 << 20
MAX_CODE_POINT_BYTES = 4


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 1, keep_first: bool = True
) -> DataFrame:
    """Return the document key, ``n_dropped`` and the ``keep`` bitmap for each document with lines to drop.

    A line is dropped if its key has at least ``min_chars`` code points and occurs in at least ``min_documents``
    documents. With ``keep_first``, the first occurrence in the document with the lowest id is kept.
    ``keep`` is a zlib stream with one bit per line, most significant bit first.
    """
    require_integer("min_documents", min_documents, 1)
    require_integer("min_chars", min_chars, 0)
    # Materialize first; otherwise sampling the range boundaries would hash every line a second time.
    partitioned = materialize(_hash_lines(docs, min_chars)).repartitionByRange(
        *LINE_HASH_COLUMNS, *DOC_KEY
    )
    candidates = materialize(
        _find_lines_to_drop(partitioned, min_documents, keep_first, cut_ends=True)
    )
    # Each range partition leaves at most 2 * min_documents documents undecided, so no hot keys remain.
    undecided = (
        candidates.filter("undecided").drop("undecided").repartition(*LINE_HASH_COLUMNS)
    )
    dropped = candidates.filter("NOT undecided").union(
        _find_lines_to_drop(undecided, min_documents, keep_first, cut_ends=False)
    )
    dropped_by_doc = dropped.groupBy(*DOC_KEY, "n_lines").agg(
        F.collect_set("line").alias("lines")
    )
    bitmap = F.arrow_udf(_encode_bitmaps, "binary")("n_lines", "lines")
    return dropped_by_doc.select(
        *DOC_KEY, F.size("lines").cast("long").alias("n_dropped"), bitmap.alias("keep")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from each row's ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    A text with no dropped lines, including null, is unchanged; one with every line dropped becomes empty.
    Other columns pass through unless they share a name with a new column.
    """
    temp_column = unique_column_name(docs)
    findings = F.col(temp_column)
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    columns = {
        "text": F.coalesce(findings["rewritten"].cast("string"), "text"),
        "n_lines": F.coalesce(n_newlines, F.lit(0)).cast("long") + 1,
        "n_dropped": F.coalesce(findings["n_dropped"], F.lit(0)),
    }
    return (
        join_findings(docs, bitmaps, temp_column, _filter_lines)
        .withColumns(columns)
        .drop(temp_column)
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 2, min_chars: int = 1, keep_first: bool = True
) -> DataFrame:
    """Remove common lines by running ``build_keep_bitmaps`` followed by ``apply_bitmaps``.

    Texts and lines are never truncated. Duplicate rows count as one document and get the same result,
    and empty input returns no rows.
    """
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, min_chars, keep_first)
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the 128-bit hash and position of every line whose key has at least ``min_chars`` code points."""

    def meets_min_length(key: bytes) -> bool:
        return (
            len(key) >= MAX_CODE_POINT_BYTES * min_chars
            or len(key.decode(errors="replace")) >= min_chars
        )

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches, BLOCK_BYTES):
            lines_by_doc = [text.split(b"\n") for text in texts.lower()]
            keys = [line.strip() for lines in lines_by_doc for line in lines]
            line_counts = np.array([len(lines) for lines in lines_by_doc], np.int32)
            doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)
            hashes = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, keys)), np.int64
            )
            columns = {
                "high": hashes[0::2],
                "low": hashes[1::2],
                **{name: block[name].take(doc_indices) for name in DOC_KEY},
                "line": (
                    np.arange(len(keys))
                    - (np.cumsum(line_counts) - line_counts)[doc_indices]
                ).astype(np.int32),
                "n_lines": line_counts[doc_indices],
            }
            yield pa.record_batch(columns).filter(
                np.fromiter(map(meets_min_length, keys), bool)
            )

    return select_keyed_texts(docs).mapInArrow(hash_lines, LINE_FIELDS)


def _find_lines_to_drop(
    lines: DataFrame, min_documents: int, keep_first: bool, cut_ends: bool
) -> DataFrame:
    """Sort each partition and stream out the lines to drop, buffering at most ``min_documents`` documents.

    With ``cut_ends``, a partition's first and last keys may continue in adjacent partitions. Their first
    ``min_documents`` documents are then flagged as ``undecided``; in later ones the line is always dropped.
    """

    def classify_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, at_start_boundary = None, cut_ends
        for block in iter_blocks(batches):
            rows = block if buffered is None else pa.concat_tables([buffered, block])
            rows = rows.filter(
                _key_change_mask(rows, rows.column_names)
            ).combine_chunks()
            is_key_start = _key_change_mask(rows, LINE_HASH_COLUMNS)
            is_doc_start = is_key_start | _key_change_mask(rows, DOC_KEY)
            key_index = np.cumsum(is_key_start) - 1
            doc_rank = np.cumsum(is_doc_start)
            in_first_docs = doc_rank - doc_rank[is_key_start][key_index] < min_documents
            dropped = (np.bincount(key_index[is_doc_start]) >= min_documents)[
                key_index
            ] & ~(is_key_start & keep_first)
            pending = in_first_docs & (key_index == key_index[-1])
            undecided = in_first_docs & ~pending & (key_index == 0) & at_start_boundary
            yield from _with_undecided_flag(
                rows.filter(dropped & ~pending & ~undecided), undecided=False
            )
            yield from _with_undecided_flag(rows.filter(undecided), undecided=True)
            buffered = rows.filter(pending)
            buffered_dropped = dropped[pending]
            at_start_boundary = at_start_boundary and key_index[-1] == 0
        if buffered is not None:
            yield from _with_undecided_flag(
                buffered if cut_ends else buffered.filter(buffered_dropped),
                undecided=cut_ends,
            )

    sorted_lines = lines.sortWithinPartitions(*LINE_HASH_COLUMNS, *DOC_KEY, "line")
    return sorted_lines.mapInArrow(classify_lines, f"{LINE_FIELDS}, undecided boolean")


def _key_change_mask(rows: pa.Table, key_columns: Sequence[str]) -> np.ndarray:
    return run_start_mask(*(rows[name].to_numpy() for name in key_columns))


def _with_undecided_flag(rows: pa.Table, undecided: bool) -> list[pa.RecordBatch]:
    return rows.append_column(
        "undecided", pa.repeat(undecided, rows.num_rows)
    ).to_batches()


def _encode_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    def encode_bitmap(line_count: int, dropped_lines: list[int]) -> bytes:
        keep_mask = np.ones(line_count, bool)
        keep_mask[dropped_lines] = False
        return zlib.compress(np.packbits(keep_mask), 1)

    return pa.array(
        map(encode_bitmap, n_lines.to_pylist(), dropped.to_pylist()), pa.binary()
    )


def _filter_lines(texts: pa.Array, findings: pa.StructArray) -> pa.Array:
    def apply_bitmap(text: pa.Scalar, bitmap: bytes) -> bytes:
        keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return b"\n".join(compress(text.as_py().split(b"\n"), keep_mask.tolist()))

    return pa.array(
        map(apply_bitmap, texts, findings.field("keep").to_pylist()), pa.binary()
    )
