"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Texts are split into words on ASCII whitespace, and A to Z are lowercased. A text with fewer words
than the shingle size forms a single shingle. A text without words, including null, has a
fingerprint of zero and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint, checkpoint_with_count
from ballspark.llm.copies import select_representative_rows, with_representatives
from ballspark.llm.documents import DOC_KEY, doc_id_from_key, key_columns
from ballspark.llm.hamming import build_hamming_edges
from ballspark.llm.hashing import range_hashes
from ballspark.llm.texts import (
    SPACE,
    TextBlock,
    sizes_to_offsets,
    map_texts,
    concat_ranges,
)

# Above this distance, a Hamming ball of half the radius contains more than 600,000 variants.
MAX_HAMMING_DISTANCE = 6


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the SimHash of a text as a long. A bit is set if more than half of the shingles' XXH64 hashes set it."""
    require_integer("shingle_words", shingle_words, 1)
    return map_texts(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)),
        "long",
        text,
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Long texts are processed in chunks and
    never truncated. Duplicate rows are preserved, a group whose ids are all null has a null ``component_id``, other
    columns are dropped, and empty input returns no rows.
    """
    grouped = _assign_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        doc_id_from_key().alias("doc_id"),
        "fingerprint",
        doc_id_from_key("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_groups`` group: that with the lowest id."""
    return select_representative_rows(
        docs, _assign_representatives(docs, shingle_words, max_distance)
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and ``leader``, the lowest key in its group."""
    require_integer("max_distance", max_distance, 0)
    if max_distance > MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"max_distance must be at most {MAX_HAMMING_DISTANCE}, not {max_distance}"
        )
    rows = checkpoint(
        docs.select(
            *key_columns(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    by_fingerprint = rows.groupBy("fingerprint").agg(
        F.min(F.struct(*DOC_KEY)).alias("first"), F.count("*").alias("copies")
    )
    fingerprints, n_fingerprints = checkpoint_with_count(by_fingerprint)
    edges = build_hamming_edges(fingerprints, n_fingerprints, max_distance)
    return with_representatives(
        rows,
        fingerprints.withColumn("node", F.col("fingerprint")),
        ["fingerprint"],
        edges,
    )


def _compute_fingerprints(texts: TextBlock, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash. Bit votes are additive, so a long text is hashed in chunks to bound memory use."""
    chunks = _split_with_overlap(texts, shingle_words) if len(texts) == 1 else [texts]
    margins = sum(
        _bit_vote_margins(*_shingle_hashes(chunk, shingle_words)) for chunk in chunks
    )
    return np.packbits(margins > 0, axis=1).view(np.int64).ravel()


def _split_with_overlap(text: TextBlock, shingle_words: int) -> Iterator[TextBlock]:
    """Split a single text into overlapping chunks so that each shingle falls in exactly one chunk."""
    words, too_short = [], True
    for chunk in text.parts():
        words += chunk.data.tobytes().split()
        if len(words) >= shingle_words:
            yield TextBlock.of(pa.array([b" ".join(words)]))
            words = words[len(words) - shingle_words + 1 :]
            too_short = False
    if too_short:
        yield TextBlock.of(pa.array([b" ".join(words)]))


def _shingle_hashes(
    texts: TextBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle (its words joined by spaces) and the number of shingles per text."""
    starts, ends, n_words = texts.words()
    word_offsets = sizes_to_offsets(ends - starts + 1)
    is_word_byte = np.ones(word_offsets[-1], bool)
    is_word_byte[word_offsets[1:] - 1] = False
    normalized = np.full(word_offsets[-1], SPACE, np.uint8)
    normalized[is_word_byte] = texts.lower().data[texts.in_word()]

    width = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - width + 1, 0)
    first_word = concat_ranges(sizes_to_offsets(n_words)[:-1], counts)
    return (
        range_hashes(
            normalized,
            word_offsets[first_word],
            word_offsets[first_word + np.repeat(width, counts)] - 1,
        ),
        counts,
    )


def _bit_vote_margins(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the number of ones minus the number of zeros at each bit position, for each segment of ``counts`` hashes."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(votes) - counts[:, None]
