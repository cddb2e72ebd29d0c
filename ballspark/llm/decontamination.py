"""Detect benchmark contamination in documents using only DataFrame functions.

An item's *containment* in a document is the fraction of its distinct word shingles that also occur in the
document. Unlike Jaccard similarity, it does not decrease as the document gets longer.

Items are bucketed by size into powers of two. Each item gets a MinHash sketch (its lowest-hash shingles) whose
length is tuned per bucket to exceed the number of shingles that the bucket's largest item may be missing in a
match. Every document shingle is checked against these sketches. A document that contains an item is therefore
guaranteed a known minimum number of sketch hits, so there are no false negatives. Candidates are then verified
against the actual shingles.

Words are lowercased runs of letters, marks and digits, so formatting and punctuation are ignored. In scripts
written without spaces, such as Chinese, each character is a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint
from ballspark.functions.columns import array_literal, evaluate_once
from ballspark.limits import Limits
from ballspark.llm.documents import (
    DOC_KEY,
    join_as_struct,
    doc_id_from_key,
    key_columns,
    materialize_and_check_broadcast,
    unique_column_name,
)
from ballspark.llm.storage import materialize
from ballspark.operators.partitioning import group_sizes, lookup_join, skewed_join

# Scripts written without spaces between words.
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
UNSPACED_CHARS = "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS)
WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Unicode script lookups are slow. These scripts all start at or above U+0E00, so most characters skip the lookup.
WORD_PATTERN = rf"[{WORD_CHARS}&&[\x00-\u0DFF[^{UNSPACED_CHARS}]]]+|[{WORD_CHARS}]"

# Sketch hits guaranteed for a true match. Greater than one so a single coincidental shingle is not a candidate.
GUARANTEED_HITS = 3
# Shingles found in more items than this (e.g. a shared instruction) are only added to a sketch as a last resort.
COMMON_ITEM_THRESHOLD = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    min_item_words: int = 1,
) -> DataFrame:
    """Return the ``(doc_id, item_id)`` pairs with a ``containment`` of at least ``threshold``.

    ``n_shingles`` is the item's shingle count and ``n_shared`` is the number found in the document. Items shorter
    than a shingle, even single words, are matched as one phrase. Items with null text or no words never match; raise
    ``min_item_words`` to exclude other short items. Texts are searched in full regardless of length, and null text
    is treated as empty. Duplicate rows in either table produce a single pair, null ids are preserved, extra columns
    are dropped, and empty input returns no rows.
    """
    matches = _find_matches(docs, benchmark, shingle_words, threshold, min_item_words)
    containment = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    return matches.select(
        doc_id_from_key().alias("doc_id"),
        "item_id",
        "n_shingles",
        "n_shared",
        containment,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    min_item_words: int = 1,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` matches to an item, preserving all columns.

    If there are too many contaminated documents to broadcast, only rows that pass a Bloom filter of the
    contaminated ids are shuffled for the anti join.
    """
    matches = _find_matches(docs, benchmark, shingle_words, threshold, min_item_words)
    contaminated, can_broadcast = materialize_and_check_broadcast(
        matches.select(*DOC_KEY).distinct()
    )
    if can_broadcast:
        return join_as_struct(
            docs, F.broadcast(contaminated), unique_column_name(docs), "anti"
        )
    id_hash = F.xxhash64(key_columns()[0])
    contaminated_hashes = contaminated.select(F.xxhash64("id"))
    false_positives = join_as_struct(
        _apply_bloom_filter(docs, id_hash, contaminated_hashes),
        contaminated.hint("merge"),
        unique_column_name(docs),
        "anti",
    )
    return _apply_bloom_filter(docs, id_hash, contaminated_hashes, "anti").union(
        false_positives
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    min_item_words: int,
) -> DataFrame:
    require_integer("shingle_words", shingle_words, 1)
    require_integer("min_item_words", min_item_words, 1)
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold!r}")
    docs = docs.select("doc_id", "text")
    tokenized_items = benchmark.select(
        "item_id", _tokenize_words().alias("words")
    ).filter(F.size("words") >= min_item_words)
    tokenized_items = checkpoint(
        tokenized_items.distinct().withColumn("item", F.xxhash64("words"))
    )
    items = checkpoint(
        _prepare_items(
            tokenized_items.drop("item_id").distinct(), shingle_words, threshold
        )
    )
    widths = [width for (width,) in items.select("width").distinct().collect()] or [
        shingle_words
    ]

    candidates = materialize(
        _find_candidates(docs, _build_item_sketches(items, threshold), widths)
    )
    return _join_item_metadata(
        materialize(_verify_candidates(docs, candidates, items, widths)),
        tokenized_items.drop("words"),
        "item",
    )


def _join_item_metadata(df: DataFrame, metadata: DataFrame, join_key: str) -> DataFrame:
    """Join materialized rows to benchmark metadata, avoiding skew from frequently matched items."""
    metadata, can_broadcast = materialize_and_check_broadcast(
        metadata, F.octet_length(F.to_json(F.struct("*")))
    )
    return (
        df.join(F.broadcast(metadata), join_key)
        if can_broadcast
        else skewed_join(df, metadata, group_sizes(df, [join_key]))
    )


def _tokenize_words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _shingle_starts(words_col: str, width: Column | int) -> Column:
    """Return the zero-based start index of each shingle, or null if the array is shorter than ``width``."""
    return F.when(
        F.size(words_col) >= width, F.sequence(F.lit(0), F.size(words_col) - width)
    )


def _shingles() -> Column:
    """Build shingles of ``width`` words from the ``words`` array column."""
    starts = _shingle_starts("words", F.col("width"))
    return F.transform(
        starts, lambda start: F.array_join(F.slice("words", start + 1, "width"), " ")
    )


def _min_shared_shingles(size: Column, threshold: float) -> Column:
    """Return how many of ``size`` shingles must match to reach the threshold, using exact decimal arithmetic."""
    return F.ceil(size.cast("int") * F.lit(threshold).cast("decimal(16, 15)")).cast(
        "int"
    )


def _prepare_items(
    tokenized_items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    items = tokenized_items.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle_words))
    )
    items = items.withColumn("shingles", F.array_distinct(_shingles())).withColumn(
        "n_shingles", F.size("shingles")
    )
    return items.withColumn(
        "needed", _min_shared_shingles(F.col("n_shingles"), threshold)
    )


def _build_item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``hash`` in each item's sketch, with ``sure_hits``, the minimum hits for a true match."""
    bucket_upper_bound = F.pow(2, F.ceil(F.log2("n_shingles"))).cast("int")
    sketch_length = F.least(
        bucket_upper_bound
        - _min_shared_shingles(bucket_upper_bound, threshold)
        + GUARANTEED_HITS,
        "n_shingles",
    )
    min_hits = sketch_length - (F.col("n_shingles") - F.col("needed"))
    hashes = F.transform(
        "shingles", lambda shingle: F.xxhash64(_word_hashes(F.split(shingle, " ")))
    )
    item_hashes = items.select(
        "item",
        "width",
        sketch_length.alias("length"),
        min_hits.alias("sure_hits"),
        F.explode(hashes),
    )
    item_hashes = item_hashes.withColumnRenamed("col", "hash")
    item_hashes = lookup_join(
        item_hashes,
        item_hashes.groupBy("hash")
        .count()
        .filter(F.col("count") > COMMON_ITEM_THRESHOLD),
        ["hash"],
        "left",
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.asc_nulls_first("count"), "hash")
    )
    sketches = item_hashes.withColumn("rank", rank).filter("rank <= length")
    return checkpoint(sketches.select("hash", "item", "width", "sure_hits"))


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the document/item pairs with at least ``sure_hits`` sketch hits."""
    hashed_docs = docs.select(
        *key_columns(), _word_hashes(_tokenize_words()).alias("words")
    )
    positions = hashed_docs.withColumn(
        "at", F.explode(_shingle_starts("words", min(widths)))
    )
    # xxhash64 skips nulls, so a shingle that extends past the end of the array just duplicates a shorter one.
    hashes = [
        F.xxhash64(*(F.get("words", F.col("at") + offset) for offset in range(width)))
        for width in widths
    ]
    shingles = positions.select(
        *DOC_KEY,
        (F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]).alias("hash"),
    )
    prefiltered = materialize(
        _apply_bloom_filter(shingles, F.col("hash"), sketches.select("hash")).distinct()
    )
    hits = _join_item_metadata(prefiltered, sketches, "hash")
    counts = hits.groupBy(*DOC_KEY, "item", "width", "sure_hits").count()
    return counts.filter("count >= sure_hits").select(*DOC_KEY, "item", "width")


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the candidates that share enough shingles by exact text match, with ``n_shingles`` and ``n_shared``.

    The join key is (document, shingle), so a document that contains an entire benchmark is read once rather than
    once per item, and neither such a document nor a widely quoted item causes skew. A Bloom filter selects the
    documents to re-read, so full texts are never shuffled, regardless of the number of candidates.
    """
    docs_by_width = docs.select(
        *key_columns(), "text", F.explode(array_literal(widths, "int")).alias("width")
    )
    candidate_hash = F.xxhash64("id", "width")
    candidate_docs = _apply_bloom_filter(
        docs_by_width, candidate_hash, candidates.select(candidate_hash)
    )
    candidate_docs = candidate_docs.select(
        *DOC_KEY, "width", evaluate_once(_tokenize_words()).alias("words")
    )
    exploded_shingle = F.explode("shingles").alias("shingle")
    shingle_hash = F.xxhash64("shingle")
    doc_shingles = candidate_docs.select(
        *DOC_KEY, F.explode(_shingles()).alias("shingle")
    )
    doc_shingles = _apply_bloom_filter(
        doc_shingles, shingle_hash, items.select(exploded_shingle).select(shingle_hash)
    ).distinct()
    item_shingles = _join_item_metadata(
        candidates, items.drop("words", "width"), "item"
    )
    item_shingles = item_shingles.select(
        *DOC_KEY, "item", "n_shingles", "needed", exploded_shingle
    )
    shared_shingles = item_shingles.join(
        doc_shingles.hint("merge"), [*DOC_KEY, "shingle"], "semi"
    )
    counts = shared_shingles.groupBy(*DOC_KEY, "item", "n_shingles", "needed").agg(
        F.count("*").cast("int").alias("n_shared")
    )
    return counts.filter("n_shared >= needed").drop("needed")


def _apply_bloom_filter(
    df: DataFrame, probe_hash: Column, build_hashes: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep rows whose ``probe_hash`` passes a Bloom filter of ``build_hashes``, or the rest if ``how`` is "anti".

    The filter is a table of at most ``broadcast_rows`` 64-bit words. Each hash sets three bits in a single word.
    """

    def get_slot(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 18), Limits.of(build_hashes).broadcast_rows)

    def get_bitmask(value: Column) -> Column:
        bit_positions = (
            F.shiftright(value, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        first, second, third = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    build_hash = F.col("hash")
    temp_col = unique_column_name(df)
    bloom_filter = (
        build_hashes.toDF("hash")
        .groupBy(get_slot(build_hash).alias("slot"))
        .agg(F.bit_or(get_bitmask(build_hash)).alias("word"))
    )
    might_contain = (get_slot(probe_hash) == F.col(temp_col)["slot"]) & (
        F.col(temp_col)["word"].bitwiseAND(get_bitmask(probe_hash))
        == get_bitmask(probe_hash)
    )
    return df.join(
        F.broadcast(bloom_filter.select(F.struct("*").alias(temp_col))),
        might_contain,
        how,
    )
