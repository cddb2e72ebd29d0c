"""Near-duplicate detection by Jaccard similarity of word shingles, using HyperMinHash sketches.

Text is split into words on ASCII whitespace, and A-Z is lowercased. A text's shingle set holds its distinct
shingles, identified by 64-bit hashes; a text shorter than one shingle uses its whole word sequence instead. A text
with no words, including null, has an empty set and matches nothing.

A single scan sketches every text (``hyperminhash``). Texts with identical sets are then deduplicated, and only those
in a candidate pair are read again to verify their similarity (``set_links``).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint
from ballspark.llm.copies import select_representative_rows, with_representatives
from ballspark.llm.delivery import join_findings
from ballspark.llm.documents import DOC_KEY, doc_id_from_key, key_columns
from ballspark.llm.hyperminhash import ShingleSets, SimilarityConfig, Sketches
from ballspark.llm.set_links import build_similarity_edges
from ballspark.llm.storage import materialize
from ballspark.llm.texts import TextBlock, map_texts, iter_text_blocks

CHECKSUM_COLUMNS = ["high", "low"]


def find_similar_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, miss: float = 1e-6
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Two texts share an edge if their Jaccard similarity is at least ``threshold``. There are no false positives. An edge
    exactly at the threshold is missed with a probability of about twice ``miss``, and a stronger one far less often.

    Texts are never truncated. Duplicate rows each produce an output row, a group whose ids are all null has a null
    ``component_id``, other columns are dropped, and empty input returns no rows.
    """
    grouped = _assign_representatives(
        docs, shingle_words, SimilarityConfig(threshold, miss)
    )
    return grouped.select(
        doc_id_from_key().alias("doc_id"),
        "n_shingles",
        doc_id_from_key("leader").alias("component_id"),
    )


def drop_similar(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, miss: float = 1e-6
) -> DataFrame:
    """Keep exactly one row per ``find_similar_groups`` group: the one with the lowest id, with all its columns."""
    return select_representative_rows(
        docs,
        _assign_representatives(docs, shingle_words, SimilarityConfig(threshold, miss)),
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, config: SimilarityConfig
) -> DataFrame:
    require_integer("shingle_words", shingle_words, 1)
    docs = docs.select("doc_id", "text")

    def compute_sketches(texts: TextBlock) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, shingle_words)
        fields = [
            *shingle_sets.checksums(),
            shingle_sets.sizes,
            Sketches.of(shingle_sets).to_arrow(),
        ]
        return pa.StructArray.from_arrays(
            fields, [*CHECKSUM_COLUMNS, "n_shingles", "sketch"]
        )

    def compute_shingles(texts: pa.Array, _: pa.StructArray) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                ShingleSets.of(text_block, shingle_words).to_arrow()
                for _, text_block in blocks
            ]
        )

    def fetch_shingles(candidates: DataFrame) -> DataFrame:
        matched = join_findings(
            docs, candidates.select("first.*", "*"), "found", compute_shingles
        ).filter(F.col("found").isNotNull())
        return matched.select("found.*").withColumnRenamed("rewritten", "shingles")

    sketch_column = map_texts(
        compute_sketches, "high long, low long, n_shingles long, sketch binary"
    ).alias("set")
    sketched_docs = checkpoint(
        docs.select(*key_columns(), sketch_column).select(*DOC_KEY, "set.*")
    )
    grouped_by_set = sketched_docs.filter("n_shingles > 0").groupBy(
        *CHECKSUM_COLUMNS, "n_shingles", "sketch"
    )
    distinct_sets = grouped_by_set.agg(
        F.min(F.struct(*DOC_KEY)).alias("first"), F.count("*").alias("copies")
    )
    distinct_sets = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    edges = build_similarity_edges(
        distinct_sets.drop(*CHECKSUM_COLUMNS, "copies"), fetch_shingles, config
    )
    return with_representatives(
        sketched_docs.drop("sketch"), distinct_sets, CHECKSUM_COLUMNS, edges
    )
