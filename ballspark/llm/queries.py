"""Predefined queries that run each operator with its production parameters on a folder of the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.checkpoints import checkpoint
from ballspark.functions.columns import array_literal
from ballspark.llm import (
    decontamination,
    language_model,
    line_dedup,
    minhash,
    quality_rules,
    simhash,
    stages,
    substring_dedup,
    toxicity,
    whitening,
)
from ballspark.llm.tables import in_fold, read_table
from ballspark.llm.texts import text_bytes
from ballspark.llm.training import classify


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram language model trained on six of the corpus's seven folds."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(7, 2))
    model = language_model.train_language_model(docs.filter("NOT held_out"), order=3)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = language_model.score_documents(docs, model)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, folder, "documents"), **stages.NEAR_DEDUP_PARAMS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, returning removal counts and a digest of the rest per document."""
    cleaned = substring_dedup.remove_duplicate_spans(
        read_table(spark, folder, "documents"), window=100
    )
    n_bytes = F.length(text_bytes()).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents, returning line counts and a digest of the rest per document."""
    docs = read_table(spark, folder, "documents")
    cleaned = line_dedup.drop_common_lines(
        docs, **stages.LINE_DEDUP_PARAMS, keep_first=False
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_bytes(), 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a network trained on two thirds of the labels."""
    scored = classify(
        read_table(spark, folder, "documents"), stages.fit_quality_model(spark, folder)
    )
    return scored.select(
        "doc_id",
        in_fold(*stages.QUALITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return stages.tokenize(spark, read_table(spark, folder, "documents"), folder)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using dictionaries trained on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = toxicity.train_toxicity_classifier(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return classify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    docs, benchmark = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        docs, benchmark, **stages.DECONTAMINATION_PARAMS
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules for its language and source."""
    evaluated = quality_rules.evaluate_documents(read_table(spark, folder, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each valid vector onto the first eight whitened components and include fit diagnostics.

    ``deviation`` is null where it overflows a long, which starts to happen at a few million vectors.
    """
    vectors = read_table(spark, folder, "embeddings")
    model = whitening.fit_whitening(
        vectors,
        components=8,
        grid=whitening.QuantizationGrid(scale=1024, offset=100_000),
    )
    whitened = checkpoint(whitening.whiten(vectors, model).drop("embedding"))
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long"),
        "whitened",
        F.get(array_literal(model.explained, "double"), F.col("at")).alias("explained"),
        F.lit(whitening.identity_error(whitened, model)).alias("identity_error"),
    )


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's three-word shingle count and its near-duplicate group at a Jaccard threshold of 0.85."""
    groups = minhash.find_similar_groups(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.85
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
