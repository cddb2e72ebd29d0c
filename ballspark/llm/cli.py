"""Command-line interface for text processing jobs: ``python -m ballspark.llm JOB INPUT OUTPUT [options]``.

Unless a job specifies otherwise, the input is a Parquet table with ``doc_id`` and ``text`` columns. Any other
columns are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence

from ballspark.checkpoints import checkpoint
from ballspark.commands import at_least, build_job_parser, run_job
from ballspark.llm import (
    chat_layouts,
    chat_repair,
    chat_template,
    decontamination,
    language_model,
    line_dedup,
    minhash,
    quality_rules,
    simhash,
    substring_dedup,
    tokenization,
    whitening,
)
from ballspark.llm.quality_classifier import train_quality_classifier
from ballspark.llm.toxicity import train_toxicity_classifier
from ballspark.llm.training import classify
from ballspark.sources.outputs import publish_snapshot

OPTIONS = {
    "order": {"type": at_least(1), "help": "words in the longest n-grams"},
    "model": {"help": "output folder of the job that trained the model"},
    "labels": {
        "help": "Parquet table with doc_id and the label column, quality or toxic"
    },
    "max_rows": {
        "type": at_least(2),
        "help": "most labelled documents that the classifier is fitted on",
    },
    "shingle_words": {"type": at_least(1), "help": "words in a shingle"},
    "max_distance": {
        "type": at_least(0),
        "help": "most bits in which linked fingerprints differ",
    },
    "window": {
        "type": at_least(1),
        "help": "bytes in the shortest repeat that is removed",
    },
    "min_documents": {
        "type": at_least(1),
        "help": "documents that have to share a line for it to go",
    },
    "drop_first": {
        "action": "store_true",
        "help": "drop the first occurrence of such a line too",
    },
    "benchmark": {"help": "Parquet table with item_id and text"},
    "threshold": {
        "type": at_least(0, float),
        "help": "least share of common shingles that counts as a match",
    },
    "components": {"type": at_least(1), "help": "most principal components to keep"},
    "column": {"help": "the column that holds the vectors"},
    "scale": {
        "type": at_least(1),
        "help": "grid steps per unit, to which entries are rounded down",
    },
    "fence": {
        "type": at_least(0, float),
        "help": "interquartile ranges from a quartile to its limit",
    },
    "tokenizer": {
        "help": "SentencePiece model file; by default the standard one under TOKENIZER_DIR"
    },
}


def train_language_model(spark, source, output, order=3):
    """Train a Kneser-Ney language model on the documents."""
    language_model.train_language_model(spark.read.parquet(source), order, output)


def score_perplexity(spark, source, output, model):
    """Add each document's probability and perplexity under a saved language model."""
    loaded_model = language_model.LanguageModel.load(spark, model)
    publish_snapshot(
        language_model.score_documents(spark.read.parquet(source), loaded_model),
        f"{output}/documents",
    )


def score_quality(spark, source, output, labels, max_rows=6000):
    """Train the neural quality classifier on the labelled documents, then score all documents."""
    docs = spark.read.parquet(source)
    classifier = train_quality_classifier(
        docs, spark.read.parquet(labels), max_rows=max_rows
    )
    publish_snapshot(classify(docs, classifier), f"{output}/documents")


def score_toxicity(spark, source, output, labels, max_rows=6000):
    """Train the two-dictionary toxicity classifier on the labelled documents, then score all documents."""
    docs = spark.read.parquet(source)
    classifier = train_toxicity_classifier(
        docs, spark.read.parquet(labels), max_rows=max_rows
    )
    publish_snapshot(classify(docs, classifier), f"{output}/documents")


def apply_quality_rules(spark, source, output, fence=4.0):
    """Filter out documents that are outliers for their lang and source."""
    publish_snapshot(
        quality_rules.filter_documents(spark.read.parquet(source), fence=fence),
        f"{output}/documents",
    )


def dedup_documents(spark, source, output, shingle_words=3, max_distance=3):
    """Deduplicate with SimHash, keeping one document per cluster of near-duplicates."""
    deduplicated = simhash.drop_near_duplicates(
        spark.read.parquet(source), shingle_words, max_distance
    )
    publish_snapshot(deduplicated, f"{output}/documents")


def dedup_similar(spark, source, output, shingle_words=5, threshold=0.8):
    """Deduplicate by Jaccard similarity of shingles, keeping one document per cluster."""
    publish_snapshot(
        minhash.drop_similar(spark.read.parquet(source), shingle_words, threshold),
        f"{output}/documents",
    )


def dedup_lines(spark, source, output, min_documents=2, drop_first=False):
    """Remove lines that are duplicated across documents."""
    cleaned = line_dedup.drop_common_lines(
        spark.read.parquet(source), min_documents, keep_first=not drop_first
    )
    publish_snapshot(cleaned, f"{output}/documents")


def dedup_substrings(spark, source, output, window=100):
    """Remove repeat occurrences of long byte sequences and write the remainder to the binary column 'kept'."""
    publish_snapshot(
        substring_dedup.remove_duplicate_spans(spark.read.parquet(source), window).drop(
            "text"
        ),
        f"{output}/documents",
    )


def decontaminate(spark, source, output, benchmark, shingle_words=5, threshold=0.8):
    """Drop documents that contain a benchmark item."""
    docs = spark.read.parquet(source)
    items = spark.read.parquet(benchmark)
    publish_snapshot(
        decontamination.drop_contaminated(docs, items, shingle_words, threshold),
        f"{output}/documents",
    )


def encode(spark, source, output, tokenizer=None):
    """Tokenize documents, replacing the text column with token ids."""
    encoded = tokenization.encode_documents(
        spark.read.parquet(source), tokenization.load_tokenizer(tokenizer)
    )
    publish_snapshot(encoded.drop("text"), f"{output}/tokens")


def decode(spark, source, output, tokenizer=None):
    """Replace the token_ids column with the decoded text."""
    decoded = tokenization.decode_documents(
        spark.read.parquet(source), tokenization.load_tokenizer(tokenizer)
    )
    publish_snapshot(decoded.drop("token_ids"), f"{output}/documents")


def format_chats(spark, source, output):
    """Format JSON Lines chats as training text; quarantine unrecognized records and profile their schemas."""
    chats = checkpoint(
        chat_layouts.normalize_turns(spark.read.text(source).toDF("record"))
    )
    formatted = chat_template.format_turns(chats.filter("layout IS NOT NULL"))
    publish_snapshot(
        formatted.select("layout", "formatted", "loss_spans"), f"{output}/chats"
    )
    quarantined = publish_snapshot(
        chats.filter("layout IS NULL").select("record"), f"{output}/quarantine"
    )
    publish_snapshot(
        chat_layouts.profile_schemas(quarantined), f"{output}/unknown_schemas"
    )


def repair_chats(spark, source, output):
    """Repair (conv_id, turn, role, text) rows into valid conversations and report the edits."""
    parts = publish_snapshot(
        chat_repair.repair_conversations(spark.read.parquet(source)), f"{output}/chats"
    )
    publish_snapshot(chat_repair.build_repair_reports(parts), f"{output}/reports")


def whiten_embeddings(
    spark, source, output, components, column="embedding", scale=1024
):
    """Add the whitened principal components of each valid vector in a table."""
    vectors = spark.read.parquet(source)
    model = whitening.fit_whitening(
        vectors, components, column, grid=whitening.QuantizationGrid(scale)
    )
    publish_snapshot(whitening.whiten(vectors, model, column), f"{output}/vectors")


JOBS = (
    train_language_model,
    score_perplexity,
    score_quality,
    score_toxicity,
    apply_quality_rules,
    dedup_documents,
    dedup_similar,
    dedup_lines,
    dedup_substrings,
    decontaminate,
    encode,
    decode,
    format_chats,
    repair_chats,
    whiten_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    run_job(
        build_job_parser(
            "ballspark.llm", "Training data for language models.", JOBS, OPTIONS
        ),
        argv,
    )
