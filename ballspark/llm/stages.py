"""Pipeline stages from raw documents to token ids, with their production parameters.

Each stage takes a session, the current documents and the folder of the standard tables. All but the last
preserve the input columns, so they can be chained in any order. Every stage processes texts of any length
without truncation, treats a null text as empty, and returns no rows for empty input.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.checkpoints import new_scratch_dir
from ballspark.llm import decontamination, line_dedup, simhash, tokenization
from ballspark.llm.quality_classifier import train_quality_classifier
from ballspark.llm.storage import exists, write_file_atomically, qualify_path, read_file
from ballspark.llm.tables import in_fold, read_table
from ballspark.llm.training import Classifier, classify
from ballspark.sources.outputs import SnapshotTable
from ballspark.sources.tables import get_table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

QUALITY_HOLDOUT = (3, 1)
LINE_DEDUP_PARAMS = {"min_documents": 10, "min_chars": 1}
NEAR_DEDUP_PARAMS = {"shingle_words": 3, "max_distance": 3}
DECONTAMINATION_PARAMS = {"shingle_words": 5, "threshold": 0.8}


def fit_quality_model(spark: SparkSession, folder: str) -> Classifier:
    """Train the quality classifier on the folder's labelled documents, holding out one third."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    return train_quality_classifier(read_table(spark, folder, "documents"), labels)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the rows that the quality classifier accepts. Duplicate rows get the same prediction."""
    scored = classify(
        docs.select(F.struct("*").alias("row"), "text"),
        fit_quality_model(spark, folder),
    )
    return scored.filter("predicted = 1").select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that appear in at least ten documents, keeping the first occurrence of each.

    One intact copy of a heavily duplicated text therefore remains. A row that loses lines and has no words left is
    dropped; other blank or null texts are kept. Duplicate rows get the same result, and ``n_chars``, if present, is
    updated when the text changes.
    """
    wrapped = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(row["n_chars"]),
        )
    # Clear the text inside the struct to avoid carrying two copies of it.
    wrapped = wrapped.withColumn("row", F.col("row").withField("text", F.lit("")))
    cleaned = line_dedup.drop_common_lines(
        wrapped, **LINE_DEDUP_PARAMS, keep_first=True
    )
    is_emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    return cleaned.filter(~is_emptied).select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row per SimHash group: that with the lowest id, even if duplicated. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, **NEAR_DEDUP_PARAMS)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop rows that contain an item from the folder's benchmark. Empty texts are kept and rows are not deduplicated."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, folder, "benchmark"), **DECONTAMINATION_PARAMS
    )


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip`` for every row, including duplicates."""
    encoded = tokenization.encode_documents(
        docs.select("doc_id", "text"), tokenization.load_tokenizer()
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def run_stages(
    spark: SparkSession,
    folder: str,
    stages: Sequence[tuple[str, Stage]],
    output: str | None = None,
) -> DataFrame:
    """Apply named stages to the folder's documents. Each result is written as Parquet and read back by the next.

    Tables are written under ``output``, which defaults to a new folder in shared storage. Passing the ``output`` of
    an interrupted run resumes after its last completed stage. Raises ValueError if the input files, the production
    parameters or the stage names up to that point have changed.
    """
    output = qualify_path(spark, output) if output else new_scratch_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    lineage_hash = hashlib.sha256(_input_signature(spark, folder).encode())
    for name, stage in stages:
        lineage_hash.update(f"/{name}".encode())
        table = SnapshotTable(spark, f"{output}/{name}")
        hash_path = f"{output}/{name}/_recipe"
        if not table.versions():
            write_file_atomically(hash_path, [lineage_hash.hexdigest().encode()])
            table.write(stage(spark, docs, folder))
        elif not (
            exists(hash_path)
            and read_file(hash_path).decode() == lineage_hash.hexdigest()
        ):
            raise ValueError(
                f"{table.path} was made from other input, parameters or stages; choose a new output"
            )
        docs = table.read()
    return docs


def _input_signature(spark: SparkSession, folder: str) -> str:
    """Serialize the production parameters and a checksum of the input files' paths, sizes and modification times."""
    paths = get_table_path(folder, "{documents,labels,benchmark}")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    (checksum,) = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    parameters = [
        QUALITY_HOLDOUT,
        LINE_DEDUP_PARAMS,
        NEAR_DEDUP_PARAMS,
        DECONTAMINATION_PARAMS,
        tokenization.DEFAULT_MODEL_FILE,
    ]
    return json.dumps([checksum, *parameters])
