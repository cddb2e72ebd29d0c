"""Collect bounded training samples for text classifiers, and score documents with a trained classifier."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint
from ballspark.llm.texts import TextBlock, map_texts, text_bytes
from ballspark.operators.partitioning import create_local_table, union_all

LABELS = (0, 1)


class Classifier(Protocol):
    def probabilities(self, texts: TextBlock) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class TrainingSample:
    """Per label, the untruncated sampled texts in content-determined order, and the document count before sampling."""

    texts: tuple[list[bytes], list[bytes]]
    totals: tuple[int, int]

    @property
    def prior_log_odds(self) -> float:
        """The log odds of label 1 among all labelled documents, with add-one smoothing."""
        return float(np.log((self.totals[1] + 1) / (self.totals[0] + 1)))


@dataclass(frozen=True)
class PriorClassifier:
    """Fallback that predicts the class prior for every text, used when either class has no examples."""

    log_odds: float

    def probabilities(self, texts: TextBlock) -> np.ndarray:
        return np.full(len(texts), sigmoid(self.log_odds))


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Sample distinct texts by id hash, giving each label half of ``max_rows`` and half of ``max_bytes``.

    ``labels`` must contain ``doc_id`` and ``label_col``. Rows with a null id, no matching document or a label
    other than 0 or 1 are ignored, and an id with both labels counts as 1. The ids are sampled first, so the
    corpus texts are scanned once and never shuffled.
    """
    require_integer("max_rows", max_rows, 2)
    require_integer("max_bytes", max_bytes, 2)
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(*LABELS))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = checkpoint(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    sorted_by_hash = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    sampled_ids = union_all(
        sorted_by_hash.filter(F.col("label") == label).limit(max_rows // 2)
        for label in LABELS
    )
    examples = docs.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    examples = checkpoint(
        examples.select(
            F.xxhash64("text", "label").alias("draw"), "label", "text"
        ).distinct()
    )

    remaining_bytes = dict.fromkeys(LABELS, max_bytes // 2)
    selected_keys = []
    for sample_key, label, size in (
        examples.select("draw", "label", F.length("text"))
        .orderBy("draw")
        .take(max_rows)
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append((sample_key,))
    selected_keys_df = F.broadcast(
        create_local_table(docs.sparkSession, selected_keys, "draw long")
    )
    rows = (
        examples.join(selected_keys_df, "draw", "semi")
        .toArrow()
        .sort_by("draw")
        .to_pylist()
    )
    texts = tuple(
        [row["text"] for row in rows if row["label"] == label] for label in LABELS
    )
    return TrainingSample(texts, tuple(label_counts.get(label, 0) for label in LABELS))


def classify(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``score``, the probability that ``text`` has label 1, and ``predicted``, which is 1 if ``score >= 0.5``.

    The score depends only on the text, which is never truncated, and null texts are scored as empty. Duplicate
    rows get the same score, empty input returns no rows, and existing columns with the same names are overwritten.
    """
    score = map_texts(
        lambda texts: pa.array(classifier.probabilities(texts), pa.float64()), "double"
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
