"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for perplexity filters.

Training runs on Spark (``ngram_counts``) and writes sorted hash arrays to shared storage (``hash_arrays``).
Scoring needs no shuffle: workers memory-map the arrays, so all tasks on a machine share one copy and
the operating system caches only as much of it as fits in memory. If the storage is not mounted, the
model size is checked first and tasks then download the shards they need.

Text is split into words on ASCII whitespace, and A-Z is lowercased. Every text ends with an end-of-text
token that is scored like a word. A null text is treated as empty, so it consists of that token only.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import new_scratch_dir
from ballspark.llm.documents import with_struct_fields
from ballspark.llm.hash_arrays import ShardedHashTable
from ballspark.llm.hashing import sequence_hashes
from ballspark.llm.ngram_counts import (
    BOUNDARY,
    NUM_STATISTICS,
    NgramPartitioner,
    Tokens,
    count_ngrams,
    count_words,
    iter_token_blocks,
)
from ballspark.llm.storage import (
    exists,
    write_file_atomically,
    qualify_path,
    read_file,
    require_mappable,
)
from ballspark.llm.texts import sizes_to_offsets, segment_sums, text_bytes

SCORE_FIELDS = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)

# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Tokens are scored in blocks. The block size grows with the shard count so that each shard gets enough lookups.
SCORED_TOKENS = 1 << 19
MOST_SCORED_TOKENS = 1 << 21
TOKENS_PER_SHARD = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata. The hash arrays are stored under ``folder``, in subfolders prefixed with ``name``."""

    folder: str
    name: str
    vocabulary_size: int
    word_shards: int
    gram_shards: int
    slot_tokens: list[int]
    tallies: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a trained model from ``folder``."""
        folder = qualify_path(spark, folder)
        return cls(**json.loads(read_file(f"{folder}/model.json")) | {"folder": folder})

    @property
    def order(self) -> int:
        return len(self.tallies)

    @property
    def train_tokens(self) -> int:
        return sum(self.slot_tokens)

    def discounts(self, order: int) -> np.ndarray:
        """Return the Kneser-Ney discounts for n-grams of this order with counts of 0, 1, 2 and 3+."""
        n = self.tallies[order - 1]
        if all(n[1:4]):
            base_discount = n[1] / (n[1] + 2 * n[2])
            estimates = [
                count - (count + 1) * base_discount * n[count + 1] / n[count]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *DEFAULT_DISCOUNTS])


def train_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> LanguageModel:
    """Train a model on all n-grams in the ``text`` column of ``docs``. Duplicate rows are counted each time.

    The model is written to ``folder`` (by default a new directory in shared storage) and takes about seven
    bytes per distinct n-gram. A model trained on an empty DataFrame assigns probability 1 to every token.
    """
    require_integer("order", order, 1)
    spark, name = docs.sparkSession, uuid.uuid4().hex
    folder = (
        qualify_path(spark, folder)
        if folder
        else new_scratch_dir(spark, "language-model")
    )
    if exists(f"{folder}/model.json"):
        raise FileExistsError(f"{folder} already holds a model")
    texts = docs.select(text_bytes().alias("text"))
    vocabulary_folder, *ngram_folders = _array_folders(folder, name, order)
    word_shards, vocabulary_size, slot_tokens = count_words(texts, vocabulary_folder)
    require_mappable(spark, [vocabulary_folder])
    gram_shards, tallies = count_ngrams(
        texts, ngram_folders, vocabulary_folder, word_shards, slot_tokens
    )
    model = LanguageModel(
        folder, name, vocabulary_size, word_shards, gram_shards, slot_tokens, tallies
    )
    write_file_atomically(f"{folder}/model.json", [json.dumps(asdict(model)).encode()])
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add likelihood scores for each row's ``text``, replacing any existing columns with the same names.

    ``score`` is the model's log10 probability and ``perplexity`` is 10 ** (-score / n_tokens). ``n_known``
    counts the tokens seen in training. ``base_score`` is a baseline: the log10 probability under a unigram
    model with add-one smoothing. Very long texts are scored in chunks, without truncation. Duplicate rows
    are preserved, and empty input returns no rows.
    """
    folders = _array_folders(model.folder, model.name, model.order)
    require_mappable(docs.sparkSession, folders)
    block_tokens = min(
        max(SCORED_TOKENS, TOKENS_PER_SHARD * model.gram_shards), MOST_SCORED_TOKENS
    )

    @F.arrow_udf(SCORE_FIELDS)
    def score_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model, folders)
        for column in columns:
            blocks = iter_token_blocks(
                [pa.record_batch({"text": column})], block_tokens
            )
            yield pa.concat_arrays(
                [scorer.score(tokens, block_tokens) for tokens in blocks]
            )

    return with_struct_fields(docs, score_texts.asNondeterministic()(text_bytes()))


def _array_folders(folder: str, name: str, order: int) -> list[str]:
    return [
        f"{folder}/{name}-words",
        *(f"{folder}/{name}-{size}-grams" for size in range(1, order + 1)),
    ]


class _Scorer:
    """Scores tokens against a model whose arrays are memory-mapped for the lifetime of one task."""

    def __init__(self, model: LanguageModel, paths: list[str]):
        self.model = model
        self.placement = NgramPartitioner.of(model.gram_shards, model.slot_tokens)
        self.words = ShardedHashTable(paths[0], 2)
        self.grams = [
            *(ShardedHashTable(path, NUM_STATISTICS) for path in paths[1:-1]),
            ShardedHashTable(paths[-1], 1),
        ]

    def score(self, tokens: Tokens, chunk_size: int) -> pa.Array:
        offsets = sizes_to_offsets(tokens.sizes)
        chunks = tokens.stretches(chunk_size, self.model.order - 1)
        is_known, base_scores, model_scores = map(
            np.concatenate, zip(*starmap(self._by_token, chunks), strict=True)
        )
        score = segment_sums(model_scores, offsets, np.float64)
        fields = {
            "n_tokens": tokens.sizes,
            "n_known": segment_sums(is_known, offsets),
            "base_score": segment_sums(base_scores, offsets, np.float64),
            "score": score,
            "perplexity": 10 ** (-score / tokens.sizes),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _by_token(
        self, tokens: Tokens, target_slice: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the in-vocabulary flag and the unigram and model log10 probabilities of each token in ``target_slice``."""
        model = self.model
        word_ids, counts, word_indices = tokens.entries(self.words, model.word_shards)
        base_scores = np.log10(
            (counts + 1) / (model.train_tokens + model.vocabulary_size + 1)
        )
        model_scores = np.log10(
            self._probabilities(tokens, word_ids, word_indices)[target_slice]
        )
        return (
            (counts > 0).take(word_indices[target_slice]),
            base_scores.take(word_indices[target_slice]),
            model_scores,
        )

    def _probabilities(
        self, tokens: Tokens, word_ids: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability given its context, interpolated from the lowest order up."""
        model = self.model
        total_count, n1, n2, *n3_plus = model.tallies[0]
        scale, backoff_weight = self._as_context(
            np.array([[0, total_count, n1, n2, sum(n3_plus)]]), 1
        )
        statistics, discounted_counts = self._lookup([word_ids])
        probability = (
            discounted_counts * scale + backoff_weight / (model.vocabulary_size + 1)
        ).take(word_indices)
        if model.order == 1:
            return probability
        ngrams = [word_ids.take(word_indices)]
        seen = (statistics[:, 0] > 0).take(word_indices)
        context_weights = [
            weights.take(word_indices) for weights in self._as_context(statistics, 2)
        ]
        start_weights = self._as_context(self._lookup([np.array([BOUNDARY])])[0], 2)
        for order in range(2, model.order + 1):
            scale, backoff_weight = map(
                tokens.preceding, context_weights, start_weights
            )
            # An n-gram can only have been seen if both its context and its suffix were.
            seen &= tokens.preceding(seen, order == 2)
            lookup_indices = np.flatnonzero(seen)
            ngrams.insert(0, tokens.preceding(ngrams[0], BOUNDARY))
            statistics, discounted_counts = self._lookup(
                [word.take(lookup_indices) for word in ngrams]
            )
            probability *= backoff_weight
            probability[lookup_indices] += discounted_counts * scale.take(
                lookup_indices
            )
            if order < model.order:
                seen[lookup_indices], context_weights, start_weights = (
                    statistics[:, 0] > 0,
                    np.ones((2, len(seen))),
                    (1, 1),
                )
                (
                    context_weights[0][lookup_indices],
                    context_weights[1][lookup_indices],
                ) = self._as_context(statistics, order + 1)
        return probability

    def _lookup(self, ngrams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the stored statistics and the discounted counts of the given n-grams."""
        hashes = sequence_hashes(ngrams)
        statistics = self.grams[len(ngrams) - 1].lookup(
            self.placement.shard(ngrams, hashes), hashes
        )
        count = np.ascontiguousarray(statistics[:, 0])
        return statistics, count - self.model.discounts(len(ngrams)).take(
            count, mode="clip"
        )

    def _as_context(
        self, statistics: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's normalization factor for discounted counts and its backoff weight.

        Both are 1 for an unseen context, which leaves the lower-order probability unchanged.
        """
        _, total, n1, n2, n3_plus = statistics.T
        discounts = self.model.discounts(order)
        unseen = total == 0
        scale = 1 / (total + unseen)
        return scale, scale * (
            discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus + unseen
        )
