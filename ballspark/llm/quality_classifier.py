"""A byte-level convolutional network that classifies documents as high or low quality.

Each text is split into overlapping chunks. The bytes are embedded, convolved with learned filters and
max-pooled within each chunk. Mean and max pooling over all chunks then feed a single logistic unit.
A filter's receptive field is too small to detect repeated words, so each byte has a second embedding,
used when it ends a 4-gram that also occurs shortly before it.

Training runs on a bounded sample. The model has about 5,000 parameters and is serialized with the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ballspark.arguments import require_integer
from ballspark.llm.texts import TextBlock, sizes_to_offsets, concat_ranges
from ballspark.llm.training import (
    LABELS,
    Classifier,
    PriorClassifier,
    TrainingSample,
    sigmoid,
    collect_training_sample,
)

WIDTH, CHANNELS, FILTERS = 6, 8, 24
CHUNK, OVERLAP = 48 * WIDTH, 32
# An input symbol is a byte, a byte plus ECHO (end of a repeated 4-gram), or PADDING for texts shorter than a chunk.
ECHO, PADDING = 256, 512

CHUNKS_PER_BATCH = 64
EXAMPLES_PER_LABEL = 12
LEARNING_RATE = 0.03


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
    steps: int = 240,
    seed: int = 0,
) -> Classifier:
    """Train a network on at most ``max_rows`` labelled texts totalling at most ``max_bytes``.

    See ``collect_training_sample`` for sampling, and apply the model with ``classify``. If either class is
    missing, return a classifier that predicts the smoothed class prior (0.5 if there are no labels).
    """
    require_integer("steps", steps, 1)
    sample = collect_training_sample(docs, labels, label, max_rows, max_bytes)
    return (
        fit_network(sample, steps, seed)
        if all(sample.texts)
        else PriorClassifier(sample.prior_log_odds)
    )


@dataclass
class Network:
    """The model parameters. Each row of ``filters`` holds ``CHANNELS`` weights for each of ``WIDTH`` bytes."""

    embeddings: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> Network:
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        layers = normal(0.1, PADDING + 1, CHANNELS), normal(
            0.2, FILTERS, WIDTH * CHANNELS
        )
        return cls(*layers, normal(0, FILTERS), normal(0.1, 2 * FILTERS), normal(0, 1))

    def arrays(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def probabilities(self, texts: TextBlock) -> np.ndarray:
        """Return the probability that each text is high quality."""
        chunks, offsets = chunk_texts(texts)
        maxima = np.vstack(
            [
                self._responses(batch).max(axis=0).max(axis=2)
                for batch in _batch_chunks(chunks)
            ]
        )
        features = _mean_max_pool(np.maximum(maxima - self.thresholds, 0), offsets)
        return sigmoid(features @ self.weights + self.bias)

    def gradient(
        self, chunks: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Network:
        """Compute the gradient of the mean log loss, backpropagating only through each filter's argmax per chunk."""
        pooled = [self._strongest(batch) for batch in _batch_chunks(chunks)]
        activations = np.maximum(
            np.vstack([maxima for maxima, _ in pooled]) - self.thresholds, 0
        )
        features = _mean_max_pool(activations, offsets)

        d_logits = (sigmoid(features @ self.weights + self.bias) - labels) / len(labels)
        chunk_counts = np.diff(offsets)
        text_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        max_mask = activations == features[text_idx, FILTERS:]
        max_mask = max_mask / np.add.reduceat(max_mask, offsets[:-1])[text_idx]
        local_grad = (
            self.weights[:FILTERS] / chunk_counts[text_idx, None]
            + self.weights[FILTERS:] * max_mask
        )
        d_maxima = d_logits[text_idx, None] * local_grad * (activations > 0)
        d_embeddings = np.zeros(self.embeddings.shape)
        d_filters = np.zeros(self.filters.shape)
        for (_, symbols), grads in zip(pooled, _batch_chunks(d_maxima), strict=True):
            d_inputs = (grads[:, :, None] * self.filters).reshape(-1, CHANNELS)
            d_embeddings += np.stack(
                [
                    np.bincount(symbols.ravel(), grad, PADDING + 1)
                    for grad in d_inputs.T
                ],
                axis=1,
            )
            d_filters += np.einsum(
                "cf,cfi->fi", grads, self.embeddings[symbols].reshape(*grads.shape, -1)
            )
        return Network(
            d_embeddings,
            d_filters,
            -d_maxima.sum(axis=0),
            d_logits @ features,
            d_logits.sum(keepdims=True),
        )

    def _strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum response per chunk and filter, and the ``WIDTH`` symbols that produced it."""
        responses = (
            self._responses(chunks).transpose(1, 2, 3, 0).reshape(-1, FILTERS, CHUNK)
        )
        windows = sliding_window_view(chunks, WIDTH, axis=1)
        return (
            responses.max(axis=2),
            windows[np.arange(len(chunks))[:, None], responses.argmax(axis=2)],
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution, indexed by position % ``WIDTH``, chunk, filter and position // ``WIDTH``.

        Windows that start ``WIDTH`` apart do not overlap, so they can be reshaped into a matrix without copying.
        One matrix product per chunk is too small to trigger BLAS multithreading, which on a busy machine
        costs far more than it saves.
        """
        inputs = self.embeddings.take(np.append(chunks, [PADDING] * WIDTH), axis=0)
        responses = np.empty(
            (WIDTH, len(chunks), FILTERS, CHUNK // WIDTH), inputs.dtype
        )
        for phase in range(WIDTH):
            windows = inputs[phase : phase + chunks.size].reshape(
                len(chunks), -1, WIDTH * CHANNELS
            )
            np.matmul(self.filters, windows.transpose(0, 2, 1), out=responses[phase])
        responses[1:, :, :, -1] = -np.inf
        return responses


def fit_network(sample: TrainingSample, steps: int, seed: int) -> Network:
    """Train with Adam on class-balanced batches, then correct the bias for the true class prior.

    Each step pools over all chunks of its texts, matching inference.
    """
    rng = np.random.default_rng(seed)
    network = Network.random(rng)
    labels = np.repeat(LABELS, EXAMPLES_PER_LABEL)
    moments = [np.zeros((2, *param.shape)) for param in network.arrays()]
    batch_indices = [
        np.resize(rng.permutation(len(texts)), (steps, EXAMPLES_PER_LABEL))
        for texts in sample.texts
    ]
    get_chunks = cache(lambda text: chunk_texts(TextBlock.of(pa.array([text])))[0])
    for step in range(steps):
        batch = [
            sample.texts[label][row]
            for label in LABELS
            for row in batch_indices[label][step]
        ]
        chunked = list(map(get_chunks, batch))
        gradient = network.gradient(
            np.vstack(chunked),
            sizes_to_offsets([len(chunks) for chunks in chunked]),
            labels,
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.99 ** (step + 1))
            / (1 - 0.9 ** (step + 1))
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            network.arrays(), gradient.arrays(), moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-4)
    network.bias += sample.prior_log_odds
    return network


def chunk_texts(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks, aligning each text's last chunk with its end.

    Return the symbols, one chunk per row, and the offset of each text's first chunk.
    """
    lengths = np.diff(texts.offsets)
    stride = CHUNK - OVERLAP
    last_start = np.maximum(lengths - CHUNK, 0)
    chunk_counts = -(-last_start // stride) + 1
    text_idx = np.repeat(np.arange(len(texts)), chunk_counts)
    starts = texts.offsets[text_idx] + np.minimum(
        concat_ranges(0, chunk_counts) * stride, last_start[text_idx]
    )
    chunks = sliding_window_view(
        np.append(texts.data, np.zeros(CHUNK, np.uint8)), CHUNK
    )[starts].astype(np.uint16)
    for batch in _batch_chunks(chunks, 4 * CHUNKS_PER_BATCH):
        columns = np.ascontiguousarray(batch.T, np.uint32)
        ngrams = (
            columns[3:]
            | (columns[2:-1] << 8)
            | (columns[1:-2] << 16)
            | (columns[:-3] << 24)
        )
        is_repeat = np.zeros(ngrams.shape, bool)
        for lag in range(1, OVERLAP - 3):
            is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
        batch[:, 3:] += is_repeat.T * np.uint16(ECHO)
    short_rows = np.flatnonzero(lengths[text_idx] < CHUNK)
    chunks[short_rows] = np.where(
        np.arange(CHUNK) < lengths[text_idx[short_rows], None],
        chunks[short_rows],
        PADDING,
    )
    return chunks, sizes_to_offsets(chunk_counts)


def _batch_chunks(chunks: np.ndarray, size: int = CHUNKS_PER_BATCH) -> list[np.ndarray]:
    return [chunks[start : start + size] for start in range(0, len(chunks), size)]


def _mean_max_pool(activations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    means = (
        np.add.reduceat(activations, offsets[:-1], dtype=np.float64)
        / np.diff(offsets)[:, None]
    )
    return np.hstack([means, np.maximum.reduceat(activations, offsets[:-1])])
