"""Toxicity classification by compression distance, using two zstandard dictionaries.

One dictionary is trained on toxic texts and one on ordinary (non-toxic) texts. Each window of a document is
compressed with both, and its *gain* is the number of bytes saved by using the toxic one. A document is scored
by its highest-scoring run of consecutive windows, against a threshold calibrated on held-out texts. Texts are
lowercased and ASCII punctuation is replaced with spaces before comparison.

As in zstandard's own trainer, a dictionary consists of the text segments that cover the most valuable byte
n-grams. That trainer ranks n-grams by frequency, however, and toxic texts consist mostly of ordinary language,
so its two dictionaries would differ mainly by chance. Here each dictionary covers the n-grams that are much
more frequent in its own class. The ordinary dictionary also covers the segments that non-toxic texts often
share with the toxic dictionary, which cancels the gain from those matches.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from ballspark.arguments import require_integer
from ballspark.llm.hyperminhash import ShingleSets
from ballspark.llm.texts import TextBlock, run_start_mask
from ballspark.llm.training import (
    LABELS,
    Classifier,
    PriorClassifier,
    TrainingSample,
    sigmoid,
    collect_training_sample,
)

# The n-gram length is also the compressor's minimum match length.
NGRAM_BYTES = 6
OVERLAP_BYTES = 12
RUN_WINDOWS = 64
# Gain thresholds in bytes. The calibration features count how many windows in a run reach each one.
GAIN_STEPS = (1, 4, 6)
LEVEL = 5
NUM_FOLDS = 4
# An n-gram is discriminative if it is TELLING_RATIO times as frequent in one class, and its log-likelihood ratio
# against equal frequency in both classes reaches TELLING_EVIDENCE or ranks in the top FEWEST_TELLING.
TELLING_RATIO = 3
TELLING_EVIDENCE = 10
FEWEST_TELLING = 16
# Minimum occurrences for a segment to be included in the ordinary and the toxic dictionary, respectively.
FEWEST_ORDINARY, FEWEST_TOXIC = 8, 3
# Compressible padding. zstandard stores a window raw unless it saves enough bytes overall, hiding small gains.
FILLER = bytes(64)
# Never occurs in UTF-8. Delimits segments and pads both ends of a dictionary, where zstandard finds no matches.
GAP = b"\xff"

SEPARATORS = (string.punctuation + string.whitespace).encode()
SEPARATORS_AS_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
    window_bytes: int = 60,
    dictionary_bytes: int = 1 << 16,
) -> Classifier:
    """Train on at most ``max_rows`` labelled texts totalling at most ``max_bytes``; see ``collect_training_sample``.

    Apply the result with ``classify``. If either class is missing, the classifier predicts the smoothed class
    prior, which is 0.5 without any labels. Windows below 63 bytes work best, since zstandard then stores
    unmatched bytes as raw literals.
    """
    require_integer("window_bytes", window_bytes, 2 * OVERLAP_BYTES)
    require_integer("dictionary_bytes", dictionary_bytes, 1024)
    sample = collect_training_sample(docs, labels, label, max_rows, max_bytes)
    if not all(sample.texts):
        return PriorClassifier(sample.prior_log_odds)
    return fit_compression_classifier(sample, window_bytes, dictionary_bytes)


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two compression dictionaries, and the window size used to compare them."""

    ordinary: bytes
    toxic: bytes
    window_bytes: int

    @classmethod
    def trained(
        cls, texts_by_label: Sequence[list[bytes]], window_bytes: int, size: int
    ) -> Dictionaries:
        """Train both dictionaries on the normalized texts of each label, limiting each to ``size`` bytes."""
        doc_freqs = [_document_frequencies(texts) for texts in texts_by_label]
        toxic = _build_dictionary(
            texts_by_label[1],
            _select_discriminative_ngrams(*reversed(doc_freqs)),
            FEWEST_TOXIC,
        )[-size:]
        ordinary = _build_dictionary(
            texts_by_label[0],
            np.append(
                _select_discriminative_ngrams(*doc_freqs), _extract_ngrams(toxic)
            ),
            FEWEST_ORDINARY,
        )[-size:]
        return cls(ordinary, toxic, window_bytes)

    def evidence(self, texts: Iterable[bytes]) -> np.ndarray:
        """Compute a feature vector for each normalized text.

        For each gain threshold, the features are the maximum number of windows in a run that reach it, as a count
        and as a fraction. Both are put on the same scale and square-rooted, giving extra windows diminishing weight.
        """
        compress_ordinary = compressor(self.ordinary).compress
        compress_toxic = compressor(self.toxic).compress
        features = []
        stride = self.window_bytes - OVERLAP_BYTES
        for text in texts:
            starts = range(0, max(len(text) - OVERLAP_BYTES, 1), stride)
            windows = (
                text[start : start + self.window_bytes] + FILLER for start in starts
            )
            gains = np.fromiter(
                (
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ),
                np.int32,
                len(starts),
            )
            cumulative = np.cumsum(np.append(0, gains)[:, None] >= GAIN_STEPS, axis=0)
            run_length = min(RUN_WINDOWS, len(starts))
            counts = (cumulative[run_length:] - cumulative[:-run_length]).max(axis=0)
            features.append(np.append(counts, 30 * counts / (run_length + 5)))
        return np.sqrt(features)


@dataclass(frozen=True)
class CompressionClassifier:
    """Logistic regression on the dictionaries' compression gain features; ``threshold`` is the sigmoid's midpoint."""

    dictionaries: Dictionaries
    slopes: np.ndarray
    threshold: float

    def probabilities(self, texts: TextBlock) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            self.dictionaries.evidence(map(plain, texts)) @ self.slopes - self.threshold
        )


def fit_compression_classifier(
    sample: TrainingSample, window_bytes: int, size: int
) -> CompressionClassifier:
    """Train the dictionaries on the full sample, and calibrate the classifier on out-of-fold features."""
    texts_by_label = [
        _drop_near_duplicates(list(map(plain, texts))) for texts in sample.texts
    ]
    features, labels = [], []
    for fold in range(NUM_FOLDS):
        train_texts = [
            [text for i, text in enumerate(texts) if i % NUM_FOLDS != fold]
            for texts in texts_by_label
        ]
        dictionaries = Dictionaries.trained(train_texts, window_bytes, size)
        for label in LABELS:
            if held_out := texts_by_label[label][fold::NUM_FOLDS]:
                features.append(dictionaries.evidence(held_out))
                labels += [label] * len(held_out)
    class_priors = sigmoid(np.array([-1, 1]) * sample.prior_log_odds)
    sample_priors = np.bincount(labels) / len(labels)
    coefficients, threshold = _fit_logistic_regression(
        np.vstack(features), np.array(labels), (class_priors / sample_priors)[labels]
    )
    return CompressionClassifier(
        Dictionaries.trained(texts_by_label, window_bytes, size),
        coefficients,
        threshold,
    )


def plain(text: bytes) -> bytes:
    """Normalize a text for compression. Space padding lets its first and last words match like any other."""
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(SEPARATORS_AS_SPACE)
        .split()
    )
    return b" ".join([GAP, *words, b""])


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that uses ``content`` as a raw-content dictionary."""
    dictionary = zstandard.ZstdCompressionDict(
        GAP * 16 + content + GAP * 16, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, min_match=NGRAM_BYTES
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _extract_ngrams(text: bytes) -> np.ndarray:
    """Return the byte n-gram starting at each position, packed into an integer."""
    packed = np.ndarray(
        max(0, len(text) - NGRAM_BYTES + 1), "<u8", text + bytes(8), strides=1
    )
    return packed & ((1 << 8 * NGRAM_BYTES) - 1)


def _document_frequencies(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the number of texts that contain each."""
    sorted_ngrams = (np.sort(_extract_ngrams(text)) for text in [b"", *texts])
    return np.unique(
        np.concatenate([ngrams[run_start_mask(ngrams)] for ngrams in sorted_ngrams]),
        return_counts=True,
    )


def _select_discriminative_ngrams(
    target: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Select the n-grams overrepresented in the target class, given the ``_document_frequencies`` of both classes."""
    (ngrams, target_counts), (other_ngrams, other_counts) = target, other
    totals = [1 + int(counts.sum()) for counts in (other_counts, target_counts)]
    _, target_rows, other_rows = np.intersect1d(
        ngrams, other_ngrams, assume_unique=True, return_indices=True
    )
    background_counts = np.zeros(len(ngrams))
    background_counts[target_rows] = other_counts[other_rows]
    ratio = target_counts / (background_counts + 0.5) * totals[0] / totals[1]
    pooled_rate = (target_counts + background_counts) / sum(totals)
    class_stats = zip((background_counts, target_counts), totals, strict=True)
    llr = sum(
        count * np.log(np.maximum(count, 1) / (pooled_rate * total))
        for count, total in class_stats
    )
    ngrams = ngrams[ratio >= TELLING_RATIO]
    llr = llr[ratio >= TELLING_RATIO]
    return ngrams[
        np.argsort(-llr, kind="stable")[
            : max(FEWEST_TELLING, (llr >= TELLING_EVIDENCE).sum())
        ]
    ]


def _build_dictionary(texts: list[bytes], ngrams: np.ndarray, min_count: int) -> bytes:
    """Concatenate the maximal segments that contain only the given n-grams and occur at least ``min_count`` times.

    The most frequent segments come last, where matches are cheapest to encode.
    """
    corpus = GAP.join(texts)
    is_selected = pc.is_in(
        pa.array(_extract_ngrams(corpus)), pa.array(ngrams)
    ).to_numpy(zero_copy_only=False)
    spans = (
        np.flatnonzero(np.diff(is_selected, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    counts = Counter(corpus[start : end + NGRAM_BYTES - 1] for start, end in spans)
    return GAP.join(
        sorted(
            (segment for segment, count in counts.items() if count >= min_count),
            key=counts.get,
        )
    )


def _drop_near_duplicates(texts: list[bytes]) -> list[bytes]:
    """Keep one text per minimum shingle hash. Duplicates would make their rare n-grams look discriminative."""
    shingle_hashes = (
        ShingleSets.of(TextBlock.of(pa.array([text])), 3).hashes for text in texts
    )
    return list(
        {
            hashes[:1].tobytes(): text
            for hashes, text in zip(shingle_hashes, texts, strict=True)
        }.values()
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit coefficients and a threshold by Newton's method. An L2 penalty keeps them finite on separable data."""
    design_matrix = np.column_stack([features, -np.ones(len(labels))])
    penalty = np.diag([1.0] * features.shape[1] + [1e-3])
    params = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probs = sigmoid(design_matrix @ params)
        hessian = (
            design_matrix.T * weights * probs * (1 - probs)
        ) @ design_matrix + penalty
        params -= np.linalg.solve(
            hessian, design_matrix.T @ (weights * (probs - labels)) + penalty @ params
        )
    return params[:-1], float(params[-1])
