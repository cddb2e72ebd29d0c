"""Tests for the quality and toxicity classifiers: held-out accuracy, full-text scoring and training sample limits."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ballspark.llm import queries
from ballspark.llm.quality_classifier import (
    CHUNK,
    ECHO,
    OVERLAP,
    PADDING,
    WIDTH,
    Network,
    chunk_texts,
    fit_network,
    train_quality_classifier,
)
from ballspark.llm.texts import TextBlock
from ballspark.llm.toxicity import (
    FILLER,
    GAP,
    compressor,
    fit_compression_classifier,
    plain,
    train_toxicity_classifier,
)
from ballspark.llm.training import TrainingSample, classify, collect_training_sample
from ballspark.operators.partitioning import create_local_table
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assign_fold,
    make_edge_case_docs,
    make_random_text,
    read_rows,
)

# Synthetic placeholders for insults.
INSULTS = ["grumph", "blarg", "snork", "fézzle"]
TRAINERS = [train_quality_classifier, train_toxicity_classifier]


def make_text_batch(*texts):
    return TextBlock.of(pa.array(texts))


def make_toxic_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(INSULTS) if i % 25 == 3 else word
        for i, word in enumerate(make_random_text(seed, num_words).split())
    )


def make_labelled_docs(spark, rows):
    """Return the documents, labels and label column name for ``(doc_id, text, label)`` rows."""
    labels_df = create_local_table(
        spark, [(doc_id, label) for doc_id, _, label in rows], "doc_id long, mark int"
    )
    return (
        make_docs_df(spark, [row[:2] for row in rows], clashing=True),
        labels_df,
        "mark",
    )


@pytest.mark.parametrize(
    "query, label, fold, recalls",
    [
        (queries.quality_scores, "quality", (3, 1), (0.97, 0.99)),
        (queries.toxicity_scores, "toxic", (5, 0), (0.99, 0.88)),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, label, fold, recalls):
    scored_by_id = {
        row.doc_id: row for row in query(spark, f"{data_dir}/sf0.1").collect()
    }
    assert sorted((doc_id,) for doc_id in scored_by_id) == sorted(
        read_rows(f"{data_dir}/sf0.1", "documents", "doc_id")
    )
    assert all(
        row.held_out == (assign_fold(row.doc_id, fold[0]) == fold[1])
        for row in scored_by_id.values()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_by_id.values()
    )
    ground_truth = [
        row
        for row in read_rows(f"{data_dir}/sf0.1", "labels", "doc_id", label)
        if scored_by_id[row[0]].held_out
    ]
    for class_id, min_recall in enumerate(recalls):
        assert (
            np.mean(
                [
                    scored_by_id[doc_id].predicted == class_id
                    for doc_id, true_label in ground_truth
                    if true_label == class_id
                ]
            )
            >= min_recall
        )


@pytest.mark.parametrize(
    "query, fold", [(queries.quality_scores, (3, 1)), (queries.toxicity_scores, (5, 0))]
)
def test_held_out_labels_and_row_order_have_no_effect(
    spark, folder, tmp_path, query, fold
):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {"lang": F.lit("x"), "source": F.lit("y")}
    )
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rows = read_rows(folder, "labels", "doc_id", "quality", "toxic")
    rows = [
        (
            (i, 1 - quality, 1 - toxic)
            if assign_fold(i, fold[0]) == fold[1]
            else (i, quality, toxic)
        )
        for i, quality, toxic in rows
    ]
    create_local_table(
        spark, rows, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        dict(query(spark, input_dir).select("doc_id", "score").collect())
        for input_dir in (folder, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-5)


def test_chunks_cover_every_byte_with_overlap():
    text = random.Random(0).randbytes(3 * CHUNK + 7)
    chunks, offsets = chunk_texts(make_text_batch(b"", text, b"abcd abcd"))
    starts = [
        text.index(bytes(chunk.astype(np.uint8)))
        for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert (
        starts[0] == 0
        and starts[-1] == len(text) - CHUNK
        and max(np.diff(starts)) <= CHUNK - OVERLAP
    )
    assert set(chunks[0]) == {PADDING} and chunks[-1][:10].tolist() == [
        *b"abcd abc",
        ord("d") + ECHO,
        PADDING,
    ]


def reference_forward_pass(network, text):
    pooled_activations = []
    last_start = max(len(text) - CHUNK, 0)
    for start in [*range(0, last_start, CHUNK - OVERLAP), last_start]:
        chunk = text[start : start + CHUNK]
        repeat_flags = (
            i >= 3 and chunk[i - 3 : i + 1] in chunk[max(0, i + 1 - OVERLAP) : i]
            for i in range(len(chunk))
        )
        symbols = [
            byte + ECHO * is_repeat for byte, is_repeat in zip(chunk, repeat_flags)
        ] + [PADDING] * (CHUNK - len(chunk))
        windows = (
            network.embeddings[symbols[i : i + WIDTH]].ravel()
            for i in range(CHUNK - WIDTH + 1)
        )
        pooled_activations.append(
            np.maximum(
                np.max([network.filters @ window for window in windows], 0)
                - network.thresholds,
                0,
            )
        )
    return 1 / (
        1
        + np.exp(
            -np.append(np.mean(pooled_activations, 0), np.max(pooled_activations, 0))
            @ network.weights
            - network.bias[0]
        )
    )


def test_network_matches_reference_forward_pass():
    network = Network.random(np.random.default_rng(1))
    network.thresholds += 0.3
    texts = [
        (text or "").encode()
        for text in [
            *EDGE_CASE_TEXTS,
            make_random_text(1, 400),
            "y" * CHUNK,
            "z" * (CHUNK + 1),
        ]
    ]
    expected = [reference_forward_pass(network, text) for text in texts]
    assert network.probabilities(make_text_batch(*texts)) == pytest.approx(
        expected, abs=1e-6
    )


def test_network_learns_signal_at_end_of_long_text():
    def make_texts(seeds, suffix):
        return [f"{make_random_text(seed, 3000)} {suffix}".encode() for seed in seeds]

    network = fit_network(
        TrainingSample(
            (make_texts(range(12), "$$$ ###"), make_texts(range(12), "the end")), (1, 1)
        ),
        40,
        0,
    )
    held_out_batch = make_text_batch(
        *make_texts([50, 51], "$$$ ###"), *make_texts([50, 51], "the end")
    )
    assert min(np.diff(chunk_texts(held_out_batch)[1])) > 64
    assert (network.probabilities(held_out_batch).round(1) == [0, 0, 1, 1]).all()


def test_toxicity_matches_sliding_window_reference():
    texts_by_label = [make_random_text(i, 200).encode() for i in range(200)], [
        make_toxic_text(i, 200).encode() for i in range(200, 260)
    ]
    model = fit_compression_classifier(
        TrainingSample(texts_by_label, (200, 60)), 60, 1 << 16
    )
    dictionaries = model.dictionaries.ordinary, model.dictionaries.toxic
    for dictionary, texts in zip(dictionaries, texts_by_label):
        assert dictionary and all(
            segment in b"".join(map(plain, texts))
            for segment in dictionary.split(GAP)[-9:]
        )
    non_toxic_compressor, toxic_compressor = map(compressor, dictionaries)

    def reference_probability(text):
        text, gains = plain(text), []
        while not gains or len(text) > 12:
            gains.append(
                len(non_toxic_compressor.compress(text[:60] + FILLER))
                - len(toxic_compressor.compress(text[:60] + FILLER))
            )
            text = text[48:]
        runs = [gains[i : i + 64] for i in range(len(gains))]
        counts = [
            max(sum(gain >= min_gain for gain in run) for run in runs)
            for min_gain in (1, 4, 6)
        ]
        features = np.sqrt(
            [*counts, *(30 * count / (len(runs[0]) + 5) for count in counts)]
        )
        return 1 / (1 + np.exp(model.threshold - features @ model.slopes))

    held_out_texts = [
        (text or "").encode()
        for text in [
            *EDGE_CASE_TEXTS,
            "Blarg!",
            make_toxic_text(0, 30),
            make_toxic_text(1, 1500),
        ]
    ]
    assert model.probabilities(make_text_batch(*held_out_texts)) == pytest.approx(
        list(map(reference_probability, held_out_texts))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(param.astype(np.float64) for param in Network.random(rng).arrays())
    )
    texts = make_text_batch(
        make_random_text(0, 200), "ab " * 300, "", make_random_text(1, 9)
    )
    labels = np.array([1, 0, 0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for param, grad in zip(
        network.arrays(),
        network.gradient(*chunk_texts(texts), labels).arrays(),
        strict=True,
    ):
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-8, param.shape)
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (grad * perturbation).sum(), rel=1e-3, abs=0
        )


def test_detects_few_insults_at_end_of_long_text(spark):
    rows = [
        (
            (i, make_toxic_text(i, 200), 1)
            if i % 5 == 0
            else (i, make_random_text(i, 200), 0)
        )
        for i in range(400)
    ]
    model = train_toxicity_classifier(*make_labelled_docs(spark, rows))
    clean_text = make_random_text(999, 30_000)
    assert (
        model.probabilities(
            make_text_batch(
                clean_text, f"{clean_text} {make_toxic_text(1, 150).upper()}!", ""
            )
        )
        >= 0.5
    ).tolist() == [0, 1, 0]


@pytest.mark.parametrize("train", TRAINERS)
def test_edge_case_rows(spark, train):
    rows = [
        (doc_id, text, [0, 1, None, 7][i % 4])
        for i, (doc_id, text) in enumerate(make_edge_case_docs())
    ]
    docs_df, *label_args = make_labelled_docs(spark, rows)
    scored_rows = (
        classify(docs_df, train(docs_df, *label_args, max_bytes=8000))
        .select("text", "score")
        .collect()
    )
    score_by_text = {text or "": score for text, score in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert all(
        score == pytest.approx(score_by_text[text or ""], abs=1e-5)
        for text, score in scored_rows
    )


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize(
    "rows, score", [([], 0.5), ([(1, "a", 0), (2, None, 0)], 0.25)]
)
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, train, rows, score):
    model = train(*make_labelled_docs(spark, rows))
    assert_rows_equal(
        classify(make_docs_df(spark, {1: "b"}), model).select("score"), [(score,)]
    )
    assert_rows_equal(classify(make_docs_df(spark, []), model), [])


def test_training_sample_respects_limits_without_truncating_texts(spark):
    rows = [
        (i, f"{i:010}" * (1 + 9 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)
    ]
    sample = collect_training_sample(
        *make_labelled_docs(spark, rows), max_rows=40, max_bytes=1000
    )
    assert [len(texts) for texts in sample.texts] == [20, 5] and sample.totals == (
        150,
        50,
    )
    assert {
        (text.decode(), label) for label in (0, 1) for text in sample.texts[label]
    } <= {row[1:] for row in rows}
