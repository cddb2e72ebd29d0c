"""Tests for the prototype classifier and outlier scorer, using held-out labels of synthetic readings."""

import numpy as np
from pyspark.sql import functions as F

from ballspark.operators.partitioning import create_local_table
from ballspark.plans import models
from ballspark.queries import inputs
from ballspark.queries.models import outlier_scorer, prototype_classifier
from tests import brute_force
from tests.conftest import override_limits
from tests.helpers import (
    assert_rows_equal,
    make_collinear_points,
    make_points_df,
    collect_rows,
)

SCHEMA = "point_id long, coords array<double>, label string"


def make_readings(count):
    """Return vectors sampled around six modes, and their mode indices. A fifth are duplicates of one vector."""
    rng = np.random.default_rng(12)
    modes = rng.integers(6, size=count)
    vectors = 5 * rng.normal(size=(6, 10))[modes] + rng.normal(size=(count, 10))
    vectors[::5], modes[::5] = vectors[0], modes[0]
    return vectors.tolist(), modes.tolist()


def test_prototypes_are_robust_to_label_noise(spark):
    vectors, modes = make_readings(1500)
    training_rows = [
        (i, vectors[i], "wrong" if i % 11 == 0 else f"mode {modes[i] % 3}")
        for i in range(1000)
    ]
    prototypes_df = models.fit_prototypes(
        create_local_table(spark, training_rows, SCHEMA), 30
    )
    prototypes = dict(collect_rows(prototypes_df.drop("label")))
    held_out = {i: vectors[i] for i in range(1000, 1500)}
    predictions = collect_rows(
        models.classify(make_points_df(spark, held_out), prototypes_df)
    )
    assert len(prototypes) <= 30 and max(prototypes) < 1000
    assert_rows_equal(
        [row[:2] for row in predictions],
        [row[:2] for row in brute_force.assign_points(held_out, prototypes)],
    )
    assert (
        np.mean([label == f"mode {modes[i] % 3}" for i, _, label in predictions])
        >= 0.98
    )


def test_empty_training_set_yields_null_predictions(spark):
    prototypes_df = models.fit_prototypes(create_local_table(spark, [], SCHEMA), 5)
    assert_rows_equal(
        models.classify(make_points_df(spark, make_collinear_points(1)), prototypes_df),
        [(0, None, None)],
    )


def test_extra_centers_are_not_placed_on_outliers(spark):
    outliers = dict(
        enumerate((12 * np.random.default_rng(13).normal(size=(25, 10))).tolist(), 5000)
    )
    points = dict(enumerate(make_readings(1200)[0])) | outliers
    centers_df = models.fit_inlier_centers(make_points_df(spark, points), 20)
    centers = dict(collect_rows(centers_df))
    ranked = brute_force.assign_points(points, centers)
    assert len(set(map(tuple, centers.values()))) == len(centers) <= 20
    assert_rows_equal(
        models.outlier_scores(make_points_df(spark, points), centers_df), ranked
    )
    assert {point_id for point_id, _, _ in ranked[:25]} == outliers.keys()


def test_rare_mode_gets_a_center_regardless_of_solver_row_limit(spark):
    rng = np.random.default_rng(14)
    rare_vectors = 30 + rng.normal(size=(24, 10))
    outliers = 12 * rng.normal(size=(150, 10))
    points_df = make_points_df(
        spark,
        dict(
            enumerate(
                [*rare_vectors.tolist(), *outliers.tolist(), *make_readings(12_000)[0]]
            )
        ),
    )
    centers = dict(collect_rows(models.fit_inlier_centers(points_df, 12)))
    assert min(centers) < 24 and not any(24 <= center_id < 174 for center_id in centers)
    with override_limits(spark, solver_rows=64):
        assert dict(collect_rows(models.fit_inlier_centers(points_df, 12))) == centers


def test_training_row_limit_can_be_disabled(spark):
    training_df = create_local_table(
        spark, [(i, [float(i)], "any") for i in range(50)], SCHEMA
    )
    assert models.fit_prototypes(training_df, 9, max_rows=4).count() == 4
    assert_rows_equal(
        models.fit_prototypes(training_df, 3, max_rows=None).select("prototype_id"),
        [(0,), (49,), (24,)],
    )


def test_single_location_is_its_own_center(spark):
    assert_rows_equal(
        models.fit_inlier_centers(
            make_points_df(spark, make_collinear_points(2, 2)), 3
        ),
        [(0, [2.0, 0.0])],
    )


def test_model_quality_on_standard_dataset(spark, data_dir):
    dataset_dir = f"{data_dir}/sf0.01"
    labels_df = (
        inputs.feature_vectors(spark, dataset_dir)
        .select(F.col("point_id").alias("vector_id"), "label")
        .dropna()
    )
    predictions = (
        prototype_classifier(spark, dataset_dir).join(labels_df, "vector_id").collect()
    )
    vectors = {
        row.point_id: row
        for row in inputs.feature_vectors(spark, dataset_dir).dropna().collect()
    }
    training_rows = [row for row in vectors.values() if row.point_id % 5]
    coords = np.array([row.coords for row in training_rows])
    neighbors = [
        training_rows[
            np.square(coords - vectors[row.vector_id].coords).sum(axis=1).argmin()
        ]
        for row in predictions
    ]
    baseline_accuracy = np.mean(
        [
            row.label == neighbor.label
            for row, neighbor in zip(predictions, neighbors, strict=True)
        ]
    )
    assert np.mean([row.label == row.predicted_label for row in predictions]) >= max(
        0.93, baseline_accuracy - 0.05
    )
    scored_rows = (
        outlier_scorer(spark, dataset_dir).join(labels_df, "vector_id").collect()
    )
    fault_scores, normal_scores = (
        [row.score for row in scored_rows if (row.label == "fault") == is_fault]
        for is_fault in (True, False)
    )
    assert np.greater.outer(fault_scores, normal_scores).mean() >= 0.95
