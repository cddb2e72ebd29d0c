"""Queries for center-based models: customer segmentation, classification and outlier scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.checkpoints import new_scratch_dir
from ballspark.plans import customers, models
from ballspark.queries.inputs import feature_vectors, load_transactions
from ballspark.queries.sql_parts import PURCHASES_CTE, build_farthest_first_cte
from ballspark.sources.outputs import publish_snapshot

CUSTOMER_SEGMENTS_SQL = f"""WITH RECURSIVE {PURCHASES_CTE}, counts AS (
    SELECT customer_id, [count(DISTINCT product_id), count(DISTINCT invoice_no), sum(quantity)] AS counts
    FROM purchases GROUP BY customer_id
), buyers AS (
    SELECT 0 AS grp, customer_id AS point_id, [floor(log2(1 + n)) FOR n IN counts] AS coords, 1 AS weight FROM counts
), {build_farthest_first_cte("picks", "FROM buyers", 6)}
SELECT point_id AS customer_id, coords[1]::INT AS product_level, coords[2]::INT AS invoice_level,
       coords[3]::INT AS quantity_level, owner AS segment, gap AS distance
FROM picks_walk WHERE step = 6"""


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each customer to one of six segments by product count, invoice count and total quantity."""
    return customers.customer_segments(load_transactions(spark, sf_dir), 6)


def customer_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers around eight centers and return the 20 farthest from their nearest center."""
    return customers.customer_outliers(
        load_transactions(spark, sf_dir), k=8, z=20, shards=16
    )


def prototype_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save 200 labelled prototypes, then classify the unlabelled and held-out feature vectors."""
    vectors_df = feature_vectors(spark, sf_dir)
    is_held_out = F.col("label").isNull() | (F.col("point_id") % 5 == 0)
    prototypes_df = publish_snapshot(
        models.fit_prototypes(vectors_df.filter(~is_held_out), 200),
        new_scratch_dir(spark, "prototypes"),
    )
    return models.classify(
        vectors_df.filter(is_held_out), prototypes_df
    ).withColumnRenamed("point_id", "vector_id")


def outlier_scorer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save 24 centers without using labels, then score each feature vector by its distance from them."""
    vectors_df = feature_vectors(spark, sf_dir).drop("label")
    centers_df = publish_snapshot(
        models.fit_inlier_centers(vectors_df, 24),
        new_scratch_dir(spark, "normal-centers"),
    )
    return models.outlier_scores(vectors_df, centers_df).withColumnRenamed(
        "point_id", "vector_id"
    )
