"""Queries that read a table as a stream, process all available data, and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballspark.checkpoints import new_scratch_dir
from ballspark.operators.points import with_axes
from ballspark.queries.inputs import SPACE_DIMENSION, load_centers, load_point_stream
from ballspark.queries.sql_parts import (
    ASSIGNMENTS_CTE,
    CURRENT_CENTERS_CTE,
    POINTS_CTE,
    PURCHASES_CTE,
    TRANSACTION_LINES_CTE,
)
from ballspark.sources.tables import stream_table
from ballspark.streaming import clustering, monitoring, retail

STREAM_PRODUCT_POPULARITY_SQL = f"""WITH {TRANSACTION_LINES_CTE}
SELECT product_id, count(DISTINCT customer_id) AS popularity FROM parsed
WHERE reason IS NULL AND quantity > 0 AND customer_id IS NOT NULL GROUP BY product_id"""


def stream_product_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update product popularity from a stream of raw transaction lines."""
    lines = stream_table(spark, sf_dir, "invoice_text")
    return retail.stream_product_popularity(
        lines, new_scratch_dir(spark, "stream-popularity")
    ).result()


STREAM_DISTINCT_PAIRS_SQL = (
    f"WITH {PURCHASES_CTE} SELECT DISTINCT product_id, customer_id FROM purchases"
)


def stream_distinct_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate product-customer pairs, emitting each when its first purchase arrives."""
    transactions = stream_table(spark, sf_dir, "invoice_lines")
    return retail.stream_distinct_pairs(
        transactions, new_scratch_dir(spark, "stream-pairs")
    ).result()


STREAM_DAILY_POPULARITY_SQL = f"""WITH {PURCHASES_CTE}
SELECT invoice_ts::DATE AS invoice_date, product_id, count(DISTINCT customer_id) AS popularity
FROM purchases WHERE invoice_ts IS NOT NULL GROUP BY ALL"""


def stream_daily_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct buyers per product and invoice date over a stream with late and duplicate rows."""
    transactions = stream_table(spark, sf_dir, "invoice_lines")
    return retail.stream_daily_popularity(
        transactions, new_scratch_dir(spark, "stream-daily")
    ).result()


STREAM_OUTLIER_ALERTS_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT point_id, source_id, center_rank, distance FROM assigned WHERE distance > 4000"""


def stream_outlier_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert for each incoming point whose distance to the nearest current center exceeds 4000."""
    centers = load_centers(spark, sf_dir, "current")
    output_path = new_scratch_dir(spark, "stream-alerts")
    return monitoring.stream_outlier_alerts(
        load_point_stream(spark, sf_dir), centers, 4000, output_path
    ).result()


STREAM_CLUSTER_LOAD_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT seen_ts::DATE AS seen_date, center_rank, count(*) AS n_points, max(distance) AS radius
FROM assigned WHERE seen_ts IS NOT NULL GROUP BY ALL"""


def stream_cluster_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the daily point count and radius of each current cluster over a point stream."""
    centers = load_centers(spark, sf_dir, "current")
    output_path = new_scratch_dir(spark, "stream-load")
    return monitoring.stream_cluster_load(
        load_point_stream(spark, sf_dir), centers, output_path
    ).result()


STREAM_WEEKLY_OBJECTIVE_SQL = f"""WITH {POINTS_CTE}, {CURRENT_CENTERS_CTE}, {ASSIGNMENTS_CTE}
SELECT date_trunc('week', seen_ts)::DATE AS week_start, count(*) AS n_points,
       coalesce(list(distance ORDER BY distance DESC)[6], 0) AS objective
FROM assigned WHERE seen_ts IS NOT NULL GROUP BY ALL"""


def stream_weekly_objective(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the weekly objective of the current centers, excluding 5 outliers, to monitor drift."""
    centers = load_centers(spark, sf_dir, "current")
    output_path = new_scratch_dir(spark, "stream-weekly")
    return (
        monitoring.stream_weekly_objective(
            load_point_stream(spark, sf_dir), centers, 5, output_path
        )
        .result()
        .drop("farthest")
    )


def stream_coreset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a weighted coreset of at most 100 points in a single pass over the stream."""
    job = clustering.stream_coreset(
        load_point_stream(spark, sf_dir), 100, new_scratch_dir(spark, "stream-coreset")
    )
    return with_axes(job.result(), SPACE_DIMENSION)


def stream_kcenter_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a k-center solution with 8 centers and 40 outliers without storing the stream."""
    output_path = new_scratch_dir(spark, "stream-centers")
    job = clustering.stream_kcenter_outliers(
        load_point_stream(spark, sf_dir), k=8, z=40, output=output_path
    )
    return with_axes(job.result().drop("center_rank"), SPACE_DIMENSION)
