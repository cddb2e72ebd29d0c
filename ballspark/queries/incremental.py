"""Queries that incrementally build a stored table and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballspark.checkpoints import new_scratch_dir
from ballspark.plans.incremental import (
    AssignmentStore,
    DailyCoresetStore,
    PopularityStore,
)
from ballspark.queries.inputs import load_centers, load_transactions, points
from ballspark.queries.sql_parts import (
    ASSIGNMENTS_CTE,
    POINTS_CTE,
    PURCHASES_CTE,
    build_farthest_first_cte,
    build_valid_points_cte,
)

INCREMENTAL_POPULARITY_SQL = f"""WITH {PURCHASES_CTE}, buyers AS (
    SELECT country, product_id, customer_id, date_trunc('month', min(load_date))::DATE AS first_month
    FROM purchases WHERE country IS NOT NULL GROUP BY ALL
)
SELECT country, product_id, count(*) AS popularity, max(first_month) AS last_gain FROM buyers GROUP BY ALL"""


def incremental_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute product popularity per country by merging transactions in monthly batches."""
    return PopularityStore(spark, new_scratch_dir(spark, "popularity")).catch_up(
        load_transactions(spark, sf_dir)
    )


INCREMENTAL_CORESET_SQL = f"""WITH RECURSIVE {POINTS_CTE},
{build_farthest_first_cte("daily", "SELECT *, seen_ts::DATE AS grp, 1 AS weight FROM p WHERE seen_ts IS NOT NULL", 30)},
{build_farthest_first_cte("merged", "SELECT * REPLACE (0 AS grp) FROM daily", 30)}
SELECT center_rank, point_id, weight FROM merged"""


def incremental_coreset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store one coreset per day and merge them into a summary of 30 weighted points."""
    store = DailyCoresetStore(spark, new_scratch_dir(spark, "daily-coresets"), size=30)
    store.refresh(points(spark, sf_dir))
    return store.summary().drop("coords")


REASSIGN_POINTS_SQL = f"""WITH {POINTS_CTE}, {build_valid_points_cte("c", "centers", "set_name IN ('current', 'proposed')")}, {ASSIGNMENTS_CTE}
SELECT point_id, old.center_rank AS old_rank, new.center_rank, new.distance, old.center_rank <> new.center_rank AS moved
FROM assigned old JOIN assigned new USING (point_id) WHERE old.set_name = 'current' AND new.set_name = 'proposed'"""


def reassign_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reassign stored points from the current to the proposed centers; return no rows if either set is empty."""
    store = AssignmentStore(spark, new_scratch_dir(spark, "assignments"))
    proposed_centers_df = load_centers(spark, sf_dir, "proposed")
    if not proposed_centers_df.isEmpty():
        store.assign(points(spark, sf_dir), load_centers(spark, sf_dir, "current"))
        store.roll_out(proposed_centers_df)
    return store.read()
