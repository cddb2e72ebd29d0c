"""Result tables that are updated incrementally, without a full rebuild. Every step is idempotent."""

from __future__ import annotations

import datetime
import math
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.checkpoints import checkpoint
from ballspark.operators.centers import with_nearest
from ballspark.operators.partitioning import create_local_table
from ballspark.operators.points import get_dimension, with_dimension
from ballspark.operators.popularity import filter_purchases
from ballspark.operators.traversal import farthest_first_by
from ballspark.sources.outputs import AppendTable, BucketedTable, UpsertTable


class PopularityStore:
    """Product popularity per country, updated in batches of up to one month, oldest first.

    ``buyers`` tracks the customers already counted, so replayed rows have no effect and a month can be
    merged in any number of batches. Each ``buyers`` version has a matching ``popularity`` version, which
    is backfilled if a run stopped between the two writes. ``deliveries`` records the merged load dates.
    """

    # Joins sort by these columns, which is fastest with the highest-cardinality column first.
    KEYS = ("product_id", "country")
    BUYERS = "customer_id bigint, product_id string, country string"
    POPULARITY = "country string, product_id string, popularity bigint, last_gain date"

    # A version is a sequence number followed by the batch month as YYYYMM.
    MONTH_DIGITS = 1_000_000

    def __init__(self, spark: SparkSession, folder: str):
        self.buyers = BucketedTable(spark, f"{folder}/buyers", self.BUYERS)
        self.popularity = UpsertTable(
            spark, f"{folder}/popularity", self.POPULARITY, self.KEYS
        )
        self.deliveries = AppendTable(
            spark, f"{folder}/deliveries", "load_date date, n_rows bigint"
        )

    def merge_month(
        self, transactions: DataFrame, month: datetime.date, max_rows: float = math.inf
    ) -> None:
        """Count the new buyers in the transactions loaded in ``month`` and upsert only the affected products.

        ``max_rows`` is an upper bound on the batch size; a small bound avoids sorting the stored buyers.
        """
        self._count_new_buyers()
        sequence_no = max(self.buyers.versions(), default=0) // self.MONTH_DIGITS + 1
        version = sequence_no * self.MONTH_DIGITS + month.year * 100 + month.month
        self.buyers.add_new(
            filter_purchases(transactions).dropna(subset="country"), version, max_rows
        )
        self._count_new_buyers()

    def _count_new_buyers(self) -> None:
        for version in sorted(
            set(self.buyers.versions()) - set(self.popularity.versions())
        ):
            month = datetime.date(*divmod(version % self.MONTH_DIGITS, 100), 1)
            increments = self.buyers.read_versions([version]).select(
                *self.KEYS, F.lit(1).alias("gain")
            )
            # popularity and last_gain never decrease, so the maximum over a product's history is the current value.
            updates = (
                increments.unionByName(
                    self.popularity.history(), allowMissingColumns=True
                )
                .groupBy(*self.KEYS)
                .agg(
                    (F.sum("gain") + F.coalesce(F.max("popularity"), F.lit(0))).alias(
                        "popularity"
                    ),
                    F.greatest(F.max("last_gain"), F.lit(month)).alias("last_gain"),
                )
            )
            self.popularity.write(updates.filter("popularity IS NOT NULL"), version)

    def catch_up(
        self,
        transactions: DataFrame,
        before: datetime.date | None = None,
        since: datetime.date | None = None,
    ) -> DataFrame:
        """Merge every ``load_date`` that is new or has new rows, month by month, and return the popularity table.

        For each date it contains, ``transactions`` must include all rows received so far. For dates already
        merged, only the date column is read. Dates before ``since`` are treated as final and filtered out at
        the scan. The month containing ``before`` and all later months are left for a future run.
        """
        load_date = F.col("load_date")
        merged_days = set(self.deliveries.read().collect())
        if since is not None:
            transactions = transactions.filter(load_date >= since)
        pending_days = sorted(
            set(transactions.groupBy(load_date).count().collect()) - merged_days
        )
        for month, month_days in groupby(
            pending_days, lambda day: day.load_date.replace(day=1)
        ):
            if before is None or month < before.replace(day=1):
                row_counts = dict(month_days)
                is_pending = load_date.between(
                    min(row_counts), max(row_counts)
                ) & load_date.isin(*row_counts)
                self.merge_month(
                    transactions.filter(is_pending), month, sum(row_counts.values())
                )
                log_entries = create_local_table(
                    transactions.sparkSession,
                    row_counts.items(),
                    self.deliveries.schema,
                )
                self.deliveries.write(log_entries.coalesce(1))
        return self.popularity.read()


class DailyCoresetStore:
    """Stores one weighted coreset of ``size`` points for each ``seen_ts`` date."""

    SCHEMA = "seen_date date, center_rank int, point_id bigint, coords array<double>, weight double"

    def __init__(self, spark: SparkSession, folder: str, size: int):
        self.size = size
        self.days = UpsertTable(
            spark, f"{folder}/daily_coresets", self.SCHEMA, ["seen_date"]
        )

    def refresh(self, points: DataFrame, new_points: DataFrame | None = None) -> None:
        """Rebuild the coresets for the dates in ``new_points``, the new or late-arriving rows of ``points``.

        Other dates are filtered out at the scan. Without ``new_points``, every date is rebuilt.
        """
        seen_ts = F.col("seen_ts")
        seen_date = F.col("seen_ts").cast("date")
        points = points.filter(seen_ts.isNotNull())
        if new_points is not None:
            dates = [
                date
                for (date,) in new_points.filter(seen_ts.isNotNull())
                .select(seen_date)
                .distinct()
                .collect()
            ]
            if not dates:
                return
            points = points.filter(
                seen_date.between(min(dates), max(dates)) & seen_date.isin(dates)
            )
        daily_points = points.select(seen_date.alias("seen_date"), "point_id", "coords")
        self.days.write(
            farthest_first_by(daily_points, ["seen_date"], self.size).drop(
                "gap", "radius"
            )
        )

    def summary(self) -> DataFrame:
        """Merge the daily coresets into one, returning ``center_rank``, ``point_id``, ``coords`` and ``weight``."""
        coresets = self.days.read().withColumn("whole", F.lit(True))
        return farthest_first_by(coresets, ["whole"], self.size).select(
            "center_rank", "point_id", "coords", "weight"
        )


class AssignmentStore:
    """Stores each point's assigned center, with ``old_rank`` and ``moved`` as of the latest rollout of new centers."""

    SCHEMA = "point_id bigint, coords array<double>, old_rank int, center_rank int, distance double, moved boolean"

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(
            spark, f"{folder}/assignments", self.SCHEMA, ["point_id"]
        )

    @staticmethod
    def _rows(assigned: DataFrame, old_rank_col: str) -> DataFrame:
        old_rank = F.col(old_rank_col)
        new_rank = F.col("center_rank")
        moved = (new_rank != old_rank).alias("moved")
        return assigned.select(
            "point_id",
            "coords",
            old_rank.alias("old_rank"),
            new_rank,
            "distance",
            moved,
        )

    def assign(self, points: DataFrame, centers: DataFrame) -> None:
        """Assign new points to the current centers and upsert the assignments."""
        self.table.write(
            self._rows(
                with_nearest(points.select("point_id", "coords"), centers),
                "center_rank",
            )
        )

    def roll_out(self, centers: DataFrame) -> None:
        """Reassign stored points to new centers, upserting only changed rows. Repeating a rollout writes nothing."""
        if centers.isEmpty():
            raise ValueError("cannot roll out an empty set of centers")
        stored = with_dimension(self.table.read(), get_dimension(centers))
        previous = stored.drop("old_rank").withColumnsRenamed(
            {"center_rank": "was_rank", "distance": "was_distance"}
        )
        is_changed = (F.col("center_rank") != F.col("was_rank")) | (
            F.col("distance") != F.col("was_distance")
        )
        # Also rewrite rows that moved in the previous rollout, to reset their moved flag.
        updates = checkpoint(
            with_nearest(previous, centers).filter(is_changed | F.col("moved"))
        )
        if not updates.filter(is_changed).isEmpty():
            self.table.write(self._rows(updates, "was_rank"))

    def read(self) -> DataFrame:
        """Return the stored assignments."""
        return self.table.read().drop("coords")
