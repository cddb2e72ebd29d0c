"""Suggest to each buyer the most popular products in their country that they have not bought yet."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint
from ballspark.limits import Limits, get_shuffle_partitions
from ballspark.operators.partitioning import group_sizes, lookup_join, replicate_rows
from ballspark.operators.popularity import (
    count_buyers,
    distinct_pairs,
    filter_purchases,
    with_popularity_rank,
)
from ballspark.operators.ranking import top_per_group
from ballspark.session import session_setting

# Light buyers only need the top of each ranking, so the rankings of about this many countries fit in a broadcast.
BROADCAST_CHARTS = 256


def buyer_suggestions(transactions: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` products per ``customer_id``, with a 1-based ``rank``, ``country`` and ``popularity``.

    A buyer's country is the one where they bought the most distinct products, with ties broken by name.
    Buyers without a country get no suggestions. Products they have bought in any country are excluded.

    Buyers are never cross-joined with the catalog: the suggestions for a buyer with n purchases are among the top
    n + ``count`` products in the country's ranking, so the work is proportional to the number of purchases.

    Light buyers' purchases are shuffled once, by customer, and the top of each ranking is broadcast to them. Heavy
    buyers' purchases stay distributed across all tasks to avoid skew. This scans the transactions three times, so
    persist them if they are expensive to compute.
    """
    require_integer("count", count, 1)
    spark = transactions.sparkSession
    light_purchases, heavy_purchases = _split_light_and_heavy_buyers(
        filter_purchases(transactions)
    )
    with _reuse_partitioning(spark):
        # The partial and final aggregations run in the same task, so give each task half the usual number of rows.
        repartitioned_df = light_purchases.repartition(
            2 * get_shuffle_partitions(light_purchases), "customer_id"
        )
        light_pairs = checkpoint(distinct_pairs(repartitioned_df, by=["country"]))
    heavy_pairs = checkpoint(distinct_pairs(heavy_purchases, by=["country"]))
    popularity_df = count_buyers(
        light_pairs.union(heavy_pairs).filter("country IS NOT NULL"), ["country"]
    )
    rankings_df = checkpoint(with_popularity_rank(popularity_df, "place", ["country"]))
    with _reuse_partitioning(spark):
        light_suggestions = _suggest(light_pairs, rankings_df, count)
    return light_suggestions.union(_suggest(heavy_pairs, rankings_df, count))


def _split_light_and_heavy_buyers(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchases into those of light buyers and those of heavy buyers, by purchase count per customer."""
    max_light_rows = Limits.of(purchases).broadcast_rows // BROADCAST_CHARTS
    heavy_buyers = checkpoint(
        group_sizes(purchases, ["customer_id"])
        .filter(F.col("_rows") > max_light_rows)
        .drop("_rows")
    )
    return tuple(
        lookup_join(purchases, heavy_buyers, ["customer_id"], how)
        for how in ("anti", "semi")
    )


@contextmanager
def _reuse_partitioning(spark: SparkSession) -> Iterator[None]:
    """Preserve partitioning across checkpoints and let joins reuse a partitioning on a subset of the join keys."""
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(
            spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
        ),
    ):
        yield


def _suggest(pairs: DataFrame, chart: DataFrame, count: int) -> DataFrame:
    """Compute suggestions for a subset of buyers, given all of their distinct ``pairs`` per country."""
    has_country = F.col("country").isNotNull()
    primary_country = F.min(F.when(has_country, F.struct(-F.col("count"), "country")))[
        "country"
    ].alias("country")
    counts_by_buyer = checkpoint(
        pairs.groupBy("customer_id", "country").count()
    ).groupBy("customer_id")
    buyers_df = checkpoint(
        counts_by_buyer.agg(
            primary_country, (F.sum("count") + count).alias("depth")
        ).filter(has_country)
    )

    buyer_products_df = lookup_join(pairs.drop("country"), buyers_df, ["customer_id"])
    top_rankings_df = _truncate_rankings(chart, buyers_df, "depth").drop("popularity")
    ranked_purchases_df = lookup_join(
        buyer_products_df, top_rankings_df, ["country", "product_id"]
    )
    purchased_ranks_df = checkpoint(
        ranked_purchases_df.filter("place <= depth").select("customer_id", "place")
    )
    candidates_df = replicate_rows(buyers_df, "depth", "place").join(
        purchased_ranks_df.hint("merge"), ["customer_id", "place"], "anti"
    )
    suggestions_df = checkpoint(
        top_per_group(candidates_df.drop("depth"), ["customer_id"], ["place"], count)
    )
    return lookup_join(
        suggestions_df,
        _truncate_rankings(chart, suggestions_df, "place"),
        ["country", "place"],
    ).select("customer_id", "rank", "country", "product_id", "popularity")


def _truncate_rankings(chart: DataFrame, rows: DataFrame, place: str) -> DataFrame:
    """Truncate each country's ranking at that country's maximum value of the ``place`` column in ``rows``."""
    cutoffs_df = rows.groupBy("country").agg(F.max(place).alias("last_place"))
    return (
        lookup_join(chart, cutoffs_df, ["country"])
        .filter("place <= last_place")
        .drop("last_place")
    )
