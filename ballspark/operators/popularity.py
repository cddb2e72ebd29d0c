"""Product popularity: the number of distinct customers who bought a product.

Input is a transaction table with ``product_id``, ``quantity``, ``customer_id`` and ``country``, plus
``invoice_ts`` for time-based operators. Strings are compared exactly, and returns do not offset purchases.

Distinct buyers are always counted in two stages, first by product and customer and then by product,
each with a partial aggregate before its shuffle. No task ever holds all the buyers of a hot product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint_with_count
from ballspark.operators.partitioning import create_local_table
from ballspark.operators.ranking import top_per_group, top_rows, with_position

ALL_COUNTRIES = "all"
PAIR_KEYS = ("product_id", "customer_id")


def is_purchase() -> Column:
    """Return a predicate for rows with a positive quantity and non-null product and customer ids."""
    return (
        (F.col("quantity") > 0)
        & F.col("product_id").isNotNull()
        & F.col("customer_id").isNotNull()
    )


def in_country(country: str) -> Column:
    """Return a predicate for the rows of one country, or for all rows if ``country`` is ``"all"``."""
    return F.lit(True) if country == ALL_COUNTRIES else F.col("country") == country


def popularity_order() -> list[Column]:
    """Return the sort order used by all rankings: popularity descending, then product id ascending."""
    return [F.desc("popularity"), F.asc("product_id")]


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Keep the rows that are purchases."""
    return transactions.filter(is_purchase())


def filter_country(transactions: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Keep the rows of one country, or all rows for ``"all"``."""
    return transactions.filter(in_country(country))


def product_customer_pairs(
    transactions: DataFrame, country: str = ALL_COUNTRIES, by: Sequence[str] = ()
) -> DataFrame:
    """Select the ``by`` columns and the product-customer pair of each purchase, keeping duplicates."""
    return filter_purchases(filter_country(transactions, country)).select(
        *by, *PAIR_KEYS
    )


def distinct_pairs(
    transactions: DataFrame, country: str = ALL_COUNTRIES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct product-customer pairs within each ``by`` group."""
    return product_customer_pairs(transactions, country, by).distinct()


def count_buyers(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute popularity from deduplicated product-customer pairs."""
    return pairs.groupBy(*by, "product_id").agg(F.count("*").alias("popularity"))


def product_popularity(
    transactions: DataFrame, country: str = ALL_COUNTRIES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the popularity of each purchased product within each ``by`` group."""
    return count_buyers(distinct_pairs(transactions, country, by), by)


def popularity_per_country(transactions: DataFrame) -> DataFrame:
    """Compute product popularity per country, excluding rows with a null country."""
    return product_popularity(
        transactions.filter(F.col("country").isNotNull()), by=["country"]
    )


def max_popularity(popularity: DataFrame, group_col: str = "country") -> DataFrame:
    """Return each product's highest popularity and the lowest ``group_col`` value at which it is reached."""
    best = F.min(F.struct((-F.col("popularity")).alias("negated"), group_col))
    return (
        popularity.groupBy("product_id")
        .agg(best.alias("best"))
        .select(
            "product_id",
            (-F.col("best.negated")).alias("max_popularity"),
            F.col("best")[group_col].alias(group_col),
        )
    )


def rank_products(popularity: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` rows of a popularity table with a 1-based ``rank``."""
    require_integer("count", count, 1)
    return top_rows(popularity, "popularity", "product_id", count).select(
        "rank", *popularity.columns
    )


def list_products(popularity: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to every row of a popularity table, in lexicographic product id order."""
    numbered = with_position(*checkpoint_with_count(popularity), F.col("product_id"))
    return numbered.select("position", *popularity.columns)


def top_products(
    transactions: DataFrame, count: int, country: str = ALL_COUNTRIES
) -> DataFrame:
    """Return the ``count`` products with the most distinct buyers."""
    return rank_products(product_popularity(transactions, country), count)


def popularity_listing(
    transactions: DataFrame, country: str = ALL_COUNTRIES
) -> DataFrame:
    """Return the popularity of every purchased product, numbered in product id order."""
    return list_products(product_popularity(transactions, country))


def with_popularity_rank(
    popularity: DataFrame, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank all products by popularity within each ``by`` group, with no top-N cutoff."""
    sort_key = F.struct((-F.col("popularity")).alias("negated"), "product_id")
    return with_position(*checkpoint_with_count(popularity), sort_key, by, rank_col)


def country_summary(transactions: DataFrame) -> DataFrame:
    """Count transactions, purchases, distinct pairs, products and buyers per country and in total.

    Rows with a null country count only toward the total row, which is present even for empty input.
    """
    purchase_cols = [
        F.when(is_purchase(), F.col(name)).alias(name) for name in PAIR_KEYS
    ]
    pairs = (
        transactions.select(
            "country",
            *purchase_cols,
            F.explode(F.array(F.lit(False), F.lit(True))).alias("is_total"),
        )
        .withColumn(
            "country",
            F.when(F.col("is_total"), ALL_COUNTRIES).otherwise(F.col("country")),
        )
        .filter(F.col("country").isNotNull())
        .groupBy("is_total", "country", *PAIR_KEYS)
        .agg(F.count("*").alias("rows"))
    )
    zero_total = create_local_table(
        transactions.sparkSession,
        [(True, ALL_COUNTRIES, 0)],
        "is_total boolean, country string, rows bigint",
    )
    return (
        pairs.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("is_total", "country")
        .agg(
            F.sum("rows").alias("n_transactions"),
            F.sum(
                F.when(F.col("product_id").isNotNull(), F.col("rows")).otherwise(0)
            ).alias("n_purchases"),
            F.count("product_id").alias("n_distinct_pairs"),
            F.count_distinct("product_id").alias("n_products"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )


def top_products_per_country(transactions: DataFrame, count: int) -> DataFrame:
    """Return each country's ``count`` most popular products, with their overall rank across all countries."""
    country_top = top_per_group(
        popularity_per_country(transactions), ["country"], popularity_order(), count
    )
    overall_ranks = with_popularity_rank(
        product_popularity(transactions), "overall_rank"
    )
    return country_top.join(overall_ranks.drop("popularity"), "product_id").select(
        "country", "rank", "product_id", "popularity", "overall_rank"
    )


def with_invoice_period(
    transactions: DataFrame, period_col: str, unit: str | None = None
) -> DataFrame:
    """Add the invoice date, optionally truncated to ``week`` or ``month``. Drops rows with a null ``invoice_ts``."""
    invoice_date = F.col("invoice_ts").cast("date")
    return transactions.filter(F.col("invoice_ts").isNotNull()).withColumn(
        period_col, F.trunc(invoice_date, unit) if unit else invoice_date
    )


def monthly_top_products(transactions: DataFrame, count: int) -> DataFrame:
    """Return each month's ``count`` most popular products, with their rank in the previous month."""
    monthly = with_invoice_period(transactions, "month_start", "month")
    ranked = with_popularity_rank(
        product_popularity(monthly, by=["month_start"]), "rank", ["month_start"]
    )
    monthly_top = ranked.filter(F.col("rank") <= count).withColumn(
        "rank", F.col("rank").cast("int")
    )
    previous_ranks = ranked.select(
        F.add_months("month_start", 1).alias("month_start"),
        "product_id",
        F.col("rank").alias("previous_rank"),
    )
    return monthly_top.join(
        previous_ranks, ["month_start", "product_id"], "left"
    ).select("month_start", "rank", "product_id", "popularity", "previous_rank")


def trailing_popularity(transactions: DataFrame, weeks: int = 4) -> DataFrame:
    """Count each product's distinct buyers as of each Sunday, over the trailing ``weeks`` weeks and to date.

    A buyer is emitted once for each Sunday whose window contains one of their purchases, and flagged
    as new on the first, so both distinct counts become plain sums. The data collected or windowed
    per key is bounded by the number of calendar weeks.
    """
    require_integer("weeks", weeks, 1)
    pairs = distinct_pairs(
        with_invoice_period(transactions, "monday", "week"), by=["monday"]
    )
    last_seen = F.lag("monday").over(
        Window.partitionBy("customer_id", "product_id").orderBy("monday")
    )
    weeks_since_last_seen = (F.datediff("monday", "last_seen") / 7).cast("int")
    uncounted_offsets = F.sequence(
        F.greatest(weeks - weeks_since_last_seen, F.lit(0)), F.lit(weeks - 1)
    )
    weekly = (
        pairs.withColumn("last_seen", last_seen)
        .withColumn("ahead", F.explode(uncounted_offsets))
        .groupBy(
            "product_id", F.date_add("monday", 7 * F.col("ahead") + 6).alias("week_end")
        )
        .agg(
            F.count("*").alias("popularity"),
            F.count_if(F.col("last_seen").isNull() & (F.col("ahead") == 0)).alias(
                "new_buyers"
            ),
        )
    )
    cumulative_buyers = F.sum("new_buyers").over(
        Window.partitionBy("product_id").orderBy("week_end")
    )
    return weekly.select(
        "product_id",
        "week_end",
        "popularity",
        cumulative_buyers.alias("popularity_to_date"),
    )
