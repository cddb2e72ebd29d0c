"""Product popularity queries over the typed transactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballspark.checkpoints import new_scratch_dir
from ballspark.operators import (
    audiences,
    partitioning,
    popularity,
    sketches,
    suggestions,
)
from ballspark.plans.retail import add_pair_sketches, transaction_report
from ballspark.queries.inputs import load_transactions
from ballspark.queries.sql_parts import PURCHASES_CTE
from ballspark.sources.transactions import TYPED_COLUMNS

COUNTRY = "Ostrevia"

ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM invoice_lines"


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all transactions, before any filtering."""
    return partitioning.row_count(load_transactions(spark, sf_dir))


FILTER_PURCHASES_SQL = f"WITH {PURCHASES_CTE} SELECT product_id, quantity, customer_id, country FROM purchases"


def filter_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transactions with a positive quantity and non-null customer and product IDs."""
    return popularity.filter_purchases(load_transactions(spark, sf_dir)).select(
        *TYPED_COLUMNS
    )


FILTER_COUNTRY_SQL = f"SELECT product_id, quantity, customer_id, country FROM invoice_lines WHERE country = '{COUNTRY}'"


def filter_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all transactions for one country, including returns."""
    return popularity.filter_country(load_transactions(spark, sf_dir), COUNTRY).select(
        *TYPED_COLUMNS
    )


PRODUCT_CUSTOMER_PAIRS_SQL = f"""WITH {PURCHASES_CTE}
SELECT product_id, customer_id FROM purchases WHERE country = '{COUNTRY}'"""


def product_customer_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one country's purchases as product-customer pairs, including duplicates."""
    return popularity.product_customer_pairs(load_transactions(spark, sf_dir), COUNTRY)


DISTINCT_PAIRS_SQL = (
    f"WITH {PURCHASES_CTE} SELECT DISTINCT product_id, customer_id FROM purchases"
)


def distinct_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct product-customer pairs across all purchases."""
    return popularity.distinct_pairs(load_transactions(spark, sf_dir))


PRODUCT_POPULARITY_SQL = f"""WITH {PURCHASES_CTE}
SELECT product_id, count(DISTINCT customer_id) AS popularity FROM purchases GROUP BY product_id"""


def product_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct buyers per product."""
    return popularity.product_popularity(load_transactions(spark, sf_dir))


TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY popularity DESC, product_id)::INT AS rank, *
FROM ({PRODUCT_POPULARITY_SQL}) QUALIFY rank <= 10"""


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 products by distinct buyer count."""
    return popularity.top_products(load_transactions(spark, sf_dir), 10)


POPULARITY_LISTING_SQL = f"""
SELECT row_number() OVER (ORDER BY product_id) AS position, * FROM ({PRODUCT_POPULARITY_SQL})"""


def popularity_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's popularity, with row numbers ordered by product ID."""
    return popularity.popularity_listing(load_transactions(spark, sf_dir))


RETAIL_REPORT_SQL = f"""WITH products AS (
    SELECT product_id, count(DISTINCT customer_id) AS popularity FROM ({PRODUCT_CUSTOMER_PAIRS_SQL}) GROUP BY product_id
), counts AS (
    SELECT count(*) AS n_transactions, (SELECT coalesce(sum(popularity), 0)::BIGINT FROM products) AS n_distinct_pairs
    FROM invoice_lines
)
SELECT * FROM (SELECT row_number() OVER (ORDER BY popularity DESC, product_id)::INT AS rank, * FROM products)
RIGHT JOIN counts ON rank <= 10"""


def retail_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the total transaction count, plus one country's distinct pair count and top 10 products."""
    return transaction_report(load_transactions(spark, sf_dir), top=10, country=COUNTRY)


MAX_POPULARITY_SQL = f"""WITH {PURCHASES_CTE}
SELECT product_id, count(DISTINCT customer_id) AS max_popularity, country
FROM purchases WHERE country IS NOT NULL GROUP BY product_id, country
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY max_popularity DESC, country) = 1"""


def max_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's maximum per-country popularity and the corresponding country."""
    return popularity.max_popularity(
        popularity.popularity_per_country(load_transactions(spark, sf_dir))
    )


COUNTRY_SUMMARY_SQL = """WITH scoped AS (
    SELECT false AS is_total, * FROM invoice_lines WHERE country IS NOT NULL
    UNION ALL SELECT true, * REPLACE ('all' AS country) FROM invoice_lines
), counted AS (
    SELECT is_total, country, count(*) AS n_transactions, count(*) FILTER (bought) AS n_purchases,
           count(DISTINCT (product_id, customer_id)) FILTER (bought) AS n_distinct_pairs,
           count(DISTINCT product_id) FILTER (bought) AS n_products,
           count(DISTINCT customer_id) FILTER (bought) AS n_customers
    FROM (SELECT *, quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL AS bought FROM scoped)
    GROUP BY is_total, country
)
SELECT * FROM counted UNION ALL SELECT true, 'all', 0, 0, 0, 0, 0 WHERE NOT EXISTS (FROM counted)"""


def country_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count transactions, purchases, and distinct pairs, products and buyers per country, with a grand total."""
    return popularity.country_summary(load_transactions(spark, sf_dir))


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""WITH {PURCHASES_CTE}, overall AS (
    SELECT product_id, row_number() OVER (ORDER BY count(DISTINCT customer_id) DESC, product_id) AS overall_rank
    FROM purchases GROUP BY product_id
), local AS (
    SELECT country, product_id, count(DISTINCT customer_id) AS popularity
    FROM purchases WHERE country IS NOT NULL GROUP BY ALL
)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id)::INT AS rank,
       product_id, popularity, overall_rank
FROM local JOIN overall USING (product_id) QUALIFY rank <= 10"""


def top_products_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 products per country, along with their overall rank."""
    return popularity.top_products_per_country(load_transactions(spark, sf_dir), 10)


MONTHLY_TOP_PRODUCTS_SQL = f"""WITH {PURCHASES_CTE}, monthly AS (
    SELECT date_trunc('month', invoice_ts)::DATE AS month_start, product_id, count(DISTINCT customer_id) AS popularity
    FROM purchases WHERE invoice_ts IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY popularity DESC, product_id) AS rank FROM monthly
)
SELECT now.month_start, now.rank::INT AS rank, now.product_id, now.popularity, earlier.rank AS previous_rank
FROM ranked now LEFT JOIN ranked earlier
  ON earlier.product_id = now.product_id AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
WHERE now.rank <= 20"""


def monthly_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 products per month, along with their rank in the previous month."""
    return popularity.monthly_top_products(load_transactions(spark, sf_dir), 20)


TRAILING_POPULARITY_SQL = f"""WITH {PURCHASES_CTE}, days AS (
    SELECT DISTINCT product_id, customer_id, invoice_ts::DATE AS day FROM purchases WHERE invoice_ts IS NOT NULL
), sundays AS (
    SELECT DISTINCT product_id, day + ahead::INT AS week_end FROM days, range(28) AS t(ahead) WHERE isodow(week_end) = 7
)
SELECT product_id, week_end, count(DISTINCT customer_id) FILTER (day > week_end - 28) AS popularity,
       count(DISTINCT customer_id) AS popularity_to_date
FROM sundays JOIN days USING (product_id) WHERE day <= week_end GROUP BY ALL"""


def trailing_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct buyers per product and week, over a trailing 28-day window and cumulatively."""
    return popularity.trailing_popularity(load_transactions(spark, sf_dir), weeks=4)


SHARED_BUYER_PRODUCTS_SQL = f"""WITH pairs AS ({DISTINCT_PAIRS_SQL}), shared AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers,
           count(*) / (any_value(top.popularity) + any_value(other.popularity) - count(*)) AS overlap
    FROM ({PRODUCT_POPULARITY_SQL} ORDER BY popularity DESC, product_id LIMIT 20) top
    JOIN pairs a USING (product_id) JOIN pairs b USING (customer_id)
    JOIN ({PRODUCT_POPULARITY_SQL}) other ON other.product_id = b.product_id
    WHERE a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY overlap DESC, other_product_id)::INT AS rank,
       other_product_id, shared_buyers, overlap
FROM shared QUALIFY rank <= 5"""


def shared_buyer_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each of the top 20 products, return the 5 most similar products by Jaccard similarity of buyers."""
    return audiences.shared_buyer_products(
        distinct_pairs(spark, sf_dir), anchors=20, partners=5
    )


BUYER_COVERAGE_PRODUCTS_SQL = f"""WITH RECURSIVE pairs AS MATERIALIZED ({DISTINCT_PAIRS_SQL}), picks AS (
    SELECT 0 AS step, []::VARCHAR[] AS picked, 0::BIGINT AS new_buyers
    UNION ALL (
        SELECT step + 1, list_append(picked, product_id), count(*) FROM picks, pairs
        WHERE step < 10
          AND customer_id NOT IN (SELECT customer_id FROM picks, pairs WHERE list_contains(picked, product_id))
        GROUP BY step, picked, product_id ORDER BY count(*) DESC, product_id LIMIT 1
    )
)
SELECT step, picked[step] AS product_id, new_buyers, sum(new_buyers) OVER (ORDER BY step)::BIGINT AS reached_buyers
FROM picks WHERE step > 0"""


def buyer_coverage_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 10 products by greedy maximum coverage of distinct buyers."""
    return audiences.select_max_coverage_products(distinct_pairs(spark, sf_dir), 10)


def approx_product_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct buyer count per product without storing customer IDs."""
    return sketches.approx_product_popularity(load_transactions(spark, sf_dir))


def approx_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 products by estimated popularity."""
    return sketches.approx_top_products(load_transactions(spark, sf_dir), 20)


def approx_pair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate buyer and pair counts for every country and month rollup from persisted sketches."""
    return add_pair_sketches(
        load_transactions(spark, sf_dir), new_scratch_dir(spark, "pair-sketches")
    )


BUYER_SUGGESTIONS_SQL = f"""WITH {PURCHASES_CTE}, chart AS (
    SELECT country, product_id, count(DISTINCT customer_id) AS popularity FROM purchases GROUP BY ALL
), homes AS (
    SELECT customer_id, country FROM purchases WHERE country IS NOT NULL GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT product_id) DESC, country) = 1
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY popularity DESC, product_id)::INT AS rank,
       country, product_id, popularity
FROM homes JOIN chart USING (country) ANTI JOIN purchases USING (customer_id, product_id) QUALIFY rank <= 5"""


def buyer_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend to each buyer the 5 most popular products in their country that they have not yet purchased."""
    return suggestions.buyer_suggestions(load_transactions(spark, sf_dir), 5)
