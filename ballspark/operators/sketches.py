"""Approximate distinct counts using HyperLogLog sketches.

Only one sketch per group and task is shuffled, instead of every distinct product-customer pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.operators.popularity import (
    PAIR_KEYS,
    filter_purchases,
    with_invoice_period,
)
from ballspark.operators.ranking import top_rows

# 2 ** 14 registers give a standard error of 0.8%. Low-cardinality sketches are nearly exact and use less space.
LOG_REGISTERS = 14


def approx_product_popularity(
    transactions: DataFrame, log_registers: int = LOG_REGISTERS
) -> DataFrame:
    """Estimate the number of distinct buyers of each purchased product."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_registers))
    return (
        filter_purchases(transactions)
        .groupBy("product_id")
        .agg(estimate.alias("popularity_estimate"))
    )


def approx_top_products(
    transactions: DataFrame, count: int, log_registers: int = LOG_REGISTERS
) -> DataFrame:
    """Return the top ``count`` products by estimated popularity, with a 1-based ``rank``."""
    require_integer("count", count, 1)
    estimates_df = approx_product_popularity(transactions, log_registers)
    return top_rows(estimates_df, "popularity_estimate", "product_id", count).select(
        "rank", *estimates_df.columns
    )


def pair_sketches(
    transactions: DataFrame, log_registers: int = LOG_REGISTERS
) -> DataFrame:
    """Build mergeable sketches of distinct ``customers`` and product-customer ``pairs`` per country and month."""
    purchases = with_invoice_period(
        filter_purchases(transactions), "month_start", "month"
    )
    return (
        purchases.filter(F.col("country").isNotNull())
        .groupBy("country", "month_start")
        .agg(
            F.hll_sketch_agg("customer_id", log_registers).alias("customers"),
            F.hll_sketch_agg(F.xxhash64(*PAIR_KEYS), log_registers).alias("pairs"),
        )
    )


def roll_up_pair_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per country and month, per country, per month and overall.

    A null grouping column marks a total over that column. A group may have duplicate or overlapping
    sketches, since a sketch union does not double-count.
    """
    return sketches.cube("country", "month_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("pairs_estimate"),
    )
