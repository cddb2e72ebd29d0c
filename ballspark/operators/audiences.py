"""Audience overlap between products, computed from distinct (customer, product) pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint
from ballspark.functions.columns import array_literal
from ballspark.operators.partitioning import lookup_join, create_local_table
from ballspark.operators.popularity import count_buyers, rank_products
from ballspark.operators.ranking import top_per_group

# Number of candidate products per pass of the greedy maximum coverage search. Their buyers are grouped
# into at most 2 ** SHORTLIST_SIZE bitmasks, which bounds the rows collected to the driver.
SHORTLIST_SIZE = 16


def shared_buyer_products(pairs: DataFrame, anchors: int, partners: int) -> DataFrame:
    """Return the ``partners`` most similar products for each of the ``anchors`` most popular products.

    ``overlap`` is the Jaccard similarity: customers who bought both divided by customers who bought either.
    Each pair is joined only to the anchors that its customer bought, which avoids a full basket self-join.
    """
    require_integer("partners", partners, 1)
    pairs = checkpoint(pairs)
    popularity = checkpoint(count_buyers(pairs))
    anchors_by_customer = (
        lookup_join(
            pairs, rank_products(popularity, anchors).drop("rank"), ["product_id"]
        )
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("product_id", "popularity")).alias("anchors"))
    )
    other_pairs = pairs.withColumnRenamed("product_id", "other_product_id")
    co_purchases = (
        lookup_join(other_pairs, anchors_by_customer, ["customer_id"], width=anchors)
        .select("other_product_id", F.inline("anchors"))
        .filter(F.col("product_id") != F.col("other_product_id"))
        .groupBy("product_id", "popularity", "other_product_id")
        .agg(F.count("*").alias("shared_buyers"))
        .join(
            popularity.toDF("other_product_id", "other_popularity"), "other_product_id"
        )
    )
    union_size = (
        F.col("popularity") + F.col("other_popularity") - F.col("shared_buyers")
    )
    scored = co_purchases.withColumn("overlap", F.col("shared_buyers") / union_size)
    return top_per_group(
        scored, ["product_id"], [F.desc("overlap"), "other_product_id"], partners
    ).select("product_id", "rank", "other_product_id", "shared_buyers", "overlap")


def select_max_coverage_products(pairs: DataFrame, count: int) -> DataFrame:
    """Greedily select up to ``count`` products, each covering the most buyers not yet covered.

    Each pass shortlists the products with the most uncovered buyers, and selects from them as long as the
    selection is guaranteed to outrank every product outside the shortlist. Covered buyers are then dropped.
    """
    require_integer("count", count, 1)
    uncovered_pairs, selected = checkpoint(pairs), []
    while (
        top_products := rank_products(count_buyers(uncovered_pairs), SHORTLIST_SIZE + 1)
        .orderBy("rank")
        .collect()
    ):
        shortlist = sorted(row.product_id for row in top_products[:SHORTLIST_SIZE])
        position = F.array_position(
            array_literal(shortlist, "string"), F.col("product_id")
        )
        buyer_masks = (
            uncovered_pairs.filter(F.col("product_id").isin(shortlist))
            .groupBy("customer_id")
            .agg(F.bit_or(F.pow(2, position - 1).cast("int")).alias("bought"))
        )
        mask_counts = buyer_masks.groupBy("bought").count().toArrow()
        best_excluded = (
            top_products[SHORTLIST_SIZE] if len(top_products) > SHORTLIST_SIZE else None
        )
        newly_selected = _greedy_select_from_shortlist(
            shortlist,
            mask_counts["bought"].to_numpy(),
            mask_counts["count"].to_numpy(),
            best_excluded,
        )
        selected += newly_selected
        if len(selected) >= count:
            break
        selected_mask = sum(
            1 << shortlist.index(product) for product, _ in newly_selected
        )
        covered_buyers = buyer_masks.filter(
            F.col("bought").bitwiseAND(selected_mask) != 0
        ).select("customer_id")
        uncovered_pairs = checkpoint(
            lookup_join(uncovered_pairs, covered_buyers, ["customer_id"], "anti")
        )
    cumulative_buyers = np.cumsum([gain for _, gain in selected]).tolist()
    return create_local_table(
        pairs.sparkSession,
        [
            (step + 1, *selection, cumulative_buyers[step])
            for step, selection in enumerate(selected[:count])
        ],
        "step int, product_id string, new_buyers bigint, reached_buyers bigint",
    )


def _greedy_select_from_shortlist(
    shortlist: list[str],
    purchase_masks: np.ndarray,
    buyer_counts: np.ndarray,
    best_excluded: Row | None,
) -> list[tuple[str, int]]:
    """Return greedily selected products and their marginal gains, given the buyer count of each shortlist subset."""
    incidence = (purchase_masks >> np.arange(len(shortlist))[:, None]) & 1
    selected = []
    while buyer_counts.any():
        gains = incidence @ buyer_counts
        best = gains.argmax()
        if best_excluded and (-gains[best], shortlist[best]) > (
            -best_excluded.popularity,
            best_excluded.product_id,
        ):
            break
        selected.append((shortlist[best], int(gains[best])))
        buyer_counts = buyer_counts * (1 - incidence[best])
    return selected
