"""Compute product popularity over a stream of transactions.

Repeat purchases and late data can arrive at any time, so there is no watermark: the state store keeps
one entry per distinct pair. Keying state by product and customer spreads a hot product across all
partitions, and duplicates of a hot pair are reduced by local deduplication before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballspark.operators.partitioning import deduplicate_within_blocks
from ballspark.operators.popularity import (
    count_buyers,
    product_customer_pairs,
    with_invoice_period,
)
from ballspark.sources.lines import filter_accepted_lines, filter_rejected_lines
from ballspark.sources.outputs import AppendTable, UpsertTable
from ballspark.sources.transactions import parse_transactions
from ballspark.streaming.jobs import StreamJob, start_query, make_stateful_batch_writer


def _deduplicate_pairs(transactions: DataFrame, *group_cols: str) -> DataFrame:
    return deduplicate_within_blocks(
        product_customer_pairs(transactions, by=group_cols)
    ).dropDuplicates()


def stream_product_popularity(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Upsert changed products into ``output/popularity`` and append malformed lines to ``output/quarantine``."""
    spark = lines.sparkSession
    parsed_df = parse_transactions(lines)
    schema = "product_id string, popularity bigint"
    table = UpsertTable(
        spark, f"{output}/popularity", schema, ["product_id"], owned=True
    )
    quarantine_table = AppendTable(
        spark,
        f"{output}/quarantine",
        "file_name string, reason string, line string",
        owned=True,
    )
    popularity_df = count_buyers(_deduplicate_pairs(filter_accepted_lines(parsed_df)))
    queries = [
        start_query(
            popularity_df,
            make_stateful_batch_writer(table),
            output,
            "popularity",
            every,
            "update",
        ),
        start_query(
            filter_rejected_lines(parsed_df),
            quarantine_table.write,
            output,
            "quarantine",
            every,
        ),
    ]
    return StreamJob(queries, table)


def stream_distinct_pairs(
    transactions: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Append each product-customer pair to ``output/pairs`` when its first purchase arrives."""
    schema = "product_id string, customer_id bigint"
    table = AppendTable(
        transactions.sparkSession, f"{output}/pairs", schema, owned=True
    )
    return StreamJob(
        [
            start_query(
                _deduplicate_pairs(transactions),
                make_stateful_batch_writer(table),
                output,
                "pairs",
                every,
            )
        ],
        table,
    )


def stream_daily_popularity(
    transactions: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Upsert distinct buyer counts by invoice date and product into ``output/daily_popularity``, including late data."""
    schema = "invoice_date date, product_id string, popularity bigint"
    keys = ["invoice_date", "product_id"]
    table = UpsertTable(
        transactions.sparkSession,
        f"{output}/daily_popularity",
        schema,
        keys,
        owned=True,
    )
    dated_df = with_invoice_period(transactions, "invoice_date")
    popularity_df = count_buyers(
        _deduplicate_pairs(dated_df, "invoice_date"), ["invoice_date"]
    )
    return StreamJob(
        [
            start_query(
                popularity_df,
                make_stateful_batch_writer(table),
                output,
                "daily_popularity",
                every,
                "update",
            )
        ],
        table,
    )
