"""Product popularity reports from raw transaction lines, and stored sketches of customer-product pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.checkpoints import checkpoint
from ballspark.operators import sketches
from ballspark.operators.partitioning import replicate_rows, create_local_table, spread
from ballspark.operators.popularity import (
    ALL_COUNTRIES,
    PAIR_KEYS,
    in_country,
    is_purchase,
    list_products,
    rank_products,
)
from ballspark.sources.lines import filter_rejected_lines
from ballspark.sources.outputs import AppendTable, publish_snapshot
from ballspark.sources.transactions import parse_transactions


def retail_report(
    lines: DataFrame, top: int, country: str = ALL_COUNTRIES
) -> DataFrame:
    """Return line counts with the ``top`` most popular products: all products if 0, none if negative.

    The top products have a ``rank``; the full list has a ``position`` in product order instead. Every
    row includes ``n_lines`` and ``n_rejected`` across all countries, and ``n_distinct_pairs`` for the
    selected country. A report with no products is a single row of counts. The lines are parsed only once.
    """
    return _build_report_and_rejects(
        parse_transactions(lines.select("line")), ["reason"], top, country
    )[0]


def transaction_report(
    transactions: DataFrame, top: int, country: str = ALL_COUNTRIES
) -> DataFrame:
    """Build ``retail_report`` from a typed table, with ``n_transactions`` replacing the two line counts."""
    report, _ = _build_report_and_rejects(
        transactions.withColumn("reason", F.lit(None).cast("string")),
        ["reason"],
        top,
        country,
    )
    return report.withColumnRenamed("n_lines", "n_transactions").drop("n_rejected")


def _build_report_and_rejects(
    rows: DataFrame, reject_cols: Sequence[str], top: int, country: str
) -> tuple[DataFrame, DataFrame]:
    """Return the report and the ``reject_cols`` of rejected rows (non-null ``reason``), computed in one pass."""
    require_integer("top", top)
    if not isinstance(country, str) or not country:
        raise ValueError(
            f"country must be a name or {ALL_COUNTRIES!r}, not {country!r}"
        )
    is_rejected = F.col("reason").isNotNull()
    is_counted = is_purchase() & in_country(country) & ~is_rejected
    reject_details = F.when(is_rejected, F.struct(*reject_cols)).alias("refused")
    # Keep non-purchase lines under a null product so the same aggregation yields the totals and the rejected rows.
    grouped = (
        rows.groupBy(
            *(F.when(is_counted, F.col(name)).alias(name) for name in PAIR_KEYS),
            reject_details,
        )
        .agg(F.count("*").alias("lines"))
        .groupBy("product_id", "refused")
        .agg(F.sum("lines").alias("lines"), F.count("customer_id").alias("popularity"))
    )
    metric_exprs = {
        "n_lines": "lines",
        "n_rejected": "if(refused IS NULL, 0, lines)",
        "n_distinct_pairs": "popularity",
    }
    observation = Observation()
    products = checkpoint(
        grouped.observe(
            observation,
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()),
        )
    )
    totals = {name: observation.get[name] or 0 for name in metric_exprs}
    popularity = products.filter(F.col("product_id").isNotNull()).select(
        "product_id", "popularity"
    )
    if top < 0 or not totals["n_distinct_pairs"]:
        rank_field = "position bigint" if top == 0 else "rank int"
        product_rows = create_local_table(
            rows.sparkSession,
            [(None, None, None)],
            f"{rank_field}, product_id string, popularity bigint",
        )
    elif top == 0:
        product_rows = list_products(popularity).orderBy("position")
    else:
        product_rows = rank_products(popularity, top)
    report = product_rows.withColumns(
        {name: F.lit(value).cast("bigint") for name, value in totals.items()}
    )
    return report, replicate_rows(
        products.filter("refused IS NOT NULL"), "lines", "copy"
    ).select("refused.*")


def run_retail_report(
    lines: DataFrame,
    output: str,
    top: int,
    country: str = ALL_COUNTRIES,
    partitions: int | None = None,
) -> DataFrame:
    """Write ``retail_report`` to ``output/report`` and malformed lines to ``output/quarantine``.

    ``partitions`` sets the minimum parallelism for parsing and does not affect the result.
    """
    if partitions is not None:
        lines = spread(lines, partitions)
    parsed = parse_transactions(lines)
    report, quarantine = _build_report_and_rejects(
        parsed, filter_rejected_lines(parsed).columns, top, country
    )
    publish_snapshot(quarantine, f"{output}/quarantine")
    return publish_snapshot(report, f"{output}/report")


def add_pair_sketches(transactions: DataFrame, output: str) -> DataFrame:
    """Append sketches of ``transactions`` to ``output/sketches`` and return rollup estimates over all stored sketches.

    Transactions can be batched in any way, and replaying them does not change the estimates.
    """
    schema = "country string, month_start date, customers binary, pairs binary"
    sketch_table = AppendTable(transactions.sparkSession, f"{output}/sketches", schema)
    sketch_table.write(sketches.pair_sketches(transactions))
    return sketches.roll_up_pair_sketches(sketch_table.read())
