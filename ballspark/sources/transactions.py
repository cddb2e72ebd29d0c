"""Parse comma-separated transaction lines, by default without a header or quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.functions.columns import evaluate_once
from ballspark.functions.parsing import is_blank, parse_integer
from ballspark.sources.lines import (
    filter_accepted_lines,
    read_lines,
    raise_on_rejected_lines,
    filter_rejected_lines,
    with_line_numbers,
)

# Input fields in positional order. Extra trailing fields are ignored.
TRANSACTION_FIELDS = (
    "invoice_no",
    "product_id",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
)

TYPED_COLUMNS = ("product_id", "quantity", "customer_id", "country")


def _split_fields(quote: str | None) -> Column:
    """Split the ``line`` column into fields, ignoring commas enclosed in ``quote`` characters."""
    if quote is None:
        return F.split("line", ",", len(TRANSACTION_FIELDS) + 1)
    if len(quote) != 1 or quote == ",":
        raise ValueError(
            f"quote must be one character other than a comma, not {quote!r}"
        )
    quote_re = f"\\x{{{ord(quote):x}}}"
    quoted_field_re = f"{quote_re}(?:[^{quote_re}]++|{quote_re}{quote_re})*+{quote_re}"

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit(2 * quote), F.lit(quote)
        )
        return F.when(field.rlike(rf"\A{quoted_field_re}\z"), unescaped).otherwise(
            field
        )

    return F.transform(
        F.regexp_extract_all(
            F.concat("line", F.lit(",")), F.lit(f"({quoted_field_re}|[^,]*),")
        ),
        unquote,
    )


def parse_transactions(lines: DataFrame, quote: str | None = None) -> DataFrame:
    """Parse each line into typed columns and add a rejection ``reason``, which is null for valid lines.

    The quantity must be a 32-bit integer, and the customer ID must be absent or a 64-bit integer.
    Whitespace is not trimmed. A missing or empty customer ID or country becomes null. Supports both
    batch and streaming DataFrames.
    """
    fields = {
        name: F.get("_fields", position)
        for position, name in enumerate(TRANSACTION_FIELDS)
    }
    split_df = lines.withColumn("_fields", evaluate_once(_split_fields(quote)))
    typed_struct = F.struct(
        fields["product_id"].alias("product_id"),
        parse_integer(fields["quantity"], "int").alias("quantity"),
        parse_integer(fields["customer_id"], "bigint").alias("customer_id"),
        F.nullif(fields["country"], F.lit("")).alias("country"),
    )
    reason = (
        F.when(is_blank(F.col("line")), "blank")
        .when(fields["quantity"].isNull(), "too_short")
        .when(F.col("_typed.quantity").isNull(), "bad_quantity")
        .when(
            (fields["customer_id"] != "") & F.col("_typed.customer_id").isNull(),
            "bad_customer",
        )
    )
    return split_df.withColumn("_typed", evaluate_once(typed_struct)).select(
        *lines.columns, "_typed.*", reason.alias("reason")
    )


def numbered_transactions(
    lines: DataFrame, header: bool = False, quote: str | None = None
) -> DataFrame:
    """Parse ``lines`` and add a per-file ``line_no``. If ``header`` is set, skip each file's first line."""
    numbered_df = with_line_numbers(lines)
    return parse_transactions(
        numbered_df.filter(F.col("line_no") > 1) if header else numbered_df, quote
    )


def get_typed_transactions(
    lines: DataFrame, header: bool = False, quote: str | None = None
) -> DataFrame:
    """Return one typed row per valid line, with its file name and line number."""
    return filter_accepted_lines(numbered_transactions(lines, header, quote)).select(
        "file_name", "line_no", *TYPED_COLUMNS
    )


def get_rejected_transaction_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines with their file name, line number and rejection reason."""
    return filter_rejected_lines(numbered_transactions(lines))


def read_transactions(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    header: bool = False,
    quote: str | None = None,
) -> DataFrame:
    """Read transaction files into a typed DataFrame. Drop malformed lines, or raise on them if ``strict``."""
    lines = read_lines(spark, path)
    if strict:
        raise_on_rejected_lines(numbered_transactions(lines, header, quote))
    return get_typed_transactions(lines, header, quote)
