"""Quality rules with adaptive limits per language and source.

Each rule is a ratio of counts from ``text_statistics``. Its distribution per language and source is stored
as a quantile sketch with logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019). The sketches are plain
tables that merge by summing counts, so they can be persisted and updated incrementally, and they are
independent of row order.

Each limit is a Tukey fence: a multiple of the interquartile range (IQR) beyond a quartile. Unlike a fixed
percentile, it drops nothing from a clean group and is robust to outliers until they make up a quarter of the group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballspark.arguments import require_integer, require_non_negative
from ballspark.checkpoints import checkpoint
from ballspark.llm.documents import unique_column_name
from ballspark.llm.text_statistics import with_text_statistics
from ballspark.operators.partitioning import lookup_join, union_all

GROUP_COLUMNS = ("lang", "source")
# Ratio between the upper bounds of consecutive buckets, which bounds the relative error of a quantile.
BUCKET_GROWTH_FACTOR = 1.02

BASE_FAILURE_SQL = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """A rule that fails a document if ``count / per`` is a high outlier or, with ``two_sided``, a low one.

    ``least_range`` is a lower bound on the IQR. Without it, a group in which most documents have no symbols
    would reject any document that contains one.
    """

    name: str
    count: str
    per: str
    least_range: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.col(self.count) / F.greatest(self.per, F.lit(1))


STANDARD_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.6, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.025),
    QualityRule("capitals", "n_capitals", "word_chars", 0.06),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.05),
    QualityRule("stutters", "n_stutters", "n_words", 0.06),
)


def sketch_ratios(
    stats_df: DataFrame, rules: Sequence[QualityRule] = STANDARD_RULES
) -> DataFrame:
    """Build quantile sketches with columns ``lang``, ``source``, ``rule``, ``bucket`` and ``n_documents``.

    Bucket b covers ratios in ``(BUCKET_GROWTH_FACTOR ** (b - 1), BUCKET_GROWTH_FACTOR ** b]``; the null bucket
    holds 0. A null language or source forms its own group, and rows are not deduplicated.
    """
    buckets = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.ceil(F.ln(rule.value) / math.log(BUCKET_GROWTH_FACTOR)).alias("bucket"),
        )
        for rule in rules
    )
    bucketed_df = stats_df.select(*GROUP_COLUMNS, F.inline(F.array(*buckets)))
    return bucketed_df.groupBy(*bucketed_df.columns).agg(
        F.count("*").alias("n_documents")
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing bucket counts, which is equivalent to sketching all their documents together."""
    return (
        union_all(sketches)
        .groupBy(*GROUP_COLUMNS, "rule", "bucket")
        .agg(F.sum("n_documents").alias("n_documents"))
    )


def compute_adaptive_limits(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
    fence: float = 4.0,
    min_documents: int = 50,
) -> DataFrame:
    """Compute a ``limits`` map from rule name to ``(low, high)`` for each ``lang`` and ``source``.

    The limits are ``fence`` IQRs beyond the quartiles. A group with fewer than ``min_documents`` falls back to
    the merged sketch for its language or, if that is also too small, to the global sketch.
    """
    require_non_negative("fence", fence)
    require_integer("min_documents", min_documents, 1)
    scopes = F.array(
        *(F.slice(_group_key(), 1, depth) for depth in range(len(GROUP_COLUMNS) + 1))
    )
    scoped_df = checkpoint(sketches).withColumn("scope", F.explode(scopes))
    merged_df = scoped_df.groupBy("scope", "rule", "bucket").agg(
        F.sum("n_documents").alias("size")
    )
    # Each window partition holds the buckets of one sketch, so it has at most a few thousand rows.
    window = Window.partitionBy("scope", "rule")
    ranked_df = merged_df.withColumns(
        {
            "rank": F.sum("size").over(window.orderBy("bucket")),
            "total": F.sum("size").over(window),
        }
    ).filter((F.col("total") >= min_documents) | (F.size("scope") == 0))
    bucket_value = F.coalesce(
        F.pow(BUCKET_GROWTH_FACTOR, "bucket") * 2 / (1 + BUCKET_GROWTH_FACTOR),
        F.lit(0.0),
    )
    q1, q3 = (
        F.min(F.when(F.col("rank") >= quantile * F.col("total"), bucket_value))
        for quantile in (0.25, 0.75)
    )
    min_iqr = F.coalesce(
        *(F.when(F.col("rule") == rule.name, rule.least_range) for rule in rules)
    )
    margin = fence * F.greatest(q3 - q1, min_iqr)
    fences = F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))
    by_rule_df = ranked_df.groupBy("scope", "rule").agg(fences.alias("fences"))
    by_scope_df = by_rule_df.groupBy("scope").agg(
        F.collect_list(F.struct("rule", "fences")).alias("entries")
    )
    candidates_df = lookup_join(
        scoped_df.select(*GROUP_COLUMNS, "scope").distinct(),
        by_scope_df,
        ["scope"],
        width=8 * len(rules),
    )
    return candidates_df.groupBy(*GROUP_COLUMNS).agg(
        F.map_from_entries(F.max_by("entries", F.size("scope"))).alias("limits")
    )


def apply_limits(
    stats_df: DataFrame,
    limits: DataFrame,
    rules: Sequence[QualityRule] = STANDARD_RULES,
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` columns, replacing any existing columns with those names.

    A document with fewer than ten words, or with over 20% of its words in repeats, fails regardless of its group.
    Only this base check applies to groups without limits. Rows are not shuffled, however large their group is.
    """
    join_key = unique_column_name(stats_df)
    keyed_df = stats_df.withColumn(join_key, _group_key())
    limits_col = unique_column_name(keyed_df)
    joined_df = lookup_join(
        keyed_df,
        limits.select(_group_key(), "limits").toDF(join_key, limits_col),
        [join_key],
        "left",
        8 * len(rules),
    )

    def check_rule(rule: QualityRule) -> Column:
        fences = F.try_element_at(limits_col, F.lit(rule.name))
        return F.when(
            (rule.value > fences["high"])
            | (rule.value < fences["low"]) & F.lit(rule.two_sided),
            rule.name,
        )

    checks = {
        "base_failed": F.expr(BASE_FAILURE_SQL),
        "failed_rules": F.array_compact(F.array(*map(check_rule, rules))),
    }
    evaluated_df = joined_df.withColumns(checks).drop(join_key, limits_col)
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def evaluate_documents(
    docs: DataFrame, rules: Sequence[QualityRule] = STANDARD_RULES, **options: float
) -> DataFrame:
    """Return ``doc_id``, the group columns, the text statistics and the rule results for each row.

    ``options`` are passed to ``compute_adaptive_limits``. Null text is treated as empty, and very long text is
    processed in chunks without truncation. Duplicate rows are each counted and returned, other columns are
    dropped, and empty input produces no rows.
    """
    stats_df = checkpoint(
        with_text_statistics(docs.select("doc_id", *GROUP_COLUMNS, "text")).drop("text")
    )
    return apply_limits(
        stats_df,
        compute_adaptive_limits(sketch_ratios(stats_df, rules), rules, **options),
        rules,
    )


def filter_documents(
    docs: DataFrame, rules: Sequence[QualityRule] = STANDARD_RULES, **options: float
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, with all their original columns.

    The statistics are computed twice to avoid shuffling the text.
    """
    stats_df = with_text_statistics(
        docs.select(F.struct("*").alias("row"), *GROUP_COLUMNS, "text")
    )
    limits = compute_adaptive_limits(sketch_ratios(stats_df, rules), rules, **options)
    return apply_limits(stats_df, limits, rules).filter("kept").select("row.*")


def _group_key() -> Column:
    """Combine the group columns into a single null-safe join key."""
    return F.array(*(F.col(name).cast("string") for name in GROUP_COLUMNS))
