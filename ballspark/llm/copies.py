"""Cluster documents using edges between distinct contents, and select one representative row per cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.checkpoints import checkpoint, checkpoint_with_count
from ballspark.llm.delivery import join_findings
from ballspark.llm.documents import DOC_KEY, unique_column_name
from ballspark.operators.components import connected_components
from ballspark.operators.partitioning import lookup_join


def with_representatives(
    keyed_df: DataFrame, contents: DataFrame, on: Sequence[str], edges: DataFrame
) -> DataFrame:
    """Add a ``leader`` column to ``keyed_df`` with each row's representative, the lowest key in its cluster.

    ``contents`` has one row per distinct value of the ``on`` columns, with its ``node`` id, the ``first`` key that
    has that value and its number of ``copies``. ``edges`` connects the nodes. A row with no match in ``contents`` is
    its own representative.
    """
    labelled = contents.select(*on, "node", "first", "copies").join(
        connected_components(edges), "node", "left"
    )
    duplicates = labelled.filter("copies > 1 OR label IS NOT NULL")
    duplicates = checkpoint(duplicates.withColumn("label", F.coalesce("label", "node")))
    representatives = lookup_join(
        duplicates,
        duplicates.groupBy("label").agg(F.min("first").alias("leader")),
        ["label"],
    )
    assignments = lookup_join(
        keyed_df, representatives.select(*on, "leader"), on, "left"
    )
    return assignments.withColumn("leader", F.coalesce("leader", F.struct(*DOC_KEY)))


def select_representative_rows(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``leader`` in ``assignments``, shuffling only duplicated representatives."""
    doc_counts = assignments.groupBy(
        *DOC_KEY, (F.struct(*DOC_KEY) == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys, n_repeated_representatives = checkpoint_with_count(
        doc_counts.filter("NOT leads OR count > 1"), F.col("leads")
    )
    temp_col = unique_column_name(docs)
    flagged = join_findings(docs, duplicate_keys.drop("count"), temp_col)
    deduplicated = flagged.filter(F.col(temp_col).isNull())
    if n_repeated_representatives:
        deduplicated = deduplicated.union(
            flagged.filter(F.col(temp_col)["leads"]).dropDuplicates([temp_col])
        )
    return deduplicated.drop(temp_col)
