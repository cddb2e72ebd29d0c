"""Cluster a stream of valid points without storing the full input.

The only state is a bounded-size summary, stored next to the job's output table. Each micro-batch is merged
into the summary, and the output is recomputed from the summary alone. Restart a job with its original arguments.

The default grid summary scans each batch once and is independent of input order and batch boundaries. A job
is rejected before it starts if its error bound requires too large a grid, which happens beyond six to eight
dimensions. With ``doubling`` the summary stays small in any dimension, but each batch is scanned several
times and the result depends on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import validate_kcenter_params, require_integer
from ballspark.operators.coresets import fit_centers
from ballspark.operators.doubling import summarize_by_doubling
from ballspark.operators.points import get_dimension, with_dimension
from ballspark.operators.summaries import SUMMARY_SCHEMA, required_capacity, summarize
from ballspark.operators.traversal import weighted_representatives
from ballspark.sources.outputs import SnapshotTable
from ballspark.streaming.jobs import StreamJob, start_query

# The doubling summary's error bound needs only one row per center and outlier, but more rows give better centers.
ROWS_PER_BALL = 16


def stream_coreset(
    points: DataFrame,
    size: int,
    output: str,
    every: str | None = None,
    doubling: bool = False,
) -> StreamJob:
    """Maintain a coreset of at most ``size`` weighted representatives of the stream in ``output/coreset``.

    The distance from any point to its representative is at most 10 times the optimal radius for ``size``
    centers. With a grid summary in up to four dimensions, the factor is 6.
    """
    require_integer("size", size, 1)
    schema = "point_id bigint, coords array<double>, weight double"
    if doubling:
        merge_summary = partial(summarize_by_doubling, capacity=size)
    else:
        merge_summary = partial(
            summarize, capacity=required_capacity(points, size, error=8)
        )
    return _start_summary_stream(
        points,
        merge_summary,
        partial(weighted_representatives, k=size),
        schema,
        output,
        "coreset",
        every,
    )


def stream_kcenter_outliers(
    points: DataFrame,
    k: int,
    z: int,
    output: str,
    every: str | None = None,
    doubling: bool = False,
) -> StreamJob:
    """Maintain up to k centers for the stream in ``output/centers``, with an approximation factor of 24.

    With ``doubling`` the proven factor is 70: points are within 10 times the optimal radius of the summary,
    and ``fit_centers`` covers the summary within 60 times the optimal radius.
    """
    validate_kcenter_params(k, z)
    schema = "center_rank int, point_id bigint, coords array<double>"
    if doubling:
        merge_summary = partial(summarize_by_doubling, capacity=ROWS_PER_BALL * (k + z))
    else:
        merge_summary = partial(
            summarize, capacity=required_capacity(points, k, error=2) + z
        )
    return _start_summary_stream(
        points,
        merge_summary,
        partial(fit_centers, k=k, z=z),
        schema,
        output,
        "centers",
        every,
    )


def _start_summary_stream(
    points: DataFrame,
    merge_summary: Callable[..., DataFrame],
    compute_result: Callable[[DataFrame], DataFrame],
    schema: str,
    output: str,
    name: str,
    every: str | None,
) -> StreamJob:
    dimension = get_dimension(points)
    result_table = SnapshotTable(
        points.sparkSession, f"{output}/{name}", schema, owned=True
    )
    summary_table = SnapshotTable(
        points.sparkSession, f"{output}/{name}_summary", SUMMARY_SCHEMA, owned=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_table.write(
            merge_summary(
                with_dimension(batch_df, dimension), earlier=summary_table.read()
            ),
            batch_id,
        )
        result_table.write(
            compute_result(with_dimension(summary_table.read(), dimension)), batch_id
        )

    return StreamJob(
        [
            start_query(
                points.select("point_id", "coords"), process_batch, output, name, every
            )
        ],
        result_table,
    )
