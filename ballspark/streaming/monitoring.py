"""Monitor a stream of valid points against fixed centers.

Each micro-batch is aggregated with the batch operators and merged into the output table, which is
the only state. Late data therefore updates its own day or week, however old, and a high-volume day
is never processed by a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer, require_non_negative
from ballspark.operators.centers import make_nearest_assigner
from ballspark.operators.ranking import top_per_group
from ballspark.sources.outputs import AppendTable, UpsertTable
from ballspark.streaming.jobs import StreamJob, start_query


def stream_outlier_alerts(
    points: DataFrame,
    centers: DataFrame,
    radius: float,
    output: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Append one row to ``output/alerts`` for each point farther than ``radius`` from every center."""
    require_non_negative("radius", radius)
    schema = "point_id bigint, source_id bigint, center_rank int, distance double"
    table = AppendTable(points.sparkSession, f"{output}/alerts", schema, owned=True)
    assign_nearest = make_nearest_assigner(centers)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        table.write(
            assign_nearest(batch_df).filter(F.col("distance") > radius).drop("coords"),
            batch_id,
        )

    readings_df = points.select("point_id", "source_id", "coords")
    return StreamJob(
        [start_query(readings_df, write_alerts, output, "alerts", trigger_interval)],
        table,
    )


def stream_cluster_load(
    points: DataFrame,
    centers: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain the daily point count and radius of each cluster in ``output/cluster_load``."""
    schema = "seen_date date, center_rank int, n_points bigint, radius double"
    table = UpsertTable(
        points.sparkSession,
        f"{output}/cluster_load",
        schema,
        ["seen_date", "center_rank"],
        owned=True,
    )

    def aggregate_daily(assigned_df: DataFrame) -> DataFrame:
        return assigned_df.groupBy(*table.keys).agg(
            F.count("*").alias("n_points"), F.max("distance").alias("radius")
        )

    merge_exprs = [F.sum("n_points").alias("n_points"), F.max("radius").alias("radius")]
    return _start_incremental_aggregation(
        points,
        centers,
        aggregate_daily,
        merge_exprs,
        table,
        output,
        "cluster_load",
        trigger_interval,
    )


def stream_weekly_objective(
    points: DataFrame,
    centers: DataFrame,
    z: int,
    output: str,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain the weekly k-center objective with z outliers in ``output/weekly_objective``.

    Only the z+1 largest distances per week are stored in ``farthest``, which is enough to merge later batches.
    """
    require_integer("z", z, 0)
    schema = (
        "week_start date, n_points bigint, farthest array<double>, objective double"
    )
    table = UpsertTable(
        points.sparkSession,
        f"{output}/weekly_objective",
        schema,
        ["week_start"],
        owned=True,
    )

    def aggregate_weekly(assigned_df: DataFrame) -> DataFrame:
        distances_df = assigned_df.select(
            F.trunc("seen_date", "week").alias("week_start"), "distance"
        )
        top_df = top_per_group(distances_df, table.keys, [F.desc("distance")], z + 1)
        counts_df = distances_df.groupBy(*table.keys).agg(
            F.count("*").alias("n_points")
        )
        return counts_df.join(
            top_df.groupBy(*table.keys).agg(
                F.collect_list("distance").alias("farthest")
            ),
            table.keys,
        )

    top_distances = F.slice(
        F.sort_array(F.flatten(F.collect_list("farthest")), asc=False), 1, z + 1
    )
    merge_exprs = [
        F.sum("n_points").alias("n_points"),
        top_distances.alias("farthest"),
        F.coalesce(F.get(top_distances, z), F.lit(0.0)).alias("objective"),
    ]
    return _start_incremental_aggregation(
        points,
        centers,
        aggregate_weekly,
        merge_exprs,
        table,
        output,
        "weekly_objective",
        trigger_interval,
    )


def _start_incremental_aggregation(
    points: DataFrame,
    centers: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_exprs: Sequence[Column],
    table: UpsertTable,
    output: str,
    name: str,
    trigger_interval: str | None,
) -> StreamJob:
    """Aggregate each batch by key, combine it with the existing rows using ``merge_exprs``, and upsert the result.

    The first key column must be a date. The batch's date range is pushed down to the scan of the existing rows.
    """
    assign_nearest = make_nearest_assigner(centers)
    date_col = F.col(table.keys[0])

    def upsert(partials_df: DataFrame, batch_id: int) -> None:
        merged_df = partials_df.groupBy(*table.keys).agg(
            *merge_exprs, F.bool_or("touched").alias("touched")
        )
        table.write(merged_df.filter("touched").drop("touched"), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = aggregate_batch(assign_nearest(batch_df)).withColumn(
            "touched", F.lit(True)
        )
        if not table.versions():
            upsert(updates_df, batch_id)
            return
        try:
            min_date, max_date = (
                updates_df.persist()
                .agg(F.min(date_col).cast("string"), F.max(date_col).cast("string"))
                .first()
            )
            existing_df = table.read().filter(
                date_col.between(
                    F.lit(min_date).cast("date"), F.lit(max_date).cast("date")
                )
            )
            upsert(
                updates_df.unionByName(existing_df, allowMissingColumns=True), batch_id
            )
        finally:
            updates_df.unpersist()

    dated_df = points.dropna(subset="seen_ts").selectExpr(
        "point_id", "coords", "date(seen_ts) AS seen_date"
    )
    return StreamJob(
        [start_query(dated_df, process_batch, output, name, trigger_interval)], table
    )
