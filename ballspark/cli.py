"""Command-line interface: ``python -m ballspark JOB INPUT OUTPUT [options]``."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballspark.commands import at_least, build_job_parser, run_job
from ballspark.operators import comparison
from ballspark.operators.kcenter import kcenter_outliers
from ballspark.operators.points import (
    infer_dimension,
    filter_valid_points,
    filter_valid_weighted_points,
)
from ballspark.operators.popularity import ALL_COUNTRIES
from ballspark.operators.silhouettes import approx_silhouettes
from ballspark.operators.suggestions import buyer_suggestions
from ballspark.plans import clustering, customers, incremental, loading, models, retail
from ballspark.queries.catalog import all_queries
from ballspark.sources.lines import read_lines, read_unordered_lines, stream_lines
from ballspark.sources.outputs import SnapshotTable, publish_snapshot
from ballspark.sources.point_files import audit_point_files, materialize_point_set
from ballspark.sources.tables import read_parquet, stream_parquet
from ballspark.streaming import clustering as stream_clustering
from ballspark.streaming import monitoring
from ballspark.streaming import retail as stream_retail

OPTIONS = {
    "partitions": {
        "type": at_least(1),
        "help": "least number of tasks that parse the lines",
    },
    "top": {
        "type": int,
        "help": "number of products to list; 0 lists all, a negative number none",
    },
    "country": {
        "help": f"count only this country; {ALL_COUNTRIES!r} turns the filter off"
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a faulty line instead of setting it aside",
    },
    "header": {"action": "store_true", "help": "skip the first line of every file"},
    "quote": {"help": "character that may enclose a field with commas in it"},
    "k": {"type": at_least(1), "help": "most centers"},
    "z": {"type": at_least(0), "help": "number of outliers"},
    "alpha": {
        "type": at_least(0, float),
        "help": "widens the balls, for points that stand for others nearby",
    },
    "shards": {
        "type": at_least(1),
        "help": "number of shards, each with its own coreset",
    },
    "shard_counts": {
        "type": at_least(1),
        "nargs": "+",
        "help": "numbers of shards to compare",
    },
    "seed": {
        "type": int,
        "help": "draw the shards and their starting points at random",
    },
    "seeds": {
        "type": int,
        "nargs": "+",
        "help": "one run for each, with its own random starting points",
    },
    "count": {"type": at_least(1), "help": "most products per buyer"},
    "max_rows": {
        "type": at_least(0),
        "help": "most training rows that prototypes are chosen from; 0 for all",
    },
    "size": {"type": at_least(1), "help": "most points in the summary or model"},
    "radius": {
        "type": at_least(0, float),
        "help": "radius of the balls around the centers",
    },
    "tolerance": {"type": at_least(0, float), "help": "largest error of an estimate"},
    "dimension": {
        "type": at_least(1),
        "help": "coordinates per point; text may leave it to its first point",
    },
    "doubling": {
        "action": "store_true",
        "help": "keep a summary that stays small in any dimension, not a grid",
    },
    "text": {
        "action": "store_true",
        "help": "the input is text with one point per line, not Parquet",
    },
    "centers": {"help": "Parquet table of center sets"},
    "set_name": {"help": "the center set to use"},
    "arrivals": {
        "help": "Parquet files with the new or late points; without them every date is rebuilt"
    },
    "before": {
        "type": datetime.date.fromisoformat,
        "help": "leave out the month of this date and later ones",
    },
    "since": {
        "type": datetime.date.fromisoformat,
        "help": "do not read the deliveries before this date",
    },
    "model": {"help": "output folder of the job that learned the model"},
    "every": {
        "help": "keep running and look for files at this interval, such as '1 minute'"
    },
    "files_per_batch": {"type": at_least(1), "help": "most files in one batch"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def _read_point_rows(
    spark: SparkSession, source: str, text: bool, dimension: int | None
) -> tuple[DataFrame, int]:
    """Return the rows of a point input and their dimension, inferred from the first point if not given."""
    if text:
        df = materialize_point_set(read_lines(spark, source), dimension)
    else:
        df = read_parquet(spark, source, "points")
    return df, dimension or infer_dimension(df)


def _read_points(
    spark: SparkSession, source: str, dimension: int | None, text: bool = False
) -> DataFrame:
    return filter_valid_points(*_read_point_rows(spark, source, text, dimension))


def _read_vectors(spark: SparkSession, source: str, dimension: int) -> DataFrame:
    df = read_parquet(spark, source, "feature_vectors")
    return filter_valid_points(df, dimension).withColumnRenamed("vector_id", "point_id")


def _read_point_stream(
    spark: SparkSession, source: str, dimension: int, files_per_batch: int | None
) -> DataFrame:
    return filter_valid_points(
        stream_parquet(spark, source, "points", files_per_batch), dimension
    )


def _read_center_sets(spark: SparkSession, path: str, dimension: int) -> DataFrame:
    return filter_valid_points(read_parquet(spark, path, "centers"), dimension)


def _read_center_set(
    spark: SparkSession, path: str, set_name: str, dimension: int
) -> DataFrame:
    return _read_center_sets(spark, path, dimension).filter(
        F.col("set_name") == set_name
    )


def retail_report(spark, source, output, top, country=ALL_COUNTRIES, partitions=None):
    """Report counts and the most popular products from transaction files."""
    retail.run_retail_report(
        read_unordered_lines(spark, source), output, top, country, partitions
    )


def load_transactions(spark, source, output, strict=False, header=False, quote=None):
    """Load new transaction files into a typed table."""
    loading.load_transactions(read_lines(spark, source), output, strict, header, quote)


def load_points(spark, source, output, strict=False):
    """Load new point files into a table of vectors with IDs."""
    loading.load_points(read_lines(spark, source), output, strict)


def audit_points(spark, source, output):
    """Count the valid and malformed lines in each point file."""
    publish_snapshot(audit_point_files(read_lines(spark, source)), f"{output}/audit")


def kcenter_report(spark, source, output, k=3, z=1, text=False, dimension=None):
    """Solve k-center with outliers directly on one point set."""
    df, dimension = _read_point_rows(spark, source, text, dimension)
    clustering.run_kcenter_report(df, output, dimension, k, z)


def kcenter_file_reports(spark, source, output, k=3, z=1):
    """Solve k-center with outliers independently for each point file."""
    clustering.run_kcenter_file_reports(read_lines(spark, source), output, k, z)


def coreset_report(spark, source, output, k, z, shards, dimension=None, seed=None):
    """Solve k-center with outliers on point files using weighted coresets."""
    clustering.run_coreset_report(
        read_lines(spark, source), output, k, z, shards, dimension, seed
    )


def coreset_restarts(spark, source, output, k, z, shards, seeds, dimension=None):
    """Run the coreset solver on point files with random restarts and keep the best centers."""
    clustering.run_coreset_restarts(
        read_lines(spark, source), output, k, z, shards, seeds, dimension
    )


def weighted_centers(spark, source, output, k, z, alpha=0.0, dimension=None):
    """Choose centers for a weighted point table that leave at most weight z uncovered."""
    df = read_parquet(spark, source, "weighted_points")
    points = filter_valid_weighted_points(df, dimension or infer_dimension(df))
    publish_snapshot(kcenter_outliers(points, k, z, alpha), f"{output}/centers")


def label_points(spark, source, output, k, z, shards, text=False, dimension=None):
    """Cluster points and write each with its center and outlier flag."""
    clustering.cluster_and_label(
        _read_points(spark, source, dimension, text), output, k, z, shards
    )


def shard_count_sweep(
    spark, source, output, k, z, shard_counts, text=False, dimension=None
):
    """Compare coreset size and objective value across shard counts."""
    runs = clustering.shard_count_sweep(
        _read_points(spark, source, dimension, text), k, z, shard_counts
    )
    publish_snapshot(runs, f"{output}/sweep")


def compare_solvers(spark, source, output, k, z, shards, text=False, dimension=None):
    """Compare the direct solver, the coreset solver and farthest-first on the same points."""
    publish_snapshot(
        clustering.compare_solvers(
            _read_points(spark, source, dimension, text), k, z, shards
        ),
        f"{output}/comparison",
    )


def optimality_gaps(spark, source, output, dimension, centers, z):
    """Compute an upper bound on the optimality gap of each center set."""
    center_sets = _read_center_sets(spark, centers, dimension)
    publish_snapshot(
        comparison.optimality_gaps(
            _read_points(spark, source, dimension), center_sets, z
        ),
        f"{output}/gaps",
    )


def clustering_agreement(spark, source, output, dimension, centers, z):
    """Measure cluster and outlier agreement for each pair of center sets."""
    center_sets = _read_center_sets(spark, centers, dimension)
    publish_snapshot(
        comparison.clustering_agreement(
            _read_points(spark, source, dimension), center_sets, z
        ),
        f"{output}/agreement",
    )


def silhouettes(spark, source, output, dimension, centers, set_name, tolerance=0.01):
    """Estimate the silhouette coefficient of each point."""
    center_set = _read_center_set(spark, centers, set_name, dimension)
    publish_snapshot(
        approx_silhouettes(
            _read_points(spark, source, dimension), center_set, tolerance
        ),
        f"{output}/silhouettes",
    )


def suggest_products(spark, source, output, count=5):
    """Recommend to each buyer the most popular products in their country that they have not bought."""
    publish_snapshot(
        buyer_suggestions(read_parquet(spark, source, "invoice_lines"), count),
        f"{output}/suggestions",
    )


def customer_segments(spark, source, output, k):
    """Cluster the buyers in a transaction table into k segments."""
    publish_snapshot(
        customers.customer_segments(read_parquet(spark, source, "invoice_lines"), k),
        f"{output}/segments",
    )


def customer_outliers(spark, source, output, k, z, shards):
    """List the z most anomalous buyers in a transaction table."""
    transactions = read_parquet(spark, source, "invoice_lines")
    publish_snapshot(
        customers.customer_outliers(transactions, k, z, shards), f"{output}/outliers"
    )


def learn_prototypes(spark, source, output, dimension, size=200, max_rows=1000):
    """Fit labelled prototypes to the labelled rows of a vector table."""
    training = _read_vectors(spark, source, dimension).dropna(subset="label")
    publish_snapshot(
        models.fit_prototypes(training, size, max_rows or None), f"{output}/prototypes"
    )


def classify(spark, source, output, dimension, model):
    """Label vectors by their nearest stored prototype."""
    prototypes = SnapshotTable(spark, f"{model}/prototypes").read()
    publish_snapshot(
        models.classify(_read_vectors(spark, source, dimension), prototypes),
        f"{output}/labels",
    )


def learn_normal_centers(spark, source, output, dimension, k):
    """Fit outlier-robust inlier centers to a vector table."""
    publish_snapshot(
        models.fit_inlier_centers(_read_vectors(spark, source, dimension), k),
        f"{output}/centers",
    )


def score_outliers(spark, source, output, dimension, model):
    """Score vectors by their distance from the stored inlier centers."""
    centers = SnapshotTable(spark, f"{model}/centers").read()
    publish_snapshot(
        models.outlier_scores(_read_vectors(spark, source, dimension), centers),
        f"{output}/scores",
    )


def merge_popularity(spark, source, output, before=None, since=None):
    """Incrementally merge a transaction table's new or appended-to deliveries into the popularity store."""
    incremental.PopularityStore(spark, output).catch_up(
        read_parquet(spark, source, "invoice_lines"), before, since
    )


def add_pair_sketches(spark, source, output):
    """Add transactions to the stored sketches and estimate buyer and pair counts for each rollup."""
    publish_snapshot(
        retail.add_pair_sketches(read_parquet(spark, source, "invoice_lines"), output),
        f"{output}/estimates",
    )


def refresh_coresets(spark, source, output, dimension, size, arrivals=None):
    """Rebuild the daily coresets for dates with new points, and merge all dates into one summary."""
    coresets = incremental.DailyCoresetStore(spark, output, size)
    coresets.refresh(
        _read_points(spark, source, dimension),
        arrivals and _read_points(spark, arrivals, dimension),
    )
    publish_snapshot(coresets.summary(), f"{output}/summary")


def assign_points(spark, source, output, dimension, centers, set_name):
    """Add points to the stored assignments using the active center set."""
    center_set = _read_center_set(spark, centers, set_name, dimension)
    incremental.AssignmentStore(spark, output).assign(
        _read_points(spark, source, dimension), center_set
    )


def roll_out_centers(spark, source, output, dimension, set_name):
    """Switch the stored assignments to the named center set from a centers table."""
    incremental.AssignmentStore(spark, output).roll_out(
        _read_center_set(spark, source, set_name, dimension)
    )


def stream_popularity(spark, source, output, every=None, files_per_batch=None):
    """Update product popularity from a stream of transaction files."""
    stream_retail.stream_product_popularity(
        stream_lines(spark, source, files_per_batch), output, every
    ).result()


def stream_pairs(spark, source, output, every=None, files_per_batch=None):
    """Append deduplicated product-customer pairs from a transaction stream."""
    transactions = stream_parquet(spark, source, "invoice_lines", files_per_batch)
    stream_retail.stream_distinct_pairs(transactions, output, every).result()


def stream_daily_popularity(spark, source, output, every=None, files_per_batch=None):
    """Update buyer counts per product and day from a transaction stream."""
    transactions = stream_parquet(spark, source, "invoice_lines", files_per_batch)
    stream_retail.stream_daily_popularity(transactions, output, every).result()


def stream_alerts(
    spark,
    source,
    output,
    dimension,
    centers,
    set_name,
    radius,
    every=None,
    files_per_batch=None,
):
    """Emit an alert for each incoming point that is not within the radius of any center."""
    points = _read_point_stream(spark, source, dimension, files_per_batch)
    center_set = _read_center_set(spark, centers, set_name, dimension)
    monitoring.stream_outlier_alerts(points, center_set, radius, output, every).result()


def stream_cluster_load(
    spark,
    source,
    output,
    dimension,
    centers,
    set_name,
    every=None,
    files_per_batch=None,
):
    """Update the daily size and radius of each cluster from a point stream."""
    points = _read_point_stream(spark, source, dimension, files_per_batch)
    center_set = _read_center_set(spark, centers, set_name, dimension)
    monitoring.stream_cluster_load(points, center_set, output, every).result()


def stream_weekly_objective(
    spark,
    source,
    output,
    dimension,
    centers,
    set_name,
    z,
    every=None,
    files_per_batch=None,
):
    """Update the weekly objective value from a point stream."""
    points = _read_point_stream(spark, source, dimension, files_per_batch)
    center_set = _read_center_set(spark, centers, set_name, dimension)
    monitoring.stream_weekly_objective(points, center_set, z, output, every).result()


def stream_coreset(
    spark,
    source,
    output,
    dimension,
    size,
    every=None,
    files_per_batch=None,
    doubling=False,
):
    """Maintain a fixed-size weighted coreset of a point stream."""
    points = _read_point_stream(spark, source, dimension, files_per_batch)
    stream_clustering.stream_coreset(points, size, output, every, doubling).result()


def stream_centers(
    spark,
    source,
    output,
    dimension,
    k,
    z,
    every=None,
    files_per_batch=None,
    doubling=False,
):
    """Maintain k centers with z outliers over a point stream."""
    points = _read_point_stream(spark, source, dimension, files_per_batch)
    stream_clustering.stream_kcenter_outliers(
        points, k, z, output, every, doubling
    ).result()


def query(spark, source, output, name):
    """Run a predefined query on a directory of the standard tables."""
    publish_snapshot(all_queries()[name](spark, source), f"{output}/{name}")


JOBS = (
    retail_report,
    load_transactions,
    load_points,
    audit_points,
    kcenter_report,
    kcenter_file_reports,
    coreset_report,
    coreset_restarts,
    weighted_centers,
    label_points,
    shard_count_sweep,
    compare_solvers,
    optimality_gaps,
    clustering_agreement,
    silhouettes,
    suggest_products,
    customer_segments,
    customer_outliers,
    learn_prototypes,
    classify,
    learn_normal_centers,
    score_outliers,
    merge_popularity,
    add_pair_sketches,
    refresh_coresets,
    assign_points,
    roll_out_centers,
    stream_popularity,
    stream_pairs,
    stream_daily_popularity,
    stream_alerts,
    stream_cluster_load,
    stream_weekly_objective,
    stream_coreset,
    stream_centers,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    run_job(
        build_job_parser(
            "ballspark", "Product popularity and k-center clustering.", JOBS, OPTIONS
        ),
        argv,
    )
