"""Queries over raw text input: ingestion, validation and reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballspark.checkpoints import new_scratch_dir
from ballspark.plans.clustering import (
    run_coreset_report,
    run_coreset_restarts,
    run_kcenter_file_reports,
)
from ballspark.plans.loading import load_points, load_transactions
from ballspark.plans.retail import run_retail_report
from ballspark.queries.retail import COUNTRY
from ballspark.queries.sql_parts import (
    TRANSACTION_LINES_CTE,
    build_point_lines_cte,
    build_reports_cte,
    build_solver_cte,
    build_farthest_first_cte,
)
from ballspark.sources import transactions
from ballspark.sources.point_files import audit_point_files
from ballspark.sources.tables import read_table

READ_TRANSACTIONS_SQL = f"""WITH {TRANSACTION_LINES_CTE}
SELECT file_name, line_no, product_id, quantity, customer_id, country FROM parsed WHERE reason IS NULL"""


def read_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw transaction exports into a typed table, quarantining malformed lines."""
    return load_transactions(
        read_table(spark, sf_dir, "invoice_text"),
        new_scratch_dir(spark, "transactions"),
    )


REJECTED_TRANSACTION_LINES_SQL = f"""WITH {TRANSACTION_LINES_CTE}
SELECT file_name, line_no, reason, line FROM parsed WHERE reason IS NOT NULL"""


def rejected_transaction_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each malformed transaction line with its file name, line number and rejection reason."""
    return transactions.get_rejected_transaction_lines(
        read_table(spark, sf_dir, "invoice_text")
    )


def _build_retail_report_sql(
    place: str, filter_condition: str, join_condition: str
) -> str:
    return f"""WITH {TRANSACTION_LINES_CTE}, products AS (
    SELECT product_id, count(DISTINCT customer_id) AS popularity FROM parsed
    WHERE reason IS NULL AND quantity > 0 AND customer_id IS NOT NULL AND {filter_condition} GROUP BY product_id
), counts AS (
    SELECT count(*) AS n_lines, count(reason) AS n_rejected,
           (SELECT coalesce(sum(popularity), 0)::BIGINT FROM products) AS n_distinct_pairs
    FROM parsed
)
SELECT * FROM (SELECT {place}, * FROM products) RIGHT JOIN counts ON {join_condition}"""


RETAIL_TOP_REPORT_SQL = _build_retail_report_sql(
    "row_number() OVER (ORDER BY popularity DESC, product_id)::INT AS rank",
    "true",
    "rank <= 10",
)


def retail_top_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report line counts and the ten most popular products from the raw transaction exports."""
    return run_retail_report(
        read_table(spark, sf_dir, "invoice_text"),
        new_scratch_dir(spark, "retail-top"),
        top=10,
    )


RETAIL_LISTING_REPORT_SQL = _build_retail_report_sql(
    "row_number() OVER (ORDER BY product_id) AS position",
    f"country = '{COUNTRY}'",
    "true",
)


def retail_listing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the raw exports' line counts and one country's full product list, ordered by product ID."""
    lines_df = read_table(spark, sf_dir, "invoice_text")
    return run_retail_report(
        lines_df, new_scratch_dir(spark, "retail-listing"), top=0, country=COUNTRY
    )


READ_POINTS_SQL = f"""WITH {build_point_lines_cte("point_files")}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS point_no, coords
FROM parsed WHERE len(coords) = dimension"""


def read_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the point files into a table of numbered vectors, quarantining malformed lines."""
    return load_points(
        read_table(spark, sf_dir, "point_files"), new_scratch_dir(spark, "points")
    )


POINT_FILE_AUDIT_SQL = f"""WITH {build_point_lines_cte("point_files")}
SELECT file_name, dimension::INT AS dimension, count(*) AS n_lines,
       count(*) FILTER (len(coords) = dimension) AS n_points,
       count(*) FILTER (len(coords) <> dimension) AS n_ragged,
       count(*) FILTER (regexp_full_match(line, ' *')) AS n_blank,
       count(*) FILTER (coords IS NULL AND NOT regexp_full_match(line, ' *')) AS n_unreadable,
       count(DISTINCT coords) FILTER (len(coords) = dimension) AS n_locations
FROM parsed GROUP BY file_name, dimension"""


def point_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each point file's dimension and counts of valid points, distinct locations and errors by type."""
    return audit_point_files(read_table(spark, sf_dir, "point_files"))


KCENTER_FILE_REPORTS_SQL = f"""WITH RECURSIVE p AS MATERIALIZED (
    SELECT file_name AS grp, point_no AS point_id, coords, 1 AS weight FROM ({READ_POINTS_SQL})
), {build_solver_cte("FROM p", "point_id", k=3, z=1, alpha=0)}, {build_reports_cte("FROM p", z=1)}
SELECT grp AS file_name, n_points, initial_radius, final_radius, guesses, n_centers, objective FROM reports"""


def kcenter_file_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the direct solver with three centers and one outlier, returning one report per point file."""
    lines_df = read_table(spark, sf_dir, "point_files")
    return run_kcenter_file_reports(
        lines_df, new_scratch_dir(spark, "file-reports"), k=3, z=1
    )


CORESET_REPORT_SQL = f"""WITH RECURSIVE {build_point_lines_cte("point_text")}, p AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY line_id) - 1 AS point_id, coords, 1 AS weight FROM parsed WHERE len(coords) = 7
), {build_farthest_first_cte("coreset", "SELECT *, point_id % 16 AS grp FROM p", 49)},
{build_solver_cte("SELECT * REPLACE (0 AS grp), grp AS shard FROM coreset", "shard, center_rank", k=8, z=40, alpha=2)},
{build_reports_cte("SELECT *, 0 AS grp FROM p", z=40)}
SELECT n_points, initial_radius, final_radius, guesses, n_centers, objective FROM reports
UNION ALL SELECT 0, 0, 0, 1, 0, 0 WHERE NOT EXISTS (FROM p)"""


def coreset_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the large ``point_text`` dataset, run the two-round solver on 16 shards and return its report."""
    lines_df = read_table(spark, sf_dir, "point_text")
    report_df = run_coreset_report(
        lines_df,
        new_scratch_dir(spark, "coreset-report"),
        k=8,
        z=40,
        shards=16,
        dimension=7,
    )
    return report_df.drop("k", "z", "n_shards", "coreset_size")


def coreset_restarts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five random restarts of the two-round solver on ``point_text`` and flag the best run."""
    lines_df = read_table(spark, sf_dir, "point_text")
    output_dir = new_scratch_dir(spark, "coreset-restarts")
    return run_coreset_restarts(
        lines_df, output_dir, k=8, z=40, shards=16, seeds=range(1, 6), dimension=7
    )
