"""Shared CTEs for the DuckDB reference SQL that the tests compare query results against.

They use brute force for the sake of readability and are only suitable for small tables.
"""

from __future__ import annotations

PURCHASES_CTE = """purchases AS (
    SELECT * FROM invoice_lines WHERE quantity > 0 AND product_id IS NOT NULL AND customer_id IS NOT NULL
)"""

TRANSACTION_LINES_CTE = """fields AS (
    SELECT *, string_split(line, ',') AS f, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
    FROM invoice_text
), parsed AS (
    SELECT file_name, line_no, line, f[2] AS product_id, nullif(f[8], '') AS country,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INT) END AS quantity,
           CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN try_cast(f[7] AS BIGINT) END AS customer_id,
           CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
                WHEN len(f) < 4 THEN 'too_short'
                WHEN quantity IS NULL THEN 'bad_quantity'
                WHEN f[7] <> '' AND customer_id IS NULL THEN 'bad_customer' END AS reason
    FROM fields
)"""


def build_point_lines_cte(table: str) -> str:
    """Build the ``parsed`` CTE: each line with its ``coords`` (null if non-numeric) and its file's ``dimension``."""
    return f"""fields AS (
    SELECT *, [CASE WHEN regexp_full_match(f, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
               THEN try_cast(f AS DOUBLE) END FOR f IN string_split(line, ',')] AS numbers
    FROM {table}
), checked AS (
    SELECT *, CASE WHEN len([x FOR x IN numbers IF isfinite(x)]) = len(numbers) THEN numbers END AS coords FROM fields
), parsed AS MATERIALIZED (
    SELECT *, arg_min(len(coords), line_id) OVER (PARTITION BY file_name) AS dimension FROM checked
)"""


def build_valid_points_cte(
    cte_name: str, table: str, condition: str = "true", dimension: int = 3
) -> str:
    """Build a CTE that selects the rows of ``table`` that have valid coordinates and satisfy ``condition``."""
    return f"""{cte_name} AS MATERIALIZED (
    SELECT * FROM {table}
    WHERE len(coords) = {dimension} AND len([x FOR x IN coords IF isfinite(x)]) = {dimension} AND {condition}
)"""


POINTS_CTE = build_valid_points_cte("p", "points")
WEIGHTED_POINTS_CTE = build_valid_points_cte(
    "p", "weighted_points", "isfinite(weight) AND weight >= 0"
)
ALL_CENTERS_CTE = build_valid_points_cte("c", "centers")
CURRENT_CENTERS_CTE = build_valid_points_cte("c", "centers", "set_name = 'current'")

# Assigns each point in p to its nearest center in each center set of c; far_rank 1 is the farthest point.
ASSIGNMENTS_CTE = """least_distances AS (
    SELECT point_id, set_name, min(list_distance(p.coords, c.coords)) AS distance FROM p, c GROUP BY ALL
), owners AS (
    SELECT point_id, set_name, min(center_rank) AS center_rank, distance
    FROM least_distances JOIN p USING (point_id) JOIN c USING (set_name)
    WHERE list_distance(p.coords, c.coords) = distance GROUP BY ALL
), nearest AS (
    FROM p JOIN owners USING (point_id)
), assigned AS (
    SELECT *, row_number() OVER (PARTITION BY set_name ORDER BY distance DESC, point_id) AS far_rank FROM nearest
)"""


def build_farthest_first_cte(cte_name: str, source_sql: str, k: int) -> str:
    """Build a CTE of farthest-first centers per ``grp``. The source also needs point_id, coords and weight."""
    return f"""{cte_name}_walk AS (
    SELECT grp, 0 AS step, point_id, coords, weight::DOUBLE AS weight, 'inf'::DOUBLE AS gap, 0 AS owner FROM ({source_sql})
    UNION ALL
    SELECT grp, step + 1, point_id, coords, weight, least(gap, d), CASE WHEN d < gap THEN step ELSE owner END
    FROM (
        SELECT *, list_distance(coords, first(coords) OVER (PARTITION BY grp ORDER BY gap DESC, point_id)) AS d
        FROM {cte_name}_walk WHERE step < {k}
    )
), {cte_name} AS MATERIALIZED (
    SELECT grp, owner AS center_rank, min(point_id) FILTER (gap = 0) AS point_id,
           first(coords ORDER BY gap, point_id) AS coords, sum(weight) AS weight, max(gap) AS radius
    FROM {cte_name}_walk WHERE step = {k} GROUP BY grp, owner
)"""


# Pairwise distances within each grp of ``input``, where ``place`` is the 1-based row number.
PAIRWISE_DISTANCES_CTE = """pairs AS MATERIALIZED (
    SELECT grp, x.place AS pick, y.place, list_distance(x.coords, y.coords) AS d FROM input x JOIN input y USING (grp)
)"""


def build_greedy_cover_cte(k: int, alpha: int) -> str:
    """Build the ``steps`` CTE: each iteration of the greedy cover of ``input``, per radius ``r`` in ``guesses``."""
    return f"""covering AS (
    SELECT grp, guess, r, 0 AS step, NULL::BIGINT AS center, NULL::DOUBLE AS ball_weight,
           place, weight::DOUBLE AS weight
    FROM input JOIN guesses USING (grp)
    UNION ALL
    SELECT grp, guess, r, step + 1, pick, score, place, CASE WHEN d <= {3 + 4 * alpha} * r THEN 0 ELSE weight END
    FROM (
        SELECT grp, guess, pick, sum(weight) AS score FROM covering JOIN pairs USING (grp, place)
        WHERE step < {k} AND weight > 0 AND d <= {1 + 2 * alpha} * r
        GROUP BY grp, guess, pick
        QUALIFY row_number() OVER (PARTITION BY grp, guess ORDER BY score DESC, pick) = 1
    ) JOIN covering USING (grp, guess) JOIN pairs USING (grp, pick, place)
), steps AS (
    SELECT grp, guess, r, step, center AS place, ball_weight, sum(weight) AS uncovered FROM covering GROUP BY ALL
)"""


def build_solver_cte(source_sql: str, order_by: str, k: int, z: int, alpha: int) -> str:
    """Build the ``solution`` CTE: the centers for the first feasible radius guess, per ``grp`` of weighted points."""
    return f"""input AS MATERIALIZED (
    SELECT grp, point_id, coords, weight, row_number() OVER (PARTITION BY grp ORDER BY {order_by}) AS place FROM ({source_sql})
), {PAIRWISE_DISTANCES_CTE}, locations AS (
    SELECT grp, min(place) AS place FROM input GROUP BY grp, coords
    QUALIFY row_number() OVER (PARTITION BY grp ORDER BY min(place)) <= {k + z + 1}
), start AS (
    SELECT grp, max(d) AS widest,
           coalesce(min(d) FILTER (d > 0 AND greatest(pick, place) <= {k + z + 1}),
                    min(d) FILTER (d > 0 AND greatest(pick, place) <= last_place), 0) / 2 AS initial_radius
    FROM pairs JOIN (SELECT grp, max(place) AS last_place FROM locations GROUP BY grp) USING (grp) GROUP BY grp
), guesses AS (
    SELECT grp, 1 AS guess, initial_radius AS r, widest FROM start
    UNION ALL SELECT grp, guess + 1, 2 * r, widest FROM guesses WHERE r < widest
), {build_greedy_cover_cte(k, alpha)}, solution AS MATERIALIZED (
    SELECT grp, step - 1 AS center_rank, point_id, coords, initial_radius, r AS final_radius, guess AS guesses,
           min(uncovered) OVER (PARTITION BY grp) AS uncovered_weight
    FROM (SELECT grp, min(guess) AS guess FROM steps WHERE uncovered <= {z} GROUP BY grp)
    JOIN steps USING (grp, guess) JOIN input USING (grp, place) JOIN start USING (grp)
)"""


def build_reports_cte(source_sql: str, z: int) -> str:
    """Build the ``reports`` CTE: one summary row per ``grp``, evaluating its ``solution`` on the source points."""
    return f"""reports AS (
    SELECT * FROM (
        SELECT grp, count(*) AS n_points, coalesce(list(distance ORDER BY distance DESC)[{z + 1}], 0) AS objective
        FROM (
            SELECT grp, min(list_distance(x.coords, s.coords)) AS distance
            FROM ({source_sql}) x JOIN solution s USING (grp) GROUP BY grp, x.point_id
        ) GROUP BY grp
    ) JOIN (
        SELECT grp, initial_radius, final_radius, guesses, count(*)::INT AS n_centers FROM solution GROUP BY ALL
    ) USING (grp)
)"""
