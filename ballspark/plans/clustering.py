"""End-to-end jobs for k-center with outliers. Run times are logged, never stored in a report."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ballspark.arguments import validate_kcenter_params, require_integer
from ballspark.checkpoints import checkpoint, checkpoint_with_count, observe_count
from ballspark.operators.centers import assign_nearest
from ballspark.operators.coresets import (
    fit_centers,
    kcenter_outliers_coreset,
    multi_seed_coresets,
    solve_coreset,
    weighted_coreset,
)
from ballspark.operators.evaluation import (
    farthest_per_set,
    kcenter_objective,
    objective,
    validate_outlier_count,
    with_outlier_flag,
)
from ballspark.operators.kcenter import kcenter_outliers, kcenter_outliers_by
from ballspark.operators.partitioning import (
    collect_to_local_table,
    create_local_table,
    union_all,
)
from ballspark.operators.points import (
    get_dimension,
    filter_valid_points,
    with_dimension,
)
from ballspark.operators.traversal import farthest_first
from ballspark.sources.outputs import publish_snapshot
from ballspark.sources.point_files import parse_points_per_file, materialize_point_set
from ballspark.timing import log, timed

RUN_SCHEMA = "initial_radius double, final_radius double, guesses int, n_centers int, objective double"


def _get_run_metrics(solution: DataFrame) -> tuple[float, float, int, int]:
    """Return the initial and final radii and the guess and center counts. On empty input, the first guess (0) succeeds."""
    centers = solution.select("initial_radius", "final_radius", "guesses").collect()
    return (*centers[0], len(centers)) if centers else (0.0, 0.0, 1, 0)


def kcenter_report(points: DataFrame, k: int = 3, z: int = 1) -> DataFrame:
    """Run the direct solver with unit weights and return one row: size, radii, guesses, centers and objective."""
    points = with_dimension(points.select("point_id", "coords"), get_dimension(points))
    observed_points, get_point_count = observe_count(points)
    solution = kcenter_outliers(observed_points, k, z)
    metrics = _get_run_metrics(solution)
    row = (
        get_point_count() if metrics[-1] else 0,
        k,
        z,
        *metrics,
        objective(points, solution, z),
    )
    return create_local_table(
        points.sparkSession, [row], f"n_points bigint, k int, z int, {RUN_SCHEMA}"
    )


def run_kcenter_report(
    df: DataFrame, output: str, dimension: int, k: int = 3, z: int = 1
) -> DataFrame:
    """Run ``kcenter_report`` on the valid points in ``df`` and write it to ``output/report``."""
    with timed("direct k-center with outliers"):
        report = kcenter_report(filter_valid_points(df, dimension), k, z)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "ignored %d rows that hold no point", df.count() - report.first().n_points
        )
    return publish_snapshot(report, f"{output}/report")


def run_kcenter_file_reports(
    lines: DataFrame, output: str, k: int = 3, z: int = 1
) -> DataFrame:
    """Solve each point file in ``lines`` independently and write one row per file to ``output/reports``."""
    validate_kcenter_params(k, z)
    with timed("k-center with outliers per file"):
        points, n_points = checkpoint_with_count(
            parse_points_per_file(lines).withColumnRenamed("point_no", "point_id")
        )
        log.info("skipped %d lines that hold no point", lines.count() - n_points)
        reports = (
            kcenter_outliers_by(points, ["file_name"], k, z)
            .groupBy(
                "file_name", "n_points", "initial_radius", "final_radius", "guesses"
            )
            .agg(
                F.count("*").cast("int").alias("n_centers"),
                F.max("objective").alias("objective"),
            )
        )
        return publish_snapshot(reports, f"{output}/reports")


def _run_two_round_solver(
    points: DataFrame, k: int, z: int, shards: int, seed: int | None
) -> tuple[DataFrame, DataFrame]:
    """Run the two-round solver and return its solution and report."""
    validate_kcenter_params(k, z)
    points = points.select("point_id", "coords")
    with timed(f"first round (coresets of {shards} shards)"):
        observation = Observation()
        coreset = weighted_coreset(points, k + z + 1, shards, seed)
        coreset = checkpoint(
            coreset.observe(
                observation, F.count("*").alias("size"), F.sum("weight").alias("weight")
            )
        )
        coreset_size = observation.get["size"]
        total_weight = observation.get["weight"]
    with timed(f"second round (solver on {coreset_size} representatives)"):
        solution = collect_to_local_table(solve_coreset(coreset, k, z, shards))
    with timed(f"objective ({shards} shards)"):
        score = objective(points, solution, z)
    return solution, create_local_table(
        points.sparkSession,
        [
            (
                k,
                z,
                shards,
                coreset_size,
                int(total_weight or 0),
                *_get_run_metrics(solution),
                score,
            )
        ],
        f"k int, z int, n_shards int, coreset_size bigint, n_points bigint, {RUN_SCHEMA}",
    )


def coreset_report(
    points: DataFrame, k: int, z: int, shards: int, seed: int | None = None
) -> DataFrame:
    """Run the two-round solver and return one row: parameters, sizes, radii, guesses, centers and objective.

    With a ``seed``, shard assignment and each shard's starting point are randomized.
    """
    return _run_two_round_solver(points, k, z, shards, seed)[1]


def run_coreset_report(
    lines: DataFrame,
    output: str,
    k: int,
    z: int,
    shards: int,
    dimension: int | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Parse ``lines`` as one point set, then write ``output/centers`` and the corresponding ``coreset_report``."""
    validate_kcenter_params(k, z)
    require_integer("shards", shards, 1)
    with timed("reading points"):
        points = materialize_point_set(lines, dimension)
    solution, report = _run_two_round_solver(points, k, z, shards, seed)
    publish_snapshot(solution, f"{output}/centers")
    return publish_snapshot(report, f"{output}/report")


def run_coreset_restarts(
    lines: DataFrame,
    output: str,
    k: int,
    z: int,
    shards: int,
    seeds: Sequence[int],
    dimension: int | None = None,
) -> DataFrame:
    """Run the two-round solver with one random restart per seed and keep the centers of the best run.

    Writes one row per ``seed`` to ``output/runs``: ``n_points``, ``starts`` (point ids in shard order),
    ``centers`` (point ids in selection order), ``objective`` and ``is_best``. The best run has the lowest
    objective, with ties broken by the lowest seed. Its solution is written to ``output/centers``.
    """
    validate_kcenter_params(k, z)
    require_integer("shards", shards, 1)
    for seed in seeds:
        require_integer("seed", seed)
    if (
        not seeds
        or len(set(seeds)) < len(seeds)
        or not all(-(2**31) <= seed < 2**31 for seed in seeds)
    ):
        raise ValueError(
            f"seeds must be one or more distinct 32-bit integers, not {seeds!r}"
        )
    with timed("reading points"):
        points = materialize_point_set(lines, dimension)
    with timed(f"first round (coresets of {shards} shards, {len(seeds)} times)"):
        coresets = checkpoint(multi_seed_coresets(points, k + z + 1, shards, seeds))
    with timed("second round"):
        seed_solutions = (
            (seed, solve_coreset(coresets.filter(F.col("seed") == seed), k, z, shards))
            for seed in seeds
        )
        solutions = collect_to_local_table(
            union_all(df.withColumn("seed", F.lit(seed)) for seed, df in seed_solutions)
        )
    with timed("objective"):
        objectives = kcenter_objective(
            points, solutions.withColumn("set_name", F.col("seed").cast("string")), z
        )
        scores = dict.fromkeys(seeds, 0.0) | {
            int(row.set_name): row.objective for row in objectives.collect()
        }

    def collect_ids_by_seed(df: DataFrame, order_col: str) -> dict[int, list[int]]:
        rows = sorted(df.select("seed", order_col, "point_id").collect())
        return {
            seed: [row.point_id for row in rows if row.seed == seed] for seed in seeds
        }

    start_ids = collect_ids_by_seed(coresets.filter("center_rank = 0"), "shard")
    center_ids = collect_ids_by_seed(solutions, "center_rank")
    best_seed = min(seeds, key=lambda seed: (scores[seed], seed))
    n_points = points.count()
    publish_snapshot(solutions.filter(F.col("seed") == best_seed), f"{output}/centers")
    runs = [
        (
            seed,
            n_points,
            start_ids[seed],
            center_ids[seed],
            scores[seed],
            seed == best_seed,
        )
        for seed in seeds
    ]
    schema = "seed int, n_points bigint, starts array<bigint>, centers array<bigint>, objective double, is_best boolean"
    return publish_snapshot(
        create_local_table(lines.sparkSession, runs, schema), f"{output}/runs"
    )


def shard_count_sweep(
    points: DataFrame, k: int, z: int, shard_counts: Sequence[int]
) -> DataFrame:
    """Run ``coreset_report`` for each shard count to show the trade-off between coreset size and objective."""
    return union_all(coreset_report(points, k, z, shards) for shards in shard_counts)


def find_centers(points: DataFrame, k: int, z: int, shards: int) -> DataFrame:
    """Return up to k centers (``center_id``, ``coords``), a 24-approximation computed from hash-partitioned shards."""
    validate_kcenter_params(k, z)
    coreset = weighted_coreset(
        points.select("point_id", "coords"), k + z + 1, shards, seed=0
    )
    return fit_centers(coreset, k, z).select(
        F.col("point_id").alias("center_id"), "coords"
    )


def cluster_and_label(
    points: DataFrame, output: str, k: int, z: int, shards: int
) -> DataFrame:
    """Write the centers to ``output/centers`` and each point's center, distance and outlier flag to ``output/points``."""
    centers = find_centers(points, k, z, shards)
    publish_snapshot(centers, f"{output}/centers")
    return publish_snapshot(
        with_outlier_flag(assign_nearest(points, centers, "center_id"), z),
        f"{output}/points",
    )


def compare_solvers(points: DataFrame, k: int, z: int, shards: int) -> DataFrame:
    """Run the direct solver, the two-round solver and plain farthest-first on the same points.

    Returns one row per ``solver``: the number of centers, the objective and its ratio to the best, the
    maximum distance including outliers, the z outliers, how many of them are shared with the direct
    solver, and the ``seconds`` spent selecting centers. All points have unit weight.
    """
    validate_kcenter_params(k, z)
    validate_outlier_count(points, z)
    points = points.select("point_id", "coords")
    solvers = {
        "direct": lambda: kcenter_outliers(points, k, z),
        "two_round": lambda: kcenter_outliers_coreset(points, k, z, shards),
        "farthest_first": lambda: farthest_first(points, k),
    }
    center_sets, runs = [], []
    for name, solve in solvers.items():
        with timed(f"{name} solver") as elapsed:
            centers = collect_to_local_table(
                solve().select(F.lit(name).alias("set_name"), "center_rank", "coords")
            )
        center_sets.append(centers)
        runs.append((name, len(centers.collect()), elapsed.seconds))
    scores = collect_to_local_table(
        farthest_per_set(points, union_all(center_sets), z + 1)
        .groupBy(F.col("set_name").alias("solver"))
        .agg(
            F.max(F.when(F.col("rank") > z, F.col("distance")).otherwise(0.0)).alias(
                "objective"
            ),
            F.max("distance").alias("max_distance"),
            F.sort_array(
                F.collect_list(F.when(F.col("rank") <= z, F.col("point_id")))
            ).alias("outliers"),
        )
    )
    best_objective = scores.agg(F.min("objective")).scalar()
    direct_outliers = scores.agg(
        F.max(F.when(F.col("solver") == "direct", F.col("outliers")))
    ).scalar()
    timings = create_local_table(
        points.sparkSession, runs, "solver string, n_centers int, seconds double"
    )
    return timings.join(scores, "solver").select(
        "solver",
        "n_centers",
        "objective",
        F.when(F.col("objective") == best_objective, 1.0)
        .otherwise(F.try_divide("objective", best_objective))
        .alias("ratio_to_best"),
        "max_distance",
        F.size("outliers").alias("n_outliers"),
        F.size(F.array_intersect("outliers", direct_outliers)).alias(
            "outliers_shared_with_direct"
        ),
        F.array_join("outliers", ",").alias("outlier_ids"),
        "seconds",
    )
