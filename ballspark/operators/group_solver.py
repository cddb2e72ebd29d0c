"""Direct k-center solver for many large groups at once, using a spatial join keyed by group (``group_tiles``).

The *searches* table holds one row of state per group: its radius, its selected centers and the uncovered weight in
each of its tiles. Each iteration adds one center to every open search, so the number of jobs depends on the longest
search, not on the number or size of the groups. After each selection, the tiles report a few widely separated
uncovered locations as *witnesses*, and a radius guess is rejected as soon as the remaining centers cannot cover
enough of them.

Center selection uses branch and bound to evaluate few candidates. The locations of a tile are grouped into cells,
and the ball around a cell's midpoint, enlarged by the cell's radius, gives an upper bound on the ball weight of any
location in it. The location with the lowest ID in each cell is evaluated along with the bound, and only cells that
could beat the best of those locations are expanded: first into smaller cells, and finally into individual locations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.checkpoints import checkpoint, checkpoint_with_count, drop_size_estimates
from ballspark.kernels import distances, greedy
from ballspark.kernels.arrays import iter_groups, to_axes, columns_to_matrix
from ballspark.kernels.boxes import LEAF_SIZE, KDTree
from ballspark.kernels.greedy import TIE_FACTOR, RadiusGuess
from ballspark.limits import Limits
from ballspark.operators.cover import HEAVY_CELLS, HeavyCells
from ballspark.operators.densest import Ball
from ballspark.operators.group_tiles import (
    TILE_KEYS,
    VISIT_FIELDS,
    GroupTiles,
    explode_tiles,
    route_balls,
)
from ballspark.operators.partitioning import lookup_join, union_all
from ballspark.operators.ranking import top_per_group

# The smallest cells span 2 ** FINEST_LEVEL leaves, and each coarser level is 2 ** LEVEL_STEP times as large.
FINEST_LEVEL, LEVEL_STEP = 2, 5
# Sentinel cell ID for a ball centered on a location, whose weight is exact rather than an upper bound.
NO_CELL = -1

FIRST_POINTS, FIRST_LOCATIONS, WITNESSES = range(3)
NO_PICKS = "CAST(array() AS array<struct<point_id: long, coords: array<double>>>)"


def solve_groups(
    points: DataFrame, most_rows: int, k: int, z: int, alpha: float
) -> DataFrame:
    """Return the solution and ``objective`` for each numbered ``group`` of weighted points.

    ``points`` should be cheap to scan, and ``most_rows`` is an upper bound on the group size. The first k+z+1
    points of each group must fit in one task.
    """
    limits = Limits.of(points)
    if k + z + 1 > limits.task_rows:
        raise ValueError(
            f"k + z must be below task_rows, {limits.task_rows}, to solve by group, not {k + z}"
        )
    aggs = (
        F.min("point_id").alias("point_id"),
        F.sum("weight").alias("weight"),
        F.count("*").alias("copies"),
    )
    locations = checkpoint(points.groupBy("group", "coords").agg(*aggs))
    tiles = GroupTiles.of(locations)
    levels = [FINEST_LEVEL, None]
    while (
        most_rows > (cell_size := LEAF_SIZE << levels[0]) * limits.scanned_balls
        and cell_size < limits.tile_rows
    ):
        levels.insert(0, levels[0] + LEVEL_STEP)

    searches = _init_searches(points, locations, tiles, k, z, alpha)
    solved = []
    while True:
        searches, n_open = checkpoint_with_count(
            _update_search_status(searches, k, z), F.col("is_open")
        )
        solved.append(searches.filter("NOT is_open AND size(picks) > 0"))
        if not n_open:
            return _build_solution_rows(union_all(solved), tiles, z)
        searches = _with_next_pick(
            drop_size_estimates(searches.filter("is_open")), tiles, levels, alpha
        )
        searches = _update_uncovered_weights(searches, tiles, k, z, alpha)


def _init_searches(
    points: DataFrame,
    locations: DataFrame,
    tiles: GroupTiles,
    k: int,
    z: int,
    alpha: float,
) -> DataFrame:
    """Initialize each group's search at the first radius guess not ruled out by witnesses from all its tiles."""
    prefix_size = k + z + 1

    def emit_witnesses(tile: SimpleNamespace) -> Iterator[dict]:
        indices = _select_witnesses(tile, np.arange(len(tile.ids)), prefix_size)
        yield {"weight": tile.weights[indices], "coords": tile.coords[:, indices]}

    def find_starting_guess(samples: pa.Table) -> pa.Table:
        axes = {
            kind: to_axes(subset["coords"])
            for kind, subset in iter_groups(samples, "kind")
        }
        weights = samples["weight"].to_numpy()[samples["kind"].to_numpy() == WITNESSES]
        witnesses = HeavyCells(axes[WITNESSES], weights, spread=0.0, complete=False)
        guesses = [
            RadiusGuess(
                (
                    _min_pairwise_distance(axes[FIRST_POINTS])
                    or _min_pairwise_distance(axes[FIRST_LOCATIONS])
                )
                / 2,
                alpha,
            )
        ]
        while witnesses.rule_out(guesses[-1], k, z):
            guesses.append(guesses[-1].doubled())
        radii = {
            "initial_radius": [guesses[0].radius],
            "final_radius": [guesses[-1].radius],
        }
        return pa.table(
            {
                "group": samples["group"][:1],
                **radii,
                "guesses": pa.array([len(guesses)], pa.int32()),
            }
        )

    directories = checkpoint(tiles.directories())
    tile_params = directories.select(
        "group", explode_tiles(), F.size("directory").alias("tiles")
    )
    samples_by_kind = {
        FIRST_POINTS: top_per_group(points, ["group"], ["point_id"], prefix_size),
        FIRST_LOCATIONS: top_per_group(locations, ["group"], ["point_id"], prefix_size),
        WITNESSES: tiles.visit(
            tile_params, emit_witnesses, "weight double, coords array<double>"
        ),
    }
    rows = union_all(
        df.selectExpr("group", "coords", "weight", f"{kind} AS kind")
        for kind, df in samples_by_kind.items()
    )
    schema = "group long, initial_radius double, final_radius double, guesses int"
    searches = (
        rows.groupBy("group")
        .applyInArrow(find_starting_guess, schema)
        .join(directories.hint("merge"), "group")
    )
    initial_state = {
        "picks": F.expr(NO_PICKS),
        "uncovered": F.col("directory.weight"),
        "hopeless": F.lit(False),
    }
    return searches.withColumns(initial_state)


def _select_witnesses(
    tile: SimpleNamespace, indices: np.ndarray, n_required: int
) -> np.ndarray:
    """Select from ``indices`` by farthest-first traversal, up to the tile's share of the group's witness budget."""
    count = max(1, min(2 * n_required, HEAVY_CELLS // tile.tiles))
    return (
        indices[greedy.farthest_first_traversal(tile.coords[:, indices], count).picks]
        if len(indices)
        else indices
    )


def _min_pairwise_distance(axes: np.ndarray) -> float:
    axes = axes.take(distances.first_occurrence_indices(axes), 1)
    neighbors, sq_dists = KDTree(axes).nearest(axes, elsewhere=True)
    return math.sqrt(min(sq_dists[neighbors >= 0], default=0.0))


def _update_search_status(searches: DataFrame, k: int, z: int) -> DataFrame:
    """Add ``is_open``. A guess that needs no more centers is either accepted or restarted at twice the radius."""
    uncovered_weight = F.col("uncovered_weight")
    in_progress = (uncovered_weight > 0) & (F.size("picks") < k) & ~F.col("hopeless")
    failed = ~in_progress & (uncovered_weight > z)
    restart_state = {
        "picks": F.expr(NO_PICKS),
        "uncovered": F.col("directory.weight"),
        "final_radius": F.greatest(2 * F.col("final_radius"), F.lit(math.ulp(0.0))),
        "guesses": F.col("guesses") + 1,
    }
    columns = {
        name: F.when(failed, value).otherwise(F.col(name))
        for name, value in restart_state.items()
    }
    with_totals = searches.withColumn(
        "uncovered_weight", F.aggregate("uncovered", F.lit(0.0), lambda acc, x: acc + x)
    )
    return with_totals.withColumns(columns | {"is_open": in_progress | failed})


def _uncovered_mask(tile: SimpleNamespace, alpha: float) -> np.ndarray:
    sq_radius = distances.squared_radius_bound(
        RadiusGuess(tile.final_radius, alpha).covering_radius
    )
    return (tile.weights > 0) & np.all(
        [
            distances.squared_distances(tile.coords, center) > sq_radius
            for center in tile.picked.T
        ],
        axis=0,
    )


def _build_tile_params(searches: DataFrame, **extra_exprs: str) -> DataFrame:
    """Return one row per tile with the search state that ``_uncovered_mask`` needs, plus any ``extra_exprs``."""
    columns = (
        F.expr(expr).alias(name)
        for name, expr in {"picked": "picks.coords", **extra_exprs}.items()
    )
    return searches.select("group", explode_tiles(), "final_radius", *columns)


def _with_next_pick(
    searches: DataFrame, tiles: GroupTiles, levels: list[int | None], alpha: float
) -> DataFrame:
    """Append to each search the location whose ball has the most uncovered weight, breaking ties by lowest ID."""
    directory = {
        "numbers": "directory.tile",
        "lows": "directory.low",
        "highs": "directory.high",
        "left": "uncovered",
    }
    tile_params = _build_tile_params(searches, **directory)
    best_balls = []
    frontier = tile_params.withColumn("opened", F.lit(None).cast("array<long>"))
    for above, level in zip([None, *levels], levels, strict=False):
        route_queries = partial(
            _route_ball_queries, above=above, level=level, alpha=alpha
        )
        queries = tiles.visit(
            frontier,
            route_queries,
            f"point_id long, home long, cell long, {VISIT_FIELDS}",
        )
        balls = tiles.ball_weights(
            queries, _build_tile_params(searches), partial(_uncovered_mask, alpha=alpha)
        )
        if level is not None:
            balls = checkpoint(balls)
        best_balls = [
            _heaviest(
                union_all(
                    [*best_balls, balls.filter(F.col("cell") == NO_CELL).drop("cell")]
                )
            )
        ]
        if level is not None:
            best_balls = [checkpoint(*best_balls)]
            frontier = tile_params.join(
                _find_contending_cells(
                    balls.filter(F.col("cell") != NO_CELL), *best_balls
                ).hint("merge"),
                TILE_KEYS,
            )

    coords = F.get(
        "coords", F.array_position("ids", F.col("point_id")).cast("int") - 1
    ).alias("coords")
    with_tile = (
        best_balls[0]
        .withColumnRenamed("home", "tile")
        .join(tiles.tiles.hint("merge"), TILE_KEYS)
    )
    with_pick = searches.join(
        with_tile.select("group", F.struct("point_id", coords).alias("pick")).hint(
            "merge"
        ),
        "group",
    )
    return checkpoint(
        with_pick.withColumn("picks", F.array_append("picks", F.col("pick"))).drop(
            "pick"
        )
    )


def _update_uncovered_weights(
    searches: DataFrame, tiles: GroupTiles, k: int, z: int, alpha: float
) -> DataFrame:
    """Recompute each tile's ``uncovered`` weight, and set ``hopeless`` if the witnesses rule out the guess."""

    def summarize_tile(tile: SimpleNamespace) -> Iterator[dict]:
        uncovered = np.flatnonzero(_uncovered_mask(tile, alpha))
        # A fully covered tile must still appear in the output, so it emits a zero-weight witness.
        indices = (
            _select_witnesses(tile, uncovered, tile.picks_left + z + 1)
            if len(uncovered)
            else np.zeros(1, int)
        )
        search_state = {
            name: getattr(tile, name) for name in ("tile", "final_radius", "picks_left")
        }
        weights = {
            "weight": tile.weights[indices] * bool(len(uncovered)),
            "rest": tile.weights[uncovered].sum(),
        }
        yield {"coords": tile.coords[:, indices]} | weights | search_state

    def merge_tile_summaries(summaries: pa.Table) -> pa.Table:
        weights, uncovered = columns_to_matrix(summaries, ["weight", "rest"])
        _, first_indices = np.unique(summaries["tile"].to_numpy(), return_index=True)
        radius, picks_left = (
            summaries[name][0].as_py() for name in ("final_radius", "picks_left")
        )
        witnesses = HeavyCells(
            to_axes(summaries["coords"]), weights, spread=0.0, complete=False
        )
        infeasible = picks_left > 0 and witnesses.rule_out(
            RadiusGuess(radius, alpha), picks_left, z
        )
        return pa.table(
            {
                "group": summaries["group"][:1],
                "uncovered": [uncovered[first_indices]],
                "hopeless": [infeasible],
            }
        )

    tile_params = _build_tile_params(
        searches, tiles="size(directory)", picks_left=f"{k} - size(picks)"
    )
    fields = "weight double, coords array<double>, tile long, rest double, final_radius double, picks_left long"
    grouped = tiles.visit(tile_params, summarize_tile, fields).groupBy("group")
    updates = grouped.applyInArrow(
        merge_tile_summaries, "group long, uncovered array<double>, hopeless boolean"
    )
    return searches.drop("uncovered", "hopeless").join(updates.hint("merge"), "group")


def _route_ball_queries(
    tile: SimpleNamespace, above: int | None, level: int | None, alpha: float
) -> Iterator[dict]:
    """Yield ball queries for the cells at ``level``, or for individual locations if ``level`` is None.

    If the parent level ``above`` is given, only locations in the cells expanded at that level are considered.
    """
    radius = RadiusGuess(tile.final_radius, alpha).scoring_radius
    selected = slice(None)
    if above is not None:
        selected = np.isin(tile.leaves >> above, tile.opened)
    ids = tile.ids[selected]
    centers = tile.coords[:, selected]
    cells = np.full(len(ids), NO_CELL)
    sq_radii = np.full(len(ids), distances.squared_radius_bound(radius))
    if level is not None:
        cell_ids, starts = np.unique(tile.leaves[selected] >> level, return_index=True)
        representatives = np.flatnonzero(np.isin(ids, np.minimum.reduceat(ids, starts)))
        midpoints = (
            np.minimum.reduceat(centers, starts, axis=1) / 2
            + np.maximum.reduceat(centers, starts, axis=1) / 2
        )
        sq_dists = distances.squared_distances(
            centers, np.repeat(midpoints, np.diff(starts, append=len(ids)), axis=1)
        )
        bound_radii = (
            np.sqrt(np.maximum.reduceat(sq_dists, starts)) + radius
        ) * distances.ROUNDING_MARGIN
        ids = np.tile(ids[representatives], 2)
        centers = np.hstack([centers[:, representatives], midpoints])
        cells = np.append(cells[representatives], cell_ids)
        sq_radii = np.append(sq_radii[representatives], bound_radii * bound_radii)
    for indices, queries in route_balls(
        centers,
        sq_radii,
        tile.tile,
        tile.numbers,
        np.stack([tile.lows, tile.highs]),
        tile.left,
    ):
        yield {
            "point_id": ids[indices],
            "home": tile.tile,
            "cell": cells[indices],
        } | queries


def _heaviest(balls: DataFrame) -> DataFrame:
    """Return each group's heaviest ball, breaking ties by lowest ID. Aggregates per tile first to bound list sizes."""
    aggs = F.collect_list(F.struct("point_id", "home", "weight")).alias("balls"), F.max(
        "weight"
    ).alias("most")
    best_ball = F.array_min(
        F.filter("balls", lambda ball: ball["weight"] >= TIE_FACTOR * F.col("most"))
    ).alias("ball")
    for keys in (["group", "home"], ["group"]):
        balls = (
            balls.groupBy(*keys)
            .agg(*aggs)
            .select("group", best_ball)
            .select("group", "ball.*")
        )
    return balls


def _find_contending_cells(cells: DataFrame, best_balls: DataFrame) -> DataFrame:
    """Collect per tile, as ``opened``, the cells whose upper bound could beat the group's best ball."""
    with_best = lookup_join(
        cells,
        best_balls.selectExpr("group", "point_id AS leader", "weight AS to_beat"),
        ["group"],
    )
    candidates = with_best.filter(
        Ball(F.col("leader"), (), F.col("to_beat")).loses_to(
            F.col("weight"), F.col("point_id")
        )
    )
    return candidates.groupBy("group", F.col("home").alias("tile")).agg(
        F.collect_list("cell").alias("opened")
    )


def _build_solution_rows(solved: DataFrame, tiles: GroupTiles, z: int) -> DataFrame:
    """Return one row per center of each finished search, with the run statistics and objective."""

    def emit_largest_distances(tile: SimpleNamespace) -> Iterator[dict]:
        _, sq_dists = distances.nearest(tile.coords, tile.picked)
        farthest = distances.top_k_indices(sq_dists, tile.ids, z + 1)
        repeats = np.diff(
            np.minimum(np.cumsum(tile.copies[farthest]), z + 1), prepend=0
        )
        yield {"distance": np.sqrt(np.repeat(sq_dists[farthest], repeats))}

    tile_distances = tiles.visit(
        _build_tile_params(solved), emit_largest_distances, "distance double"
    )
    top_distances = top_per_group(
        tile_distances, ["group"], [F.desc("distance")], z + 1
    )
    objectives = top_distances.filter(F.col("rank") == z + 1).select(
        "group", F.col("distance").alias("objective")
    )
    run_cols = ["initial_radius", "final_radius", "guesses", "uncovered_weight"]
    centers = solved.select(
        "group", F.posexplode("picks").alias("center_rank", "center"), *run_cols
    )
    scored = centers.select("group", "center_rank", "center.*", *run_cols).join(
        objectives.hint("merge"), "group", "left"
    )
    return scored.fillna({"objective": 0.0})
