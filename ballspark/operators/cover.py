"""Greedy ball cover of an entire weighted table at a fixed radius (Charikar et al., 2001).

Each iteration picks the point with the most uncovered weight in its scoring ball as a center, breaking
ties by lowest id, and marks everything in its covering ball as covered. This repeats up to k times or
until no weight is uncovered. Every point is a candidate, including covered and zero-weight points.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer, require_non_negative
from ballspark.checkpoints import checkpoint_with_count
from ballspark.functions.vectors import per_axis_array
from ballspark.kernels.arrays import to_axes, columns_to_matrix
from ballspark.kernels.distances import (
    ROUNDING_MARGIN,
    squared_radius_bound,
    squared_distances,
)
from ballspark.kernels.greedy import RadiusGuess, search_min_radius
from ballspark.limits import Limits
from ballspark.operators.densest import CELLS_PER_RADIUS, Ball, BallSearch, Demand
from ballspark.operators.partitioning import create_local_table
from ballspark.operators.points import (
    aggregate_by_cell,
    collapse_locations,
    get_dimension,
)
from ballspark.operators.ranking import first_rows

# Maximum number of cells examined when trying to prove a radius guess infeasible.
HEAVY_CELLS = 4096


def iter_greedy_centers(
    locations: DataFrame, count: int, k: int, guess: RadiusGuess
) -> Iterator[Ball]:
    """Lazily yield the greedy centers of ``count`` checkpointed, weighted locations."""
    search = BallSearch(locations, count, guess.scoring_radius)
    demand = Demand(locations, k, guess.covering_radius)
    while len(demand.picks) < k and (pick := search.densest(demand)).weight > 0:
        yield pick
        demand = demand.after(pick)


def uncovered_weights(
    points: DataFrame, picks: Sequence[Ball], guess: RadiusGuess
) -> list[float]:
    """Compute the uncovered weight before the first pick and after each pick, in a single scan."""
    centers = [pick.coords for pick in picks]
    squared_radius = squared_radius_bound(guess.covering_radius)

    @F.arrow_udf("long")
    def first_covering_rank(coords: pa.Array) -> pa.Array:
        axes = to_axes(coords)
        covering_ranks = np.zeros(len(coords), dtype=np.int64)
        for rank, center in enumerate(centers):
            covering_ranks += (covering_ranks == rank) & (
                squared_distances(axes, center) > squared_radius
            )
        return pa.array(covering_ranks)

    weight_by_rank = dict(
        points.groupBy(first_covering_rank("coords")).agg(F.sum("weight")).collect()
    )
    return np.cumsum(
        [weight_by_rank.get(rank, 0.0) for rank in range(len(picks), -1, -1)]
    )[::-1].tolist()


@dataclass(frozen=True)
class HeavyCells:
    """The heaviest cells of a grid (all if ``complete``). Every point is within ``spread`` of its cell's midpoint."""

    middles: np.ndarray
    weights: np.ndarray
    spread: float
    complete: bool

    @classmethod
    def of(cls, locations: DataFrame, guess: RadiusGuess) -> HeavyCells:
        """Aggregate a non-empty table on a grid whose cells are small relative to the balls of ``guess``."""
        cells = aggregate_by_cell(
            locations,
            guess.scoring_radius / CELLS_PER_RADIUS,
            F.sum("weight").alias("weight"),
        )
        max_cells = min(HEAVY_CELLS, Limits.of(cells).solver_rows)
        top_cells = (
            first_rows(cells, [F.desc("weight"), "point_id"], max_cells)
            .select("coords", "weight", "spread")
            .toArrow()
        )
        weights, spreads = columns_to_matrix(top_cells, ["weight", "spread"])
        return cls(
            to_axes(top_cells["coords"]),
            weights,
            float(spreads.max()),
            top_cells.num_rows < max_cells,
        )

    def rule_out(
        self, guess: RadiusGuess, k: int, z: float, picks: Sequence[Ball] = ()
    ) -> bool:
        """Return True if k covering balls starting with ``picks`` provably leave more than weight z uncovered.

        In a set of cells so far apart that no ball intersects two, each remaining ball covers at most one
        cell, at best the heaviest. The argument is repeated for other such sets on the residual weights,
        and the resulting lower bounds on the uncovered weight are summed.
        """
        overlap_radius = (guess.covering_radius + self.spread) * ROUNDING_MARGIN
        remaining_balls = k - len(picks)
        sq_separation = squared_radius_bound(2 * overlap_radius)
        residual = self.weights.copy()
        total_loss = 0.0
        for pick in picks:
            residual[
                squared_distances(self.middles, pick.coords)
                <= squared_radius_bound(overlap_radius)
            ] = 0.0
        while True:
            min_sq_dists, covered_heap, max_loss = (
                np.where(residual > 0, np.inf, 0.0),
                [],
                0.0,
            )
            while min_sq_dists[cell := min_sq_dists.argmax()] > sq_separation:
                np.minimum(
                    min_sq_dists,
                    squared_distances(self.middles, self.middles[:, cell]),
                    out=min_sq_dists,
                )
                heapq.heappush(covered_heap, (residual[cell], cell))
                if len(covered_heap) > remaining_balls:
                    loss, lightest_cell = heapq.heappop(covered_heap)
                    total_loss, max_loss, residual[lightest_cell] = (
                        total_loss + loss,
                        max(max_loss, loss),
                        0.0,
                    )
                    if total_loss > z * ROUNDING_MARGIN:
                        return True
            if not max_loss:
                return False
            residual[[cell for _, cell in covered_heap]] -= max_loss


def cover_within(
    locations: DataFrame,
    count: int,
    k: int,
    z: float,
    guess: RadiusGuess,
    cells: HeavyCells,
) -> tuple[list[Ball], float] | None:
    """Return the picks for a guess and their uncovered weight, or None as soon as that weight must exceed z."""
    picks = []
    center_iter = iter_greedy_centers(locations, count, k, guess)
    while not cells.rule_out(guess, k, z, picks):
        if not (pick := next(center_iter, None)):
            uncovered_weight = uncovered_weights(locations, picks, guess)[-1]
            return (picks, uncovered_weight) if uncovered_weight <= z else None
        picks.append(pick)
    return None


def find_tightest_cover(
    locations: DataFrame,
    count: int,
    k: int,
    z: float,
    alpha: float,
    steps: int,
    start: float | None = None,
    stop_at_optimum: bool = False,
) -> list[Ball]:
    """Run a distributed ``greedy.find_min_radius_cover`` on ``count`` checkpointed locations (at least one).

    The heavy cells of the last successful attempt are used to prune smaller radii before they are run. With
    ``stop_at_optimum``, a radius is pruned once it is proven below the optimum, which is all a failed run would show.
    """
    extents = per_axis_array(
        "max(coords[{i}]) - min(coords[{i}])", get_dimension(locations)
    )
    total_weight, max_extent = locations.agg(
        F.sum("weight"), F.array_max(extents)
    ).first()
    pruning_cells: HeavyCells | None = None

    def try_radius(radius: float) -> list[Ball] | None:
        nonlocal pruning_cells
        if not radius:
            heaviest_rows = first_rows(
                locations.filter("weight > 0"), [F.desc("weight"), "point_id"], k
            ).collect()
            picks = [
                Ball(row.point_id, tuple(row.coords), row.weight)
                for row in heaviest_rows
            ]
            return (
                picks
                if total_weight - sum(pick.weight for pick in picks) <= z
                else None
            )
        guess, exact_radius_guess = RadiusGuess(radius, alpha), RadiusGuess(
            radius / 3, 0.0
        )
        if pruning_cells and pruning_cells.rule_out(
            exact_radius_guess if stop_at_optimum else guess, k, z
        ):
            return None
        cells = HeavyCells.of(locations, guess)
        if cover := cover_within(locations, count, k, z, guess, cells):
            pruning_cells = cells
        return cover and cover[0]

    return search_min_radius(try_radius, start or max_extent, steps)[1]


def greedy_cover(
    points: DataFrame, k: int, radius: float, alpha: float = 0.0
) -> DataFrame:
    """Select up to k centers, scoring within ``(1 + 2 alpha) radius`` and covering ``(3 + 4 alpha) radius``.

    Returns one row per center, with its ``ball_weight`` at the time it was picked, the ``covered_weight``
    it added, and the ``uncovered_weight`` remaining after it.
    """
    require_integer("k", k, 1)
    require_non_negative("radius", radius)
    require_non_negative("alpha", alpha)
    guess = RadiusGuess(radius, alpha)
    locations, count = checkpoint_with_count(collapse_locations(points))
    picks = list(iter_greedy_centers(locations, count, k, guess))
    uncovered = uncovered_weights(locations, picks, guess)
    return create_local_table(
        points.sparkSession,
        [
            (
                rank,
                pick.point_id,
                pick.coords,
                pick.weight,
                uncovered[rank] - uncovered[rank + 1],
                uncovered[rank + 1],
            )
            for rank, pick in enumerate(picks)
        ],
        "center_rank int, point_id long, coords array<double>, "
        "ball_weight double, covered_weight double, uncovered_weight double",
    )


def densest_ball(
    points: DataFrame, radius: float, candidates: DataFrame | None = None
) -> DataFrame:
    """Return the ``point_id`` and ``ball_weight`` of the candidate whose closed ball contains the most weight.

    ``candidates`` defaults to the points themselves. The result is empty if no ball has positive weight.
    """
    require_non_negative("radius", radius)
    locations, count = checkpoint_with_count(collapse_locations(points))
    candidates_with_count = (
        (locations, count) if candidates is None else (candidates, candidates.count())
    )
    best = BallSearch(*candidates_with_count, radius).densest(Demand(locations))
    rows = [(best.point_id, best.weight)] if best.weight > 0 else []
    return create_local_table(
        points.sparkSession, rows, "point_id long, ball_weight double"
    )
