"""Exact branch-and-bound search for the maximum-weight ball of a given radius.

Candidates are grouped into grid cells. The ball around a cell's midpoint, enlarged by the spread of
its candidates, gives an upper bound on the weight of any of their balls. Only cells whose bound may
beat the best known ball are expanded, and their candidates are searched recursively on a finer grid.

Covering points never increases a ball's weight and only affects nearby balls. Bounds are therefore
cached between picks, a cell's bound is recomputed only after a nearby pick, and the cells that later
picks are likely to need are expanded in the same scans.

When there are too many bounds to collect to the driver, they are checkpointed in layers. Each new layer holds
only the recomputed cells. A cell in an older layer is still valid if it is far enough from all later picks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.checkpoints import checkpoint, checkpoint_with_count
from ballspark.kernels.arrays import to_axes
from ballspark.kernels.distances import (
    ROUNDING_MARGIN,
    squared_radius_bound,
    squared_distances,
)
from ballspark.kernels.greedy import TIE_FACTOR, find_affected_balls, argmax_weight
from ballspark.limits import Limits
from ballspark.operators.balls import ball_sums, ball_sums_by_scan
from ballspark.operators.centers import CenterSet
from ballspark.operators.partitioning import lookup_join, union_all
from ballspark.operators.points import aggregate_by_cell, get_dimension, with_cell
from ballspark.operators.ranking import first_rows

CELLS_PER_RADIUS = 8

# Minimum number of subdivisions per axis when a cell is expanded.
MIN_CUTS = 4

# Maximum number of shortlisted cells whose lowest-id candidate is also evaluated, to get a lower bound for pruning.
NUM_PROBES = 4096


@dataclass(frozen=True)
class Ball:
    """A candidate center and the total weight in its ball."""

    point_id: int
    coords: tuple[float, ...]
    weight: float

    def loses_to(
        self, weight: Column | np.ndarray, point_id: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether another ball has a greater weight, or a tied weight and a lower point id."""
        return (TIE_FACTOR * weight > self.weight) | (
            (weight >= TIE_FACTOR * self.weight) & (point_id < self.point_id)
        )


# Sentinel used until a candidate is found; any ball with positive weight beats it.
EMPTY_BALL = Ball(-(2**63), (), 0.0)


@dataclass(frozen=True)
class Demand:
    """Weighted points and up to k picks. Points within ``covering_radius`` of a pick are covered and excluded."""

    points: DataFrame
    k: int = 1
    covering_radius: float = 0.0
    picks: tuple[Ball, ...] = ()

    def after(self, pick: Ball) -> Demand:
        return replace(self, picks=(*self.picks, pick))

    def uncovered(self) -> DataFrame:
        if not self.picks:
            return self.points
        return _with_distance_to_centers(self.points, self.picks).filter(
            F.col("distance") > self.covering_radius
        )


def _with_distance_to_centers(points: DataFrame, picks: Sequence[Ball]) -> DataFrame:
    return (
        CenterSet.of((pick.point_id, pick.coords) for pick in picks)
        .with_nearest(points)
        .drop("nearest_id")
    )


class BallSearch:
    """An incremental search over ``count`` candidates, reused for a single demand as picks are added to it.

    Attributes:
        cells: the candidates grouped by grid cell, with the squared radius (``reach``) and the weight
            (``bound``) of each cell's enlarged ball.
        layers: the checkpointed parts of ``cells``, each with the number of picks that its bounds reflect.
        listed: the driver-side shortlist of at most ``room`` cells with the highest bounds.
        finer: the child search over the candidates of the most recently expanded shortlist cells.
    """

    def __init__(
        self,
        candidates: DataFrame,
        count: int,
        radius: float,
        side: float | None = None,
    ):
        self.radius = radius
        self.side = radius / CELLS_PER_RADIUS if side is None else side
        self.dimension = get_dimension(candidates)
        self.room = Limits.of(candidates, self.dimension).scanned_balls
        self.candidates = candidates.select(F.col("point_id").cast("long"), "coords")
        # With few candidates, evaluating them directly is faster than grouping, so each becomes its own cell.
        if MIN_CUTS * count > self.room:
            cells, count = checkpoint_with_count(
                aggregate_by_cell(self.candidates, self.side)
            )
        else:
            cells = self.candidates.selectExpr(
                "*", "point_id AS cell", "coords AS earliest", "0D AS spread"
            )
        enlarged_radius = (F.col("spread") + radius) * ROUNDING_MARGIN
        sq_radius = F.when(
            F.col("spread") > 0, enlarged_radius * enlarged_radius
        ).otherwise(squared_radius_bound(radius))
        self.cells = cells.withColumns({"reach": sq_radius, "bound": F.lit(math.inf)})
        self.cell_count = count
        self.layers: list[tuple[DataFrame, int]] = []
        self.listed: _Shortlist | None = None
        self.finer: BallSearch | None = None

    def densest(self, demand: Demand, best: Ball = EMPTY_BALL) -> Ball:
        """Return the candidate with the most uncovered weight in its ball, or ``best`` if none beats it."""
        if not self.cell_count:
            return best
        # The shortlist and child search cached from earlier picks are often enough to resolve this pick.
        if self.listed:
            best = self.listed.leader(demand, best)
            if (self.listed.rivals(best) & self.listed.opened).any():
                best = self.finer.densest(demand, best)
        if not (self.listed and self.listed.has_every_rival(best)):
            self._list_cells(demand)
            if not self.cell_count:
                return best
            best = self.listed.leader(demand, best)
        shortlist = self.listed
        if not shortlist.has_every_rival(best):
            # The unpruned cells do not fit in the shortlist, so expand them directly from the checkpointed cells.
            unpruned_cells = self.cells.filter(
                best.loses_to(F.col("bound"), F.col("point_id"))
            )
            return self._open(
                unpruned_cells.select("cell"), self.side / MIN_CUTS
            ).densest(replace(demand, k=1), best)
        if not (shortlist.rivals(best) & ~shortlist.opened).any():
            return best
        cell_keys, max_spread = shortlist.open_ahead(demand, best)
        subdivisions = max(
            MIN_CUTS, (self.room / len(cell_keys)) ** (1 / self.dimension)
        )
        cells_to_expand = self.cells.sparkSession.createDataFrame(
            pa.table({"cell": cell_keys})
        )
        self.finer = self._open(
            cells_to_expand, min(self.side, 2 * max_spread) / subdivisions
        )
        return self.finer.densest(demand, best)

    def _open(self, cells: DataFrame, side: float) -> BallSearch:
        """Create a child search over the candidates in the given cells."""
        cell_candidates = lookup_join(
            with_cell(self.candidates, self.side), cells, ["cell"], "semi"
        ).drop("cell")
        return BallSearch(*checkpoint_with_count(cell_candidates), self.radius, side)

    def _list_cells(self, demand: Demand) -> None:
        """Collect all cells into the shortlist if they fit. Otherwise refresh the bounds and collect the highest."""
        if self.cell_count <= self.room:
            self.listed = _Shortlist(
                self.cells.toArrow(), self.radius, len(demand.picks)
            )
            return
        self._store_changed_bounds(demand)
        top_cells = first_rows(
            self.cells, [F.desc("bound"), "point_id"], self.room
        ).toArrow()
        if not top_cells.num_rows:
            self.cell_count = 0
            return
        cutoff_bound = (
            top_cells["bound"].to_numpy().min()
            if top_cells.num_rows == self.room
            else 0.0
        )
        self.listed = _Shortlist(
            top_cells, self.radius, len(demand.picks), cutoff_bound
        )

    def _store_changed_bounds(self, demand: Demand) -> None:
        """Recompute the bounds of cells near new picks (initially all cells) and checkpoint the positive ones."""
        affected, fully_covered = find_affected_balls(
            F.col("distance"), F.sqrt("reach"), demand.covering_radius
        )

        def filter_by_new_picks(
            cells: DataFrame, picks_seen: int, condition: Column
        ) -> DataFrame:
            return (
                _with_distance_to_centers(cells, demand.picks[picks_seen:])
                .filter(condition)
                .drop("distance")
            )

        if self.layers and self.layers[-1][1] == len(demand.picks):
            return
        stale = (
            filter_by_new_picks(
                self.cells, self.layers[-1][1], affected & ~fully_covered
            )
            if self.layers
            else self.cells
        )
        sums = ball_sums(
            stale.select("point_id", "coords", "reach"), demand.uncovered(), ["weight"]
        )
        bounds = sums.select("point_id", F.get("sums", 0).alias("bound")).filter(
            "bound > 0"
        )
        new_layer = checkpoint(stale.drop("bound").join(bounds, "point_id"))
        self.cells = union_all(
            [
                new_layer,
                *(filter_by_new_picks(*layer, ~affected) for layer in self.layers),
            ]
        )
        self.layers.append((new_layer, len(demand.picks)))


class _Shortlist:
    """A size-limited list of cells and probes, sorted by id. No omitted cell has a bound above ``unlisted``.

    An entry is ``stale`` if its bound has not been recomputed since the last nearby pick. For an
    up-to-date entry with zero ``spread``, the bound is the exact weight of a candidate's ball.
    """

    def __init__(
        self, cells: pa.Table, radius: float, picks_seen: int, cutoff_bound: float = 0.0
    ):
        multi_point_indices = np.flatnonzero(cells["spread"].to_numpy())
        probes = cells.take(
            multi_point_indices[:: 1 + len(multi_point_indices) // NUM_PROBES]
        )
        order = np.concatenate([cells["point_id"], probes["point_id"]]).argsort(
            kind="stable"
        )

        def merge_column(
            name: str, probe_fill_value: float | None = None
        ) -> np.ndarray:
            probe_values = (
                probes[name]
                if probe_fill_value is None
                else np.full(probes.num_rows, probe_fill_value)
            )
            return np.concatenate([cells[name], probe_values])[order]

        self.axes = to_axes(
            pa.chunked_array(cells["coords"].chunks + probes["earliest"].chunks)
        ).take(order, 1)
        self.cells = merge_column("cell")
        self.ids = merge_column("point_id")
        self.reach = merge_column("reach", squared_radius_bound(radius))
        self.spread = merge_column("spread", 0.0)
        self.bounds = merge_column("bound", math.inf)
        self.stale = np.isinf(self.bounds)
        self.opened = np.zeros(len(order), dtype=bool)
        self.picks_seen = picks_seen
        self.unlisted = cutoff_bound

    def leader(self, demand: Demand, best: Ball) -> Ball:
        """Return the heaviest of ``best`` and the shortlisted candidates. Runs one scan if a stale entry may beat it."""
        for pick in demand.picks[self.picks_seen :]:
            affected, fully_covered = self._effect_of(pick, demand)
            self.bounds[fully_covered] = 0.0
            self.stale = (self.stale | affected) & (self.bounds > 0)
        self.picks_seen = len(demand.picks)
        if (
            self.stale
            & self._heaviest(~self.stale, best).loses_to(self.bounds, self.ids)
        ).any():
            centers = self.axes.compress(self.stale, 1)
            sq_radii = self.reach[self.stale]
            (self.bounds[self.stale],) = ball_sums_by_scan(
                centers, sq_radii, demand.uncovered(), ["weight"]
            )
            self.stale[:] = False
        return self._heaviest(~self.stale, best)

    def has_every_rival(self, best: Ball) -> bool:
        """Return whether the shortlist contains every cell that may beat ``best``."""
        return not self.unlisted or self.unlisted < TIE_FACTOR * best.weight

    def rivals(self, best: Ball) -> np.ndarray:
        """Return a mask of the multi-location cells that may beat ``best``."""
        return (self.spread > 0) & best.loses_to(self.bounds, self.ids)

    def open_ahead(self, demand: Demand, best: Ball) -> tuple[np.ndarray, float]:
        """Mark for expansion the cells that may beat ``best`` or the likely next picks; return their keys and max spread."""
        self.opened, unaffected = self.rivals(best), ~self.stale
        for _ in range(len(demand.picks) + 1, demand.k if best.weight else 0):
            unaffected &= ~self._effect_of(best, demand)[0]
            best = self._heaviest(unaffected, EMPTY_BALL)
            if not (best.weight and self.has_every_rival(best)):
                break
            self.opened |= unaffected & self.rivals(best)
        return self.cells[self.opened], self.spread[self.opened].max()

    def _effect_of(self, pick: Ball, demand: Demand) -> tuple[np.ndarray, np.ndarray]:
        return find_affected_balls(
            np.sqrt(squared_distances(self.axes, pick.coords)),
            np.sqrt(self.reach),
            demand.covering_radius,
        )

    def _heaviest(self, mask: np.ndarray, best: Ball) -> Ball:
        weights = np.where(mask & (self.spread == 0), self.bounds, 0.0)
        top_index = argmax_weight(weights)
        if best.loses_to(weights[top_index], self.ids[top_index]):
            return Ball(
                int(self.ids[top_index]),
                tuple(self.axes[:, top_index].tolist()),
                float(weights[top_index]),
            )
        return best
