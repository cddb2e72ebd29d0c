"""Approximate nearest-neighbor join for high-dimensional data, where bounding-box pruning is ineffective.

A sample of the vectors serves as pivots, and every vector is assigned to the cell of its nearest pivot.
A query probes only the cells of its few nearest pivots. If there are too many pivots to broadcast, they
are indexed recursively in the same way, so cells stay small regardless of the table size.

The number of cells to probe is calibrated against exact results for a sample of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_non_negative
from ballspark.checkpoints import checkpoint, checkpoint_with_count
from ballspark.kernels import distances
from ballspark.kernels.arrays import iter_blocks, to_axes
from ballspark.limits import Limits
from ballspark.operators.cogroup import TiledRows
from ballspark.operators.partitioning import hash_sample, approx_hash_sample
from ballspark.operators.points import (
    aggregate_by_location,
    get_dimension,
    with_dimension,
)
from ballspark.timing import log

# At the maximum cell size, searching a cell costs about as much as shuffling the query to it.
SMALLEST_CELL = 256
LARGEST_CELL = 4096
BROADCAST_PIVOTS = 4096

AUDITED_VECTORS = 400
AUDITED_PROBES = 32

# Probing two pivots guarantees every query a candidate other than itself.
FEWEST_PROBES = 2

MEMBER = ("point_id", "coords", "tile")
MATCHES = "matches array<struct<squared: double, id: long>>"


def _find_top_matches(queries: pa.Table, members: pa.Table, count: int) -> pa.Array:
    """Return the ``count`` nearest members for each query, in no particular order."""
    indices, squared_distances = distances.k_nearest_neighbors(
        to_axes(queries["coords"]), to_axes(members["coords"]), count
    )
    matches = pa.StructArray.from_arrays(
        [squared_distances.ravel(), members["point_id"].to_numpy()[indices.ravel()]],
        ["squared", "id"],
    )
    return pa.ListArray.from_arrays(
        np.arange(0, indices.size + 1, indices.shape[1], dtype=np.int32), matches
    )


@dataclass(frozen=True)
class _PivotIndex:
    """An index of vectors partitioned by nearest pivot. The pivots are a small table or a nested index."""

    members: TiledRows
    pivots: _PivotIndex | pa.Table
    pivot_count: int

    @classmethod
    def of(
        cls, vectors: DataFrame, count: int, limits: Limits, level: int = 1
    ) -> _PivotIndex:
        pivots, num_pivots = _select_pivots(vectors, count, limits, level)
        members_df = checkpoint(_assign_probes(vectors, pivots, 1).select(*MEMBER))
        return cls(TiledRows(members_df, count, limits), pivots, num_pivots)

    def search(self, queries: DataFrame, count: int, probes: int) -> DataFrame:
        """Run ``_search_probed_cells`` on the cells of each query's ``probes`` nearest pivots."""
        return _search_probed_cells(
            self.members,
            *checkpoint_with_count(_assign_probes(queries, self.pivots, probes)),
            count,
        )


def _select_pivots(
    vectors: DataFrame, count: int, limits: Limits, level: int = 1
) -> tuple[_PivotIndex | pa.Table, int]:
    """Sample pivots from ``count`` checkpointed vectors and return them with the pivot count."""
    num_pivots = max(
        FEWEST_PROBES,
        count // min(max(2 * math.isqrt(count), SMALLEST_CELL), LARGEST_CELL),
    )
    if num_pivots <= max(FEWEST_PROBES, min(BROADCAST_PIVOTS, limits.broadcast_rows)):
        return (
            hash_sample(vectors, "point_id", num_pivots, count, seed=level).toArrow(),
            num_pivots,
        )
    pivots_df, num_pivots = checkpoint_with_count(
        approx_hash_sample(vectors, "point_id", num_pivots, count, seed=level)
    )
    return _PivotIndex.of(pivots_df, num_pivots, limits, level + 1), num_pivots


def _search_probed_cells(
    members: TiledRows, probes_df: DataFrame, num_probe_rows: int, count: int
) -> DataFrame:
    """Return ``matches`` per query and ``probe``: the pivot and the ``count`` nearest members of its cell."""

    def search_cell(queries: pa.Table, cell_members: pa.Table) -> pa.Table:
        return queries.select(["point_id", "probe"]).append_column(
            "matches", _find_top_matches(queries, cell_members, count)
        )

    cell_matches_df = members.meet(
        probes_df, num_probe_rows, search_cell, f"point_id long, probe int, {MATCHES}"
    )
    return cell_matches_df.union(
        probes_df.selectExpr("point_id", "probe", "array(struct(squared, tile AS id))")
    )


def _assign_probes(
    queries: DataFrame, pivots: _PivotIndex | pa.Table, count: int
) -> DataFrame:
    """Pair each query with its ``count`` nearest pivots. ``tile`` is the pivot id and ``probe`` its 0-based rank."""

    def match_pivots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield from block.append_column(
                "matches", _find_top_matches(block, pivots, count)
            ).to_batches()

    if isinstance(pivots, _PivotIndex):
        matches_by_query = pivots.search(
            queries, count, max(count, 2 * FEWEST_PROBES)
        ).groupBy("point_id")
        matched_df = queries.join(
            matches_by_query.agg(F.flatten(F.collect_list("matches")).alias("matches")),
            "point_id",
        )
    else:
        matched_df = queries.mapInArrow(
            match_pivots, f"point_id long, coords array<double>, {MATCHES}"
        )
    nearest_pivots = F.posexplode(
        F.slice(F.array_distinct(F.sort_array("matches")), 1, count)
    ).alias("probe", "pivot")
    return matched_df.select("point_id", "coords", nearest_pivots).selectExpr(
        "point_id", "coords", "probe", "pivot.id AS tile", "pivot.squared"
    )


def _explode_non_self_matches(matches_df: DataFrame) -> DataFrame:
    """Explode ``matches`` into one row per match, excluding self-matches."""
    return matches_df.select("*", F.inline("matches")).filter(
        F.col("id") != F.col("point_id")
    )


def _estimate_probe_count(cells: _PivotIndex, tolerance: float, recall: float) -> int:
    """Return the minimum probe count that achieves ``recall`` within ``tolerance`` on a sample of queries."""
    vectors = cells.members.rows.drop("tile")
    sample = hash_sample(
        vectors, "point_id", AUDITED_VECTORS, cells.members.count
    ).toArrow()

    def find_exact_matches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield from sample.select(["point_id"]).append_column(
                "matches", _find_top_matches(sample, block, 2)
            ).to_batches()

    ground_truth_df = _explode_non_self_matches(
        vectors.mapInArrow(find_exact_matches, f"point_id long, {MATCHES}")
    )
    thresholds_df = ground_truth_df.groupBy("point_id").agg(
        ((1 + tolerance) ** 2 * F.min("squared")).alias("allowed")
    )
    queries = vectors.sparkSession.createDataFrame(sample, vectors.schema)
    required_hits = math.ceil(recall * sample.num_rows)
    probes = AUDITED_PROBES
    while True:
        hits_df = (
            _explode_non_self_matches(cells.search(queries, 2, probes))
            .join(thresholds_df, "point_id")
            .filter("squared <= allowed")
        )
        probe_counts = sorted(
            first_hit + 1
            for _, first_hit in hits_df.groupBy("point_id")
            .agg(F.min("probe"))
            .collect()
        )
        if len(probe_counts) >= required_hits:
            return max(FEWEST_PROBES, probe_counts[required_hits - 1])
        if probes >= cells.pivot_count:
            return probes
        probes *= 4


def approx_neighbor_distances(
    locations: DataFrame, count: int, rank: int, probes: int = 3
) -> DataFrame:
    """Estimate the ``distance`` from each of ``count`` checkpointed locations to its ``rank``-th nearest neighbor.

    Only the cells of the ``probes`` nearest pivots are searched, so the distance may be slightly overestimated.
    If those cells hold fewer than ``rank`` neighbors, the farthest one is used. A location's first probe is its
    own cell, so the probe rows also serve as the index members.
    """
    locations, dimension = locations.select("point_id", "coords"), get_dimension(
        locations
    )
    if count < 2:
        return locations.withColumn("distance", F.lit(0.0))
    limits = Limits.of(locations, dimension)
    probes_df, num_probe_rows = checkpoint_with_count(
        _assign_probes(locations, _select_pivots(locations, count, limits)[0], probes)
    )
    # Re-alias the columns so Spark can disambiguate the two sides of the self-join.
    members_df = probes_df.filter("probe = 0").select(*MEMBER).toDF(*MEMBER)
    candidates = _search_probed_cells(
        TiledRows(members_df, count, limits), probes_df, num_probe_rows, rank + 1
    )
    candidates = candidates.unionByName(
        members_df.drop("tile"), allowMissingColumns=True
    ).groupBy("point_id")
    matches = F.array_distinct(
        F.sort_array(F.flatten(F.collect_list("matches")))
    ).alias("matches")
    neighbors = F.slice(
        F.filter("matches", lambda match: match["id"] != F.col("point_id")), 1, rank
    )
    distance = F.sqrt(F.array_max(neighbors["squared"])).alias("distance")
    aggregated_df = candidates.agg(
        F.first("coords", ignorenulls=True).alias("coords"), matches
    )
    return with_dimension(
        aggregated_df.select("point_id", "coords", distance), dimension
    )


def approx_nearest_vectors(
    points: DataFrame, tolerance: float = 0.1, recall: float = 0.97
) -> DataFrame:
    """Return each point's approximate nearest neighbor as ``neighbor_id``, with the exact ``distance`` to it.

    For roughly a fraction ``recall`` of the points, the distance is within ``1 + tolerance`` times the true
    nearest-neighbor distance. A duplicate at distance 0 counts as a neighbor. Both columns are null if there
    is only one point.
    """
    require_non_negative("tolerance", tolerance)
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
    points = points.select(F.col("point_id").cast("long"), "coords")
    # Keep at most two ids per distinct vector; no query needs more, however many duplicates there are.
    deduplicated_df = aggregate_by_location(
        points,
        F.array_distinct(F.array(F.min("point_id"), F.max("point_id"))).alias("ids"),
    )
    vectors, count = checkpoint_with_count(
        deduplicated_df.select(F.explode("ids").alias("point_id"), "coords")
    )
    if count < 2:
        return points.selectExpr(
            "point_id", "bigint(null) AS neighbor_id", "double(null) AS distance"
        )
    index = _PivotIndex.of(vectors, count, Limits.of(points, get_dimension(points)))
    probes = _estimate_probe_count(index, tolerance, recall)
    log.info("probing %d cells per vector", probes)
    matches_df = _explode_non_self_matches(index.search(points, 2, probes))
    nearest_df = matches_df.groupBy("point_id").agg(
        F.min(F.struct("squared", "id")).alias("best")
    )
    return nearest_df.selectExpr(
        "point_id", "best.id AS neighbor_id", "sqrt(best.squared) AS distance"
    )
