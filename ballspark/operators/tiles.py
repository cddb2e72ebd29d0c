"""The spatial join used by every operator that joins two large point tables.

The indexed side (the members) is deduplicated by location and partitioned into tiles of roughly equal
size, using splits learned from a sample. Each location is stored once, with its tile. A directory of
tile bounding boxes, limited to ``max_tiles`` entries, is broadcast to every task. Each row of the query
side is then routed only to the relevant tiles: tiles outside its search radius are pruned, and tiles
fully inside it are counted from the directory. Members and queries are cogrouped by tile in a single
shuffle. Point pairs are never materialized, and the sample affects only the partitioning, not the result.

If tiles are still too large for a task at ``max_tiles``, they are split further into sub-tiles. These
are not in the directory: only their splits are broadcast, which take far less space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.checkpoints import checkpoint, checkpoint_with_count
from ballspark.functions.columns import array_literal, evaluate_once
from ballspark.kernels.arrays import iter_blocks, to_axes
from ballspark.kernels.boxes import BoundingBoxTree, KDTree, NodeSplits
from ballspark.limits import Limits, get_shuffle_partitions
from ballspark.operators.cogroup import TiledRows, TileFunction
from ballspark.operators.partitioning import (
    group_sizes,
    hash_sample,
    approx_hash_sample,
    extend_schema,
    skewed_join,
)
from ballspark.operators.points import aggregate_by_location, get_dimension

SAMPLES_PER_TILE = 16
FEWEST_SAMPLES = 2048
SMALLEST_TILE = 512
MOST_SUB_TILES = 32
# With fewer samples per sub-tile, the nearest sample gives such a loose bound that a query searches several sub-tiles.
DENSE_SAMPLES = 128
# With fewer members along each axis of a sub-tile, most points are about as close to a boundary as to a member.
WIDE_TILE = 8
# Splits for up to this many tiles are inlined as literals. More would bloat the query plan, so a UDF is used instead.
PLANNED_TILES = 16_384

ANSWER_FIELDS = "point_id long, squared double, nearest_id long"

# Takes a block of queries and yields their tile assignments as columns: ``row`` (the query's index in
# the block), ``tile``, ``reach`` (the squared search radius) and any extra columns.
Router = Callable[[pa.Table], Iterable[dict]]


@dataclass(frozen=True)
class Tiling:
    """Distinct locations, spatially partitioned into tiles.

    Attributes:
        stored: one row per location, with its lowest ``point_id``, ``coords``, summed columns and sub-``tile``.
        sums: the names of the summed columns.
        sample: ``point_id`` and ``coords`` of the locations used to compute the splits.
        splits: the k-d tree splits that map a point to its tile.
        fine_splits: the splits that map a point to its sub-tile; same as ``splits`` unless the table is very large.
        boxes: the bounding box of every tile.
        sizes: the number of locations in every tile.
        totals: the per-tile total of each summed column.
    """

    stored: DataFrame
    sums: Sequence[str]
    sample: pa.Table
    splits: NodeSplits
    fine_splits: NodeSplits
    boxes: BoundingBoxTree
    sizes: np.ndarray
    totals: np.ndarray
    limits: Limits

    @classmethod
    def of(
        cls,
        points: DataFrame,
        sums: Sequence[str] = (),
        smallest_tile: int = SMALLEST_TILE,
    ) -> Tiling | None:
        """Partition a point table into tiles, summing the ``sums`` columns per location. Return None if it is empty.

        Small tables use tiles with as few as ``smallest_tile`` locations, to keep all cores busy.
        """
        dimension = get_dimension(points)
        limits = Limits.of(points, dimension)
        (count,) = points.agg(F.approx_count_distinct(F.xxhash64("coords"))).first()
        if not count:
            return None
        target_tiles = max(
            -(-count // limits.tile_rows),
            min(get_shuffle_partitions(points), count // smallest_tile),
        )
        depth = min((target_tiles - 1).bit_length(), limits.max_tiles.bit_length() - 1)
        sample_size = max(
            FEWEST_SAMPLES,
            SAMPLES_PER_TILE << depth,
            min(count // 128, limits.broadcast_rows),
        )
        sample = hash_sample(
            _aggregate_locations(
                approx_hash_sample(points, "coords", sample_size, count)
            ),
            "coords",
            sample_size,
            count,
        ).toArrow()
        splits = KDTree(to_axes(sample["coords"]), depth).splits
        fine_splits = _split_oversized_tiles(points, count, splits, limits)
        tiled_df = checkpoint(
            _with_tile(_aggregate_locations(points, sums), fine_splits)
        )
        directory = _build_tile_directory(
            _to_parent_tiles(tiled_df, splits, fine_splits), 1 << depth, dimension, sums
        )
        return cls(tiled_df, sums, sample, splits, fine_splits, *directory, limits)

    @property
    def locations(self) -> DataFrame:
        return self.stored.drop("tile")

    @property
    def count(self) -> int:
        return int(self.sizes.sum())

    @property
    def members(self) -> DataFrame:
        """The locations with their ``tile``."""
        return _to_parent_tiles(self.stored, self.splits, self.fine_splits)

    @property
    def size_table(self) -> DataFrame:
        """The ``size`` of every ``tile``."""
        sizes = pa.table({"tile": np.arange(len(self.sizes)), "size": self.sizes})
        return self.locations.sparkSession.createDataFrame(sizes)

    @property
    def tiled_rows(self) -> TiledRows:
        """The locations keyed by sub-tile, ready to be cogrouped with queries."""
        sizes_df = self.size_table if self.fine_splits is self.splits else None
        return TiledRows(self.stored, self.count, self.limits, sizes_df)

    def join(
        self,
        queries: DataFrame,
        router: Router,
        tile_func: TileFunction,
        schema: str,
        carried: str = "",
        outer: bool = False,
        most_visitors: float = math.inf,
    ) -> DataFrame:
        """Route the queries to tiles with ``router`` and apply ``tile_func`` through ``TiledRows.meet``.

        ``carried`` declares the extra fields that the router emits. Routed rows are checkpointed and counted to
        detect skewed tiles, unless ``most_visitors``, an upper bound on the queries per tile, rules out skew.
        """
        fine_splits = self.fine_splits
        num_tiles = len(self.sizes)

        def route_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches):
                axes = to_axes(block["coords"])
                query_points = block.select(["point_id", "coords"])
                for columns in router(block):
                    row_indices = columns.pop("row")
                    nodes = columns.pop("tile") + num_tiles
                    columns["reach"] = np.full(len(row_indices), columns["reach"])
                    route_indices, tile_ids = fine_splits.leaves_near(
                        axes.take(row_indices, 1), nodes, columns["reach"]
                    )
                    routed = query_points.take(row_indices[route_indices])
                    extras = pa.table(columns).take(route_indices)
                    names = [*routed.column_names, "tile", *extras.column_names]
                    yield from pa.table(
                        [*routed.columns, tile_ids, *extras.columns], names
                    ).to_batches()

        routed_schema = ", ".join(
            filter(
                None,
                [
                    "point_id long, coords array<double>, tile long, reach double",
                    carried,
                ],
            )
        )
        routed_df = queries.withColumn(
            "point_id", F.col("point_id").cast("long")
        ).mapInArrow(route_batches, routed_schema)
        tiled_rows = self.tiled_rows
        if tiled_rows.has_room_for(most_visitors):
            return tiled_rows.meet(routed_df, most_visitors, tile_func, schema, outer)
        return tiled_rows.meet(
            *checkpoint_with_count(routed_df), tile_func, schema, outer
        )


def _aggregate_locations(points: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in sums)
    return aggregate_by_location(
        points, F.min("point_id").cast("long").alias("point_id"), *totals
    )


def _to_parent_tiles(
    tiled_df: DataFrame, splits: NodeSplits, fine_splits: NodeSplits
) -> DataFrame:
    return tiled_df.withColumn(
        "tile", F.expr(f"tile div {len(fine_splits.axis) // len(splits.axis)}")
    )


def _with_tile(points: DataFrame, splits: NodeSplits) -> DataFrame:
    if len(splits.axis) <= PLANNED_TILES:
        tile = F.col("tile")
        points = points.withColumn("tile", F.lit(0))
        for level in range(len(splits.axis).bit_length() - 1):
            nodes = slice(1 << level, 2 << level)
            axis = F.get(array_literal(splits.axis[nodes].tolist(), "int"), tile)
            split_value = F.get(
                array_literal(splits.value[nodes].tolist(), "double"), tile
            )
            points = points.withColumn(
                "tile", 2 * tile + (F.get("coords", axis) >= split_value).cast("int")
            )
        validated_tile = F.coalesce(
            tile.cast("long"), F.raise_error("a point lacks a coordinate")
        )
        return points.withColumn("tile", evaluate_once(validated_tile))

    @F.arrow_udf("long")
    def tile_udf(coords: pa.Array) -> pa.Array:
        return pa.array(splits.leaf_of(to_axes(coords)))

    return points.withColumn("tile", evaluate_once(tile_udf("coords")))


def _split_oversized_tiles(
    points: DataFrame, count: int, splits: NodeSplits, limits: Limits
) -> NodeSplits:
    """Split oversized tiles into sub-tiles. Each tile's splits are computed on an executor from its own sample."""
    num_tiles = len(splits.axis)
    depth = (
        min(MOST_SUB_TILES, -(-2 * count // (num_tiles * limits.task_rows))) - 1
    ).bit_length()
    if not depth:
        return splits

    def compute_splits(sample: pa.Table) -> pa.Table:
        tile_splits = KDTree(
            to_axes(sample.sort_by("point_id")["coords"]), depth
        ).splits
        return pa.table(
            {
                "tile": sample["tile"][:1],
                "axis": [tile_splits.axis],
                "value": [tile_splits.value],
            }
        )

    sample_df = _with_tile(
        _aggregate_locations(
            approx_hash_sample(
                points, "coords", SAMPLES_PER_TILE * num_tiles << depth, count
            )
        ),
        splits,
    )
    sub_splits = (
        sample_df.groupBy("tile")
        .applyInArrow(
            compute_splits, "tile long, axis array<long>, value array<double>"
        )
        .toArrow()
    )
    axis = np.zeros((num_tiles, 1 << depth), dtype=np.int64)
    value = np.zeros((num_tiles, 1 << depth))
    sampled_tiles = sub_splits["tile"].to_numpy()
    axis[sampled_tiles], value[sampled_tiles] = (
        to_axes(sub_splits["axis"]).T,
        to_axes(sub_splits["value"]).T,
    )
    return splits.extended(axis, value)


def _build_tile_directory(
    tiled_df: DataFrame, tiles: int, dimension: int, sums: Sequence[str]
) -> tuple[BoundingBoxTree, np.ndarray, np.ndarray]:
    """Compute each tile's bounding box, size and totals. Empty tiles get a box infinitely far from every point."""
    bound_exprs = [
        f"{func}(coords[{axis}])"
        for func in ("min", "max")
        for axis in range(dimension)
    ]
    agg_exprs = ", ".join(
        [*bound_exprs, "double(count(*))", *(f"double(sum(`{name}`))" for name in sums)]
    )
    tile_stats = (
        tiled_df.groupBy("tile")
        .agg(F.expr(f"array({agg_exprs})").alias("figures"))
        .toArrow()
    )
    stats_matrix = np.zeros((2 * dimension + 1 + len(sums), tiles))
    low, high, sizes, totals = np.split(
        stats_matrix, [dimension, 2 * dimension, 2 * dimension + 1]
    )
    low[:], high[:] = np.inf, -np.inf
    stats_matrix[:, tile_stats["tile"].to_numpy()] = to_axes(tile_stats["figures"])
    return BoundingBoxTree(low, high), sizes[0].astype(np.int64), totals


def with_nearest_member(points: DataFrame, tiling: Tiling) -> DataFrame:
    """Add the ``nearest_id`` and ``distance`` columns of ``nearest_members`` to every row.

    Each row is shuffled once, to its home tile (the one containing it), and gets its result there. Tiles overlap by
    a margin, so only the few rows at least as close to the edge of the overlap as to their match are searched further.
    This requires tiles that are wide and fit in a single task; otherwise the search runs once per distinct location.
    """
    has_wide_tiles = tiling.count >= len(
        tiling.fine_splits.axis
    ) * WIDE_TILE ** get_dimension(points)
    if not has_wide_tiles or tiling.sizes.max() > tiling.limits.task_rows:
        return _with_nearest_by_location(points, tiling)
    home_matches_df = checkpoint(
        _search_home_tile(points, tiling.fine_splits, *_build_overlapping_tiles(tiling))
    )
    resolved_df = home_matches_df.filter("_settled").select(
        *points.columns, "nearest_id", F.sqrt("_squared").alias("distance")
    )
    unresolved_df = checkpoint(
        home_matches_df.filter("NOT _settled").select(*points.columns, "_squared")
    )
    fallback_df = _with_nearest_by_location(
        unresolved_df, tiling, F.min("_squared").alias("squared")
    )
    return resolved_df.unionByName(fallback_df.drop("_squared"))


def _build_overlapping_tiles(tiling: Tiling) -> tuple[TiledRows, np.ndarray | float]:
    """Return sub-tiles extended with the members just past their boundaries, and the overlap margins.

    Falls back to the original sub-tiles with a zero margin if any extended one would not fit in a task.
    """
    splits = tiling.fine_splits
    margins = splits.margins(to_axes(tiling.sample["coords"]), tiling.count)

    def replicate_to_tiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            row_indices, tile_ids = splits.leaves_holding(
                to_axes(block["coords"]), margins
            )
            yield from block.take(row_indices).append_column(
                "tile", pa.array(tile_ids)
            ).to_batches()

    members_df, count = checkpoint_with_count(
        tiling.locations.mapInArrow(replicate_to_tiles, tiling.stored.schema)
    )
    if (
        group_sizes(members_df, ["tile"])
        .filter(F.col("_rows") > tiling.limits.task_rows)
        .isEmpty()
    ):
        # Tile sizes exclude the overlap, so it does not increase the number of queries a task holds at once.
        return replace(tiling.tiled_rows, rows=members_df, count=count), margins
    return tiling.tiled_rows, 0.0


def _with_nearest_by_location(
    points: DataFrame, tiling: Tiling, *bound: Column
) -> DataFrame:
    """Like ``with_nearest_member``, but search once per distinct location, within the optional aggregate ``bound``."""
    locations_df = aggregate_by_location(points, F.count("*").alias("_rows"), *bound)
    locations_df, count = checkpoint_with_count(
        locations_df.withColumn("point_id", F.monotonically_increasing_id())
    )
    nearest_df = locations_df.select("point_id", "coords").join(
        nearest_members(locations_df, tiling, count), "point_id"
    )
    key_counts_df = locations_df.select("coords", "_rows")
    return skewed_join(
        points,
        checkpoint(nearest_df.drop("point_id")),
        key_counts_df,
        width=get_dimension(locations_df),
    )


def nearest_members(
    queries: DataFrame, tiling: Tiling, count: int, elsewhere: bool = False
) -> DataFrame:
    """Return the nearest member's ``nearest_id`` and ``distance`` for each of ``count`` queries.

    Ties go to the lowest id. With ``elsewhere``, members at the query's own location are excluded, and both columns
    are null if no other member exists. The nearest sampled member bounds the search radius, and thus the tiles searched.

    The sample size is capped, so it gets sparser as the table grows. A query then searches its home tile first, and
    other tiles only if a boundary is no farther away than the match found there. Queries whose home tile has already
    been searched supply that squared distance in the ``squared`` column.
    """
    coords_df = queries.select("point_id", "coords")
    if "squared" in queries.columns:
        candidates_df = _search_nearby_tiles(
            queries.select("point_id", "coords", "squared"), tiling, elsewhere, count
        )
    elif tiling.sample.num_rows >= min(
        tiling.count, DENSE_SAMPLES * len(tiling.fine_splits.axis)
    ):
        candidates_df = _search_nearby_tiles(
            coords_df.withColumn("squared", F.lit(math.inf)), tiling, elsewhere, count
        )
    else:
        result_exprs = [
            "point_id",
            "_squared AS squared",
            "nearest_id",
            "if(_settled, NULL, coords) AS coords",
        ]
        home_matches_df = _search_home_tile(
            coords_df,
            tiling.fine_splits,
            tiling.tiled_rows,
            elsewhere=elsewhere,
            count=count,
        )
        home_matches_df = checkpoint(home_matches_df.selectExpr(*result_exprs))
        unresolved_df = home_matches_df.filter("coords IS NOT NULL").drop("nearest_id")
        candidates_df = home_matches_df.drop("coords").union(
            _search_nearby_tiles(unresolved_df, tiling, elsewhere)
        )
    best_match = F.min(
        F.when(F.col("nearest_id").isNotNull(), F.struct("squared", "nearest_id"))
    )
    return (
        candidates_df.groupBy("point_id")
        .agg(best_match.alias("best"))
        .select("point_id", "best.nearest_id", F.sqrt("best.squared").alias("distance"))
    )


@dataclass(frozen=True)
class _MemberIndex:
    """The ids of a tile's members and a k-d tree over them, which is None for an empty tile."""

    ids: np.ndarray
    tree: KDTree | None

    @classmethod
    def of(cls, members: pa.Table) -> _MemberIndex:
        return cls(
            members["point_id"].to_numpy(),
            KDTree(to_axes(members["coords"])) if members.num_rows else None,
        )


def _find_nearest_members(
    visitors: pa.Table,
    members: _MemberIndex,
    elsewhere: bool,
    bound: np.ndarray | float = np.inf,
) -> pa.Table:
    """Return ``ANSWER_FIELDS`` for each query, with infinity and null if no member is within the squared ``bound``."""
    squared_distances = np.full(visitors.num_rows, np.inf)
    nearest_ids = pa.nulls(visitors.num_rows, pa.int64())
    if members.tree:
        indices, squared_distances = members.tree.nearest(
            to_axes(visitors["coords"]), elsewhere, bound
        )
        nearest_ids = pa.array(members.ids[indices], mask=indices < 0)
    return pa.table(
        {
            "point_id": visitors["point_id"],
            "squared": squared_distances,
            "nearest_id": nearest_ids,
        }
    )


def _search_home_tile(
    rows: DataFrame,
    fine_splits: NodeSplits,
    tiled_rows: TiledRows,
    margins: np.ndarray | float = 0.0,
    elsewhere: bool = False,
    count: float = math.inf,
) -> DataFrame:
    """Search the sub-tile containing each row and add ``nearest_id``, ``_squared`` and ``_settled``.

    ``_settled`` is true if no other sub-tile can hold a closer or equally close member.
    """
    names = rows.columns
    # Alias the pass-through columns to avoid name collisions with the join's own columns.
    aliases = [
        name if name in ("point_id", "coords") else f"_column{i}"
        for i, name in enumerate(names)
    ]

    def search_tile(visitors: pa.Table, members: _MemberIndex) -> pa.Table:
        matches = _find_nearest_members(visitors, members, elsewhere)
        is_resolved = matches["squared"].to_numpy() < fine_splits.clearance(
            to_axes(visitors["coords"]), margins
        )
        columns = [
            *visitors.select(aliases).columns,
            matches["nearest_id"],
            matches["squared"],
            is_resolved,
        ]
        return pa.table(columns, [*names, "nearest_id", "_squared", "_settled"])

    schema = extend_schema(
        rows, names, "nearest_id long, _squared double, _settled boolean"
    )
    # Computing the tile twice, for the count and for the shuffle, is cheaper than checkpointing the rows with it.
    routed_df = _with_tile(rows.toDF(*aliases), fine_splits)
    return tiled_rows.meet(routed_df, count, search_tile, schema, True, _MemberIndex.of)


def _search_nearby_tiles(
    queries: DataFrame, tiling: Tiling, elsewhere: bool, count: float = math.inf
) -> DataFrame:
    """Return matches from all tiles within both a query's ``squared`` bound and its distance to the nearest sample."""
    boxes = tiling.boxes
    sample_tree = KDTree(to_axes(tiling.sample["coords"]))

    def route_queries(block: pa.Table) -> Iterator[dict]:
        axes = to_axes(block["coords"])
        initial_bound = block["squared"].to_numpy()
        bound = np.minimum(
            initial_bound, sample_tree.nearest(axes, elsewhere, initial_bound)[1]
        )
        for row_indices, tile_ids in boxes.walk(
            axes,
            lambda query, node, min_squared, max_squared: min_squared <= bound[query],
        ):
            yield {"row": row_indices, "tile": tile_ids, "reach": bound[row_indices]}

    def search_tile(visitors: pa.Table, members: pa.Table) -> pa.Table:
        bound = visitors["reach"].to_numpy()
        matches = _find_nearest_members(
            visitors, _MemberIndex.of(members), elsewhere, bound
        )
        # An unmatched query with a finite bound can be dropped here: it is guaranteed a match in another tile.
        return matches.filter(
            matches["nearest_id"].is_valid().to_numpy() | np.isinf(bound)
        )

    return tiling.join(
        queries, route_queries, search_tile, ANSWER_FIELDS, most_visitors=count
    )
