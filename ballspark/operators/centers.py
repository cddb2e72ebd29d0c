"""Joins between a point table and a set of centers.

A center table has ``center_rank``, unique within a set, and ``coords``; one that holds several sets
also has ``set_name``. A point is assigned to its nearest center, with ties broken by lowest rank. Centers
within the broadcast limit are broadcast, so the points are not shuffled. Operations that need every center
of a larger table broadcast one page at a time and checkpoint between pages, so that no plan holds two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_non_negative
from ballspark.checkpoints import checkpoint
from ballspark.functions.columns import array_literal
from ballspark.functions.vectors import sum_of_squares_sql
from ballspark.kernels import distances
from ballspark.kernels.arrays import iter_blocks, to_axes, to_vectors
from ballspark.kernels.boxes import KDTree
from ballspark.limits import Limits
from ballspark.operators.partitioning import extend_schema, union_all
from ballspark.operators.points import get_dimension
from ballspark.operators.tiles import Tiling, with_nearest_member

# Up to this many coordinates in total, distances are unrolled in generated JVM code. Beyond it
# NumPy is as fast, and the generated method would soon be too long for the JIT compiler.
MAX_UNROLLED_COORDINATES = 80

# Up to this many centers are searched with a linear scan. Larger sets use a k-d tree.
MAX_SCAN_CENTERS = 256

# Maximum number of centers whose distances are stored in a single row.
ROW_CENTERS = 512


@dataclass(frozen=True)
class CenterSet:
    """A bounded, non-empty set of centers in ascending order of their ids."""

    ids: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[Sequence]) -> CenterSet:
        """Build a center set from ``(id, coords)`` rows in any order."""
        ids, coords = zip(*sorted(rows), strict=True)
        return cls(
            np.array(ids, dtype=np.int64), np.array(coords, dtype=np.float64).T.copy()
        )

    def finder(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return a function that maps a block of points to their nearest centers' indices and squared distances."""
        if len(self.ids) <= MAX_SCAN_CENTERS:
            return lambda axes: distances.nearest(axes, self.axes)
        # Deduplicate the centers: only the first at a location can be chosen, and tied duplicates cannot be pruned.
        unique_indices = distances.first_occurrence_indices(self.axes)
        tree = KDTree(self.axes.take(unique_indices, 1))

        def find_nearest(axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            unique_points, inverse = distances.deduplicate_points(axes)
            indices, squared_distances = tree.nearest(unique_points)
            return unique_indices[indices[inverse]], squared_distances[inverse]

        return find_nearest

    def with_squares(self, points: DataFrame) -> DataFrame:
        """Add ``_squares``, the array of squared distances to all centers."""
        if self.axes.size <= MAX_UNROLLED_COORDINATES:
            # Non-nullable scalar columns keep the generated code short.
            scalar_cols = {
                f"_x{axis}": F.expr(f"coalesce(coords[{axis}], 0D)")
                for axis in range(len(self.axes))
            }
            squares_sql = ", ".join(
                sum_of_squares_sql(list(scalar_cols), center) for center in self.axes.T
            )
            return (
                points.withColumns(scalar_cols)
                .withColumn("_squares", F.expr(f"array({squares_sql})"))
                .drop(*scalar_cols)
            )

        @F.arrow_udf("array<double>")
        def squared_distances_udf(coords: pa.Array) -> pa.Array:
            return to_vectors(
                distances.pairwise_squared_distances(self.axes, to_axes(coords))
            )

        return points.withColumn("_squares", squared_distances_udf("coords"))

    def id_at(self, position: Column) -> Column:
        """Return the id of the center at a zero-based position."""
        return F.get(array_literal(self.ids.tolist(), "bigint"), position.cast("int"))

    def with_nearest(self, points: DataFrame) -> DataFrame:
        """Add ``nearest_id`` and ``distance``. Also supports streaming DataFrames."""
        if self.axes.size <= MAX_UNROLLED_COORDINATES:
            df = self.with_squares(points)
            min_squared_distance = F.array_min("_squares")
            nearest_id = self.id_at(
                F.array_position("_squares", min_squared_distance) - 1
            )
            nearest = F.struct(
                nearest_id.alias("nearest_id"),
                F.sqrt(min_squared_distance).alias("distance"),
            )
        else:
            find_nearest = self.finder()

            @F.arrow_udf("nearest_id bigint, distance double")
            def nearest_udf(coords: pa.Array) -> pa.Array:
                indices, squared_distances = find_nearest(to_axes(coords))
                return pa.StructArray.from_arrays(
                    [self.ids[indices], np.sqrt(squared_distances)],
                    ["nearest_id", "distance"],
                )

            df, nearest = points, nearest_udf("coords")
        # The generator blocks predicate pushdown, so downstream filters do not repeat the search.
        return df.select(*points.columns, F.inline(F.array(nearest)))

    def with_two_nearest(self, points: DataFrame) -> DataFrame:
        """Add ``nearest_id`` and ``_least``, the two smallest squared distances, ascending (one for a single center)."""
        if self.axes.size <= MAX_UNROLLED_COORDINATES:
            nearest_id = self.id_at(
                F.array_position("_squares", F.array_min("_squares")) - 1
            ).alias("nearest_id")
            two_smallest = F.slice(F.sort_array("_squares"), 1, 2).alias("_least")
            return self.with_squares(points).select(
                *points.columns, nearest_id, two_smallest
            )

        @F.arrow_udf("nearest_id bigint, _least array<double>")
        def two_nearest_udf(coords: pa.Array) -> pa.Array:
            indices, two_smallest = distances.two_nearest(to_axes(coords), self.axes)
            return pa.StructArray.from_arrays(
                [self.ids[indices], to_vectors(two_smallest)], ["nearest_id", "_least"]
            )

        return points.select("*", F.inline(F.array(two_nearest_udf("coords"))))

    def with_distances_added(self, points: DataFrame) -> DataFrame:
        """Add the distances to all centers, in id order, to the column ``distance_sum``."""
        if self.axes.size <= MAX_UNROLLED_COORDINATES:
            terms = [
                "distance_sum",
                *(f"sqrt(_squares[{i}])" for i in range(len(self.ids))),
            ]
            return (
                self.with_squares(points)
                .withColumn("distance_sum", F.expr(" + ".join(terms)))
                .drop("_squares")
            )

        @F.arrow_udf("double")
        def add_distances_udf(running_sum: pa.Array, coords: pa.Array) -> pa.Array:
            return pa.array(
                distances.accumulate_distances(
                    running_sum.to_numpy(), to_axes(coords), self.axes
                )
            )

        return points.withColumn(
            "distance_sum", add_distances_udf("distance_sum", "coords")
        )


def make_nearest_assigner(
    centers: DataFrame, center_id: str = "center_rank"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that applies ``with_nearest`` to points, loading the centers only once."""
    centers = centers.select(center_id, "coords")
    broadcast_limit = Limits.of(centers, get_dimension(centers)).broadcast_rows
    rows = centers.take(broadcast_limit + 1)
    tiling = (
        Tiling.of(centers.withColumnRenamed(center_id, "point_id"))
        if len(rows) > broadcast_limit
        else None
    )
    nearest_id = (
        F.col("nearest_id").cast(centers.schema[center_id].dataType).alias(center_id)
    )

    def assign(points: DataFrame) -> DataFrame:
        if not rows:
            assigned = points.filter(F.lit(False)).withColumns(
                {"nearest_id": F.lit(0), "distance": F.lit(0.0)}
            )
        elif tiling is None:
            assigned = CenterSet.of(rows).with_nearest(points)
        else:
            assigned = with_nearest_member(points, tiling)
        return assigned.select(*points.columns, nearest_id, "distance")

    return assign


def with_nearest(
    points: DataFrame, centers: DataFrame, center_id: str = "center_rank"
) -> DataFrame:
    """Add each point's nearest center, identified by the column ``center_id``, and the ``distance`` to it.

    Returns no rows if there are no centers. Uses a spatial join if the centers exceed the broadcast limit.
    """
    return make_nearest_assigner(centers, center_id)(points)


def assign_nearest(
    points: DataFrame, centers: DataFrame, center_id: str = "center_rank"
) -> DataFrame:
    """Return one row per point with its ``point_id``, its nearest center and the ``distance`` to it."""
    return with_nearest(points.select("point_id", "coords"), centers, center_id).drop(
        "coords"
    )


def uncovered_points(
    points: DataFrame, centers: DataFrame, radius: float, center_id: str = "center_rank"
) -> DataFrame:
    """Return the points outside the closed ball of every center, or all points if there are no centers."""
    require_non_negative("radius", radius)
    if centers.isEmpty():
        return points
    return (
        with_nearest(points, centers, center_id)
        .filter(F.col("distance") > radius)
        .select(*points.columns)
    )


def _iter_center_pages(centers: DataFrame) -> Iterator[CenterSet]:
    """Yield the centers in rank order, in pages that fit the broadcast limit."""
    page_size = Limits.of(centers, get_dimension(centers)).broadcast_rows
    remaining = centers = centers.select("center_rank", "coords")
    while rows := remaining.orderBy("center_rank").take(page_size):
        yield CenterSet.of(rows)
        if len(rows) < page_size:
            return
        remaining = centers.filter(F.col("center_rank") > rows[-1].center_rank)


def _fold_center_pages(
    df: DataFrame,
    centers: DataFrame,
    apply_page: Callable[[CenterSet, DataFrame], DataFrame],
) -> DataFrame:
    """Transform ``df`` with ``apply_page`` for each page of centers in turn, checkpointing between pages."""
    for page_index, page in enumerate(_iter_center_pages(centers)):
        df = apply_page(page, checkpoint(df) if page_index else df)
    return df


def center_distances(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the ``distance`` from every point to every center, using one scan per page of centers and no shuffle."""

    def compute_page_distances(page: CenterSet) -> DataFrame:
        def compute_pairwise_distances(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches):
                ids = block["point_id"].combine_chunks()
                axes = to_axes(block["coords"])
                for chunk in distances.chunk_slices(len(ids), len(page.ids)):
                    distance_matrix = np.sqrt(
                        distances.pairwise_squared_distances(axes[:, chunk], page.axes)
                    )
                    point_indices, center_indices = np.indices(
                        distance_matrix.shape
                    ).reshape(2, -1)
                    ranks = page.ids[center_indices].astype(np.int32)
                    yield pa.record_batch(
                        {
                            "point_id": ids[chunk].take(point_indices),
                            "center_rank": ranks,
                            "distance": distance_matrix.ravel(),
                        }
                    )

        if len(page.ids) > ROW_CENTERS:
            schema = extend_schema(
                points, ["point_id"], "center_rank int, distance double"
            )
            return points.select("point_id", "coords").mapInArrow(
                compute_pairwise_distances, schema
            )
        exploded = page.with_squares(points).select(
            "point_id", F.posexplode_outer("_squares").alias("at", "square")
        )
        rank = page.id_at(F.col("at")).cast("int")
        return exploded.select(
            "point_id", rank.alias("center_rank"), F.sqrt("square").alias("distance")
        )

    page_dfs = []
    for page in _iter_center_pages(centers):
        if page_dfs:
            page_dfs[-1] = checkpoint(page_dfs[-1])
        page_dfs.append(compute_page_distances(page))
    return union_all(page_dfs) if page_dfs else assign_nearest(points, centers)


def distance_sums(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Sum each point's distances to all centers in rank order. The sum is 0 if there are no centers."""
    initial_df = points.select("point_id", "coords", F.lit(0.0).alias("distance_sum"))
    return _fold_center_pages(initial_df, centers, CenterSet.with_distances_added).drop(
        "coords"
    )


def two_nearest(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return each point's ``center_rank``, ``distance`` and ``second_distance``, computing the distances once."""

    def merge_page(page: CenterSet, df: DataFrame) -> DataFrame:
        keep_current = F.get("least", 0) <= F.get("_least", 0)
        rank = (
            F.when(keep_current, F.col("center_rank"))
            .otherwise(F.col("nearest_id").cast("int"))
            .alias("center_rank")
        )
        two_smallest = F.slice(F.sort_array(F.concat("least", "_least")), 1, 2).alias(
            "least"
        )
        return page.with_two_nearest(df).select("coords", rank, two_smallest)

    initial_df = points.select(
        "coords", F.lit(None).cast("int").alias("center_rank"), F.array().alias("least")
    )
    merged_df = _fold_center_pages(initial_df, centers, merge_page)
    distance_cols = (
        F.sqrt(F.get("least", i)).alias(name)
        for i, name in enumerate(["distance", "second_distance"])
    )
    return merged_df.select("center_rank", *distance_cols)


def _batch_center_sets(centers: DataFrame, max_rows: int) -> list[tuple[str, str, int]]:
    """Batch sets by name into ``(first, last, size)`` ranges of up to ``max_rows``. A larger set gets its own range."""
    ranges = []
    for name, size in (
        centers.groupBy("set_name").count().orderBy("set_name").toLocalIterator()
    ):
        if ranges and ranges[-1][2] + size <= max_rows:
            ranges[-1] = (ranges[-1][0], name, ranges[-1][2] + size)
        else:
            ranges.append((name, name, size))
    return ranges


def collect_center_sets(centers: DataFrame) -> dict[str, CenterSet] | None:
    """Collect the center sets by name, or return None if their total size exceeds the broadcast limit."""
    broadcast_limit = Limits.of(centers, get_dimension(centers)).broadcast_rows
    rows = centers.select("set_name", "center_rank", "coords").take(broadcast_limit + 1)
    if len(rows) > broadcast_limit:
        return None
    return {
        name: CenterSet.of(row[1:] for row in group)
        for name, group in groupby(sorted(rows), lambda row: row.set_name)
    }


def nearest_per_set(
    points: DataFrame,
    centers: DataFrame,
    keep_cols: Sequence[str] = (),
    farthest: int | None = None,
) -> DataFrame:
    """Return ``set_name``, ``center_rank``, ``distance`` and ``keep_cols`` for every point and center set.

    Sets that fit the broadcast limit together share one scan; a set that exceeds it uses a spatial
    join. If ``farthest`` is given, tasks may drop all but that many of the farthest points for each
    set.
    """
    centers = centers.select("set_name", "center_rank", "coords")
    points = points.select(*dict.fromkeys(["point_id", "coords", *keep_cols]))
    output_cols = ["center_rank", "distance", *keep_cols]
    if (center_sets := collect_center_sets(centers)) is None:
        broadcast_limit = Limits.of(centers, get_dimension(centers)).broadcast_rows
        batch_dfs = []
        for first_name, last_name, size in _batch_center_sets(centers, broadcast_limit):
            batch_centers = centers.filter(
                F.col("set_name").between(first_name, last_name)
            )
            if batch_dfs:
                batch_dfs[-1] = checkpoint(batch_dfs[-1])
            if size <= broadcast_limit:
                batch_dfs.append(
                    nearest_per_set(points, batch_centers, keep_cols, farthest)
                )
            else:
                batch_dfs.append(
                    with_nearest(points, batch_centers).select(
                        F.lit(first_name).alias("set_name"), *output_cols
                    )
                )
        return union_all(batch_dfs)
    finders = [
        (center_set.ids.astype(np.int32), center_set.finder())
        for center_set in center_sets.values()
    ]

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            axes = to_axes(block["coords"])
            for set_index, (ranks, find_nearest) in enumerate(finders):
                indices, squared_distances = find_nearest(axes)
                assignments = {
                    "set": np.full(len(indices), set_index, np.int32),
                    "center_rank": ranks[indices],
                    "distance": np.sqrt(squared_distances),
                }
                table = pa.table(
                    {name: block[name] for name in keep_cols} | assignments
                )
                if farthest is not None:
                    table = table.take(
                        distances.top_k_indices(
                            assignments["distance"],
                            block["point_id"].to_numpy(),
                            farthest,
                        )
                    )
                yield from table.to_batches()

    schema = extend_schema(
        points, keep_cols, "set int, center_rank int, distance double"
    )
    set_name = F.get(array_literal(list(center_sets), "string"), F.col("set"))
    return points.mapInArrow(assign_partition, schema).select(
        set_name.alias("set_name"), *output_cols
    )
