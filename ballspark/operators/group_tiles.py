"""Spatial join keyed by group, for any number of large point sets that may differ in dimension.

Each group's k-d tree splits are computed in one task from a sample of that group, and its distinct locations are
packed into tiles of bounded size, one row per tile. The tiles are checkpointed, partitioned by ``(group, tile)``,
and never shuffled again: only the other side of a join moves. A ball query is routed only to the tiles that its
boundary intersects, and fully contained tiles are summed from the group's directory. Nothing is collected or
broadcast.

A group has no more tiles than a tile has locations, so replicating the splits or the directory to every tile costs
no more than the points themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ballspark.checkpoints import checkpoint_by
from ballspark.kernels.arrays import to_axes, to_vectors
from ballspark.kernels.balls import sum_within_balls
from ballspark.kernels.boxes import BoundingBoxTree, KDTree, NodeSplits
from ballspark.limits import MAX_LOW_DIMENSION, Limits
from ballspark.operators.partitioning import repartition_and_group, lookup_join

TILE_KEYS = ["group", "tile"]
# A tile's locations are sorted by ``leaves``, so a contiguous range of leaves forms a spatially compact cell.
TILE_SCHEMA = (
    "group long, tile long, low array<double>, high array<double>, leaves array<long>, "
    "ids array<long>, coords array<array<double>>, weights array<double>, copies array<long>"
)
VISIT_FIELDS = "tile long, center array<double>, reach double, settled double"

# Minimum number of tiles per group, provided the group has enough locations.
MIN_TILES = 16
SAMPLES_PER_TILE = 64


@dataclass(frozen=True)
class GroupTiles:
    """The checkpointed ``tiles`` of all groups, with schema ``TILE_SCHEMA``."""

    tiles: DataFrame

    @classmethod
    def of(cls, locations: DataFrame) -> GroupTiles:
        """Tile checkpointed rows of ``group``, ``point_id``, ``coords``, ``weight``, ``copies``, one per location."""
        size, n_tiles = F.col("size"), F.col("tiles")
        capacity = (
            Limits.of(locations).tile_rows
            * MAX_LOW_DIMENSION
            / F.greatest(F.size("coords"), F.lit(MAX_LOW_DIMENSION))
        )
        sizes = locations.groupBy("group").agg(
            F.count("*").alias("size"), F.max(capacity).alias("room")
        )
        target_tiles = F.greatest(size / F.col("room"), F.lit(MIN_TILES))
        depth = F.least(F.ceil(F.log2(target_tiles)), F.floor(F.log2(size) / 2))
        tile_counts = sizes.select(
            "group", size, F.pow(2, depth).cast("long").alias("tiles")
        )
        hashed = lookup_join(locations, tile_counts, ["group"]).withColumn(
            "draw", F.xxhash64("point_id")
        )

        sample = hashed.where(F.pmod("draw", size) < SAMPLES_PER_TILE * n_tiles)
        splits = sample.groupBy("group").applyInArrow(
            _compute_splits, "group long, axis array<long>, value array<double>"
        )
        splits = splits.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.size("axis").cast("long") - 1))
        )
        salted = hashed.withColumn("lane", F.pmod("draw", n_tiles)).drop(
            "size", "tiles"
        )
        salted, splits = (
            repartition_and_group(df, ["group", "lane"]) for df in (salted, splits)
        )
        assigned = salted.cogroup(splits).applyInArrow(
            _assign_tiles, f"{locations.schema.toNullable().toDDL()}, tile long"
        )
        return cls(
            checkpoint_by(
                assigned.groupBy(*TILE_KEYS).applyInArrow(_pack_tile, TILE_SCHEMA),
                TILE_KEYS,
            )
        )

    def directories(self) -> DataFrame:
        """Return each ``group`` with its ``directory``: each tile's ID, bounding box and total weight, in ID order."""
        weight = F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x).alias(
            "weight"
        )
        entries = F.sort_array(F.collect_list(F.struct("tile", "low", "high", weight)))
        return self.tiles.groupBy("group").agg(entries.alias("directory"))

    def visit(
        self,
        rows: DataFrame,
        func: Callable[[SimpleNamespace], Iterable[dict]],
        fields: str,
    ) -> DataFrame:
        """Join ``rows`` to their tiles, apply ``func`` to each joined row, and return its output with the ``group``.

        ``func`` receives the columns of a row and its tile as attributes, with lists converted to arrays and lists of
        points to axes. It yields dicts of the ``fields`` in the same format. The first field must be an array; the
        others may be scalars.
        """
        schema = StructType.fromDDL(f"{fields}, group long")
        arrow_schema = to_arrow_schema(schema)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for values in zip(*batch.columns, strict=True):
                    row = SimpleNamespace(
                        **dict(
                            zip(
                                batch.schema.names,
                                map(_unpack_value, values),
                                strict=True,
                            )
                        )
                    )
                    for columns in func(row):
                        yield _to_record_batch(
                            columns | {"group": row.group}, arrow_schema
                        )

        return rows.join(self.tiles.hint("merge"), TILE_KEYS).mapInArrow(
            process_partition, schema
        )

    def ball_weights(
        self,
        queries: DataFrame,
        tile_params: DataFrame,
        mask_fn: Callable[[SimpleNamespace], np.ndarray],
    ) -> DataFrame:
        """Compute each ball's total ``weight`` from the ``queries`` produced by ``route_balls``.

        The query columns other than ``VISIT_FIELDS`` identify the ball. ``tile_params`` has one row per tile, which
        ``mask_fn`` uses to select the locations to include. Each tile processes its queries in batches of at most
        ``tile_rows``.
        """
        ball_keys = queries.drop("group", *StructType.fromDDL(VISIT_FIELDS).names)
        key_cols = ball_keys.columns

        def sum_tile_weights(tile: SimpleNamespace) -> Iterator[dict]:
            mask = mask_fn(tile)
            axes = tile.coords.compress(mask, 1)
            weights = tile.weights[None, mask]
            (sums,) = sum_within_balls(tile.center, tile.reach, axes, weights)
            yield {"weight": sums + tile.settled} | {
                name: getattr(tile, name) for name in key_cols
            }

        batch_id = F.floor(
            F.row_number().over(Window.partitionBy(*TILE_KEYS).orderBy("reach"))
            / Limits.of(queries).tile_rows
        )
        query_list = F.collect_list(F.struct(*queries.drop(*TILE_KEYS).columns)).alias(
            "visits"
        )
        batches = (
            queries.withColumn("turn", batch_id)
            .groupBy(*TILE_KEYS, "turn")
            .agg(query_list)
        )
        batches = batches.select(
            *TILE_KEYS,
            *(
                F.col("visits")[name].alias(name)
                for name in queries.drop(*TILE_KEYS).columns
            ),
        )
        partial_sums = self.visit(
            batches.join(tile_params.hint("merge"), TILE_KEYS),
            sum_tile_weights,
            f"weight double, {ball_keys.schema.toDDL()}",
        )
        return partial_sums.groupBy("group", *key_cols).agg(
            F.sum("weight").alias("weight")
        )


def explode_tiles() -> Column:
    """Explode the ``directory`` column into one row per ``tile``."""
    return F.explode("directory.tile").alias("tile")


def route_balls(
    centers: np.ndarray,
    sq_radii: np.ndarray,
    home_tile: int,
    tile_ids: np.ndarray,
    boxes: np.ndarray,
    weights: np.ndarray,
) -> Iterator[tuple[np.ndarray, dict]]:
    """Route ball queries to tiles, yielding the ball indices and their ``VISIT_FIELDS`` columns.

    The directory is passed as ``tile_ids``, ``boxes`` (low and high corners) and ``weights``. Zero-weight tiles are
    skipped, but every ball is routed to ``home_tile`` exactly once, to carry the weight of the other tiles that it
    fully contains.
    """
    corners = np.full(
        (2, len(centers), 1 << int(tile_ids.max()).bit_length()),
        [[[np.inf]], [[-np.inf]]],
    )
    totals = np.zeros((1, corners.shape[2]))
    contained_weights = np.zeros((1, len(sq_radii)))
    others = (weights > 0) & (tile_ids != home_tile)
    corners[:, :, tile_ids[others]], totals[0, tile_ids[others]] = (
        boxes[:, :, others],
        weights[others],
    )
    for ball, tile in BoundingBoxTree(*corners).cut_leaves(
        centers, sq_radii, totals, contained_weights
    ):
        yield ball, {
            "tile": tile,
            "center": centers[:, ball],
            "reach": sq_radii[ball],
            "settled": 0.0,
        }
    yield np.arange(len(sq_radii)), {
        "tile": home_tile,
        "center": centers,
        "reach": sq_radii,
        "settled": contained_weights[0],
    }


def _jitter_axes(points: pa.Table) -> np.ndarray:
    """Return slightly jittered axes, so a split can separate points tied on its axis. Only affects partitioning."""
    axes = to_axes(points["coords"])
    return axes + (np.abs(axes) * 1e-9 + 1e-300) * (points["draw"].to_numpy() / 2**63)


def _compute_splits(sample: pa.Table) -> pa.Table:
    splits = KDTree(
        _jitter_axes(sample.sort_by("point_id")),
        sample["tiles"][0].as_py().bit_length() - 1,
    ).splits
    return pa.table(
        {"group": sample["group"][:1], "axis": [splits.axis], "value": [splits.value]}
    )


def _assign_tiles(lane: pa.Table, cuts: pa.Table) -> pa.Table:
    if not lane.num_rows:
        return pa.table({})
    tile_ids = NodeSplits(
        _unpack_value(cuts["axis"][0]), _unpack_value(cuts["value"][0])
    ).leaf_of(_jitter_axes(lane))
    return lane.drop_columns(["_task", "lane", "draw"]).append_column(
        "tile", pa.array(tile_ids)
    )


def _pack_tile(members: pa.Table) -> pa.Table:
    tree = KDTree(to_axes(members["coords"]))
    ordered = members.take(tree.positions[tree.real]).select(
        ["point_id", "coords", "weight", "copies"]
    )
    arrays = [tree.boxes.low[:, 1], tree.boxes.high[:, 1], np.nonzero(tree.real)[0]]
    lists = [
        *map(pa.array, arrays),
        *(column.combine_chunks() for column in ordered.columns),
    ]
    columns = [
        *members.select(TILE_KEYS)[:1].columns,
        *(pa.ListArray.from_arrays([0, len(arr)], arr) for arr in lists),
    ]
    return pa.table(
        columns,
        [*TILE_KEYS, "low", "high", "leaves", "ids", "coords", "weights", "copies"],
    )


def _unpack_value(value: pa.Scalar) -> np.ndarray | float | None:
    if not (isinstance(value, pa.ListScalar) and value.is_valid):
        return value.as_py()
    if pa.types.is_list(value.type.value_type):
        return to_axes(value.values) if len(value) else np.empty((0, 0))
    return value.values.to_numpy()


def _to_record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(columns[schema.names[0]])
    arrays = (np.asarray(columns[name]) for name in schema.names)
    return pa.record_batch(
        [to_vectors(arr) if arr.ndim == 2 else np.full(n_rows, arr) for arr in arrays],
        schema,
    )
