"""Connected components of an edge list, or of the fixed-radius neighbor graph of a point table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_non_negative
from ballspark.checkpoints import checkpoint, checkpoint_with_count
from ballspark.functions.columns import evaluate_once
from ballspark.kernels.arrays import iter_blocks, to_axes
from ballspark.kernels.boxes import KDTree, aggregate_bottom_up
from ballspark.kernels.distances import squared_radius_bound
from ballspark.kernels.linking import connected_components_within, union_components
from ballspark.limits import Limits
from ballspark.operators.partitioning import lookup_join
from ballspark.operators.tiles import Tiling

# A component of the sample is a hotspot if its size exceeds this multiple of the average sample count per tile.
HOTSPOT_TILES = 2


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Assign every ``node`` of the edges ``(a, b)`` a ``label`` that uniquely identifies its component.

    Each node is contracted into the member of its neighborhood with the lowest hash, which shrinks the
    graph by a constant factor. This repeats until the remaining edges fit into one task.
    """
    normalized_edges = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges, edge_count = checkpoint_with_count(normalized_edges.distinct())
    if edge_count <= Limits.of(edges).task_rows:
        return edges.coalesce(1).mapInArrow(
            _label_local_components, "node long, label long"
        )
    endpoints = F.explode(F.array("a", "b"))
    neighborhoods = edges.withColumn("node", endpoints).select(
        "node", endpoints.alias("near")
    )
    min_hash_neighbor = F.min_by("near", F.xxhash64(F.lit(seed), "near"))
    node_mapping = checkpoint(
        neighborhoods.groupBy("node").agg(min_hash_neighbor.alias("into"))
    )
    for endpoint in ("a", "b"):
        edges = (
            lookup_join(edges, node_mapping.toDF(endpoint, "into"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("into", endpoint)
        )
    labels = connected_components(edges, seed + 1).toDF("into", "label")
    return lookup_join(node_mapping, labels, ["into"], "left").select(
        "node", F.coalesce("label", "into").alias("label")
    )


def _label_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([block["a"].to_numpy(), block["b"].to_numpy()])
        for block in iter_blocks(batches)
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        union_components(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})


def radius_components(points: DataFrame, radius: float) -> DataFrame:
    """Find the connected components of the graph that links points at most ``radius`` apart.

    Every point gets ``component_id``, the lowest point id in its component, and ``component_size``. Each
    tile finds the local components (fragments) among its members and probe rows. A point that appears in
    several tiles connects their fragments, and only that much smaller graph needs a global pass.
    """
    require_non_negative("radius", radius)
    tiling = Tiling.of(points)
    if tiling is None:
        return points.selectExpr(
            "point_id", "point_id AS component_id", "1L AS component_size"
        )
    # A point is in one fragment per tile that it probes, so the number of tiles bounds the collected set.
    memberships = (
        _local_component_edges(points, tiling, squared_radius_bound(radius))
        .groupBy("point_id")
        .agg(F.collect_set("fragment").alias("in"))
    )
    memberships = checkpoint(memberships.withColumn("node", F.array_min("in")))
    labels = connected_components(
        memberships.select(F.col("node").alias("a"), F.explode("in").alias("b"))
    )
    nodes = (
        memberships.groupBy("node")
        .agg(F.min("point_id").alias("first"), F.count("*").alias("size"))
        .join(labels, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    components = nodes.groupBy("label").agg(
        F.min("first").alias("component_id"), F.sum("size").alias("component_size")
    )
    node_components = lookup_join(
        nodes.select("node", "label"), components, ["label"]
    ).drop("label")
    return lookup_join(
        memberships.select("point_id", "node"), node_components, ["node"]
    ).drop("node")


def _local_component_edges(
    points: DataFrame, tiling: Tiling, squared_radius: float
) -> DataFrame:
    """Return edges from each ``point_id`` to a ``fragment``, a representative point, that preserve all connectivity."""
    boxes = tiling.boxes
    hotspots = _Hotspots.of(tiling, squared_radius)
    max_hotspot_ids = aggregate_bottom_up(hotspots.hottest_per_tile(tiling), np.maximum)

    def route_to_tiles(block: pa.Table) -> Iterator[dict]:
        axes = to_axes(block["coords"])
        hotspot_ids = hotspots.number_of(axes)

        def should_descend(query, node, min_squared_distance, max_squared_distance):
            return (min_squared_distance <= squared_radius) & (
                (hotspot_ids[query] == 0) | (hotspot_ids[query] < max_hotspot_ids[node])
            )

        for row, tile in boxes.walk(axes, should_descend):
            yield {"row": row, "tile": tile, "reach": squared_radius}

    def find_tile_components(probes: pa.Table, members: pa.Table) -> pa.Table:
        sides = (probes, members)
        ids, unique_indices = np.unique(
            np.concatenate([side["point_id"].to_numpy() for side in sides]),
            return_index=True,
        )
        axes = np.hstack([to_axes(side["coords"]) for side in sides]).take(
            unique_indices, 1
        )
        return pa.table(
            {
                "point_id": ids,
                "fragment": ids[connected_components_within(axes, squared_radius)],
            }
        )

    edges = tiling.join(
        points.select("point_id", "coords"),
        route_to_tiles,
        find_tile_components,
        "point_id long, fragment long",
    )
    return (
        edges
        if hotspots.tree is None
        else edges.unionByName(hotspots.fragments(points))
    )


@dataclass(frozen=True)
class _Hotspots:
    """Connected components of the sample that span several tiles, numbered from 1 in ascending order of size.

    A point within the radius of such a component belongs to it, so it is known to be connected to the rest
    of the hotspot. It then only has to probe tiles that contain a larger hotspot; all other edges are found
    from their other endpoint. Without this, every point of a dense hotspot would probe all of its tiles.
    """

    tree: KDTree | None
    numbers: np.ndarray
    anchors: np.ndarray
    reach: float

    @classmethod
    def of(cls, tiling: Tiling, squared_radius: float) -> _Hotspots:
        axes = to_axes(tiling.sample["coords"])
        roots = connected_components_within(axes, squared_radius)
        component_sizes = np.bincount(roots)[roots]
        in_hotspot = component_sizes * len(tiling.sizes) > HOTSPOT_TILES * len(roots)
        hotspot_keys, hotspot_indices = np.unique(
            (component_sizes * len(roots) + roots)[in_hotspot], return_inverse=True
        )
        anchors = tiling.sample["point_id"].to_numpy()[hotspot_keys % len(roots)]
        return cls(
            KDTree(axes[:, in_hotspot]) if in_hotspot.any() else None,
            hotspot_indices + 1,
            anchors,
            squared_radius,
        )

    def number_of(self, axes: np.ndarray) -> np.ndarray:
        """Return each point's hotspot id, or 0 if it is not in a hotspot."""
        if self.tree is None:
            return np.zeros(axes.shape[1], dtype=np.int64)
        indices, _ = self.tree.nearest(axes, bound=self.reach)
        return np.where(indices < 0, 0, self.numbers[indices])

    def hottest_per_tile(self, tiling: Tiling) -> np.ndarray:
        """Return the highest hotspot id among the members of each tile."""

        @F.arrow_udf("long")
        def hotspot_id_udf(coords: pa.Array) -> pa.Array:
            return pa.array(self.number_of(to_axes(coords)))

        max_hotspot_ids = np.zeros_like(tiling.sizes)
        if self.tree is not None:
            tiles, hotspot_ids = (
                tiling.members.groupBy("tile")
                .agg(F.max(hotspot_id_udf("coords")))
                .toArrow()
                .columns
            )
            max_hotspot_ids[tiles.to_numpy()] = hotspot_ids.to_numpy()
        return max_hotspot_ids

    def fragments(self, points: DataFrame) -> DataFrame:
        """Return every point in a hotspot, with that hotspot's representative point as its ``fragment``."""

        @F.arrow_udf("long")
        def anchor_id_udf(coords: pa.Array) -> pa.Array:
            hotspot_ids = self.number_of(to_axes(coords))
            return pa.array(self.anchors[hotspot_ids - 1], mask=hotspot_ids == 0)

        return points.select(
            "point_id", evaluate_once(anchor_id_udf("coords")).alias("fragment")
        ).dropna()
