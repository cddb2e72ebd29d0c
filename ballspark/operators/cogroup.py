"""Cogroup two tables by tile, salting skewed tiles to bound each task's input from both sides."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballspark.checkpoints import checkpoint_with_count
from ballspark.kernels.arrays import iter_blocks, iter_groups
from ballspark.limits import Limits, get_shuffle_partitions
from ballspark.operators.partitioning import repartition_and_group

# Takes a tile's probe rows and its members (the build side), sorted by id or indexed by a ``TileIndexBuilder``.
TileFunction = Callable[[pa.Table, Any], pa.Table]

# Builds an index from a tile's members, sorted by id, that can be reused for any number of probe rows.
TileIndexBuilder = Callable[[pa.Table], Any]


@dataclass(frozen=True)
class TiledRows:
    """A table of ``count`` rows with a ``point_id`` and a ``tile``, plus the ``size`` of each tile if known."""

    rows: DataFrame
    count: int
    limits: Limits
    sizes: DataFrame | None = None

    def has_room_for(self, probe_count: float) -> bool:
        """Return whether salting is unnecessary, even if one tile gets all members and ``probe_count`` probe rows."""
        return probe_count + self.count <= self.limits.small_rows

    def meet(
        self,
        probes: DataFrame,
        probe_count: float,
        process_tile: TileFunction,
        schema: StructType | str,
        outer: bool = False,
        index: TileIndexBuilder | None = None,
    ) -> DataFrame:
        """Cogroup up to ``probe_count`` probe rows with the members by ``tile`` and apply ``process_tile``.

        Tiles without members are processed only if ``outer`` is set. Skewed tiles are salted: too many
        probe rows are split into lanes, with the members replicated to every lane, and too many members
        are split into parts, each of which gets every probe row of its lane. Salting reads ``probes``
        twice, so checkpoint it if it is expensive to compute.

        Pass an ``index`` builder if ``process_tile`` handles each probe row independently. Unless a tile has to be
        split into parts, the lanes in one task then share their members, which are shuffled and indexed only once.
        """
        if self.has_room_for(probe_count):
            probe_groups, member_groups = (
                repartition_and_group(side, ["tile"], "tile")
                for side in (probes, self.rows)
            )
        else:
            layout, tile_count = checkpoint_with_count(self._layout(probes))
            # If the layout lists every probed tile, an inner join drops the other tiles' members before the shuffle.
            how = "inner" if tile_count < self.limits.max_tiles else "left"
            if index and layout.filter("parts > 1").isEmpty():
                return self._meet_in_shared_lanes(
                    probes,
                    _balance_tiles(layout),
                    how,
                    process_tile,
                    schema,
                    outer,
                    index,
                )
            layout = layout.drop("rows")
            probe_groups = _group_with_salt(
                probes.join(F.broadcast(layout), "tile", how),
                hashed="lane",
                repeated="part",
            )
            member_groups = _group_with_salt(
                self.rows.join(F.broadcast(layout), "tile", how),
                hashed="part",
                repeated="lane",
            )

        def process_group(left: pa.Table, right: pa.Table) -> pa.Table:
            if left.num_rows and (outer or right.num_rows):
                sorted_members = right.sort_by("point_id")
                return process_tile(
                    left, index(sorted_members) if index else sorted_members
                )
            return pa.table({})

        return probe_groups.cogroup(member_groups).applyInArrow(process_group, schema)

    def _meet_in_shared_lanes(
        self,
        probes: DataFrame,
        lane_assignments: DataFrame,
        how: str,
        process_tile: TileFunction,
        schema: StructType | str,
        outer: bool,
        index: TileIndexBuilder,
    ) -> DataFrame:
        """Index a tile's members once per task, then process its probe rows in blocks. Both sides omit ``tile``."""
        probe_cols = probes.drop("tile").columns
        member_cols = self.rows.drop("tile").columns
        # The two sides are unioned for the shuffle, so they can share a column only if its type matches.
        members = self.rows.withColumnsRenamed(
            {
                name: f"_member_{name}"
                for name, dtype in self.rows.dtypes
                if (name, dtype) not in probes.dtypes
            }
        )
        renamed_member_cols = members.drop("tile").columns

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                chunk
                for block in iter_blocks(batches)
                for chunk in iter_groups(block, "_turn")
            )
            for _, tile_chunks in groupby(chunks, lambda chunk: chunk[0] // 2):
                member_chunks, tile_index = [], None
                for sort_key, rows in tile_chunks:
                    if sort_key % 2 == 0:
                        member_chunks.append(rows)
                    elif member_chunks or outer:
                        if tile_index is None:
                            tile_members = pa.concat_tables(
                                member_chunks or [rows.slice(0, 0)]
                            ).select(renamed_member_cols)
                            tile_index = index(
                                tile_members.rename_columns(member_cols).sort_by(
                                    "point_id"
                                )
                            )
                        yield from process_tile(
                            rows.select(probe_cols), tile_index
                        ).to_batches()

        return _interleave_members_and_visits(
            members, probes, lane_assignments, how
        ).mapInArrow(process_partition, schema)

    def _layout(self, probes: DataFrame) -> DataFrame:
        """Compute ``lanes``, ``parts`` and ``rows`` for the probed tiles from exact counts, most skewed first."""
        limits = self.limits
        sizes = self.sizes or self.rows.groupBy("tile").agg(F.count("*").alias("size"))
        # A lane should get more probe rows than the members that have to be replicated for it.
        lane_rows_sql = (
            f"least(greatest(2 * size, {limits.tile_rows}), {limits.task_rows})"
        )
        return (
            probes.groupBy("tile")
            .count()
            .join(sizes, "tile", "left")
            .withColumn("size", F.greatest("size", F.lit(1)))
            .selectExpr(
                "tile",
                f"ceil(count / {lane_rows_sql}) AS lanes",
                f"ceil(size / {limits.task_rows}) AS parts",
                "count + size AS rows",
            )
            .orderBy(F.expr("-lanes * parts"), "tile")
            .limit(limits.max_tiles)
        )


def _balance_tiles(layout: DataFrame) -> DataFrame:
    """Give each tile a partition range proportional to its row count, as ``first_lane`` and ``lane_width``."""
    tiles = layout.toArrow().sort_by("tile")
    row_counts = tiles["rows"].to_numpy()
    lanes = tiles["lanes"].to_numpy()
    width = row_counts * get_shuffle_partitions(layout) / row_counts.sum()
    lane_assignments = {
        "tile": tiles["tile"],
        "lanes": lanes,
        "first_lane": width.cumsum() - width,
        "lane_width": width / lanes,
    }
    return layout.sparkSession.createDataFrame(pa.table(lane_assignments))


def _interleave_members_and_visits(
    members: DataFrame, probes: DataFrame, lane_assignments: DataFrame, how: str
) -> DataFrame:
    """Union both sides, partition by lane and sort by ``_turn``: a tile's members (even), then its probes (odd)."""
    num_partitions = get_shuffle_partitions(probes)
    tile = F.col("tile")
    lanes = F.coalesce("lanes", F.lit(1))

    def get_partition_id(lane: Column) -> Column:
        return F.coalesce(
            F.col("first_lane") + lane * F.col("lane_width"),
            F.pmod(tile, num_partitions),
        ).cast("int")

    def add_shuffle_keys(
        side: DataFrame, sort_key: Column, partition_id: Column
    ) -> DataFrame:
        joined = side.join(F.broadcast(lane_assignments), "tile", how)
        return joined.select(
            partition_id.alias("_task"),
            sort_key.alias("_turn"),
            *side.drop("tile").columns,
        )

    all_partition_ids = F.explode(
        F.array_distinct(F.transform(F.sequence(F.lit(0), lanes - 1), get_partition_id))
    )
    keyed_probes = add_shuffle_keys(
        probes, 2 * tile + 1, get_partition_id(F.pmod(F.xxhash64("point_id"), lanes))
    )
    combined = keyed_probes.unionByName(
        add_shuffle_keys(members, 2 * tile, all_partition_ids), allowMissingColumns=True
    )
    # A single numeric sort key lets Spark sort without comparing rows.
    return (
        combined.repartitionById(num_partitions, "_task")
        .drop("_task")
        .sortWithinPartitions("_turn")
    )


def _group_with_salt(side: DataFrame, hashed: str, repeated: str) -> GroupedData:
    """Group by tile, lane and part, hashing each row to one ``hashed`` salt and replicating it to every ``repeated``."""
    salted = side.selectExpr(
        "* EXCEPT (lanes, parts)",
        f"pmod(xxhash64(point_id), coalesce({hashed}s, 1)) AS {hashed}",
        f"explode(sequence(0, coalesce({repeated}s, 1) - 1)) AS {repeated}",
    )
    # Spread neighboring tiles, lanes and parts across partitions; the factors are arbitrary primes.
    return repartition_and_group(
        salted,
        ["tile", "lane", "part"],
        "tile % 2147483647 + 7919 * lane + 104723 * part",
    )
