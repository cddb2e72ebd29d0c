"""Working on each group of a point table: small groups inside a task, large ones across the cluster."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ballspark.checkpoints import checkpoint
from ballspark.kernels.arrays import (
    make_axes_reader,
    iter_blocks,
    group_row_indices,
    to_vectors,
)
from ballspark.kernels.distances import chunk_slices
from ballspark.limits import get_shuffle_partitions
from ballspark.operators.partitioning import group_sizes, extend_schema
from ballspark.operators.ranking import first_rows

GROUP_COL = "_group"

# Most large groups that can share every partition and still each fill blocks of useful size.
INTERLEAVED_GROUPS = 64

# Gets the coordinates and amounts of one group. Returns the positions of its picks, followed by the
# values of each further column, one per pick, with NaN for null.
PointSelector = Callable[[np.ndarray, np.ndarray], Sequence[Sequence]]


def select_per_group(
    points: DataFrame,
    keys: Sequence[str],
    order: Column,
    choose: PointSelector,
    fields: str,
    numbered: int | None = None,
    amount: str = "weight",
) -> DataFrame:
    """The points that ``choose`` picks from each group, given in ``order``, with the further ``fields``.

    Every group must fit into a task. Python gets many groups at a time, so that tiny ones cost little.
    Of a long one it keeps only the numbers, and lets go of them before it gathers the next.
    If the only key counts ``numbered`` groups, they are dealt out in turn instead of by hash.
    """
    kept = [*keys, "point_id", "coords"]
    schema = extend_schema(points, kept, fields).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, gathered in _iter_complete_groups(batches, ["_run", *keys], amount):
            ids, coords, *columns = zip(
                *(_select_from_chunks(pieces, choose) for pieces in gathered),
                strict=True,
            )
            named = names.take(
                np.repeat(np.arange(len(ids)), [len(own) for own in ids])
            ).select(keys)
            added = [
                pa.array(np.concatenate(column), from_pandas=True) for column in columns
            ]
            table = pa.table(
                [*named.columns, *map(pa.concat_arrays, (ids, coords)), *added],
                arrow_schema.names,
            )
            yield from table.cast(arrow_schema).to_batches()

    run = F.col(keys[0]) if numbered else F.xxhash64(F.lit(0), *keys)
    partitions = (
        min(get_shuffle_partitions(points), numbered or math.inf) if keys else 1
    )
    rows = points.select(*kept, amount, order.alias("_place"), run.alias("_run"))
    placed = rows.repartitionById(partitions, F.pmod("_run", partitions).cast("int"))
    return placed.sortWithinPartitions("_run").mapInArrow(pick, schema)


class _GroupChunk(NamedTuple):
    """The rows that one group has in one block, copied so that they do not keep the block alive."""

    ids: pa.Array
    places: np.ndarray
    amounts: np.ndarray
    axes: np.ndarray


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], amount: str
) -> Iterator[tuple[pa.Table, list[list[_GroupChunk]]]]:
    """For a partition sorted by ``_run``, the keys and the pieces of its groups, as soon as their run has ended."""
    names, pieces = None, []

    def release(count: int) -> tuple[pa.Table, list[list[_GroupChunk]]]:
        groups = group_row_indices(names.slice(0, count), keys)
        gathered = [[pieces[at] for at in own] for own in groups]
        del pieces[:count]
        return names.take([own[0] for own in groups]), gathered

    for block in iter_blocks(batches):
        members = sorted(group_row_indices(block, keys), key=itemgetter(0))
        pieces.extend(_split_block(block, members, amount))
        heads = block.select(keys).take([rows[0] for rows in members])
        names = (
            heads
            if names is None
            else pa.concat_tables([names, heads]).combine_chunks()
        )
        runs = names["_run"].to_pylist()
        if ended := runs.index(runs[-1]):
            yield release(ended)
            names = names.slice(ended)
    if pieces:
        yield release(len(pieces))


def _split_block(
    block: pa.Table, members: Iterable[np.ndarray], amount: str
) -> list[_GroupChunk]:
    ids = block["point_id"].combine_chunks()
    axes_of = make_axes_reader(block["coords"])
    places = block["_place"].to_numpy()
    amounts = block[amount].to_numpy()
    return [
        _GroupChunk(ids.take(rows), places[rows], amounts[rows], axes_of(rows))
        for rows in members
    ]


def _select_from_chunks(
    pieces: list[_GroupChunk], choose: PointSelector
) -> tuple[Sequence, ...]:
    """The ids, coordinates and further columns of a group's picks. This empties ``pieces``, to free them early."""
    ids, places, amounts, axes = zip(*pieces, strict=True)
    pieces.clear()
    axes = np.concatenate(axes, axis=1)
    amounts = np.concatenate(amounts)
    places = np.concatenate(places)
    order = places.argsort()
    del places
    amounts = amounts[order]
    for some in chunk_slices(*axes.shape):
        axes[some] = axes[some].take(order, 1)
    picks, *columns = choose(axes, amounts)
    return (
        pa.concat_arrays(ids).take(order[picks]),
        to_vectors(axes[:, picks]),
        *columns,
    )


def split_large_groups(
    points: DataFrame, keys: Sequence[str], max_rows: int, batch_size: int
) -> tuple[DataFrame, list[tuple[DataFrame, DataFrame]]]:
    """Separate the groups that are too large for one task.

    Returns the rows of the groups of at most ``max_rows``, and the other groups in batches of at
    most ``batch_size``. A batch is its keys and its rows, both with a number from 0 in ``GROUP``.
    The rows of a few groups stay where they lie. Those of many are cut into even ranges and stored,
    so that a partition holds long runs of a few groups.
    """
    batches = []
    while True:
        fits = F.col("_rows") <= max_rows
        seen = Observation()
        sizes = group_sizes(points, keys).observe(
            seen, F.count_if(fits).alias("small_groups")
        )
        large = (
            first_rows(sizes.where(~fits), [F.desc("_rows"), *keys], batch_size)
            .toArrow()
            .select(keys)
        )
        if not large.num_rows:
            return points, batches
        groups = points.sparkSession.createDataFrame(
            large.append_column(GROUP_COL, pa.array(range(large.num_rows), pa.int32()))
        )
        # Keys are joined as one struct, in which nulls are equal.
        lookup = F.broadcast(groups.select(F.struct(*keys).alias("_key"), GROUP_COL))
        keyed = points.withColumn("_key", F.struct(*keys))
        rows, points = (
            keyed.join(lookup, "_key", how).drop("_key") for how in ("inner", "anti")
        )
        if large.num_rows > INTERLEAVED_GROUPS:
            ranges = rows.repartitionByRange(
                get_shuffle_partitions(rows), GROUP_COL, "point_id"
            )
            rows = checkpoint(ranges.sortWithinPartitions(GROUP_COL))
        batches.append((groups, rows))
        if large.num_rows < batch_size:
            # If every group was large, the constant filter spares the caller a scan that finds nothing.
            return points.where(F.lit(seen.get["small_groups"] > 0)), batches
