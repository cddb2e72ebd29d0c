"""A compact shuffle for narrow integer rows, such as n-grams, of which there are several per word of text.

As Spark rows, these would be many times larger than the text itself. Instead, a task sends all rows of a
block that share a destination as one packet, compressed by column and by byte plane.

Partitioning a block into thousands of *shards* at once would leave only a few rows in each packet. Rows are
therefore routed to their shard in multiple hops, each of which splits a range of shards into a bounded number
of subranges. Three hops support over ten million shards, and packets stay full at any scale.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballspark.limits import Limits, get_shuffle_partitions
from ballspark.llm.texts import run_start_mask

PACKET_FIELDS = "shard int, packet binary"

# Avoid splitting a small input into tasks that would each get less than this fraction of the per-task row limit.
MIN_SHARE = 1 / 128
PACKET_ROWS = 4096
MIN_FANOUT = 8


@dataclass(frozen=True)
class ShardRouter:
    """Routes rows to ``count`` shards of up to about ``task_rows`` rows each, with a fan-out of ``ways`` per hop."""

    count: int
    task_rows: int
    ways: int

    @classmethod
    def of(cls, df: DataFrame, n_rows: float, columns: int) -> ShardRouter:
        """Create a router whose shards each fit in a task, with equally many per partition unless the input is small."""
        task_rows = Limits.of(df, columns).task_rows
        n_partitions = get_shuffle_partitions(df)
        min_shards = max(n_rows, 1) / task_rows
        n_shards = min(
            math.ceil(min_shards / MIN_SHARE),
            math.ceil(min_shards / n_partitions) * n_partitions,
        )
        return cls(
            n_shards, task_rows, max(MIN_FANOUT, Limits.of(df).task_rows // PACKET_ROWS)
        )

    def pack(
        self, columns: Sequence[np.ndarray], shard_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Encode integer columns as packets addressed to each row's shard. Sorted or small values compress best."""
        return _pack(columns, shard_ids, self._spans()[0])

    def reduce(
        self,
        packets: DataFrame,
        reduce_fn: Callable[[int, list[bytes]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Call ``reduce_fn`` with the id and packets of every shard, including empty ones; see ``unpack_packets``."""

        def reduce_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, shard_packets in _group_by_shard(batches):
                yield from reduce_fn(shard, list(shard_packets))

        for span, next_span in pairwise(self._spans()):
            packets = self._hop(packets, span, next_span)
        placeholder_rows = packets.sparkSession.range(
            self.count, numPartitions=1
        ).selectExpr("int(id)", "binary(null)")
        partitioned = packets.union(placeholder_rows).repartitionById(
            min(self.count, get_shuffle_partitions(packets)), "shard"
        )
        return partitioned.sortWithinPartitions("shard").mapInArrow(
            reduce_partition, schema
        )

    def _spans(self) -> list[int]:
        """Return the number of consecutive shards that share a packet at each hop."""
        spans = [1]
        while spans[0] * self.ways < self.count:
            spans.insert(0, spans[0] * self.ways)
        return spans

    def _hop(self, packets: DataFrame, span: int, next_span: int) -> DataFrame:
        """Shuffle each shard range's packets to its share of the tasks, which repack them into ranges of ``next_span``."""

        def split_packets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for first_shard, range_packets in _group_by_shard(batches):
                for block in _batch_packets(range_packets, self.task_rows):
                    offset, *columns = _unpack(block, 0)
                    yield _pack(columns, first_shard + offset, next_span)

        n_partitions = get_shuffle_partitions(packets)
        tasks_per_range = math.ceil(n_partitions * span / self.count)
        task_id = F.expr(f"shard div {span}") * tasks_per_range + F.pmod(
            F.hash(F.spark_partition_id()), tasks_per_range
        )
        partitioned = packets.withColumn(
            "task", (task_id % n_partitions).cast("int")
        ).repartitionById(n_partitions, "task")
        return (
            partitioned.drop("task")
            .sortWithinPartitions("shard")
            .mapInArrow(split_packets, PACKET_FIELDS)
        )


def unpack_packets(packets: Sequence[bytes], n_columns: int) -> list[np.ndarray]:
    """Decode a shard's packets into int64 columns. Columns missing from a packet are filled with zeros."""
    return _unpack(packets, 1 + n_columns)[1:]


def rows_by_shard(shard_ids: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Return the indices that stably sort the rows by shard, and each non-empty shard's slice of those indices."""
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    sort_order = np.argsort(shard_ids, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(shard_ids.take(sort_order)))
    slices = [
        slice(*bounds) for bounds in pairwise([*run_starts.tolist(), len(sort_order)])
    ]
    return sort_order, list(
        zip(shard_ids[sort_order[run_starts]].tolist(), slices, strict=True)
    )


def _pack(
    columns: Sequence[np.ndarray], shard_ids: np.ndarray, span: int
) -> pa.RecordBatch:
    """Encode one packet per range of ``span`` shards. Its first column is each row's shard offset within the range.

    Packet layout: row count, column count, column widths in bytes, then the compressed byte planes.
    """
    sort_order, ranges = rows_by_shard(shard_ids // span)
    widths, planes = [], []
    for column in (shard_ids - shard_ids // span * span, *columns):
        widths.append(
            8
            if column.min(initial=0) < 0
            else (int(column.max(initial=0)).bit_length() + 7) // 8
        )
        if widths[-1]:
            values = column.take(sort_order)
            planes += [
                (values >> (8 * byte) if byte else values).astype(np.uint8)
                for byte in range(widths[-1])
            ]
    compressor = zstandard.ZstdCompressor(level=1)

    def encode_packet(rows: slice) -> bytes:
        size = rows.stop - rows.start
        stream = compressor.compressobj(len(planes) * size)
        compressed = [
            stream.compress(plane[rows])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        return b"".join(
            [
                size.to_bytes(4, "little"),
                bytes([len(widths), *widths]),
                *compressed,
                stream.flush(),
            ]
        )

    first_shards = pa.array([range_id * span for range_id, _ in ranges], pa.int32())
    return pa.record_batch(
        {
            "shard": first_shards,
            "packet": pa.array(
                [encode_packet(rows) for _, rows in ranges], pa.binary()
            ),
        }
    )


def _row_count(packet: bytes) -> int:
    return int.from_bytes(packet[:4], "little")


def _unpack(packets: Sequence[bytes], min_columns: int) -> list[np.ndarray]:
    n_rows = sum(map(_row_count, packets))
    n_columns = max([min_columns, *(packet[4] for packet in packets)])
    columns = [np.zeros((n_rows, 8), np.uint8) for _ in range(n_columns)]
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    for packet in packets:
        size = _row_count(packet)
        widths = packet[5 : 5 + packet[4]]
        planes = iter(
            np.frombuffer(
                decompressor.decompress(packet[5 + len(widths) :]), np.uint8
            ).reshape(-1, size)
        )
        for column, width in zip(columns, widths, strict=False):
            for byte in range(width):
                column[start : start + size, byte] = next(planes)
        start += size
    return [column.view("<i8").ravel() for column in columns]


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[bytes]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["packet"], strict=True)
    )
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        yield shard, (packet.as_py() for _, packet in shard_rows if packet.is_valid)


def _batch_packets(packets: Iterable[bytes], target_rows: int) -> Iterator[list[bytes]]:
    block, n_rows = [], 0
    for packet in packets:
        block.append(packet)
        n_rows += _row_count(packet)
        if n_rows >= target_rows:
            yield block
            block, n_rows = [], 0
    if block:
        yield block
