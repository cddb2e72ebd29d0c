"""Size limits for broadcasts and for groups that are held in a single task.

Operators fall back to a shuffle-based plan when their input exceeds these limits, so the limits
affect how an exact result is computed but never the result itself. Each can be set on the session,
for example ``spark.conf.set("spark.ballspark.task_rows", 250_000)``.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame

CONFIG_PREFIX = "spark.ballspark."

# The row limits apply to points of up to this many dimensions, and are scaled down for higher dimensions.
MAX_LOW_DIMENSION = 4

# The size that Spark reports for a source whose size is unknown.
UNKNOWN_SIZE_BYTES = 2**63 - 1


@dataclass(frozen=True)
class Limits:
    """Row count limits.

    Attributes:
        broadcast_rows: maximum number of rows to collect or broadcast.
        task_rows: maximum number of rows of one group that a Python task holds in memory.
        solver_rows: maximum number of points for which a single task solves k-center with outliers.
        scanned_balls: maximum number of balls whose weights are computed by a plain scan, without a spatial join.
        tile_rows: target number of locations per tile in a spatial join.
        max_tiles: maximum number of tiles in a spatial join, which bounds the size of its broadcast tile index.
    """

    broadcast_rows: int = 200_000
    task_rows: int = 1_000_000
    solver_rows: int = 16_384
    scanned_balls: int = 65_536
    tile_rows: int = 50_000
    max_tiles: int = 131_072

    @property
    def small_rows(self) -> int:
        """The row count up to which even worst-case skew costs less than the extra jobs needed to mitigate it."""
        return self.task_rows // 4

    @classmethod
    def of(cls, df: DataFrame, dimension: int = 1) -> Limits:
        """Read the limits from the session of ``df`` and scale them for points of the given dimension."""
        conf = df.sparkSession.conf
        limits = cls(
            **{
                f.name: int(conf.get(CONFIG_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            }
        )
        effective_dimension = max(dimension, MAX_LOW_DIMENSION)
        broadcast_rows = max(
            1, limits.broadcast_rows * MAX_LOW_DIMENSION // effective_dimension
        )
        return replace(
            limits,
            broadcast_rows=broadcast_rows,
            task_rows=max(
                1, limits.task_rows * MAX_LOW_DIMENSION // effective_dimension
            ),
            scanned_balls=min(limits.scanned_balls, broadcast_rows),
            max_tiles=max(
                min(2, limits.max_tiles),
                limits.max_tiles * MAX_LOW_DIMENSION // effective_dimension,
            ),
        )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured on the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the maximum number of tasks holding rows of ``df`` after a shuffle or scan, without running a job."""
    max_partition_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    n_tasks = 0
    for source in map(sources.apply, range(sources.size())):
        node_name = source.nodeName()
        if node_name == "LogicalRDD":
            n_tasks += source.rdd().getNumPartitions()
        elif (
            node_name == "LogicalRelation"
            and (size_bytes := source.relation().sizeInBytes()) < UNKNOWN_SIZE_BYTES
        ):
            n_tasks += size_bytes // max_partition_bytes + 1
        elif node_name == "Range" and source.numSlices().isDefined():
            n_tasks += source.numSlices().get()
    return max(n_tasks, get_shuffle_partitions(df))
