"""Reliable checkpointing to shared storage, so that jobs tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ballspark.session import session_setting

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ballspark-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to reliable storage and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Checkpoint ``df`` partitioned and sorted by ``keys``, so that joins on those keys do not reshuffle it."""
    # Disable AQE: a checkpoint preserves its plan's output partitioning, but adaptive plans do not report it.
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(df.repartition(*keys).sortWithinPartitions(*keys))


def drop_size_estimates(df: DataFrame) -> DataFrame:
    """Return ``df`` without its size statistics, for loops that join their own results.

    A checkpoint keeps its plan's size estimate, and joins multiply estimates. After a few iterations the
    estimates have millions of digits, and query planning takes longer than execution.
    """
    return DataFrame(
        df.sparkSession._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()),
        df.sparkSession,
    )


def observe_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``df`` with an observed row count, optionally filtered by ``condition``, and a getter for the count.

    The count is collected during the first action, which must scan all rows. The getter blocks until it finishes.
    """
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        df.observe(observation, count_expr.alias("rows")),
        lambda: observation.get["rows"],
    )


def checkpoint_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows, or only those matching ``condition``, in the same pass."""
    observed_df, get_count = observe_count(df, condition)
    return checkpoint(observed_df), get_count()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage for the output of one run."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
