"""Shared utilities for starting, checkpointing and stopping streaming jobs.

A job checkpoints its offsets and state under ``output/_checkpoints`` and resumes when restarted with
the same output directory. Writes are idempotent: a batch replayed after a crash keeps its batch ID,
and output tables skip versions that are already committed, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ballspark.sources.outputs import AppendTable

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Exact distinct counts keep every pair in state, which is far too large for the JVM heap.
ROCKSDB_STATE_CONF = {
    f"{STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A set of running streaming queries and their output table."""

    queries: Sequence[StreamingQuery]
    table: AppendTable

    def stop(self) -> None:
        """Stop all queries. The job can be resumed later from its checkpoints."""
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for all queries to terminate and return the output table. If one query fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.table.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``ROCKSDB_STATE_CONF`` while a query starts, without overriding session settings."""
    missing_conf = {
        key: value
        for key, value in ROCKSDB_STATE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    name: str,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of ``stream_df``.

    ``trigger_interval`` is a processing-time interval such as ``"1 minute"``. Without it, the query
    processes all available data and then terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.option(
            "checkpointLocation", f"{output}/_checkpoints/{name}"
        ).start()


def make_stateful_batch_writer(table: AppendTable) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that writes the batches of a stateful query to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            # The rows are already written, but the replayed batch must still run to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(batch_df, batch_id)

    return write_batch
