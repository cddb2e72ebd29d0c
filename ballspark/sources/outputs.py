"""Versioned Parquet output tables with atomic, idempotent writes that are safe to retry after a crash.

Each write creates a ``version=N`` directory. Data is written to a hidden staging directory and renamed
on completion, so readers never see a partial write, and writing an existing version is a no-op. Nothing
is ever overwritten. A table supports one writer at a time and, like streaming checkpoints, requires a
file system with atomic renames.

Jobs that write repeatedly, such as streaming jobs, open their table with ``owned=True``. The version
listing is then cached, and versions written by that instance are deleted once no reader or replay
can need them. Pre-existing versions are never deleted.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballspark.limits import Limits, get_shuffle_partitions
from ballspark.operators.partitioning import create_local_table

VERSION_COLUMN = "version"


class AppendTable:
    """An append-only table whose contents are the union of all its versions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        owned: bool = False,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.owned = owned
        self._known: list[int] | None = None
        self._written: list[int] = []
        self._files = self._location().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _location(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            "/".join([self.path, *parts])
        )

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        if self._known is None or not self.owned:
            self._known = self._numbers_of(VERSION_COLUMN)
        return list(self._known)

    def _numbers_of(self, key: str) -> list[int]:
        if not self._files.exists(self._location()):
            return []
        name_parts = (
            entry.getPath().getName().partition("=")
            for entry in self._files.listStatus(self._location())
        )
        return sorted(int(number) for name, _, number in name_parts if name == key)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as the given version, defaulting to the next one."""
        versions = self.versions()
        if version in versions:
            return
        next_version = versions[-1] + 1 if versions else 0
        if version is not None and version < next_version:
            raise ValueError(
                f"version {version} of {self.path} comes after version {versions[-1]}"
            )
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        self._stage(df, staging_dir)
        version = next_version if version is None else version
        target_dir = f"{VERSION_COLUMN}={version}"
        if not self._files.rename(
            self._location(staging_dir), self._location(target_dir)
        ):
            raise OSError(f"could not publish {self.path}/{target_dir}")
        if self.owned:
            self._known.append(version)
            self._written.append(version)
            while len(self._written) > self._kept_versions():
                expired_version = self._written.pop(0)
                self._known.remove(expired_version)
                self._files.delete(
                    self._location(f"{VERSION_COLUMN}={expired_version}"), True
                )

    def _kept_versions(self) -> float:
        """Return how many recent versions to retain so that the current and previous table states stay readable."""
        return math.inf

    def _stage(self, df: DataFrame, staging_dir: str) -> None:
        df.write.parquet(f"{self.path}/{staging_dir}")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the rows of the given versions, including a ``version`` column."""
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return create_local_table(
                self.spark, [], f"{self.schema}, {VERSION_COLUMN} bigint"
            )
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            reader = reader.schema(f"{self.schema}, {VERSION_COLUMN} bigint")
        return reader.parquet(
            *(f"{self.path}/{VERSION_COLUMN}={version}" for version in versions)
        )

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self.read_versions(self.versions()).drop(VERSION_COLUMN)


class BucketedTable(AppendTable):
    """An append-only table bucketed by all columns, so that joins on those columns do not shuffle it.

    The first write fixes the bucket count at the session's number of shuffle partitions. Spark keeps bucketing
    metadata only in the catalog, so the directory is registered there for the duration of each write and join.
    """

    BUCKETS = ".buckets"

    def _buckets(self) -> int:
        if not (bucket_counts := self._numbers_of(self.BUCKETS)):
            bucket_counts = [get_shuffle_partitions(self.read())]
            self._files.createNewFile(
                self._location(f"{self.BUCKETS}={bucket_counts[0]}")
            )
        return bucket_counts[0]

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table_name = f"ballspark_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _stage(self, df: DataFrame, staging_dir: str) -> None:
        n_buckets = self._buckets()
        empty_df = self.read_versions([]).drop(VERSION_COLUMN)
        writer = (
            df.to(empty_df.schema)
            .repartition(n_buckets, *empty_df.columns)
            .write.bucketBy(n_buckets, empty_df.columns)
        )
        with self._catalog_name() as table_name:
            writer.saveAsTable(table_name, "parquet", path=self._address(staging_dir))

    def _address(self, *parts: str) -> str:
        return self._files.makeQualified(self._location(*parts)).toString()

    def add_new(
        self, df: DataFrame, version: int | None = None, most_rows: float = math.inf
    ) -> None:
        """Append the distinct rows of ``df`` that are not already in the table. ``df`` must not contain nulls.

        ``most_rows`` is an upper bound on the row count of ``df``. If it implies at most ``task_rows`` rows per
        bucket, use a shuffle hash join with ``df`` as the build side. Otherwise use a sort-merge join.
        """
        n_buckets = self._buckets()
        columns = self.read_versions([]).drop(VERSION_COLUMN).columns
        escaped_uri = self._address().replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet OPTIONS (recursiveFileLookup true) "
                f"CLUSTERED BY ({', '.join(columns)}) INTO {n_buckets} BUCKETS LOCATION '{escaped_uri}'"
            )
            incoming_df = df.select(columns).distinct()
            existing_df = self.spark.table(table_name)
            if most_rows <= n_buckets * Limits.of(df).task_rows:
                # Use a left join and filter, since an anti join can only build its hash table on the right side.
                joined_df = incoming_df.hint("shuffle_hash").join(
                    existing_df.withColumn("_stored", F.lit(True)), columns, "left"
                )
                self.write(joined_df.filter("_stored IS NULL").drop("_stored"), version)
            else:
                self.write(
                    incoming_df.join(existing_df.hint("merge"), columns, "anti"),
                    version,
                )


class SnapshotTable(AppendTable):
    """A table where each write is a full snapshot that replaces the previous contents."""

    def _kept_versions(self) -> float:
        return 2

    def read(self) -> DataFrame:
        return self.read_versions(self.versions()[-1:]).drop(VERSION_COLUMN)


class UpsertTable(AppendTable):
    """A merge-on-read table where each write upserts by key, replacing all rows for the keys it contains.

    A version normally stores only the changed keys. Periodically a write compacts the table into a full
    snapshot marked as complete, so a read never has to merge more than ``MERGED_VERSIONS`` versions.
    """

    MERGED_VERSIONS = 16
    COMPLETE = "_COMPLETE"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        owned: bool = False,
    ):
        super().__init__(spark, path, schema, owned)
        self.keys = list(keys)

    def _kept_versions(self) -> float:
        return self.MERGED_VERSIONS + 1

    def _live_versions(self) -> list[int]:
        live_versions = []
        for version in reversed(self.versions()):
            live_versions.append(version)
            if self._files.exists(
                self._location(f"{VERSION_COLUMN}={version}", self.COMPLETE)
            ):
                break
        return live_versions

    def _stage(self, df: DataFrame, staging_dir: str) -> None:
        live_versions = self._live_versions()
        if len(live_versions) < self.MERGED_VERSIONS:
            super()._stage(df, staging_dir)
            return
        history_df = self.read_versions(live_versions).unionByName(
            df.withColumn(VERSION_COLUMN, F.lit(live_versions[0] + 1))
        )
        super()._stage(self._newest(history_df).drop(VERSION_COLUMN), staging_dir)
        self._files.createNewFile(self._location(staging_dir, self.COMPLETE))

    def _newest(self, history_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(VERSION_COLUMN))
        )
        return (
            history_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

    def history(self) -> DataFrame:
        """Read the current and some superseded rows with their ``version``. Unlike ``read``, this is a plain scan."""
        return self.read_versions(self._live_versions())

    def read(self) -> DataFrame:
        live_versions = self._live_versions()
        history_df = self.read_versions(live_versions)
        return (
            self._newest(history_df) if len(live_versions) > 1 else history_df
        ).drop(VERSION_COLUMN)


def publish_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the latest version of the snapshot table at ``path`` and read it back."""
    table = SnapshotTable(df.sparkSession, path, df.schema.toNullable().toDDL())
    table.write(df)
    return table.read()
