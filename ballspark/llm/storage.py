"""Helpers for intermediate results and task-written files in the cluster's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ballspark.checkpoints import checkpoint
from ballspark.limits import CONFIG_PREFIX
from ballspark.session import session_setting

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FETCHED_BYTES = f"{CONFIG_PREFIX}fetched_bytes"
DEFAULT_FETCHED_BYTES = 512 << 20


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager:
    """Let Spark delete the shuffle files of a DataFrame created in this context as soon as it has been executed."""
    return session_setting(spark, SHUFFLE_CLEANUP_KEY, "true")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately delete its shuffle files, which are no longer needed."""
    with shuffle_cleanup_enabled(df.sparkSession):
        return checkpoint(df.select("*"))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path as Spark resolves it, so that it is the same on every node."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def mounted_path(uri: str) -> str | None:
    """Return the local filesystem path for ``uri``, or None if it points to remote storage."""
    parsed = urlparse(uri)
    return parsed.path if parsed.scheme in ("", "file") else None


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for a Hadoop-style URI and the path within it."""
    if path := mounted_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def write_file_atomically(uri: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, so that a retried task can safely write it again."""
    filesystem, path = resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder)
    staging_path = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(staging_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(staging_path, path)


def read_file(uri: str) -> bytes:
    """Read a small file into memory."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_stream(path) as stream:
        return stream.read()


@contextmanager
def working_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary folder under ``parent`` for a single task attempt and delete it on exit."""
    filesystem, path = resolve_filesystem(f"{parent}/{uuid.uuid4().hex}")
    filesystem.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, filesystem)
    finally:
        filesystem.delete_dir(path)


def mmap_or_read_file(uri: str) -> pa.Buffer:
    """Memory-map a locally mounted file, or download a remote one into memory."""
    if path := mounted_path(uri):
        with pa.memory_map(path) as file:
            return file.read_buffer()
    return pa.py_buffer(read_file(uri))


def require_mappable(spark: SparkSession, folders: Iterable[str]) -> None:
    """Raise ValueError unless a task can load all files in ``folders`` at once with ``mmap_or_read_file``.

    Mounted files may be of any size, since the operating system pages them in and out. The total size of remote
    files must not exceed the session's ``FETCHED_BYTES`` setting.
    """
    remote_bytes = 0
    max_bytes = int(spark.conf.get(FETCHED_BYTES, str(DEFAULT_FETCHED_BYTES)))
    for filesystem, path in (
        resolve_filesystem(uri) for uri in folders if not mounted_path(uri)
    ):
        remote_bytes += sum(
            entry.size or 0 for entry in filesystem.get_file_info(fs.FileSelector(path))
        )
    if remote_bytes > max_bytes:
        raise ValueError(
            f"a task would have to fetch {remote_bytes} bytes; mount their store or raise {FETCHED_BYTES}"
        )
