"""File system utilities for HDFS, object stores and mounted disks.

Functions that take a Spark session use the Hadoop API. The others are for executor tasks, use
PyArrow, and take a fully qualified path from :func:`qualify_path`.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import PurePosixPath

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to an existing path so it resolves identically on all nodes."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.resolvePath(hadoop_path).toString()


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path. Fail if it already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    filesystem.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    filesystem, glob_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(glob_path) or []
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker in a folder unless Spark has already written one."""
    filesystem, marker_path = resolve_hadoop_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    filesystem.createNewFile(marker_path)


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that have a ``_SUCCESS`` marker."""
    return [
        path.split("/")[-2]
        for path in glob_paths(spark, f"{parent}/*/{_SUCCESS_MARKER}")
    ]


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a file, overwriting it if it exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(content)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Return a file's content, or empty bytes if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return b""
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def to_local_path(name: str) -> str | None:
    """Return the local path for a ``file:`` URI, or None for any other scheme."""
    scheme, _, path = name.partition(":")
    return "/" + path.lstrip("/") if scheme == "file" else None


def open_file(name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(name)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so tasks can safely fail or run twice."""
    filesystem, path = _resolve_filesystem(name)
    temp_path = str(PurePosixPath(path).with_name(f".draft-{uuid.uuid4().hex}"))
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(name: str) -> tuple[fs.FileSystem, str]:
    if path := to_local_path(name):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(name.replace("s3a://", "s3://", 1))
