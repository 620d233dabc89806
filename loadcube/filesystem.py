"""File utilities for any file system supported by Spark's Hadoop client."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

log = logging.getLogger(__name__)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise FileNotFoundError if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no such source: {path}")
    return path


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, failing if `path` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, require_exists(spark, path))
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file, keeping the line ending and stripping any BOM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    buffer = b""
    with closing(fs.open(hadoop_path)) as stream:
        while b"\n" not in buffer and (chunk := stream.readNBytes(4096)):
            buffer += chunk
    return b"".join(buffer.partition(b"\n")[:2]).decode("utf-8-sig")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or directory, failing if `destination` already exists."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, destination
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not move {path} to {destination}")


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move `path`, if it exists, to a timestamped backup in the sibling `_replaced` directory."""
    if not exists(spark, path):
        return
    parent, name = posixpath.split(path.rstrip("/"))
    backup_path = posixpath.join(
        parent, "_replaced", f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{name}"
    )
    move(spark, path, backup_path)
    log.info("the earlier %s is kept as %s", path, backup_path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path that replaces `path` only if the block succeeds."""
    parent, name = posixpath.split(path.rstrip("/"))
    staging_dir = posixpath.join(parent, f"_draft-{uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield f"{staging_dir}/{name}"
        move_to_backup(spark, path)
        move(spark, f"{staging_dir}/{name}", path)
    finally:
        fs.delete(hadoop_path, True)


def make_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique subdirectory of `parent`. Only it is deleted when the application exits."""
    path = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
