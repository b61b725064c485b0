"""Helpers for checkpoint and versioned directories on the cluster's shared file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMPLETE"

# Version directories created by this process. Only these are ever deleted.
_own_versions: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results: ``spark.checkpoint.dir`` or, where that is unset, one in the warehouse.

    On a cluster, a warehouse on one machine's own disk is refused, since the other machines could not read it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        folder = (
            configured_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        )
        if (
            not configured_dir
            and folder.startswith("file:")
            and sc.master.partition("[")[0] != "local"
        ):
            raise ValueError(
                f"{folder} is not shared; set spark.checkpoint.dir to a folder that all executors reach"
            )
        sc.setCheckpointDir(folder)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so a path without a scheme is not mistaken for a local path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file for use as an atomic marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def files_in(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, datetime]]:
    """Yield each file's name, size and modification time. Listings are paginated on HDFS and object stores."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if (status := statuses.next()).isFile():
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            yield status.getPath().getName(), status.getLen(), modified_at


class Version(NamedTuple):
    """A version directory covering ``span`` consecutive version numbers, ending at ``number``."""

    number: int
    span: int
    path: str


@contextmanager
def new_version(
    spark: SparkSession, folder: str, number: int, span: int = 1
) -> Iterator[str]:
    """Yield a new version path and write its commit marker if the block exits without an error.

    Each attempt gets a unique path, so an interrupted write cannot corrupt a committed version.
    """
    path = f"{folder}/{number:012d}-{span}-{uuid.uuid4().hex}"
    _own_versions.add(path)
    yield path
    touch(spark, f"{path}/{_COMMIT_MARKER}")


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List all versions, including uncommitted ones, newest first."""
    fs, root = _get_fs_and_path(spark, folder)
    names = (
        status.getPath().getName()
        for status in fs.globStatus(root.suffix("/[0-9]*-*-*")) or ()
    )
    return sorted(
        (Version(*map(int, name.split("-")[:2]), f"{folder}/{name}") for name in names),
        reverse=True,
    )


def iter_committed_versions(
    spark: SparkSession,
    folder: str,
    wanted: Callable[[Version], bool] = lambda version: True,
) -> Iterator[Version]:
    """Yield committed versions matching ``wanted``, newest first. Only matches are checked for a commit marker."""
    for version in list_versions(spark, folder):
        if wanted(version) and exists(spark, f"{version.path}/{_COMMIT_MARKER}"):
            yield version


def remove_own(spark: SparkSession, version: Version) -> bool:
    """Delete a version, commit marker first, if this process created it. Return whether it was deleted."""
    if version.path not in _own_versions:
        return False
    fs, hadoop_path = _get_fs_and_path(spark, version.path)
    fs.delete(hadoop_path.suffix(f"/{_COMMIT_MARKER}"), False)
    fs.delete(hadoop_path, True)
    _own_versions.remove(version.path)
    return True


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
