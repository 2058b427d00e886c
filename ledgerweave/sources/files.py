"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

PUBLISHED_MARKER = "_PUBLISHED"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under ``folder``; return an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components below the root in the fully qualified ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``publish_once`` completed. Single files appear atomically on any store."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, f"{path}/{PUBLISHED_MARKER}")


def publish_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> bool:
    """Write ``path`` unless it is already published; return whether this call published it.

    ``write_fn`` writes to a hidden staging path, which is then renamed. Directory renames are not
    atomic on object stores, so a folder is committed only once a marker is added after the rename.
    An existing folder without the marker is moved to a hidden path and rebuilt. Spark's readers
    skip hidden paths.
    """
    if is_published(spark, path):
        return False
    fs, target = _get_fs_and_path(spark, path)
    parent = target.getParent().toString()
    with temporary_folder(spark, parent) as staging:
        write_fn(f"{staging}/draft")
        if is_published(spark, path):
            return False
        if fs.exists(target):
            _rename(spark, path, f"{parent}/_incomplete-{uuid.uuid4().hex}")
        _rename(spark, f"{staging}/draft", path)
        if not fs.isFile(target):
            create_text(spark, f"{path}/{PUBLISHED_MARKER}", "")
    return True


def _rename(spark: SparkSession, src_path: str, dst_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, src_path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, dst_path)[1]):
        raise OSError(f"could not rename {src_path} to {dst_path}")


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders created by the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary folder under ``parent`` and delete it on exit."""
    path = f"{parent}/_work-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        remove_owned_folder(spark, path)
