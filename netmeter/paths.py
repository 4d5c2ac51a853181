"""Path helpers: tell local paths (including ``file:`` URIs) from remote ones."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def local_path(path: str) -> str | None:
    """The local file-system path of ``path``, or None for a remote URI (s3a://, abfss://, hdfs://)."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    if "://" in path:
        return None
    return path


def path_exists(path: str) -> bool:
    """Whether a local or remote path exists, asked of the file system that Spark uses for it."""
    local = local_path(path)
    if local is not None:
        return os.path.exists(local)
    system, target = _remote(path)
    return system.exists(target)


def is_file(path: str) -> bool:
    """Whether a local or remote path is a single file."""
    local = local_path(path)
    if local is not None:
        return os.path.isfile(local)
    system, target = _remote(path)
    return system.exists(target) and system.getFileStatus(target).isFile()


def _remote(path: str):
    """The Hadoop file system that holds a path, and the path in its terms."""
    spark = SparkSession.active()
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target
