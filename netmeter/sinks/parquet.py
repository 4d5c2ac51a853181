"""Hour-partitioned Parquet writes.

Partitioned outputs are written with dynamic partition overwrite: a run
replaces exactly the hour folders it writes and leaves every other hour as it
was, so re-running an hour never duplicates it and never erases its
neighbours.  Before writing, rows are rebalanced on the partition columns:
an hour lands in few files, and a very large hour is split over several tasks
instead of one.  Small tasks are not merged: thousands of hours with a row each
are little data but as many files, and would all be written by one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from netmeter.schemas import PARTITION_COLUMNS


def rebalanced(df: DataFrame, columns: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Rows grouped by partition values into evenly sized write tasks."""
    return df.hint("rebalance", *columns)


def write_partitioned(
    df: DataFrame,
    path: str,
    columns: Sequence[str] = PARTITION_COLUMNS,
    replace_written: bool = True,
    max_records_per_file: int | None = None,
    replace_all: bool = False,
    rebalance: bool = True,
) -> None:
    """Write ``df`` under ``path`` as ``year=/month=/day=/hour=`` folders.

    With ``replace_written`` the partitions present in ``df`` are replaced
    (dynamic overwrite) and all others kept; otherwise rows are appended.
    With ``replace_all`` the table afterwards holds the rows of ``df`` alone.
    Without ``rebalance`` rows are written where they are, which saves a shuffle
    for rows that already lie together.
    """
    writer = (rebalanced(df, columns) if rebalance else df).write.partitionBy(*columns)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if replace_all:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    elif replace_written:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    with session_setting(df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false" if rebalance else None):
        writer.parquet(path)


def target_file_size(spark: SparkSession, size_bytes: int | None):
    """Within the block, adaptive execution sizes rebalanced write tasks (hence files) to ``size_bytes``."""
    return session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(int(size_bytes)) if size_bytes else None)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | None):
    """Within the block, the session has ``value`` for ``key``; without a value nothing changes."""
    if value is None:
        yield
        return
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned folder back with its declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)
