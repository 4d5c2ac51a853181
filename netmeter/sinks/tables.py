"""Append-only result tables and replay-safe appends.

The result tables of the hourly job (``bytes_hourly``, ``user_quota_limit``)
live outside Spark, typically in a relational database reached over JDBC, and
only ever receive appends.  ``AppendOnlyTable`` is the little each job needs
from such a table: read it and append rows.  Two implementations are given:
``JdbcTable`` and ``ParquetAppendTable`` (a folder that only gains files).

A plain append is the default.  ``replay_safe_append`` makes a replay of the
same input harmless: it appends only ``new EXCEPT ALL existing`` for the
windows being written, so a full replay adds nothing, a replay after a write
that stopped part way adds exactly the missing rows, and rows that are equal
within one run (two accounts sharing an e-mail with equal totals) keep their
multiplicity.  It does not guard against two concurrent writers.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netmeter.paths import local_path
from netmeter.session import checkpoint_root


class AppendOnlyTable:
    """A table that can be read and appended to."""

    schema: T.StructType

    def read(self) -> DataFrame:
        raise NotImplementedError

    def append(self, df: DataFrame) -> None:
        raise NotImplementedError


class ParquetAppendTable(AppendOnlyTable):
    """A Parquet folder that is only ever appended to."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _exists(self) -> bool:
        local = local_path(self.path)
        if local is not None:
            return os.path.exists(local)
        try:
            self.spark.read.schema(self.schema).parquet(self.path).limit(0).collect()
            return True
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return False
            raise

    def read(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("append").parquet(self.path)


class JdbcTable(AppendOnlyTable):
    """A table reached over JDBC; credentials travel in ``properties`` and are never logged.

    ``write_partitions`` caps the number of concurrent connections of an
    append and ``batch_size`` the rows per insert batch.  Some databases
    cannot compare long text columns in a pushed filter, so predicate
    pushdown of reads can be switched off.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        schema: T.StructType,
        properties: Mapping[str, str] | None = None,
        write_partitions: int | None = None,
        batch_size: int = 10_000,
        push_down_predicate: bool = True,
    ):
        self.spark, self.url, self.table, self.schema = spark, url, table, schema
        self.properties = dict(properties or {})
        self.write_partitions, self.batch_size = write_partitions, batch_size
        self.push_down_predicate = push_down_predicate

    def __repr__(self) -> str:
        return f"JdbcTable({self.table!r})"

    def read(self) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table)
        reader = reader.option("pushDownPredicate", str(self.push_down_predicate).lower())
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        df = reader.load()
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def append(self, df: DataFrame) -> None:
        writer = (
            df.select(*self.schema.fieldNames())
            .write.format("jdbc")
            .mode("append")
            .option("url", self.url)
            .option("dbtable", self.table)
            .option("batchsize", str(self.batch_size))
        )
        if self.write_partitions:
            writer = writer.option("numPartitions", str(self.write_partitions))
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        writer.save()


def replay_safe_append(table: AppendOnlyTable, rows: DataFrame, scope_keys: Sequence[str] = ()) -> DataFrame:
    """Append the rows of ``rows`` that ``table`` does not hold yet, as a bag.

    ``scope_keys`` restricts the existing rows compared against to those
    sharing a value of these columns with ``rows`` (for example the windows
    and metric types being written).  The range of their ``timestamp`` is a
    plain filter, which a database or a Parquet scan applies itself, so only
    that slice of the table is read.  ``rows`` is computed once, and the rows to add are checkpointed into the shared checkpoint
    folder before the append, so the append never reads the table it is
    writing.  Returns the rows appended.
    """
    columns = table.schema.fieldNames()
    checkpoint_root(rows.sparkSession)
    rows = rows.select(*columns).checkpoint(eager=True)
    existing = table.read().select(*columns)
    keys = [k for k in scope_keys if k in columns]
    if "timestamp" in keys:
        first, last = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
        existing = existing.where(F.col("timestamp").between(F.lit(first), F.lit(last)) | F.col("timestamp").isNull())
    if keys:
        existing = existing.join(rows.select(*keys).distinct(), on=keys, how="left_semi").select(*columns)
    missing = rows.select(*columns).exceptAll(existing)
    missing = missing.checkpoint(eager=True)
    table.append(missing)
    return missing


def append(table: AppendOnlyTable, rows: DataFrame, replay_safe: bool = False, scope_keys: Sequence[str] = ()) -> None:
    """Append ``rows``; with ``replay_safe`` only the rows not yet present."""
    if replay_safe:
        replay_safe_append(table, rows, scope_keys)
    else:
        table.append(rows)
