"""Locate and read the named tables of a warehouse folder.

A warehouse folder holds one table per name, either as ``<name>.parquet`` (a
file or a folder of files) or as a plain ``<name>`` folder, possibly
hive-partitioned (the lake's ``year=/month=/day=/hour=`` layout).  Every reader
declares the schema it needs, so a scan never infers it and reads only the
columns a query selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netmeter import schemas
from netmeter.paths import path_exists
from netmeter.session import use_utc

DEVICE_MESSAGES = "device_messages"
DEVICE_LAKE = "device_lake"
USER_METADATA = "user_metadata"
USER_FEED = "user_feed"
ANTENNA_METRICS = "antenna_metrics"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``<name>.parquet`` if present, else ``<name>``."""
    folder = folder.rstrip("/")
    candidate = f"{folder}/{name}.parquet"
    return candidate if path_exists(candidate) else f"{folder}/{name}"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with an explicit schema when given."""
    use_utc(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    path = table_path(folder, name)
    # A lake that a stream writes keeps its rows in ``data``, beside its checkpoint.
    return reader.parquet(f"{path}/data" if name == DEVICE_LAKE and path_exists(f"{path}/data") else path)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_lake(spark: SparkSession, folder: str) -> DataFrame:
    """The hour-partitioned event lake (nine columns)."""
    return _conform(read_table(spark, folder, DEVICE_LAKE, schemas.LAKE_SCHEMA), schemas.LAKE_SCHEMA)


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension: id, name, email, quota."""
    return _conform(read_table(spark, folder, USER_METADATA, schemas.USER_SCHEMA), schemas.USER_SCHEMA)


def read_user_feed(spark: SparkSession, folder: str) -> DataFrame:
    """User records sent for loading into the dimension."""
    return _conform(read_table(spark, folder, USER_FEED, schemas.USER_FEED_SCHEMA), schemas.USER_FEED_SCHEMA)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """A dump of the raw broker feed, read as a table."""
    return _conform(read_table(spark, folder, DEVICE_MESSAGES, schemas.MESSAGE_SCHEMA), schemas.MESSAGE_SCHEMA)


def read_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Antenna telemetry reports."""
    return _conform(read_table(spark, folder, ANTENNA_METRICS, schemas.TELEMETRY_SCHEMA), schemas.TELEMETRY_SCHEMA)
