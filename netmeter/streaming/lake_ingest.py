"""Streaming ingest of the feed into the hour-partitioned Parquet lake.

Every message becomes one lake row: decoded as the fixed five-field event,
with ``year``, ``month``, ``day`` and ``hour`` as the UTC parts of its event
time (all null, hence the default partition, when the time is null).  No
join, filter, watermark or de-duplication applies, so unknown users, late
events and undecodable payloads are all kept.

The lake lives at ``<root>/data`` with its checkpoint beside it at
``<root>/checkpoint``; the file sink commits each micro-batch atomically in
its metadata log, so a restart from the checkpoint writes every message
exactly once.  Readers must read the lake through that log (a plain
``spark.read.parquet(<root>/data)`` does), so rows written into the folder by
other jobs are not part of the lake: backfills and compactions go to other
folders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from netmeter.operators.feed import decode_events, message_validation
from netmeter.plans.storage_jobs import lake_rows
from netmeter.schemas import LAKE_COLUMNS, LAKE_SCHEMA, PARTITION_COLUMNS
from netmeter.session import scratch_folder
from netmeter.sinks.parquet import read_partitioned
from netmeter.sources import feed as feed_source
from netmeter.streaming.queries import AVAILABLE_NOW, run_to_end, with_trigger


def lake_paths(root: str) -> tuple[str, str]:
    root = root.rstrip("/")
    return f"{root}/data", f"{root}/checkpoint"


def start_lake_ingest(
    messages: DataFrame,
    lake_root: str,
    trigger: Mapping | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every decoded message to the lake under ``lake_root``."""
    data, checkpoint = lake_paths(lake_root)
    rows = lake_rows(decode_events(messages))
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start(data)


def start_quarantine(
    messages: DataFrame, table_path: str, checkpoint: str, trigger: Mapping | None = None
) -> StreamingQuery:
    """Write messages that do not decode into a complete event to their own table."""
    invalid = message_validation(messages)
    writer = invalid.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return with_trigger(writer, trigger).start(table_path)


def read_lake_root(spark: SparkSession, lake_root: str) -> DataFrame:
    data, _ = lake_paths(lake_root)
    return read_partitioned(spark, data, LAKE_SCHEMA).select(*LAKE_COLUMNS)


def lake_ingest(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Stream the feed stored in ``folder`` into a lake until caught up; return the lake."""
    lake_root = lake_root or scratch_folder(spark, "lake")
    messages = feed_source.message_files(spark, folder)
    run_to_end(start_lake_ingest(messages, lake_root, AVAILABLE_NOW))
    return read_lake_root(spark, lake_root)


def stream_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the feed stored in ``folder`` into its quarantine table until caught up; return the table."""
    target = target or scratch_folder(spark, "quarantine")
    messages = feed_source.message_files(spark, folder)
    run_to_end(start_quarantine(messages, f"{target}/data", f"{target}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{target}/data").select("topic", "partition", "offset", "value", "problem", "missing")
