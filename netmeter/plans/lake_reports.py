"""Hourly reports that follow the lake: every hour that gained rows is reported, and only those.

The batch layer reads the lake that a stream writes.  Events can arrive hours late, so an
hour is not finished when it ends.  Each run looks for lake files that no earlier run has seen, and
reports the hours they belong to anew, in full.  An hour's new rows replace its old ones in the
result tables and in the archive.  The seen files are noted last: a run that stops part way is simply repeated.

A device with a wrong clock sends events of hours that nobody else has, so a lake can have many thousand hours
with a single row.  An hour therefore gets a file in a result table only if it has results there, or may have had some.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netmeter.functions.time import partition_parts
from netmeter.operators.enrich import enrich, sized_for_broadcast
from netmeter.plans.hourly_job import hourly_results
from netmeter.schemas import EVENT_COLUMNS, LAKE_COLUMNS, LAKE_SCHEMA, METRIC_SCHEMA, PARTITION_COLUMNS, QUOTA_REPORT_SCHEMA
from netmeter.session import checkpoint_root, scratch_folder, use_utc
from netmeter.sinks.parquet import read_partitioned, write_partitioned
from netmeter.sinks.tables import ParquetAppendTable
from netmeter.sources import feed, tables
from netmeter.streaming.lake_ingest import lake_paths, start_lake_ingest
from netmeter.streaming.queries import AVAILABLE_NOW, run_to_end

DEFAULT_CUT = "2026-09-16T00:00:00Z"
SEEN_SCHEMA = T.StructType([T.StructField(name, T.IntegerType()) for name in PARTITION_COLUMNS] + [T.StructField("file", T.StringType())])
#: True in the rows of a report.  Each hour reported again also has a row where it is false, so that an hour that is left without results replaces its old ones too.
RESULT = T.StructField("result", T.BooleanType())


def unseen_files(lake: DataFrame, seen: ParquetAppendTable) -> DataFrame:
    """The lake files, with their hour, that ``seen`` does not list.  Reads no column of the lake's data."""
    files = lake.select(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file")).distinct()
    return files.join(sized_for_broadcast(seen.read().select("file")), "file", "left_anti").select(*SEEN_SCHEMA.names)


def report_changed_hours(spark: SparkSession, lake_root: str, users: DataFrame, root: str) -> DataFrame:
    """Report the hours that gained rows since the last run, and return these hours.

    Writes ``bytes_hourly``, ``user_quota_limit`` and ``historical`` under ``root``, each partitioned by hour.
    Rows without an event time belong to no hour and are not reported.
    """
    use_utc(spark)
    checkpoint_root(spark)
    lake = spark.read.schema(LAKE_SCHEMA).parquet(lake_paths(lake_root)[0])
    seen = ParquetAppendTable(spark, f"{root}/seen_files", SEEN_SCHEMA)
    files = unseen_files(lake, seen).checkpoint()
    hours = files.select(*PARTITION_COLUMNS).distinct().where(F.col("hour").isNotNull()).checkpoint()
    again = hours.join(sized_for_broadcast(seen.read().select(*PARTITION_COLUMNS).distinct()), PARTITION_COLUMNS, "left_semi").checkpoint()
    # Hours without a file: their report has begun, and a repeated run has to replace what it finds of it.
    seen.append(hours.select("*", F.lit(None).cast("string").alias("file")))

    # The join prunes the lake's folders: other hours are not read.
    rows = lake.join(sized_for_broadcast(hours), PARTITION_COLUMNS, "left_semi").select(*LAKE_COLUMNS)
    metrics, quota = hourly_results(enrich(rows.select(*EVENT_COLUMNS), users, ("email", "quota")))
    for name, results in (("bytes_hourly", metrics), ("user_quota_limit", quota)):
        results = results.select("*", F.lit(True).alias(RESULT.name), *partition_parts("timestamp"))
        empty = [F.lit(None).cast(field.dataType).alias(field.name) for field in results.schema.fields[: -len(PARTITION_COLUMNS) - 1]]
        marks = again.select(*empty, F.lit(False).alias(RESULT.name), *PARTITION_COLUMNS)
        write_partitioned(results.unionAll(marks), f"{root}/{name}")
    write_partitioned(rows, f"{root}/historical")
    seen.append(files)
    return hours


def read_report(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of all hours in a result table under ``root``."""
    stored = T.StructType([*schema.fields, RESULT, *(T.StructField(part, T.IntegerType()) for part in PARTITION_COLUMNS)])
    return read_partitioned(spark, f"{root}/{name}", stored).where(RESULT.name).select(*schema.names)


def hourly_reports_from_feed(spark: SparkSession, folder: str, cut: str = DEFAULT_CUT, root: str | None = None) -> DataFrame:
    """Stream the feed into a lake in two deliveries and report after each; return the hourly byte totals.

    The messages that arrived before ``cut``, an ISO-8601 time with an offset, come first.  The others follow into the same lake, from the
    stream's own checkpoint, and the hours that they reach are reported again.
    """
    root = root or scratch_folder(spark, "lake-reports")
    messages, users = tables.read_messages(spark, folder), tables.read_users(spark, folder)
    before = F.col("timestamp") < F.lit(datetime.fromisoformat(cut))
    for delivery in (messages.where(before), messages.where(~before)):
        delivery.write.mode("append").parquet(f"{root}/arrived/device_messages")
        run_to_end(start_lake_ingest(feed.message_files(spark, f"{root}/arrived"), f"{root}/device_lake", AVAILABLE_NOW))
        report_changed_hours(spark, f"{root}/device_lake", users, root)
    return read_report(spark, root, "bytes_hourly", METRIC_SCHEMA)


def reported_breaches(spark: SparkSession, root: str) -> DataFrame:
    """The users over quota in all reported hours under ``root``."""
    return read_report(spark, root, "user_quota_limit", QUOTA_REPORT_SCHEMA)
