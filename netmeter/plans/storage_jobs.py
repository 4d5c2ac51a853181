"""Lake and archive jobs: hour scans, archiving, backfill from the feed, compaction, dimension loads.

Jobs that write take the folder to write to as an argument; when none is
given they write under a new folder in the session's shared checkpoint
folder.  They return the written data read back, so a caller sees exactly
what landed on storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from netmeter.functions.time import LakeHour, partition_parts
from netmeter.operators import dimension
from netmeter.operators.feed import decode_events
from netmeter.paths import local_path
from netmeter.schemas import EVENT_COLUMNS, LAKE_COLUMNS, LAKE_SCHEMA
from netmeter.session import scratch_folder, use_utc
from netmeter.sinks.parquet import read_partitioned, target_file_size, write_partitioned
from netmeter.sources import tables

# Default parameters of the example runs: the hour of the hourly job and
# hour scan, and an archive sequence of one hour, the next hour written with
# another offset, then the first hour again (which must replace, not repeat).
DEFAULT_HOUR = "2026-09-05T20:00:00+02:00"
DEFAULT_ARCHIVE_HOURS = ("2026-09-03T10:00Z", "2026-09-03T13:00+02:00", "2026-09-03T10:00Z")


def lake_rows(events: DataFrame) -> DataFrame:
    """Decoded events with the lake's partition columns (UTC parts of the event time)."""
    return events.select(*EVENT_COLUMNS, *partition_parts("timestamp"))


def scan_hour(lake: DataFrame, hour: str | LakeHour) -> DataFrame:
    """The lake rows of one UTC hour; the predicate prunes partition folders."""
    wanted = hour if isinstance(hour, LakeHour) else LakeHour.parse(hour)
    return lake.where(wanted.predicate())


def lake_hour_scan(spark: SparkSession, folder: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """All nine columns of the lake rows of the hour named by an ISO-8601 date-time."""
    return scan_hour(tables.read_lake(spark, folder), hour)


def archive_hours(lake: DataFrame, hours: Sequence[str], archive: str) -> None:
    """Copy each given lake hour to ``archive``, replacing only that hour's folder."""
    for hour in hours:
        write_partitioned(scan_hour(lake, hour).select(*LAKE_COLUMNS), archive)


def historical_archive(
    spark: SparkSession,
    folder: str,
    hours: Sequence[str] = DEFAULT_ARCHIVE_HOURS,
    archive: str | None = None,
) -> DataFrame:
    """Archive a sequence of lake hours and return the archive's content."""
    archive = archive or scratch_folder(spark, "historical")
    archive_hours(tables.read_lake(spark, folder), hours, archive)
    return read_partitioned(spark, archive, LAKE_SCHEMA).select(*LAKE_COLUMNS)


def lake_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the lake from a dump of the feed into ``target`` (never the stream's own lake).

    Every message gives one row, undecodable ones included (all null, in the
    default partition).  Re-running replaces the hours written.
    """
    use_utc(spark)
    target = target or scratch_folder(spark, "lake-backfill")
    rows = lake_rows(decode_events(tables.read_messages(spark, folder)))
    write_partitioned(rows, target)
    return read_partitioned(spark, target, LAKE_SCHEMA).select(*LAKE_COLUMNS)


COMPACT_FILE_BYTES = 512 * 1024 * 1024


def compact(
    lake: DataFrame,
    target: str,
    max_records_per_file: int | None = None,
    target_file_bytes: int = COMPACT_FILE_BYTES,
) -> None:
    """Rewrite ``lake`` into ``target`` with few files per hour partition.

    Rows are rebalanced by hour with write tasks of about ``target_file_bytes``
    of shuffle data, so a small hour becomes one file and a large hour a few
    large ones.
    """
    with target_file_size(lake.sparkSession, target_file_bytes):
        write_partitioned(
            lake.select(*LAKE_COLUMNS), target, replace_written=True, max_records_per_file=max_records_per_file
        )


def lake_compaction(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Compact the whole lake into a new folder and return the compacted rows."""
    target = target or scratch_folder(spark, "lake-compacted")
    compact(tables.read_lake(spark, folder), target)
    return read_partitioned(spark, target, LAKE_SCHEMA).select(*LAKE_COLUMNS)


def dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension after loading the user feed: only new ids are added."""
    return dimension.load_users(tables.read_users(spark, folder), tables.read_user_feed(spark, folder))


def files_per_partition(path: str) -> dict[str, int]:
    """Number of data files in each leaf partition folder under a local ``path``."""
    import os

    counts: dict[str, int] = {}
    for root, _dirs, files in os.walk(local_path(path) or path):
        data = [f for f in files if f.endswith(".parquet")]
        if data:
            counts[os.path.relpath(root, path)] = len(data)
    return counts


__all__ = [
    "DEFAULT_HOUR",
    "archive_hours",
    "compact",
    "dimension_load",
    "files_per_partition",
    "historical_archive",
    "lake_backfill",
    "lake_compaction",
    "lake_hour_scan",
    "lake_rows",
    "scan_hour",
]
