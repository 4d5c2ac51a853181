"""The hourly batch layer and its backfill.

For one lake hour the job joins the hour's events to the user dimension and
writes three things:

* ``bytes_hourly``: byte totals per antenna, per user e-mail (one row per
  user id, even when accounts share an e-mail) and per application;
* ``user_quota_limit``: the users whose hourly bytes exceed their quota;
* the hour's raw lake rows to the historical archive, replacing only that
  hour.

The hour is an ISO-8601 date-time with any offset, converted to UTC; the
lake scan prunes to that hour's partition folder.  The two result tables are
append-only tables outside Spark (``netmeter.sinks.tables``); a plain append
is the default and ``replay_safe=True`` makes re-running an hour harmless.

The backfill runs the same computation for every hour of the lake in one
job (one scan, one join, one aggregation), writing the results partitioned
by day with dynamic overwrite, so a rerun replaces rather than repeats the
hours it writes; the archive keeps the lake's hour layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netmeter.functions.time import HOUR, LakeHour, partition_parts
from netmeter.operators.enrich import enrich
from netmeter.operators.metrics import HOURLY_METRICS, combined_bytes, usage_grain, users_over_quota
from netmeter.plans.storage_jobs import DEFAULT_HOUR, scan_hour
from netmeter.schemas import (
    LAKE_COLUMNS,
    METRIC_COLUMNS,
    METRIC_SCHEMA,

    QUOTA_REPORT_COLUMNS,
    QUOTA_REPORT_SCHEMA,
)
from netmeter.session import checkpoint_root, scratch_folder, use_utc
from netmeter.sinks.parquet import write_partitioned
from netmeter.sinks.tables import AppendOnlyTable, ParquetAppendTable, append, replay_safe_append
from netmeter.sources import tables


@dataclass(frozen=True)
class HourlyOutputs:
    """Where the hourly job writes: two append-only tables and the archive folder."""

    bytes_hourly: AppendOnlyTable
    user_quota_limit: AppendOnlyTable
    archive: str

    @classmethod
    def parquet(cls, spark: SparkSession, root: str) -> "HourlyOutputs":
        root = root.rstrip("/")
        return cls(
            ParquetAppendTable(spark, f"{root}/bytes_hourly", METRIC_SCHEMA),
            ParquetAppendTable(spark, f"{root}/user_quota_limit", QUOTA_REPORT_SCHEMA),
            f"{root}/historical",
        )


def hourly_results(enriched: DataFrame, materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """The ``bytes_hourly`` rows and the ``user_quota_limit`` rows of joined events.

    Both are finished from one pre-aggregate of the events (``usage_grain``),
    which is checkpointed into the shared checkpoint folder when
    ``materialize`` is set, so the events are scanned, joined and shuffled
    once for all four outputs and a lost executor does not recompute them.
    """
    grain = usage_grain(enriched, HOUR)
    if materialize:
        checkpoint_root(enriched.sparkSession)
        grain = grain.checkpoint(eager=True)
    metrics = combined_bytes(grain, HOURLY_METRICS, HOUR).select(*METRIC_COLUMNS)
    quota = users_over_quota(grain, HOUR).select(*QUOTA_REPORT_COLUMNS)
    return metrics, quota


def run_hour(
    lake: DataFrame,
    users: DataFrame,
    hour: str | LakeHour,
    outputs: HourlyOutputs,
    replay_safe: bool = False,
) -> None:
    """Compute and write one hour: metrics, quota report and archive."""
    use_utc(lake.sparkSession)
    rows = scan_hour(lake, hour)
    enriched = enrich(rows.select("timestamp", "id", "antenna_id", "bytes", "app"), users, ("email", "quota"))
    metrics, quota = hourly_results(enriched)
    append(outputs.bytes_hourly, metrics, replay_safe, scope_keys=("timestamp", "type"))
    append(outputs.user_quota_limit, quota, replay_safe, scope_keys=("timestamp",))
    write_partitioned(rows.select(*LAKE_COLUMNS), outputs.archive)


def hourly_batch_job(
    spark: SparkSession,
    folder: str,
    hour: str = DEFAULT_HOUR,
    output_root: str | None = None,
    replay_safe: bool = False,
) -> DataFrame:
    """Run the hourly job for ``hour`` into ``output_root``; return the ``bytes_hourly`` table.

    Without ``output_root`` the job writes to new tables, so the result is
    exactly the rows this run appended.
    """
    outputs = HourlyOutputs.parquet(spark, output_root or scratch_folder(spark, "hourly"))
    run_hour(tables.read_lake(spark, folder), tables.read_users(spark, folder), hour, outputs, replay_safe)
    return outputs.bytes_hourly.read()


# The backfill stores its result tables by UTC day: it recomputes every hour
# of each day it writes, so replacing whole days replaces exactly those hours
# while keeping partitions (and files) few.
DAY_COLUMNS = ("year", "month", "day")


def _by_window_day(df: DataFrame) -> DataFrame:
    """Result rows with the UTC day parts of their window start."""
    return df.select("*", *[c for c in partition_parts("timestamp")][:3])


def backfill(lake: DataFrame, users: DataFrame, root: str, hot_ids: Sequence[str] = ()) -> None:
    """All hours of the lake in one job.

    The result tables hold the latest run only, so a rerun also removes rows
    that no longer hold, such as users under a quota raised since.  The archive replaces only the hours it writes.

    ``hot_ids`` are salted in the join when the dimension is too large to
    broadcast (see ``usage_reports.hot_ids``).
    """
    use_utc(lake.sparkSession)
    enriched = enrich(
        lake.select("timestamp", "id", "antenna_id", "bytes", "app"), users, ("email", "quota"), hot_ids=hot_ids
    )
    metrics, quota = hourly_results(enriched)
    root = root.rstrip("/")
    write_partitioned(_by_window_day(metrics), f"{root}/bytes_hourly", DAY_COLUMNS, replace_all=True)
    write_partitioned(_by_window_day(quota), f"{root}/user_quota_limit", DAY_COLUMNS, replace_all=True)
    hours = lake.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull() & F.col("hour").isNotNull())
    write_partitioned(hours.select(*LAKE_COLUMNS), f"{root}/historical", rebalance=False)


def read_backfill(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The ``bytes_hourly`` and ``user_quota_limit`` rows written by ``backfill``."""
    parts = [f"{c} int" for c in DAY_COLUMNS]
    metric_schema = ", ".join([f.simpleString().replace(":", " ") for f in METRIC_SCHEMA.fields] + parts)
    quota_schema = ", ".join([f.simpleString().replace(":", " ") for f in QUOTA_REPORT_SCHEMA.fields] + parts)
    root = root.rstrip("/")
    metrics = spark.read.schema(metric_schema).parquet(f"{root}/bytes_hourly").select(*METRIC_COLUMNS)
    quota = spark.read.schema(quota_schema).parquet(f"{root}/user_quota_limit").select(*QUOTA_REPORT_COLUMNS)
    return metrics, quota


def hourly_backfill(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Run the hourly job over every hour of the lake; return all ``bytes_hourly`` rows."""
    root = output_root or scratch_folder(spark, "hourly-backfill")
    backfill(tables.read_lake(spark, folder), tables.read_users(spark, folder), root)
    return read_backfill(spark, root)[0]


def hourly_backfill_quota(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Run the hourly job over every hour of the lake; return the users over quota in all hours."""
    root = output_root or scratch_folder(spark, "hourly-backfill")
    backfill(tables.read_lake(spark, folder), tables.read_users(spark, folder), root)
    return read_backfill(spark, root)[1]


def replay_safe_hourly_write(spark: SparkSession, folder: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """Write an hour's ``bytes_hourly`` rows to an append-only table through a failure and a replay; return the table.

    The first write stops after one of the three metrics.  The hour is then
    written in full, and once more as a replay that finds nothing to add.
    """
    lake = scan_hour(tables.read_lake(spark, folder), hour)
    rows = hourly_results(enrich(lake, tables.read_users(spark, folder), ("email", "quota")))[0]
    table = ParquetAppendTable(spark, scratch_folder(spark, "bytes-hourly"), METRIC_SCHEMA)
    table.append(rows.where(F.col("type") == HOURLY_METRICS[0].label))
    for _ in range(2):
        replay_safe_append(table, rows, ("timestamp", "type"))
    return table.read()
