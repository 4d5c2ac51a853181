"""Lake storage jobs: hour scans, archive replacement, backfill, compaction, hourly job re-runs."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from netmeter.functions.time import LakeHour
from netmeter.plans import hourly_job, storage_jobs
from netmeter.schemas import LAKE_COLUMNS
from netmeter.sources import tables

from .compare import spark_rows


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="netmeter-test-", dir="/tmp")


def bag(df):
    return Counter(spark_rows(df))


def test_hour_parameter_is_converted_to_utc():
    assert LakeHour.parse("2026-09-05T20:00:00+02:00") == LakeHour(2026, 9, 5, 18)
    assert LakeHour.parse("2026-09-05T18:59:59Z") == LakeHour(2026, 9, 5, 18)
    assert LakeHour.parse("2026-09-06T00:29:00+05:30") == LakeHour(2026, 9, 5, 18)
    assert LakeHour.parse("2024-01-01T12:00:00+02:00") == LakeHour(2024, 1, 1, 10)


def test_equal_instants_scan_the_same_hour(spark, medium):
    a = storage_jobs.lake_hour_scan(spark, medium, "2026-09-05T20:00:00+02:00")
    b = storage_jobs.lake_hour_scan(spark, medium, "2026-09-05T13:15:00-05:00")
    assert bag(a) == bag(b) and a.count() > 0


def test_hour_scan_prunes_partitions(spark, medium):
    lake_root = new_folder()
    storage_jobs.compact(tables.read_lake(spark, medium), lake_root)
    lake = spark.read.parquet(lake_root)
    plan = storage_jobs.scan_hour(lake, "2026-09-05T20:00:00+02:00")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year" in plan


def test_archive_replaces_only_the_hours_written(spark, medium):
    archive = new_folder()
    lake = tables.read_lake(spark, medium)
    storage_jobs.archive_hours(lake, ["2026-09-03T10:00Z"], archive)
    storage_jobs.archive_hours(lake, ["2026-09-03T13:00+02:00"], archive)
    storage_jobs.archive_hours(lake, ["2026-09-03T10:00Z"], archive)
    got = spark.read.parquet(archive).select(*LAKE_COLUMNS)
    expected = lake.where("year = 2026 and month = 9 and day = 3 and hour in (10, 11)")
    assert bag(got) == bag(expected)


def test_backfill_from_feed_keeps_every_message_once_after_rerun(spark, odd):
    target = new_folder()
    first = storage_jobs.lake_backfill(spark, odd, target)
    n = first.count()
    again = storage_jobs.lake_backfill(spark, odd, target)
    assert again.count() == n == tables.read_messages(spark, odd).count()
    assert again.where(F.col("timestamp").isNull() & F.col("year").isNull()).count() > 0


def test_compaction_keeps_rows_and_writes_few_files(spark, odd):
    target = new_folder()
    compacted = storage_jobs.lake_compaction(spark, odd, target)
    assert bag(compacted) == bag(tables.read_lake(spark, odd))
    files = storage_jobs.files_per_partition(target)
    assert files and max(files.values()) <= 2
    assert any("__HIVE_DEFAULT_PARTITION__" in p for p in files)


def test_dimension_load_is_idempotent(spark, odd):
    existing = tables.read_users(spark, odd)
    feed = tables.read_user_feed(spark, odd)
    from netmeter.operators.dimension import load_users

    once = load_users(existing, feed)
    twice = load_users(once, feed)
    assert bag(once) == bag(twice)
    assert existing.exceptAll(once).count() == 0
    added = once.exceptAll(existing)
    assert added.where(F.col("id").isNull()).count() == 0
    assert added.select("id").distinct().count() == added.count()
    assert added.join(existing, "id", "left_semi").count() == 0


def test_hourly_job_replay_safe_mode_leaves_one_copy(spark, medium):
    root = new_folder()
    lake, users = tables.read_lake(spark, medium), tables.read_users(spark, medium)
    outputs = hourly_job.HourlyOutputs.parquet(spark, root)
    hourly_job.run_hour(lake, users, "2026-09-05T20:00:00+02:00", outputs, replay_safe=True)
    first_metrics, first_quota = bag(outputs.bytes_hourly.read()), bag(outputs.user_quota_limit.read())
    hourly_job.run_hour(lake, users, "2026-09-05T20:00:00+02:00", outputs, replay_safe=True)
    assert bag(outputs.bytes_hourly.read()) == first_metrics
    assert bag(outputs.user_quota_limit.read()) == first_quota
    archived = spark.read.parquet(outputs.archive)
    assert archived.count() == storage_jobs.lake_hour_scan(spark, medium).count()


def test_hourly_job_plain_append_doubles(spark, medium):
    root = new_folder()
    lake, users = tables.read_lake(spark, medium), tables.read_users(spark, medium)
    outputs = hourly_job.HourlyOutputs.parquet(spark, root)
    hourly_job.run_hour(lake, users, "2026-09-05T20:00:00+02:00", outputs)
    n = outputs.bytes_hourly.read().count()
    hourly_job.run_hour(lake, users, "2026-09-05T20:00:00+02:00", outputs)
    assert outputs.bytes_hourly.read().count() == 2 * n


def test_backfill_rerun_replaces_hours(spark, odd):
    root = new_folder()
    first = hourly_job.hourly_backfill(spark, odd, root)
    rows = bag(first)
    again = hourly_job.hourly_backfill(spark, odd, root)
    assert bag(again) == rows
    metrics, quota = hourly_job.read_backfill(spark, root)
    assert quota.count() > 0
    assert os.path.isdir(os.path.join(root, "historical"))


def test_loading_into_a_table_twice_adds_once(spark, odd):
    from netmeter.operators.dimension import load_into
    from netmeter.schemas import USER_SCHEMA
    from netmeter.sinks.tables import ParquetAppendTable

    path = f"{new_folder()}/users"
    tables.read_users(spark, odd).write.parquet(path)
    table = ParquetAppendTable(spark, path, USER_SCHEMA)
    before = table.read().count()
    first = load_into(table, tables.read_user_feed(spark, odd)).count()
    second = load_into(table, tables.read_user_feed(spark, odd)).count()
    assert first > 0 and second == 0 and table.read().count() == before + first
