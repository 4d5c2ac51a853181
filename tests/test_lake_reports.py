"""Reports that follow a growing lake, against one report of the whole feed."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from netmeter.operators.enrich import enrich
from netmeter.operators.feed import decode_events
from netmeter.operators.metrics import HOURLY_METRICS, combined_bytes, users_over_quota
from netmeter.plans import lake_reports, storage_jobs
from netmeter.schemas import EVENT_SCHEMA, LAKE_COLUMNS, LAKE_SCHEMA, MESSAGE_SCHEMA, PARTITION_COLUMNS, USER_SCHEMA
from netmeter.sinks.parquet import write_partitioned
from netmeter.sources import feed, tables
from netmeter.streaming.lake_ingest import start_lake_ingest
from netmeter.streaming.queries import AVAILABLE_NOW, run_to_end

from .compare import spark_rows


@pytest.mark.parametrize("cut", ["2026-09-01T00:00Z", "2026-09-15T13:37:00+02:00", "2027-01-01T00:00Z"])
def test_reports_do_not_depend_on_the_cut(spark, odd, tmp_path, cut):
    root = str(tmp_path / "out")
    found = lake_reports.hourly_reports_from_feed(spark, odd, cut, root)
    events = enrich(decode_events(tables.read_messages(spark, odd)), tables.read_users(spark, odd), ("email", "quota"))
    assert Counter(spark_rows(found)) == Counter(spark_rows(combined_bytes(events, HOURLY_METRICS)))
    breaches = lake_reports.reported_breaches(spark, root)
    assert Counter(spark_rows(breaches)) == Counter(spark_rows(users_over_quota(events)))
    archive = spark.read.schema(LAKE_SCHEMA).parquet(f"{root}/historical").select(*LAKE_COLUMNS)
    timed = storage_jobs.lake_rows(decode_events(tables.read_messages(spark, odd))).where("timestamp IS NOT NULL")
    assert Counter(spark_rows(archive)) == Counter(spark_rows(timed))


def files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_only_hours_with_new_rows_are_reported_again(spark, tmp_path):
    root, source = str(tmp_path / "out"), str(tmp_path / "feed")

    def deliver(*events):
        rows = [(None, f'{{"timestamp":"2026-05-01T{at}Z","id":"{user}","bytes":{size}}}'.encode(), "t", 0, 0, datetime.now(timezone.utc), 0) for at, user, size in events]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(f"{source}/device_messages")
        run_to_end(start_lake_ingest(feed.message_files(spark, source), f"{root}/device_lake", AVAILABLE_NOW))

    def report(quota):
        users = spark.createDataFrame([("u", "n", "e", quota)], USER_SCHEMA)
        return sorted(r["hour"] for r in lake_reports.report_changed_hours(spark, f"{root}/device_lake", users, root).collect())

    deliver(("10:05", "u", 9), ("11:05", "u", 9))
    assert report(5) == [10, 11] and report(5) == []
    before = files(f"{root}/historical") | files(f"{root}/bytes_hourly")
    deliver(("10:59", "u", 1), ("12:00", "unknown", 1))
    assert report(50) == [10, 12]
    after = files(f"{root}/historical") | files(f"{root}/bytes_hourly")
    assert {f for f in before if "hour=11" in f} == {f for f in before if after.get(f) == before[f]}
    # The quota was raised: hour 10 has lost its only breach, and hour 11 was not judged anew.
    assert [(r["timestamp"].hour, r["usage"]) for r in lake_reports.reported_breaches(spark, root).collect()] == [(11, 9)]
    totals = lake_reports.read_report(spark, root, "bytes_hourly", lake_reports.METRIC_SCHEMA).where(F.col("type") == "email_total_bytes")
    assert sorted((r["timestamp"].hour, r["value"]) for r in totals.collect()) == [(10, 10), (11, 9)]


def add_to_lake(spark, root, *events):
    rows = [(datetime(2026, 5, 1, hour, tzinfo=timezone.utc), user, "a", size, "app") for hour, user, size in events]
    lake = storage_jobs.lake_rows(spark.createDataFrame(rows, EVENT_SCHEMA))
    lake.write.partitionBy(*PARTITION_COLUMNS).mode("append").parquet(f"{root}/device_lake/data")


def report_lake(spark, root, quota):
    users = spark.createDataFrame([("u", "n", "e", quota)], USER_SCHEMA)
    return lake_reports.report_changed_hours(spark, f"{root}/device_lake", users, root)


def test_hours_without_results_have_no_files_in_the_result_tables(spark, tmp_path):
    root = str(tmp_path)
    add_to_lake(spark, root, (10, "u", 9), (11, "u", 1), *((hour, "unknown", 9) for hour in range(12, 24)))
    assert report_lake(spark, root, 5).count() == 14
    hours = {name: {os.path.basename(os.path.dirname(file)) for file in files(f"{root}/{name}")} for name in ("bytes_hourly", "user_quota_limit", "historical")}
    assert hours == {"bytes_hourly": {"hour=10", "hour=11"}, "user_quota_limit": {"hour=10"}, "historical": {f"hour={hour}" for hour in range(10, 24)}}


def test_a_repeated_run_replaces_what_a_stopped_one_wrote(spark, tmp_path, monkeypatch):
    root, write = str(tmp_path), lake_reports.write_partitioned

    def stop_at_archive(rows, path):
        if path.endswith("historical"):
            raise OSError("stopped")
        write(rows, path)

    add_to_lake(spark, root, (10, "u", 9))
    monkeypatch.setattr(lake_reports, "write_partitioned", stop_at_archive)
    with pytest.raises(OSError, match="stopped"):
        report_lake(spark, root, 5)
    assert lake_reports.reported_breaches(spark, root).count() == 1
    monkeypatch.undo()
    assert report_lake(spark, root, 50).count() == 1
    assert lake_reports.reported_breaches(spark, root).count() == 0


def test_many_small_hours_are_written_by_several_tasks(spark, tmp_path):
    hours = spark.range(200).selectExpr("id", "2026 AS year", "1 AS month", "CAST(id DIV 24 AS INT) AS day", "CAST(id % 24 AS INT) AS hour")
    write_partitioned(hours, str(tmp_path))
    written = [os.path.basename(file) for file in files(str(tmp_path))]
    assert len(written) == 200
    assert len({name.split("-")[1] for name in written}) > 1
