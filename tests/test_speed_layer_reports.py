"""The speed layer streamed over a whole stored feed, against the watermark rule evaluated in batch."""

from __future__ import annotations

import shutil
from collections import Counter

import pytest

from netmeter.operators.metrics import ANTENNA, APP, USER
from netmeter.plans import hourly_job
from netmeter.sources import tables
from netmeter.streaming import replay, reports


def bag(df, columns=None):
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def test_job_writes_metrics_and_lake_and_restarts(spark, small, tmp_path):
    root = str(tmp_path)
    table = reports.speed_layer_job(spark, small, root)
    messages, users = tables.read_messages(spark, small), tables.read_users(spark, small)
    expected = bag(replay.stream_metrics(messages, users), table.columns)
    assert bag(table) == expected
    assert tables.read_lake(spark, root).count() == messages.count()
    assert bag(reports.speed_layer_job(spark, small, root)) == expected


def test_hourly_job_reads_the_lake_that_the_stream_wrote(spark, small, tmp_path):
    reports.speed_layer_job(spark, small, str(tmp_path))
    shutil.copyfile(tables.table_path(small, "user_metadata"), tmp_path / "user_metadata.parquet")
    hour = "2026-09-15T10:00:00Z"
    assert hourly_job.hourly_batch_job(spark, str(tmp_path), hour, str(tmp_path / "out")).count() > 0


@pytest.mark.parametrize(
    "report, metric",
    [(reports.stream_bytes_by_antenna, ANTENNA), (reports.stream_bytes_by_user, USER), (reports.stream_bytes_by_app, APP)],
)
def test_single_metric(spark, small, report, metric):
    table = report(spark, small)
    expected = replay.stream_metrics(tables.read_messages(spark, small), tables.read_users(spark, small), (metric,))
    assert bag(table) == bag(expected, table.columns)


def test_backfill_rerun_leaves_no_row_that_no_longer_holds(spark, small, tmp_path):
    lake, users = tables.read_lake(spark, small), tables.read_users(spark, small)
    hourly_job.backfill(lake, users, str(tmp_path))
    assert hourly_job.read_backfill(spark, str(tmp_path))[1].count() > 0
    raised = users.selectExpr("id", "name", "email", "quota * 1000000 AS quota")
    hourly_job.backfill(lake, raised, str(tmp_path))
    assert hourly_job.read_backfill(spark, str(tmp_path))[1].count() == 0
