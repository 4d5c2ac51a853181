"""Invariants across reports, and properties of the physical plans."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from netmeter.plans import batch_reports
from netmeter.streaming import reports as stream_reports


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_hourly_totals_balance_wherever_bytes_exist(spark, request, scale):
    folder = request.getfixturevalue(scale)
    df = batch_reports.hourly_totals_reconciliation(spark, folder)
    unbalanced = df.where(F.col("antenna_total").isNotNull() & ~F.col("balanced"))
    assert df.count() > 0 and unbalanced.count() == 0


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_five_minute_totals_roll_up_to_hours(spark, request, scale):
    folder = request.getfixturevalue(scale)
    df = batch_reports.five_minute_rollup_check(spark, folder)
    assert df.count() > 0 and df.where(~F.col("equal")).count() == 0


def test_stream_never_counts_more_than_batch(spark, medium):
    df = stream_reports.stream_batch_reconciliation(spark, medium)
    assert df.where(F.col("difference") < 0).count() == 0
    assert df.where(F.col("difference") > 0).count() > 0


def _reports():
    members = inspect.getmembers(batch_reports, inspect.isfunction)
    return [name for name, fn in members if fn.__module__ == batch_reports.__name__ and name != "enriched_lake"]


@pytest.mark.parametrize("name", _reports())
def test_plans_stay_in_the_jvm_and_prune_columns(spark, medium, name):
    df = getattr(batch_reports, name)(spark, medium)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_step in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_step not in plan
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    assert "ReadSchema" in plan
