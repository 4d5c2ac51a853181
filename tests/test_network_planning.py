"""Network planning reports beyond their SQL statements."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from netmeter.operators import network_planning
from netmeter.plans import batch_reports

DAY = datetime(2026, 9, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_estimated_users_are_near_the_exact_number(spark, request, scale):
    folder = request.getfixturevalue(scale)
    found = batch_reports.distinct_users_by_period(spark, folder)
    rows = batch_reports.enriched_lake(spark, folder, ()).where("timestamp IS NOT NULL")
    exact = {}
    for period in ("day", "week", "month"):
        start = F.unix_date(F.to_date(F.date_trunc(period, "timestamp"))).alias("start")
        exact |= {(period, r["start"], "antenna", r["antenna_id"]): r["n"] for r in rows.groupBy(start, "antenna_id").agg(F.countDistinct("id").alias("n")).collect()}
        exact |= {(period, r["start"], "network", None): r["n"] for r in rows.groupBy(start).agg(F.countDistinct("id").alias("n")).collect()}
    estimates = {tuple(r)[:4]: r["users_estimate"] for r in found.withColumn("start", F.unix_date("start")).collect()}
    assert estimates.keys() == exact.keys()
    errors = np.array([abs(estimates[key] - number) / number for key, number in exact.items()])
    assert errors.max() <= 0.15 and np.mean(errors <= 0.05) >= 0.99


def test_an_hour_summarised_again_replaces_its_summary(spark, small, tmp_path):
    summaries = str(tmp_path / "sketches")
    first = batch_reports.distinct_users_by_period(spark, small, summaries).toPandas()
    again = batch_reports.distinct_users_by_period(spark, small, summaries).toPandas()
    order = ["period", "start", "scope", "antenna_id"]
    assert first.sort_values(order, ignore_index=True).equals(again.sort_values(order, ignore_index=True))


def test_planted_outage_is_found_and_quiet_nights_are_not(spark):
    rows = [
        (DAY + timedelta(days=day, hours=hour, minutes=user), f"u{user}", antenna)
        for day in range(10) for hour in range(6, 23) for user in range(3) for antenna in ("a", "b")
        if not (antenna == "a" and day == 4 and 9 <= hour < 12)
    ]
    lake = spark.createDataFrame(rows, "timestamp timestamp, id string, antenna_id string")
    found = network_planning.antenna_outages(lake, DAY, DAY + timedelta(days=10)).collect()
    assert [(r["antenna_id"], r["started_at"].day, r["started_at"].hour, r["ended_at"].hour, r["expected_users"]) for r in found] == [("a", 5, 9, 12, 9.0)]


def test_users_who_stay_over_midnight_are_counted_on_both_days(spark):
    times = {"u1": (-5, 5), "u2": (-20, 3), "u3": (4, 6), "u4": (-50, -20)}
    rows = [(DAY + timedelta(days=1, minutes=m), user, "a") for user, stay in times.items() for m in stay]
    lake = spark.createDataFrame(rows, "timestamp timestamp, id string, antenna_id string")
    users = lake.select("id")
    found = network_planning.antenna_peak_users(lake, users).orderBy("day").collect()
    assert [(r["day"].day, r["peak_users"], r["peak_at"].hour, r["peak_at"].minute) for r in found] == [(1, 2, 23, 40), (2, 2, 0, 0)]


def test_stays_are_worked_out_once(spark):
    """Both passes over the arrivals and departures read them from storage, not from the events again."""
    lake = spark.createDataFrame([(datetime(2026, 9, 1, 10, tzinfo=timezone.utc), "a", "cell-1")], "timestamp timestamp, id string, antenna_id string")
    found = network_planning.antenna_peak_users(lake, lake.select("id"))
    assert "ExistingRDD" not in found._jdf.queryExecution().executedPlan().toString() and found.count() == 1
