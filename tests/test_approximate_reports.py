"""Approximate reports within their stated error, against exact brute-force values."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from netmeter.operators import feed, forecast, usage_reports
from netmeter.operators.enrich import enrich
from netmeter.plans import batch_reports
from netmeter.sources import tables


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_distinct_user_estimate_within_bounds(spark, request, scale):
    folder = request.getfixturevalue(scale)
    exact = batch_reports.distinct_users_per_antenna(spark, folder)
    approx = batch_reports.approx_distinct_users_per_antenna(spark, folder)
    joined = exact.join(approx, on=[exact.timestamp.eqNullSafe(approx.timestamp), exact.antenna_id.eqNullSafe(approx.antenna_id)], how="full")
    rows = joined.select("users", "users_estimate").toPandas()
    assert rows.notna().all().all(), "both reports must have exactly the same groups"
    err = (rows.users_estimate - rows.users).abs() / rows.users
    assert (err <= 0.25).all() and (err <= 0.10).mean() >= 0.99 and (rows.users_estimate >= 1).all()


def test_sketches_are_built_where_all_events_of_an_antenna_hour_are(spark, medium):
    """Sketches built before the events are brought together would fill each task with one for nearly every antenna-hour."""
    plan = batch_reports.approx_distinct_users_per_antenna(spark, medium)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("approx_count_distinct") < plan.index("REPARTITION_BY_NUM") and "approx_count_distinct" not in plan[plan.index("REPARTITION_BY_NUM") :]
    assert "ENSURE_REQUIREMENTS" not in plan[: plan.index("REPARTITION_BY_NUM")]


def _rank_ok(values, q, target_rank, tol):
    s = sorted(values)
    n = len(s)
    lo = sum(1 for v in s if v < q)
    hi = sum(1 for v in s if v <= q)
    return q in set(s) and lo - tol * n <= target_rank <= hi + tol * n


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_app_percentiles_are_within_one_percent_of_rank(spark, request, scale):
    folder = request.getfixturevalue(scale)
    enriched = enrich(tables.read_lake(spark, folder), tables.read_users(spark, folder), ())
    got = usage_reports.app_usage_quantiles(enriched).toPandas()
    raw = enriched.where(F.col("app").isNotNull() & F.col("bytes").isNotNull()).select("app", "bytes").toPandas()
    groups = {k: list(g.bytes) for k, g in raw.groupby("app")}
    assert set(got.app) == set(groups)
    for r in got.itertuples():
        values = groups[r.app]
        assert r.events == len(values)
        assert r.p50 <= r.p95 <= r.p99
        for q, p in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            assert _rank_ok(values, q, p * len(values), 0.01), (r.app, p)


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_delay_percentiles_are_within_a_tenth_of_a_percent(spark, request, scale):
    folder = request.getfixturevalue(scale)
    messages = tables.read_messages(spark, folder)
    got = feed.ingest_delay_quantiles(messages).toPandas()
    decoded = feed.decode_messages(messages, keep=("timestamp",)).where(F.col("timestamp").isNotNull())
    raw = decoded.select("partition", feed.delay_seconds().alias("delay")).toPandas()
    for r in got.itertuples():
        values = list(raw[raw.partition == r.partition].delay)
        assert r.messages == len(values)
        assert r.late_share == pytest.approx(sum(v > 60 for v in values) / len(values))
        for q, p in ((r.p50_delay_s, 0.5), (r.p99_delay_s, 0.99), (r.p999_delay_s, 0.999)):
            assert _rank_ok(values, q, p * len(values), 0.001), (r.partition, p)


def test_forecast_finds_more_breaches_than_the_last_hours_do(spark, medium):
    """Forecasts of one day's hours against what happened, and against flagging users by their mean usage of three hours."""
    users = tables.read_users(spark, medium)
    enriched = enrich(tables.read_lake(spark, medium), users, ("email", "quota")).where("timestamp < '2026-09-15'").checkpoint()
    usage = usage_reports.hourly_user_usage(enriched).where("quota is not null").toPandas()
    flags = hits = mean_flags = mean_hits = 0
    for hour in pd.date_range("2026-09-14 08:00", periods=12, freq="h"):
        found = forecast.next_hour_quota_forecast(enriched, users, (hour - pd.Timedelta(hours=1)).tz_localize("UTC").to_pydatetime())
        assert found.count() == users.where("id is not null and quota is not null").select("id", "email", "quota").distinct().count()
        now = usage[usage.timestamp == hour]
        over = set(now[now.usage > now["quota"]].id)
        flagged = {row.id for row in found.where("predicted_over").collect()}
        recent = usage[(usage.timestamp < hour) & (usage.timestamp >= hour - pd.Timedelta(hours=3))].groupby(["id", "quota"]).usage.sum().reset_index()
        by_mean = set(recent[recent.usage / 3 > recent["quota"]].id)
        flags, hits = flags + len(flagged), hits + len(flagged & over)
        mean_flags, mean_hits = mean_flags + len(by_mean), mean_hits + len(by_mean & over)
    print(f"{hits} hits in {flags} flags; by mean usage {mean_hits} in {mean_flags}")
    assert hits / flags > mean_hits / mean_flags
