"""The quota forecast judged hour by hour, against a plain loop and against the forecast itself."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from netmeter.operators import forecast
from netmeter.plans import batch_reports
from netmeter.sources import tables

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def plain_backtest(events, days, min_chance=0.1):
    """Counts for each hour with events; ``events`` are hour, id, e-mail, quota and bytes."""
    usage, seen = defaultdict(int), defaultdict(set)
    for hour, user, email, quota, size in events:
        usage[hour, user, email, quota] += size or 0
        seen[hour].add(user)
    over = defaultdict(set)
    for (hour, user, _, quota), total in usage.items():
        if quota is not None and total > quota:
            over[hour].add(user)
    first = min((hour for hour, users in seen.items() if len(users) > 1), default=None)
    out = {}
    for hour in seen:
        start = hour if first is None else max(first, hour - 24 * days)
        past = [(h, user) for h in range(start, hour) for user in over[h]]
        hours, average = hour - start, len(past) / max(1, hour - start)
        busy = (sum((hour - h) % 24 == 0 for h, _ in past) + average) / (hours // 24 + 1) / average if past else 1
        number = defaultdict(int)
        for _, user in past:
            number[user] += 1
        warned = {u for u, n in number.items() if min(1, n / max(hours, 24) * busy * (2 if (hour - 1, u) in past else 1)) >= min_chance}
        out[hour] = (len(over[hour]), len(over[hour - 1]), len(over[hour - 1] & over[hour]), len(warned), len(warned & over[hour]))
    return out


@pytest.mark.parametrize("days", [1, 2, 14])
def test_backtest_equals_a_plain_loop(spark, days):
    random = np.random.default_rng(days)
    events = [(0, "early", "e", 5, 9)]
    for hour in range(2, 90):
        for user in range(8):
            if hour != 40 and random.random() < 0.5:
                events.append((hour, f"u{user}", "e", 10, int(random.integers(1, 8 + 2 * user))))
    events += [(30, "u1", "other", None, 99), (31, "u1", "other", 3, 4), (500, "u2", "e", 1, 2), (501, "u2", "e", 1, None)]
    rows = [(START + timedelta(hours=hour, minutes=7), *rest) for hour, *rest in events] + [(None, "u1", "e", 1, 5)]
    found = forecast.forecast_backtest(spark.createDataFrame(rows, "timestamp timestamp, id string, email string, quota long, bytes long"), days)
    first = int(START.timestamp()) // 3600
    by_hour = {int(r[0].replace(tzinfo=timezone.utc).timestamp()) // 3600 - first: tuple(r)[1:] for r in found.collect()}
    shifted = plain_backtest([(hour + first, *rest) for hour, *rest in events], days)
    assert by_hour == {hour - first: counts for hour, counts in shifted.items()}


def test_forecast_is_better_than_repeating_the_last_hour(spark, medium):
    rows = batch_reports.quota_forecast_backtest(spark, medium).toPandas()
    total = rows.drop(columns="timestamp").sum()
    assert total["over_quota"] >= 1000 and total["hits"] > total["repeat_hits"]
    assert total["hits"] / total["warned"] > total["repeat_hits"] / total["repeat_warned"]
    # The back-test counts what the forecast itself warns of.
    enriched, users = batch_reports.enriched_lake(spark, medium), tables.read_users(spark, medium)
    for at in (150, 301):
        hour = rows.sort_values("timestamp").iloc[at]
        before = hour["timestamp"].to_pydatetime().replace(tzinfo=timezone.utc) - timedelta(hours=1)
        warned = forecast.next_hour_quota_forecast(enriched, users, before).where("predicted_over").select("id").distinct().count()
        assert warned == hour["warned"]


def test_no_events(spark):
    none = spark.createDataFrame([], "timestamp timestamp, id string, email string, quota long, bytes long")
    assert forecast.forecast_backtest(none).count() == 0
