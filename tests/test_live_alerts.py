"""Alerts within the running hour, against a plain loop over the feed."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from netmeter.operators.enrich import enrich
from netmeter.operators.feed import decode_messages
from netmeter.schemas import MESSAGE_SCHEMA, USER_SCHEMA
from netmeter.sources import tables
from netmeter.streaming import live_alerts, reports
from netmeter.streaming.queries import AVAILABLE_NOW, run_to_end

from .compare import spark_rows
from .feed_model import MINUTE_US, decode

HOUR_US = 60 * MINUTE_US


def plain_alerts(messages, users):
    """Walk the feed one broker minute at a time; ``messages`` are broker time and payload, ``users`` id, e-mail and quota."""
    watermark, latest, total, alerts = 0, 0, defaultdict(int), {}
    batches, known = defaultdict(list), defaultdict(list)
    for user, email, quota in users:
        known[user].append((email, quota))
    for at, payload in messages:
        batches[at - at % MINUTE_US].append((at, *decode(payload)))
    for minute in sorted(batches):
        moments = defaultdict(list)
        for at, when, user, _, size, _ in batches[minute]:
            if when is not None and user is not None and known[user]:
                latest = max(latest, when)
                if when - when % HOUR_US + HOUR_US > watermark:
                    moments[at] += [((when - when % HOUR_US, user, email, quota), size or 0) for email, quota in known[user]]
        for at in sorted(moments):
            for account, size in moments[at]:
                total[account] += size
            for account, _ in moments[at]:
                if account[3] is not None and total[account] > account[3] and account not in alerts:
                    alerts[account] = (at, total[account])
        watermark = max(watermark, latest - MINUTE_US)
    return [(*account, *alert) for account, alert in alerts.items()]


def in_order(rows):
    return sorted(rows, key=lambda row: tuple((value is not None, value) for value in row))


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_alerts_of_the_stored_feed(spark, request, scale):
    folder = request.getfixturevalue(scale)
    messages = tables.read_messages(spark, folder).select(F.unix_micros("timestamp"), "value")
    users = tables.read_users(spark, folder).select("id", "email", "quota").collect()
    found = live_alerts.live_quota_alerts(spark, folder)
    expected = plain_alerts([(at, value) for at, value in messages.collect()], [tuple(u) for u in users])
    assert in_order(spark_rows(found)) == in_order(expected) and expected
    closed = reports.stream_users_over_quota(spark, folder).select("timestamp", "email", "quota")
    assert closed.exceptAll(found.select("timestamp", "email", "quota")).count() == 0


def test_alerts_appear_at_once_and_survive_restarts(spark, tmp_path):
    random = np.random.default_rng(3)
    start = datetime(2026, 5, 1, 10, tzinfo=timezone.utc)
    users = spark.createDataFrame([("u1", "x", None, 60), ("u2", "y", "e", 90), ("u2", "y", "f", 200), ("u3", "z", "e", None)], USER_SCHEMA)
    source, root = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(source)
    feed = []
    for minute in range(0, 150, 10):  # made-up usage, with a few late and a few negative readings
        rows = []
        for _ in range(12):
            at = start + timedelta(minutes=minute, seconds=int(random.integers(60)))
            when = at - timedelta(minutes=int(random.choice([0, 1, 45, 100])))
            event = {"timestamp": int(when.timestamp()), "id": f"u{random.integers(1, 4)}", "bytes": int(random.integers(-5, 20))}
            rows.append((None, json.dumps(event).encode(), "t", 0, len(feed) + len(rows), at, 0))
        feed += rows
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        # Every batch is a run of its own, so each one resumes from what the last one left.
        events = enrich(decode_messages(spark.readStream.schema(MESSAGE_SCHEMA).parquet(source), keep=("timestamp",)), users, ("email", "quota"))
        run_to_end(live_alerts.start_live_alerts(events, root, AVAILABLE_NOW))
        known = [("u1", None, 60), ("u2", "e", 90), ("u2", "f", 200), ("u3", "e", None)]
        expected = plain_alerts([(int(row[5].timestamp()) * 1_000_000, row[1]) for row in feed], known)
        assert in_order(spark_rows(live_alerts.read_alerts(spark, root))) == in_order(expected)
    assert len(expected) >= 4
