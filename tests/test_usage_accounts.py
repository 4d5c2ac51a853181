"""Running accounts from two streams, against the whole feeds read at once.  Users and events are made up for the test."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from netmeter.functions.time import hour_start
from netmeter.operators.feed import decode_events
from netmeter.operators.user_history import quota_breaches_as_of, user_history
from netmeter.schemas import MESSAGE_SCHEMA, USER_FEED_SCHEMA, USER_SCHEMA
from netmeter.sources import feed, tables
from netmeter.streaming import usage_accounts
from netmeter.streaming.queries import AVAILABLE_NOW, run_to_end

from .compare import spark_rows


def plain_accounts(spark, folder):
    """Every event joined to every version in force, one by one."""
    events = decode_events(tables.read_messages(spark, folder)).withColumn("hour", hour_start("timestamp"))
    history = user_history(tables.read_users(spark, folder), tables.read_user_feed(spark, folder))
    in_force = "(valid_from IS NULL OR valid_from <= hour) AND (valid_to IS NULL OR valid_to > hour)"
    usage = events.join(history, "id").where(in_force).groupBy(F.col("hour").alias("timestamp"), "id", "email", "quota").agg(F.sum("bytes").alias("usage"))
    return usage.withColumn("over_quota", F.expr("usage IS NOT NULL AND quota IS NOT NULL AND usage > quota"))


@pytest.mark.parametrize("name", ["odd", "small"])
def test_accounts_of_the_stored_feeds(spark, request, name):
    folder = request.getfixturevalue(name)
    found = usage_accounts.live_usage_accounts(spark, folder).persist()
    rows = Counter(spark_rows(found))
    assert rows and rows == Counter(spark_rows(plain_accounts(spark, folder)))
    breaches = quota_breaches_as_of(decode_events(tables.read_messages(spark, folder)), user_history(tables.read_users(spark, folder), tables.read_user_feed(spark, folder)))
    assert Counter(spark_rows(found.where("over_quota").select(*breaches.columns))) == Counter(spark_rows(breaches))


def at(hour, minute=0):
    return datetime(2026, 5, 1, hour, minute, tzinfo=timezone.utc)


class Feeds:
    """Both feeds as folders that grow, and the accounts that follow them."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.root = spark, folder, f"{folder}/accounts-root"
        self.use()
        self.send()

    def use(self, *events):
        rows = [(None, json.dumps({"timestamp": int(when.timestamp()), "id": user, "bytes": size}).encode(), "t", 0, 0, when, 0) for when, user, size in events]
        self.spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(f"{self.folder}/device_messages")

    def send(self, *records):
        rows = [(user, "n", f"{user}@x", quota, when) for when, user, quota in records]
        self.spark.createDataFrame(rows, USER_FEED_SCHEMA).write.mode("append").parquet(f"{self.folder}/user_feed")

    def run(self):
        events = decode_events(feed.message_files(self.spark, self.folder))
        records = feed.message_files(self.spark, self.folder, "user_feed", schema=USER_FEED_SCHEMA)
        users = self.spark.createDataFrame([("a", "n", "a@x", 10)], USER_SCHEMA)
        run_to_end(usage_accounts.start_usage_accounts(events, records, users, self.root, AVAILABLE_NOW))
        rows = usage_accounts.read_accounts(self.spark, self.root).collect()
        return sorted((r["timestamp"].hour, r["id"], r["quota"], r["usage"], r["over_quota"]) for r in rows)


def test_late_events_and_records_correct_the_accounts(spark, tmp_path):
    feeds = Feeds(spark, str(tmp_path))
    feeds.use((at(9, 5), "a", 8), (at(10, 5), "a", 8), (at(10, 6), "b", 1))
    assert feeds.run() == [(9, "a", 10, 8, False), (10, "a", 10, 8, False)]
    feeds.use((at(9, 59), "a", 8))
    assert feeds.run() == [(9, "a", 10, 16, True), (10, "a", 10, 8, False)]
    # Sent at half past nine: hour 9 keeps its quota, and b becomes known.
    feeds.send((at(9, 30), "a", 5), (at(10), "b", 0))
    corrected = [(9, "a", 10, 16, True), (10, "a", 5, 8, True), (10, "b", 0, 1, True)]
    assert feeds.run() == corrected
    assert feeds.run() == corrected


def test_either_feed_may_run_ahead(spark, tmp_path):
    feeds = Feeds(spark, str(tmp_path))
    feeds.send((at(9, 30), "a", 5), (at(8), "a", 7))
    assert feeds.run() == []
    feeds.use((at(9, 5), "a", 6), (at(10, 5), "a", 6))
    assert feeds.run() == [(9, "a", 7, 6, False), (10, "a", 5, 6, True)]


def test_a_batch_that_fails_part_way_is_repeated_once(spark, tmp_path, monkeypatch):
    feeds = Feeds(spark, str(tmp_path))
    feeds.use((at(9, 5), "a", 8))
    feeds.run()
    feeds.use((at(9, 6), "a", 1))
    with monkeypatch.context() as broken:
        broken.setattr(usage_accounts, "changed_accounts", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            feeds.run()
    assert feeds.run() == [(9, "a", 10, 9, False)]
