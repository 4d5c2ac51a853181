"""Totals without redelivered messages, against the same totals of a feed from which the repeats were taken out."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from netmeter.operators import enrich as enriching
from netmeter.operators.enrich import enrich
from netmeter.operators.feed import decode_messages
from netmeter.schemas import MESSAGE_SCHEMA, USER_SCHEMA
from netmeter.sources import tables
from netmeter.streaming import replay, reports, speed_layer
from netmeter.streaming.queries import AVAILABLE_NOW, run_to_end

from .compare import spark_rows


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_totals_of_the_stored_feed(spark, request, scale):
    folder = request.getfixturevalue(scale)
    arrival = Window.partitionBy("key", "value").orderBy("timestamp", "partition", "offset")
    first = tables.read_messages(spark, folder).withColumn("copy", F.row_number().over(arrival)).where("copy = 1").drop("copy")
    expected = replay.stream_metrics(first, tables.read_users(spark, folder))
    assert Counter(spark_rows(reports.speed_layer_deduplicated(spark, folder))) == Counter(spark_rows(expected))


def test_totals_with_users_too_many_to_broadcast(spark, odd, monkeypatch):
    expected = Counter(spark_rows(reports.speed_layer_deduplicated(spark, odd)))
    joins = []

    def watched(events, dimension, hot_ids, salt_buckets, tasks=None):
        joins.append((events.isStreaming, bool(hot_ids), bool(tasks)))
        return salted_join(events, dimension, hot_ids, salt_buckets, tasks)

    salted_join = enriching.salted_join
    monkeypatch.setattr(enriching, "salted_join", watched)
    monkeypatch.setattr(enriching, "broadcast_threshold", lambda df: 0)
    monkeypatch.setattr(enriching.join_spread, "__defaults__", (40,))
    assert Counter(spark_rows(reports.speed_layer_deduplicated(spark, odd))) == expected
    assert joins.count((True, True, True)) == 2


def test_messages_are_recognised_after_a_restart(spark, tmp_path):
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(source)
    users = spark.createDataFrame([("u", "n", "e", 1), ("u", "n", "f", 1)], USER_SCHEMA)
    start = datetime(2026, 5, 1, 10, tzinfo=timezone.utc)
    # Minutes of made-up events; some are sent again in later batches, one after its window has closed.
    for sent in ([1, 2], [2, 3, 2], [1, 9], [1, 12], [2, 30], [40]):
        rows = [(None, f'{{"timestamp":{int((start + timedelta(minutes=m)).timestamp())},"id":"u","bytes":{m}}}'.encode(), "t", 0, 0, start, 0) for m in sent]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        events = decode_messages(spark.readStream.schema(MESSAGE_SCHEMA).parquet(source), keep=("key", "value"))
        once = enrich(speed_layer.first_copies(events).drop("key", "value", "topic", "partition", "offset"), users, ())
        totals = speed_layer.windowed_totals(once, delay=None)
        run_to_end(speed_layer.start_table_writer(totals, f"{out}/bytes", f"{out}/checkpoint", AVAILABLE_NOW))
    found = spark.read.parquet(f"{out}/bytes").where("type = 'user_bytes_total'")
    assert sorted((r["timestamp"].minute, r["value"]) for r in found.collect()) == [(0, 12), (5, 18), (10, 24), (30, 60)]
