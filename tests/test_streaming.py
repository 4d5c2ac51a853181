"""Structured Streaming jobs run as live streams, checked against the batch replay."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from netmeter.operators.metrics import FIVE_MINUTE_METRICS
from netmeter.schemas import MESSAGE_SCHEMA, USER_SCHEMA
from netmeter.sources import tables
from netmeter.streaming import lake_ingest, replay, speed_layer

from .compare import spark_rows

ARROW_MESSAGES = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)


def at(h, m, s=0):
    return datetime(2024, 1, 1, h, m, s, tzinfo=timezone.utc)


def payload(when, user, nbytes, antenna="n1", app="chat"):
    return ('{"timestamp":%d,"id":"%s","antenna_id":"%s","bytes":%d,"app":"%s"}' % (
        int(when.timestamp()), user, antenna, nbytes, app)).encode()


# A made-up feed in six broker minutes: only u1 is a known user; step 5 is late.
LATE_DATA_STEPS = [
    [(at(10, 0), "u1", 10), (at(10, 4, 59), "u1", 20)],
    [(at(10, 5, 59), "u1", 1), (at(11, 0), "ghost", 9)],
    [(at(10, 1), "u1", 100)],
    [(at(10, 6), "u1", 2)],
    [(at(10, 2), "u1", 1000)],
    [(at(10, 11), "u1", 4)],
]


def step_tables(steps, extra=()):
    out, offset = [], 0
    for i, step in enumerate(steps):
        rows = []
        for when, user, nbytes in step:
            rows.append((None, payload(when, user, nbytes), "t", 0, offset, at(12, i), 0))
            offset += 1
        for value in extra if i == 0 else ():
            rows.append((None, value, "t", 0, offset, at(12, i), 0))
            offset += 1
        out.append(pa.Table.from_pylist([dict(zip(ARROW_MESSAGES.names, r)) for r in rows], schema=ARROW_MESSAGES))
    return out


def run_live(spark, step_files, users, root, **extras):
    """Feed one file per broker minute into a running speed layer, as a live feed would arrive."""
    src = os.path.join(root, "incoming")
    os.makedirs(src)
    messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
    queries = speed_layer.start_speed_layer(
        spark,
        messages,
        users,
        os.path.join(root, "lake"),
        os.path.join(root, "metrics"),
        os.path.join(root, "ckpt"),
        **extras,
    )
    try:
        for i, table in enumerate(step_files):
            pq.write_table(table, os.path.join(src, f"minute-{i:05d}.parquet"))
            for q in queries:
                q.processAllAvailable()
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    return spark.read.parquet(os.path.join(root, "metrics"))


def test_live_stream_drops_late_rows_like_the_replay(spark):
    root = tempfile.mkdtemp(prefix="netmeter-test-", dir="/tmp")
    # A made-up user for the made-up feed.
    users = spark.createDataFrame([("u1", "one", "one@example.com", 100)], USER_SCHEMA)
    # One made-up undecodable payload joins the first minute.
    steps = step_tables(LATE_DATA_STEPS, extra=[b"not json"])
    live = run_live(spark, steps, users, root)
    by_type = {(r["type"], r["timestamp"].hour, r["timestamp"].minute): r["value"] for r in live.collect()}
    assert by_type[("user_bytes_total", 10, 0)] == 130
    assert by_type[("user_bytes_total", 10, 5)] == 3
    assert len(by_type) == 6
    dump = spark.createDataFrame(pa.concat_tables(steps).to_pylist(), MESSAGE_SCHEMA)
    replayed = replay.stream_metrics(dump, users, FIVE_MINUTE_METRICS)
    assert Counter(spark_rows(replayed)) == Counter(spark_rows(live.select("timestamp", "id", "value", "type")))
    late = replay.stream_late_events(dump, users).collect()
    assert [r["offset"] for r in late] == [7]
    lake = lake_ingest.read_lake_root(spark, os.path.join(root, "lake"))
    assert lake.count() == 9 and lake.where(F.col("year").isNull()).count() == 1


def test_live_stream_matches_replay_on_real_feed_minutes(spark, small):
    """The first hours of the smallest feed, one broker minute per micro-batch."""
    root = tempfile.mkdtemp(prefix="netmeter-test-", dir="/tmp")
    feed = pq.read_table(tables.table_path(small, "device_messages")).cast(ARROW_MESSAGES)
    rows = sorted(feed.to_pylist(), key=lambda r: r["timestamp"])
    first = rows[0]["timestamp"]
    rows = [r for r in rows if (r["timestamp"] - first).total_seconds() < 3 * 3600]
    minutes = {}
    for r in rows:
        minutes.setdefault(r["timestamp"].replace(second=0, microsecond=0), []).append(r)
    steps = [pa.Table.from_pylist(minutes[m], schema=ARROW_MESSAGES) for m in sorted(minutes)]
    users = tables.read_users(spark, small)
    live = run_live(spark, steps, users, root)
    dump = spark.createDataFrame(pa.concat_tables(steps).to_pylist(), MESSAGE_SCHEMA)
    replayed = replay.stream_metrics(dump, users, FIVE_MINUTE_METRICS)
    assert Counter(spark_rows(replayed)) == Counter(spark_rows(live.select("timestamp", "id", "value", "type")))


def test_lake_ingest_restart_writes_each_message_once(spark, odd):
    root = tempfile.mkdtemp(prefix="netmeter-test-", dir="/tmp")
    src = os.path.join(root, "incoming")
    os.makedirs(src)
    feed = pq.read_table(tables.table_path(odd, "device_messages")).cast(ARROW_MESSAGES)
    half = feed.num_rows // 2
    pq.write_table(feed.slice(0, half), os.path.join(src, "part-0.parquet"))
    lake_root = os.path.join(root, "lake")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
    q = lake_ingest.start_lake_ingest(stream, lake_root)
    q.processAllAvailable()
    q.stop()
    pq.write_table(feed.slice(half), os.path.join(src, "part-1.parquet"))
    q = lake_ingest.start_lake_ingest(spark.readStream.schema(MESSAGE_SCHEMA).parquet(src), lake_root)
    q.processAllAvailable()
    q.stop()
    lake = lake_ingest.read_lake_root(spark, lake_root)
    assert lake.count() == feed.num_rows
    expected = replay.decode_messages(tables.read_messages(spark, odd)).select("timestamp", "id", "antenna_id", "bytes", "app")
    assert Counter(spark_rows(lake.select("timestamp", "id", "antenna_id", "bytes", "app"))) == Counter(spark_rows(expected))


def test_live_quota_alerts_and_quarantine(spark):
    root = tempfile.mkdtemp(prefix="netmeter-test-", dir="/tmp")
    users = spark.createDataFrame([("u1", "one", "one@example.com", 100)], USER_SCHEMA)
    steps = LATE_DATA_STEPS + [[(at(11, 2), "u1", 5)]]
    # Made-up payloads: one undecodable, one missing three fields.
    tables_ = step_tables(steps, extra=[b"not json", b'{"timestamp":1704103200,"id":"u1"}'])
    run_live(
        spark,
        tables_,
        users,
        root,
        alerts_sink=os.path.join(root, "alerts"),
        quarantine_path=os.path.join(root, "quarantine"),
    )
    alerts = spark.read.parquet(os.path.join(root, "alerts"))
    dump = spark.createDataFrame(pa.concat_tables(tables_).to_pylist(), MESSAGE_SCHEMA)
    expected = replay.stream_quota_alerts(dump, users, replay.StreamRule(window="1 hour"))
    assert Counter(spark_rows(alerts.select("email", "usage", "quota", "timestamp"))) == Counter(spark_rows(expected))
    assert [(r["usage"], r["quota"]) for r in alerts.collect()] == [(1137, 100)]
    quarantine = spark.read.parquet(os.path.join(root, "quarantine")).collect()
    assert sorted(r["problem"] for r in quarantine) == ["incomplete", "unparseable"]


def test_future_tolerance_keeps_watermark_on_real_time(spark):
    root = tempfile.mkdtemp(prefix="netmeter-test-", dir="/tmp")
    users = spark.createDataFrame([("u1", "one", "one@example.com", 100)], USER_SCHEMA)
    # A made-up event stamped in epoch milliseconds, read as a far-future second.
    far = [b'{"timestamp":1704103200000,"id":"u1","antenna_id":"n1","bytes":1,"app":"chat"}']
    tables_ = step_tables(LATE_DATA_STEPS, extra=far)
    live = run_live(spark, tables_, users, root, future_tolerance="1 hour")
    by_type = {(r["type"], r["timestamp"].hour, r["timestamp"].minute): r["value"] for r in live.collect()}
    assert by_type[("user_bytes_total", 10, 0)] == 130


def test_speed_layer_restart_keeps_open_windows(spark):
    root = tempfile.mkdtemp(prefix="netmeter-test-", dir="/tmp")
    # A made-up user for the made-up feed.
    users = spark.createDataFrame([("u1", "one", "one@example.com", 100)], USER_SCHEMA)
    steps = step_tables(LATE_DATA_STEPS)
    src = os.path.join(root, "incoming")
    os.makedirs(src)
    paths = [os.path.join(root, p) for p in ("lake", "metrics", "ckpt")]

    def start():
        messages = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
        return speed_layer.start_speed_layer(spark, messages, users, *paths)

    queries = start()
    for i, table in enumerate(steps):
        if i == 3:
            for q in queries:
                q.stop()
            queries = start()
        pq.write_table(table, os.path.join(src, f"minute-{i:05d}.parquet"))
        for q in queries:
            q.processAllAvailable()
    for q in queries:
        q.processAllAvailable()
        q.stop()
    metrics = spark.read.parquet(paths[1]).where("type = 'user_bytes_total'")
    assert sorted((r["timestamp"].minute, r["value"]) for r in metrics.collect()) == [(0, 130), (5, 3)]
    lake = lake_ingest.read_lake_root(spark, paths[0])
    assert lake.count() == sum(t.num_rows for t in steps)
