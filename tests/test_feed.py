"""Feed decoding and the streaming rule against plain-Python models."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from netmeter.operators import feed
from netmeter.operators.metrics import ANTENNA, APP, USER
from netmeter.sources import tables
from netmeter.streaming import replay

from netmeter.streaming import lake_ingest
from .feed_model import decode, run_stream


def _messages(folder):
    return pq.read_table(tables.table_path(folder, "device_messages")).to_pylist()


@pytest.mark.parametrize("scale", ["odd", "medium"])
def test_decode_matches_python_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    decoded = feed.decode_messages(tables.read_messages(spark, folder))
    got = Counter(
        tuple(r)
        for r in decoded.select(
            "partition", "offset", F.unix_micros("timestamp"), "id", "antenna_id", "bytes", "app"
        ).collect()
    )
    expected = Counter((m["partition"], m["offset"], *decode(m["value"])) for m in _messages(folder))
    assert got == expected


# Payloads made up for the test, one per decoding rule.
PAYLOADS = [
    (b'{"timestamp":1704103200,"id":"u1","bytes":10}', (1704103200 * 10**6, "u1", None, 10, None)),
    (b'{"timestamp":"2024-01-01T12:00:00+02:00","id":"u1","bytes":10}', (1704103200 * 10**6, "u1", None, 10, None)),
    (b'{"timestamp":"1704103200","id":"u1","bytes":10}', (None, "u1", None, 10, None)),
    (b'{"timestamp":1704103200.5,"id":"u1","bytes":10}', (None, "u1", None, 10, None)),
    (b'{"timestamp":1704103200,"id":"u1","bytes":"10"}', (1704103200 * 10**6, "u1", None, None, None)),
    (b'{"timestamp":1704103200,"id":7,"bytes":1.5,"x":1}', (1704103200 * 10**6, "7", None, None, None)),
    (b'{"timestamp":1704103200,"ID":"u1"}', (1704103200 * 10**6, None, None, None, None)),
    (b'{"app":"m\\u00fasica+","id":"u2"}', (None, "u2", None, None, "música+")),
    (b"not json", (None,) * 5),
    (b'[{"id":"u1"}]', (None,) * 5),
    (b"", (None,) * 5),
    (b'{"timestamp": 1704103200, "id": "u1"', (None,) * 5),
    (None, (None,) * 5),
]


def test_decode_rules(spark):
    rows = [(b"k", v, "t", 0, i, None, 0) for i, (v, _) in enumerate(PAYLOADS)]
    from netmeter.schemas import MESSAGE_SCHEMA

    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {
        r["offset"]: (r["ts"], r["id"], r["antenna_id"], r["bytes"], r["app"])
        for r in feed.decode_messages(df)
        .select("offset", F.unix_micros("timestamp").alias("ts"), "id", "antenna_id", "bytes", "app")
        .collect()
    }
    for i, (payload, expected) in enumerate(PAYLOADS):
        assert got[i] == expected, payload
        assert decode(payload) == expected, payload


def test_epoch_milliseconds_land_far_ahead(spark):
    from netmeter.schemas import MESSAGE_SCHEMA

    df = spark.createDataFrame([(None, b'{"timestamp":1704103200000,"id":"u1"}', "t", 0, 0, None, 0)], MESSAGE_SCHEMA)
    year = feed.decode_messages(df).select(F.year("timestamp")).first()[0]
    assert year > 50000


@pytest.mark.parametrize("scale", ["odd", "medium"])
@pytest.mark.parametrize("metric,key", [(ANTENNA, "antenna_id"), (USER, "id"), (APP, "app")])
def test_stream_replay_matches_minute_by_minute_model(spark, request, scale, metric, key):
    folder = request.getfixturevalue(scale)
    users = tables.read_users(spark, folder)
    counts = Counter(r["id"] for r in users.select("id").collect() if r["id"] is not None)
    # Broker times are whole microseconds; read them exactly from the table.
    exact = (
        tables.read_messages(spark, folder)
        .select(F.unix_micros("timestamp").alias("t"), "partition", "offset")
        .collect()
    )
    by_pos = {(r["partition"], r["offset"]): r["t"] for r in exact}
    msgs = [(by_pos[(m["partition"], m["offset"])], m["value"]) for m in _messages(folder)]
    expected, _ = run_stream(msgs, counts, key=key)
    got = replay.stream_metrics(tables.read_messages(spark, folder), users, (metric,))
    rows = Counter((r[0], r[1], r[2]) for r in got.select(F.unix_micros("timestamp"), "id", "value").collect())
    assert rows == Counter(expected)


def test_a_single_file_in_a_store_that_only_spark_reads(spark, odd):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.store.link./in", f"file://{odd}")
    assert lake_ingest.lake_ingest(spark, "viewfs://store/in").count() == tables.read_messages(spark, odd).count()
