"""The clean lake and its quarantine.  All messages are made up for the test."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from netmeter.plans.curated_lake import curate, curated_lake
from netmeter.schemas import MESSAGE_SCHEMA
from netmeter.sources import tables

EVENT = b'{"timestamp": "2024-01-01T10:00:00Z", "id": "a", "antenna_id": "n", "bytes": 0, "app": "x"}'


def test_repeats_and_incomplete_messages_are_quarantined(spark):
    sent = [(b"a", EVENT, 0, 1), (b"a", EVENT, 0, 0), (b"a", EVENT, 0, 0), (b"b", EVENT, 0, 2), (None, EVENT, 0, 3), (None, EVENT, 1, 1)]
    sent += [(b"a", b"{}", 0, 4), (b"a", b"{}", 0, 4), (b"a", None, 0, 5), (b"a", b'{"id": "a"}', 0, 6)]
    rows = [{"key": k, "value": v, "topic": "t", "partition": p, "offset": o} for k, v, p, o in sent]
    messages = spark.createDataFrame([tuple(row.get(f) for f in MESSAGE_SCHEMA.names) for row in rows], MESSAGE_SCHEMA)
    lake, rest = curate(messages)
    assert [(r["id"], r["hour"]) for r in lake.collect()] == [("a", 10)] * 3
    found = Counter((r["partition"], r["offset"], r["reason"]) for r in rest.collect())
    assert found == {(0, 1, "repeat"): 1, (0, 0, "repeat"): 1, (1, 1, "repeat"): 1, (0, 4, "unparseable"): 2, (0, 5, "unparseable"): 1, (0, 6, "incomplete"): 1}


def test_a_rerun_replaces_both_outputs(spark, odd, tmp_path):
    first = Counter(map(tuple, curated_lake(spark, odd, str(tmp_path)).collect()))
    assert Counter(map(tuple, curated_lake(spark, odd, str(tmp_path)).collect())) == first
    rows = tables.read_messages(spark, odd)
    assert sum(first.values()) <= rows.select(F.struct("key", "value")).distinct().count()
