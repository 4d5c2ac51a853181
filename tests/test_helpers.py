"""Small building blocks: hour parameter, size-checked broadcast, parallel parsing, command line."""

from __future__ import annotations

import tempfile

import pytest

from netmeter.__main__ import main
from netmeter.functions.time import LakeHour
from netmeter.operators.enrich import measured_size_bytes, sized_for_broadcast
from netmeter.operators.feed import decode_events
from netmeter.schemas import USER_SCHEMA
from netmeter.sources import tables


def test_hour_without_offset_is_refused():
    with pytest.raises(ValueError):
        LakeHour.parse("2026-09-05T20:00:00")


def test_broadcast_only_within_the_measured_limit(spark):
    # Made-up users for the test.
    users = spark.createDataFrame([("u1", "one", "one@example.com", 1), ("u2", None, None, None)], USER_SCHEMA)
    size = measured_size_bytes(users)
    assert size >= len("u1one@example.comoneu2")

    def plan(df):
        return df._jdf.queryExecution().logical().toString()

    assert "broadcast" in plan(sized_for_broadcast(users, size)).lower()
    assert "merge" in plan(sized_for_broadcast(users, size - 1)).lower()


def test_parsing_is_spread_on_request_only(spark, medium):
    messages = tables.read_messages(spark, medium)
    assert decode_events(messages).rdd.getNumPartitions() == messages.rdd.getNumPartitions()
    assert decode_events(messages, parse_tasks=5).rdd.getNumPartitions() == 5


def test_archive_and_compact_commands(spark, odd):
    out = tempfile.mkdtemp(prefix="netmeter-test-", dir="/tmp")
    main(["archive", "--warehouse", odd, "--out", f"{out}/historical", "--hour", "2026-09-03T10:00Z"])
    main(["compact", "--warehouse", odd, "--out", f"{out}/compacted"])
    assert spark.read.parquet(f"{out}/compacted").count() == tables.read_lake(spark, odd).count()


def test_backfill_command_with_salted_hot_ids(spark, odd):
    from pyspark.sql import functions as F

    out = tempfile.mkdtemp(prefix="netmeter-test-", dir="/tmp")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        main(["backfill", "--warehouse", odd, "--out", f"{out}/salted", "--salt-hot-ids", "3"])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    main(["backfill", "--warehouse", odd, "--out", f"{out}/plain"])
    from netmeter.plans.hourly_job import read_backfill

    salted, plain = read_backfill(spark, f"{out}/salted")[0], read_backfill(spark, f"{out}/plain")[0]
    assert salted.count() > 0
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    assert salted.where(F.col("value").isNotNull()).count() > 0
