"""The enrichment join: bag semantics and identical results on every join strategy."""

from __future__ import annotations

from collections import Counter

from netmeter.operators.enrich import enrich
from netmeter.plans import batch_reports
from netmeter.schemas import USER_SCHEMA
from netmeter.sources import tables

from .compare import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_strategies_agree(spark, odd):
    lake, users = tables.read_lake(spark, odd), tables.read_users(spark, odd)
    hot = [r["id"] for r in batch_reports.hot_user_ids(spark, odd).collect() if r["id"] is not None][:3]
    broadcast = enrich(lake, users)
    shuffled = enrich(lake, users, broadcast_limit=0)
    salted = enrich(lake, users, broadcast_limit=0, hot_ids=hot, salt_buckets=4)
    assert "BroadcastHashJoin" in _plan(broadcast)
    assert "BroadcastHashJoin" not in _plan(shuffled) and "BroadcastHashJoin" not in _plan(salted)
    expected = Counter(spark_rows(broadcast))
    assert Counter(spark_rows(shuffled)) == expected
    assert Counter(spark_rows(salted)) == expected


def test_repeated_user_rows_multiply_and_unknown_ids_vanish(spark):
    # Made-up users and events for the test: u1 is listed twice, ghost not at all.
    users = spark.createDataFrame(
        [("u1", "one", "one@example.com", 100), ("u1", "one", "one@example.com", 100), ("u2", "two", None, None)],
        USER_SCHEMA,
    )
    events = spark.createDataFrame(
        [("u1", 5), ("u2", 7), ("ghost", 9), (None, 11)], "id string, bytes bigint"
    )
    got = Counter((r["id"], r["bytes"]) for r in enrich(events, users, ("email",)).collect())
    assert got == Counter({("u1", 5): 2, ("u2", 7): 1})
