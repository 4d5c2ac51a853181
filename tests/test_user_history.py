"""Versions of user records and quotas of their time, worked out by hand.  Users and events are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from netmeter.operators.sessions import usage_sessions
from netmeter.operators.user_history import quota_breaches_as_of, user_history
from netmeter.schemas import EVENT_SCHEMA, USER_FEED_SCHEMA, USER_SCHEMA
from netmeter.streaming.reports import serving_view


def at(hour, minute=0):
    return datetime(2024, 1, 1, hour, minute, tzinfo=timezone.utc)


USERS = [("a", "n", "a@x", 10), ("b", None, "b@x", 10), ("b", None, "b@x", 20), ("c", "n", None, 5), ("c", "n", None, 5), (None, "n", "z@x", 1)]
SENT = [
    ("a", "n", "a@x", 10, at(1)),  # says nothing new
    ("a", "n", "a@x", 30, at(2, 30)),
    ("a", "n", "a@x", 30, at(3)),  # sent again
    ("a", "n", "a@x", None, at(2, 30)),  # loses to the greater quota
    ("b", None, "b@x", 20, at(2)),  # replaces both rows
    ("c", "n", None, 5, at(2)),
    ("d", None, None, 1, at(4)),
    (None, "n", "y@x", 1, at(4)),
]


def history(spark):
    return user_history(spark.createDataFrame(USERS, USER_SCHEMA), spark.createDataFrame(SENT, USER_FEED_SCHEMA))


def test_versions(spark):
    found = [(r["id"], r["quota"], r["valid_from"] and r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour) for r in history(spark).collect()]
    assert sorted(found, key=str) == sorted(
        [
            ("a", 10, None, 2), ("a", 30, 2, None), ("b", 10, None, 2), ("b", 20, None, 2), ("b", 20, 2, None),
            ("c", 5, None, None), ("c", 5, None, None), (None, 1, None, None), ("d", 1, 4, None),
        ],
        key=str,
    )


def test_breaches_by_the_quota_at_the_start_of_the_hour(spark):
    events = [(at(h, 40), i, "n1", b, "chat") for h, i, b in [(2, "a", 6), (2, "a", 6), (3, "a", 12), (3, "a", None), (1, "c", 3), (4, "d", 9), (5, "d", 1), (5, None, 99)]]
    events += [(None, "a", "n1", 99, "chat"), (at(4), "d", "n1", None, "chat")]
    found = quota_breaches_as_of(spark.createDataFrame(events, EVENT_SCHEMA), history(spark)).collect()
    # The two equal rows of c count each event twice; d is known from the very start of hour 4.
    assert sorted((r["timestamp"].hour, r["usage"], r["quota"]) for r in found) == [(1, 6, 5), (2, 12, 10), (4, 9, 1)]


def test_sessions_end_after_a_longer_pause_only(spark):
    events = [(at(9, 50), "a", "n1", 1, "x"), (at(10, 20), "a", "n2", None, "x"), (at(10, 20), "a", "n2", 2, None), (at(10, 51), "a", "n1", None, "x"), (None, "a", "n1", 1, "x")]
    lake = spark.createDataFrame(events, EVENT_SCHEMA)
    found = usage_sessions(lake).orderBy("started_at").collect()
    assert [tuple(r)[3:] for r in found] == [(3, 3, 2, 1), (1, None, 1, 1)]
    assert usage_sessions(lake, timedelta(minutes=31)).count() == 1


def test_no_hour_mixes_layers(spark):
    schema = "timestamp timestamp, id string, value long, type string"
    batch = spark.createDataFrame([(at(1), "a", 5, "t")], schema)
    speed = spark.createDataFrame([(at(1, 5), "b", 1, "t"), (at(2), None, 1, "t"), (at(2, 55), None, None, "t"), (at(3), "a", None, "t")], schema)
    found = {(r["timestamp"].hour, r["id"], r["value"], r["layer"]) for r in serving_view(batch, speed).collect()}
    assert found == {(1, "a", 5, "batch"), (2, None, 1, "speed"), (3, "a", None, "speed")}
