"""Hand-computed hourly metrics on a tiny made-up hour: window edges, nulls, shared e-mails, quotas."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from netmeter.operators.enrich import enrich
from netmeter.operators.metrics import ANTENNA, APP, EMAIL, HOURLY_METRICS, combined_bytes, users_over_quota, windowed_bytes
from netmeter.schemas import EVENT_SCHEMA, USER_SCHEMA


def at(h, m, s=0):
    return datetime(2024, 1, 1, h, m, s, tzinfo=timezone.utc)


# Made-up users and events for the test.
USERS = [
    ("u1", "one", "one@example.com", 100),
    ("u2", "two", "shared@example.com", 50),
    ("u3", "three", "shared@example.com", None),
]
EVENTS = [
    (at(10, 0), "u1", "n1", 60, "chat"),  # window start is inclusive
    (at(10, 59, 59), "u1", "n2", 40, "video"),  # u1 lands exactly on the quota
    (at(11, 0), "u1", "n1", 101, "chat"),  # window end is exclusive
    (at(10, 10), "u2", "n1", 51, "chat"),  # over quota
    (at(10, 20), "u3", "n1", 500, "video"),  # shared e-mail, null quota
    (at(10, 30), "ghost", "n1", 999, "chat"),  # unknown user
    (None, "u1", "n1", 7, "chat"),  # null timestamp
    (at(10, 40), "u2", None, 5, "chat"),  # null key
    (at(10, 50), "u1", "n3", None, "maps"),  # null bytes
]


@pytest.fixture(scope="module")
def enriched(spark):
    users = spark.createDataFrame(USERS, USER_SCHEMA)
    events = spark.createDataFrame(EVENTS, EVENT_SCHEMA)
    return enrich(events, users, ("email", "quota"))


def rows(df):
    return sorted(
        ((r["timestamp"].hour, r["id"], r["value"]) for r in df.collect()), key=lambda t: (t[0], str(t[1]), str(t[2]))
    )


def test_antenna(enriched):
    assert rows(windowed_bytes(enriched, ANTENNA)) == sorted(
        [(10, "n1", 611), (10, "n2", 40), (10, "n3", None), (10, None, 5), (11, "n1", 101)],
        key=lambda t: (t[0], str(t[1]), str(t[2])),
    )


def test_email_keeps_accounts_apart(enriched):
    assert rows(windowed_bytes(enriched, EMAIL)) == sorted(
        [(10, "one@example.com", 100), (10, "shared@example.com", 56), (10, "shared@example.com", 500), (11, "one@example.com", 101)],
        key=lambda t: (t[0], str(t[1]), str(t[2])),
    )


def test_app(enriched):
    assert rows(windowed_bytes(enriched, APP)) == sorted(
        [(10, "chat", 116), (10, "video", 540), (10, "maps", None), (11, "chat", 101)],
        key=lambda t: (t[0], str(t[1]), str(t[2])),
    )


def test_combined_equals_separate(enriched):
    combined = combined_bytes(enriched, HOURLY_METRICS)
    assert sorted(map(str, ((r["type"], r["timestamp"].hour, r["id"], r["value"]) for r in combined.collect()))) == sorted(
        map(str, ((m.label, *t) for m in HOURLY_METRICS for t in rows(windowed_bytes(enriched, m))))
    )


def test_over_quota_is_strict_and_ignores_null_quota(enriched):
    got = sorted((r["email"], r["usage"], r["quota"], r["timestamp"].hour) for r in users_over_quota(enriched).collect())
    assert got == [("one@example.com", 101, 100, 11), ("shared@example.com", 56, 50, 10)]
