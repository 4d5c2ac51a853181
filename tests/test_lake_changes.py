"""Archiving old hours and erasing users, against plain filters over the same rows.  Events are made up for the test."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from netmeter.operators.feed import decode_events
from netmeter.plans import lake_changes, storage_jobs
from netmeter.plans.lake_changes import HISTORICAL, LAKE, LakeStore
from netmeter.schemas import EVENT_SCHEMA, LAKE_COLUMNS
from netmeter.sinks.parquet import write_partitioned
from netmeter.sources import tables

from .compare import spark_rows


def bag(rows):
    return Counter(spark_rows(rows))


@pytest.mark.parametrize("first", ["2026-09-01T00:00Z", "2026-09-15T22:00+02:00", "2026-09-17T00:00Z"])
def test_every_message_is_in_lake_or_archive(spark, odd, first):
    found = lake_changes.lake_retention(spark, odd, runs=(first, "2026-09-17T00:00Z"))
    rows = storage_jobs.lake_rows(decode_events(tables.read_messages(spark, odd)))
    old = F.date_trunc("hour", "timestamp") <= F.lit(datetime(2026, 9, 16, 22, tzinfo=timezone.utc))
    expected = rows.withColumn("place", F.when(old, HISTORICAL).otherwise(LAKE))
    assert bag(found) == bag(expected)


@pytest.mark.parametrize("name", ["odd", "small"])
def test_only_the_chosen_users_go(spark, request, name):
    folder = request.getfixturevalue(name)
    ids = sorted({r["id"] for r in tables.read_users(spark, folder).select("id").collect() if r["id"] is not None})[:10]
    expected = Counter({row: n for row, n in bag(tables.read_lake(spark, folder)).items() if row[1] not in ids})
    assert bag(lake_changes.erase_user_events(spark, folder)) == expected


def at(hour, minute=0):
    return datetime(2026, 5, 1, hour, minute, tzinfo=timezone.utc)


EVENTS = [(at(9), "a", 1), (at(9), "a", 1), (at(9, 1), "b", 2), (at(10), "b", 3), (at(11), "A", 4), (at(11), None, 5), (None, "a", 6), (None, "c", 7), (None, None, None)]


def stored(spark, folder):
    """A store whose archive holds a copy of hour 9."""
    events = spark.createDataFrame([(when, user, "n", size, "x") for when, user, size in EVENTS], EVENT_SCHEMA)
    lake = storage_jobs.lake_rows(events).coalesce(1)
    write_partitioned(lake, f"{folder}/lake")
    write_partitioned(lake.where("hour = 9"), f"{folder}/archive")
    return LakeStore(spark, f"{folder}/changes", {LAKE: f"{folder}/lake", HISTORICAL: f"{folder}/archive"})


def sizes(store, place):
    return sorted((r["bytes"] for r in store.read(place).collect()), key=str)


def files(folder):
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in Path(folder).rglob("*.parquet")}


def local(file):
    return Path(unquote(urlparse(file).path))


def test_users_are_erased_from_lake_and_archive(spark, tmp_path):
    store = stored(spark, str(tmp_path))
    before = files(tmp_path)
    assert lake_changes.events_of_users(store, ["a"]).groupBy("place").count().orderBy("place").collect() == [(HISTORICAL, 2), (LAKE, 3)]
    assert files(tmp_path) == before

    erased = lake_changes.erase_users(store, ["a", "nobody"])
    assert sorted(tuple(r) for r in erased.collect()) == [("a", 5), ("nobody", 0)]
    assert sizes(store, LAKE) == [2, 3, 4, 5, 7, None] and sizes(store, HISTORICAL) == [2]
    retired = {local(r["file"]) for r in store.retired_files().collect()}
    # Hour 9 in both places, and the rows without a time.
    assert len(retired) == 3 and retired < set(before)
    assert {path: content for path, content in files(tmp_path).items() if path in before} == before

    after = files(tmp_path)
    assert lake_changes.erase_users(store, ["a"]).first()["rows"] == 0 and files(tmp_path) == after
    # The second user's rows lie partly in files that the first change wrote.
    lake_changes.erase_users(store, ["b"])
    assert sizes(store, LAKE) == [4, 5, 7, None] and sizes(store, HISTORICAL) == []


def test_retired_files_may_be_deleted(spark, tmp_path):
    store = stored(spark, str(tmp_path))
    lake_changes.archive_old_hours(store, at(11, 30), timedelta(minutes=30))
    assert sizes(store, LAKE) == [4, 5, 6, 7, None] and sizes(store, HISTORICAL) == [1, 1, 1, 1, 2, 2, 3]
    for row in store.retired_files().collect():
        os.remove(local(row["file"]))
    assert sizes(store, LAKE) == [4, 5, 6, 7, None] and sizes(store, HISTORICAL) == [1, 1, 1, 1, 2, 2, 3]


def test_a_change_that_stops_part_way_counts_for_nothing(spark, tmp_path, monkeypatch):
    store = stored(spark, str(tmp_path))
    before = sizes(store, LAKE), sizes(store, HISTORICAL)
    with monkeypatch.context() as broken:
        broken.setattr(LakeStore, "_finished", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.replace(spark.createDataFrame([("x",)], "file string"), {HISTORICAL: spark.read.schema(lake_changes.LAKE_SCHEMA).parquet(f"{tmp_path}/lake")})
    assert (sizes(store, LAKE), sizes(store, HISTORICAL)) == before
    lake_changes.erase_users(store, ["a", "b"])
    assert sizes(store, LAKE) == [4, 5, 7, None] and sizes(store, HISTORICAL) == []
