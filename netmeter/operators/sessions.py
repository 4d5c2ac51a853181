"""Usage sessions: runs of a user's events without a longer pause."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usage_sessions(lake: DataFrame, idle: timedelta = timedelta(minutes=30)) -> DataFrame:
    """One row per user session with its first and last event, bytes, antennas and apps.

    An event more than ``idle`` after the user's previous one starts a session.
    Events without an id or a time belong to none.

    Events within one slot of length ``idle`` are always in one session.  So the
    sessions are cut between slots, of which a user has few however many events
    they have, and a gateway with a large part of all events is spread over many tasks.
    """
    length = idle // timedelta(microseconds=1)
    rows = lake.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.withColumn("slot", F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(length)))

    by_slot = Window.partitionBy("id").orderBy("slot")
    slots = rows.groupBy("id", "slot").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_slot))
    slots = slots.withColumn("opens", F.when(F.coalesce(pause > length, F.lit(True)), F.col("first")))
    slots = slots.select("id", "slot", "first", "last", F.last("opens", ignorenulls=True).over(by_slot).alias("started_at"))

    used = rows.groupBy("id", "slot", "antenna_id", "app").agg(F.count("*").alias("events"), F.sum("bytes").alias("bytes"))
    return used.join(slots, ["id", "slot"]).groupBy("id", "started_at").agg(
        F.max("last").alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("bytes").alias("bytes"),
        F.countDistinct("antenna_id").alias("antennas"),
        F.countDistinct("app").alias("apps"),
    )
