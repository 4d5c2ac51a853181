"""Versions of user records, and reports by the quota that was in force at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netmeter.functions.time import hour_start

RECORD = ("quota", "email", "name")


def user_history(users: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Every version of each user record with the time it held.

    The rows of ``users`` hold from the start (``valid_from`` is null).  A record
    of ``user_feed`` ends the versions of its id and starts a new one, unless it
    says what they all say.  Of records sent at the same instant the one with the
    greatest quota, e-mail and name counts.  ``valid_to`` is null while a version is in force.
    """
    record = F.struct(*RECORD).alias("record")
    sent = user_feed.where(F.col("id").isNotNull()).groupBy("id", F.col("sent_at").alias("valid_from")).agg(F.max(record).alias("record"))
    first = users.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(record).alias("low"), F.max(record).alias("high"))
    # Rows that disagree equal no record, so the first one sent replaces them.
    agreed = F.when(F.col("low") == F.col("high"), F.col("low")).alias("record")
    first = first.select("id", F.lit(None).cast("timestamp").alias("valid_from"), agreed)

    by_time = Window.partitionBy("id").orderBy("valid_from")
    timeline = first.unionByName(sent).withColumn("changed", ~F.col("record").eqNullSafe(F.lag("record").over(by_time)))
    versions = timeline.where(F.col("valid_from").isNull() | F.col("changed")).withColumn("valid_to", F.lead("valid_from").over(by_time))
    ends = versions.where(F.col("valid_from").isNull()).select("id", "valid_from", "valid_to")
    columns = ["id", "name", "email", "quota", "valid_from", "valid_to"]
    later = versions.where(F.col("valid_from").isNotNull()).select("id", "record.*", "valid_from", "valid_to")
    return users.join(ends, "id", "left").select(*columns).unionByName(later.select(*columns))


def usage_as_of(hourly: DataFrame, history: DataFrame) -> DataFrame:
    """Hourly ``bytes`` per user id as ``usage`` per id, e-mail and quota, by the versions in force when the hour began."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("timestamp"))
    open_ = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("timestamp"))
    joined = hourly.join(history.drop("name"), "id").where(begun & open_)
    return joined.groupBy("timestamp", "id", "email", "quota").agg(F.sum("bytes").alias("usage"))


def quota_breaches_as_of(events: DataFrame, history: DataFrame) -> DataFrame:
    """Users over quota per hour, by the quotas in force when the hour began.

    Bytes are summed per user and hour before the join, so a busy id is joined
    as one row an hour.
    """
    known = events.where(F.col("timestamp").isNotNull() & F.col("id").isNotNull())
    hourly = known.groupBy("id", hour_start("timestamp").alias("timestamp")).agg(F.sum("bytes").alias("bytes"))
    return usage_as_of(hourly, history).where(F.col("usage") > F.col("quota")).select("email", "usage", "quota", "timestamp")
