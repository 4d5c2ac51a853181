"""A running account of every user's hourly usage, by the quota in force when the hour began.

Usage events and user records arrive as two streams, and either may run ahead.  One query reads both.  Each
micro-batch first stores what it brought: bytes summed per user and hour, and the records sent.  It then writes the
accounts that this can have changed, computed from everything stored so far.  A late event therefore corrects
its own hour, and a user record all hours of that user which begin after it was sent.

Accounts carry the number of their batch, and for each user and hour the latest ones count.  A batch that is repeated
after a failure replaces its own files, so no usage is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netmeter.functions.time import hour_start
from netmeter.operators.enrich import sized_for_broadcast
from netmeter.operators.feed import decode_events
from netmeter.operators.user_history import usage_as_of, user_history
from netmeter.schemas import USER_FEED_SCHEMA
from netmeter.session import checkpoint_root, scratch_folder
from netmeter.sinks.parquet import rebalanced
from netmeter.sources import feed, tables
from netmeter.streaming.queries import AVAILABLE_NOW, run_to_end, with_trigger

USAGE, RECORD = "usage", "record"
#: What the batches brought.  ``timestamp`` is the hour of usage, or the time at which a record was sent.
#: The last three are folder levels; ``day`` counts days from 1970.
ARRIVED = "id string, timestamp timestamp, record struct<name: string, email: string, quota: bigint>, bytes bigint, batch bigint, kind string, day int"
ACCOUNTS = "timestamp timestamp, id string, email string, quota bigint, usage bigint, over_quota boolean, batch bigint"


def both_feeds(events: DataFrame, records: DataFrame) -> DataFrame:
    """Usage events and user records as one stream.  Rows without an id or a time belong to no account and are left out."""
    record = F.struct("name", "email", "quota")
    sent = records.select("id", F.col("sent_at").alias("timestamp"), record.alias("record"), F.lit(None).cast("long").alias("bytes"), F.lit(RECORD).alias("kind"))
    nothing = F.lit(None).cast(sent.schema["record"].dataType)
    used = events.select("id", hour_start("timestamp").alias("timestamp"), nothing.alias("record"), "bytes", F.lit(USAGE).alias("kind"))
    return used.unionByName(sent).where("id IS NOT NULL AND timestamp IS NOT NULL")


def changed_accounts(arrived: DataFrame, users: DataFrame, number: int) -> DataFrame:
    """The accounts that batch ``number`` can have changed, computed from all that has ``arrived``."""
    first_day = arrived.where(F.col("batch") == number).agg(F.min("day")).first()[0]
    usage = arrived.where((F.col("kind") == USAGE) & (F.col("day") >= F.lit(first_day)))
    hourly = usage.groupBy("id", "timestamp").agg(F.sum("bytes").alias("bytes"), F.max("batch").alias("latest"))

    records = arrived.where(F.col("kind") == RECORD)
    new = records.where(F.col("batch") == number).groupBy("id").agg(F.min("timestamp").alias("since"))
    touched = (F.col("latest") == number) | F.coalesce(F.col("timestamp") >= F.col("since"), F.lit(False))
    changed = hourly.join(sized_for_broadcast(new), "id", "left").where(touched).select("id", "timestamp", "bytes").checkpoint()

    ids = sized_for_broadcast(changed.select("id").distinct())
    sent = records.select("id", "record.*", F.col("timestamp").alias("sent_at"))
    history = user_history(users.join(ids, "id", "left_semi"), sent.join(ids, "id", "left_semi"))
    over = F.coalesce(F.col("usage") > F.col("quota"), F.lit(False))
    return usage_as_of(changed, history).select("timestamp", "id", "email", "quota", "usage", over.alias("over_quota"))


def start_usage_accounts(events: DataFrame, records: DataFrame, users: DataFrame, root: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Keep the accounts under ``root`` up to date with two streams: ``events``, and ``records`` with their time ``sent_at``.

    ``users`` holds the user records at the start.  Give a restarted query the same ones: later records come from the stream.
    """
    checkpoint_root(events.sparkSession)

    def write_batch(batch: DataFrame, number: int) -> None:
        day = F.floor(F.unix_seconds("timestamp") / 86_400).cast("int").alias("day")
        brought = batch.groupBy("kind", day, "id", "timestamp", "record").agg(F.sum("bytes").alias("bytes"))
        rebalanced(brought, ("kind", "day")).write.mode("overwrite").partitionBy("kind", "day").parquet(f"{root}/arrived/batch={number}")
        arrived = batch.sparkSession.read.schema(ARRIVED).parquet(f"{root}/arrived").where(F.col("batch") <= number)
        changed_accounts(arrived, users, number).write.mode("overwrite").parquet(f"{root}/accounts/batch={number}")

    writer = both_feeds(events, records).writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write_batch)
    return with_trigger(writer, trigger).start()


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The accounts under ``root`` as they stand: one row for each hour, user id, e-mail and quota."""
    written = spark.read.schema(ACCOUNTS).parquet(f"{root}/accounts")
    latest = F.max("batch").over(Window.partitionBy("id", "timestamp"))
    return written.withColumn("latest", latest).where("batch = latest").drop("batch", "latest")


def live_usage_accounts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the stored events and user records into accounts until caught up; return the accounts."""
    root = root or scratch_folder(spark, "usage-accounts")
    events = decode_events(feed.message_files(spark, folder))
    records = feed.message_files(spark, folder, tables.USER_FEED, schema=USER_FEED_SCHEMA)
    run_to_end(start_usage_accounts(events, records, tables.read_users(spark, folder), root, AVAILABLE_NOW))
    return read_accounts(spark, root)
