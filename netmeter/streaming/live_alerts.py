"""Quota alerts while the hour is still running.

Each micro-batch adds its bytes to a running total per hour and user.  A user whose
total passes the quota is reported at once, with the message that did it, and never again for that hour.

The totals are kept in a table beside the checkpoint, in two versions that take turns: a
batch reads the one its predecessor wrote and writes the other.  A batch that
is repeated after a failure therefore begins from the same totals and replaces its own
alerts, so none is lost or sent twice.  Totals of hours that the watermark has closed are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from netmeter.functions.time import hour_start, window_start
from netmeter.schemas import QUOTA_REPORT_SCHEMA
from netmeter.session import scratch_folder
from netmeter.streaming.queries import AVAILABLE_NOW, run_to_end, with_trigger
from netmeter.streaming.reports import HOURLY_RULE, punctual_stream

ACCOUNT = ["timestamp", "id", "email", "quota"]
ALERT_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.TimestampType()), T.StructField("id", T.StringType())]
    + [QUOTA_REPORT_SCHEMA["email"], QUOTA_REPORT_SCHEMA["quota"]]
    + [T.StructField("alerted_at", T.TimestampType()), T.StructField("usage", T.LongType())]
)
#: Running totals.  ``latest`` is the latest event time so far, in a row of its own without an account.
TOTALS_SCHEMA = T.StructType(
    [ALERT_SCHEMA[name] for name in (*ACCOUNT, "usage")] + [T.StructField("alerted", T.BooleanType()), T.StructField("latest", T.TimestampType())]
)


def first_breaches(arrived: DataFrame, totals: DataFrame) -> DataFrame:
    """The moment at which each account's running total first exceeds its quota: rows of ``ALERT_SCHEMA``.

    ``arrived`` has ``ACCOUNT`` (``timestamp`` is the hour), ``at`` (when the message arrived) and
    ``bytes``; ``totals`` holds what was used before.  Bytes are summed by minute first.  Only the minutes in which the total can
    pass the quota are looked at message by message, so a busy account is not sorted as a whole.
    """
    by_minute = arrived.groupBy(*ACCOUNT, window_start("at", "1 minute").alias("minute"))
    minutes = by_minute.agg(F.sum("bytes").alias("bytes"), F.sum(F.greatest("bytes", F.lit(0))).alias("most"))
    nothing = F.lit(None).cast("timestamp")
    steps = totals.where("timestamp IS NOT NULL").select(*ACCOUNT, nothing.alias("minute"), F.col("usage").alias("bytes"), F.lit(0).alias("most"), "alerted")
    steps = steps.unionAll(minutes.select(*ACCOUNT, "minute", "bytes", "most", F.lit(False)))
    earlier = Window.partitionBy(*ACCOUNT).orderBy(F.asc_nulls_first("minute")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("before", F.coalesce(F.sum("bytes").over(earlier), F.lit(0))).withColumn("done", F.coalesce(F.max("alerted").over(earlier), F.lit(False)))
    passing = steps.where("minute IS NOT NULL AND NOT done AND before <= quota AND before + most > quota")
    keys = [*ACCOUNT, "minute"]
    passing = passing.select(*(F.col(c).alias(f"of_{c}") for c in keys), "before")

    moments = arrived.groupBy(*ACCOUNT, "at").agg(F.sum("bytes").alias("bytes")).withColumn("minute", window_start("at", "1 minute"))
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in keys))
    within = Window.partitionBy(*keys).orderBy("at")
    running = moments.join(passing, same).withColumn("usage", F.col("before") + F.sum("bytes").over(within)).where("usage > quota")
    first = running.groupBy(*ACCOUNT).agg(F.min(F.struct("at", "usage")).alias("first"))
    return first.select(*ACCOUNT, F.col("first.at").alias("alerted_at"), "first.usage")


def add_usage(arrived: DataFrame, totals: DataFrame, alerts: DataFrame, latest: DataFrame, delay: str) -> DataFrame:
    """The running totals after ``arrived``, without those of hours that end at or before the watermark."""
    used = arrived.select(*ACCOUNT, F.col("bytes").alias("usage"), F.lit(False).alias("alerted"))
    used = used.unionAll(totals.where("timestamp IS NOT NULL").select(*ACCOUNT, "usage", "alerted"))
    used = used.unionAll(alerts.select(*ACCOUNT, F.lit(0).cast("long"), F.lit(True)))
    summed = used.groupBy(*ACCOUNT).agg(F.sum("usage").alias("usage"), F.max("alerted").alias("alerted"))
    closed = F.col("timestamp") + F.expr("INTERVAL 1 HOUR") <= F.col("latest") - F.expr(f"INTERVAL {delay}")
    still_open = summed.join(F.broadcast(latest), F.coalesce(closed, F.lit(False)), "left_anti")
    unnamed = [F.lit(None).cast(TOTALS_SCHEMA[name].dataType).alias(name) for name in (*ACCOUNT, "usage", "alerted")]
    return still_open.withColumn("latest", F.lit(None).cast("timestamp")).unionAll(latest.select(*unnamed, "latest"))


def start_live_alerts(events: DataFrame, root: str, trigger: Mapping | None = None, delay: str = "1 minute") -> StreamingQuery:
    """Report users as soon as they exceed their hourly quota; the alerts are the table ``root/alerts``.

    ``events`` is a stream of joined events with ``msg_timestamp`` (when the message arrived), ``timestamp``,
    ``id``, ``email``, ``quota`` and ``bytes``.  Events of hours that ended ``delay`` or more before the latest
    event time of earlier batches are late and do not count.  Null bytes add nothing, and a null quota never alerts.
    """
    def write_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        totals = spark.createDataFrame([], TOTALS_SCHEMA)
        if number:
            totals = spark.read.schema(TOTALS_SCHEMA).parquet(f"{root}/totals/{(number - 1) % 2}")
        timed = batch.where("timestamp IS NOT NULL").persist()
        before = totals.agg(F.max("latest")).first()[0]
        latest = timed.agg(F.greatest(F.max("timestamp"), F.lit(before).cast("timestamp")).alias("latest"))
        hour = hour_start("timestamp")
        late = hour + F.expr("INTERVAL 1 HOUR") <= F.lit(before).cast("timestamp") - F.expr(f"INTERVAL {delay}")
        arrived = timed.where(F.col("quota").isNotNull() & ~F.coalesce(late, F.lit(False))).select(
            hour.alias("timestamp"), "id", "email", "quota", F.col("msg_timestamp").alias("at"), F.coalesce("bytes", F.lit(0)).alias("bytes")
        )
        alerts = f"{root}/alerts/batch={number}"
        first_breaches(arrived, totals).write.mode("overwrite").parquet(alerts)
        written = spark.read.schema(ALERT_SCHEMA).parquet(alerts)
        add_usage(arrived, totals, written, latest, delay).write.mode("overwrite").parquet(f"{root}/totals/{number % 2}")
        timed.unpersist()

    writer = events.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write_batch)
    return with_trigger(writer, trigger).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts written under ``root`` so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts").select(*ALERT_SCHEMA.names)


def live_quota_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the stored feed through the live alerts until caught up; return the alerts."""
    root = root or scratch_folder(spark, "live-alerts")
    run_to_end(start_live_alerts(punctual_stream(spark, folder, ("email", "quota"), HOURLY_RULE), root, AVAILABLE_NOW))
    return read_alerts(spark, root)
