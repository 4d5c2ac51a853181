"""What the speed layer emits, recomputed in batch from a dump of the feed.

The speed layer (``netmeter.streaming.speed_layer``) decodes the feed, joins
it to the user dimension, sets a one-minute watermark on the event time of
the joined rows and sums bytes per five-minute window in append mode.  When
the feed arrives as one micro-batch per broker minute, its output follows
from four rules, which this module evaluates as ordinary batch joins and
aggregations:

1. the watermark in force when a batch starts is the latest event time among
   the joined rows of all earlier batches, minus the delay (the epoch before
   any such row);
2. a joined row is dropped when its window ends at or before that watermark
   (a row behind the watermark whose window is still open is counted);
3. the remaining rows are summed per window and key;
4. a window is written once the final watermark reaches its end; later
   windows stay open and unwritten.

The per-batch watermark is a running maximum over one row per broker minute,
computed as a prefix maximum within each day and then across days; the
table grows with the stream's duration, not with its volume, and is joined
back to the rows by broadcast after its size has been checked.
These reports show what the live layer loses to late data, reconcile it
with the batch layer and back-test a choice of delay.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netmeter.functions.time import FIVE_MINUTES, HOUR, hour_start
from netmeter.operators.enrich import enrich, sized_for_broadcast, user_side
from netmeter.operators.feed import POSITION, decode_messages
from netmeter.operators.metrics import FIVE_MINUTE_METRICS, USER, Metric, combined_bytes, users_over_quota
from netmeter.session import checkpoint_root

DEFAULT_DELAY = "1 minute"
BATCH_LENGTH = "1 minute"


@dataclass(frozen=True)
class StreamRule:
    """Micro-batch length (of broker time), watermark delay and window length."""

    window: str = FIVE_MINUTES
    delay: str = DEFAULT_DELAY
    batch: str = BATCH_LENGTH


def _interval_micros(text: str) -> int:
    number, unit = text.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(number) * scale * 1_000_000


def joined_feed(
    messages: DataFrame, users: DataFrame, attributes: Sequence[str] = (), rule: StreamRule = StreamRule(), **spread: object
) -> DataFrame:
    """Decoded messages joined to the dimension, with their micro-batch.

    ``batch`` is the start of the broker-time slice the message arrives in.
    ``spread`` is handed to ``enrich``.
    """
    decoded = decode_messages(messages, keep=("timestamp",))
    decoded = decoded.withColumn("batch", F.window("msg_timestamp", rule.batch).start)
    return enrich(decoded, users, attributes, **spread)


def batch_watermarks(joined: DataFrame, rule: StreamRule = StreamRule()) -> DataFrame:
    """Per micro-batch: the latest joined event time and the watermark in force at its start.

    One row per broker minute with joined rows, so the table grows with the
    stream's duration only.  It is built in one pass over the feed and
    checkpointed into the shared checkpoint folder, which cuts its lineage
    and lets the prefix maximum, the final watermark and the per-row lookup
    reuse it without another pass.
    """
    checkpoint_root(joined.sparkSession)
    per_batch = (
        joined.where(F.col("timestamp").isNotNull())
        .groupBy("batch")
        .agg(F.max(F.unix_micros("timestamp")).alias("latest_us"))
        .withColumn("day", F.window("batch", "1 day").start)
        .checkpoint(eager=True)
    )
    # A two-level prefix maximum: within each day over its batches, then
    # across days over one row per day, so no step orders the whole table.
    in_day = Window.partitionBy("day").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("before_in_day", F.max("latest_us").over(in_day))
    days = per_batch.groupBy("day").agg(F.max("latest_us").alias("day_latest"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.max("day_latest").over(earlier_days).alias("before_day"))
    per_batch = per_batch.join(sized_for_broadcast(days), on="day", how="inner")
    delay = _interval_micros(rule.delay)
    latest_before = F.greatest(F.col("before_in_day"), F.col("before_day"))
    watermark = F.coalesce(F.greatest(latest_before - F.lit(delay), F.lit(0)), F.lit(0))
    marks = per_batch.select(
        "batch", "latest_us", latest_before.alias("latest_before_us"), watermark.alias("watermark_us")
    )
    return marks.checkpoint(eager=True)


def with_lateness(joined: DataFrame, marks: DataFrame, rule: StreamRule = StreamRule()) -> DataFrame:
    """Joined rows with an event time, the watermark of their batch and whether they are dropped."""
    timed = joined.where(F.col("timestamp").isNotNull())
    lookup = sized_for_broadcast(marks.select("batch", "watermark_us"))
    rows = timed.join(lookup, on="batch", how="inner")
    window = F.window("timestamp", rule.window)
    return rows.withColumn("window_start", window.start).withColumn(
        "late", F.unix_micros(window.end) <= F.col("watermark_us")
    )


def final_watermark_us(marks: DataFrame, rule: StreamRule = StreamRule()) -> int:
    """The watermark after the last batch, in epoch microseconds (one scalar)."""
    delay = _interval_micros(rule.delay)
    latest = marks.agg(F.max("latest_us").alias("latest")).first()["latest"]
    return max((latest or 0) - delay, 0)


def closed_windows(rows: DataFrame, final_us: int, length: str) -> DataFrame:
    """Rows whose window of ``length`` ends at or before the final watermark."""
    return rows.where(F.unix_micros(F.window("timestamp", length).end) <= F.lit(final_us))


def counted_rows(
    messages: DataFrame, users: DataFrame, attributes: Sequence[str] = (), rule: StreamRule = StreamRule()
) -> tuple[DataFrame, int]:
    """The joined rows the speed layer counts, and the final watermark."""
    joined = joined_feed(messages, users, attributes, rule)
    marks = batch_watermarks(joined, rule)
    judged = with_lateness(joined, marks, rule)
    return judged.where(~F.col("late")), final_watermark_us(marks, rule)


def stream_metrics(messages: DataFrame, users: DataFrame, metrics: Sequence[Metric] = FIVE_MINUTE_METRICS, rule: StreamRule = StreamRule()) -> DataFrame:
    """The rows the speed layer appends to its metrics table."""
    counted, final_us = counted_rows(messages, users, (), rule)
    closed = closed_windows(counted, final_us, rule.window)
    return combined_bytes(closed, metrics, rule.window)


def stream_late_events(messages: DataFrame, users: DataFrame, rule: StreamRule = StreamRule()) -> DataFrame:
    """Messages of known users dropped because their window had closed."""
    decoded = decode_messages(messages, keep=("timestamp",)).withColumn(
        "batch", F.window("msg_timestamp", rule.batch).start
    )
    known = sized_for_broadcast(user_side(users, ()).distinct())
    matched = decoded.join(known, on="id", how="left_semi")
    judged = with_lateness(matched, batch_watermarks(matched, rule), rule)
    return judged.where(F.col("late")).select(
        *POSITION,
        "timestamp",
        "window_start",
        F.timestamp_micros("watermark_us").alias("watermark"),
    )


def stream_quota_alerts(messages: DataFrame, users: DataFrame, rule: StreamRule = StreamRule(window=HOUR)) -> DataFrame:
    """Users over quota per closed hour, as a streaming alert would emit them."""
    counted, final_us = counted_rows(messages, users, ("email", "quota"), rule)
    closed = closed_windows(counted, final_us, rule.window)
    return users_over_quota(closed, rule.window)


def stream_batch_reconciliation(messages: DataFrame, users: DataFrame, rule: StreamRule = StreamRule()) -> DataFrame:
    """Per hour and user: all joined bytes against the bytes the speed layer wrote."""
    joined = joined_feed(messages, users, (), rule).where(F.col("timestamp").isNotNull())
    batch = joined.select(
        hour_start("timestamp").alias("timestamp"),
        "id",
        F.col("bytes").alias("b"),
        F.lit(None).cast("long").alias("s"),
        F.lit(1).alias("in_batch"),
        F.lit(0).alias("in_stream"),
    )
    written = stream_metrics(messages, users, (USER,), rule)
    stream = written.select(
        hour_start("timestamp").alias("timestamp"),
        "id",
        F.lit(None).cast("long").alias("b"),
        F.col("value").alias("s"),
        F.lit(0).alias("in_batch"),
        F.lit(1).alias("in_stream"),
    )
    both = batch.unionByName(stream).groupBy("timestamp", "id").agg(
        F.sum("b").alias("batch_value"),
        F.sum("s").alias("stream_value"),
        F.max("in_batch").alias("in_batch"),
        F.max("in_stream").alias("in_stream"),
    )
    stream_value = F.when(F.col("in_stream") == 1, F.col("stream_value"))
    return both.where(F.col("in_batch") == 1).select(
        "timestamp",
        "id",
        "batch_value",
        stream_value.alias("stream_value"),
        (F.col("batch_value") - stream_value).alias("difference"),
    )


def delay_backtest(
    messages: DataFrame, users: DataFrame, delays_minutes: Sequence[int] = (1, 2, 5, 10, 30), window: str = FIVE_MINUTES
) -> DataFrame:
    """How many joined events and bytes the speed layer would drop under each watermark delay.

    The latest event time before each micro-batch does not depend on the
    delay, so every candidate is judged in the same single pass: a row is
    dropped under delay ``d`` when its window ends at or before that latest
    time minus ``d``.
    """
    joined = joined_feed(messages, users, (), StreamRule(window=window))
    marks = batch_watermarks(joined, StreamRule(window=window))
    lookup = sized_for_broadcast(marks.select("batch", "latest_before_us"))
    rows = joined.where(F.col("timestamp").isNotNull()).join(lookup, on="batch", how="inner")
    end_us = F.unix_micros(F.window("timestamp", window).end)
    aggregates = [F.count(F.lit(1)).alias("events"), F.sum("bytes").alias("bytes")]
    for d in delays_minutes:
        dropped = F.coalesce(end_us <= F.col("latest_before_us") - F.lit(d * 60_000_000), F.lit(False))
        aggregates.append(F.count(F.when(dropped, F.lit(1))).alias(f"n{d}"))
        aggregates.append(F.sum(F.when(dropped, F.col("bytes"))).alias(f"b{d}"))
    totals = rows.agg(*aggregates)
    per_delay = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).alias("delay_minutes"),
                    F.col(f"n{d}").alias("dropped_events"),
                    F.coalesce(F.col(f"b{d}"), F.lit(0)).alias("dropped_bytes"),
                )
                for d in delays_minutes
            ]
        )
    )
    return totals.select("events", "bytes", per_delay.alias("d")).select(
        F.col("d.delay_minutes").alias("delay_minutes"),
        F.col("events").alias("joined_events"),
        F.col("d.dropped_events").alias("dropped_events"),
        F.try_divide(F.col("d.dropped_events").cast("double"), F.col("events").cast("double")).alias("dropped_share"),
        F.col("d.dropped_bytes").alias("dropped_bytes"),
    )
