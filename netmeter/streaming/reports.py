"""The speed layer run over a stored feed, for a session and a warehouse folder.

The ``stream_bytes_by_*`` reports, ``stream_users_over_quota`` and
``speed_layer_job`` read ``device_messages`` as a stream, write their table with
a checkpoint of their own until they have caught up, and return that table.

A stored feed arrives in few large micro-batches, so Spark's own watermark would
admit late rows that a live run had dropped.  The watermark that was in force in
each minute of broker time is therefore computed first and joined to the stream.
The other reports evaluate the same rule in batch (see ``netmeter.streaming.replay``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netmeter.functions.time import HOUR, hour_start
from netmeter.operators.enrich import enrich, stream_spread, user_side
from netmeter.operators.feed import decode_messages
from netmeter.operators.metrics import ANTENNA, APP, FIVE_MINUTE_METRICS, USER, Metric, combined_bytes
from netmeter.schemas import EVENT_COLUMNS, METRIC_COLUMNS, METRIC_SCHEMA, QUOTA_REPORT_COLUMNS, QUOTA_REPORT_SCHEMA
from netmeter.session import scratch_folder
from netmeter.sources import feed, tables
from netmeter.streaming import replay
from netmeter.streaming.lake_ingest import start_lake_ingest
from netmeter.streaming.queries import AVAILABLE_NOW, run_to_end
from netmeter.streaming.speed_layer import first_copies, quota_alerts, start_table_writer, windowed_totals

FIVE_MINUTE_RULE = replay.StreamRule()
HOURLY_RULE = replay.StreamRule(window=HOUR)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_messages(spark, folder), tables.read_users(spark, folder)


def punctual_stream(spark: SparkSession, folder: str, attributes: Sequence[str], rule: replay.StreamRule) -> DataFrame:
    """The stored feed as a stream of joined events, without those whose window had closed when they arrived."""
    messages, users = _inputs(spark, folder)
    marks = replay.batch_watermarks(replay.joined_feed(messages, users, (), rule), rule)
    spread = stream_spread(decode_messages(messages), users, attributes)
    arriving = replay.joined_feed(feed.message_files(spark, folder), users, attributes, rule, **spread)
    return replay.with_lateness(arriving, marks, rule).where(~F.col("late")).drop("batch", "window_start", "late")


def stream_metrics(spark: SparkSession, folder: str, metrics: Sequence[Metric], root: str | None = None) -> DataFrame:
    """Stream the feed into a table of five-minute totals under ``root`` until caught up; return the table."""
    root = root or scratch_folder(spark, "stream-metrics")
    totals = windowed_totals(punctual_stream(spark, folder, (), FIVE_MINUTE_RULE), metrics).select(*METRIC_COLUMNS)
    run_to_end(start_table_writer(totals, f"{root}/bytes", f"{root}/checkpoints/bytes", AVAILABLE_NOW))
    return spark.read.schema(METRIC_SCHEMA).parquet(f"{root}/bytes")


def stream_bytes_by_antenna(spark: SparkSession, folder: str) -> DataFrame:
    return stream_metrics(spark, folder, (ANTENNA,))


def stream_bytes_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return stream_metrics(spark, folder, (USER,))


def stream_bytes_by_app(spark: SparkSession, folder: str) -> DataFrame:
    return stream_metrics(spark, folder, (APP,))


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    return replay.stream_late_events(*_inputs(spark, folder), FIVE_MINUTE_RULE)


def stream_users_over_quota(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the feed into a table of users over their hourly quota until caught up; return the table."""
    root = root or scratch_folder(spark, "stream-alerts")
    alerts = quota_alerts(punctual_stream(spark, folder, ("email", "quota"), HOURLY_RULE)).select(*QUOTA_REPORT_COLUMNS)
    run_to_end(start_table_writer(alerts, f"{root}/alerts", f"{root}/checkpoints/alerts", AVAILABLE_NOW))
    return spark.read.schema(QUOTA_REPORT_SCHEMA).parquet(f"{root}/alerts")


def stream_batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return replay.stream_batch_reconciliation(*_inputs(spark, folder), FIVE_MINUTE_RULE)


def speed_layer_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the feed into the lake and the metrics table under ``root`` until caught up; return the metrics table."""
    root = root or scratch_folder(spark, "speed-layer")
    ingest = start_lake_ingest(feed.message_files(spark, folder), f"{root}/device_lake", AVAILABLE_NOW)
    metrics = stream_metrics(spark, folder, FIVE_MINUTE_METRICS, root)
    run_to_end(ingest)
    return metrics


def speed_layer_deduplicated(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the feed into a table of five-minute totals that count each redelivered message once; return the table."""
    root = root or scratch_folder(spark, "deduplicated")
    messages, users = _inputs(spark, folder)
    marks = replay.batch_watermarks(replay.joined_feed(messages, users, (), FIVE_MINUTE_RULE), FIVE_MINUTE_RULE)
    spread = stream_spread(decode_messages(messages), users)
    known = user_side(users, ()).distinct()
    arriving = enrich(decode_messages(feed.message_files(spark, folder), keep=("key", "value", "timestamp")), known, (), **spread)
    arriving = arriving.withColumn("batch", F.window("msg_timestamp", FIVE_MINUTE_RULE.batch).start)
    punctual = replay.with_lateness(arriving, marks, FIVE_MINUTE_RULE).where(~F.col("late"))
    # Users are joined after the repeats are gone: several rows of a user multiply a message's bytes.
    once = enrich(first_copies(punctual.select("key", "value", *EVENT_COLUMNS)).drop("key", "value"), users, (), **spread)
    totals = windowed_totals(once, FIVE_MINUTE_METRICS, delay=None).select(*METRIC_COLUMNS)
    run_to_end(start_table_writer(totals, f"{root}/bytes", f"{root}/checkpoint", AVAILABLE_NOW))
    return spark.read.schema(METRIC_SCHEMA).parquet(f"{root}/bytes")


def watermark_delay_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Joined events and bytes the speed layer would drop under delays of 1 to 30 minutes."""
    return replay.delay_backtest(*_inputs(spark, folder))


def traffic_serving_view(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly traffic per antenna, user and app: from the lake where it has the hour, else from the speed layer."""
    lake = enrich(tables.read_lake(spark, folder), tables.read_users(spark, folder), ())
    return serving_view(combined_bytes(lake, FIVE_MINUTE_METRICS), stream_metrics(spark, folder, FIVE_MINUTE_METRICS))


def serving_view(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Hourly ``batch`` totals, and the five-minute ``speed`` totals summed to hours where ``batch`` has no row."""
    batch = batch.where(F.col("timestamp").isNotNull())
    hourly = speed.groupBy(hour_start("timestamp").alias("timestamp"), "id", "type").agg(F.sum("value").alias("value"))
    uncovered = hourly.join(batch.select("timestamp").distinct(), "timestamp", "left_anti")
    columns = [*METRIC_COLUMNS, "layer"]
    return batch.withColumn("layer", F.lit("batch")).select(columns).unionAll(uncovered.withColumn("layer", F.lit("speed")).select(columns))
