"""Batch reports over a warehouse folder.

Each function takes a session and the folder holding the tables
(``device_lake``, ``user_metadata``, ``user_feed``, ``antenna_metrics``,
``device_messages``) and returns the report as a lazy DataFrame.  They are the
entry points a scheduler or notebook calls; the logic lives in
``netmeter.operators``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from netmeter.functions.time import FIVE_MINUTES, HOUR, partition_parts
from netmeter.operators import consistency, dimension, feed, forecast, network_planning, sessions, telemetry, usage_reports
from netmeter.operators import user_history as history
from netmeter.operators.enrich import enrich, task_count, unknown_user_rows
from netmeter.operators.metrics import (
    ANTENNA,
    APP,
    EMAIL,
    FIVE_MINUTE_METRICS,
    HOURLY_METRICS,
    USER,
    combined_bytes,
    windowed_bytes,
)
from netmeter.operators import metrics
from netmeter.session import scratch_folder
from netmeter.sinks.parquet import write_partitioned
from netmeter.sources import tables

#: Even if each event had a sketch of its own, those of a task would take less than 700 MB.
EVENTS_PER_SKETCH_TASK = 200_000


def enriched_lake(spark: SparkSession, folder: str, attributes=("email", "quota")) -> DataFrame:
    """All lake rows joined to their user rows, carrying only ``attributes``."""
    return enrich(tables.read_lake(spark, folder), tables.read_users(spark, folder), attributes)


# --- joins and hourly metrics -------------------------------------------------


def enrich_events(spark: SparkSession, folder: str) -> DataFrame:
    return enrich(tables.read_lake(spark, folder), tables.read_users(spark, folder))


def hourly_bytes_by_antenna(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_bytes(enriched_lake(spark, folder, ()), ANTENNA, HOUR)


def hourly_bytes_by_email(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_bytes(enriched_lake(spark, folder, ("email",)), EMAIL, HOUR)


def hourly_bytes_by_app(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_bytes(enriched_lake(spark, folder, ()), APP, HOUR)


def hourly_bytes_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_bytes(enriched_lake(spark, folder, ()), USER, HOUR)


def hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Antenna, e-mail and app hourly totals in one table (one aggregation)."""
    return combined_bytes(enriched_lake(spark, folder, ("email",)), HOURLY_METRICS, HOUR)


def users_over_quota(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.users_over_quota(enriched_lake(spark, folder), HOUR)


def five_minute_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The speed layer's three five-minute metrics recomputed over the whole lake."""
    return combined_bytes(enriched_lake(spark, folder, ()), FIVE_MINUTE_METRICS, FIVE_MINUTES)


# --- usage reports ------------------------------------------------------------


def hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.hourly_event_counts(tables.read_lake(spark, folder))


def top_apps_per_antenna(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.top_apps_per_antenna(enriched_lake(spark, folder, ()))


def antenna_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.antenna_peak_hour(enriched_lake(spark, folder, ()))


def distinct_users_per_antenna(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.distinct_users_per_antenna(enriched_lake(spark, folder, ()))


def approx_distinct_users_per_antenna(spark: SparkSession, folder: str) -> DataFrame:
    tasks = task_count(spark, tables.read_lake(spark, folder).count(), EVENTS_PER_SKETCH_TASK)
    return usage_reports.approx_distinct_users_per_antenna(enriched_lake(spark, folder, ()), tasks=tasks)


def app_share_by_antenna(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.app_share_by_antenna(enriched_lake(spark, folder, ()))


def heavy_users_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.heavy_users_top_k(enriched_lake(spark, folder, ()))


def daily_bytes_by_app(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.daily_bytes_by_app(enriched_lake(spark, folder, ()))


def daily_bytes_by_email(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.daily_bytes_by_email(enriched_lake(spark, folder))


def app_usage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.app_usage_quantiles(enriched_lake(spark, folder, ()))


def quota_breach_days(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.quota_breach_days(users_over_quota(spark, folder))


def quota_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.quota_tier_summary(enriched_lake(spark, folder))


def unknown_user_events(spark: SparkSession, folder: str) -> DataFrame:
    lake = tables.read_lake(spark, folder)
    return usage_reports.unknown_user_events(unknown_user_rows(lake, tables.read_users(spark, folder)))


def hot_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.hot_user_ids(tables.read_lake(spark, folder))


def lake_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.lake_partition_counts(tables.read_lake(spark, folder))


def app_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return usage_reports.app_name_variants(tables.read_lake(spark, folder))


# --- consistency checks -------------------------------------------------------


def hourly_totals_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return consistency.hourly_totals_reconciliation(hourly_metrics(spark, folder))


def five_minute_rollup_check(spark: SparkSession, folder: str) -> DataFrame:
    enriched = enriched_lake(spark, folder, ())
    hourly = windowed_bytes(enriched, ANTENNA, HOUR)
    five = windowed_bytes(enriched, ANTENNA, FIVE_MINUTES)
    return consistency.five_minute_rollup_check(hourly, five)


# --- user dimension -----------------------------------------------------------


def duplicate_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    return dimension.duplicate_user_ids(tables.read_users(spark, folder))


def shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    return dimension.shared_emails(tables.read_users(spark, folder))


def user_feed_changes(spark: SparkSession, folder: str) -> DataFrame:
    return dimension.classify_feed(tables.read_users(spark, folder), tables.read_user_feed(spark, folder))


# --- telemetry ----------------------------------------------------------------


def antenna_metric_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.antenna_metric_hourly_stats(tables.read_telemetry(spark, folder))


def hourly_location_stats(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.hourly_location_stats(tables.read_telemetry(spark, folder))


def antenna_location_variants(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.antenna_location_variants(tables.read_telemetry(spark, folder))


def antenna_load_vs_devices(spark: SparkSession, folder: str) -> DataFrame:
    hourly = windowed_bytes(enriched_lake(spark, folder, ()), ANTENNA, HOUR)
    return telemetry.antenna_load_vs_devices(hourly, tables.read_telemetry(spark, folder))


# --- feed diagnostics ---------------------------------------------------------


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return feed.decode_messages(tables.read_messages(spark, folder))


def message_validation(spark: SparkSession, folder: str) -> DataFrame:
    return feed.message_validation(tables.read_messages(spark, folder))


def key_id_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return feed.key_id_mismatch(tables.read_messages(spark, folder))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    return feed.redelivered_messages(tables.read_messages(spark, folder))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    return feed.partition_load(tables.read_messages(spark, folder))


def future_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return feed.future_event_times(tables.read_messages(spark, folder))


def ingest_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return feed.ingest_delay_quantiles(tables.read_messages(spark, folder))


# --- forecasting --------------------------------------------------------------


def next_hour_quota_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.next_hour_quota_forecast(enriched_lake(spark, folder), tables.read_users(spark, folder))


def quota_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """For every hour of the lake, the warnings the forecast would have given and how many came true."""
    return forecast.forecast_backtest(enriched_lake(spark, folder))


# --- network planning ---------------------------------------------------------

OUTAGE_PERIOD = (datetime(2026, 9, 1, tzinfo=timezone.utc), datetime(2026, 9, 15, tzinfo=timezone.utc))


def antenna_p95_load(spark: SparkSession, folder: str) -> DataFrame:
    return network_planning.antenna_p95_load(enriched_lake(spark, folder, ()))


def antenna_peak_users(spark: SparkSession, folder: str) -> DataFrame:
    return network_planning.antenna_peak_users(tables.read_lake(spark, folder), tables.read_users(spark, folder))


def antenna_outages(spark: SparkSession, folder: str, period: tuple[datetime, datetime] = OUTAGE_PERIOD) -> DataFrame:
    return network_planning.antenna_outages(tables.read_lake(spark, folder), *period)


def antenna_handovers(spark: SparkSession, folder: str) -> DataFrame:
    return network_planning.antenna_handovers(tables.read_lake(spark, folder))


def distinct_users_by_period(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Summarise every hour of the lake to ``summaries``, replacing those hours there, and answer all periods from that table."""
    summaries = summaries or scratch_folder(spark, "user-sketches")
    sketches = network_planning.user_sketches(enriched_lake(spark, folder, ()))
    write_partitioned(sketches.select("*", *partition_parts("timestamp")), summaries)
    return network_planning.distinct_users_by_period(spark.read.schema(sketches.schema).parquet(summaries))


# --- sessions and past quotas -------------------------------------------------


def usage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.usage_sessions(tables.read_lake(spark, folder))


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.user_history(tables.read_users(spark, folder), tables.read_user_feed(spark, folder))


def quota_breaches_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history.quota_breaches_as_of(feed.decode_events(tables.read_messages(spark, folder)), user_history(spark, folder))
