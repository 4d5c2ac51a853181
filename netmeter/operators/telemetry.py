"""Antenna telemetry: hourly statistics per metric and location, location checks.

A reading of -1 comes from firmware that could not count.  The general
statistics keep it as an ordinary value (they describe what was reported);
the load-per-device report excludes it, since it is not a device count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netmeter.functions.time import hour_start

DEVICES_COUNT = "devices_count"


def antenna_metric_hourly_stats(telemetry: DataFrame) -> DataFrame:
    """Count, readings, mean, max and min of every metric per antenna and hour."""
    rows = telemetry.where(F.col("timestamp").isNotNull())
    return rows.groupBy("id", "metric", hour_start("timestamp").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("value").alias("readings"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
    )


def hourly_location_stats(telemetry: DataFrame) -> DataFrame:
    """Average, maximum and minimum device counts per reported location and hour."""
    rows = telemetry.where((F.col("metric") == F.lit(DEVICES_COUNT)) & F.col("timestamp").isNotNull())
    return rows.groupBy("location", hour_start("timestamp").alias("date")).agg(
        F.avg("value").alias("avg_devices_count"),
        F.max("value").alias("max_devices_count"),
        F.min("value").alias("min_devices_count"),
    )


def antenna_location_variants(telemetry: DataFrame) -> DataFrame:
    """Antennas reporting more than one location string."""
    rows = telemetry.where(F.col("id").isNotNull() & F.col("location").isNotNull())
    grouped = rows.groupBy("id").agg(
        F.sort_array(F.collect_set("location")).alias("locations"), F.count(F.lit(1)).alias("reports")
    )
    return grouped.where(F.size("locations") >= 2)


def hourly_devices(telemetry: DataFrame) -> DataFrame:
    """Mean valid device count per antenna and hour (readings below 0 excluded)."""
    rows = telemetry.where(
        (F.col("metric") == F.lit(DEVICES_COUNT))
        & F.col("value").isNotNull()
        & (F.col("value") >= 0)
        & F.col("id").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    return rows.groupBy(hour_start("timestamp").alias("timestamp"), F.col("id").alias("antenna_id")).agg(
        F.avg("value").alias("avg_devices")
    )


def antenna_load_vs_devices(hourly_antenna: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Bytes per connected device for every antenna-hour with both bytes and telemetry."""
    load = hourly_antenna.where(F.col("id").isNotNull()).select(
        "timestamp", F.col("id").alias("antenna_id"), F.col("value").alias("bytes")
    )
    devices = hourly_devices(telemetry)
    per_device = F.when(F.col("avg_devices") != 0, F.col("bytes").cast("double") / F.col("avg_devices"))
    return load.join(devices, on=["timestamp", "antenna_id"], how="inner").select(
        "timestamp", "antenna_id", "bytes", "avg_devices", per_device.alias("bytes_per_device")
    )
