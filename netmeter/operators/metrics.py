"""Windowed byte totals: the metric table shared by the batch and speed layers.

Every metric sums ``bytes`` of enriched events per tumbling window and key and
emits long-format rows ``(timestamp, id, value, type)``: ``timestamp`` is the
window start, ``id`` what the metric is keyed by and ``type`` names it.

=========  ===============  =========  =======================
metric     group keys       id         type
=========  ===============  =========  =======================
antenna    antenna_id       antenna_id antenna_bytes_total
app        app              app        app_bytes_total
user       id               id         user_bytes_total
email      id, email        email      email_total_bytes
=========  ===============  =========  =======================

The e-mail metric groups by user id as well, so two accounts sharing an
e-mail give two rows.  Null keys form their own group, a null event time
belongs to no window and an all-null sum stays null.  The aggregation is
partial + final, so a hot key (a gateway account, a hub antenna) is combined
map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netmeter.functions.time import HOUR, window_start
from netmeter.schemas import METRIC_COLUMNS, QUOTA_REPORT_COLUMNS


@dataclass(frozen=True)
class Metric:
    name: str
    keys: tuple[str, ...]
    id_column: str
    label: str


# Metric labels as the metrics tables store them; note the word order of the
# e-mail label, which differs from the other three.
ANTENNA = Metric("antenna", ("antenna_id",), "antenna_id", "antenna_bytes_total")
APP = Metric("app", ("app",), "app", "app_bytes_total")
USER = Metric("user", ("id",), "id", "user_bytes_total")
EMAIL = Metric("email", ("id", "email"), "email", "email_total_bytes")

METRICS = {m.name: m for m in (ANTENNA, APP, USER, EMAIL)}
HOURLY_METRICS = (ANTENNA, EMAIL, APP)
FIVE_MINUTE_METRICS = (ANTENNA, USER, APP)


def windowed_bytes(enriched: DataFrame, metric: Metric, length: str = HOUR) -> DataFrame:
    """Sum of bytes per window of ``length`` and the metric's keys (batch input)."""
    grouped = enriched.groupBy(window_start("timestamp", length).alias("timestamp"), *metric.keys)
    return grouped.agg(F.sum("bytes").alias("value")).select(
        "timestamp",
        F.col(metric.id_column).alias("id"),
        F.col("value"),
        F.lit(metric.label).alias("type"),
    )


def combined_bytes(enriched: DataFrame, metrics: Sequence[Metric], length: str = HOUR) -> DataFrame:
    """Several metrics in one aggregation: the union of ``windowed_bytes``.

    Each event is fanned out once per metric into ``(type, key, user)`` and
    the whole set is summed by one shuffle, instead of one scan, join and
    shuffle per metric.  ``user`` is the user id for the e-mail metric, which
    keeps accounts that share an e-mail apart, and null for the others.
    """
    variants = []
    for metric in metrics:
        user = F.col("id") if "id" in metric.keys and metric.id_column != "id" else F.lit(None).cast("string")
        variants.append(
            F.struct(
                F.lit(metric.label).alias("type"),
                F.col(metric.id_column).cast("string").alias("key"),
                user.alias("user"),
            )
        )
    fanned = enriched.select(
        window_start("timestamp", length).alias("timestamp"),
        "bytes",
        F.explode(F.array(*variants)).alias("m"),
    )
    summed = fanned.groupBy("timestamp", "m.type", "m.key", "m.user").agg(F.sum("bytes").alias("value"))
    return summed.select("timestamp", F.col("key").alias("id"), "value", "type")


# The finest grain every hourly output needs: per window, user row, antenna and app.
USAGE_GRAIN = ("id", "email", "quota", "antenna_id", "app")


def usage_grain(enriched: DataFrame, length: str = HOUR) -> DataFrame:
    """Bytes per window, user (id, e-mail, quota), antenna and app.

    Sums are associative, so every metric and the quota report can be
    finished from this pre-aggregate; it is the only aggregation that
    shuffles event-level data, and it is much smaller than the events.
    """
    return enriched.groupBy(window_start("timestamp", length).alias("timestamp"), *USAGE_GRAIN).agg(
        F.sum("bytes").alias("bytes")
    )


def users_over_quota(enriched: DataFrame, length: str = HOUR) -> DataFrame:
    """Users whose summed bytes in a window are strictly above their quota.

    Groups by window, user id, e-mail and quota, so a user listed with two
    quotas forms two groups.  Usage equal to the quota, a null quota and an
    all-null sum are never reported.
    """
    window = F.window("timestamp", length).alias("window")
    usage = enriched.groupBy(window, "id", "email", "quota").agg(F.sum("bytes").alias("usage"))
    return usage.where(F.col("usage") > F.col("quota")).select(
        "email", "usage", "quota", F.col("window.start").alias("timestamp")
    )


def as_metric_rows(df: DataFrame) -> DataFrame:
    return df.select(*METRIC_COLUMNS)


def as_quota_rows(df: DataFrame) -> DataFrame:
    return df.select(*QUOTA_REPORT_COLUMNS)
