"""Cross-checks between metric outputs.

Both checks compare outputs that were computed independently, by stacking
them with a source tag and aggregating once per key, instead of joining:
a null key is then an ordinary group and no join side is materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netmeter.functions.time import hour_start
from netmeter.operators.metrics import ANTENNA, APP, EMAIL


def _sum_of(label_col: str, label: str) -> F.Column:
    return F.sum(F.when(F.col(label_col) == F.lit(label), F.col("value")))


def hourly_totals_reconciliation(hourly_metrics: DataFrame) -> DataFrame:
    """Per hour, the antenna, e-mail and app totals and whether they agree.

    ``hourly_metrics`` holds the long-format rows of the three hourly metrics.
    """
    totals = hourly_metrics.groupBy("timestamp").agg(
        _sum_of("type", ANTENNA.label).alias("antenna_total"),
        _sum_of("type", EMAIL.label).alias("email_total"),
        _sum_of("type", APP.label).alias("app_total"),
    )
    a, e, p = F.col("antenna_total"), F.col("email_total"), F.col("app_total")
    balanced = F.coalesce(a.isNotNull() & e.isNotNull() & p.isNotNull() & (a == e) & (e == p), F.lit(False))
    return totals.select("timestamp", "antenna_total", "email_total", "app_total", balanced.alias("balanced"))


def five_minute_rollup_check(hourly_antenna: DataFrame, five_minute_antenna: DataFrame) -> DataFrame:
    """Whether the twelve five-minute totals of each antenna-hour add up to its hourly total."""
    hourly = hourly_antenna.select(
        "timestamp", "id", F.col("value").alias("hourly"), F.lit(None).cast("long").alias("five"), F.lit(1).alias("h")
    )
    rolled = five_minute_antenna.select(
        hour_start("timestamp").alias("timestamp"),
        "id",
        F.lit(None).cast("long").alias("hourly"),
        F.col("value").alias("five"),
        F.lit(0).alias("h"),
    )
    both = hourly.unionByName(rolled).groupBy("timestamp", "id").agg(
        F.sum("hourly").alias("hourly_value"), F.sum("five").alias("five_minute_value"), F.max("h").alias("has_hourly")
    )
    hv, fv = F.col("hourly_value"), F.col("five_minute_value")
    equal = F.coalesce((hv == fv) | (hv.isNull() & fv.isNull()), F.lit(False))
    return both.where(F.col("has_hourly") == 1).select(
        "timestamp", "id", "hourly_value", "five_minute_value", equal.alias("equal")
    )
