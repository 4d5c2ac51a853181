"""Usage reports over the lake: per hour, day, antenna, application and user.

All reports take DataFrames (the lake, or lake rows already joined to the
user dimension by ``netmeter.operators.enrich.enrich``) and return
DataFrames.  Aggregations are partial + final, so hot keys are combined
map-side; top-k reports rank with ``row_number`` under a filter, which Spark
plans as a partial group limit before the shuffle, so no group ever brings
more than k rows per map task to its reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netmeter.functions.time import HOUR, hour_start, utc_day
from netmeter.operators.metrics import ANTENNA, windowed_bytes


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("timestamp").isNotNull())


def hourly_event_counts(lake: DataFrame) -> DataFrame:
    """Raw lake health per hour, before any join."""
    return (
        _timed(lake)
        .groupBy(hour_start("timestamp").alias("timestamp"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("bytes").alias("total_bytes"),
            F.countDistinct("id").alias("distinct_ids"),
            F.countDistinct("antenna_id").alias("distinct_antennas"),
        )
    )


def app_bytes_per_antenna_hour(enriched: DataFrame) -> DataFrame:
    """Bytes per (hour, antenna, app) over rows with a time and bytes."""
    rows = _timed(enriched).where(F.col("bytes").isNotNull())
    return rows.groupBy(hour_start("timestamp").alias("timestamp"), "antenna_id", "app").agg(
        F.sum("bytes").alias("bytes")
    )


def top_apps_per_antenna(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The k applications with the most bytes per antenna and hour."""
    rows = enriched.where(F.col("antenna_id").isNotNull() & F.col("app").isNotNull())
    per_app = app_bytes_per_antenna_hour(rows)
    order = Window.partitionBy("timestamp", "antenna_id").orderBy(F.desc("bytes"), F.asc("app"))
    ranked = per_app.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("timestamp", "antenna_id", "rank", "app", "bytes")


def app_share_by_antenna(enriched: DataFrame) -> DataFrame:
    """Each application's share of its antenna's bytes per hour."""
    per_app = app_bytes_per_antenna_hour(enriched)
    total = F.sum("bytes").over(Window.partitionBy("timestamp", "antenna_id"))
    return per_app.select(
        "timestamp",
        "antenna_id",
        "app",
        "bytes",
        F.try_divide(F.col("bytes").cast("double"), F.when(total != 0, total).cast("double")).alias("share"),
    )


def antenna_peak_hour(enriched: DataFrame) -> DataFrame:
    """Each antenna's busiest hour (earliest on ties) and its number of active hours."""
    hourly = windowed_bytes(enriched, ANTENNA, HOUR).where(F.col("id").isNotNull() & F.col("value").isNotNull())
    best = F.max(F.struct(F.col("value"), (-F.unix_micros("timestamp")).alias("earliest"), F.col("timestamp")))
    return (
        hourly.groupBy(F.col("id").alias("antenna_id"))
        .agg(best.alias("peak"), F.count(F.lit(1)).alias("active_hours"))
        .select(
            "antenna_id",
            F.col("peak.timestamp").alias("timestamp"),
            F.col("peak.value").alias("bytes"),
            "active_hours",
        )
    )


def distinct_users_per_antenna(enriched: DataFrame) -> DataFrame:
    """Exact distinct users and joined events per antenna and hour."""
    return (
        _timed(enriched)
        .groupBy(hour_start("timestamp").alias("timestamp"), "antenna_id")
        .agg(F.countDistinct("id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def approx_distinct_users_per_antenna(enriched: DataFrame, rsd: float = 0.02, tasks: int | None = None) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per antenna and hour.

    The estimate is floored at 1 since every group has a user.  A relative standard deviation of 2% keeps
    each sketch at a few kilobytes while a 10% error stays several standard deviations away.

    Most antenna-hours have fewer events than a sketch has bytes.  With ``tasks``, the events are therefore brought together in
    that many tasks before any sketch is built, so that a task holds one sketch for each of its own antenna-hours only.
    """
    users = _timed(enriched).select(hour_start("timestamp").alias("timestamp"), "antenna_id", "id")
    if tasks:
        users = users.repartition(tasks, "timestamp", "antenna_id")
    return (
        users.groupBy("timestamp", "antenna_id")
        .agg(F.approx_count_distinct("id", rsd).alias("users_estimate"))
        .select("timestamp", "antenna_id", F.greatest(F.col("users_estimate"), F.lit(1)).cast("long").alias("users_estimate"))
    )


def heavy_users_top_k(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most bytes per UTC day, ties by id."""
    rows = _timed(enriched).where(F.col("bytes").isNotNull())
    daily = rows.groupBy(utc_day("timestamp").alias("day"), "id").agg(F.sum("bytes").alias("bytes"))
    order = Window.partitionBy("day").orderBy(F.desc("bytes"), F.asc("id"))
    ranked = daily.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "id", "bytes")


def daily_bytes_by_app(enriched: DataFrame) -> DataFrame:
    """Bytes, distinct users and events per UTC day and application."""
    return (
        _timed(enriched)
        .groupBy(utc_day("timestamp").alias("day"), "app")
        .agg(F.sum("bytes").alias("bytes"), F.countDistinct("id").alias("users"), F.count(F.lit(1)).alias("events"))
    )


def hourly_user_usage(enriched: DataFrame) -> DataFrame:
    """Usage per (hour, user id, e-mail, quota): the grouping of the quota report."""
    return (
        _timed(enriched)
        .groupBy(hour_start("timestamp").alias("timestamp"), "id", "email", "quota")
        .agg(F.sum("bytes").alias("usage"))
    )


def daily_bytes_by_email(enriched: DataFrame) -> DataFrame:
    """Daily statement per account: bytes, active hours and hours over quota.

    Two aggregation levels and no distinct: per (hour, id, e-mail, quota)
    then per (hour, id, e-mail), then per (day, id, e-mail).
    """
    usage = hourly_user_usage(enriched)
    hourly = usage.groupBy("timestamp", "id", "email").agg(
        F.sum("usage").alias("bytes"),
        F.max(F.coalesce(F.col("usage") > F.col("quota"), F.lit(False)).cast("int")).alias("over"),
    )
    return hourly.groupBy(utc_day("timestamp").alias("day"), "id", "email").agg(
        F.sum("bytes").alias("bytes"),
        F.count(F.lit(1)).alias("active_hours"),
        F.sum("over").cast("long").alias("over_quota_hours"),
    )


def app_usage_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of bytes per event for each application."""
    rows = enriched.where(F.col("app").isNotNull() & F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("app").agg(F.count(F.lit(1)).alias("events"), q.alias("q")).select(
        "app",
        "events",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p95"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def quota_breach_days(over_quota: DataFrame) -> DataFrame:
    """Per UTC day and e-mail: hours over quota, worst usage and worst ratio."""
    ratio = F.try_divide(F.col("usage").cast("double"), F.col("quota").cast("double"))
    return over_quota.groupBy(utc_day("timestamp").alias("day"), "email").agg(
        F.count(F.lit(1)).alias("breaches"),
        F.max("usage").alias("worst_usage"),
        F.max(ratio).alias("worst_ratio"),
    )


def quota_tier_summary(enriched: DataFrame) -> DataFrame:
    """Per quota tier: user-hours, hours over quota and mean utilisation."""
    usage = hourly_user_usage(enriched.where(F.col("quota").isNotNull())).where(F.col("usage").isNotNull())
    utilisation = F.when(F.col("quota") > 0, F.col("usage").cast("double") / F.col("quota").cast("double"))
    return usage.groupBy("quota").agg(
        F.count(F.lit(1)).alias("user_hours"),
        F.count(F.when(F.col("usage") > F.col("quota"), F.lit(1))).alias("over_hours"),
        F.avg(utilisation).alias("mean_utilisation"),
    )


def unknown_user_events(unknown: DataFrame) -> DataFrame:
    """Traffic per hour that no metric counts: null or unknown user ids."""
    return (
        _timed(unknown)
        .groupBy(hour_start("timestamp").alias("timestamp"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("bytes").alias("bytes"),
            F.countDistinct("id").alias("distinct_ids"),
            F.count(F.when(F.col("id").isNull(), F.lit(1))).alias("null_ids"),
        )
    )


def hot_user_ids(lake: DataFrame, k: int = 20) -> DataFrame:
    """The k ids with the most lake rows, with their share of all rows.

    The per-id counts are ranked with an ordered limit (a per-partition top-k
    merged on one task), so only k rows per partition move; the total is one
    scalar from a separate count.
    """
    total = lake.count()
    per_id = lake.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes"))
    ordering = [F.desc("rows"), F.asc_nulls_last("id")]
    top = per_id.orderBy(*ordering).limit(k)
    # Numbering the k rows left after the limit needs no partitioning.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))
    share = F.col("rows").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return ranked.select("rank", "id", "rows", share.alias("share"), "bytes")


def hot_ids(lake: DataFrame, k: int = 20) -> list[str]:
    """The k non-null ids with the most lake rows, for salting a join (k values reach the driver)."""
    top = hot_user_ids(lake.where(F.col("id").isNotNull()), k)
    return [row["id"] for row in top.select("id").collect()]


def lake_partition_counts(lake: DataFrame) -> DataFrame:
    """Rows per stored hour partition, with null times and misfiled rows."""
    ts = F.col("timestamp")
    differs = ~(
        F.year(ts).eqNullSafe(F.col("year"))
        & F.month(ts).eqNullSafe(F.col("month"))
        & F.dayofmonth(ts).eqNullSafe(F.col("day"))
        & F.hour(ts).eqNullSafe(F.col("hour"))
    )
    return lake.groupBy("year", "month", "day", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ts.isNull(), F.lit(1))).alias("null_timestamps"),
        F.count(F.when(ts.isNotNull() & differs, F.lit(1))).alias("misfiled"),
    )


# Leading and trailing white space in the Unicode sense, for name normalisation.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalized_name(col: str) -> F.Column:
    """Trim white space at both ends and lower-case; accents and scripts kept."""
    return F.lower(F.regexp_replace(F.col(col), _EDGE_SPACE, ""))


def app_name_variants(lake: DataFrame) -> DataFrame:
    """Application names that differ only in case or surrounding white space.

    Rows are counted by raw name first, so only the few names are normalised.
    """
    names = lake.where(F.col("app").isNotNull()).groupBy("app").agg(F.count(F.lit(1)).alias("rows"))
    grouped = names.groupBy(normalized_name("app").alias("normalized")).agg(
        F.sort_array(F.collect_set("app")).alias("variants"), F.sum("rows").alias("rows")
    )
    return grouped.where(F.size("variants") >= 2)
