"""Forecast of the users who will exceed their quota in the next hour, and its back-test.

Usage comes in bursts, so a mean of the last hours says little about the next
one.  How often a user exceeded the quota before, how busy that hour of the day is for
all users, and whether the user is over quota right now say more.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netmeter.functions.time import LakeHour
from netmeter.operators.enrich import sized_for_broadcast
from netmeter.session import checkpoint_root, stored

HOUR_SECONDS = 3600
#: A user over quota in the hour just before is this much likelier to be over in the next one.
ONGOING = 2.0
#: Shares of a shorter history are taken as if it had so many hours.
LEAST_HOURS = 24


def breach_chance(hours_over: Column, hours: Column, busy: Column, ongoing: Column) -> Column:
    """Chance to exceed the quota after ``hours_over`` breaches in ``hours`` hours, in an hour that is ``busy`` times the average."""
    share = hours_over / F.greatest(hours, F.lit(LEAST_HOURS)).cast("double")
    return F.least(F.lit(1.0), share * busy * F.when(ongoing, ONGOING).otherwise(1.0))


def busy_factor(at_this_hour: Column, total: Column, hours: Column) -> Column:
    """How much more often users exceed their quota at this hour of the day than on average.

    One average day is added, so that a short history does not swing it.
    """
    average = total / hours
    return F.when(total > 0, (at_this_hour + average) / (F.floor(hours / 24) + 1) / average).otherwise(1.0)


def hourly_breaches(enriched: DataFrame) -> DataFrame:
    """``hour`` (since the epoch), ``id`` and ``over``: whether any user row of the id exceeded its quota then."""
    hour = F.floor(F.unix_seconds("timestamp") / HOUR_SECONDS).alias("hour")
    usage = enriched.where(F.col("timestamp").isNotNull()).groupBy(hour, "id", "email", "quota").agg(F.sum("bytes").alias("usage"))
    return usage.groupBy("hour", "id").agg(F.max(F.coalesce(F.col("usage") > F.col("quota"), F.lit(False))).alias("over"))


def next_hour_quota_forecast(
    enriched: DataFrame, users: DataFrame, after: str | datetime | None = None, days: int = 14, min_chance: float = 0.1
) -> DataFrame:
    """One row per user with a quota, idle ones included, for the hour that follows ``after``.

    ``after`` is an instant with a UTC offset; without it, the last hour with
    traffic of several users counts (a device with a wrong clock is alone in its hour).
    ``hours_over`` counts the hours of the past ``days`` in which the id was over quota, and
    ``chance`` follows from it by :func:`breach_chance`.  ``predicted_over`` marks chances of
    ``min_chance`` or more.  Without such an hour the forecast hour is null and all chances are zero.
    """
    checkpoint_root(enriched.sparkSession)
    hourly = hourly_breaches(enriched)
    if after is not None:
        hourly = hourly.where(F.col("hour") <= int(LakeHour.parse(after).start().timestamp()) // HOUR_SECONDS)
    hourly = hourly.checkpoint()
    shared = hourly.groupBy("hour").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    first, latest = shared.agg(F.min("hour"), F.max("hour")).first()
    last = latest if after is None else int(LakeHour.parse(after).start().timestamp()) // HOUR_SECONDS
    coming = None if last is None else last + 1
    start = coming if first is None else max(first, coming - 24 * days)
    hours = F.lit(1 if first is None else coming - start)

    breaches = hourly.where(F.col("over") & (F.col("hour") >= start) & (F.col("hour") < coming))
    same_hour = F.count(F.when((F.lit(coming) - F.col("hour")) % 24 == 0, True))
    total, at_this_hour = breaches.agg(F.count("*"), same_hour).first()
    history = breaches.groupBy("id").agg(F.count("*").alias("hours_over"), F.max("hour").alias("last"))
    listed = users.where(F.col("id").isNotNull() & F.col("quota").isNotNull()).select("id", "email", "quota").distinct()
    over = F.coalesce("hours_over", F.lit(0))
    chance = breach_chance(over, hours, busy_factor(F.lit(at_this_hour), F.lit(total), hours), F.col("last") == F.lit(last))
    return listed.join(history, "id", "left").select(
        F.timestamp_seconds(F.lit(coming).cast("long") * HOUR_SECONDS).alias("timestamp"),
        "id",
        "email",
        "quota",
        over.alias("hours_over"),
        chance.alias("chance"),
        (chance >= min_chance).alias("predicted_over"),
    )


def forecast_backtest(enriched: DataFrame, days: int = 14, min_chance: float = 0.1) -> DataFrame:
    """What :func:`next_hour_quota_forecast` would have warned of before each hour, and what came true.

    A row for each hour with traffic: ``timestamp``, ``over_quota`` (ids over quota in it),
    ``repeat_warned`` and ``repeat_hits`` (ids over quota in the hour before, and those of them over in this one
    too), ``warned`` and ``hits`` (the same for the forecast).

    All hours are judged in one pass.  A forecast depends on the hour, and on the user only through the number
    of past breaches.  So each hour has a least number that raises a warning, and the users who
    have it are counted from the changes of all users' numbers up to that hour, not user by user.
    """
    checkpoint_root(enriched.sparkSession)
    span = 24 * days
    hourly = hourly_breaches(enriched).checkpoint()
    several = F.min("id") < F.max("id")
    hours = hourly.groupBy("hour").agg(F.count_if("over").alias("over_quota"), several.alias("several")).checkpoint()
    first = hours.where("several").agg(F.min("hour")).first()[0]
    known = F.coalesce(F.col("hour") >= F.lit(first).cast("long"), F.lit(False))

    # These windows hold one row an hour.
    counted = F.when(known, F.col("over_quota")).otherwise(0)
    past, past_days = Window.orderBy("hour").rangeBetween(-span, -1), Window.partitionBy(F.col("hour") % 24).orderBy("hour").rangeBetween(-span, -1)
    total, at_this_hour = F.coalesce(F.sum(counted).over(past), F.lit(0)), F.coalesce(F.sum(counted).over(past_days), F.lit(0))
    before = F.sum("over_quota").over(Window.orderBy("hour").rangeBetween(-1, -1))
    hours = hours.select("hour", "over_quota", F.coalesce(before, F.lit(0)).alias("repeat_warned"), total.alias("total"), at_this_hour.alias("same"))
    elapsed = F.greatest(F.lit(1), F.least(F.col("hour") - F.lit(first).cast("long"), F.lit(span)))
    hours = hours.withColumn("elapsed", F.coalesce(elapsed, F.lit(1))).withColumn("busy", busy_factor(F.col("same"), F.col("total"), F.col("elapsed")))
    hours = hours.withColumn("least", _least_breaches(min_chance, False)).withColumn("least_ongoing", _least_breaches(min_chance, True)).checkpoint()

    by_hour = Window.partitionBy("id").orderBy("hour")
    breaches = hourly.where("over").select(
        "id",
        "hour",
        F.coalesce(F.lag("hour").over(by_hour) == F.col("hour") - 1, F.lit(False)).alias("ongoing"),
        F.count(F.when(known, True)).over(by_hour.rangeBetween(-span, -1)).alias("before"),
        F.count(F.when(known, True)).over(by_hour.rangeBetween(1 - span, 0)).alias("after"),
        known.alias("known"),
    )
    breaches = stored(breaches, "breaches")
    limits = sized_for_broadcast(hours.select("hour", "least", "least_ongoing"))
    warned = F.col("before") >= F.when(F.col("ongoing"), F.col("least_ongoing")).otherwise(F.col("least"))
    hits = breaches.join(limits, "hour").groupBy("hour").agg(F.count_if(warned).alias("hits"), F.count_if("ongoing").alias("repeat_hits"))
    still = F.col("known") & (F.col("after") >= F.col("least_ongoing")) & (F.col("after") < F.col("least"))
    ongoing = breaches.withColumn("hour", F.col("hour") + 1).join(limits, "hour").groupBy("hour").agg(F.count_if(still).alias("ongoing_warned"))

    # Each breach raises its user's number in the next hour and lowers it again when it is too old.
    change = F.explode(F.array(*(F.struct((F.col("hour") + later).alias("hour"), F.lit(by).alias("by")) for later, by in ((1, 1), (span + 1, -1)))))
    changes = breaches.where("known").select("id", change.alias("change")).select("id", "change.*")
    number = F.sum("by").over(Window.partitionBy("id").orderBy("hour", "by").rowsBetween(Window.unboundedPreceding, 0))
    changes = changes.withColumn("least", F.greatest(number, number - F.col("by"))).groupBy("hour", "least").agg(F.sum("by").alias("by"))
    asked = hours.select("hour", "least", F.lit(0).cast("long").alias("by"), F.lit(True).alias("asked"))
    steps = asked.unionAll(changes.select("hour", "least", "by", F.lit(False)))
    up_to = Window.partitionBy("least").orderBy("hour").rangeBetween(Window.unboundedPreceding, 0)
    having = steps.withColumn("having", F.sum("by").over(up_to)).where("asked").select("hour", "having")

    joined = hours.join(having, "hour").join(hits, "hour", "left").join(ongoing, "hour", "left").na.fill(0)
    return joined.select(
        F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("timestamp"),
        "over_quota",
        "repeat_warned",
        "repeat_hits",
        (F.col("having") + F.col("ongoing_warned")).alias("warned"),
        "hits",
    )


def _least_breaches(min_chance: float, ongoing: bool) -> Column:
    """The least number of past breaches whose chance is ``min_chance`` or more."""
    def enough(number: Column) -> Column:
        return breach_chance(number, F.col("elapsed"), F.col("busy"), F.lit(ongoing)) >= min_chance

    about = min_chance * F.greatest(F.col("elapsed"), F.lit(LEAST_HOURS)) / F.col("busy") / (ONGOING if ongoing else 1.0)
    low = F.greatest(F.lit(1), F.floor(about) - 1).cast("long")
    return F.when(enough(low), low).when(enough(low + 1), low + 1).when(enough(low + 2), low + 2).otherwise(low + 3)
