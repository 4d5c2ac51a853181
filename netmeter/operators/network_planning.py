"""Reports for planning the network: load, presence, silences and movements per antenna."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netmeter.functions.time import FIVE_MINUTES, utc_day, window_start
from netmeter.operators.enrich import enrich, task_count
from netmeter.session import stored

DAY_WINDOWS = 288
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
#: Size of the distinct-user sketches: 2^13 registers, a standard error of about 1.2 %.
SKETCH_BITS = 13


def _micros(length: timedelta) -> int:
    return length // timedelta(microseconds=1)


def _month(time: str | Column) -> Column:
    return F.trunc(utc_day(time), "month")


def antenna_p95_load(enriched: DataFrame) -> DataFrame:
    """The 95th percentile of each antenna's five-minute loads per month, silent windows included.

    All windows of every day on which any antenna carried traffic count.  Silent ones have a load of 0; they
    are not created, but only shift the ranks of the loads above 0.
    """
    loads = enriched.where(F.col("timestamp").isNotNull()).groupBy("antenna_id", window_start("timestamp", FIVE_MINUTES).alias("window"))
    loads = loads.agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("load")).withColumn("month", _month("window"))
    days = loads.select("month", utc_day("window").alias("day")).distinct().groupBy("month").agg((F.count("*") * DAY_WINDOWS).alias("windows"))
    by_load = Window.partitionBy("month", "antenna_id")
    ranked = loads.join(F.broadcast(days), "month").select(  # one row a month
        "*", F.row_number().over(by_load.orderBy("load")).alias("rank"), F.count("*").over(by_load).alias("busy_windows")
    )
    silent = F.when(F.col("load") > 0, F.col("windows") - F.col("busy_windows")).otherwise(0)
    wanted = F.when(F.col("rank") + silent == F.ceil(F.col("windows") * 95 / 100), F.col("load"))
    most = F.greatest(F.max("load"), F.when(F.first("windows") > F.count("*"), F.lit(0)))
    return ranked.groupBy("month", "antenna_id").agg(
        F.first("windows").alias("windows"), F.count("*").alias("busy_windows"), F.coalesce(F.max(wanted), F.lit(0)).alias("p95_bytes"), most.alias("max_bytes")
    )


def _stays(events: DataFrame, idle: timedelta) -> DataFrame:
    """``id``, ``antenna_id``, ``first`` and ``last`` (microseconds) of every stay of a user on an antenna.

    Events are cut into slots of length ``idle``, within which a stay cannot end, so that a
    busy user is not ordered event by event.
    """
    length = _micros(idle)
    at = F.unix_micros("timestamp")
    slots = events.groupBy("id", "antenna_id", (at - F.pmod(at, F.lit(length))).alias("slot")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
    by_slot = Window.partitionBy("id", "antenna_id").orderBy("slot")
    begins = F.when(F.coalesce(F.col("first") - F.lag("last").over(by_slot) > length, F.lit(True)), F.col("first"))
    slots = slots.withColumn("begins", begins).withColumn("stay", F.last("begins", ignorenulls=True).over(by_slot))
    return slots.groupBy("id", "antenna_id", F.col("stay").alias("first")).agg(F.max("last").alias("last"))


def antenna_peak_users(lake: DataFrame, users: DataFrame, idle: timedelta = timedelta(minutes=30)) -> DataFrame:
    """The most users present on each antenna at one moment of each UTC day, and the first such moment.

    A known user stays on an antenna until a pause of more than ``idle``.  The arrivals and departures of an antenna are added up
    within each hour, beginning with the number of users carried over from the hours before, so a busy antenna is spread over many tasks.
    """
    seen = lake.where("timestamp IS NOT NULL AND antenna_id IS NOT NULL").select("timestamp", "id", "antenna_id")
    known = enrich(seen, users.select("id").distinct(), ())
    stays = _stays(known.repartition(task_count(lake.sparkSession, lake.count()), "id", "antenna_id"), idle)
    midnight = F.floor(F.col("first") / DAY_MICROS) * DAY_MICROS
    # Users who stay over midnight are present at the first instant of the next day.
    nights = F.when(F.col("last") >= midnight + DAY_MICROS, F.sequence(midnight + DAY_MICROS, F.col("last"), F.lit(DAY_MICROS)))
    nights = F.transform(F.coalesce(nights, F.array().cast("array<bigint>")), lambda at: F.struct(at.alias("at"), F.lit(0).alias("change")))
    ends = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("change")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change")))
    steps = stays.select("antenna_id", F.explode(F.concat(ends, nights)).alias("step")).groupBy("antenna_id", "step.at").agg(F.sum("step.change").alias("change"))
    steps = stored(steps.withColumn("hour", F.floor(F.col("at") / HOUR_MICROS)), "antenna-steps")

    earlier = Window.partitionBy("antenna_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy("antenna_id", "hour").agg(F.sum("change").alias("change"))
    carried = carried.select("antenna_id", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("antenna_id", "hour").orderBy("at")
    present = steps.withColumn("so_far", F.sum("change").over(within)).join(carried, ["antenna_id", "hour"])
    present = present.select("antenna_id", "at", (F.col("carried") + F.col("so_far")).alias("users"))
    peaks = present.groupBy(utc_day(F.timestamp_micros("at")).alias("day"), "antenna_id").agg(F.max(F.struct("users", (-F.col("at")).alias("since"))).alias("peak"))
    return peaks.where("peak.users > 0").select("day", "antenna_id", F.col("peak.users").alias("peak_users"), F.timestamp_micros(-F.col("peak.since")).alias("peak_at"))


def antenna_outages(lake: DataFrame, start: datetime, end: datetime, least_users: float = 4) -> DataFrame:
    """Silences of an antenna in hours in which it normally serves users.

    Normal is the median number of users at that hour of the day over the period from ``start`` up to ``end`` (full
    hours, with an offset).  A silence is reported if the normal numbers of its hours add up to ``least_users`` or more, so quiet nights are not.
    """
    first, last = (int(moment.timestamp()) // 3600 for moment in (start, end))
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    rows = lake.where(F.col("antenna_id").isNotNull() & (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    hours = rows.select("antenna_id", hour.alias("hour"), "id").distinct().groupBy("antenna_id", "hour").agg(F.count("id").alias("users"))

    # Days without a row count as 0 in the median.
    found, days = F.sort_array(F.collect_list("users")), _times_of_day(F.lit(first), F.lit(last), F.col("of_day"))
    levels = hours.groupBy("antenna_id", (F.col("hour") % 24).alias("of_day")).agg(found.alias("found")).withColumn("silent", days - F.size("found"))

    def ranked(rank: Column) -> Column:
        return F.coalesce(F.get("found", (rank - F.col("silent") - 1).cast("int")), F.lit(0))

    middle = (ranked(F.floor((days + 1) / 2)) + ranked(F.floor((days + 2) / 2))) / 2
    levels = levels.select("antenna_id", "of_day", middle.alias("level")).where("level > 0")

    edge = F.explode(F.array(F.lit(first - 1), F.lit(last)).cast("array<bigint>")).alias("hour")
    marks = hours.select("antenna_id", "hour").unionAll(hours.select("antenna_id").distinct().select("antenna_id", edge))
    gaps = marks.select("antenna_id", (F.lag("hour").over(Window.partitionBy("antenna_id").orderBy("hour")) + 1).alias("from"), F.col("hour").alias("to")).where(F.col("from") < F.col("to"))
    missed = F.col("level") * _times_of_day(F.col("from"), F.col("to"), F.col("of_day"))
    silences = gaps.join(levels, "antenna_id").groupBy("antenna_id", "from", "to").agg(F.sum(missed).alias("expected_users")).where(F.col("expected_users") >= least_users)
    return silences.select("antenna_id", *(F.timestamp_seconds(F.col(side) * 3600).alias(name) for side, name in (("from", "started_at"), ("to", "ended_at"))), "expected_users")


def _times_of_day(first: Column, last: Column, of_day: Column) -> Column:
    """How many hours from ``first`` up to ``last`` (hours since the epoch) are hour ``of_day`` of their day."""
    return F.floor((last - 1 - of_day) / 24) - F.floor((first - 1 - of_day) / 24)


def antenna_handovers(lake: DataFrame, idle: timedelta = timedelta(minutes=30)) -> DataFrame:
    """How often users moved from one antenna to another within ``idle``, and how many did.

    Each user's events are compared within slots of length ``idle``, and the last of a slot with the first of the next one, so that a
    gateway with a large part of all events is spread over many tasks.
    """
    at, length = F.unix_micros("timestamp"), _micros(idle)
    seen = lake.where("timestamp IS NOT NULL AND id IS NOT NULL AND antenna_id IS NOT NULL")
    seen = seen.select("id", F.floor(at / length).alias("slot"), F.struct(at.alias("at"), F.col("antenna_id").alias("antenna")).alias("place")).distinct()
    inside = seen.select("id", F.lag("place").over(Window.partitionBy("id", "slot").orderBy("place")).alias("before"), "place")
    slots = seen.groupBy("id", "slot").agg(F.min("place").alias("place"), F.max("place").alias("last"))
    between = slots.select("id", F.lag("last").over(Window.partitionBy("id").orderBy("slot")).alias("before"), "place")
    moved = (F.col("before.antenna") != F.col("place.antenna")) & (F.col("place.at") - F.col("before.at") <= length)
    moves = inside.unionAll(between).where(moved).groupBy(F.col("before.antenna").alias("from_antenna"), F.col("place.antenna").alias("to_antenna"), "id").agg(F.count("*").alias("moves"))
    return moves.groupBy("from_antenna", "to_antenna").agg(F.sum("moves").alias("handovers"), F.count("*").alias("users"))


def user_sketches(enriched: DataFrame) -> DataFrame:
    """A sketch of the distinct users of each antenna and hour; sketches of several hours can be merged."""
    hour = F.date_trunc("hour", "timestamp").alias("timestamp")
    return enriched.where(F.col("timestamp").isNotNull()).groupBy(hour, "antenna_id").agg(F.hll_sketch_agg("id", F.lit(SKETCH_BITS)).alias("users"))


def distinct_users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC day, week (from Monday) and month, for each antenna and for the whole network."""
    period = F.explode(F.array(*(F.struct(F.lit(name).alias("period"), F.to_date(F.date_trunc(name, "timestamp")).alias("start")) for name in ("day", "week", "month"))))
    merged = sketches.select(period.alias("of"), "antenna_id", "users").groupBy("of", "antenna_id").agg(F.hll_union_agg("users").alias("users"))
    network = merged.groupBy("of").agg(F.hll_union_agg("users").alias("users"))
    columns = ["of.period", "of.start", "scope", "antenna_id", F.greatest(F.lit(1), F.hll_sketch_estimate("users")).cast("long").alias("users_estimate")]
    whole = network.select("*", F.lit("network").alias("scope"), F.lit(None).cast("string").alias("antenna_id")).select(columns)
    return merged.withColumn("scope", F.lit("antenna")).select(columns).unionAll(whole)
