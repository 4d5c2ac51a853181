"""Reports whose users are too many to broadcast, with one gateway account that has most of the events."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from netmeter.functions.time import FIVE_MINUTES
from netmeter.operators import usage_reports
from netmeter.operators.enrich import enrich, spread_join
from netmeter.operators.metrics import FIVE_MINUTE_METRICS, combined_bytes

REPORTS = {
    "distinct_users_per_antenna": usage_reports.distinct_users_per_antenna,
    "five_minute_backfill": lambda enriched: combined_bytes(enriched, FIVE_MINUTE_METRICS, FIVE_MINUTES),
    "app_share_by_antenna": usage_reports.app_share_by_antenna,
    "top_apps_per_antenna": usage_reports.top_apps_per_antenna,
}


def _tables(spark):
    """6,000 made-up events, two thirds of them of one gateway, and users of whom one is listed twice."""
    number = F.col("number")
    events = spark.range(6000).withColumnRenamed("id", "number").select(
        F.timestamp_seconds(1_788_220_800 + number * 7).alias("timestamp"),
        F.when(number % 3 > 0, "gateway").otherwise(F.concat(F.lit("user-"), (number % 50).cast("string"))).alias("id"),
        F.concat(F.lit("cell-"), (number % 4).cast("string")).alias("antenna_id"),
        number.alias("bytes"),
        F.concat(F.lit("app-"), (number % 5).cast("string")).alias("app"),
    )
    users = spark.createDataFrame([("gateway",), ("user-3",), ("user-3",), (None,)] + [(f"user-{i}",) for i in range(40)], "id string")
    return events, users


def test_events_of_one_id_are_spread_over_tasks(spark):
    events, users = _tables(spark)
    joined = spread_join(events, users.where("id is not null"), rows_per_task=1000)
    sizes = [row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == events.join(users, "id").count() and max(sizes) < 3000


@pytest.mark.parametrize("gateway", [True, False])
def test_a_join_deals_its_rows_once(spark, gateway):
    events, users = _tables(spark)
    events = events.where(F.lit(gateway) | (F.col("id") != "gateway"))
    joined = spread_join(events, users.where("id is not null"), rows_per_task=100)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2 and "ENSURE_REQUIREMENTS" not in plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_are_the_same_when_users_are_not_broadcast(spark, monkeypatch, name):
    monkeypatch.setattr(spread_join, "__defaults__", (1000,))
    events, users = _tables(spark)
    shuffled = REPORTS[name](enrich(events, users, (), broadcast_limit=0))
    assert "_salt" in shuffled._jdf.queryExecution().executedPlan().toString()
    assert Counter(shuffled.collect()) == Counter(REPORTS[name](enrich(events, users, (), broadcast_limit=1 << 30)).collect())
