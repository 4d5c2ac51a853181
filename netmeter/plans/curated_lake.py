"""Build a clean lake from the raw feed, and a quarantine of all other messages."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netmeter.functions.decode import decoded_columns, missing_fields
from netmeter.operators.feed import POSITION
from netmeter.plans.storage_jobs import lake_rows
from netmeter.schemas import EVENT_COLUMNS, LAKE_COLUMNS, LAKE_SCHEMA
from netmeter.session import checkpoint_root, scratch_folder
from netmeter.sinks.parquet import read_partitioned, write_partitioned
from netmeter.sources import tables

MESSAGE = ["key", "value", *POSITION]


def curate(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into complete events, each once, and the rest with its reason.

    Messages with equal key and value are one event delivered repeatedly; the one
    at the lowest position stays.  The reason is ``unparseable``, ``incomplete`` or ``repeat``.
    """
    checkpoint_root(messages.sparkSession)
    sent = messages.groupBy(*MESSAGE).agg(F.count("*").alias("copies"))
    sent = sent.select(*MESSAGE, "copies", decoded_columns("value")).withColumn("missing", F.size(missing_fields())).checkpoint()
    complete = sent.where("missing = 0")
    kept = complete.groupBy("key", "value").agg(F.min(F.struct(*POSITION, *EVENT_COLUMNS)).alias("first")).select("key", "value", "first.*")

    # Joined on the position too, so that a message delivered very often is no hot key.
    place = kept.select(*(F.col(c).alias(f"kept_{c}") for c in MESSAGE), F.lit(1).alias("kept"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in MESSAGE))
    left = complete.join(place, same, "left").withColumn("copies", F.col("copies") - F.coalesce("kept", F.lit(0)))
    reason = F.when(F.col("missing") == 0, "repeat").when(F.col("missing") == len(EVENT_COLUMNS), "unparseable").otherwise("incomplete")
    rest = left.select(sent.columns).unionAll(sent.where("missing > 0")).where("copies > 0")
    rest = rest.select(*POSITION, "value", reason.alias("reason"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
    return lake_rows(kept), rest


def curated_lake(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the clean lake and the quarantine table under ``root``, replacing those of an earlier run; return the lake.

    Raises ``RuntimeError`` if the two do not add up to the number of messages.
    """
    root = root or scratch_folder(spark, "curated")
    messages = tables.read_messages(spark, folder)
    lake, rest = curate(messages)
    write_partitioned(lake, f"{root}/lake", replace_all=True)
    write_partitioned(rest, f"{root}/quarantine", ("reason",), replace_all=True)
    written = read_partitioned(spark, f"{root}/lake", LAKE_SCHEMA).select(*LAKE_COLUMNS)
    found, expected = written.count() + spark.read.schema(rest.schema).parquet(f"{root}/quarantine").count(), messages.count()
    if found != expected:
        raise RuntimeError(f"{expected} messages gave {found} rows in the lake and the quarantine")
    return written
