"""The user dimension: quality checks and idempotent loading of user records.

The dimension keeps current values only and has no key constraint, so an id
can appear more than once; every metric then counts that user's bytes once
per row.  Loading adds only ids not yet present and never changes or
removes existing rows, so loading the same records twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netmeter.operators.enrich import sized_for_broadcast
from netmeter.schemas import USER_COLUMNS
from netmeter.session import checkpoint_root

ATTRIBUTES = ("name", "email", "quota")


def duplicate_user_ids(users: DataFrame) -> DataFrame:
    """Ids listed more than once, with their number of distinct variants and quotas."""
    rows = users.where(F.col("id").isNotNull())
    grouped = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct(F.struct(*ATTRIBUTES)).alias("variant_count"),
        F.sort_array(F.collect_set("quota")).alias("quotas"),
    )
    return grouped.where(F.col("row_count") >= 2)


def shared_emails(users: DataFrame) -> DataFrame:
    """E-mail addresses held by two or more distinct user ids."""
    rows = users.where(F.col("id").isNotNull() & F.col("email").isNotNull())
    grouped = rows.groupBy("email").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return grouped.select("email", F.size("ids").cast("long").alias("user_count"), "ids").where(
        F.col("user_count") >= 2
    )


def latest_records(feed: DataFrame) -> DataFrame:
    """The most recently sent record of every non-null id in the feed.

    ``max_by`` is a partial aggregate, so an id sent many times is reduced
    map-side; among records tied on ``sent_at`` any one is kept.
    """
    rows = feed.where(F.col("id").isNotNull())
    latest = rows.groupBy("id").agg(
        F.max_by(F.struct(*ATTRIBUTES, "sent_at"), F.col("sent_at")).alias("r")
    )
    return latest.select("id", *[F.col(f"r.{c}").alias(c) for c in ATTRIBUTES], F.col("r.sent_at").alias("sent_at"))


def new_users(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows to add: the latest record of each feed id not yet in the dimension."""
    known = sized_for_broadcast(existing.select("id").where(F.col("id").isNotNull()).distinct())
    candidates = latest_records(feed)
    return candidates.join(known, on="id", how="left_anti").select(*USER_COLUMNS)


def load_users(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """The dimension after loading ``feed``: existing rows unchanged plus new ids."""
    return existing.select(*USER_COLUMNS).unionByName(new_users(existing, feed))


def classify_feed(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Label each feed id's latest record as new, unchanged or changed."""
    latest = latest_records(feed)
    dim = existing.where(F.col("id").isNotNull()).select(
        "id", *[F.col(c).alias(f"dim_{c}") for c in ATTRIBUTES], F.lit(1).alias("present")
    )
    same = F.col("dim_name").eqNullSafe(F.col("name")) & F.col("dim_email").eqNullSafe(F.col("email")) & F.col(
        "dim_quota"
    ).eqNullSafe(F.col("quota"))
    matched = latest.join(sized_for_broadcast(dim), on="id", how="left").groupBy("id", *ATTRIBUTES, "sent_at").agg(
        F.max("present").alias("present"), F.max(F.when(F.col("present") == 1, same.cast("int"))).alias("same")
    )
    status = (
        F.when(F.col("present").isNull(), F.lit("new"))
        .when(F.col("same") == 1, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return matched.select("id", status.alias("status"), "sent_at", *ATTRIBUTES)


def load_into(table, feed: DataFrame) -> DataFrame:
    """Append the feed's new users to a dimension table (an ``AppendOnlyTable``).

    Idempotent: a second load finds the ids present and appends nothing.
    The rows to add are checkpointed before the append so the append never
    reads the table it writes.  Returns the rows appended.
    """
    added = new_users(table.read(), feed)
    checkpoint_root(feed.sparkSession)
    added = added.checkpoint(eager=True)
    table.append(added)
    return added
