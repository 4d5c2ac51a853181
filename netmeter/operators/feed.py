"""The raw device feed: decoding, validation and delivery diagnostics.

Every function takes broker messages (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ...) as a table or a stream and
returns a DataFrame; decoding is ``netmeter.functions.decode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netmeter.functions.decode import decoded_columns, missing_fields
from netmeter.schemas import EVENT_COLUMNS

POSITION = ["topic", "partition", "offset"]


def decode_events(messages: DataFrame, parse_tasks: int | None = None) -> DataFrame:
    """The five event fields of every message, nothing else (the lake's input).

    Parsing is the costly step of a feed job.  For a dump stored in few large
    row groups, ``parse_tasks`` deals its messages to that many tasks first.
    """
    messages = messages.repartition(parse_tasks) if parse_tasks else messages
    return messages.select(decoded_columns("value"))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each message's position and decoded event, one row per message.

    ``keep`` names further message columns to carry (``key``, ``value``);
    the broker ``timestamp`` is carried as ``msg_timestamp``.
    """
    carried = [F.col(c).alias(f"msg_{c}") if c == "timestamp" else F.col(c) for c in keep]
    return messages.select(*POSITION, *carried, decoded_columns("value"))


def message_validation(messages: DataFrame) -> DataFrame:
    """Messages whose payload does not decode into a complete event.

    ``problem`` is ``unparseable`` when all five fields are null and
    ``incomplete`` otherwise; ``missing`` lists the null fields in order.
    """
    decoded = decode_messages(messages, keep=("value",))
    missing = missing_fields()
    judged = decoded.select(*POSITION, "value", missing.alias("missing"))
    problem = F.when(F.size("missing") == len(EVENT_COLUMNS), F.lit("unparseable")).otherwise(F.lit("incomplete"))
    return judged.where(F.size("missing") > 0).select(*POSITION, "value", problem.alias("problem"), "missing")


def key_id_mismatch(messages: DataFrame) -> DataFrame:
    """Keyed messages whose key is not the decoded user id."""
    decoded = decode_messages(messages.where(F.col("key").isNotNull()), keep=("key",))
    key_text = F.col("key").cast("string")
    return decoded.where(~key_text.eqNullSafe(F.col("id"))).select(*POSITION, key_text.alias("key_text"), "id")


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once under the same key, compared as exact bytes.

    Most payloads are unique, so the payloads themselves are not shuffled
    for grouping: candidates are first found by (key, payload digest), which
    moves a few bytes per message, and only the messages of candidate groups
    are then grouped by their exact bytes.
    """
    rows = messages.where(F.col("value").isNotNull()).withColumn("digest", F.sha2(F.col("value"), 256))
    candidates = (
        rows.groupBy("key", "digest")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("key", "digest")
    )
    repeated = rows.join(
        candidates, on=[rows.key.eqNullSafe(candidates.key), rows.digest == candidates.digest], how="left_semi"
    )
    grouped = repeated.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    return grouped.where(F.col("copies") >= 2)


def partition_load(messages: DataFrame) -> DataFrame:
    """Spread of the feed over broker partitions and keys.

    Two aggregation levels, per (partition, key) then per partition, give the
    distinct keys and the hottest key's count without a distinct aggregate.
    """
    per_key = messages.groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("payload"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    keyed = F.col("key").isNotNull()
    per_partition = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"),
        F.sum("payload").alias("payload_bytes"),
        F.count(F.when(keyed, F.lit(1))).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).alias("null_keys"),
        F.max(F.when(keyed, F.col("n"))).alias("top_key"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    share = F.coalesce(F.col("top_key").cast("double") / F.col("messages").cast("double"), F.lit(0.0))
    return per_partition.select(
        "topic",
        "partition",
        F.col("messages").cast("long").alias("messages"),
        F.col("payload_bytes").cast("long").alias("payload_bytes"),
        "distinct_keys",
        F.col("null_keys").cast("long").alias("null_keys"),
        share.alias("top_key_share"),
        "first_seen",
        "last_seen",
    )


def future_event_times(messages: DataFrame, tolerance: str = "1 hour") -> DataFrame:
    """Events stamped more than ``tolerance`` after their broker time."""
    decoded = decode_messages(messages, keep=("timestamp",))
    ahead = F.col("timestamp") > F.col("msg_timestamp") + F.expr(f"INTERVAL {tolerance}")
    return decoded.where(F.col("timestamp").isNotNull() & ahead).select(
        *POSITION, F.col("timestamp").alias("event_time"), F.col("msg_timestamp").alias("broker_time"), "id"
    )


def delay_seconds(broker: str = "msg_timestamp", event: str = "timestamp") -> F.Column:
    """Broker time minus event time, in seconds (negative when stamped ahead)."""
    return (F.unix_micros(F.col(broker)) - F.unix_micros(F.col(event))).cast("double") / F.lit(1_000_000.0)


def ingest_delay_quantiles(messages: DataFrame, accuracy: int = 100_000, late_after_s: float = 60.0) -> DataFrame:
    """Approximate delay percentiles and the late share per broker partition."""
    decoded = decode_messages(messages, keep=("timestamp",)).where(F.col("timestamp").isNotNull())
    delays = decoded.select("topic", "partition", delay_seconds().alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.99, 0.999], accuracy)
    return delays.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        q.alias("q"),
        F.avg((F.col("delay") > F.lit(late_after_s)).cast("double")).alias("late_share"),
    ).select(
        "topic",
        "partition",
        "messages",
        F.col("q")[0].alias("p50_delay_s"),
        F.col("q")[1].alias("p99_delay_s"),
        F.col("q")[2].alias("p999_delay_s"),
        "late_share",
    )
