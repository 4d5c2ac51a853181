"""Enrichment of usage events with the user dimension.

The join is an inner equi-join on ``id`` with bag semantics: every event meets
every user row of its id, so a user listed twice doubles that user's bytes and
events of unknown or null ids disappear from every metric.  Only the dimension
columns a caller needs are carried through the join.

Join strategy.  The dimension is broadcast only after its size has been
measured and found below the session's broadcast threshold
(``spark.sql.autoBroadcastJoinThreshold``).  Beyond that it is a shuffle join in
tasks of a fixed number of rows, so that a task's memory does not grow with the
lake; the events of a hot id (a gateway account can hold a large share of all
events) are spread over several keys and only its dimension rows are repeated
once per key, so the result is unchanged.  The join is pinned to sort-merge so
that a small file estimate cannot broadcast a dimension whose measured size is
over the limit.  The events of a live stream cannot be counted beforehand; there,
known hot ids can be salted over ``salt_buckets`` keys.  A stored feed is counted
before it is streamed (``stream_spread``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netmeter.schemas import EVENT_COLUMNS

USER_ATTRIBUTES = ("name", "email", "quota")

# Per-row bound of an UnsafeRow beyond its string bytes: null bitset, one
# eight-byte slot per field, word padding of each string, hash-table entry.
_ROW_OVERHEAD_BYTES = 96


def broadcast_threshold(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes; -1 disables broadcasting."""
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(value).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def measured_size_bytes(df: DataFrame) -> int:
    """Upper bound of the in-memory size of ``df``'s rows, from one aggregate.

    Sums the UTF-8 length of every string column plus a fixed per-row
    overhead.  It scans the (small) dimension once; the scan is pruned to the
    columns of ``df``.
    """
    lengths = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        for f in df.schema.fields
        if f.dataType.simpleString() in ("string", "binary")
    ]
    width = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for length in lengths:
        width = width + length
    total = df.agg(F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return int(total["bytes"])


def sized_for_broadcast(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when its measured size is within ``limit``, else ``df`` for a sort-merge join."""
    limit = broadcast_threshold(df) if limit is None else limit
    if limit is not None and limit > 0 and measured_size_bytes(df) <= limit:
        return F.broadcast(df)
    return df.hint("merge")


def user_side(users: DataFrame, attributes: Sequence[str] = USER_ATTRIBUTES) -> DataFrame:
    """The dimension narrowed to ``id`` and the attributes a caller needs."""
    return users.select("id", *attributes).where(F.col("id").isNotNull())


SALT = "_salt"
#: Rows that one task of a shuffled batch join handles.
ROWS_PER_TASK = 500_000


def task_count(spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks of at most ``rows_per_task`` rows, and at least one for each core."""
    return max(-(-rows // rows_per_task), spark.sparkContext.defaultParallelism)


def salted_join(events: DataFrame, dimension: DataFrame, hot_ids: Sequence[str], salt_buckets: int, tasks: int | None = None) -> DataFrame:
    """Inner join on ``id`` with the events of ``hot_ids`` spread over ``salt_buckets`` tasks.

    A hot id's events get a salt from a hash of their content; its dimension
    rows are repeated once per salt value.  Every other id keeps salt 0, so
    each event still meets each of its user rows exactly once.  Without hot ids
    there is no salt: Spark drops a constant from the join's keys, and would then
    deal both sides anew.
    """
    if not hot_ids:
        if tasks:
            events, dimension = events.repartition(tasks, "id"), dimension.repartition(tasks, "id")
        return events.join(dimension, on="id", how="inner")
    hot = F.col("id").isin(list(hot_ids))
    content = F.xxhash64(*[F.col(c) for c in events.columns])
    # Both salts are ints: keys of different types would be shuffled again, into tasks of any size.
    salt = F.pmod(content, F.lit(salt_buckets)).cast("int")
    salted_events = events.withColumn(SALT, F.when(hot, salt).otherwise(F.lit(0)))
    spread = F.when(hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_dimension = dimension.withColumn(SALT, F.explode(spread))
    if tasks:
        salted_events, salted_dimension = (side.repartition(tasks, "id", SALT) for side in (salted_events, salted_dimension))
    return salted_events.join(salted_dimension, on=["id", SALT], how="inner").drop(SALT)


def join_spread(events: DataFrame, dimension: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> dict[str, object]:
    """The arguments with which :func:`salted_join` has tasks of about ``rows_per_task`` rows, however many events one id has.

    Counts the events per id, and salts the ids with more than a quarter of a task.
    """
    share = max(1, rows_per_task // 4)
    per_id = events.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("events"))
    # At most one id for every ``share`` events reaches the driver.
    hot = F.collect_list(F.when(F.col("events") > share, F.col("id")))
    total, most, hot_ids = per_id.agg(F.coalesce(F.sum("events"), F.lit(0)), F.coalesce(F.max("events"), F.lit(0)), hot).first()
    tasks = task_count(events.sparkSession, total + dimension.count(), rows_per_task)
    return {"hot_ids": hot_ids, "salt_buckets": max(1, -(-most // share)), "tasks": tasks}


def spread_join(events: DataFrame, dimension: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Inner join on ``id`` in tasks of about ``rows_per_task`` rows.  Counts the events first."""
    return salted_join(events, dimension.hint("merge"), **join_spread(events, dimension, rows_per_task))


def stream_spread(stored: DataFrame, users: DataFrame, attributes: Sequence[str] = ()) -> dict[str, object]:
    """Arguments of :func:`enrich` for a stream over the events ``stored``, which unlike the stream itself can be counted.

    There are none if the users are small enough to broadcast.
    """
    dimension = user_side(users, attributes)
    return {} if measured_size_bytes(dimension) <= broadcast_threshold(dimension) else join_spread(stored, dimension)


def enrich(
    events: DataFrame,
    users: DataFrame,
    attributes: Sequence[str] = USER_ATTRIBUTES,
    broadcast_limit: int | None = None,
    hot_ids: Sequence[str] = (),
    salt_buckets: int = 16,
    tasks: int | None = None,
) -> DataFrame:
    """Inner-join events to their user rows on ``id``.

    Output: the event columns in their order, then ``attributes``.  Works on
    batch and streaming events alike (a stream-static join is stateless).
    ``hot_ids`` (for example from ``hot_user_ids``) are salted when the
    dimension is too large to broadcast, and the join then has ``tasks`` tasks if given.
    """
    dimension = user_side(users, attributes)
    limit = broadcast_threshold(dimension) if broadcast_limit is None else broadcast_limit
    small = limit > 0 and measured_size_bytes(dimension) <= limit
    if small:
        joined = events.join(F.broadcast(dimension), on="id", how="inner")
    elif hot_ids or tasks:
        joined = salted_join(events, dimension.hint("merge"), hot_ids, salt_buckets, tasks)
    elif events.isStreaming:
        joined = events.join(dimension.hint("merge"), on="id", how="inner")
    else:
        joined = spread_join(events, dimension)
    event_cols = [c for c in events.columns if c != "id"]
    ordered = [c for c in EVENT_COLUMNS if c in events.columns] + [c for c in event_cols if c not in EVENT_COLUMNS]
    return joined.select(*ordered, *attributes)


def unknown_user_rows(events: DataFrame, users: DataFrame, broadcast_limit: int | None = None) -> DataFrame:
    """Events whose id is null or matches no user row (they count in no metric)."""
    ids = users.select("id").where(F.col("id").isNotNull()).distinct()
    ids = sized_for_broadcast(ids, broadcast_limit)
    return events.join(ids, on="id", how="left_anti").select(*events.columns)
