"""The speed layer: five-minute byte totals from the live feed, plus the lake.

``start_speed_layer`` starts two queries on the feed:

* the lake ingest (``netmeter.streaming.lake_ingest``): every message, no join;
* the metrics query: decode, inner-join to the user dimension, a one-minute
  watermark on event time, and five-minute sums per antenna, user id and app
  in append mode, so each window is written once, after the watermark passes
  its end, to one metrics table.

The three metrics share one stateful aggregation: each joined row is fanned
out into ``(type, key)`` pairs and summed per window, type and key.  They see
the same joined rows, so they share one watermark, and the feed is read and
decoded once instead of once per metric.  Each query has its own checkpoint,
so a restart resumes without losing open windows or repeating written rows.

The dimension side of the join is re-read by Spark for every micro-batch
when it comes from JDBC, so user changes apply to new events (a Parquet
dimension is listed once, when the query starts); it is broadcast only after
its size has been checked.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netmeter.functions.decode import decoded_columns
from netmeter.functions.time import FIVE_MINUTES
from netmeter.operators.enrich import enrich
from netmeter.operators.metrics import FIVE_MINUTE_METRICS, Metric, users_over_quota
from netmeter.schemas import METRIC_COLUMNS
from netmeter.sinks.tables import AppendOnlyTable, replay_safe_append
from netmeter.streaming.lake_ingest import start_lake_ingest, start_quarantine
from netmeter.streaming.queries import with_trigger

WATERMARK_DELAY = "1 minute"


def enriched_stream(
    messages: DataFrame,
    users: DataFrame,
    attributes: Sequence[str] = (),
    future_tolerance: str | None = None,
    hot_ids: Sequence[str] = (),
) -> DataFrame:
    """Decoded feed events joined to their user rows (stateless stream-static join).

    ``future_tolerance`` (for example ``"1 hour"``) optionally drops events
    stamped further than that after their broker time, such as epoch
    milliseconds read as seconds, which would otherwise push the watermark
    past all real data.  It is off by default.  ``hot_ids`` are salted in
    the join when the dimension is too large to broadcast.
    """
    decoded = messages.select(F.col("timestamp").alias("broker_time"), decoded_columns("value"))
    if future_tolerance:
        decoded = decoded.where(
            F.col("timestamp").isNull() | (F.col("timestamp") <= F.col("broker_time") + F.expr(f"INTERVAL {future_tolerance}"))
        )
    return enrich(decoded.drop("broker_time"), users, attributes, hot_ids=hot_ids)


def first_copies(events: DataFrame, length: str = FIVE_MINUTES, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Events with the message's ``key`` and ``value``, each redelivered message once.

    Messages equal in key and value, to the byte, are one.  A message is remembered, by its digest, until the
    watermark closes the window of its event time.  A copy that arrives after that is late and counts nowhere, so
    the memory stays bounded and repeats still change nothing.  The event time is returned as its ``window``.
    """
    timed = events.withWatermark("timestamp", delay).withColumn("window", F.window("timestamp", length)).drop("timestamp")
    return timed.withColumn("digest", F.sha2("value", 256)).dropDuplicates(["key", "digest", "window"]).drop("digest")


def windowed_totals(
    enriched: DataFrame,
    metrics: Sequence[Metric] = FIVE_MINUTE_METRICS,
    length: str = FIVE_MINUTES,
    delay: str | None = WATERMARK_DELAY,
) -> DataFrame:
    """Watermarked window sums of several metrics in one stateful aggregation.

    Without a ``delay``, ``enriched`` has a ``window`` with a watermark in place of the event time.
    """
    variants = [
        F.struct(F.lit(m.label).alias("type"), F.col(m.id_column).cast("string").alias("key")) for m in metrics
    ]
    marked = enriched.withWatermark("timestamp", delay) if delay else enriched
    window = F.window("timestamp", length).alias("window") if delay else F.col("window")
    fanned = marked.select(
        window, "bytes", F.explode(F.array(*variants)).alias("m")
    )
    summed = fanned.groupBy("window", F.col("m.type").alias("type"), F.col("m.key").alias("key")).agg(
        F.sum("bytes").alias("value")
    )
    return summed.select(F.col("window.start").alias("timestamp"), F.col("key").alias("id"), "value", "type")


def quota_alerts(enriched: DataFrame, length: str = "1 hour", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Users over quota per closed hour, from the live feed."""
    return users_over_quota(enriched.withWatermark("timestamp", delay), length)


def start_table_writer(
    rows: DataFrame,
    sink: str | AppendOnlyTable,
    checkpoint: str,
    trigger: Mapping | None = None,
    scope_keys: Sequence[str] = ("timestamp", "type"),
    query_name: str | None = None,
) -> StreamingQuery:
    """Append the closed-window rows of ``rows`` to a table.

    A path gives a Parquet file sink (exactly once through its metadata log).
    An ``AppendOnlyTable`` (a JDBC table) is written per micro-batch with a
    replay-safe append scoped to the batch's windows, so a batch replayed
    after a failure adds nothing twice.
    """
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if isinstance(sink, str):
        return with_trigger(writer.format("parquet"), trigger).start(sink)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        replay_safe_append(sink, batch, scope_keys)

    return with_trigger(writer.foreachBatch(write_batch), trigger).start()


def start_speed_layer(
    spark: SparkSession,
    messages: DataFrame,
    users: DataFrame | Callable[[], DataFrame],
    lake_root: str,
    metrics_sink: str | AppendOnlyTable,
    checkpoint_root: str,
    trigger: Mapping | None = None,
    alerts_sink: str | AppendOnlyTable | None = None,
    quarantine_path: str | None = None,
    future_tolerance: str | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the lake ingest and the five-minute metrics query; return all queries started.

    Optional extras, each its own query with its own checkpoint: hourly
    quota alerts (``alerts_sink``) and a quarantine table of messages that
    do not decode into a complete event (``quarantine_path``).
    ``state_partitions`` sets the number of state-store partitions of the
    aggregations; it is fixed by a query's first run and kept in its
    checkpoint, so it should be sized for the expected number of open
    windows and keys before the first start.
    """
    if state_partitions:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            return start_speed_layer(
                spark, messages, users, lake_root, metrics_sink, checkpoint_root, trigger,
                alerts_sink, quarantine_path, future_tolerance, None,
            )
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    root = checkpoint_root.rstrip("/")
    dimension = users() if callable(users) else users
    queries = [start_lake_ingest(messages, lake_root, trigger)]
    totals = windowed_totals(enriched_stream(messages, dimension, (), future_tolerance))
    queries.append(start_table_writer(totals.select(*METRIC_COLUMNS), metrics_sink, f"{root}/metrics", trigger))
    if alerts_sink is not None:
        alerts = quota_alerts(enriched_stream(messages, dimension, ("email", "quota"), future_tolerance))
        queries.append(start_table_writer(alerts, alerts_sink, f"{root}/alerts", trigger, scope_keys=("timestamp",)))
    if quarantine_path is not None:
        queries.append(start_quarantine(messages, quarantine_path, f"{root}/quarantine", trigger))
    return queries
