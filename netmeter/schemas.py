"""Schemas of the feed, the lake, the dimension and the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The usage event carried in every feed payload, in the lake's column order.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("id", T.StringType(), True),
        T.StructField("antenna_id", T.StringType(), True),
        T.StructField("bytes", T.LongType(), True),
        T.StructField("app", T.StringType(), True),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Folder layout of the lake: UTC calendar parts of the event time.
PARTITION_COLUMNS = ["year", "month", "day", "hour"]

LAKE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField(c, T.IntegerType(), True) for c in PARTITION_COLUMNS]
)
LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("quota", T.LongType(), True),
    ]
)
USER_COLUMNS = [f.name for f in USER_SCHEMA.fields]

USER_FEED_SCHEMA = T.StructType(USER_SCHEMA.fields + [T.StructField("sent_at", T.TimestampType(), True)])

# Raw broker messages as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("id", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("metric", T.StringType(), True),
        T.StructField("value", T.LongType(), True),
    ]
)

# Long-format metric rows: `type` names what `id` identifies.
METRIC_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("id", T.StringType(), True),
        T.StructField("value", T.LongType(), True),
        T.StructField("type", T.StringType(), True),
    ]
)
METRIC_COLUMNS = [f.name for f in METRIC_SCHEMA.fields]

QUOTA_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("email", T.StringType(), True),
        T.StructField("usage", T.LongType(), True),
        T.StructField("quota", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)
QUOTA_REPORT_COLUMNS = [f.name for f in QUOTA_REPORT_SCHEMA.fields]
