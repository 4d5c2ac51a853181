"""The device feed as a stream.

In production the feed is a Kafka topic; ``kafka_feed`` only builds the
reader (the Kafka connector jar must be on the cluster's classpath).  The
same raw-message columns can come from files, which is how dumps of the
feed are replayed and how the jobs are exercised without a broker.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from netmeter.paths import is_file, path_exists
from netmeter.schemas import MESSAGE_SCHEMA
from netmeter.session import use_utc


def kafka_feed(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic``; lost offsets (retention) do not fail the query."""
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def message_files(
    spark: SparkSession,
    folder: str,
    name: str = "device_messages",
    max_files_per_trigger: int | None = None,
    schema: StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """Raw messages, or rows of another ``schema``, stored as Parquet files and read as a stream.

    ``folder/name.parquet`` may be a single file (it is then picked out of
    ``folder`` by name) or a folder of files that grows as dumps arrive.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder = folder.rstrip("/")
    single = f"{folder}/{name}.parquet"
    if is_file(single):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    if path_exists(single):
        return reader.parquet(single)
    return reader.parquet(f"{folder}/{name}")
