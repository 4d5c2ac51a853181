"""The decoded feed enriched with user records as messages arrive.

Each micro-batch is joined to the dimension as it stands when the batch
runs: the dimension is read afresh per batch, not frozen when the query
starts.  Every batch is written to its own folder named by batch id with
overwrite, so a batch replayed after a failure replaces its own output and
the table holds every enriched row exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from netmeter.operators.enrich import USER_ATTRIBUTES, enrich
from netmeter.operators.feed import decode_events
from netmeter.schemas import EVENT_COLUMNS
from netmeter.session import scratch_folder
from netmeter.sources import feed as feed_source
from netmeter.sources import tables
from netmeter.streaming.queries import AVAILABLE_NOW, run_to_end, with_trigger

ENRICHED_COLUMNS = [*EVENT_COLUMNS, *USER_ATTRIBUTES]


def start_enriched_feed(
    messages: DataFrame,
    users: Callable[[], DataFrame],
    target: str,
    checkpoint: str,
    trigger: Mapping | None = None,
    attributes: Sequence[str] = USER_ATTRIBUTES,
) -> StreamingQuery:
    """Write decoded, enriched events under ``target/batch=<id>``."""
    events = decode_events(messages)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = enrich(batch, users(), attributes)
        enriched.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch={batch_id}")

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return with_trigger(writer, trigger).start()


def stream_enrich(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Enrich the feed stored in ``folder`` as a stream until caught up; return all enriched rows."""
    target = target or scratch_folder(spark, "enriched-feed")
    messages = feed_source.message_files(spark, folder)
    query = start_enriched_feed(
        messages, lambda: tables.read_users(spark, folder), f"{target}/data", f"{target}/checkpoint", AVAILABLE_NOW
    )
    run_to_end(query)
    return spark.read.parquet(f"{target}/data").select(*ENRICHED_COLUMNS)
