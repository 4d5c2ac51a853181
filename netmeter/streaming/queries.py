"""Starting and running streaming queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: Mapping | None) -> DataStreamWriter:
    """Apply a trigger given as keyword arguments (``{"processingTime": "1 minute"}``)."""
    return writer.trigger(**dict(trigger)) if trigger else writer


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until every query has processed all available input and stopped."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
