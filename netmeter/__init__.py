"""netmeter: network-usage analytics for mobile devices on Apache Spark.

The package meters how many bytes devices move through antennas, users and
applications.  A speed layer turns a feed of JSON usage events into five-minute
totals and an hour-partitioned Parquet lake; a batch layer turns lake hours into
hourly totals, quota reports and archives.  Every job is a composition of
DataFrame transformations, so batch and streaming share one set of operators.

Layout:

* ``sources``    readers for the feed, the lake, the user dimension and telemetry
* ``functions``  column expressions: JSON decoding, time buckets, UTC date parts
* ``operators``  DataFrame -> DataFrame building blocks and reports
* ``plans``      batch jobs that read, compute and write (hourly job, backfills,
                 archive, compaction, replay-safe writes)
* ``streaming``  Structured Streaming queries of the speed layer and the batch
                 replay of their watermark rule
* ``sinks``      Parquet and JDBC writers
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
