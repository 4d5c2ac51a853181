"""The user dimension read from a relational database over JDBC.

The dimension lives in the database the result tables go to.  Reads are
plain table scans; ``partition_column`` with bounds spreads a large table
over several connections.  Credentials travel in ``properties`` and are
never logged.  Some databases cannot compare long text columns in a pushed
filter, so predicate pushdown can be switched off.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netmeter.schemas import USER_SCHEMA
from netmeter.session import use_utc


def read_users_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "user_metadata",
    properties: Mapping[str, str] | None = None,
    push_down_predicate: bool = True,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``id, name, email, quota`` of the dimension table, with the declared types."""
    use_utc(spark)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("pushDownPredicate", str(push_down_predicate).lower())
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in USER_SCHEMA.fields])
