"""Take rows out of the lake: move old hours into the archive, erase users on their request.

A stream goes on writing the lake while reports read it, so no file is changed or deleted here.  A change writes the
rows that stay, or move, into new files, lists the files they came from as retired, and counts from the
moment that one last row says it is finished.  A run that stops before that leaves everything as it was and is
simply repeated.  ``LakeStore.retired_files`` names the files that no reader needs any more.  Deleting them is
left to the owner of the storage; readers and the stream do not miss them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netmeter.operators.enrich import sized_for_broadcast
from netmeter.paths import path_exists
from netmeter.schemas import LAKE_COLUMNS, LAKE_SCHEMA, PARTITION_COLUMNS
from netmeter.session import checkpoint_root, scratch_folder, use_utc
from netmeter.sinks.parquet import rebalanced, write_partitioned
from netmeter.sinks.tables import ParquetAppendTable
from netmeter.sources import feed, tables
from netmeter.streaming.lake_ingest import lake_paths, start_lake_ingest
from netmeter.streaming.queries import AVAILABLE_NOW, run_to_end

LAKE, HISTORICAL = "lake", "historical"
CHANGE = T.StructField("change", T.StringType())
FILE = T.StructField("file", T.StringType())
#: Lets a search for a few ids skip most files of a lake with many users.
ID_INDEX = {"parquet.bloom.filter.enabled#id": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


@dataclass(frozen=True)
class LakeStore:
    """A lake and its archive, with the changes made to them.

    ``folders`` names the folders that other jobs write, for ``lake`` and, if there is one, for ``historical``.
    ``root`` is the store's own folder.  Only one change may run at a time.
    """

    spark: SparkSession
    root: str
    folders: Mapping[str, str]

    def _finished(self) -> ParquetAppendTable:
        return ParquetAppendTable(self.spark, f"{self.root}/finished", T.StructType([CHANGE]))

    def _of_finished(self, rows: DataFrame) -> DataFrame:
        return rows.join(sized_for_broadcast(self._finished().read()), CHANGE.name, "left_semi")

    def _files(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(path):
            return self.spark.createDataFrame([], T.StructType([*schema, FILE]))
        rows = self.spark.read.schema(schema).option("ignoreMissingFiles", True).parquet(path)
        return rows.select("*", F.col("_metadata.file_path").alias(FILE.name))

    def retired_files(self) -> DataFrame:
        """The files (``file``) whose rows have moved, or were written anew without erased users."""
        retired = ParquetAppendTable(self.spark, f"{self.root}/retired", T.StructType([FILE, CHANGE]))
        return self._of_finished(retired.read()).select(FILE.name)

    def read(self, place: str) -> DataFrame:
        """The rows that are in ``lake`` or ``historical`` now, each with its ``file``."""
        columns = [*LAKE_COLUMNS, FILE.name]
        rows = self._of_finished(self._files(f"{self.root}/{place}", T.StructType([*LAKE_SCHEMA, CHANGE]))).select(*columns)
        if place in self.folders:
            rows = rows.unionAll(self._files(self.folders[place], LAKE_SCHEMA).select(*columns))
        return rows.join(sized_for_broadcast(self.retired_files()), FILE.name, "left_anti").select(*columns)

    def replace(self, files: DataFrame, rows: Mapping[str, DataFrame]) -> None:
        """Put ``rows`` of each place in the stead of all rows in ``files``."""
        change = F.lit(uuid.uuid4().hex).alias(CHANGE.name)
        for place, kept in rows.items():
            write_partitioned(kept.select(*LAKE_COLUMNS, change), f"{self.root}/{place}", [*PARTITION_COLUMNS, CHANGE.name], replace_written=False)
        files.select(FILE.name, change).write.mode("append").parquet(f"{self.root}/retired")
        self._finished().append(self.spark.range(1).select(change).coalesce(1))


def archive_old_hours(store: LakeStore, now: datetime, keep: timedelta) -> None:
    """Move the lake hours that ended ``keep`` or longer before ``now`` into the archive.

    Events that arrive later for such an hour join it there with the next run.  Rows without an event time stay.
    """
    begun = F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0))
    old = store.read(LAKE).where(begun <= F.lit(now - keep - timedelta(hours=1)))
    store.replace(old.select(FILE.name).distinct(), {HISTORICAL: old})


def events_of_users(store: LakeStore, ids: Sequence[str]) -> DataFrame:
    """All events of the given user ids, with their ``place`` and ``file``.  Ids match exactly.

    Parquet skips the files without these ids, for as many ids as ``spark.sql.parquet.pushdown.inFilterThreshold`` allows.
    """
    lake, archive = (store.read(place).where(F.col("id").isin(list(ids))).withColumn("place", F.lit(place)) for place in (LAKE, HISTORICAL))
    return lake.unionAll(archive)


def erase_users(store: LakeStore, ids: Sequence[str]) -> DataFrame:
    """Erase the events of the given user ids from lake and archive; return the number of ``rows`` erased for each ``id``.

    Only files that hold such an event are written anew, without it.
    """
    checkpoint_root(store.spark)
    found = events_of_users(store, ids).groupBy("place", FILE.name, "id").agg(F.count("*").alias("rows")).checkpoint()
    others = F.coalesce(~F.col("id").isin(list(ids)), F.lit(True))
    rows = {}
    for place in (LAKE, HISTORICAL):
        # Names of files only.  As plain values they keep Spark from opening any other file.
        files = [row[0] for row in found.where(F.col("place") == place).select(FILE.name).distinct().collect()]
        if files:
            rows[place] = store.read(place).where(F.col(FILE.name).isin(files) & others)
    if rows:
        store.replace(found.select(FILE.name).distinct(), rows)
    asked = store.spark.createDataFrame([(user,) for user in sorted(set(ids))], "id string")
    return asked.join(found, "id", "left").groupBy("id").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))


def erase_user_events(spark: SparkSession, folder: str, ids: Sequence[str] | None = None, root: str | None = None) -> DataFrame:
    """Erase users from a copy of the lake and return the copy's rows; by default the ten users with the lowest ids."""
    root = root or scratch_folder(spark, "erased-users")
    if ids is None:
        known = tables.read_users(spark, folder).where("id IS NOT NULL").select("id").distinct()
        ids = [row["id"] for row in known.orderBy("id").limit(10).collect()]
    lake = rebalanced(tables.read_lake(spark, folder))
    lake.write.partitionBy(*PARTITION_COLUMNS).options(**ID_INDEX).parquet(f"{root}/device_lake")
    store = LakeStore(spark, f"{root}/changes", {LAKE: f"{root}/device_lake"})
    erase_users(store, ids)
    return store.read(LAKE).select(*LAKE_COLUMNS)


def lake_retention(
    spark: SparkSession,
    folder: str,
    keep: timedelta = timedelta(hours=1),
    runs: tuple[str, str] = ("2026-09-15T20:00Z", "2026-09-17T00:00Z"),
    root: str | None = None,
) -> DataFrame:
    """Stream the feed into a lake in two deliveries and archive its old hours after each; return all rows with their ``place``.

    ``runs`` are the times of the two archive runs, in order, in ISO-8601 with an offset.  The messages that arrived before the first one come first.
    """
    use_utc(spark)
    root = root or scratch_folder(spark, "lake-retention")
    first, second = (datetime.fromisoformat(run) for run in runs)
    if first > second:
        raise ValueError(f"the first run is later than the second: {runs}")
    store = LakeStore(spark, f"{root}/changes", {LAKE: lake_paths(f"{root}/device_lake")[0]})
    messages = tables.read_messages(spark, folder)
    before = F.col("timestamp") < F.lit(first)
    for now, delivery in ((first, messages.where(before)), (second, messages.where(~before))):
        delivery.write.mode("append").parquet(f"{root}/arrived/device_messages")
        run_to_end(start_lake_ingest(feed.message_files(spark, f"{root}/arrived"), f"{root}/device_lake", AVAILABLE_NOW))
        archive_old_hours(store, now, keep)
    lake, archive = (store.read(place).select(*LAKE_COLUMNS, F.lit(place).alias("place")) for place in (LAKE, HISTORICAL))
    return lake.unionAll(archive)
