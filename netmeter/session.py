"""Session settings the jobs rely on.

All event times are UTC instants, and every calendar part (hour partition,
day) is a UTC part.  The jobs therefore pin the session time zone to UTC.
Scratch data that must outlive a task (lineage cuts, job-owned folders) goes
under the cluster's shared ``spark.checkpoint.dir``; a folder is only chosen
here when the session has none, as in local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so that date parts are UTC parts."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned scratch tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    and the session is local (tests, a laptop) a new folder is made and
    registered with the context; a cluster session without it is refused,
    since a machine-local folder is not shared by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="netmeter-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new scratch folder and read back, for rows that are used more than once."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app_name: str = "netmeter", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (tests, examples)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", os.environ.get("NETMETER_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark
