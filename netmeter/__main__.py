"""Command line for the batch jobs and reports.

    python -m netmeter hourly   --warehouse DIR --hour 2026-09-05T20:00:00+02:00 --out DIR [--replay-safe]
    python -m netmeter backfill --warehouse DIR --out DIR [--salt-hot-ids N]
    python -m netmeter archive  --warehouse DIR --out DIR --hour H [--hour H ...]
    python -m netmeter compact  --warehouse DIR --out DIR
    python -m netmeter ingest   --warehouse DIR --out DIR          (stream a stored feed into a lake)
    python -m netmeter report   --warehouse DIR --name NAME --out DIR
    python -m netmeter speed-layer --warehouse DIR --out DIR --bootstrap HOST:PORT --topic TOPIC
                                   [--state-partitions N] [--future-tolerance "1 hour"]

``--jdbc-url`` sends the results of ``hourly`` and ``speed-layer`` to JDBC tables
instead of Parquet, and ``--jdbc-users-table`` reads the user dimension from the
same database.  The credentials are read from the environment variables that
``--jdbc-user-env`` and ``--jdbc-password-env`` name, and are never printed.
"""

from __future__ import annotations

import argparse
import logging
import os

from pyspark.sql import DataFrame, SparkSession

from netmeter.operators import usage_reports
from netmeter.plans import batch_reports, hourly_job, storage_jobs
from netmeter.schemas import METRIC_SCHEMA, QUOTA_REPORT_SCHEMA
from netmeter.session import use_utc
from netmeter.sinks.tables import JdbcTable
from netmeter.sources import tables
from netmeter.sources import feed as feed_source
from netmeter.sources.dimension import read_users_jdbc
from netmeter.streaming import lake_ingest, speed_layer

log = logging.getLogger("netmeter")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="netmeter", description="Network-usage batch jobs and reports.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("hourly", "backfill", "archive", "compact", "ingest", "report", "speed-layer"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--warehouse", required=True, help="folder holding the input tables")
        cmd.add_argument("--out", required=True, help="folder (or table root) to write to")
    sub.choices["hourly"].add_argument("--hour", default=storage_jobs.DEFAULT_HOUR)
    sub.choices["hourly"].add_argument("--replay-safe", action="store_true")
    for name, metrics, quota in (("hourly", "bytes_hourly", "user_quota_limit"), ("speed-layer", "bytes", "user_quota_alerts")):
        cmd = sub.choices[name]
        cmd.add_argument("--jdbc-url", help="write the results to this database instead of Parquet")
        cmd.add_argument("--jdbc-driver", help="class name of the JDBC driver")
        cmd.add_argument("--jdbc-users-table", help="read the user dimension from this table of the database")
        cmd.add_argument("--jdbc-metrics-table", default=metrics)
        cmd.add_argument("--jdbc-quota-table", default=quota)
        cmd.add_argument("--jdbc-user-env", default="NETMETER_JDBC_USER")
        cmd.add_argument("--jdbc-password-env", default="NETMETER_JDBC_PASSWORD")
    sub.choices["archive"].add_argument("--hour", action="append", required=True)
    sub.choices["backfill"].add_argument(
        "--salt-hot-ids", type=int, default=0, help="salt the N ids with the most rows if the dimension is not broadcast"
    )
    sub.choices["report"].add_argument("--name", required=True)
    speed = sub.choices["speed-layer"]
    speed.add_argument("--bootstrap", required=True, help="Kafka bootstrap servers")
    speed.add_argument("--topic", required=True)
    speed.add_argument("--state-partitions", type=int)
    speed.add_argument("--future-tolerance")
    return parser


def _properties(args: argparse.Namespace) -> dict[str, str]:
    props = {"user": os.environ.get(args.jdbc_user_env, ""), "password": os.environ.get(args.jdbc_password_env, "")}
    return props | ({"driver": args.jdbc_driver} if args.jdbc_driver else {})


def _users(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The user dimension, from the database if a table of it is named."""
    if args.jdbc_url and args.jdbc_users_table:
        return read_users_jdbc(spark, args.jdbc_url, args.jdbc_users_table, _properties(args))
    return tables.read_users(spark, args.warehouse)


def _result_tables(spark: SparkSession, args: argparse.Namespace) -> tuple[JdbcTable, JdbcTable]:
    """The database tables for byte totals and for users over quota."""
    props = _properties(args)
    return (
        JdbcTable(spark, args.jdbc_url, args.jdbc_metrics_table, METRIC_SCHEMA, props),
        JdbcTable(spark, args.jdbc_url, args.jdbc_quota_table, QUOTA_REPORT_SCHEMA, props),
    )


def _outputs(spark: SparkSession, args: argparse.Namespace) -> hourly_job.HourlyOutputs:
    if not args.jdbc_url:
        return hourly_job.HourlyOutputs.parquet(spark, args.out)
    return hourly_job.HourlyOutputs(*_result_tables(spark, args), f"{args.out.rstrip('/')}/historical")


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"netmeter-{args.command}").config("spark.ui.enabled", "false")
    spark = use_utc(builder.getOrCreate())
    folder = args.warehouse
    if args.command == "hourly":
        hourly_job.run_hour(tables.read_lake(spark, folder), _users(spark, args), args.hour, _outputs(spark, args), args.replay_safe)
        log.info("hourly job done for %s", args.hour)
    elif args.command == "backfill":
        lake = tables.read_lake(spark, folder)
        hot = usage_reports.hot_ids(lake, args.salt_hot_ids) if args.salt_hot_ids else ()
        hourly_job.backfill(lake, tables.read_users(spark, folder), args.out, hot)
    elif args.command == "archive":
        storage_jobs.archive_hours(tables.read_lake(spark, folder), args.hour, args.out)
    elif args.command == "compact":
        storage_jobs.compact(tables.read_lake(spark, folder), args.out)
    elif args.command == "ingest":
        lake_ingest.lake_ingest(spark, folder, args.out)
    elif args.command == "report":
        report = getattr(batch_reports, args.name, None)
        if report is None or args.name.startswith("_"):
            raise SystemExit(f"unknown report {args.name!r}")
        report(spark, folder).write.mode("overwrite").parquet(args.out)
    elif args.command == "speed-layer":
        out = args.out.rstrip("/")
        messages = feed_source.kafka_feed(spark, args.bootstrap, args.topic)
        metrics, alerts = _result_tables(spark, args) if args.jdbc_url else (f"{out}/bytes", f"{out}/user_quota_alerts")
        speed_layer.start_speed_layer(
            spark,
            messages,
            _users(spark, args),
            lake_root=f"{out}/lake",
            metrics_sink=metrics,
            checkpoint_root=f"{out}/checkpoints",
            alerts_sink=alerts,
            quarantine_path=f"{out}/quarantine",
            future_tolerance=args.future_tolerance,
            state_partitions=args.state_partitions,
        )
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
