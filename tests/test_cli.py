"""The command line runs the batch jobs end to end."""

from __future__ import annotations

import tempfile

from netmeter.__main__ import _parser, _properties, _result_tables, main


def test_report_and_hourly_commands(spark, medium):
    out = tempfile.mkdtemp(prefix="netmeter-test-", dir="/tmp")
    main(["report", "--warehouse", medium, "--name", "users_over_quota", "--out", f"{out}/report"])
    assert spark.read.parquet(f"{out}/report").count() > 0
    main(["hourly", "--warehouse", medium, "--out", f"{out}/hourly", "--replay-safe"])
    main(["hourly", "--warehouse", medium, "--out", f"{out}/hourly", "--replay-safe"])
    once = tempfile.mkdtemp(prefix="netmeter-test-", dir="/tmp")
    main(["hourly", "--warehouse", medium, "--out", once])
    twice = spark.read.parquet(f"{out}/hourly/bytes_hourly")
    single = spark.read.parquet(f"{once}/bytes_hourly")
    assert single.count() > 0
    assert twice.exceptAll(single).count() == 0 and single.exceptAll(twice).count() == 0
    assert spark.read.parquet(f"{out}/hourly/historical").count() > 0


def test_database_options_reach_the_tables(spark, monkeypatch):
    monkeypatch.setenv("DB_USER", "reporter")  # made up for the test
    monkeypatch.setenv("DB_PASSWORD", "not-a-real-one")  # made up for the test
    common = ["--warehouse", "w", "--out", "o", "--jdbc-url", "jdbc:x:y", "--jdbc-driver", "org.example.Driver"]
    common += ["--jdbc-user-env", "DB_USER", "--jdbc-password-env", "DB_PASSWORD"]
    stream = _parser().parse_args(["speed-layer", *common, "--bootstrap", "b:1", "--topic", "t", "--jdbc-metrics-table", "five_minutes"])
    assert _properties(stream) == {"user": "reporter", "password": "not-a-real-one", "driver": "org.example.Driver"}
    assert [table.table for table in _result_tables(spark, stream)] == ["five_minutes", "user_quota_alerts"]
    hourly = _parser().parse_args(["hourly", *common])
    assert [table.table for table in _result_tables(spark, hourly)] == ["bytes_hourly", "user_quota_limit"]
    assert "not-a-real-one" not in repr(_result_tables(spark, hourly))
