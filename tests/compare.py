"""Bag comparison of a Spark result with a DuckDB result over the same tables.

Timestamps are compared as epoch microseconds and dates as epoch days, so
instants far beyond year 9999 compare exactly; doubles compare to a relative
tolerance.
"""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netmeter.sources.tables import table_path

TABLES = ("device_lake", "user_metadata", "user_feed", "antenna_metrics", "device_messages")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    proj = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            proj.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            proj.append(f"CAST({q} - DATE '1970-01-01' AS BIGINT) AS {q}")
        else:
            proj.append(q)
    con.execute("CREATE OR REPLACE TEMP VIEW __result AS " + sql)
    rows = con.execute(f"SELECT {', '.join(proj)} FROM __result").fetchall()
    return names, rows


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row) -> str:
    """Sort key: floats rounded coarsely, so rows that differ only in float noise sort together."""
    return repr(tuple(f"{v:.6g}" if isinstance(v, float) else v for v in row))


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_bag(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> int:
    """Assert equal bags of rows; doubles compare to a relative tolerance."""
    names, expected = duck_rows(con, sql)
    assert list(df.columns) == list(names), (df.columns, names)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows(df)), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(got) != len(want) or not all(_same(a, b, rel) for a, b in zip(got, want)):
        a, b = Counter(map(_key, got)), Counter(map(_key, want))
        raise AssertionError(
            f"{len(got)} vs {len(want)} rows; only in Spark: {list((a - b).items())[:5]}; "
            f"only in SQL: {list((b - a).items())[:5]}"
        )
    return len(got)
