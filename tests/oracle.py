"""Compare a Spark result with the same report written in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from importlib import resources

import duckdb

TABLES = ["landing_lines", "landing_files", "account_state", "event_kinds", "kind_fields"]


def reference_sql(name: str) -> str:
    folder = resources.files("eventlake.plans") / "sql"
    shared = (folder / "latest_events.sql").read_text()
    body = (folder / f"{name}.sql").read_text()
    return f"WITH {shared}, report AS ({body}) SELECT * FROM report"


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows) -> None:
    a, b = as_multiset(spark_rows), as_multiset(duck_rows)
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} rows only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
