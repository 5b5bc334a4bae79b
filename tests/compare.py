"""Comparison of a job's Spark result with its DuckDB reference SQL.

Both sides are normalised to plain Python values: instants to UTC epoch
microseconds, dates to ISO text, doubles rounded to 9 places, and compared
as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["billing_accounts", "project_billing", "link_state", "cost_export", "run_logs", "alert_rules", "alert_routes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _spark_value_columns(df: DataFrame):
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return cols


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.select(*_spark_value_columns(df)).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _key(row):
    return tuple((v is not None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
