"""Helpers that check a Spark result against a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ("log_records", "product_records", "consumer_commits", "login_failure_batches")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - EPOCH
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    table = df.toArrow()
    cols = table.column_names
    rows = Counter(tuple(_norm(r[c]) for c in cols) for r in table.to_pylist())
    return cols, rows


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    con = _connect(tables_dir)
    table = con.sql(sql).to_arrow_table()
    cols = table.column_names
    rows = Counter(tuple(_norm(r[c]) for c in cols) for r in table.to_pylist())
    return cols, rows


def diff(df, sql: str, tables_dir: str, limit: int = 5) -> str | None:
    """None when the Spark result equals the statement's rows as multisets.

    The Spark result is handed to DuckDB as Arrow and compared there with
    EXCEPT ALL in both directions.
    """
    con = _connect(tables_dir)
    con.register("spark_result", df.toArrow())
    expected = con.sql(sql)
    s_cols = con.sql("SELECT * FROM spark_result").columns
    if s_cols != expected.columns:
        return f"columns differ: spark={s_cols} duckdb={expected.columns}"
    con.execute(f"CREATE TEMP TABLE expected AS {sql}")
    only_s = con.sql("SELECT * FROM spark_result EXCEPT ALL SELECT * FROM expected").limit(limit).fetchall()
    only_d = con.sql("SELECT * FROM expected EXCEPT ALL SELECT * FROM spark_result").limit(limit).fetchall()
    if not only_s and not only_d:
        return None
    n_s = con.sql("SELECT count(*) FROM spark_result").fetchone()[0]
    n_d = con.sql("SELECT count(*) FROM expected").fetchone()[0]
    return (f"spark rows={n_s} duckdb rows={n_d}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")


def _connect(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
