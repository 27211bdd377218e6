"""Run reference SQL in DuckDB over a folder of tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same(df, sql: str, tables_dir: str) -> None:
    cols, got = rows_of(df)
    ref_cols, want = duck(sql, tables_dir)
    assert cols == ref_cols, (cols, ref_cols)
    want = [tuple(_norm(v) for v in row) for row in want]
    key = lambda r: tuple((v is None, str(v)) for v in r)  # sort rows with NULLs
    got_sorted, want_sorted = sorted(got, key=key), sorted(want, key=key)
    assert len(got_sorted) == len(want_sorted), (len(got_sorted), len(want_sorted))
    for g, w in zip(got_sorted, want_sorted):
        assert g == w, (g, w)
