"""Compare a Spark result with a DuckDB reference result as row multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("txn_raw", "merchants", "accounts")


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0nan",)
        return ("1num", round(v, digits))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("2ts", ts.isoformat())
    if isinstance(v, dt.date):
        return ("2ts", pd.Timestamp(v).isoformat())
    if isinstance(v, bool):
        return ("3b", v)
    if isinstance(v, int):
        return ("1num", float(v))
    return ("4s", str(v))


def _close_row(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if x == y:
            continue
        if x[0] == y[0] == "1num" and math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9):
            continue
        return False
    return True


def rows_of(records, digits: int) -> list[tuple]:
    return sorted(tuple(_norm(v, digits) for v in r) for r in records)


def spark_records(df):
    return [tuple(r) for r in df.collect()]


def duck_records(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, digits: int = 9, ordered: bool = False) -> str | None:
    """None when equal, else a short description of the first differences."""
    cols, expected = duck_records(con, sql)
    got = spark_records(spark_df)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: {spark_df.columns} vs {cols}"
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got]
        e = [tuple(_norm(v, digits) for v in r) for r in expected]
    else:
        g, e = rows_of(got, digits), rows_of(expected, digits)
    if g == e:
        return None
    if len(g) != len(e):
        return f"row counts differ: spark {len(g)} vs reference {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if not _close_row(a, b)]
    if not bad:
        return None
    return f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs reference {bad[0][1]}"
