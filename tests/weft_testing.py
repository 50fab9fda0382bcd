"""Helpers shared by the tests: table folders, DuckDB views and row comparison.

The folder holding the sf0.01 and odd table sets comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["stock_quotes", "stock_dividends", "play_lines", "tweets", "follow_edges", "doc_words"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    got = rows_of(df, digits)
    want = sql_rows(con, sql, digits)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"first differences: {diff}")
