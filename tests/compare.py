"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = ["feed_lines", "tick_events", "eod_trades", "eod_quotes", "job_log", "feed_files"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return decimal.Decimal(v).quantize(decimal.Decimal("1e-18"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def assert_same(df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    got = rows_of(df.collect())
    assert df.columns == cols
    assert len(got) == len(expected)
    if got != expected:
        only_got = [r for r in set(got) - set(expected)][:3]
        only_exp = [r for r in set(expected) - set(got)][:3]
        raise AssertionError(f"rows differ; only in Spark {only_got}; only in SQL {only_exp}")
