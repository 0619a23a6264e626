"""Compare Spark results with DuckDB running a SQL statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["text_lines", "number_lines", "term_queries", "corpus_files", "number_files"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, folder: str, sql: str) -> int:
    cols, expected = duckdb_rows(folder, sql)
    got = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    exp, act = as_multiset(expected), as_multiset(got)
    if exp != act:
        missing = list((exp - act).items())[:5]
        extra = list((act - exp).items())[:5]
        raise AssertionError(f"rows differ: {len(exp)} expected, {len(act)} got; missing {missing}; extra {extra}")
    return len(got)
