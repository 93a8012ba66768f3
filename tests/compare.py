"""Bag comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("taxi_trips", "trip_resend", "flight_records", "metric_expectations")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == ("f",) and b[:1] == ("f",):
        x, y = a[1], b[1]
        return abs(x - y) <= rel * max(abs(x), abs(y), 1e-300) or x == y
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v) if not isinstance(v, tuple) else str(round(v[1], 6)) if v[0] == "f" else str(v)) for v in row)


def assert_same_bag(spark_df, folder: str, sql: str, float_rel: float = 1e-9) -> None:
    names, expected = duck_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [n.lower() for n in names], (spark_df.columns, names)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    if Counter(actual) == Counter(expected):
        return
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_close(x, y, float_rel) for x, y in zip(ra, re_)), (ra, re_)
