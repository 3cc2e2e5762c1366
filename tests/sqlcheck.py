"""Run a result-stating SQL statement in DuckDB over the Parquet tables and compare with a DataFrame."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["movies", "movie_ratings", "rating_events", "profiles", "reviews", "api_requests"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dict):
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, sf_dir: str, sql: str) -> int:
    cols, rows = duck(sf_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(norm(v) for v in r) for r in rows)
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
    return len(rows)
