"""Row comparison helpers for tests: Spark results against reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "observations", "sparse_observations", "raw_measurements", "models", "score_requests",
    "fit_configs", "events", "embeddings", "lineitem",
]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp(), 6))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _close(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_rows_match(spark_rows, sql_rows, key_len: int, rel=1e-9, abs_=1e-9):
    """Rows are matched on their first ``key_len`` values and compared approximately."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: sort_key(r[:key_len]))
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=lambda r: sort_key(r[:key_len]))
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"column counts differ: {x} vs {y}"
        for i, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, rel, abs_), f"column {i} differs: {x} vs {y}"
