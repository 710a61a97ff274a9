"""Compare a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def utc_naive(v: dt.datetime) -> dt.datetime:
    """A datetime as naive UTC; a naive one is read as local time, as Spark returns them."""
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return utc_naive(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.4f}")
        if isinstance(v, tuple):
            return (2, repr(tuple(k(x) for x in v)))
        return (3, repr(v))
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def sql_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = sql_rows(sql, data_dir)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert len(got) == len(expected)
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"
