"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is None else "", x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def same_rows(actual, expected, tol: float = 1e-6) -> None:
    """Assert two row lists are equal as multisets, floats within ``tol`` (relative or absolute)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: tuple(map(str, r)))
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: tuple(map(str, r)))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = []
    for ra, re_ in zip(a, e):
        if not _row_eq(ra, re_, tol):
            bad.append((ra, re_))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def _row_eq(ra, re_, tol):
    if len(ra) != len(re_):
        return False
    for x, y in zip(ra, re_):
        if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if math.isinf(x) or math.isinf(y):
                if x != y:
                    return False
            elif abs(x - y) > tol * max(1.0, abs(y)):
                return False
        elif x != y:
            return False
    return True


def check(spark_df, folder: str, sql: str, tol: float = 1e-6) -> None:
    """Run ``sql`` in DuckDB over ``folder`` and compare with ``spark_df`` by column name."""
    con = duck(folder)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    assert set(cols) == set(spark_df.columns), (cols, spark_df.columns)
    actual = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    same_rows(actual, expected, tol)
