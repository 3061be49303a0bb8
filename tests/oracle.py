"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def assert_rows_match(spark_rows, oracle_rows, ordered: bool = False, order_cols=None) -> None:
    """Same rows as multisets; with ``ordered``, also the same sequence of sort keys.

    ``order_cols`` lists the positions of the sort keys (default: every column),
    so rows that tie on the keys may come in either order.
    """
    got = [tuple(r) for r in spark_rows]
    want = list(oracle_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if ordered:
        cols = order_cols if order_cols is not None else range(len(got[0]) if got else 0)
        for i, (g, w) in enumerate(zip(got, want)):
            assert all(_same(g[c], w[c]) for c in cols), ("order", i, g, w)
    got = sorted(got, key=_key)
    want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), (i, g, w)
        assert all(_same(x, y) for x, y in zip(g, w)), (i, g, w)
