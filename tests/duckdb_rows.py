"""Comparison of a result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def values_equal(a, b, tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(values_equal(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "replace") and hasattr(b, "replace") and type(a) is not type(b):
        try:
            return a.replace(tzinfo=None) == b.replace(tzinfo=None)
        except TypeError:
            return str(a) == str(b)
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def duck_rows(sql: str, base: str):
    """Run ``sql`` in DuckDB with every table of ``base`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches(df, sql: str, base: str, key: list[str], tol: float = 1e-6):
    """The Spark result equals the DuckDB result row for row, matched on ``key``."""
    cols, expected = duck_rows(sql, base)
    got = [r.asDict(recursive=True) for r in df.collect()]
    assert set(df.columns) == set(cols), (sorted(df.columns), sorted(cols))
    exp = [dict(zip(cols, r)) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))

    if key is None:
        def canon(r):
            return tuple(str(round(_norm(r[c]), 6)) if isinstance(_norm(r[c]), float) else str(_norm(r[c]))
                         for c in cols)
        assert sorted(map(canon, got)) == sorted(map(canon, exp))
        return

    def k(r):
        return tuple(str(_norm(r[c])) for c in key)

    gmap = {k(r): r for r in got}
    assert len(gmap) == len(got), "duplicate keys in result"
    bad = []
    for e in exp:
        g = gmap.get(k(e))
        if g is None:
            bad.append(("missing", k(e)))
            continue
        for c in cols:
            if not values_equal(g[c], e[c], tol):
                bad.append((k(e), c, g[c], e[c]))
    assert not bad, bad[:10]
