"""Order-insensitive comparison of a Spark result with reference SQL rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, digits: int = 7, rel: float = 1e-9):
    """Spark rows equal the SQL's rows as multisets; doubles to relative `rel`.

    Rows are sorted on values rounded to `digits` significant digits, then
    compared element by element.
    """
    got_raw = [tuple(r) for r in spark_df.collect()]
    want_raw = con.execute(sql).fetchall()
    assert len(got_raw) == len(want_raw), f"row count {len(got_raw)} != {len(want_raw)}"
    full = 17
    got = [tuple(_norm(v, full) for v in r) for r in got_raw]
    want = [tuple(_norm(v, full) for v in r) for r in want_raw]

    def order(row):
        return _key(tuple(_norm(v, digits) for v in row))

    got.sort(key=order)
    want.sort(key=order)
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"first difference: {g} != {w}"
