"""Turning result rows into plain comparable values."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def rows(df, *cols):
    """Rows of ``df`` (optionally only ``cols``) as tuples of plain values, in result order."""
    if cols:
        df = df.select(*cols)
    return [tuple(plain(v) for v in r) for r in df.collect()]


def close(a, b, places=4):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), abs_tol=10**-places)
    return a == b


def assert_rows(got, want, places=4):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(close(a, b, places) for a, b in zip(g, w)), (g, w)


def by_key(got):
    return sorted(got, key=lambda r: tuple((x is None, str(x)) for x in r))
