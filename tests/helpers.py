"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def same_rows(df, con, sql: str) -> tuple[bool, str]:
    """Whether a Spark result and a DuckDB statement hold the same rows, columns and order of
    columns, ignoring row order."""
    rel = con.execute(sql)
    dcols = [d[0] for d in rel.description]
    drows = bag(rel.fetchall())
    srows = bag(df.collect())
    if df.columns != dcols:
        return False, f"columns {df.columns} != {dcols}"
    if srows != drows:
        a = list((srows - drows).items())[:3]
        b = list((drows - srows).items())[:3]
        return False, f"only in Spark: {a}; only in DuckDB: {b}"
    return True, ""
