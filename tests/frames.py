"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _cell(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, int):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return int(f) if f.is_integer() else round(f, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def spark_rows(df):
    """Column names and rows of a Spark DataFrame as plain Python values."""
    return df.columns, [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql):
    """Column names and rows of a DuckDB query as plain Python values."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    (acols, arows), (ecols, erows) = actual, expected
    assert list(acols) == list(ecols), (acols, ecols)
    assert len(arows) == len(erows), (len(arows), len(erows))
    a = [tuple(_cell(v) for v in r) for r in arows]
    b = [tuple(_cell(v) for v in r) for r in erows]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, mismatches[:5]
