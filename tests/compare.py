"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in row) for row in df.collect()]


def rows_of_duck(rel):
    return [tuple(norm(x) for x in row) for row in rel.fetchall()]


def same_rows(a, b) -> bool:
    return sorted(a, key=repr) == sorted(b, key=repr)


def diff(a, b, limit: int = 5):
    sa, sb = sorted(a, key=repr), sorted(b, key=repr)
    only_a = [r for r in sa if r not in sb][:limit]
    only_b = [r for r in sb if r not in sa][:limit]
    return f"spark-only={only_a} duckdb-only={only_b} (n={len(a)} vs {len(b)})"
