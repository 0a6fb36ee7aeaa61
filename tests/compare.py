"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def row_set(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
