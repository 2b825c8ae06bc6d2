"""Row comparison of Spark results with expected results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize()
    return v


def norm_rows(rows):
    return [tuple(norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered: bool = False, label: str = ""):
    a, e = norm_rows(actual), norm_rows(expected)
    if ordered:
        assert a == e, f"{label}: ordered rows differ; first diff at " + str(
            next(((i, x, y) for i, (x, y) in enumerate(zip(a, e)) if x != y), (len(a), len(e)))
        )
        return
    ca, ce = Counter(a), Counter(e)
    if ca != ce:
        extra = list((ca - ce).elements())[:5]
        missing = list((ce - ca).elements())[:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(e)} rows; unexpected {extra}; missing {missing}")
