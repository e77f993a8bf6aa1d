"""Comparing a Spark result with rows from another engine."""

from __future__ import annotations

import math
from decimal import Decimal


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def rows_of(spark_rows):
    return [tuple(normalise(v) for v in r) for r in spark_rows]


def assert_same_rows(actual, expected, ordered: bool = False):
    a, e = rows_of(actual), rows_of(expected)
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x!r} != {y!r}"
