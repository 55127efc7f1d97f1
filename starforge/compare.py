"""Compare a Spark result with rows from another engine as multisets.

Used by tests to check a query against its reference SQL: rows are
normalised (floats rounded, decimals and timestamps made comparable) and
compared without regard to order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def multiset_diff(left_rows, right_rows, digits: int = 6, show: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    left, right = normalise(left_rows, digits), normalise(right_rows, digits)
    if left == right:
        return None
    only_left = list((left - right).elements())[:show]
    only_right = list((right - left).elements())[:show]
    return (f"{sum(left.values())} vs {sum(right.values())} rows; only left: {only_left}; "
            f"only right: {only_right}")
