"""Order-insensitive comparison of result rows with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "is_integer") and not isinstance(v, int):  # Decimal
        return float(f"{float(v):.9g}")
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def same_rows(actual, expected) -> tuple[bool, str]:
    """True when both row lists hold the same multiset of rows (floats within tolerance)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return False, f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        if len(ra) != len(re) or not all(_close(x, y) for x, y in zip(ra, re)):
            return False, f"row {i}: {ra} != {re}"
    return True, ""
