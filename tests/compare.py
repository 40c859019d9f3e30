"""Row comparison for Spark results against DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL = 1e-9
ABS = 1e-9


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return int(v)
    return v


def _key(v):
    """Sort key that is stable under small float differences."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "")
        return (1, float(f"{v:.9g}"))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (2, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=REL, abs_tol=ABS)
    return a == b


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Equal as multisets (or sequences), floats within a tight tolerance."""
    a = normalize(actual)
    e = normalize(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=lambda r: tuple(_key(v) for v in r))
        e = sorted(e, key=lambda r: tuple(_key(v) for v in r))
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i} differs:\n  spark  {x}\n  duckdb {y}"
