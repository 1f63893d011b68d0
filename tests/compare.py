"""Comparison of result rows as multisets, with a tolerance for floating point."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(v):
    if isinstance(v, float):
        return (1, 0.0 if v == 0 or math.isnan(v) else float(f"{v:.10g}"))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    if v is None:
        return (0, 0)
    return (3, str(type(v)), v)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def same_rows(got, want, rel: float = 1e-7, abs_: float = 1e-9) -> tuple[bool, str]:
    """Whether two row collections are equal as multisets, floats within tolerance."""
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    if len(g) != len(w):
        return False, f"{len(g)} rows against {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        if not _close(a, b, rel, abs_):
            return False, f"row {i}: {a} != {b}"
    return True, ""
