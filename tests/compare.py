"""Order-insensitive comparison of query results, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL = 1e-9
ABS = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=REL, abs_tol=ABS)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return False
    return a == b


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def diff(left_rows, right_rows, limit: int = 5) -> str | None:
    """None when the two row multisets agree, else a short description."""
    a, b = normalize(left_rows), normalize(right_rows)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}; first rows {a[:2]} vs {b[:2]}"
    bad = [(x, y) for x, y in zip(a, b) if not (len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None
