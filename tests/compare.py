"""Row-set comparison helpers for tests."""

from __future__ import annotations

import math
from decimal import Decimal


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalise(rows):
    """Rows as tuples, floats rounded for ordering only."""
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return out


def assert_same_rows(actual, expected, rel=1e-9, ordered=False):
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=lambda r: _sort_key(normalise([r])[0]))
        e = sorted(e, key=lambda r: _sort_key(normalise([r])[0]))
    for x, y in zip(a, e):
        assert len(x) == len(y), f"width {x} vs {y}"
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"
