"""Compare Spark results with DuckDB results as rows of plain Python values."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000000001"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str, int, bool)):
        return v
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_rows, duck_rows, order_key: int | None = None, label: str = "") -> None:
    """Equal as multisets; with ``order_key`` = n, the first n columns also in sequence.

    Rows that tie on the sort key may come in any order, so only the key
    columns are compared in sequence.
    """
    left, right = normalise(spark_rows), normalise(duck_rows)
    assert len(left) == len(right), f"{label}: {len(left)} rows from Spark, {len(right)} from DuckDB"
    if order_key is not None:
        lk, rk = [r[:order_key] for r in left], [r[:order_key] for r in right]
        assert lk == rk, f"{label}: the sort key columns come in another order"
    left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert a == b, f"{label}: row {i} differs:\n spark {a}\n duck  {b}"
