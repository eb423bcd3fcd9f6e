"""Comparison helpers shared by the tests."""

from __future__ import annotations

import decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=_key)
