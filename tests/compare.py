"""Comparing a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import decimal
import math
from collections import Counter


def _canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return value
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.12g}")
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _canon(v)) for k, v in value.items()))
    return str(value)


def spark_rows(df):
    return [tuple(_canon(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(_canon(v) for v in row) for row in con.execute(sql).fetchall()]


def _shape(row):
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-12)
    return a == b


def assert_same_rows(actual, expected, label="", rel=1e-6):
    """Multiset equality; floats compare with a relative tolerance."""
    a, e = Counter(map(_shape, actual)), Counter(map(_shape, expected))
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{label}: {len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
    key = lambda r: tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, float) else (2, "") for v in r)
    groups_a, groups_e = {}, {}
    for r in actual:
        groups_a.setdefault(_shape(r), []).append(r)
    for r in expected:
        groups_e.setdefault(_shape(r), []).append(r)
    for shape, rows_a in groups_a.items():
        rows_e = groups_e[shape]
        fa = sorted(tuple(v for v in r if isinstance(v, float)) for r in rows_a)
        fe = sorted(tuple(v for v in r if isinstance(v, float)) for r in rows_e)
        for x, y in zip(fa, fe):
            if not all(_close(p, q, rel) for p, q in zip(x, y)):
                raise AssertionError(f"{label}: values differ for {shape}: {x} vs {y}")
