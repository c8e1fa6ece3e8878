"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(Decimal("0.000001")).normalize()
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(repr(tuple(norm(x) for x in r)) for r in df.collect())


def duck_rows(con, sql):
    return Counter(repr(tuple(norm(x) for x in r)) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql):
    got, want = spark_rows(df), duck_rows(con, sql)
    only_spark = list((got - want).elements())[:3]
    only_duck = list((want - got).elements())[:3]
    assert not only_spark and not only_duck, f"spark only {only_spark}; duckdb only {only_duck}"
