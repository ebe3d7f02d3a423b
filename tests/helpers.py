"""Shared helpers: DuckDB views over a data folder and order-insensitive row comparison."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["objects", "people", "funds", "funding_rounds", "investments", "acquisitions", "ipos", "relationships",
          "samples", "vertices", "faces"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm_value(v, places=4):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places) if abs(f) < 1e12 else round(f / 1e6, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows, places=4):
    return Counter(tuple(norm_value(x, places) for x in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, places=4):
    a, b = norm_rows(spark_rows, places), norm_rows(duck_rows, places)
    missing, extra = b - a, a - b
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
