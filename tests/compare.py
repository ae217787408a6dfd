"""Compare a Spark result with the rows a DuckDB query returns over the same tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("shop_orders", "raw_order_rows", "order_workbooks")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return str(v)


def normalised(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, tables_dir: str, digits: int = 6, ordered: bool = False):
    con = duck(tables_dir)
    expected_rel = con.execute(sql)
    names = [d[0] for d in expected_rel.description]
    expected = expected_rel.fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got]
        e = [tuple(_norm(v, digits) for v in r) for r in expected]
    else:
        g, e = normalised(got, digits), normalised(expected, digits)
    for a, b in zip(g, e):
        assert a == b, (a, b)
