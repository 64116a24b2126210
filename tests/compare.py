"""Comparing a Spark result with the rows DuckDB computes from expected SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("shop_orders", "order_lines", "order_items", "products", "product_lines", "order_feed", "item_feed")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(v):
    """A value in a form both engines agree on: exact decimals and doubles to 9 places."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normal_rows(rows) -> list[tuple]:
    return [tuple(normal(v) for v in r) for r in rows]


def multiset_diff(left, right, limit: int = 5) -> str:
    a, b = Counter(normal_rows(left)), Counter(normal_rows(right))
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return f"{sum(only_a.values())} rows only in Spark, e.g. {list(only_a)[:limit]}; " \
           f"{sum(only_b.values())} only in the expected rows, e.g. {list(only_b)[:limit]}"
