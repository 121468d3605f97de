"""Comparing Spark results with DuckDB SQL and with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["craft_products_orders", "source_customers", "d_craftsman", "d_product",
          "d_customer", "f_order"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 4)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(folder: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def oracle(folder: str, sql: str):
    res = duck(folder).execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same(df, folder: str, sql: str) -> None:
    cols, want = oracle(folder, sql)
    assert df.columns == cols
    got = df.collect()
    a, b = bag(got), bag(want)
    assert a == b, (f"spark {len(got)} rows, oracle {len(want)}; "
                    f"spark-only {list((a - b).elements())[:3]}; "
                    f"oracle-only {list((b - a).elements())[:3]}")
