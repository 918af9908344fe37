"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("crm_customers", "erp_products", "web_orders", "customer_updates", "product_updates", "order_feed")


def normalise(v):
    """Plain comparable values: UTC-naive datetimes, tuples for rows, lists and structs."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    return v


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False) -> None:
    names, expected = duck(folder, sql)
    got = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in names], (spark_df.columns, names)
    got_n = [normalise(r) for r in got]
    exp_n = [normalise(r) for r in expected]
    if ordered:
        assert got_n == exp_n
        return
    g, e = Counter(got_n), Counter(exp_n)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(got_n)} vs {len(exp_n)} rows; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
