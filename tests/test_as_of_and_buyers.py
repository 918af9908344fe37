"""As-of joins by carrying versions forward, and distinct buyers from daily sketches, against plain statements."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from lakesmith.plans import buyer_counts, medallion_jobs, scd_jobs
from lakesmith.plans.retail import RetailSources
from lakesmith.session import Workspace


def test_price_gaps_are_the_lines_without_a_price(spark, sf001):
    history = defaultdict(list)
    for v in scd_jobs.product_history_replay(RetailSources(spark, sf001)).collect():
        history[v.product_id].append(v)
    expected: dict = {}
    for line in medallion_jobs.order_lines(spark, sf001).filter("product_id IS NOT NULL").collect():
        at = line.order_date
        valid = [v for v in history[line.product_id] if at and v.start_date <= at and (v.end_date is None or at < v.end_date)]
        if valid and valid[0].price is not None:
            continue
        gap = expected.setdefault(line.product_id, [0, 0, 0, None, None, None])
        gap[0 if at is None else 2 if valid else 1] += 1
        if line.quantity is not None:
            gap[3] = (gap[3] or 0) + line.quantity
        if at:
            gap[4], gap[5] = min(gap[4] or at, at), max(gap[5] or at, at)
    assert expected
    for busy_rows in (100, 1_000_000):
        got = scd_jobs.supplier_price_gaps(spark, sf001, busy_rows).collect()
        assert {r[0]: list(r[1:]) for r in got} == expected and len(got) == len(expected)


def test_window_blocks_fill_the_window():
    for last in (20_100, 20_479, 20_480):
        for days in (1, 7, 28, 365):
            covered = [d for level, block in buyer_counts.window_blocks(last, days) for d in range(block << level, (block + 1) << level)]
            assert covered == list(range(last - days + 1, last + 1))
            assert len(buyer_counts.window_blocks(last, days)) <= 17


def test_daily_buyers_are_close_however_orders_arrive(spark, sf001):
    orders = medallion_jobs.clean_orders(spark, sf001)
    buyers = defaultdict(set)
    for r in orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL").collect():
        buyers[r.order_date.date()].add(r.customer_id)
    ws = Workspace(spark, prefix="buyers")
    for part in (F.col("order_id") % 3 == 0, F.col("order_id") % 3 != 0, F.col("order_id") % 2 == 0):  # some come twice
        buyer_counts.add_buyers(ws, orders.filter(part))
    got = buyer_counts.buyers_by_day(ws).collect()
    assert len(got) == 730
    for r in got:
        for days in buyer_counts.WINDOWS:
            exact = len(set().union(*(buyers.get(r.day - dt.timedelta(days=n), ()) for n in range(days))))
            assert abs(r[f"buyers_{days}"] - exact) <= 0.05 * exact, (r, exact)
