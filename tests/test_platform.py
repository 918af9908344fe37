"""The platform in one store: its tables, erasure of names and the next delivery."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from lakesmith.functions.keys import hash_key, row_hash
from lakesmith.plans import  vault_jobs
from tests.test_reruns import bag

ERASED = [100007, 100011, 100042]


def test_vault_mart_serves_active_states(spark, sf001):
    customers = {r.customer_hash_key: r for r in vault_jobs.satellite_current(spark, sf001).collect()}
    products: dict = {}
    for r in sorted(vault_jobs.product_satellite_all_batches(spark, sf001).collect(), key=lambda r: (r.load_datetime, r.hash_diff)):
        products[r.product_hash_key] = r
    links = {r.link_order_hash_key: r for r in vault_jobs.link_order(spark, sf001).collect()}
    lines = []
    for r in vault_jobs.sat_link_order_details(spark, sf001).collect():
        link = links[r.link_order_hash_key]
        c, p = customers.get(link.customer_hash_key), products.get(link.product_hash_key)
        if c and p:
            lines.append((link.order_id, r.order_date, None if c.customer_name is None else c.customer_name[:3] + "***", c.city, p.product_name,
                          p.category, r.quantity, None if None in (r.quantity, p.price) else r.quantity * p.price))
    assert bag(vault_jobs.vault_sales_mart(spark, sf001)) == sorted(lines, key=repr)
