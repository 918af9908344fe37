"""City totals carried on by signed changes equal a full recount."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakesmith.plans.city_totals import CityTotals
from lakesmith.plans.retail import instant
from lakesmith.session import Workspace


def test_moves_late_buyers_shared_numbers_and_a_failed_delivery(spark, monkeypatch):
    # A made-up shop: order number 1 was given to two buyers, the second of whom becomes known later.
    products = spark.createDataFrame([("a", 2.5), ("b", None)], "product_id string, price double")
    people = spark.createDataFrame([(7, "Oslo"), (8, "Bergen")], "customer_id bigint, city string")
    item = "array<struct<product_id:string,quantity:bigint>>"
    day = lambda n: F.timestamp_add("DAY", F.lit(n), instant("2025-01-01T00:00:00Z"))

    def orders(*rows):
        df = spark.createDataFrame([(o, c, "2025-01-01T00:00:00Z", i) for o, c, i in rows],
                                   f"order_id bigint, customer_id bigint, order_date string, items {item}")
        return df.withColumns({"received_at": day(1), "source_file": F.lit("f")})

    def moves(*rows):
        df = spark.createDataFrame(rows, "customer_id bigint, city string, day int")
        return df.select("customer_id", F.lit("n").alias("customer_name"), "city", day(F.col("day")).alias("sent_at"))

    totals = CityTotals(Workspace(spark, prefix="city_sales"))
    totals.open(people, products)
    latest = lambda: {(r.city, r.lines, r.customers, r.orders, r.units, r.revenue and float(r.revenue)) for r in totals.table().filter(
        F.col("cutoff") == totals.table().agg(F.max("cutoff")).first()[0]).collect()}
    first = [(1, 7, [("a", 2), ("b", None)]), (1, 9, [("a", 4)]), (2, 8, [("b", None)]), (3, None, [("a", 1)]), (4, 8, None)]

    totals.deliver(orders(*first), moves((None, "Rome", 1)), day(10))
    assert latest() == {("Oslo", 2, 1, 1, 2, 5.0), ("Bergen", 1, 1, 1, None, None)}
    before = set(totals.table().collect())

    second = (orders(*first, (5, 7, [("a", 1), ("x", 9)])), moves((9, "Oslo", 12), (9, "Rome", 11), (8, None, 12)), day(20))
    with monkeypatch.context() as broken:
        broken.setattr(totals, "_totals_after", lambda *_: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            totals.deliver(*second)
    assert set(totals.table().collect()) == before
    totals.deliver(*second)
    assert latest() == {("Oslo", 4, 2, 2, 7, 17.5), (None, 1, 1, 1, None, None)}

    totals.deliver(orders(), moves((7, "Bergen", 22)), day(30))
    assert latest() == {("Oslo", 1, 1, 1, 4, 10.0), ("Bergen", 3, 1, 2, 3, 7.5), (None, 1, 1, 1, None, None)}
    assert before < set(totals.table().collect())
