"""Everything that was received about given customers, as privacy law lets them ask for."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.operators.medallion import parse_orders
from lakesmith.plans.bronze_jobs import parsed_feed
from lakesmith.plans.retail import RetailSources

COLUMNS = {"customer_id": "bigint", "kind": "string", "recorded_at": "timestamp", "customer_name": "string", "city": "string",
           "order_id": "bigint", "product_id": "string", "quantity": "bigint"}


def _records(rows: DataFrame, kind: str, recorded_at: str) -> DataFrame:
    """``rows`` in the report's columns, NULL where they have none."""
    rows = rows.withColumns({"kind": F.lit(kind), "recorded_at": F.col(recorded_at)})
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items()])


def customer_access_report(spark: SparkSession, folder: str, customers: Sequence[int] = (100007, 100011, 100042)) -> DataFrame:
    """Profiles, changes and order lines received about ``customers``, equal records once with their number of copies.

    Nothing is cleaned first, so orders without a number or date are listed too.
    An order without lines is one record.  Customers of whom nothing was
    received do not appear.
    """
    src = RetailSources(spark, folder)
    theirs = lambda rows: rows.filter(F.col("customer_id").isin(list(customers)))
    orders = [theirs(rows).select("customer_id", "order_id", "order_date", F.explode_outer("items").alias("item"))
              .select("*", "item.product_id", "item.quantity")
              for rows in (parse_orders(src.web_orders()), parsed_feed(src).filter("reason IS NULL"))]
    parts = [_records(theirs(src.crm_customers()), "profile", "exported_at"),
             _records(theirs(src.customer_updates()), "change", "sent_at"),
             *[_records(rows, "order", "order_date") for rows in orders]]
    return reduce(DataFrame.unionByName, parts).groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
