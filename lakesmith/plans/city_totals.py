"""Regional sales totals that are carried from one delivery to the next by signed changes.

Every customer's sales so far are kept as one row.  When a customer moves, that
row's totals are withdrawn from the old city and added to the new one; sales of
buyers who are not known yet wait in their row until the customer arrives.  A
delivery therefore reads its own orders and the customers that it touches, and
not the sales of earlier months.

An order number may occur with several buyers, so orders cannot simply be added
up by customer.  The few numbers that do are kept apart, and each city's total
is reduced by those that it would count more than once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.functions.values import money
from lakesmith.operators import medallion as m
from lakesmith.operators.quality import pick_one
from lakesmith.operators.serving import line_revenue
from lakesmith.plans.retail import RetailSources, instant
from lakesmith.session import Workspace
from lakesmith.sources import tables as t
from lakesmith.sources.deliveries import read_deliveries, write_delivery
from lakesmith.sources.keyed import KeyedTable

PRICES, ORDERS, CUSTOMERS, TOTALS = "city_sales_prices", "city_sales_orders", "city_sales_customers", "city_sales_totals"
#: What is added up by customer; the two counts tell a sum of zero from one without any value.
MEASURES = {"lines": "bigint", "orders": "bigint", "units": "bigint", "lines_with_units": "bigint",
            "revenue": "decimal(38,2)", "lines_with_revenue": "bigint"}
STATE = "struct<known:boolean,city:string,sent_at:timestamp," + ",".join(f"{k}:{v}" for k, v in MEASURES.items()) + ">"


def _sums(signed: Column | int = 1, of: str = "") -> list[Column]:
    return [F.sum(F.coalesce(F.col(of + c), F.lit(0)) * signed).cast(kind).alias(c) for c, kind in MEASURES.items()]


class CityTotals:
    """Stored sales by city after each delivery, and what the next delivery needs to carry them on."""

    def __init__(self, ws: Workspace):
        self.ws, self.customers = ws, KeyedTable(ws, CUSTOMERS, "customer_id")

    def open(self, customers: DataFrame, products: DataFrame) -> None:
        """Start from customer and product dimensions of one row for each id; products keep these prices."""
        t.write_new_table(self.ws, PRICES, products.select("product_id", money("price").alias("price"), F.lit(True).alias("sold")))
        start = F.struct(F.lit(True), "city", F.lit(None), *[F.lit(0).cast(kind) for kind in MEASURES.values()]).cast(STATE)
        self.customers.create(customers.select("customer_id", F.lit(0).alias("changed_by"), start.alias("now"),
                                               F.lit(None).cast(STATE).alias("before")))
        self.customers.set_property("complete", 0)

    def deliver(self, orders: DataFrame, updates: DataFrame, cutoff: Column) -> None:
        """Take in raw orders and customer updates, then publish the totals as of ``cutoff``.

        Orders that were delivered before change nothing.  Of several updates
        of a customer the latest holds.  A delivery that failed is made again
        from the customers' state before it, which their rows still carry.
        """
        number = int(self.customers.property("complete")) + 1
        touched = orders.select("order_id", "customer_id").unionByName(updates.select("customer_id"), allowMissingColumns=True)
        bucket = F.when(F.col("customer_id").isNotNull(), self.customers.bucket())
        lowest, buckets = touched.agg(F.min("order_id"), F.collect_set(bucket)).first()  # as many numbers as buckets
        new = write_delivery(self.ws, ORDERS, self._new_orders(orders, lowest, number), number).filter("NOT earlier")
        self.customers.replace(self._customers_after(new, updates.filter("customer_id IS NOT NULL"), buckets, number))
        write_delivery(self.ws, TOTALS, self._totals_after(buckets, number).withColumn("cutoff", cutoff), number)
        self.customers.set_property("complete", number)

    def _new_orders(self, orders: DataFrame, lowest: int | None, number: int) -> DataFrame:
        """Sales of each order not yet known; ``orders`` is 1 at the first sale of an order number to its buyer.

        Numbers sold to several buyers are marked ``shared``; their earlier
        orders are repeated beside the new ones, marked ``earlier``.
        """
        sales = self._order_sales(m.clean_orders(orders).filter("customer_id IS NOT NULL")).withColumn("earlier", F.lit(False))
        if number > 1 and lowest is not None:
            # Order numbers grow over time: with a lower bound, Parquet statistics skip most of the earlier ones.
            known = read_deliveries(self.ws, ORDERS, 1, number - 1).filter((F.col("order_id") >= lowest) & ~F.col("earlier"))
            sales = sales.unionByName(known.select(*sales.columns).withColumn("earlier", F.lit(True)))
        same = Window.partitionBy("order_id", "customer_id", "order_date")
        sales = sales.withColumn("_known", F.max("earlier").over(same)).filter("earlier OR NOT _known").drop("_known")
        buyer, sold = F.when(F.col("lines") > 0, F.col("customer_id")), F.col("lines") > 0
        one_buyer = Window.partitionBy("order_id", "customer_id").orderBy(sold.desc(), F.col("earlier").desc(), "order_date")
        number_only = Window.partitionBy("order_id")
        first_sale = sold & ~F.col("earlier") & (F.row_number().over(one_buyer) == 1)
        return sales.withColumns({
            "orders": first_sale.cast("int"),
            "shared": F.coalesce(F.min(buyer).over(number_only) < F.max(buyer).over(number_only), F.lit(False)),
        }).filter("shared OR NOT earlier")

    def _order_sales(self, orders: DataFrame) -> DataFrame:
        """Lines of known products, units and revenue of each order; orders without such lines have zeros."""
        key = ["order_id", "customer_id", "order_date"]
        lines = orders.select(*key, F.explode_outer("items").alias("item")).select(*key, "item.product_id", "item.quantity")
        lines = lines.join(self.ws.table(PRICES), "product_id", "left")
        units, revenue = F.when(F.col("sold"), F.col("quantity")), line_revenue("quantity", "price")
        return lines.groupBy(*key).agg(
            F.count("sold").alias("lines"), F.sum(units).alias("units"), F.count(units).alias("lines_with_units"),
            F.sum(revenue).cast(MEASURES["revenue"]).alias("revenue"), F.count(revenue).alias("lines_with_revenue"))

    def _customers_after(self, new: DataFrame, updates: DataFrame, buckets: list[int], number: int) -> DataFrame:
        """All customers of the touched buckets, those that the delivery changes with their state before it."""
        gains = new.filter("lines > 0").groupBy("customer_id").agg(*_sums())
        latest = pick_one(updates, ["customer_id"], [("sent_at", "desc"), ("customer_name", "desc"), ("city", "desc")])
        latest = latest.select("customer_id", F.struct("city", "sent_at").alias("update"))
        again = F.col("changed_by") == number  # left by a try that did not finish
        stored = self.customers.read(buckets).withColumn("start", F.when(again, F.col("before")).otherwise(F.col("now")))
        rows = stored.join(gains.join(latest, "customer_id", "full").withColumn("touched", F.lit(True)), "customer_id", "full")
        newer = F.col("update").isNotNull() & F.coalesce(F.col("update.sent_at") >= F.col("start.sent_at"), F.lit(True))
        pick = lambda c: F.when(newer, F.col(f"update.{c}")).otherwise(F.col(f"start.{c}")).alias(c)
        total = lambda c: F.coalesce(F.col(f"start.{c}"), F.lit(0)) + F.coalesce(F.col(c), F.lit(0))
        now = F.struct((F.coalesce(F.col("start.known"), F.lit(False)) | F.col("update").isNotNull()).alias("known"),
                       pick("city"), pick("sent_at"), *[total(c).cast(kind).alias(c) for c, kind in MEASURES.items()])
        changed = F.coalesce(F.col("touched"), again)
        return rows.select(
            "customer_id", F.when(changed, F.lit(number)).otherwise(F.col("changed_by")).alias("changed_by"),
            now.cast(STATE).alias("now"), F.when(changed, F.col("start")).otherwise(F.col("before")).alias("before"))

    def _totals_after(self, buckets: list[int], number: int) -> DataFrame:
        """The last totals, less what changed customers had before and plus what they have now."""
        changed = self.customers.read(buckets).filter(F.col("changed_by") == number)
        signed = lambda state, sign: F.struct(F.col(state).alias("s"), F.lit(sign).alias("sign"))
        changes = changed.select(F.inline(F.array(signed("now", 1), signed("before", -1)))).filter("s.known AND s.lines > 0")
        parts = changes.groupBy("s.city").agg(*_sums(F.col("sign"), "s."), F.sum("sign").alias("customers"))

        shared = read_deliveries(self.ws, ORDERS, 1, number).filter("shared AND lines > 0").select("order_id", "customer_id").distinct()
        homes = self.customers.read().filter("now.known").select("customer_id", "now.city")
        repeats = (shared.join(homes, "customer_id").groupBy("city", "order_id").agg((F.count(F.lit(1)) - 1).alias("repeated"))
                   .filter("repeated > 0").groupBy("city").agg(F.sum("repeated").alias("repeated_orders")))
        parts = parts.unionByName(repeats, allowMissingColumns=True)
        if number > 1:
            last = read_deliveries(self.ws, TOTALS, number - 1, number - 1).drop("cutoff", "repeated_orders")
            parts = parts.unionByName(last, allowMissingColumns=True)
        count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
        return parts.groupBy("city").agg(*_sums(), count("customers"), count("repeated_orders")).filter("lines > 0")

    def table(self) -> DataFrame:
        """The totals published after each complete delivery."""
        rows = read_deliveries(self.ws, TOTALS, 1, int(self.customers.property("complete")))
        return rows.select("cutoff", "city", "lines", "customers", (F.col("orders") - F.col("repeated_orders")).alias("orders"),
                           F.when(F.col("lines_with_units") > 0, F.col("units")).alias("units"),
                           F.when(F.col("lines_with_revenue") > 0, F.col("revenue")).alias("revenue"))


def month_starts(first: datetime, last: datetime) -> list[str]:
    """The first instant of each month from ``first`` to ``last``, as UTC text."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [datetime(n // 12, n % 12 + 1, 1, tzinfo=timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ") for n in months]


def city_sales_by_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by city as published after each month's delivery, from January 2025 to December 2026."""
    src, totals = RetailSources(spark, folder), CityTotals(Workspace(spark, prefix="city_sales"))
    totals.open(m.dim_customers(src.crm_customers()), m.dim_products(src.erp_products()))
    since = instant("0001-01-01T00:00:00Z")
    for month in month_starts(datetime(2025, 2, 1), datetime(2027, 1, 1)):
        cutoff = instant(month)
        totals.deliver(src.web_orders().filter((F.col("received_at") >= since) & (F.col("received_at") < cutoff)),
                       src.customer_updates().filter((F.col("sent_at") >= since) & (F.col("sent_at") < cutoff)), cutoff)
        since = cutoff
    return totals.table()
