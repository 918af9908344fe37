"""Gold-layer reporting: summaries with exact money and masked directories.

Money is summed as ``DECIMAL`` (price rounded half up to two places), never
as a double, so totals are exact and do not depend on summation order.
Calendar buckets are computed from epoch microseconds in UTC and therefore
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.values import mask_hidden_short, money
from lakesmith.operators.frequent import FrequentKeys, join_sliced
from lakesmith.operators.medallion import NONE_FREQUENT

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def line_revenue(quantity: str | Column, price: str | Column) -> Column:
    """Quantity times price as an exact decimal; NULL if either is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return q.cast("decimal(20,0)") * money(price)


def exact_sum(c: Column) -> Column:
    return F.sum(c).cast("decimal(38,2)")


def summary_by_category_month(lines: DataFrame) -> DataFrame:
    """Lines, distinct orders, units and exact revenue per (category, UTC month)."""
    return (
        lines.groupBy(F.col("category"), utc_month("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            exact_sum(line_revenue("quantity", "price")).alias("revenue"),
        )
    )


def summary_by_city(lines: DataFrame) -> DataFrame:
    """Distinct buyers and orders, units and exact revenue per delivery city."""
    return lines.groupBy("city").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        exact_sum(line_revenue("quantity", "price")).alias("revenue"),
    )


def masked_directory(customers: DataFrame) -> DataFrame:
    """Customer list where no name, however short, is shown in full."""
    return customers.select(
        "customer_id", mask_hidden_short("customer_name").alias("masked_name"), "city"
    )


def reconcile_lines(orders: DataFrame, clean: DataFrame, customers: DataFrame, products: DataFrame,
                    frequent: tuple[FrequentKeys, FrequentKeys] = NONE_FREQUENT) -> DataFrame:
    """Order rows, lines and units by outcome, from raw ``orders`` and the ``clean`` ones kept of them.

    Lines of kept orders are 'served' unless their product or customer is
    unknown; a kept order without lines is 'no_lines'.  What the raw orders
    have beyond the kept ones is 'repeated_order' or, without an id,
    'null_order_id'.  All six outcomes are returned.  ``frequent`` holds the
    customers and the products with very many lines, as found by ``frequent_keys``.
    """
    units = F.coalesce(F.col("item.quantity"), F.lit(0))
    known = lambda df, key: df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(f"_known_{key}", F.lit(True))
    lines = (clean.select("order_id", "customer_id", "order_date", F.posexplode_outer("items").alias("pos", "item"))
             .withColumns({"product_id": F.col("item.product_id"), "units": units}))
    buyers, best_sellers = frequent
    lines = join_sliced(lines, known(products, "product_id"), best_sellers, "order_id", "left")
    lines = join_sliced(lines, known(customers, "customer_id"), buyers, "order_id", "left")
    outcome = (F.when(F.col("pos").isNull(), "no_lines").when(F.col("_known_product_id").isNull(), "unknown_product")
               .when(F.col("_known_customer_id").isNull(), "unknown_customer").otherwise("served"))
    lines = lines.withColumn("outcome", outcome)
    of_kept = ["unknown_product", "unknown_customer", "served", "no_lines"]
    by_order = lines.groupBy("order_id", "customer_id", "order_date").agg(
        *[x for o in of_kept for x in (F.count_if(F.col("outcome") == o).alias(f"n_{o}"),
                                       F.sum(F.when(F.col("outcome") == o, F.col("units"))).alias(f"units_{o}"))])

    def row(name: str, *values) -> Column:
        columns = zip(("order_rows", "lines", "units"), values, strict=True)
        return F.struct(F.lit(name).alias("outcome"), *[F.coalesce(x, F.lit(0)).cast("bigint").alias(c) for c, x in columns])

    none = F.lit(0)
    kept_lines = sum((F.sum(f"n_{o}") for o in of_kept[:3]), none)
    kept_units = sum((F.coalesce(F.sum(f"units_{o}"), none) for o in of_kept[:3]), none)
    kept = by_order.agg(F.array(
        *[row(o, F.count_if(F.col(f"n_{o}") > 0), none if o == "no_lines" else F.sum(f"n_{o}"), F.sum(f"units_{o}")) for o in of_kept],
        row("repeated_order", -F.count(F.lit(1)), -kept_lines, -kept_units)).alias("r"))

    n_lines = F.greatest(F.coalesce(F.size("items"), none), none)
    n_units = F.aggregate("items", F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x["quantity"], none))
    raw = orders.select(F.col("order_id").isNull().alias("no_id"), n_lines.alias("n"), n_units.alias("u"))
    total = lambda which: (F.count_if(which), F.sum(F.when(which, F.col("n"))), F.sum(F.when(which, F.col("u"))))
    raw = raw.agg(F.array(row("null_order_id", *total(F.col("no_id"))), row("repeated_order", *total(~F.col("no_id")))).alias("r"))
    return (kept.union(raw).select(F.inline("r")).groupBy("outcome")
            .agg(*[F.sum(c).alias(c) for c in ("order_rows", "lines", "units")]))
