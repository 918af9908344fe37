"""Medallion operators: Bronze parsing, Silver star schema, Gold serving.

Bronze keeps every raw row.  Silver cleans: NULL identifiers are dropped,
repeated rows collapse to one chosen by a total order, orders flatten to one
row per line, and the fact keeps only lines whose product is known.  Gold
joins the fact to its dimensions and masks personal data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.keys import composite_key, row_hash
from lakesmith.functions.values import mask_prefix, mask_when, parse_order_time
from lakesmith.operators.frequent import FrequentKeys, join_sliced
from lakesmith.operators.quality import drop_null_keys, pick_one

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "items", "received_at", "source_file"]
LINE_COLUMNS = ["order_item_pk", "order_id", "customer_id", "order_date", "product_id", "quantity"]
FACT_COLUMNS = ["order_item_pk", "order_id", "order_date", "customer_id", "product_id", "quantity"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "city", "exported_at", "source_file"]
#: Customers and products whose lines need no slices.
NONE_FREQUENT = (FrequentKeys("customer_id"), FrequentKeys("product_id"))
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price", "exported_at", "source_file"]

# Latest export wins; ties go to the greatest remaining values, NULL lowest.
CUSTOMER_ORDER = [
    ("exported_at", "desc"),
    ("source_file", "desc"),
    ("customer_name", "desc"),
    ("city", "desc"),
]
PRODUCT_ORDER = [
    ("exported_at", "desc"),
    ("source_file", "desc"),
    ("product_name", "desc"),
    ("category", "desc"),
    ("price", "desc"),
]


def parse_orders(raw_orders: DataFrame) -> DataFrame:
    """Bronze orders: ``order_date`` text becomes a UTC timestamp (bad text NULL); parsed times stay."""
    if dict(raw_orders.dtypes)["order_date"] != "string":
        return raw_orders
    return raw_orders.withColumn("order_date", parse_order_time("order_date"))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop NULL ids; collapse rows equal on (order id, customer, order time).

    ``orders`` may hold raw text or parsed order times.  NULLs group with
    NULLs.  The kept row is the earliest received, then the smallest source
    file, then the items array that sorts first.
    """
    parsed = drop_null_keys(parse_orders(orders).select(*ORDER_COLUMNS), ["order_id"])
    return pick_one(
        parsed,
        ["order_id", "customer_id", "order_date"],
        ["received_at", "source_file", "items"],
    ).select(*ORDER_COLUMNS)


def clean_orders_by_id(orders: DataFrame) -> DataFrame:
    """Strict cleaning: one row per order id, chosen by a total order."""
    parsed = drop_null_keys(parse_orders(orders).select(*ORDER_COLUMNS), ["order_id"])
    return pick_one(
        parsed,
        ["order_id"],
        [
            "received_at",
            "source_file",
            ("order_date", "asc", "nulls_last"),
            ("customer_id", "asc", "nulls_last"),
            "items",
        ],
    ).select(*ORDER_COLUMNS)


def order_lines(clean: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``items`` with key ``<order_id>-<product_id>``.

    NULL or empty ``items`` give no rows.  A product named twice in one order
    gives two lines with the same key.  Lines also carry the order's columns
    named in ``keep``.
    """
    return (
        clean.select("order_id", "customer_id", "order_date", *keep, F.explode("items").alias("item"))
        .select(
            composite_key("order_id", "item.product_id").alias("order_item_pk"),
            "order_id",
            "customer_id",
            "order_date",
            F.col("item.product_id").alias("product_id"),
            F.col("item.quantity").alias("quantity"),
            *keep,
        )
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id, latest export first, with ``row_hash``."""
    latest = pick_one(drop_null_keys(customers.select(*CUSTOMER_COLUMNS), ["customer_id"]),
                      ["customer_id"], CUSTOMER_ORDER)
    return latest.withColumn("row_hash", row_hash("customer_name", "city"))


def dim_products(products: DataFrame) -> DataFrame:
    """One row per product id exactly as the ERP sends it, latest export first."""
    return pick_one(drop_null_keys(products.select(*PRODUCT_COLUMNS), ["product_id"]),
                    ["product_id"], PRODUCT_ORDER)


def fact_sales(lines: DataFrame, products: DataFrame, best_sellers: FrequentKeys = NONE_FREQUENT[1]) -> DataFrame:
    """Order lines whose product id exists in the product dimension.

    A semi join: the dimension only filters, so a line can never be repeated,
    and the fact carries no price.  Lines of ``best_sellers``, as found by
    ``frequent_keys``, are spread over several tasks.
    """
    known = products.select("product_id")
    return join_sliced(lines, known, best_sellers, "order_id", "left_semi").select(*FACT_COLUMNS)


def orphan_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product id is NULL or unknown: the lines the fact drops."""
    known = products.select("product_id").filter(F.col("product_id").isNotNull())
    return lines.join(known, "product_id", "left_anti").select(*LINE_COLUMNS)


def served_lines(fact: DataFrame, customers: DataFrame, products: DataFrame,
                 frequent: tuple[FrequentKeys, FrequentKeys] = NONE_FREQUENT) -> DataFrame:
    """Fact lines with their customer and product attributes (inner joins).

    ``frequent`` holds the customers and the products with very many lines, as found by ``frequent_keys``.
    """
    c = customers.select("customer_id", "customer_name", "city")
    p = products.select("product_id", "product_name", "category", "price")
    buyers, best_sellers = frequent
    return join_sliced(join_sliced(fact, c, buyers, "order_id"), p, best_sellers, "order_id")


def sales_performance(
    fact: DataFrame, customers: DataFrame, products: DataFrame, reveal: bool | None = None,
    frequent: tuple[FrequentKeys, FrequentKeys] = NONE_FREQUENT,
) -> DataFrame:
    """Line-level serving rows: masked buyer, city, product and revenue.

    Inner joins: lines of NULL or unknown customers drop out.  Revenue is
    quantity times the current list price, as a double.  With ``reveal``
    set, the output has ``Customer_Name`` instead, raw when ``reveal`` is
    true and masked otherwise.
    """
    joined = served_lines(fact, customers, products, frequent)
    if reveal is None:
        name = mask_prefix("customer_name").alias("Masked_Customer_Name")
    else:
        name = mask_when("customer_name", F.lit(not reveal)).alias("Customer_Name")
    return serving_columns(joined, name)


def serving_columns(lines: DataFrame, name: Column) -> DataFrame:
    """The serving columns of order lines that carry their customer and product; ``name`` is the buyer's column."""
    return lines.select(
        F.col("order_id").alias("Order_Number"),
        F.col("order_date").alias("Order_Date"),
        name,
        F.col("city").alias("Delivery_City"),
        F.col("product_name").alias("Product_Name"),
        F.col("category").alias("Product_Category"),
        F.col("quantity").alias("Units_Sold"),
        (F.col("quantity") * F.col("price")).cast("double").alias("Total_Revenue"),
    )


# The Gold view as stored SQL, evaluated on every read.  Placeholders name
# the Silver fact and dimension tables.  Lines of customers and products with
# very many of them are cut into slices (see ``operators.frequent``), so that no
# task gets them all; the rows do not depend on which these are.
SALES_PERFORMANCE_VIEW_SQL = """
SELECT f.order_id                                   AS Order_Number,
       f.order_date                                 AS Order_Date,
       concat(substring(c.customer_name, 1, 3), '***') AS Masked_Customer_Name,
       c.city                                       AS Delivery_City,
       p.product_name                               AS Product_Name,
       p.category                                   AS Product_Category,
       f.quantity                                   AS Units_Sold,
       CAST(f.quantity * p.price AS DOUBLE)         AS Total_Revenue
FROM (SELECT *, {customer_slice} AS customer_slice, {product_slice} AS product_slice FROM {fact}) f
JOIN (SELECT *, explode({customer_slices}) AS slice FROM {customers}) c
  ON f.customer_id = c.customer_id AND f.customer_slice = c.slice
JOIN (SELECT *, explode({product_slices}) AS slice FROM {products}) p
  ON f.product_id = p.product_id AND f.product_slice = p.slice
"""
