"""Medallion jobs over the retail exports: Bronze landing, Silver star schema
and the Gold serving layer.

Every job takes ``(spark, folder)``, where ``folder`` holds the exports, and
returns a DataFrame.  Jobs that store tables create their own workspace
database under the session's shared storage folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions.values import parse_order_time
from lakesmith.operators import medallion as m
from lakesmith.operators import quality as q
from lakesmith.operators import serving as s
from lakesmith.operators.baskets import companions
from lakesmith.operators.frequent import FrequentKeys, frequent_keys
from lakesmith.plans.retail import RetailSources
from lakesmith.session import Workspace
from lakesmith.sources import files
from lakesmith.sources import tables as t

BRONZE_CUSTOMERS = "bronze_customers"
BRONZE_PRODUCTS = "bronze_products"
BRONZE_ORDERS = "bronze_orders"
SILVER_CUSTOMERS = "silver_dim_customers"
SILVER_PRODUCTS = "silver_dim_products"
SILVER_FACT = "silver_fact_sales"
GOLD_VIEW = "v_serving_sales_performance"


# ---------------------------------------------------------------- Bronze


def bronze_ingest(ws: Workspace, path: str, fmt: str, table: str, schema=None,
                  time_columns: tuple[str, ...] = ()) -> DataFrame:
    """Land any export (CSV, JSON lines or Parquet) in a Bronze table, dirty rows included.

    Each row is stamped with the file it was physically read from, on the
    scan itself; ``time_columns`` holding ISO-8601 text are parsed to UTC
    timestamps (malformed text becomes NULL).  CSV columns take the declared
    types by name, and text that is no value of its type becomes NULL.
    Appends, so a rerun stores the same rows again; returns this run's rows.
    """
    if fmt == "csv" and schema is not None:
        df = files.as_declared(files.with_lineage(files.read_csv(ws.spark, path)), schema, [files.LINEAGE_COLUMN])
    else:
        df = files.with_lineage(files.read_source(ws.spark, path, fmt, schema))
    df = df.withColumns({c: parse_order_time(c) for c in time_columns})
    t.append_table(ws, table, df)
    return df


def land_customers(ws: Workspace, src: RetailSources) -> DataFrame:
    """Append the CRM export to Bronze unchanged, with each row's file path."""
    rows = src.crm_customers(lineage=True)
    t.append_table(ws, BRONZE_CUSTOMERS, rows)
    return rows


def land_products(ws: Workspace, src: RetailSources) -> DataFrame:
    """Append the ERP export to Bronze unchanged, with each row's file path."""
    rows = src.erp_products(lineage=True)
    t.append_table(ws, BRONZE_PRODUCTS, rows)
    return rows


def land_orders(ws: Workspace, src: RetailSources) -> DataFrame:
    """Append web orders to Bronze with nested lines kept and order time parsed.

    Lineage is stamped on the scan itself, before any other operator.
    """
    rows = m.parse_orders(src.web_orders(lineage=True))
    t.append_table(ws, BRONZE_ORDERS, rows)
    return rows


def land_orders_json(ws: Workspace, path: str) -> DataFrame:
    """Append the web shop's JSON files to Bronze orders; returns this run's rows.

    The shop writes customer ids as decimals (``100553.0``); they are read as
    such, so no digit is lost, and stored as the integers they are.
    """
    written = ("order_id bigint, customer_id decimal(38,1), order_date string, "
               "items array<struct<product_id:string,quantity:bigint>>, received_at timestamp, source_file string")
    rows = m.parse_orders(files.with_lineage(files.read_json(ws.spark, path, written)))
    rows = rows.withColumn("customer_id", F.col("customer_id").try_cast("bigint"))
    t.append_table(ws, BRONZE_ORDERS, rows)
    return rows


def ingest_crm_customers(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """Append the export to the Bronze table of ``ws`` (a new one if not given); returns this run's rows."""
    return land_customers(ws or Workspace(spark, prefix="bronze"), RetailSources(spark, folder))


def ingest_erp_products(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """Append the export to the Bronze table of ``ws`` (a new one if not given); returns this run's rows."""
    return land_products(ws or Workspace(spark, prefix="bronze"), RetailSources(spark, folder))


def ingest_web_orders(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """Append the export to the Bronze table of ``ws`` (a new one if not given); returns this run's rows."""
    return land_orders(ws or Workspace(spark, prefix="bronze"), RetailSources(spark, folder))


# ---------------------------------------------------------------- Silver


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return m.clean_orders(RetailSources(spark, folder).web_orders())


def clean_orders_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return m.clean_orders_by_id(RetailSources(spark, folder).web_orders())


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return m.order_lines(m.clean_orders(RetailSources(spark, folder).web_orders()))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return m.dim_customers(RetailSources(spark, folder).crm_customers())


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return m.dim_products(RetailSources(spark, folder).erp_products())


def frequent_buyers(orders: DataFrame) -> FrequentKeys:
    """Customers with very many order lines."""
    return frequent_keys(orders, "customer_id", F.greatest(F.size("items"), F.lit(0)))


def best_sellers(orders: DataFrame) -> FrequentKeys:
    """Products with very many order lines."""
    return frequent_keys(orders.select(F.explode("items.product_id").alias("product_id")), "product_id")


def build_fact(src: RetailSources) -> DataFrame:
    lines = m.order_lines(m.clean_orders(src.web_orders()))
    return m.fact_sales(lines, m.dim_products(src.erp_products()), best_sellers(src.web_orders()))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return build_fact(RetailSources(spark, folder))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    lines = m.order_lines(m.clean_orders(src.web_orders()))
    return m.orphan_lines(lines, src.erp_products())


def distinct_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return q.distinct_rows(RetailSources(spark, folder).web_orders())


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` raw orders in arrival order, for inspection (a top-n)."""
    orders = RetailSources(spark, folder).web_orders()
    order = [F.col(c).asc_nulls_first() for c in ("received_at", "order_id", "source_file", "order_date")]
    return orders.orderBy(*order).limit(n)


# ------------------------------------------------------------------ Gold


def _star(src: RetailSources) -> tuple[DataFrame, DataFrame, DataFrame]:
    return build_fact(src), m.dim_customers(src.crm_customers()), m.dim_products(src.erp_products())


def _served_lines(src: RetailSources) -> DataFrame:
    return m.served_lines(*_star(src), (frequent_buyers(src.web_orders()), best_sellers(src.web_orders())))


def publish_sales_view(ws: Workspace, fact: str, customers: str, products: str,
                       name: str = GOLD_VIEW, temporary: bool = False,
                       frequent: tuple[FrequentKeys, FrequentKeys] | None = None) -> DataFrame:
    """(Re)define the masked serving view over stored Silver tables.

    Customers and products with very many lines are looked for in ``fact`` unless ``frequent`` holds them.
    """
    buyers, products_sold = frequent or [frequent_keys(ws.table(fact), key) for key in ("customer_id", "product_id")]
    qualify = (lambda x: f"`{x}`") if temporary else ws.qualified
    query = m.SALES_PERFORMANCE_VIEW_SQL.format(
        fact=qualify(fact), customers=qualify(customers), products=qualify(products),
        customer_slice=buyers.slice_sql("order_id"), customer_slices=buyers.every_slice_sql(),
        product_slice=products_sold.slice_sql("order_id"), product_slices=products_sold.every_slice_sql(),
    )
    return t.create_view(ws, name, query, temporary=temporary)


def sales_performance(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """The masked serving rows, published as a view evaluated on read; it replaces the earlier one of ``ws``."""
    src = RetailSources(spark, folder)
    fact, customers, products = _star(src)
    ws = ws or Workspace(spark, prefix="gold")
    names = {"fact": f"{ws.name}_fact", "customers": f"{ws.name}_customers", "products": f"{ws.name}_products"}
    fact.createOrReplaceTempView(names["fact"])
    customers.createOrReplaceTempView(names["customers"])
    products.createOrReplaceTempView(names["products"])
    return publish_sales_view(ws, names["fact"], names["customers"], names["products"],
                              name=f"{ws.name}_{GOLD_VIEW}", temporary=True,
                              frequent=(frequent_buyers(src.web_orders()), best_sellers(src.web_orders())))


def serving_view_by_role(spark: SparkSession, folder: str, reveal: bool = False) -> DataFrame:
    src = RetailSources(spark, folder)
    return m.sales_performance(*_star(src), reveal=reveal, frequent=(frequent_buyers(src.web_orders()), best_sellers(src.web_orders())))


def masked_customer_directory(spark: SparkSession, folder: str) -> DataFrame:
    return s.masked_directory(m.dim_customers(RetailSources(spark, folder).crm_customers()))


def sales_summary_category_month(spark: SparkSession, folder: str) -> DataFrame:
    return s.summary_by_category_month(_served_lines(RetailSources(spark, folder)))


def sales_summary_city(spark: SparkSession, folder: str) -> DataFrame:
    return s.summary_by_city(_served_lines(RetailSources(spark, folder)))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products that most often share an order with each product of the sales fact."""
    return companions(build_fact(RetailSources(spark, folder)))


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where every raw order line ends up: served, or the first reason why it drops out before Gold."""
    src = RetailSources(spark, folder)
    return s.reconcile_lines(src.web_orders(), m.clean_orders(src.web_orders()),
                             src.crm_customers(), src.erp_products(), (frequent_buyers(src.web_orders()), best_sellers(src.web_orders())))


def run_medallion(ws: Workspace, src: RetailSources) -> DataFrame:
    """Bronze landing, duplicate profiling, Silver rebuild and the Gold view.

    Silver is rebuilt from the stored Bronze tables and deduplicates, so a
    second run (which appends Bronze again) leaves Silver and Gold unchanged.
    """
    land_customers(ws, src)
    land_products(ws, src)
    land_orders(ws, src)
    bronze_c, bronze_p, bronze_o = ws.table(BRONZE_CUSTOMERS), ws.table(BRONZE_PRODUCTS), ws.table(BRONZE_ORDERS)
    profile = (
        q.duplicate_key_summary(bronze_c, ["customer_id"]).withColumn("table_name", F.lit(BRONZE_CUSTOMERS))
        .unionByName(q.duplicate_key_summary(bronze_p, ["product_id"]).withColumn("table_name", F.lit(BRONZE_PRODUCTS)))
        .unionByName(q.duplicate_key_summary(bronze_o, ["order_id"]).withColumn("table_name", F.lit(BRONZE_ORDERS)))
    )
    t.write_new_table(ws, "bronze_duplicate_profile", profile)
    t.overwrite_evolve(ws, SILVER_CUSTOMERS, m.dim_customers(bronze_c))
    t.overwrite_evolve(ws, SILVER_PRODUCTS, m.dim_products(bronze_p))
    lines = m.order_lines(m.clean_orders(bronze_o))
    t.overwrite_evolve(ws, SILVER_FACT, m.fact_sales(lines, ws.table(SILVER_PRODUCTS), best_sellers(bronze_o)))
    return publish_sales_view(ws, SILVER_FACT, SILVER_CUSTOMERS, SILVER_PRODUCTS)


def medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_medallion(Workspace(spark, prefix="medallion"), RetailSources(spark, folder))
