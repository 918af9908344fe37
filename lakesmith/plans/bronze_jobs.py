"""Bronze-layer jobs: profiling, feed parsing, schema rules and evolution,
exports, and table maintenance over the retail exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions.values import parse_order_time
from lakesmith.operators import medallion as m
from lakesmith.operators import quality as q
from lakesmith.plans.medallion_jobs import build_fact
from lakesmith.plans.retail import DIM_CUSTOMER_COLUMNS, RetailSources
from lakesmith.session import Workspace
from lakesmith.sources import files, tables as t
from lakesmith.sources.feed import parse_order_lines

FEED_COLUMNS = ["file_path", "line_no", "order_id", "customer_id", "order_date", "items"]
QUARANTINE_COLUMNS = ["file_path", "line_no", "line", "reason"]

# ------------------------------------------------------------------ profiling


def duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicate_keys(RetailSources(spark, folder).crm_customers(), ["customer_id"])


def duplicate_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    parts = [
        q.duplicate_key_summary(df, [key]).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                                                  "duplicated_keys", "surplus_rows")
        for name, key, df in (("crm_customers", "customer_id", src.crm_customers()),
                              ("erp_products", "product_id", src.erp_products()),
                              ("web_orders", "order_id", src.web_orders()))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def bronze_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    parts = [q.column_profile(df, name) for name, df in (
        ("crm_customers", src.crm_customers()), ("erp_products", src.erp_products()),
        ("web_orders", src.web_orders()))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


KEY_COLUMNS = [
    ("crm_customers", "customer_id"),
    ("erp_products", "product_id"),
    ("web_orders", "order_id"),
    ("web_orders", "customer_id"),
    ("customer_updates", "customer_id"),
]


def key_cardinality_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct business keys per source, from sketches that are exact up to 65,536 values."""
    src = RetailSources(spark, folder)
    rows = []
    for table in dict.fromkeys(tbl for tbl, _ in KEY_COLUMNS):
        cols = [c for tbl, c in KEY_COLUMNS if tbl == table]
        estimates = q.estimate_distinct(src.read(table), cols)
        rows += [(table, c, estimates[c]) for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string, estimated_distinct bigint")


def order_item_pk_collisions(spark: SparkSession, folder: str) -> DataFrame:
    fact = build_fact(RetailSources(spark, folder))
    return fact.groupBy("order_item_pk").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("order_date").alias("distinct_dates")
    ).filter(F.col("row_count") > 1)


# ------------------------------------------------------------- order feed


def parsed_feed(src: RetailSources, extra: tuple[str, ...] = ()) -> DataFrame:
    return parse_order_lines(src.order_feed(), extra_string_fields=extra)


def parse_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feed lines as typed orders; rejected lines go to a quarantine table."""
    ws = Workspace(spark, prefix="feed")
    parsed = parsed_feed(RetailSources(spark, folder))
    t.append_table(ws, "feed_quarantine", parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))
    return parsed.filter(F.col("reason").isNull()).select(*FEED_COLUMNS)


# Silver order rules, checked in this order; the first broken rule is the reason.
def order_rule_violation(order_date_text: str = "order_date") -> F.Column:
    parsed = parse_order_time(order_date_text)
    bad_line = F.exists(
        "items", lambda i: i["product_id"].isNull() | F.coalesce(i["quantity"] < 1, F.lit(True))
    )
    return (
        F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
        .when(F.col(order_date_text).isNull(), F.lit("missing_order_date"))
        .when(parsed.isNull(), F.lit("bad_order_date"))
        .when(F.col("items").isNull() | (F.size("items") == 0), F.lit("no_items"))
        .when(bad_line, F.lit("bad_line"))
    )


def enforce_order_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Route each raw order to Silver staging or to quarantine with its reason."""
    ws = Workspace(spark, prefix="silver")
    orders = RetailSources(spark, folder).web_orders()
    checked = orders.withColumn("reason", order_rule_violation()).withColumn(
        "order_date", parse_order_time("order_date"))
    cols = [*m.ORDER_COLUMNS, "reason"]
    t.append_table(ws, "silver_orders_staging", checked.filter(F.col("reason").isNull()).select(*cols))
    t.append_table(ws, "orders_quarantine", checked.filter(F.col("reason").isNotNull()).select(*cols))
    return ws.table("silver_orders_staging").unionByName(ws.table("orders_quarantine"))


def ingest_feed_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze orders gain ``coupon_code`` when feed orders carrying it are appended."""
    src = RetailSources(spark, folder)
    ws = Workspace(spark, prefix="bronze")
    name = "bronze_orders"
    base = m.parse_orders(src.web_orders()).select("order_id", "customer_id", "order_date", "items", "source_file")
    t.append_table(ws, name, base)
    feed = parsed_feed(src, extra=("coupon_code",)).filter(F.col("reason").isNull()).select(
        "order_id", "customer_id", "order_date", "items", "coupon_code", F.col("file_path").alias("source_file"))
    out = t.append_evolve(ws, name, feed)
    return out.select("order_id", "customer_id", "order_date", "items", "coupon_code", "source_file")


# ----------------------------------------------------------------- exports


CUSTOMER_SCHEMA = "customer_id bigint, customer_name string, city string, exported_at timestamp, source_file string"
ORDER_SCHEMA = ("order_id bigint, customer_id bigint, order_date string, "
                "items array<struct<product_id:string,quantity:bigint>>, received_at timestamp, source_file string")


def export_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, prefix="export")
    out = ws.path("customers_csv")
    files.export_csv(RetailSources(spark, folder).crm_customers(), out)
    return files.read_csv(spark, out, CUSTOMER_SCHEMA)


def export_products_parquet(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, prefix="export")
    out = ws.path("products_parquet")
    files.export_parquet(RetailSources(spark, folder).erp_products(), out)
    return files.read_parquet(spark, out)


def export_orders_json(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, prefix="export")
    out = ws.path("orders_json")
    files.export_json(RetailSources(spark, folder).web_orders(), out)
    return files.read_json(spark, out, ORDER_SCHEMA)


# ------------------------------------------------------- table maintenance


def clone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, prefix="silver")
    t.write_new_table(ws, "silver_dim_customers", m.dim_customers(RetailSources(spark, folder).crm_customers()))
    return t.clone_table(ws, "silver_dim_customers", "silver_dim_customers_clone")


def add_tracking_columns(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, prefix="silver")
    dim = m.dim_customers(RetailSources(spark, folder).crm_customers()).select(*DIM_CUSTOMER_COLUMNS)
    t.write_new_table(ws, "silver_dim_customers_copy", dim)
    columns = {"previous_city": "string", "is_current": "boolean", "start_date": "timestamp", "end_date": "timestamp"}
    t.add_columns(ws, "silver_dim_customers_copy", columns)
    return t.add_columns(ws, "silver_dim_customers_copy", columns)


def combine_customer_sources(spark: SparkSession, folder: str) -> DataFrame:
    """CRM snapshot and every change batch stacked by column name into one log."""
    src = RetailSources(spark, folder)
    snapshot = src.crm_customers().select(
        "customer_id", "customer_name", "city", F.col("exported_at").alias("changed_at"),
        F.lit(None).cast("int").alias("batch_no"), F.lit("snapshot").alias("origin"))
    batches = src.customer_updates().select(
        "customer_id", "customer_name", "city", F.col("sent_at").alias("changed_at"),
        F.col("batch_no").cast("int").alias("batch_no"), F.lit("batch").alias("origin"))
    return snapshot.unionByName(batches)


def append_batch_by_position(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    ws = Workspace(spark, prefix="staging")
    name = "customer_batch_staging"
    cols = ["customer_id", "customer_name", "city"]
    updates = src.customer_updates()
    t.write_new_table(ws, name, updates.filter(F.col("batch_no") == 1).select(*cols))
    return t.insert_by_position(ws, name, updates.filter(F.col("batch_no") == 2).select(*cols))
