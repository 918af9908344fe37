"""Jobs that run again over stored tables, and input that arrives in pieces or damaged."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lakesmith.functions.keys import row_hash
from lakesmith.operators import scd
from lakesmith.plans import medallion_jobs, scd_jobs, vault_jobs
from lakesmith.plans.retail import RetailSources
from lakesmith.session import Workspace
from tests.compare import normalise


def bag(df):
    return sorted((normalise(tuple(r)) for r in df.collect()), key=repr)


def test_csv_text_lands_as_declared(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('city,customer_id,customer_name,at\n2026-06-01T10:00:00+02:00,7,00042,2026-06-01T10:00:00+02:00\n"",x1,"a, ""b""\nc",2026-06-01 10:00:00\n,8,z,soon\n')
    schema = "customer_id bigint, customer_name string, city string, at timestamp"
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        ws = Workspace(spark, prefix="csv")
        got = medallion_jobs.bronze_ingest(ws, folder, "csv", "landed", schema)
        micros = lambda h: int(dt.datetime(2026, 6, 1, h, tzinfo=dt.timezone.utc).timestamp() * 1e6)
        rows = {r.customer_name: (r.customer_id, r.city, r.us) for r in got.withColumn("us", F.unix_micros("at")).collect()}
        assert rows == {"00042": (7, "2026-06-01T10:00:00+02:00", micros(8)), 'a, "b"\nc': (None, "", micros(10)), "z": (8, None, None)}
        medallion_jobs.bronze_ingest(ws, folder, "csv", "landed", schema)
        assert ws.table("landed").count() == 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ingest_again_stores_twice_and_returns_one_run(spark, sf001):
    ws = Workspace(spark, prefix="twice")
    first = medallion_jobs.ingest_crm_customers(spark, sf001, ws)
    again = medallion_jobs.ingest_crm_customers(spark, sf001, ws)
    assert bag(first) == bag(again)
    assert ws.table(medallion_jobs.BRONZE_CUSTOMERS).count() == 2 * first.count()


def test_history_goes_on_where_an_earlier_run_stopped(spark, sf001):
    class Earlier(RetailSources):
        def customer_updates(self):
            return super().customer_updates().filter("batch_no <= 3")

    ws = Workspace(spark, prefix="resume")
    scd_jobs.customer_history_stored(ws, Earlier(spark, sf001))
    assert scd_jobs.HistoryStore(ws, "customer_history").applied() == 3
    got = scd_jobs.scd2_all_batches(spark, sf001, ws)
    assert bag(got) == bag(scd_jobs.scd2_history_backfill(spark, sf001))
    assert bag(scd_jobs.scd2_all_batches(spark, sf001, ws)) == bag(got)


def test_a_later_vault_load_adds_what_is_new_to_every_table(spark, sf001, sf01):
    ws = Workspace(spark, prefix="later")
    vault_jobs.data_vault_load(spark, sf001, ws)
    before = {r.table_name: r.distinct_keys for r in vault_jobs.data_vault_load(spark, sf001, ws).collect()}
    after = {r.table_name: r.distinct_keys for r in vault_jobs.data_vault_load(spark, sf01, ws).collect()}
    assert all(after[name] > before[name] for name in before)
    assert after["hub_product"] == after["sat_product_details"]
    assert after["hub_customer"] == after["sat_customer_details"]
    assert after["link_order"] == after["sat_link_order_details"]


def test_a_return_to_an_earlier_state_is_stored_and_a_rerun_is_not(spark, sf001):
    class Delivery(RetailSources):
        def erp_products(self):
            products = super().erp_products()
            return products.withColumns({"price": F.lit(self.price).cast(products.schema["price"].dataType), "exported_at": self.load_time()})

        def crm_customers(self):
            return super().crm_customers().withColumns({"city": F.lit(f"city {self.price}"), "exported_at": self.load_time()})

        def load_time(self):
            return F.lit(self.at).cast("timestamp")

    def load(price, at):
        src = Delivery(spark, sf001)
        object.__setattr__(src, "price", price)
        object.__setattr__(src, "at", at)
        vault_jobs.load_vault(ws, src)

    ws = Workspace(spark, prefix="returns")
    deliveries = [(10, "2024-12-31T00:00:00Z"), (20, "2028-01-01T00:00:00Z"), (10, "2028-02-01T00:00:00Z")]
    for delivery in deliveries:
        load(*delivery)
    products = ws.table(vault_jobs.SAT_PRODUCT).groupBy(vault_jobs.PRODUCT_HK).agg(F.count("*").alias("n"), F.max_by("price", "load_datetime").alias("price"))
    assert {(r.n, float(r.price)) for r in products.collect()} == {(3, 10.0)}
    stored = {name: bag(ws.table(name)) for name in (vault_jobs.SAT_PRODUCT, vault_jobs.SAT_CUSTOMER)}
    latest = ws.table(vault_jobs.SAT_CUSTOMER).groupBy(vault_jobs.CUSTOMER_HK).agg(F.max_by("city", "load_datetime").alias("city"))
    assert latest.filter("city = 'city 10'").count() >= spark.read.parquet(f"{sf001}/crm_customers.parquet").select("customer_id").na.drop().distinct().count()
    load(*deliveries[0])
    assert {name: bag(ws.table(name)) for name in stored} == stored


def test_products_at_an_instant_and_sales_by_city_at_order(spark, sf001):
    instant = dt.datetime(2026, 1, 1)
    history = scd_jobs.scd2_products_all_batches(spark, sf001).collect()
    valid = [r for r in history if r.start_date <= instant and (r.end_date is None or instant < r.end_date)]
    got = scd_jobs.scd2_products_point_in_time(spark, sf001).collect()
    assert {tuple(r) for r in got} == {(r.product_id, r.product_name, r.category, r.price, r.start_date) for r in valid}
    cities = scd_jobs.sales_summary_city_at_order(spark, sf001).collect()
    fact = medallion_jobs.fact_sales(spark, sf001).agg(F.sum("quantity")).first()[0]
    assert sum(r.units or 0 for r in cities) == fact and len({r.city for r in cities}) == len(cities)


def test_a_batch_writes_only_the_buckets_of_its_keys(spark):
    # Made-up customers; the batch moves two of them and brings a new one.
    attrs, folder = ["city"], lambda table: {r[0]: r[1] for r in ws.table(table).select(
        "key_bucket", F.input_file_name()).distinct().collect()}
    first = spark.range(4000).select(F.col("id").alias("customer_id"), F.lit("old").alias("city"), row_hash(F.lit("old")).alias("row_hash"))
    at = lambda month: F.lit(f"2025-{month:02d}-01T00:00:00Z").cast("timestamp")
    ws = Workspace(spark, prefix="buckets")
    store = scd_jobs.HistoryStore(ws, "history", "customer_id", buckets=100)
    store.create(scd.scd2_init(first, at(1)))
    before = folder("history_current")
    batch = spark.createDataFrame([(1, "new"), (2, "new"), (9999, "new"), (3, "old")], "customer_id bigint, city string").withColumn(
        "row_hash", row_hash("city"))
    expected = bag(scd.scd2(store.table(), batch, "customer_id", attrs, at(2)))
    store.apply(batch, attrs, at(2), 1)
    after = folder("history_current")
    assert len(before) == len(after) == 100 and sum(before[b] != after[b] for b in before) <= 4
    assert bag(store.table()) == expected
    assert scd_jobs.HistoryStore(ws, "history", "customer_id").current.buckets == 100
    # A batch that failed after storing its closed versions and some of the buckets is applied again.
    store.apply(batch, attrs, at(2), 1)
    assert bag(store.table()) == expected


def test_the_next_vault_delivery_equals_the_batch_by_batch_loads(spark, sf001):
    ws = Workspace(spark, prefix="vault")
    first = {r.table_name: r.row_count for r in vault_jobs.data_vault_load(spark, sf001, ws).collect()}
    after = {r.table_name: r for r in vault_jobs.data_vault_next_delivery(spark, sf001, ws).collect()}
    assert all(r.row_count == first[name] + r.added_rows and r.added_rows > 0 for name, r in after.items())
    same = {"hub_customer": vault_jobs.hub_incremental_load, "sat_customer_details": vault_jobs.satellite_all_batches,
            "sat_product_details": vault_jobs.product_satellite_all_batches, "link_order": vault_jobs.link_incremental_load,
            "sat_link_order_details": vault_jobs.link_satellite_incremental_load}
    for name, job in same.items():
        expected = job(spark, sf001)
        assert bag(ws.table(name).select(*expected.columns)) == bag(expected), name
    # The same delivery sent again, at a later time, holds older states and adds nothing.
    again = vault_jobs.deliver_to_vault(ws, RetailSources(spark, sf001), F.current_timestamp()).collect()
    assert {r.table_name: (r.row_count, r.added_rows) for r in again} == {name: (r.row_count, 0) for name, r in after.items()}
