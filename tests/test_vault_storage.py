"""The vault's long hash keys: how little of them is shuffled and stored."""

from __future__ import annotations

import glob
import re
import tempfile
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakesmith.operators import vault as v
from lakesmith.plans import vault_jobs
from lakesmith.session import Workspace
from lakesmith.sources import tables as t

KEYS = ["order_id", "customer_id", "product_id"]


@pytest.fixture
def lines(spark):
    rows = [(1, 7, "P1", 2), (1, 7, " p1 ", 2), (1, 7, "P1", 3), (1, None, None, 1), (1, None, " ", 1), (None, 7, "P2", None), (None, 7, "P2", None)]
    return spark.createDataFrame(rows, "order_id bigint, customer_id bigint, product_id string, quantity bigint")


def test_link_details_collapse_by_short_keys_as_by_their_hashes(spark, lines):
    when = F.lit("2025-01-01").cast("timestamp")
    short = v.link_satellite(lines, "link_hash", ["quantity"], "WEB", when, KEYS)
    hashed = v.link_satellite(v.with_link_keys(lines, KEYS, "link_hash", []), "link_hash", ["quantity"], "WEB", when)
    assert sorted(short.collect(), key=str) == sorted(hashed.collect(), key=str)
    assert short.count() == 4
    plan = short._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan and "hashpartitioning(link_hash" not in plan


def test_stored_hash_keys_take_little_more_than_their_bytes(spark):
    ws = Workspace(spark, prefix="vault")
    rows = spark.range(0, 40_000, numPartitions=1).select(F.sha2(F.col("id").cast("string"), 256).alias("k"))
    for write in (t.write_new_table, t.append_table, t.overwrite_table):
        table = write(ws, f"keys_{write.__name__}", rows)
        files = spark.read.format("binaryFile").load([re.sub("^file:/*", "/", f) for f in table.inputFiles()])
        assert files.agg(F.sum("length")).first()[0] < 40_000 * 45


def test_hash_keys_that_repeat_are_stored_once_a_file(spark):
    ws = Workspace(spark, prefix="vault")
    ids = F.pmod(F.xxhash64("id"), F.lit(30_000)).cast("string")
    table = t.write_new_table(ws, "repeated_keys", spark.range(0, 300_000, numPartitions=1).select(F.sha2(ids, 256).alias("k")))
    files = spark.read.format("binaryFile").load([re.sub("^file:/*", "/", f) for f in table.inputFiles()])
    assert files.agg(F.sum("length")).first()[0] < 30_000 * 45 + 300_000 * 2.5


def test_shuffle_files_go_with_the_table_write_that_made_them(spark):
    ws = Workspace(spark, prefix="vault")
    local = spark.conf.get("spark.local.dir", tempfile.gettempdir())
    shuffled = lambda: set(glob.glob(f"{local}/blockmgr-*/*/shuffle_*.data"))
    before = shuffled()
    rows = spark.range(1_000).groupBy((F.col("id") % 10).alias("k")).count()
    for write in (t.write_new_table, t.append_table, t.overwrite_table):
        assert write(ws, "counted", rows).count() % 10 == 0
    assert [tuple(r) for r in t.table_counts(ws, {"counted": "k"}).collect()] == [("counted", 10, 10)]
    until = time.monotonic() + 20  # Spark removes them a moment later
    while len(left := shuffled() - before) > 3 and time.monotonic() < until:
        time.sleep(0.2)
    assert len(left) <= 3  # those of the three counts above


@pytest.mark.parametrize("small", [True, False, None])
def test_only_keys_not_stored_are_new(spark, small):
    rows = spark.range(20).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), "id")
    new = v.new_hub_rows(rows.filter("id < 15"), rows.filter("id >= 10"), "k", small)
    assert sorted(r.id for r in new.collect()) == [15, 16, 17, 18, 19]


def test_keys_of_a_batch_reach_the_tasks_as_numbers(spark):
    rows = spark.range(20).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.current_timestamp().alias(v.LOAD_TS), F.lit("x").alias(v.HASH_DIFF))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for new in (v.new_hub_rows(rows, rows, "k", True), v.satellite_changes(rows, rows, "k", small=True)):
            plan = new._jdf.queryExecution().executedPlan().toString()
            assert set(re.findall(r"RelationBroadcastMode\(List\(input\[0, (\w+)", plan)) == {"bigint"}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_details_known_with_null_attributes_are_not_added_again(spark, lines):
    ws = Workspace(spark, prefix="vault")
    rows = v.link_satellite(lines, "link_hash", ["quantity"], "WEB", F.lit("2025-01-01").cast("timestamp"), KEYS)
    vault_jobs.append_unknown(ws, "details", rows, "link_hash", ["quantity"])
    assert vault_jobs.append_unknown(ws, "details", rows, "link_hash", ["quantity"]).count() == 4


def test_links_of_a_frequent_key_are_not_gathered_to_find_orphans(spark):
    links = spark.range(3_000).select(F.col("id").alias("link"), F.col("id").alias("order_id"), F.when(F.col("id") % 10 > 0, "often").alias("c"))
    links = links.union(spark.createDataFrame([(-1, -1, "lost")], links.schema))
    hub = spark.createDataFrame([("often",)], "c string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = v.orphan_links(links, "link", "order_id", [("customer", hub, "c", False)])
        assert [tuple(r) for r in found.collect()] == [(-1, -1, "customer", "lost")]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "LeftOuter" not in plan and "BroadcastHashJoin" in plan
    assert v.orphan_links(links, "link", "order_id", [("customer", hub, "c", True)]).count() == 301


def test_feed_links_join_the_stored_ones_and_leave_no_staging_table(spark, sf001):
    links = vault_jobs.link_incremental_load(spark, sf001)
    first = vault_jobs.link_order(spark, sf001).count()
    assert links.count() == links.select("link_order_hash_key").distinct().count() > first
    store = re.search(r"/(vault_\w+)\.db/", links.inputFiles()[0])[1]
    assert [r.tableName for r in spark.sql(f"SHOW TABLES IN {store}").collect()] == ["link_order"]


def test_a_delivery_is_compared_only_with_stored_orders_that_it_may_repeat(spark):
    ws = Workspace(spark, prefix="vault")
    kind = "order_id bigint, customer_id bigint, order_date timestamp, items array<struct<product_id:string,quantity:bigint>>"
    day = lambda n: datetime(2025, 1, n)
    first = spark.createDataFrame([(1, 7, day(1), [("P1", 1)]), (2, 7, day(2), [("P1", 1), ("P2", 1)]), (None, 7, None, [("P1", 1)])], kind)
    later = spark.createDataFrame([(2, 7, day(2), [("p2 ", 1), ("P3", 1)]), (3, 8, day(3), [("P1", 1)]), (None, 7, None, [("P1", 1), ("P1", 2)])], kind)
    when = F.lit("2025-02-01").cast("timestamp")
    for orders, links, details in ((first, 4, 4), (later, 6, 7), (later, 6, 7)):
        assert vault_jobs.append_links(ws, vault_jobs.link_order_rows(orders, when), orders).count() == links
        assert vault_jobs.append_link_details(ws, orders, when).count() == details
    plan = vault_jobs.link_details(later, when)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")  # repeats are looked for only after the shuffle


def test_served_lines_are_not_shuffled_by_hash(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        served = vault_jobs.vault_sales_mart(spark, sf001)
        plan = served._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(link_order_hash_key" not in plan and "hashpartitioning(order_id" in plan
