"""Jobs without reference SQL against plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakesmith.plans import access_report, bronze_jobs, medallion_jobs, scd_jobs, vault_jobs
from lakesmith.plans.retail import RetailSources
from tests import brute
from tests.compare import normalise


def as_bag(df, cols=None):
    df = df.select(*cols) if cols else df
    return Counter(normalise(r) for r in df.collect())


def bag(rows):
    return Counter(normalise(tuple(r)) for r in rows)


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_satellite_all_batches(spark, folder):
    assert as_bag(vault_jobs.satellite_all_batches(spark, folder)) == bag(brute.customer_satellite_all(folder))


def test_satellite_replay_equals_stored(spark, folder):
    replay = vault_jobs.customer_satellite_replay(RetailSources(spark, folder))
    assert as_bag(replay) == bag(brute.customer_satellite_all(folder))


def test_hub_incremental_load(spark, folder):
    assert as_bag(vault_jobs.hub_incremental_load(spark, folder)) == bag(brute.customer_hub_all(folder))


def test_product_satellite_all_batches(spark, folder):
    got = vault_jobs.product_satellite_all_batches(spark, folder)
    assert as_bag(got) == bag(brute.product_satellite_all(folder))


def test_scd2_products_all_batches(spark, folder):
    assert as_bag(scd_jobs.scd2_products_all_batches(spark, folder)) == bag(brute.product_history(folder))


def test_product_history_replay_equals_stored(spark, folder):
    replay = scd_jobs.product_history_replay(RetailSources(spark, folder))
    assert as_bag(replay) == bag(brute.product_history(folder))


def test_upsert_products_all_batches(spark, folder):
    assert as_bag(scd_jobs.upsert_products_all_batches(spark, folder)) == bag(brute.products_upserted(folder))


def test_customer_history_replay_equals_stored(spark, folder):
    src = RetailSources(spark, folder)
    stored = scd_jobs.scd2_all_batches(spark, folder)
    assert as_bag(scd_jobs.customer_history_replay(src)) == as_bag(stored)


def test_interval_audit_of_stored_history_is_clean(spark, folder):
    assert scd_jobs.scd2_interval_audit(spark, folder).count() == 0


def test_satellite_current_and_sorted(spark, folder):
    sat = brute.customer_satellite_all(folder)
    latest = {}
    for r in sat:
        if r[0] not in latest or (r[4], r[1]) > (latest[r[0]][4], latest[r[0]][1]):
            latest[r[0]] = r
    assert as_bag(vault_jobs.satellite_current(spark, folder)) == bag(latest.values())
    ordered = [normalise(r) for r in vault_jobs.satellite_history_sorted(spark, folder).collect()]
    key = lambda r: ((r[2] is not None, (r[2] or "").encode()), r[4], r[0])
    assert [key(r) for r in ordered] == sorted(key(r) for r in ordered)
    assert Counter(ordered) == bag(sat)


def test_point_in_time_customers(spark, folder):
    sat = brute.customer_satellite_all(folder)
    snaps = [dt.datetime(y, m, 1) for y, m in
             [(2025, 4), (2025, 7), (2025, 10), (2026, 1), (2026, 4), (2026, 7), (2026, 10), (2027, 1)]]
    by = {}
    for r in sat:
        by.setdefault(r[0], []).append(r)
    expected = []
    for hk, g in by.items():
        for s in snaps:
            cands = [r for r in g if r[4] <= s]
            if cands:
                r = max(cands, key=lambda r: (r[4], r[1]))
                expected.append((hk, s, r[4], r[2], r[3]))
    assert as_bag(vault_jobs.point_in_time_customers(spark, folder)) == bag(expected)


def test_satellite_append_latest_and_any(spark, folder):
    latest = vault_jobs.satellite_append_latest(spark, folder)
    anyway = vault_jobs.satellite_append_any(spark, folder)
    first = vault_jobs.backfill_hash_diff(spark, folder)
    n0 = first.count()
    assert latest.count() >= anyway.count() >= n0
    # every appended row carries the batch's load time
    assert latest.filter(F.col("load_datetime") > F.lit("2025-01-01").cast("timestamp")).select(
        "load_datetime").distinct().count() <= 1


def test_parse_order_feed(spark, folder):
    got = bronze_jobs.parse_order_feed(spark, folder)
    assert as_bag(got) == bag(brute.feed_orders(folder))


def test_key_cardinality_estimate(spark, folder):
    got = {(r.table_name, r.column_name): r.estimated_distinct
           for r in bronze_jobs.key_cardinality_estimate(spark, folder).collect()}
    for (table, col), est in got.items():
        exact = len({r[col] for r in brute.rows(folder, table) if r[col] is not None})
        if exact < 1000:
            assert est == exact, (table, col)
        else:
            assert abs(est - exact) <= 0.05 * exact, (table, col, est, exact)


def test_preview_rows_order(spark, folder):
    got = medallion_jobs.preview_rows(spark, folder).collect()
    allrows = brute.rows(folder, "web_orders")
    key = lambda r: tuple((r[c] is not None, r[c]) for c in ("received_at", "order_id", "source_file", "order_date"))
    expected = sorted(allrows, key=key)[:20]
    assert [key(r.asDict()) for r in got] == [key(r) for r in expected]


def test_ingest_keeps_every_row_and_stamps_lineage(spark, folder):
    got = medallion_jobs.ingest_crm_customers(spark, folder)
    assert as_bag(got.drop("source_file_path")) == bag(
        tuple(r.values()) for r in brute.rows(folder, "crm_customers"))
    assert got.select("source_file_path").distinct().count() == 1


def test_medallion_run_equals_serving_rows(spark, folder):
    assert as_bag(medallion_jobs.medallion_run(spark, folder)) == as_bag(medallion_jobs.sales_performance(spark, folder))


def test_scd_framework_parts_equal_their_queries(spark, folder):
    run = scd_jobs.scd_framework_run(spark, folder)
    cols4 = ["customer_id", "customer_name", "city", "row_hash"]
    assert as_bag(run.filter("scd_type = 0"), cols4) == as_bag(scd_jobs.scd0_customers(spark, folder), cols4)
    assert as_bag(run.filter("scd_type = 1"), cols4) == as_bag(scd_jobs.scd1_customers(spark, folder), cols4)
    c3 = ["customer_id", "customer_name", "city", "previous_city", "row_hash"]
    assert as_bag(run.filter("scd_type = 3"), c3) == as_bag(scd_jobs.scd3_customers(spark, folder), c3)
    c2 = [*cols4, "is_current", "start_date", "end_date"]
    assert as_bag(run.filter("scd_type = 2"), c2) == as_bag(scd_jobs.scd2_customers(spark, folder), c2)


def test_schema_evolution_appends_feed_with_coupon(spark, folder):
    got = bronze_jobs.ingest_feed_schema_evolution(spark, folder)
    n_orders = len(brute.rows(folder, "web_orders"))
    feed = [brute.parse_line(r["line"]) for r in brute.rows(folder, "order_feed")]
    valid = [p[1] for p in feed if p and p[0]]
    assert got.count() == n_orders + len(valid)
    coupons = Counter(v[4] for v in valid if v[4] is not None)
    assert as_bag(got.filter(F.col("coupon_code").isNotNull()), ["coupon_code"]) == Counter(
        {(k,): n for k, n in coupons.items()})


def test_link_incremental_load(spark, folder):
    got = vault_jobs.link_incremental_load(spark, folder)
    first = vault_jobs.link_order(spark, folder)
    assert got.count() == got.select("link_order_hash_key").distinct().count()
    old = first.select("link_order_hash_key", "load_datetime")
    assert as_bag(got.join(old.select("link_order_hash_key"), "link_order_hash_key", "left_semi")) == as_bag(first)


def test_data_vault_load_counts(spark, folder):
    got = {r.table_name: (r.row_count, r.distinct_keys) for r in vault_jobs.data_vault_load(spark, folder).collect()}
    assert got["hub_customer"][0] == got["hub_customer"][1]
    assert got["link_order"][0] == vault_jobs.link_order(spark, folder).count()
    assert got["sat_product_details"][0] == vault_jobs.sat_product_details(spark, folder).count()


def test_satellite_has_no_orphan_rows(spark, folder):
    assert vault_jobs.satellite_orphan_rows(spark, folder).count() == 0


def test_link_satellite_incremental_load(spark, folder):
    got = vault_jobs.link_satellite_incremental_load(spark, folder)
    first = brute.link_satellite_rows(folder, "web_orders")
    feed = brute.link_satellite_rows(folder, "order_feed")
    have = {r[:3] for r in first}
    expected = list(first) + [r for r in dict.fromkeys(feed) if r[:3] not in have]
    assert as_bag(got) == bag(expected)


def test_last_state_replay_equals_batch_by_batch_upsert(spark, folder):
    from lakesmith.operators import scd

    src = RetailSources(spark, folder)
    attrs = ["product_name", "category", "price"]
    initial = scd_jobs.normalised_products(src).select(
        "product_id", *attrs, F.col("exported_at").alias("last_changed"), F.lit(0).alias("_seq"))
    changes = scd_jobs.product_batches(src).select(
        "product_id", *attrs, F.col("sent_at").alias("last_changed"), F.col("batch_no").alias("_seq"))
    got = scd.last_state(initial, changes, "product_id", "_seq").drop("_seq")
    assert as_bag(got) == bag(brute.products_upserted(folder))


def test_medallion_rerun_appends_bronze_but_keeps_silver_and_gold(spark, folder):
    from lakesmith.session import Workspace

    src = RetailSources(spark, folder)
    ws = Workspace(spark, prefix="rerun")
    first = as_bag(medallion_jobs.run_medallion(ws, src))
    n_bronze = ws.table(medallion_jobs.BRONZE_ORDERS).count()
    second = as_bag(medallion_jobs.run_medallion(ws, src))
    assert ws.table(medallion_jobs.BRONZE_ORDERS).count() == 2 * n_bronze
    assert first == second


def test_vault_rerun_gives_the_same_tables(spark, folder):
    from lakesmith.session import Workspace

    ws = Workspace(spark, prefix="rerun")
    tables = ["hub_customer", "hub_product", "sat_customer_details", "sat_product_details", "link_order",
              "sat_link_order_details"]
    counts = {r.table_name: (r.row_count, r.distinct_keys) for r in vault_jobs.data_vault_load(spark, folder, ws).collect()}
    before = {name: as_bag(ws.table(name)) for name in tables}
    again = {r.table_name: (r.row_count, r.distinct_keys) for r in vault_jobs.data_vault_load(spark, folder, ws).collect()}
    assert again == counts
    assert {name: as_bag(ws.table(name)) for name in tables} == before


def test_history_store_reapplied_batch_changes_nothing(spark, folder):
    from lakesmith.operators import scd
    from lakesmith.plans.retail import CUSTOMER_ATTRS, FIRST_LOAD, instant
    from lakesmith.session import Workspace

    src = RetailSources(spark, folder)
    ws = Workspace(spark, prefix="store")
    store = scd_jobs.HistoryStore(ws, "history")
    store.create(scd.scd2_init(scd_jobs.customer_dim(src), instant(FIRST_LOAD)))
    times = scd_jobs.batch_micros(src.customer_updates())
    batch = scd_jobs.customer_batch(src, 1)
    store.apply(batch, CUSTOMER_ATTRS, scd_jobs.micros_literal(times[1]), 1)
    once = as_bag(store.table())
    store.apply(batch, CUSTOMER_ATTRS, scd_jobs.micros_literal(times[1]), 1)
    assert as_bag(store.table()) == once
    assert store.table().filter("is_current").count() == store.table().select("customer_id").distinct().count()


def test_customer_access_report(spark, folder):
    wanted = {100007, 100011, 100042, -1}  # no customer has the last one
    orders = [(r["customer_id"], brute.order_time(r["order_date"]), r["order_id"], r["items"]) for r in brute.rows(folder, "web_orders")]
    orders += [(cid, at, oid, items) for _, _, oid, cid, at, items in brute.feed_orders(folder)]
    expected = Counter()
    for kind, table, at in (("profile", "crm_customers", "exported_at"), ("change", "customer_updates", "sent_at")):
        for r in brute.rows(folder, table):
            expected[normalise((r["customer_id"], kind, r[at], r["customer_name"], r["city"], None, None, None))] += 1
    for cid, at, oid, items in orders:
        for item in items or [None]:
            product, quantity = (None, None) if item is None else item.values() if isinstance(item, dict) else item
            expected[normalise((cid, "order", at, None, None, oid, product, quantity))] += 1
    got = access_report.customer_access_report(spark, folder, sorted(wanted))
    assert as_bag(got) == bag((*k, n) for k, n in expected.items() if k[0] in wanted)
