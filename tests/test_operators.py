"""Operators on small hand-built rows: a small shop, hash recipes, edge
cases of cleaning and merging, and properties of histories.

All names, cities and products below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lakesmith.functions import keys as k
from lakesmith.functions.values import mask_hidden_short, mask_prefix, money_text, parse_order_time
from lakesmith.operators import medallion as m
from lakesmith.operators import quality as q
from lakesmith.operators import scd, serving, vault as v

TS = dt.datetime(2024, 12, 30, 12, 0, 0)
ITEMS = "array<struct<product_id:string,quantity:bigint>>"
ORDER_SCHEMA = f"order_id bigint, customer_id bigint, order_date string, items {ITEMS}, received_at timestamp, source_file string"
CUSTOMER_SCHEMA = "customer_id bigint, customer_name string, city string, exported_at timestamp, source_file string"
PRODUCT_SCHEMA = "product_id string, product_name string, category string, price double, exported_at timestamp, source_file string"
UPDATE_SCHEMA = "batch_no int, customer_id bigint, customer_name string, city string, sent_at timestamp"
D = "2025-03-09T08:30:00.000Z"


@pytest.fixture(scope="module")
def shop(spark):
    """A made-up kitchen shop: each order shows one kind of dirt that cleaning or joining has to settle."""
    customers = spark.createDataFrame(
        [(11, "Mira Tolen", "Vaskiri", TS, "crm"), (12, "Ossian Brack", "Lund", TS, "crm"),
         (13, "Jo", "Vaskiri", TS, "crm"), (14, None, "Oru", TS, "crm")], CUSTOMER_SCHEMA)
    products = spark.createDataFrame(
        [("K-10", "Kettle", "Kitchen", 40.0, TS, "erp"), ("K-20", "Toaster", "Kitchen", 25.5, TS, "erp"),
         ("L-1", "Lamp", "Light", None, TS, "erp")], PRODUCT_SCHEMA)
    orders = [(1, 11, D, [("K-10", 2), ("K-20", 1)]),
              (2, 12, None, [("L-1", 4)]),               # no time, and a product without a price
              (3, None, D, [("K-10", 1)]),               # no buyer
              (4, 13, D, [("K-10", 1), ("ZZ", 9)]),      # an unknown product
              (4, 13, D, [("K-10", 1), ("ZZ", 9)]),      # sent twice
              (5, 14, D, []),                            # no lines
              (6, 11, D, [("K-20", None)])]              # no quantity
    orders = spark.createDataFrame([(*o, TS, "web") for o in orders], ORDER_SCHEMA)
    batch = spark.createDataFrame([(1, 11, "Mira Tolen", "Kostra", TS), (1, 77, "Una New", "Lund", TS)], UPDATE_SCHEMA)
    return customers, products, orders, batch


def test_shop_through_silver_and_gold(shop):
    customers, products, orders, _ = shop
    dup = q.duplicate_key_summary(orders, ["order_id"]).first()
    assert (dup.duplicated_keys, dup.surplus_rows) == (1, 1)
    dc, dp = m.dim_customers(customers), m.dim_products(products)
    fact = m.fact_sales(m.order_lines(m.clean_orders(orders)), dp)
    lines = sorted((r.order_id, r.product_id, r.quantity) for r in fact.collect())
    assert lines == [(1, "K-10", 2), (1, "K-20", 1), (2, "L-1", 4), (3, "K-10", 1), (4, "K-10", 1), (6, "K-20", None)]
    view = {(r.Order_Number, r.Product_Name): (r.Masked_Customer_Name, r.Order_Date is None, r.Units_Sold, r.Total_Revenue)
            for r in m.sales_performance(fact, dc, dp).collect()}
    assert view == {(1, "Kettle"): ("Mir***", False, 2, 80.0), (1, "Toaster"): ("Mir***", False, 1, 25.5),
                    (2, "Lamp"): ("Oss***", True, 4, None), (4, "Kettle"): ("Jo***", False, 1, 40.0),
                    (6, "Toaster"): ("Mir***", False, None, None)}


def test_shop_dimension_types(shop):
    customers, _, _, batch = shop
    attrs = ["customer_name", "city"]
    dim = m.dim_customers(customers).select("customer_id", *attrs, "row_hash")
    b = scd.prepare_batch(batch, "customer_id", attrs, 1)
    cities = lambda df, column="city": {r["customer_id"]: r[column] for r in df.collect()}
    kept = {12: "Lund", 13: "Vaskiri", 14: "Oru", 77: "Lund"}
    assert cities(scd.scd0(dim, b, "customer_id")) == kept | {11: "Vaskiri"}
    assert cities(scd.scd1(dim, b, "customer_id", attrs)) == kept | {11: "Kostra"}
    third = scd.scd3(dim.withColumn("previous_city", F.lit(None).cast("string")), b, "customer_id", attrs, "city")
    assert cities(third) == kept | {11: "Kostra"}
    assert cities(third, "previous_city") == dict.fromkeys(kept) | {11: "Vaskiri"}
    instant = lambda text: F.lit(text).cast("timestamp")
    once = scd.scd2(scd.scd2_init(dim, instant("2024-12-31T00:00:00Z")), b, "customer_id", attrs, instant("2025-01-15T00:00:00Z"))
    versions = lambda df: sorted((r.customer_id, r.city, r.is_current) for r in df.collect())
    assert versions(once) == [(11, "Kostra", True), (11, "Vaskiri", False), (12, "Lund", True), (13, "Vaskiri", True),
                              (14, "Oru", True), (77, "Lund", True)]
    assert versions(scd.scd2(once, b, "customer_id", attrs, instant("2025-02-15T00:00:00Z"))) == versions(once)


def test_shop_vault(shop):
    customers, products, orders, batch = shop
    ts = F.lit("2024-12-31T00:00:00Z").cast("timestamp")
    hub_c = v.hub(customers, "customer_id", "customer_hash_key", "CRM", ts)
    assert (hub_c.count(), v.hub(products, "product_id", "product_hash_key", "ERP", ts).count()) == (4, 3)
    keys = ["order_id", "customer_id", "product_id"]
    link = v.link(v.link_lines(orders), keys, "link_hash", [("customer_id", "customer_hash_key"), ("product_id", "product_hash_key")],
                  ["order_id"], "WEB", ts)
    assert sorted(r.order_id for r in link.collect()) == [1, 1, 2, 3, 4, 4, 6]
    assert sorted(r.order_id for r in link.join(hub_c, "customer_hash_key").collect()) == [1, 1, 2, 4, 4, 6]
    lines = v.with_link_keys(v.link_lines(m.parse_orders(orders)), keys, "link_hash", [])
    assert v.link_satellite(lines, "link_hash", ["order_date", "quantity"], "WEB", ts).count() == 7
    attrs = ["customer_name", "city"]
    sat = v.satellite(customers, "customer_id", "customer_hash_key", attrs, "CRM", ts)
    sat = v.fill_hash_diff(sat.withColumn("hash_diff", F.lit(None).cast("string")), attrs)
    b = scd.prepare_batch(batch, "customer_id", attrs, 1, hash_col=None).select(
        k.hash_key("customer_id").alias("customer_hash_key"), k.hash_diff(*attrs).alias("hash_diff"), *attrs,
        F.lit("2025-01-15T00:00:00Z").cast("timestamp").alias("load_datetime"), F.lit("CRM").alias("record_source"))
    changes = v.satellite_changes(sat, b, "customer_hash_key")
    assert sorted(r.city for r in changes.collect()) == ["Kostra", "Lund"]
    assert v.satellite_changes(sat.unionByName(changes), b, "customer_hash_key").count() == 0


def test_hashes_follow_their_recipes(spark):
    df = spark.createDataFrame([("Mira Tolen", " Lund", 11, None, "k-10 ")], "n string, c string, o bigint, id bigint, p string")
    r = df.select(k.row_hash("n", "c"), k.hash_key("o"), k.hash_key("p"), k.hash_key("id"), k.link_hash_key("o", "id", "p"),
                  k.hash_diff("n", "c")).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(r) == (hashlib.md5(b"Mira Tolen|| Lund").hexdigest(), sha("11"), sha("K-10"), None, sha("11||||K-10"),
                        sha("MIRA TOLEN||LUND"))


def test_merge_rejects_several_source_rows_for_one_key(spark):
    target = spark.createDataFrame([("P1", "a", "x")], "key string, city string, row_hash string")
    twice = spark.createDataFrame([("P1", "b", "y"), ("P1", "c", "z")], target.schema)
    with pytest.raises(Exception, match="several rows for one key"):
        scd.scd1(target, twice, "key", ["city"]).collect()
    missing = spark.createDataFrame([(None, "b", "y"), (None, "c", "z"), ("P1", "d", "w")], target.schema)
    assert {r.city for r in scd.scd1(target, missing, "key", ["city"]).collect()} >= {"d"}


def test_changes_are_seen_where_the_stored_hash_is_null(spark):
    target = spark.createDataFrame([("P1", "a", None)], "key string, city string, row_hash string")
    batch = spark.createDataFrame([("P1", "b", "y"), ("P2", "c", "z")], target.schema)
    assert {(r.key, r.city) for r in scd.scd1(target, batch, "key", ["city"]).collect()} == {("P1", "b"), ("P2", "c")}
    kinds = scd.classify_changes(target, batch, "key")
    assert {r.key: r.change_kind for r in kinds.collect()} == {"P1": "changed", "P2": "new"}
    load = F.lit("2025-01-15T00:00:00Z").cast("timestamp")
    stage = scd.scd2_stage(scd.scd2_init(target, load), batch, "key", ["city"], load)
    assert sorted((r.merge_key or "", r.key) for r in stage.collect()) == [("", "P1"), ("P1", "P1"), ("P2", "P2")]


def test_interval_audit_counts_the_rows_involved(spark):
    day = lambda n: None if n is None else dt.datetime(2025, 1, n)
    rows = [("whole", 1, 5, False), ("whole", 5, 5, False), ("whole", 5, None, True),
            ("two", 1, 4, False), ("two", 3, 6, False), ("two", 6, 9, False), ("two", 8, None, True),
            ("hole", 1, 4, False), ("hole", 5, None, True),
            ("long", 1, 9, False), ("long", 2, 3, False), ("long", 9, None, True)]
    history = spark.createDataFrame([(k_, day(a), day(b), c) for k_, a, b, c in rows],
                                    "key string, start_date timestamp, end_date timestamp, is_current boolean")
    got = {(r.key, r.problem): r.rows for r in scd.interval_audit(history, "key").collect()}
    assert got == {("two", "overlap"): 4, ("two", "gap"): 4, ("hole", "gap"): 2, ("long", "overlap"): 2, ("long", "gap"): 3}


def test_hash_recipes_on_odd_text(spark):
    vals = [(" Monöka ", "MONÖKA"), ("\tx", "X"), ("straße", "STRASSE"), (None, ""), ("", None)]
    df = spark.createDataFrame(vals, "a string, b string")
    got = df.select(k.hash_diff("a").alias("ha"), k.hash_diff("b").alias("hb"),
                    k.row_hash("a").alias("ra"), k.row_hash("b").alias("rb")).collect()
    assert got[0].ha == got[0].hb  # outer spaces and case ignored
    assert got[1].ha != got[1].hb  # a leading tab is not a space
    assert got[2].ha == got[2].hb  # full upper-case mapping
    assert got[3].ha == got[3].hb and got[4].ha == got[4].hb  # NULL equals ''
    assert got[3].ra == got[3].rb  # row_hash: NULL equals '' too
    assert got[0].ra != got[0].rb  # row_hash is case- and space-sensitive
    with pytest.raises(TypeError):
        v.hub(spark.createDataFrame([(101.0,)], "id double"), "id", "h", "X", F.current_timestamp())


def test_masks_and_money(spark):
    df = spark.createDataFrame([("Al",), ("Bob",), ("Anna",), (None,), ("",), ("éab",)], "n string")
    got = df.select(mask_prefix("n").alias("p"), mask_hidden_short("n").alias("h")).collect()
    assert [r.p for r in got] == ["Al***", "Bob***", "Ann***", None, "***", "éa***"]
    assert [r.h for r in got] == ["***", "***", "Ann***", None, "***", "éa***"]
    prices = spark.createDataFrame([(1299.9,), (0.125,), (None,), (1e20,)], "p double")
    assert [r[0] for r in prices.select(money_text("p")).collect()] == ["1299.90", "0.13", "", "100000000000000000000.00"]


def test_order_time_parsing(spark):
    cases = {
        "2026-06-01T10:22:31.000Z": dt.datetime(2026, 6, 1, 10, 22, 31),
        "2026-06-01 10:22:31": dt.datetime(2026, 6, 1, 10, 22, 31),
        "2026-06-01T10:22:31+02:00": dt.datetime(2026, 6, 1, 8, 22, 31),
        "2026-06-01T10:22:31.123456-03:30": dt.datetime(2026, 6, 1, 13, 52, 31, 123456),
        "31/12/2025": None, "2026-13-45T00:00:00Z": None, "": None, "2026-02-30T00:00:00Z": None,
        "0000-01-01T00:00:00Z": None, "2026-06-01": None, "2026-06-01T10:22:31": None,
        " 2026-06-01T10:22:31Z": None, "2026-06-01T10:22:31.1234567Z": None, None: None,
    }
    df = spark.createDataFrame([(s,) for s in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_order_time("s").alias("t")).collect()}
    assert got == cases


def test_cleaning_edge_cases(spark):
    rows = [
        (None, 1, D, [("P1", 1)], TS, "a"),                         # NULL id dropped
        (1, 1, D, None, TS, "a"),                                   # NULL items: no lines
        (2, 1, D, [], TS, "a"),                                     # empty items: no lines
        (3, 1, D, [("P1", 1), ("P1", 2)], TS, "a"),                 # product twice: two lines, one key
        (4, 1, D, [("P1", 1)], TS, "a"),                            # one id, two dates
        (4, 1, "2026-06-02T00:00:00Z", [("P1", 1)], TS, "b"),
        (5, 1, "2026-13-45T00:00:00Z", [("PX", None), (None, 1)], TS, "a"),  # bad date, unknown / NULL product
    ]
    orders = spark.createDataFrame(rows, ORDER_SCHEMA)
    clean = m.clean_orders(orders)
    assert sorted(r.order_id for r in clean.collect()) == [1, 2, 3, 4, 4, 5]
    assert m.clean_orders_by_id(orders).count() == 5
    lines = m.order_lines(clean)
    assert lines.filter("order_id = 3").select("order_item_pk").distinct().collect() == [("3-P1",)]
    assert lines.filter("order_id = 5 AND product_id IS NULL").first().order_item_pk == "5"
    products = spark.createDataFrame([("P1", "n", "c", 1.0, TS, "x")], PRODUCT_SCHEMA)
    assert m.fact_sales(lines, products).count() == 4
    assert m.orphan_lines(lines, products).count() == 2


def _batch(spark, rows):
    return spark.createDataFrame(rows, UPDATE_SCHEMA)


def test_batch_reduction_and_merge_edge_cases(spark):
    dim = spark.createDataFrame(
        [(1, "Ann", "A"), (2, "Bo", "B"), (3, "Cy", None), (4, "Di", "D"), (5, "Ed", "E")],
        "customer_id bigint, customer_name string, city string").withColumn(
        "row_hash", k.row_hash("customer_name", "city"))
    t1, t2 = TS, TS + dt.timedelta(hours=1)
    raw = _batch(spark, [
        (1, 1, "Ann", "A", t1),          # unchanged
        (1, 2, "Bob", "B", t1),          # rename only
        (1, 3, "Cy", "", t1),            # NULL -> '' is no change for the fingerprint
        (1, 4, "Di", "d", t1),           # case-only change
        (1, 5, "Ed", "E", t1), (1, 5, "Ed", "X", t2),  # duplicate key: later row wins
        (1, None, "Nobody", "N", t1),    # NULL key dropped
        (1, 6, "Fay", "F", t1),          # new key
    ])
    b = scd.prepare_batch(raw, "customer_id", ["customer_name", "city"], 1)
    assert b.count() == 6
    kinds = {r.customer_id: r.change_kind for r in scd.classify_changes(dim, b, "customer_id").collect()}
    assert kinds == {1: "unchanged", 2: "changed", 3: "unchanged", 4: "changed", 5: "changed", 6: "new"}
    t1_ = {r.customer_id: r for r in scd.scd1(dim, b, "customer_id", ["customer_name", "city"]).collect()}
    assert t1_[3].city is None and t1_[4].city == "d" and t1_[5].city == "X" and t1_[6].city == "F"
    always = {r.customer_id: r for r in scd.scd1_always(dim, b, "customer_id", ["customer_name", "city"]).collect()}
    assert always[3].city == ""
    d3 = dim.withColumn("previous_city", F.lit(None).cast("string"))
    t3 = {r.customer_id: r for r in scd.scd3(d3, b, "customer_id", ["customer_name", "city"], "city").collect()}
    assert t3[2].previous_city is None and t3[2].customer_name == "Bob"  # rename keeps previous_city
    assert t3[5].previous_city == "E" and t3[5].city == "X"
    bv = dim.select("customer_id", "customer_name", F.col("city").alias("current_city"),
                    F.lit(None).cast("string").alias("previous_city"))
    t3v = {r.customer_id: r for r in scd.scd3_by_value(bv, b, "customer_id", "city", ["customer_name"]).collect()}
    assert t3v[3].current_city == "" and t3v[3].previous_city is None  # NULL -> '' is a change by value
    empty = b.limit(0)
    assert scd.scd1(dim, empty, "customer_id", ["customer_name", "city"]).count() == 5
    assert scd.scd0(dim.limit(0), b, "customer_id").count() == 6  # empty target: full load


def test_type2_a_b_a_and_laws(spark):
    dim = spark.createDataFrame([(1, "Ann", "A")], "customer_id bigint, customer_name string, city string")
    dim = dim.withColumn("row_hash", k.row_hash("customer_name", "city"))
    hist = scd.scd2_init(dim, F.lit("2024-12-31T00:00:00Z").cast("timestamp"))
    for i, city in enumerate(["B", "A", "A"], start=1):
        b = scd.prepare_batch(_batch(spark, [(i, 1, "Ann", city, TS)]), "customer_id", ["customer_name", "city"], i)
        hist = scd.scd2(hist, b, "customer_id", ["customer_name", "city"],
                        F.lit(f"2025-0{i}-15T00:00:00Z").cast("timestamp"))
    rows = sorted(hist.collect(), key=lambda r: r.start_date)
    assert [r.city for r in rows] == ["A", "B", "A"]
    assert [r.is_current for r in rows] == [False, False, True]
    assert rows[0].end_date == rows[1].start_date and rows[1].end_date == rows[2].start_date
    assert scd.interval_audit(hist, "customer_id").count() == 0


def test_interval_audit_finds_broken_histories(spark):
    t = lambda d: dt.datetime(2025, 1, d)
    rows = [(1, True, t(1), None), (1, True, t(5), None),        # two current, overlap
            (2, False, t(1), t(3)), (2, True, t(4), None),       # gap
            (3, False, t(1), None)]                             # open but not current, no current
    h = spark.createDataFrame(rows, "customer_id bigint, is_current boolean, start_date timestamp, end_date timestamp")
    got = {(r.customer_id, r.problem) for r in scd.interval_audit(h, "customer_id").collect()}
    assert got == {(1, "many_current"), (1, "overlap"), (2, "gap"), (3, "no_current"), (3, "open_closed")}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_replay_equals_batch_by_batch_on_random_changes(spark, seed):
    rnd = random.Random(seed)
    cities = ["A", "B", "a", None, ""]
    dim = spark.createDataFrame([(i, "N", rnd.choice(cities)) for i in range(8)],
                                "customer_id bigint, customer_name string, city string")
    dim = dim.withColumn("row_hash", k.row_hash("customer_name", "city"))
    updates = [(b, rnd.randrange(10), "N", rnd.choice(cities), TS + dt.timedelta(days=31 * b, minutes=rnd.randrange(50)))
               for b in range(1, 6) for _ in range(6)]
    upd = _batch(spark, updates)
    start = F.lit("2024-12-31T00:00:00Z").cast("timestamp")
    hist = scd.scd2_init(dim, start)
    times = {r.batch_no: r.load_ts for r in scd.batch_load_times(upd).collect()}
    for b in sorted(times):
        batch = scd.prepare_batch(upd, "customer_id", ["customer_name", "city"], b)
        hist = scd.scd2(hist, batch, "customer_id", ["customer_name", "city"], F.lit(times[b]).cast("timestamp"))
    hist = spark.createDataFrame(hist.collect(), hist.schema)
    initial = dim.withColumns({"_seq": F.lit(0), "_ts": start})
    changes = q.pick_one(upd.select("customer_id", "customer_name", "city", "sent_at", F.col("batch_no").alias("_seq")),
                         ["customer_id", "_seq"], [("sent_at", "desc"), ("customer_name", "desc"), ("city", "desc")])
    changes = changes.join(scd.batch_load_times(upd).withColumnRenamed("batch_no", "_seq"), "_seq").select(
        "customer_id", "customer_name", "city", k.row_hash("customer_name", "city").alias("row_hash"), "_seq",
        F.col("load_ts").alias("_ts"))
    replay = scd.scd2_replay(initial.select(*changes.columns), changes, "customer_id", ["customer_name", "city"],
                             "_seq", "_ts", columns=hist.columns)
    assert sorted(map(tuple, replay.collect()), key=str) == sorted(map(tuple, hist.collect()), key=str)
    per_key = hist.groupBy("customer_id").agg(F.count_if("is_current").alias("c"))
    assert per_key.filter("c <> 1").count() == 0
    assert scd.interval_audit(hist, "customer_id").count() == 0


def test_results_do_not_depend_on_partitioning(spark, shop):
    customers, products, orders, _ = shop
    one = m.sales_performance(m.fact_sales(m.order_lines(m.clean_orders(orders)), m.dim_products(products)),
                              m.dim_customers(customers), m.dim_products(products))
    many = m.sales_performance(
        m.fact_sales(m.order_lines(m.clean_orders(orders.repartition(7))), m.dim_products(products.repartition(5))),
        m.dim_customers(customers.repartition(3)), m.dim_products(products.repartition(2)))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)


def test_pick_one_orders_and_nulls(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, 5, "y"), (1, 5, "z"), (2, None, "w")],
                               "k bigint, v bigint, s string")
    hi = {r.k: (r.v, r.s) for r in q.pick_one(df, ["k"], [("v", "desc"), ("s", "desc")]).collect()}
    assert hi == {1: (5, "z"), 2: (None, "w")}
    lo = {r.k: (r.v, r.s) for r in q.pick_one(df, ["k"], [("v", "asc", "nulls_last"), "s"]).collect()}
    assert lo == {1: (5, "y"), 2: (None, "w")}
    first_null = {r.k: (r.v, r.s) for r in q.pick_one(df, ["k"], ["v", "s"]).collect()}
    assert first_null[1] == (None, "x")
    mixed = {r.k: (r.v, r.s) for r in q.pick_one(df, ["k"], [("v", "desc"), ("s", "asc")]).collect()}
    assert mixed[1] == (5, "y")


def test_point_in_time_generates_covered_snapshots(spark):
    sat = spark.createDataFrame(
        [("h1", "d1", "A", dt.datetime(2025, 1, 1)), ("h1", "d2", "B", dt.datetime(2025, 5, 1)),
         ("h1", "d3", "C", dt.datetime(2025, 5, 1))],
        "customer_hash_key string, hash_diff string, city string, load_datetime timestamp")
    pit = v.point_in_time(sat, "customer_hash_key", ["2025-04-01T00:00:00Z", "2025-07-01T00:00:00Z"], ["city"])
    got = sorted((r.snapshot_ts.month, r.city) for r in pit.collect())
    assert got == [(4, "A"), (7, "C")]  # ties on load time go to the greatest hash_diff


def test_enforce_schema_splits_valid_and_rejected(spark):
    # Made-up raw text rows with deliberately broken values.
    raw = spark.createDataFrame([("1", "2025-01-01T00:00:00Z", "3"), ("x", "2025-01-01T00:00:00Z", "3"),
                                 ("2", "not a time", "4"), ("3", None, None)], "id string, ts string, q string")
    out = q.enforce_schema(raw, "id bigint, ts timestamp, q int")
    got = {r.id: r.reason for r in out.collect()}
    assert got == {1: None, None: "bad_id", 2: "bad_ts", 3: None}
    assert out.schema["q"].dataType.simpleString() == "int"


def test_bronze_ingest_reads_every_format_with_lineage(spark, tmp_path):
    from lakesmith.plans.medallion_jobs import bronze_ingest
    from lakesmith.session import Workspace
    from lakesmith.sources import files

    df = spark.createDataFrame([(1, "Ann", D), (2, None, "31/12/2025"), (2, None, "31/12/2025")],
                               "customer_id bigint, customer_name string, order_date string")
    ws = Workspace(spark, prefix="test")
    for fmt, write in (("csv", files.export_csv), ("json", files.export_json), ("parquet", files.export_parquet)):
        path = str(tmp_path / fmt)
        write(df, path)
        schema = "customer_id bigint, customer_name string, order_date string"
        got = bronze_ingest(ws, path, fmt, f"bronze_{fmt}", schema if fmt != "parquet" else None,
                            time_columns=("order_date",))
        rows = sorted((r.customer_id, r.customer_name, r.order_date) for r in got.collect())
        assert rows == [(1, "Ann", dt.datetime(2025, 3, 9, 8, 30)), (2, None, None), (2, None, None)], fmt
        assert got.filter(F.col("source_file_path").isNull()).count() == 0
        again = bronze_ingest(ws, path, fmt, f"bronze_{fmt}", schema if fmt != "parquet" else None,
                              time_columns=("order_date",))
        assert again.count() == 3 and ws.table(f"bronze_{fmt}").count() == 6  # a rerun lands the rows again


def test_mask_when(spark):
    from lakesmith.functions.values import mask_when

    df = spark.createDataFrame([("Annabel", True), ("Annabel", False), (None, True)], "n string, hide boolean")
    assert [r[0] for r in df.select(mask_when("n", F.col("hide"))).collect()] == ["Ann***", "Annabel", None]


def test_pick_one_matches_python_on_random_rows(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-2, 2)),
                    st.one_of(st.none(), st.sampled_from(["a", "b", "ä", "B", ""])))

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, min_size=1, max_size=12))
    def check(rows):
        df = spark.createDataFrame(rows, "k bigint, v bigint, s string")
        got = {r.k: (r.v, r.s) for r in q.pick_one(df, ["k"], [("v", "desc"), ("s", "desc")]).collect()}

        def rank(r):  # greatest first, NULL lowest, strings by UTF-8 bytes
            return ((r[1] is not None, r[1] or 0), (r[2] is not None, (r[2] or "").encode()))

        expected = {}
        for r in rows:
            if r[0] not in expected or rank(r) > rank(expected[r[0]]):
                expected[r[0]] = r
        assert got == {k: (r[1], r[2]) for k, r in expected.items()}

    check()


def test_broadcast_only_under_the_measured_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(100_000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(q.broadcast_if_small(small, max_bytes=10_000), "k")
        plain = big.join(q.broadcast_if_small(small, max_bytes=10), "k")
        assert "BroadcastHashJoin" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plain._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
