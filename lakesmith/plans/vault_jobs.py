"""Data Vault jobs: hubs, links and satellites from the raw retail exports.

The vault reads uncleaned sources: every raw row contributes, and hashing
plus insert-only loading make repeats harmless.  Hubs and links are never
overwritten; a later load only appends keys not yet stored, so the first
load of a key fixes its load time.  Satellites append a row only when a
key's state changed against its latest row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions.keys import hash_diff, hash_key, normalise_key
from lakesmith.functions.values import mask_prefix, money_text
from lakesmith.operators import medallion as m
from lakesmith.operators import scd
from lakesmith.operators import vault as v
from lakesmith.operators.frequent import frequent_keys, join_sliced
from lakesmith.operators.quality import is_small, normalised_key_collisions, pick_one
from lakesmith.plans.medallion_jobs import frequent_buyers
from lakesmith.plans.retail import CUSTOMER_ATTRS, FEED_LOAD, FIRST_LOAD, PRODUCT_ATTRS, RetailSources, batch_micros, instant
from lakesmith.plans.satellite_store import AS_OF, SatelliteStore, stated_at
from lakesmith.plans.scd_jobs import (
    PRODUCT_BATCH_ORDER,
    apply_in_order,
    batch_time_column,
    customer_batches,
    stage_batches,
    staged_batch,
)
from lakesmith.session import Workspace
from lakesmith.sources import tables as t
from lakesmith.sources.feed import parse_order_lines

HUB_CUSTOMER = "hub_customer"
HUB_PRODUCT = "hub_product"
SAT_CUSTOMER = "sat_customer_details"
SAT_PRODUCT = "sat_product_details"
LINK_ORDER = "link_order"
SAT_LINK = "sat_link_order_details"

CRM, ERP, WEB = "CRM", "ERP", "WEB_SHOP"
CUSTOMER_HK, PRODUCT_HK, LINK_HK = "customer_hash_key", "product_hash_key", "link_order_hash_key"
SAT_COLUMNS = [CUSTOMER_HK, v.HASH_DIFF, *CUSTOMER_ATTRS, v.LOAD_TS, v.SOURCE]
PRODUCT_SAT_COLUMNS = [PRODUCT_HK, v.HASH_DIFF, *PRODUCT_ATTRS, v.LOAD_TS, v.SOURCE]
#: Each vault table with its hash key.
VAULT_KEYS = {HUB_CUSTOMER: CUSTOMER_HK, HUB_PRODUCT: PRODUCT_HK, SAT_CUSTOMER: CUSTOMER_HK,
              SAT_PRODUCT: PRODUCT_HK, LINK_ORDER: LINK_HK, SAT_LINK: LINK_HK}
#: What makes an order line one relationship, and what is told of it.
ORDER_LINK_KEYS, LINK_ATTRS = ["order_id", "customer_id", "product_id"], ["order_date", "quantity"]
LINK_COLUMNS = [LINK_HK, "order_id", CUSTOMER_HK, PRODUCT_HK, v.LOAD_TS, v.SOURCE]


def product_hash_diff() -> Column:
    """Fingerprint of a product's name, category and price (two decimals)."""
    return hash_diff("product_name", "category", money_text("price"))


# ------------------------------------------------------------- first load


def hub_customer_rows(src: RetailSources) -> DataFrame:
    return v.hub(src.crm_customers(), "customer_id", CUSTOMER_HK, CRM, src.load_time())


def hub_product_rows(src: RetailSources) -> DataFrame:
    return v.hub(src.erp_products(), "product_id", PRODUCT_HK, ERP, src.load_time())


def sat_customer_rows(src: RetailSources) -> DataFrame:
    return v.satellite(src.crm_customers(), "customer_id", CUSTOMER_HK, CUSTOMER_ATTRS, CRM,
                       src.load_time(), order=m.CUSTOMER_ORDER)


def sat_product_rows(src: RetailSources) -> DataFrame:
    return v.satellite(src.erp_products(), "product_id", PRODUCT_HK, PRODUCT_ATTRS, ERP,
                       src.load_time(), order=m.PRODUCT_ORDER)


def link_order_rows(orders: DataFrame, load_ts: Column, carried: Sequence[str] = ("order_id",)) -> DataFrame:
    lines = v.link_lines(orders)
    return v.link(lines, ORDER_LINK_KEYS, LINK_HK,
                  [("customer_id", CUSTOMER_HK), ("product_id", PRODUCT_HK)], carried, WEB, load_ts)


def link_details(orders: DataFrame, load_ts: Column, carried: Sequence[str] = ()) -> DataFrame:
    """Order time and quantity of the raw order lines, under their link hash.

    Repeats of an order meet before their lines are taken apart: lines hardly
    ever repeat within a task, so looking for repeats there would only fill it.
    """
    key = ["order_id", "customer_id", "order_date"]
    lines = v.link_lines(orders.select(*key, "items").repartition(*key))
    return v.link_satellite(lines, LINK_HK, LINK_ATTRS, WEB, load_ts, ORDER_LINK_KEYS, carried)


def sat_link_rows(src: RetailSources) -> DataFrame:
    return link_details(m.parse_orders(src.web_orders()), src.load_time())


def hub_customer(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, prefix="vault")
    return insert_new(ws, HUB_CUSTOMER, hub_customer_rows(RetailSources(spark, folder)), CUSTOMER_HK)


def hub_product(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, prefix="vault")
    return insert_new(ws, HUB_PRODUCT, hub_product_rows(RetailSources(spark, folder)), PRODUCT_HK)


def sat_customer_details(spark: SparkSession, folder: str) -> DataFrame:
    return sat_customer_rows(RetailSources(spark, folder))


def sat_product_details(spark: SparkSession, folder: str) -> DataFrame:
    return sat_product_rows(RetailSources(spark, folder))


def link_order(spark: SparkSession, folder: str) -> DataFrame:
    return link_order_rows(RetailSources(spark, folder).web_orders(), instant(FIRST_LOAD))


def sat_link_order_details(spark: SparkSession, folder: str) -> DataFrame:
    return sat_link_rows(RetailSources(spark, folder))


# ------------------------------------------------------------- insert-only


def insert_new(ws: Workspace, table: str, rows: DataFrame, hash_col: str, small: bool | None = None) -> DataFrame:
    """Append the rows whose hash key is not stored yet; create the table if absent."""
    if ws.exists(table):
        rows = v.new_hub_rows(ws.table(table), rows, hash_col, small)
    return t.append_table(ws, table, rows)


def append_links(ws: Workspace, rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Append the links ``rows`` of ``orders`` that are not stored yet; create the table if absent.

    Equal links have the same order number.  The numbers that are stored already
    are found first; if they are few, only their links are compared by hash.
    """
    if ws.exists(LINK_ORDER):
        stored, numbers = ws.table(LINK_ORDER), orders.select("order_id").distinct()
        lowest, highest = numbers.agg(F.min("order_id"), F.max("order_id")).first()
        near = stored.filter(F.col("order_id").between(lowest, highest)) if lowest is not None else stored.limit(0)
        again = t.write_new_table(ws, "link_orders_again", near.select("order_id").join(numbers, "order_id", "left_semi").distinct())
        if is_small(again):
            near = near.join(F.broadcast(again), "order_id", "left_semi")
        rows = v.new_hub_rows(near.unionByName(stored.filter("order_id IS NULL")), rows, LINK_HK, small=False)
    links = t.append_table(ws, LINK_ORDER, rows)
    ws.spark.sql(f"DROP TABLE IF EXISTS {ws.qualified('link_orders_again')}")
    return links


def append_unknown(ws: Workspace, table: str, rows: DataFrame, hash_col: str, attrs: list[str], among: Column | None = None) -> DataFrame:
    """Append the rows whose key and attributes (NULLs equal) are not stored together yet; create the table if absent.

    ``among`` tells which stored rows can be equal to any of ``rows`` (default: all).
    """
    if ws.exists(table):
        stored = ws.table(table) if among is None else ws.table(table).filter(among)
        stored = stored.select(F.unhex(hash_col).alias("_stored"), *attrs)
        rows = rows.join(stored, [F.unhex(rows[hash_col]) == stored["_stored"], *[rows[c].eqNullSafe(stored[c]) for c in attrs]], "left_anti")
    return t.append_evolve(ws, table, rows)


def append_link_details(ws: Workspace, orders: DataFrame, load_ts: Column) -> DataFrame:
    """Append the details of order lines that are not stored yet; only stored lines from the time that ``orders`` span are compared."""
    among, time = None, F.col("order_date")
    if ws.exists(SAT_LINK):
        first, last = orders.agg(*[F.unix_micros(f("order_date")) for f in (F.min, F.max)]).first()
        among = time.isNull() if first is None else time.isNull() | time.between(*[F.timestamp_micros(F.lit(x)) for x in (first, last)])
    return append_unknown(ws, SAT_LINK, link_details(orders, load_ts), LINK_HK, LINK_ATTRS, among)


def store_feed(ws: Workspace, src: RetailSources) -> DataFrame:
    """The valid orders of the feed, parsed once to be read several times; ``drop_feed`` removes them."""
    parsed = parse_order_lines(src.order_feed()).filter(F.col("reason").isNull())
    return t.write_new_table(ws, "feed_incoming", parsed.select("order_id", "customer_id", "order_date", "items"))


def drop_feed(ws: Workspace) -> None:
    ws.spark.sql(f"DROP TABLE {ws.qualified('feed_incoming')}")


def store_customer_satellite(ws: Workspace, src: RetailSources) -> DataFrame:
    """Store the customers' first states, then add and fill ``hash_diff`` in place."""
    t.append_table(ws, SAT_CUSTOMER, sat_customer_rows(src))
    return backfill(ws)


def backfill(ws: Workspace) -> DataFrame:
    """Add ``hash_diff`` if absent and fill its NULLs; the table is written only if there are any."""
    t.add_columns(ws, SAT_CUSTOMER, {v.HASH_DIFF: "string"})
    if ws.table(SAT_CUSTOMER).filter(F.col(v.HASH_DIFF).isNull()).isEmpty():
        return ws.table(SAT_CUSTOMER)
    filled = v.fill_hash_diff(ws.table(SAT_CUSTOMER), CUSTOMER_ATTRS)
    return t.overwrite_table(ws, SAT_CUSTOMER, filled.select(*SAT_COLUMNS))


def backfill_hash_diff(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, prefix="vault")
    return store_customer_satellite(ws, RetailSources(spark, folder)).select(*SAT_COLUMNS)


def customer_sat_batch(reduced: DataFrame, load_ts: Column, *more: Column) -> DataFrame:
    """Reduced CRM batches (one row per key and batch) as satellite rows with fingerprint."""
    return reduced.select(
        hash_key("customer_id").alias(CUSTOMER_HK), hash_diff(*CUSTOMER_ATTRS).alias(v.HASH_DIFF),
        *CUSTOMER_ATTRS, load_ts.cast("timestamp").alias(v.LOAD_TS), F.lit(CRM).alias(v.SOURCE),
        "customer_id", *more,
    )


def first_customer_batch(src: RetailSources) -> DataFrame:
    return scd.prepare_batch(src.customer_updates(), "customer_id", CUSTOMER_ATTRS, 1, hash_col=None)


def load_customer_batch(ws: Workspace, reduced: DataFrame, load_ts: Column,
                        compare: str = "latest", small: bool | None = None) -> None:
    """Append one CRM batch to the customer satellite and its new keys to the hub."""
    batch = customer_sat_batch(reduced, load_ts)
    hub_rows = batch.select(CUSTOMER_HK, "customer_id", v.LOAD_TS, v.SOURCE)
    insert_new(ws, HUB_CUSTOMER, hub_rows, CUSTOMER_HK, small)
    changes = v.satellite_changes(ws.table(SAT_CUSTOMER), batch.drop("customer_id"), CUSTOMER_HK, compare, small)
    t.append_table(ws, SAT_CUSTOMER, changes.select(*SAT_COLUMNS))


def _append_first_batch(spark: SparkSession, folder: str, compare: str) -> DataFrame:
    src = RetailSources(spark, folder)
    ws = Workspace(spark, prefix="vault")
    insert_new(ws, HUB_CUSTOMER, hub_customer_rows(src), CUSTOMER_HK)
    store_customer_satellite(ws, src)
    times = batch_micros(src.customer_updates())
    load_customer_batch(ws, first_customer_batch(src), F.timestamp_micros(F.lit(times[1])), compare)
    return ws.table(SAT_CUSTOMER).select(*SAT_COLUMNS)


def satellite_append_latest(spark: SparkSession, folder: str) -> DataFrame:
    return _append_first_batch(spark, folder, "latest")


def satellite_append_any(spark: SparkSession, folder: str) -> DataFrame:
    return _append_first_batch(spark, folder, "any")


def customer_vault_stored(ws: Workspace, src: RetailSources) -> None:
    """Hub and satellite after every CRM batch, applied in order, stored after each."""
    insert_new(ws, HUB_CUSTOMER, hub_customer_rows(src), CUSTOMER_HK)
    store_customer_satellite(ws, src)
    small = stage_batches(ws, "customer_batches", customer_batches(src))
    times = batch_micros(src.customer_updates())
    previous = None
    for batch_no in sorted(times):
        if previous is not None and times[batch_no] <= previous:
            raise ValueError(f"batch {batch_no} is not later than the batch before it")
        load_customer_batch(ws, staged_batch(ws, "customer_batches", batch_no),
                            F.timestamp_micros(F.lit(times[batch_no])), small=small.get(batch_no, False))
        previous = times[batch_no]


def satellite_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, prefix="vault")
    customer_vault_stored(ws, RetailSources(spark, folder))
    return ws.table(SAT_CUSTOMER).select(*SAT_COLUMNS)


def hub_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Customer hub after every batch: new business keys only, first load time kept."""
    src = RetailSources(spark, folder)
    ws = Workspace(spark, prefix="vault")
    insert_new(ws, HUB_CUSTOMER, hub_customer_rows(src), CUSTOMER_HK)
    keys = src.customer_updates().filter(F.col("customer_id").isNotNull() & F.col("batch_no").isNotNull())
    small = stage_batches(ws, "customer_keys", keys.select("customer_id", "batch_no").distinct())
    times = batch_micros(src.customer_updates())
    for batch_no in sorted(times):
        rows = staged_batch(ws, "customer_keys", batch_no).select(
            hash_key("customer_id").alias(CUSTOMER_HK), "customer_id",
            F.timestamp_micros(F.lit(times[batch_no])).alias(v.LOAD_TS), F.lit(CRM).alias(v.SOURCE))
        insert_new(ws, HUB_CUSTOMER, rows, CUSTOMER_HK, small.get(batch_no, False))
    return ws.table(HUB_CUSTOMER)


# ---------------------------------------------------- one-pass rebuilds


def customer_satellite_replay(src: RetailSources) -> DataFrame:
    """The customer satellite after every batch, rebuilt in one pass.

    A row is appended exactly where a key's fingerprint differs from the
    fingerprint of its previous input row, so :func:`scd.change_points`
    gives the same rows as appending the batches one by one.
    """
    times = batch_micros(src.customer_updates())
    first = sat_customer_rows(src).select(
        CUSTOMER_HK, hash_diff(*CUSTOMER_ATTRS).alias(v.HASH_DIFF), *CUSTOMER_ATTRS, v.LOAD_TS, v.SOURCE,
        F.lit(0).alias("_seq"))
    rows = src.customer_updates().filter(F.col("customer_id").isNotNull() & F.col("batch_no").isNotNull())
    batches = pick_one(rows.select("customer_id", *CUSTOMER_ATTRS, "sent_at", F.col("batch_no").alias("_seq")),
                       ["customer_id", "_seq"], [("sent_at", "desc"), *[(a, "desc") for a in CUSTOMER_ATTRS]])
    later = batches.select(
        hash_key("customer_id").alias(CUSTOMER_HK), hash_diff(*CUSTOMER_ATTRS).alias(v.HASH_DIFF),
        *CUSTOMER_ATTRS, batch_time_column(times, "_seq").alias(v.LOAD_TS), F.lit(CRM).alias(v.SOURCE), "_seq")
    return scd.change_points(first.unionByName(later), [CUSTOMER_HK], ["_seq"], [v.HASH_DIFF]).select(*SAT_COLUMNS)


def customer_hub_replay(src: RetailSources) -> DataFrame:
    """The customer hub after every batch: each key at its first load."""
    times = batch_micros(src.customer_updates())
    first = hub_customer_rows(src).withColumn("_seq", F.lit(0))
    rows = src.customer_updates().filter(F.col("customer_id").isNotNull() & F.col("batch_no").isNotNull())
    later = rows.select(hash_key("customer_id").alias(CUSTOMER_HK), "customer_id",
                        batch_time_column(times).alias(v.LOAD_TS), F.lit(CRM).alias(v.SOURCE),
                        F.col("batch_no").alias("_seq"))
    return pick_one(first.unionByName(later), [CUSTOMER_HK], ["_seq"]).drop("_seq")


def satellite_current(spark: SparkSession, folder: str) -> DataFrame:
    return v.latest_rows(customer_satellite_replay(RetailSources(spark, folder)), CUSTOMER_HK).select(*SAT_COLUMNS)


def satellite_history_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Every satellite row in review order (the order is part of the result)."""
    sat = customer_satellite_replay(RetailSources(spark, folder))
    return sat.orderBy(F.col("customer_name").asc_nulls_first(), F.col(v.LOAD_TS).asc_nulls_first(),
                       F.col(CUSTOMER_HK).asc_nulls_first())


QUARTER_STARTS = [f"{y}-{mth:02d}-01T00:00:00Z" for y, mth in
                  [(2025, 4), (2025, 7), (2025, 10), (2026, 1), (2026, 4), (2026, 7), (2026, 10), (2027, 1)]]


def point_in_time_customers(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    sat = customer_satellite_replay(src).join(customer_hub_replay(src).select(CUSTOMER_HK), CUSTOMER_HK, "left_semi")
    return v.point_in_time(sat, CUSTOMER_HK, QUARTER_STARTS, CUSTOMER_ATTRS).select(
        CUSTOMER_HK, "snapshot_ts", "sat_load_datetime", *CUSTOMER_ATTRS)


# ----------------------------------------------------------------- products


def product_satellite_stored(ws: Workspace, src: RetailSources) -> DataFrame:
    """Product satellite after every ERP batch, in order, stored after each."""
    first = sat_product_rows(src).withColumn(v.HASH_DIFF, product_hash_diff()).select(*PRODUCT_SAT_COLUMNS)
    t.write_new_table(ws, SAT_PRODUCT, first)
    rows = src.product_updates().withColumn(PRODUCT_HK, hash_key("product_id"))
    batches = pick_one(rows.filter(F.col("product_id").isNotNull()).select(PRODUCT_HK, *PRODUCT_ATTRS, "sent_at", "batch_no"),
                       [PRODUCT_HK, "batch_no"], PRODUCT_BATCH_ORDER)
    small = stage_batches(ws, "product_batches", batches)

    def step(sat: DataFrame, batch_no: int, load_ts: Column) -> DataFrame:
        b = staged_batch(ws, "product_batches", batch_no).select(
            PRODUCT_HK, product_hash_diff().alias(v.HASH_DIFF), *PRODUCT_ATTRS,
            load_ts.alias(v.LOAD_TS), F.lit(ERP).alias(v.SOURCE))
        return v.satellite_changes(sat, b, PRODUCT_HK, "latest", small.get(batch_no, False)).select(*PRODUCT_SAT_COLUMNS)

    return apply_in_order(ws, SAT_PRODUCT, batch_micros(src.product_updates()), step, check=False, append=True)


def product_satellite_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, prefix="vault")
    return product_satellite_stored(ws, RetailSources(spark, folder)).select(*PRODUCT_SAT_COLUMNS)


# --------------------------------------------------------------- feed links


def link_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    ws = Workspace(spark, prefix="vault")
    append_links(ws, link_order_rows(src.web_orders(), instant(FIRST_LOAD)), src.web_orders())
    orders = store_feed(ws, src)
    links = append_links(ws, link_order_rows(orders, instant(FEED_LOAD)), orders).select(*LINK_COLUMNS)
    drop_feed(ws)
    return links


def link_satellite_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Add the order lines of newly landed feed orders to the link satellite, insert-only.

    Starts from the first load of the link satellite; each valid feed line is
    hashed as in the order link, and a (link hash, order time, quantity) row
    not stored yet (NULLs equal) is appended with the feed's load time.
    """
    src = RetailSources(spark, folder)
    ws = Workspace(spark, prefix="vault")
    append_link_details(ws, m.parse_orders(src.web_orders()), src.load_time())
    details = append_link_details(ws, store_feed(ws, src), instant(FEED_LOAD))
    drop_feed(ws)
    return details


def satellite_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Customer satellite rows whose hash key has no hub row, after every batch.

    The referential check in the other direction from orphan links: every
    satellite row must hang off a hub key, so a correct load gives no rows.
    """
    src = RetailSources(spark, folder)
    return customer_satellite_replay(src).join(customer_hub_replay(src).select(CUSTOMER_HK), CUSTOMER_HK,
                                               "left_anti")


def vault_orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    links = link_order_rows(src.web_orders(), instant(FIRST_LOAD))
    return v.orphan_links(links, LINK_HK, "order_id", [
        ("customer", hub_customer_rows(src), CUSTOMER_HK, False),
        ("product", hub_product_rows(src), PRODUCT_HK, True),
    ])


def data_vault_load(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """Full vault load, then CRM batch 1, insert-only; a later load into the same ``ws`` adds what is new.

    Returns one row per stored table with its row count and the number of
    distinct hash keys.
    """
    ws = ws or Workspace(spark, prefix="vault")
    load_vault(ws, RetailSources(spark, folder))
    return t.table_counts(ws, VAULT_KEYS, hashed=VAULT_KEYS)


def snapshot_states(rows: DataFrame, key: str, hash_col: str, attrs: list[str], fingerprint: Column, source: str,
                    load_ts: Column, order: list) -> DataFrame:
    """Satellite rows of an export, each with the time at which it was exported."""
    states = v.satellite(rows, key, hash_col, [*attrs, "exported_at"], source, load_ts, order=order)
    return states.select(hash_col, fingerprint.alias(v.HASH_DIFF), *attrs, v.LOAD_TS, v.SOURCE, stated_at("exported_at"))


def load_vault(ws: Workspace, src: RetailSources) -> None:
    """Add to the six vault tables of ``ws`` what ``src`` has new, then the first CRM batch.

    Satellites take only states that the source stated after those they have,
    so the same exports loaded again, at whatever time, add nothing.
    """
    insert_new(ws, HUB_CUSTOMER, hub_customer_rows(src), CUSTOMER_HK)
    insert_new(ws, HUB_PRODUCT, hub_product_rows(src), PRODUCT_HK)
    customers, products = SatelliteStore(ws, SAT_CUSTOMER, CUSTOMER_HK), SatelliteStore(ws, SAT_PRODUCT, PRODUCT_HK)
    states = snapshot_states(src.crm_customers(), "customer_id", CUSTOMER_HK, CUSTOMER_ATTRS, hash_diff(*CUSTOMER_ATTRS),
                             CRM, src.load_time(), m.CUSTOMER_ORDER)
    if ws.exists(SAT_CUSTOMER):
        customers.load(states)
    else:
        store_customer_satellite(ws, src)
        customers.remember(states)
    products.load(snapshot_states(src.erp_products(), "product_id", PRODUCT_HK, PRODUCT_ATTRS, product_hash_diff(),
                                  ERP, src.load_time(), m.PRODUCT_ORDER))
    append_links(ws, link_order_rows(src.web_orders(), src.load_time()), src.web_orders())
    append_link_details(ws, m.parse_orders(src.web_orders()), src.load_time())
    load_customer_batches(ws, src, F.col("batch_no") == 1, src.batch_times())


def load_customer_batches(ws: Workspace, src: RetailSources, which: Column, load_times: dict[int, int]) -> None:
    """Add the keys and changed states of some CRM batches to the vault, all in one pass in batch order."""
    sent = batch_micros(src.customer_updates())
    batches = customer_batches(src).filter(which)
    rows = customer_sat_batch(batches.withColumns({"_loaded": batch_time_column(load_times), "_sent": batch_time_column(sent)}),
                              F.col("_loaded"), stated_at("_sent", F.col("batch_no")))
    first_seen = pick_one(rows.select(CUSTOMER_HK, "customer_id", v.LOAD_TS, v.SOURCE, AS_OF), [CUSTOMER_HK], [AS_OF]).drop(AS_OF)
    insert_new(ws, HUB_CUSTOMER, first_seen, CUSTOMER_HK)
    SatelliteStore(ws, SAT_CUSTOMER, CUSTOMER_HK).load(rows.drop("customer_id"))


def load_product_batches(ws: Workspace, src: RetailSources) -> None:
    """Add the keys and changed states of all ERP batches to the vault, in one pass in batch order."""
    updates = src.product_updates().filter(F.col("product_id").isNotNull())
    at = batch_time_column(batch_micros(updates))
    keyed = updates.withColumns({PRODUCT_HK: hash_key("product_id"), v.LOAD_TS: at, v.SOURCE: F.lit(ERP)})
    hub = keyed.groupBy(PRODUCT_HK).agg(F.min("product_id").alias("product_id"), F.min(v.LOAD_TS).alias(v.LOAD_TS), F.min(v.SOURCE).alias(v.SOURCE))
    insert_new(ws, HUB_PRODUCT, hub, PRODUCT_HK)
    states = pick_one(keyed, [PRODUCT_HK, "batch_no"], PRODUCT_BATCH_ORDER)
    SatelliteStore(ws, SAT_PRODUCT, PRODUCT_HK).load(states.select(
        PRODUCT_HK, product_hash_diff().alias(v.HASH_DIFF), *PRODUCT_ATTRS, v.LOAD_TS, v.SOURCE, stated_at(v.LOAD_TS, F.col("batch_no"))))


def deliver_to_vault(ws: Workspace, src: RetailSources, feed_load: Column | None = None) -> DataFrame:
    """Add the order feed and all later customer and product batches to a stored vault, insert-only.

    Returns for each table its rows, those that this delivery added, and its
    distinct hash keys.  A delivery that is repeated adds nothing.
    """
    feed_load = instant(FEED_LOAD) if feed_load is None else feed_load
    before = {name: ws.table(name).count() for name in VAULT_KEYS}
    load_customer_batches(ws, src, F.col("batch_no") > 1, batch_micros(src.customer_updates()))
    load_product_batches(ws, src)
    orders = store_feed(ws, src)
    append_links(ws, link_order_rows(orders, feed_load), orders)
    append_link_details(ws, orders, feed_load)
    drop_feed(ws)
    added = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("table_name")]
    return t.table_counts(ws, VAULT_KEYS, hashed=VAULT_KEYS).select("table_name", "row_count", (F.col("row_count") - added).alias("added_rows"), "distinct_keys")


def data_vault_next_delivery(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """The vault's tables after its next delivery; a first load fills ``ws`` if it is not given."""
    src = RetailSources(spark, folder)
    if ws is None:
        ws = Workspace(spark, prefix="vault")
        load_vault(ws, src)
    return deliver_to_vault(ws, src)


def vault_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Line-level sales served from the vault: each order line with the active state of its customer and product.

    Lines meet their links by the short keys that a link hash is made of.  States
    are looked up by hash once for each customer and product, not for each line.
    """
    src = RetailSources(spark, folder)
    customers = v.latest_rows(customer_satellite_replay(src), CUSTOMER_HK).select(CUSTOMER_HK, *CUSTOMER_ATTRS)
    products = v.latest_rows(product_satellite_all_batches(spark, folder), PRODUCT_HK).select(PRODUCT_HK, *PRODUCT_ATTRS)
    orders = m.parse_orders(src.web_orders())
    sold = v.link_lines(orders).select(normalise_key("product_id").alias("product_id"))
    active = lambda used, key, hash_col, states: (
        used.select(key).distinct().withColumn(hash_col, hash_key(key)).join(states, hash_col).drop(hash_col))

    links = link_order_rows(orders, src.load_time(), ORDER_LINK_KEYS).select(*ORDER_LINK_KEYS)
    lines = link_details(orders, src.load_time(), ORDER_LINK_KEYS).select(*[F.col(k).alias(f"_{k}") for k in ORDER_LINK_KEYS], *LINK_ATTRS)
    same = [links[k].eqNullSafe(lines[f"_{k}"]) for k in ("order_id", "customer_id")]
    joined = lines.join(links, [*same, F.coalesce(links["product_id"], F.lit("")) == lines["_product_id"]])
    joined = join_sliced(joined, active(orders, "customer_id", CUSTOMER_HK, customers), frequent_buyers(orders), "order_id")
    joined = join_sliced(joined, active(sold, "product_id", PRODUCT_HK, products), frequent_keys(sold, "product_id"), "order_id")
    return m.serving_columns(joined, mask_prefix("customer_name").alias("Masked_Customer_Name"))


def product_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return normalised_key_collisions(RetailSources(spark, folder).erp_products(), "product_id",
                                     normalise_key("product_id"))
