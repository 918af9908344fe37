"""Slowly changing dimension jobs over the CRM and ERP exports and their
monthly change batches.

Single-batch jobs write their result over a copy of the customer dimension,
never the dimension itself.  Multi-batch jobs apply batches strictly in
batch order and store the dimension after every batch, as a monthly load
would; a batch whose load time is not later than the current versions is
rejected.  Reports that only need the finished history (as-of joins,
point-in-time views, audits) rebuild it with the one-pass replay instead,
which gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.functions.keys import normalise_key, row_hash
from lakesmith.operators import carry_forward, scd, serving
from lakesmith.operators import medallion as m
from lakesmith.operators.frequent import join_sliced
from lakesmith.operators.merge import merge_upsert
from lakesmith.operators.quality import BROADCAST_LIMIT, pick_one, row_bytes
from lakesmith.plans.retail import (
    CUSTOMER_ATTRS,
    DIM_CUSTOMER_COLUMNS,
    FIRST_LOAD,
    PRODUCT_ATTRS,
    RetailSources,
    batch_micros,
    instant,
)
from lakesmith.session import Workspace
from lakesmith.sources import tables as t
from lakesmith.sources.keyed import KeyedTable, drop_partitions

DIM = "silver_dim_customers"
SCD2_COLUMNS = [*DIM_CUSTOMER_COLUMNS, scd.IS_CURRENT, scd.START, scd.END]
PRODUCT_SCD2_COLUMNS = ["product_id", *PRODUCT_ATTRS, scd.IS_CURRENT, scd.START, scd.END]
FIRST_BATCH = 1


# ------------------------------------------------------------------ inputs


def customer_dim(src: RetailSources) -> DataFrame:
    """The customer dimension projected to its SCD columns."""
    return m.dim_customers(src.crm_customers()).select(*DIM_CUSTOMER_COLUMNS)


def customer_batch(src: RetailSources, batch_no: int = FIRST_BATCH) -> DataFrame:
    """One CRM batch, one row per non-NULL key, with ``row_hash``."""
    return scd.prepare_batch(src.customer_updates(), "customer_id", CUSTOMER_ATTRS, batch_no)


def micros_literal(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def batch_time_column(times: dict[int, int], batch_col: str = "batch_no") -> Column:
    """Map a batch number to its load time via a small literal map."""
    pairs = []
    for b, us in times.items():
        pairs += [F.lit(b), F.lit(us)]
    return F.timestamp_micros(F.element_at(F.create_map(*pairs), F.col(batch_col)))


def check_later(ws: Workspace, table: str, load_micros: int) -> None:
    """Reject a batch whose load time is not later than every current version."""
    latest = ws.table(table).filter(F.col(scd.IS_CURRENT)).agg(F.unix_micros(F.max(scd.START)).alias("m")).first()["m"]
    if latest is not None and load_micros <= latest:
        raise ValueError(f"batch load time {load_micros} is not later than the current versions ({latest})")


def apply_in_order(ws: Workspace, table: str, times: dict[int, int],
                   step: Callable[[DataFrame, int, Column], DataFrame], check: bool = True,
                   append: bool = False) -> DataFrame:
    """Apply batches strictly in batch order, storing the table after each.

    ``step(table, batch_no, load_ts)`` returns the table's next state, or
    with ``append`` only the rows to append (insert-only tables).  With
    ``check`` a batch whose load time is not later than the current
    versions (or the batch before it) is rejected.  Each step
    reads the stored table, so its plan is as small for batch 24 as for
    batch 1, and a failed run resumes from the last stored batch.
    """
    previous = None
    for batch_no in sorted(times):
        us = times[batch_no]
        if check and previous is not None and us <= previous:
            raise ValueError(f"batch {batch_no} is not later than the batch before it")
        if check and previous is None:
            check_later(ws, table, us)
        nxt = step(ws.table(table), batch_no, micros_literal(us))
        if append:
            t.append_table(ws, table, nxt)
        else:
            t.overwrite_table(ws, table, nxt)
        previous = us
    return ws.table(table)


class HistoryStore:
    """A stored type 2 history: closed versions are never rewritten, current ones only bucket by bucket.

    Current versions lie in ``<name>_current``, a :class:`KeyedTable`; a batch
    reads and replaces only the buckets of its own keys.  The versions that it
    closes form one partition of ``<name>_closed``.  The history is the view
    ``<name>`` over both.

    A batch stores its closed versions first and then the buckets.  If it fails
    in between, applying it again keeps the former and goes over the latter,
    where a batch that is already in changes nothing.  The last applied batch is
    noted with the table, so a later run goes on from there.
    """

    def __init__(self, ws: Workspace, name: str, key: str = "customer_id", buckets: int | None = None):
        self.ws, self.name = ws, name
        self.closed = f"{name}_closed"
        self.current = KeyedTable(ws, f"{name}_current", key, buckets)

    @property
    def columns(self) -> list[str]:
        return self.ws.table(self.name).columns

    def applied(self) -> int:
        """The number of the last batch that the stored history includes; 0 for none."""
        return int(self.current.property("applied_batch") or 0)

    def create(self, initial: DataFrame) -> DataFrame:
        """Store the first versions, all of them open; a history that is there already is opened as it is."""
        if self.ws.exists(self.name):
            return self.table()
        self.current.create(initial.drop(scd.IS_CURRENT))
        q, data = self.ws.qualified, [f for f in initial.schema.fields if f.name != scd.IS_CURRENT]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data)
        self.ws.spark.sql(f"CREATE TABLE {q(self.closed)} ({ddl}, closed_in int) USING parquet "
                          "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (closed_in)")
        select = ", ".join(f"`{c}`" if c != scd.IS_CURRENT else "{flag} AS is_current" for c in initial.columns)
        query = (f"SELECT {select.format(flag='false')} FROM {q(self.closed)} "
                 f"UNION ALL SELECT {select.format(flag='true')} FROM {q(self.current.name)}")
        return t.create_view(self.ws, self.name, query)

    def apply(self, batch: DataFrame, attrs, load_ts: Column, batch_no: int, hash_col: str | None = "row_hash",
              by_value: bool = False, small: bool | None = None, buckets: Sequence[int] | None = None,
              unique: bool = False) -> None:
        """Apply a batch of one row per key (checked unless ``unique``); ``buckets`` are those of its keys, if known."""
        buckets = self.current.buckets_of(batch) if buckets is None else buckets
        current = self.current.read(buckets).withColumn(scd.IS_CURRENT, F.lit(True)).select(*self.columns)
        step = scd.scd2_step(current, batch, self.current.key, attrs, load_ts, hash_col, by_value, small, unique)
        self.add_closed(step.filter(~F.col(scd.IS_CURRENT)), batch_no)
        self.current.replace(step.filter(scd.IS_CURRENT))
        self.current.set_property("applied_batch", batch_no)

    def add_closed(self, versions: DataFrame, closed_in: int) -> None:
        """Store the versions that a load closes, unless an earlier try has done so."""
        closed = self.ws.qualified(self.closed)
        if self.ws.spark.sql(f"SHOW PARTITIONS {closed} PARTITION (closed_in={closed_in})").isEmpty():
            columns = [c for c in self.columns if c != scd.IS_CURRENT]
            versions.select(*columns, F.lit(closed_in).alias("closed_in")).write.insertInto(closed, overwrite=True)

    def restate(self, keys: DataFrame, versions: DataFrame, times: dict[int, int]) -> None:
        """Put stored ``versions`` in place of all those of ``keys``; ``times`` tells which batch closed a version.

        Only partitions that hold a closed version of these keys, before or after, and the keys' buckets are replaced.
        """
        key, closed = self.current.key, self.ws.table(self.closed)
        numbers = F.create_map(*[F.lit(x) for n, us in times.items() for x in (us, n)])
        ended = versions.filter(~F.col(scd.IS_CURRENT)).withColumn("closed_in", numbers[F.unix_micros(scd.END)]).select(*closed.columns)
        touched = closed.join(keys, key, "left_semi").select("closed_in").union(ended.select("closed_in")).distinct()
        touched = [r[0] for r in touched.collect()]
        rows = closed.filter(F.col("closed_in").isin(touched)).join(keys, key, "left_anti").unionByName(ended)
        left = {r[0] for r in rows.select("closed_in").distinct().collect()}
        rows.repartition("closed_in").write.insertInto(self.ws.qualified(self.closed), overwrite=True)
        drop_partitions(self.ws, self.closed, "closed_in", set(touched) - left)
        buckets = self.current.buckets_of(keys)
        others = self.current.read(buckets).join(keys, key, "left_anti")
        self.current.replace(others.unionByName(versions.filter(scd.IS_CURRENT).drop(scd.IS_CURRENT)), buckets)

    def table(self) -> DataFrame:
        return self.ws.table(self.name)


def apply_history_in_order(store: HistoryStore, times: dict[int, int], staged: str, attrs,
                           sizes: dict[int, BatchSize], hash_col: str | None = "row_hash", by_value: bool = False,
                           check: bool = True) -> DataFrame:
    """Apply the batches in table ``staged`` to a :class:`HistoryStore` strictly in batch order, storing after each.

    Batches that the history includes already are passed over.  With ``check``
    a batch not later than the current versions (or than the batch before it)
    is rejected.
    """
    previous, applied = None, store.applied()
    for batch_no in sorted(n for n in times if n > applied):
        us = times[batch_no]
        if check:
            if previous is not None and us <= previous:
                raise ValueError(f"batch {batch_no} is not later than the batch before it")
            if previous is None:
                check_later(store.ws, store.name, us)
        size = sizes.get(batch_no, BatchSize(False, []))
        store.apply(staged_batch(store.ws, staged, batch_no).drop("sent_at"), attrs, micros_literal(us), batch_no, hash_col,
                    by_value, size.small, size.buckets, unique=True)
        previous = us
    return store.table()


def dimension_copy(ws: Workspace, src: RetailSources, copy: str, frame: DataFrame | None = None) -> DataFrame:
    """Store the dimension (once per workspace) and an independent copy that merges may change.

    A dimension stored with the columns of its export is copied without them.
    """
    if not ws.exists(DIM):
        t.write_new_table(ws, DIM, frame if frame is not None else customer_dim(src))
    return t.write_new_table(ws, copy, ws.table(DIM).drop("exported_at", "source_file"))


class BatchSize(NamedTuple):
    """Whether a batch fits a broadcast, and the buckets of a keyed table that hold its keys."""

    small: bool
    buckets: list[int]


def stage_history_batches(store: HistoryStore, name: str, reduced: DataFrame) -> dict[int, BatchSize]:
    """Store every reduced batch once, partitioned by batch, and measure them all in one job."""
    reduced.write.mode("overwrite").partitionBy("batch_no").format("parquet").saveAsTable(store.ws.qualified(name))
    stored = store.ws.table(name)
    sizes = stored.groupBy("batch_no").agg(F.sum(row_bytes(stored.drop("batch_no"))).alias("size"),
                                           F.collect_set(store.current.bucket()).alias("buckets"))
    return {int(r["batch_no"]): BatchSize(r["size"] <= BROADCAST_LIMIT, r["buckets"]) for r in sizes.collect()}


def stage_batches(ws: Workspace, name: str, reduced: DataFrame, batch_col: str = "batch_no") -> dict[int, bool]:
    """Store every reduced batch once, partitioned by batch, and size each one.

    Each step of a batch loop then reads only its own partition, and the
    broadcast decision for every batch comes from one measuring job.
    Returns batch number -> whether the batch fits a broadcast.
    """
    reduced.write.mode("overwrite").partitionBy(batch_col).format("parquet").saveAsTable(ws.qualified(name))
    stored = ws.table(name)
    sizes = stored.groupBy(batch_col).agg(F.sum(row_bytes(stored.drop(batch_col))).alias("b")).collect()
    return {int(r[batch_col]): (r["b"] or 0) <= BROADCAST_LIMIT for r in sizes if r[batch_col] is not None}


def staged_batch(ws: Workspace, name: str, batch_no: int, batch_col: str = "batch_no") -> DataFrame:
    return ws.table(name).filter(F.col(batch_col) == batch_no).drop(batch_col)


def customer_batches(src: RetailSources) -> DataFrame:
    """Every CRM batch reduced to one row per (key, batch), with ``row_hash``."""
    rows = src.customer_updates().filter(F.col("customer_id").isNotNull() & F.col("batch_no").isNotNull())
    reduced = pick_one(rows.select("customer_id", *CUSTOMER_ATTRS, "sent_at", "batch_no"),
                       ["customer_id", "batch_no"], [("sent_at", "desc"), *[(a, "desc") for a in CUSTOMER_ATTRS]])
    return reduced.withColumn("row_hash", row_hash(*CUSTOMER_ATTRS))


# --------------------------------------------------------------- one batch


def classify_changes(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    out = scd.classify_changes(customer_dim(src), customer_batch(src), "customer_id")
    return out.select("customer_id", "customer_name", "city", "row_hash", "old_row_hash", "change_kind")


def batch_vs_current_version(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    history = scd.scd2_init(customer_dim(src), instant(FIRST_LOAD))
    out = scd.join_current(
        customer_batch(src), history, "customer_id", columns=[
            ("customer_name", "name"), ("city", "city"), ("row_hash", "hash"), (scd.START, "start")],
    )
    return out.select("customer_id", "customer_name", "city", "row_hash",
                      "current_name", "current_city", "current_hash", "current_start")


def _merge_into_copy(spark: SparkSession, folder: str, copy: str,
                     merge: Callable[[DataFrame, DataFrame], DataFrame],
                     frame: Callable[[RetailSources], DataFrame] | None = None) -> DataFrame:
    src = RetailSources(spark, folder)
    ws = Workspace(spark, prefix="scd")
    dimension_copy(ws, src, copy, frame(src) if frame else None)
    return t.overwrite_table(ws, copy, merge(ws.table(copy), customer_batch(src)))


def scd0_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_into_copy(spark, folder, DIM + "_type0", lambda d, b: scd.scd0(d, b, "customer_id"))


def scd1_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_into_copy(spark, folder, DIM + "_type1",
                            lambda d, b: scd.scd1(d, b, "customer_id", CUSTOMER_ATTRS))


def scd1_always_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_into_copy(spark, folder, DIM + "_type1_always",
                            lambda d, b: scd.scd1_always(d, b, "customer_id", CUSTOMER_ATTRS))


def _type3(ws: Workspace, src: RetailSources, copy: str) -> DataFrame:
    dimension_copy(ws, src, copy)
    t.add_columns(ws, copy, {"previous_city": "string"})
    merged = scd.scd3(ws.table(copy), customer_batch(src), "customer_id", CUSTOMER_ATTRS, "city")
    return t.overwrite_table(ws, copy, merged)


def scd3_customers(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    out = _type3(Workspace(spark, prefix="scd"), src, DIM + "_type3")
    return out.select("customer_id", "customer_name", "city", "previous_city", "row_hash")


def scd3_by_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    def frame(src: RetailSources) -> DataFrame:
        return customer_dim(src).select(
            "customer_id", "customer_name", F.col("city").alias("current_city"),
            F.lit(None).cast("string").alias("previous_city"))

    return _merge_into_copy(
        spark, folder, DIM + "_type3_by_value",
        lambda d, b: scd.scd3_by_value(d, b, "customer_id", "city", others=["customer_name"]),
        frame,
    )


def scd2_init_customers(spark: SparkSession, folder: str) -> DataFrame:
    return scd.scd2_init(customer_dim(RetailSources(spark, folder)), instant(FIRST_LOAD))


def scd2_stage_changes(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    history = scd.scd2_init(customer_dim(src), instant(FIRST_LOAD))
    load = micros_literal(batch_micros(src.customer_updates())[FIRST_BATCH])
    return scd.scd2_stage(history, customer_batch(src), "customer_id", CUSTOMER_ATTRS, load)


def _type2(ws: Workspace, src: RetailSources, copy: str, by_value: bool = False) -> DataFrame:
    dimension_copy(ws, src, copy)
    t.add_columns(ws, copy, {scd.IS_CURRENT: "boolean", scd.START: "timestamp", scd.END: "timestamp"})
    t.update_rows(ws, copy, {scd.IS_CURRENT: F.lit(True), scd.START: src.load_time()})
    times = {FIRST_BATCH: src.batch_times()[FIRST_BATCH]}
    return apply_in_order(
        ws, copy, times,
        lambda h, b, ts: scd.scd2(h, customer_batch(src, b), "customer_id", CUSTOMER_ATTRS, ts, by_value=by_value),
    )


def scd2_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _type2(Workspace(spark, prefix="scd"), RetailSources(spark, folder), DIM + "_type2")


def scd2_by_value_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _type2(Workspace(spark, prefix="scd"), RetailSources(spark, folder), DIM + "_type2_by_value",
                  by_value=True)


def scd_framework_run(spark: SparkSession, folder: str) -> DataFrame:
    """Types 0, 1, 3 and 2 from one batch, each in its own copy of the dimension."""
    return run_scd_framework(Workspace(spark, prefix="scd_framework"), RetailSources(spark, folder))


def run_scd_framework(ws: Workspace, src: RetailSources) -> DataFrame:
    """Store the four copies in ``ws``, made from the dimension it holds or else from ``src``."""
    batch = customer_batch(src)
    parts = []
    for scd_type, merge in ((0, lambda d: scd.scd0(d, batch, "customer_id")),
                            (1, lambda d: scd.scd1(d, batch, "customer_id", CUSTOMER_ATTRS))):
        copy = f"{DIM}_type{scd_type}"
        dimension_copy(ws, src, copy)
        parts.append(t.overwrite_table(ws, copy, merge(ws.table(copy))).withColumn("scd_type", F.lit(scd_type)))
    parts.append(_type3(ws, src, DIM + "_type3").withColumn("scd_type", F.lit(3)))
    parts.append(_type2(ws, src, DIM + "_type2").withColumn("scd_type", F.lit(2)))
    cols = ["scd_type", *DIM_CUSTOMER_COLUMNS, "previous_city", scd.IS_CURRENT, scd.START, scd.END]
    types = {"previous_city": "string", scd.IS_CURRENT: "boolean", scd.START: "timestamp", scd.END: "timestamp"}
    out = None
    for p in parts:
        p = p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(types[c]).alias(c) for c in cols])
        out = p if out is None else out.unionByName(p)
    return out.withColumn("scd_type", F.col("scd_type").cast("int"))


def first_merge_into_empty_target(spark: SparkSession, folder: str) -> DataFrame:
    """Create the type 1 target if absent, then merge batch 1 as a full load."""
    src = RetailSources(spark, folder)
    ws = Workspace(spark, prefix="scd")
    name = "customers_type1_target"
    target = t.ensure_table(ws, name, "customer_id bigint, customer_name string, city string, row_hash string")
    merged = scd.scd1(target, customer_batch(src), "customer_id", CUSTOMER_ATTRS)
    return t.overwrite_table(ws, name, merged)


# ------------------------------------------------------------ all batches


def customer_history_stored(ws: Workspace, src: RetailSources, table: str = "customer_history") -> DataFrame:
    """Type 2 customer history, applying every batch in order and storing it after each."""
    store = HistoryStore(ws, table)
    store.create(scd.scd2_init(customer_dim(src), instant(FIRST_LOAD)))
    sizes = stage_history_batches(store, "customer_batches", customer_batches(src))
    return apply_history_in_order(store, batch_micros(src.customer_updates()), "customer_batches", CUSTOMER_ATTRS, sizes)


def scd2_all_batches(spark: SparkSession, folder: str, ws: Workspace | None = None) -> DataFrame:
    """The stored customer history after every batch; with a known ``ws``, only newer batches are applied."""
    src = RetailSources(spark, folder)
    return customer_history_stored(ws or Workspace(spark, prefix="scd"), src).select(*SCD2_COLUMNS)


def customer_history_replay(src: RetailSources) -> DataFrame:
    """The same history as :func:`customer_history_stored`, in one pass."""
    times = batch_micros(src.customer_updates())
    initial = customer_dim(src).withColumns({"_seq": F.lit(0), "_ts": instant(FIRST_LOAD)})
    changes = customer_batches(src).select(
        "customer_id", *CUSTOMER_ATTRS, "row_hash", F.col("batch_no").alias("_seq"),
        batch_time_column(times).alias("_ts"),
    )
    return scd.scd2_replay(initial.select(*changes.columns), changes, "customer_id", CUSTOMER_ATTRS,
                           "_seq", "_ts", columns=SCD2_COLUMNS)


def customers_after_batches(customers: DataFrame, src: RetailSources) -> DataFrame:
    """A stored type 1 customer dimension after all CRM batches, in one pass.

    Only customers that a batch names are replayed; the others stream past.
    """
    batches = customer_batches(src).select("customer_id", *CUSTOMER_ATTRS, "row_hash", F.col("batch_no").alias("_seq"))
    named = customers.join(batches.select("customer_id").distinct(), "customer_id", "left_semi")
    states = named.select("customer_id", *CUSTOMER_ATTRS, "row_hash", F.lit(0).alias("_seq")).unionByName(batches)
    latest = pick_one(scd.change_points(states, ["customer_id"], ["_seq"], ["row_hash"]), ["customer_id"], [("_seq", "desc")])
    updates = {c: F.col(f"s_{c}") for c in (*CUSTOMER_ATTRS, "row_hash")}
    return merge_upsert(customers, latest.drop("_seq"), ["customer_id"], updates, unique=True)


def scd2_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The full type 2 customer history rebuilt from the snapshot and every batch in one pass.

    The backfill path: the same rows as applying the batches one by one, for
    rebuilding a lost or corrected history without 24 sequential loads.
    """
    return customer_history_replay(RetailSources(spark, folder))


def scd2_point_in_time(spark: SparkSession, folder: str, as_of: str = "2026-01-01T00:00:00Z") -> DataFrame:
    history = customer_history_replay(RetailSources(spark, folder))
    return scd.as_of(history, instant(as_of)).select("customer_id", "customer_name", "city", scd.START)


def scd2_interval_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the stored multi-batch history for broken validity intervals."""
    src = RetailSources(spark, folder)
    history = customer_history_stored(Workspace(spark, prefix="scd_audit"), src)
    return scd.interval_audit(history, "customer_id")


def sales_as_of_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    from lakesmith.plans.medallion_jobs import build_fact, frequent_buyers

    src = RetailSources(spark, folder)
    fact = build_fact(src)
    history = customer_history_replay(src)
    out = scd.join_as_of(fact, history, "customer_id", "order_date",
                         [("customer_name", "name_at_order"), ("city", "city_at_order"), (scd.START, "version_start")],
                         frequent_buyers(src.web_orders()), "order_id")
    return out.select("order_item_pk", "order_id", "order_date", "customer_id", "product_id", "quantity",
                      "name_at_order", "city_at_order", "version_start")


# ---------------------------------------------------------------- products


PRODUCT_ORDER = [("exported_at", "desc"), ("source_file", "desc"), *[(a, "desc") for a in PRODUCT_ATTRS]]
PRODUCT_BATCH_ORDER = [("sent_at", "desc"), *[(a, "desc") for a in PRODUCT_ATTRS]]


def normalised_products(src: RetailSources) -> DataFrame:
    """Product snapshot keyed by the normalised id (trimmed, upper-cased)."""
    rows = src.erp_products().withColumn("product_id", normalise_key("product_id")).filter(
        F.col("product_id").isNotNull())
    return pick_one(rows.select("product_id", *PRODUCT_ATTRS, "exported_at", "source_file"),
                    ["product_id"], PRODUCT_ORDER)


def product_batches(src: RetailSources) -> DataFrame:
    """Every product batch reduced to one row per (normalised key, batch)."""
    rows = src.product_updates().withColumn("product_id", normalise_key("product_id")).filter(
        F.col("product_id").isNotNull())
    return pick_one(rows.select("product_id", *PRODUCT_ATTRS, "sent_at", "batch_no"),
                    ["product_id", "batch_no"], PRODUCT_BATCH_ORDER)


def product_history_replay(src: RetailSources) -> DataFrame:
    """Type 2 product history: a version per change of name, category or price."""
    times = batch_micros(src.product_updates())
    initial = normalised_products(src).select(
        "product_id", *PRODUCT_ATTRS, F.lit(0).alias("_seq"), instant(FIRST_LOAD).alias("_ts"))
    changes = product_batches(src).select(
        "product_id", *PRODUCT_ATTRS, F.col("batch_no").alias("_seq"),
        batch_time_column(times).alias("_ts"))
    return scd.scd2_replay(initial, changes, "product_id", PRODUCT_ATTRS, "_seq", "_ts",
                           hash_col=None, by_value=True, columns=PRODUCT_SCD2_COLUMNS)


def product_history_stored(ws: Workspace, src: RetailSources, table: str = "product_history") -> DataFrame:
    store = HistoryStore(ws, table, "product_id")
    store.create(scd.scd2_init(normalised_products(src).select("product_id", *PRODUCT_ATTRS), instant(FIRST_LOAD)))
    sizes = stage_history_batches(store, "product_batches", product_batches(src))
    return apply_history_in_order(store, batch_micros(src.product_updates()), "product_batches", PRODUCT_ATTRS, sizes,
                                  hash_col=None, by_value=True, check=False)


def scd2_products_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    src = RetailSources(spark, folder)
    return product_history_stored(Workspace(spark, prefix="scd"), src).select(*PRODUCT_SCD2_COLUMNS)


def scd2_products_point_in_time(spark: SparkSession, folder: str, as_of: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Name, category and price of every product as they stood at an instant."""
    history = product_history_replay(RetailSources(spark, folder))
    return scd.as_of(history, instant(as_of)).select("product_id", *PRODUCT_ATTRS, scd.START)


def sales_summary_city_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by the city that each customer lived in when ordering, so a later move shifts nothing."""
    from lakesmith.plans.medallion_jobs import best_sellers

    src = RetailSources(spark, folder)
    prices = m.dim_products(src.erp_products()).select("product_id", "price")
    lines = sales_as_of_customer_version(spark, folder).withColumnRenamed("city_at_order", "city")
    return serving.summary_by_city(join_sliced(lines, prices, best_sellers(src.web_orders()), "order_id", "left"))


def sales_at_historical_price(spark: SparkSession, folder: str) -> DataFrame:
    from lakesmith.operators.serving import line_revenue
    from lakesmith.plans.medallion_jobs import best_sellers, build_fact

    src = RetailSources(spark, folder)
    # The history's ids are normalised; a best-selling id in any other form only misses its slices.
    out = scd.join_as_of(build_fact(src), product_history_replay(src), "product_id", "order_date",
                         [("price", "unit_price")], best_sellers(src.web_orders()), "order_id")
    return out.select("order_item_pk", "order_id", "order_date", "product_id", "quantity", "unit_price",
                      line_revenue("quantity", "unit_price").cast("decimal(38,2)").alias("revenue"))


def supplier_price_gaps(spark: SparkSession, folder: str, busy_rows: int = carry_forward.BUSY_ROWS) -> DataFrame:
    """Products sold at a time for which the ERP has no price, with what was sold then.

    Best-selling products are found in the raw orders, before cleaning, and cut
    into slices of time.
    """
    src = RetailSources(spark, folder)
    orders = m.parse_orders(src.web_orders())
    lines = m.order_lines(m.clean_orders(orders)).filter(F.col("product_id").isNotNull())
    busy = carry_forward.busy_keys(orders.select("order_date", F.explode("items.product_id").alias("product_id")),
                                   "product_id", "order_date", busy_rows)
    priced = carry_forward.join_as_of(lines, product_history_replay(src), "product_id", "order_date",
                                      [("price", "unit_price"), (scd.START, "version_start")], busy)
    undated, unknown = F.col("order_date").isNull(), F.col("version_start").isNull()
    return priced.filter(F.col("unit_price").isNull()).groupBy("product_id").agg(
        F.count_if(undated).alias("undated_lines"), F.count_if(~undated & unknown).alias("unknown_lines"),
        F.count_if(~undated & ~unknown).alias("unpriced_lines"), F.sum("quantity").alias("units"),
        F.min("order_date").alias("first_gap"), F.max("order_date").alias("last_gap"))


def products_after_batches(products: DataFrame, src: RetailSources) -> DataFrame:
    """A stored product dimension, its ids normalised, after an unguarded upsert of all ERP batches, in one pass."""
    stored = pick_one(products.withColumn("product_id", normalise_key("product_id")), ["product_id"], PRODUCT_ORDER)
    latest = pick_one(product_batches(src), ["product_id"], [("batch_no", "desc")])
    return merge_upsert(stored, latest.select("product_id", *PRODUCT_ATTRS), ["product_id"],
                        {c: F.col(f"s_{c}") for c in PRODUCT_ATTRS}, unique=True)


def upsert_products_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Unguarded upsert of every product batch in order into the stored dimension."""
    src = RetailSources(spark, folder)
    ws = Workspace(spark, prefix="scd")
    name = "dim_products_current"
    start = normalised_products(src).select("product_id", *PRODUCT_ATTRS, F.col("exported_at").alias("last_changed"))
    t.write_new_table(ws, name, start)
    small = stage_batches(ws, "product_batches", product_batches(src))

    def step(dim: DataFrame, batch_no: int, _ts: Column) -> DataFrame:
        b = staged_batch(ws, "product_batches", batch_no).select(
            "product_id", *PRODUCT_ATTRS, F.col("sent_at").alias("last_changed"))
        updates = {c: F.col(f"s_{c}") for c in [*PRODUCT_ATTRS, "last_changed"]}
        return merge_upsert(dim, b, ["product_id"], updates, small=small.get(batch_no, False))

    return apply_in_order(ws, name, batch_micros(src.product_updates()), step, check=False)
