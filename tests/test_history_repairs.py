"""Full exports and late batches against plain statements of the history they should leave."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lakesmith.functions.keys import row_hash
from lakesmith.operators import scd
from lakesmith.operators.snapshot_diff import differing_ranges, snapshot_changes
from lakesmith.plans.history_repairs import apply_full_export, apply_late_batch
from lakesmith.plans.scd_jobs import HistoryStore, apply_history_in_order, stage_history_batches
from lakesmith.session import Workspace
from tests.test_reruns import bag

ATTRS = ["customer_name", "city"]
DAY = 86_400_000_000


def people(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, customer_name string, city string").withColumn("row_hash", row_hash(*ATTRS))


def at(day: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(days=day)


def versions(history):
    return sorted((r.customer_id, r.start_date, r.end_date, r.is_current, r.city) for r in history.collect())


def test_few_changes_leave_most_ranges_uncompared(spark):
    old = spark.range(40_000).select(F.col("id").alias("k"), F.md5(F.col("id").cast("string")).alias("row_hash"))
    edited = F.when(F.col("k") % 2000 == 1, F.lit("x")).otherwise(F.col("row_hash"))
    new = old.filter("k % 4000 <> 0").withColumn("row_hash", edited).union(spark.createDataFrame([(50_000, "y")], "k bigint, row_hash string"))
    got = {r["k"]: (r["row_hash"], r["change_kind"]) for r in snapshot_changes(old, new, "k").collect()}
    expected = {k: ("x", "changed") for k in range(1, 40_000, 2000)} | {k: (None, "missing") for k in range(0, 40_000, 4000)}
    assert got == expected | {50_000: ("y", "new")}
    assert differing_ranges(old, new, "k", "row_hash", 1250).count() <= 31
    assert snapshot_changes(old, old, "k").isEmpty()
    assert snapshot_changes(old.limit(0), new.limit(3), "k").count() == 3


def test_full_exports_close_missing_customers_and_reopen_returning_ones(spark):
    store = HistoryStore(Workspace(spark, prefix="export"), "history", buckets=3)
    store.create(scd.scd2_init(people(spark, [(1, "a", "X"), (2, "b", None), (3, "c", "Z")]), F.timestamp_micros(F.lit(0))))
    second = people(spark, [(2, "b", ""), (3, "c", "Y"), (4, "d", "W")])  # an empty city has the fingerprint of none
    for _ in range(2):
        got = apply_full_export(store, second, ATTRS, 10 * DAY, 1)
        assert versions(got) == [(1, at(0), at(10), False, "X"), (2, at(0), None, True, None), (3, at(0), at(10), False, "Z"),
                                 (3, at(10), None, True, "Y"), (4, at(10), None, True, "W")]
    got = apply_full_export(store, people(spark, [(1, "a", "X")]), ATTRS, 20 * DAY, 2)
    assert versions(got.filter("customer_id = 1")) == [(1, at(0), at(10), False, "X"), (1, at(20), None, True, "X")]
    assert [r.customer_id for r in got.filter("is_current").collect()] == [1]
    assert apply_full_export(store, people(spark, []), ATTRS, 30 * DAY, 3).filter("is_current").isEmpty()


def test_a_late_batch_leaves_the_history_of_one_in_time(spark):
    r, times = random.Random(4), {n: n * 10 * DAY for n in range(1, 5)}
    first = people(spark, [(k, "n", r.choice("AB")) for k in range(40)])
    sent = [(k, "n", r.choice("AB"), n) for n in times for k in range(50) if r.random() < 0.5]
    sent = spark.createDataFrame(sent, "customer_id bigint, customer_name string, city string, batch_no int").withColumns(
        {"sent_at": F.timestamp_micros(F.col("batch_no") * 10 * DAY), "row_hash": row_hash(*ATTRS)})

    def stored(batches):
        store = HistoryStore(Workspace(spark, prefix="late"), "history")
        store.create(scd.scd2_init(first, F.timestamp_micros(F.lit(0))))
        sizes = stage_history_batches(store, "batches", batches)
        apply_history_in_order(store, {n: us for n, us in times.items() if n in sizes}, "batches", ATTRS, sizes)
        return store

    expected = bag(stored(sent).table())
    store = stored(sent.filter("batch_no <> 2"))
    assert bag(store.table()) != expected
    for _ in range(2):
        assert bag(apply_late_batch(store, "batches", sent.filter("batch_no = 2"), ATTRS, times)) == expected
