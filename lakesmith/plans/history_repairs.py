"""Loads that a stored type 2 history does not get in its usual order: full exports and late batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.operators import scd
from lakesmith.operators.snapshot_diff import snapshot_changes
from lakesmith.plans.scd_jobs import HistoryStore, batch_time_column, check_later, micros_literal
from lakesmith.sources import tables as t


def apply_full_export(store: HistoryStore, export: DataFrame, attrs: Sequence[str], load_micros: int, export_no: int) -> DataFrame:
    """Bring a stored history in line with a complete ``export`` of one row per key with ``row_hash``.

    Changed keys get a new version, unknown ones their first, and the current
    version of every key that the export lacks is closed.  A key that returns
    later gets a new version, and its gap stays.  Applying an export again
    changes nothing.  Exports are numbered from 1, apart from the batches.
    """
    ws, key = store.ws, store.current.key
    found = snapshot_changes(store.current.read(), export.select(key, *attrs, "row_hash"), key)
    changes = t.write_new_table(ws, f"{store.name}_export_changes", found)  # read several times
    buckets = store.current.buckets_of(changes)
    if buckets:
        check_later(ws, store.name, load_micros)
        load_ts, current = micros_literal(load_micros), store.current.read(buckets)
        ended = current.join(changes.filter("change_kind <> 'new'"), key, "left_semi").withColumn(scd.END, load_ts)
        store.add_closed(ended, -export_no)
        opened = changes.filter("change_kind <> 'missing'").drop("change_kind").withColumns(
            {scd.START: load_ts, scd.END: F.lit(None).cast("timestamp")})
        store.current.replace(current.join(changes, key, "left_anti").unionByName(opened), buckets)
    return store.table()


def apply_late_batch(store: HistoryStore, staged: str, late: DataFrame, attrs: Sequence[str], times: dict[int, int]) -> DataFrame:
    """Fit a late batch into a stored history, which then reads as if the batch had come in time.

    ``staged`` is the table of the batches applied so far and ``late`` has its
    columns; ``times`` holds the load time of every batch, the late one
    included.  Only keys that the late batch names are built again, from their
    first state and all their batches; the versions of others stay as they are.
    Applying the batch again changes nothing.  For histories made of batches
    alone: gaps left by full exports would be closed.
    """
    ws, key = store.ws, store.current.key
    number = late.select("batch_no").first()
    if number is None:
        return store.table()
    batches = ws.table(staged)
    if batches.filter(F.col("batch_no") == number[0]).isEmpty():
        late.select(*batches.columns).write.mode("append").partitionBy("batch_no").format("parquet").saveAsTable(ws.qualified(staged))
    batches = ws.table(staged)
    keys = batches.filter(F.col("batch_no") == number[0]).select(key)
    columns = [key, *attrs, "row_hash"]
    first = (store.table().filter(F.col(scd.START) < micros_literal(min(times.values()))).join(keys, key, "left_semi")
             .select(*columns, F.lit(0).alias("_seq"), F.col(scd.START).alias("_ts")).dropDuplicates([key]))
    sent = batches.join(keys, key, "left_semi").select(*columns, F.col("batch_no").alias("_seq"), batch_time_column(times).alias("_ts"))
    versions = scd.scd2_replay(first, sent, key, attrs, "_seq", "_ts", columns=store.columns)
    store.restate(keys, t.write_new_table(ws, f"{store.name}_restated", versions), times)
    return store.table()
