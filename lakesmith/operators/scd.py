"""Slowly changing dimensions of types 0, 1, 2 and 3.

Every operator returns the next state of the dimension as a DataFrame and
never deletes a row.  Batches must hold one row per non-NULL key; use
:func:`prepare_batch` to reduce a raw change batch (latest ``sent_at`` wins,
ties to the greatest attribute values, NULL lowest).

Two ways to build a type 2 history from many batches are offered:

* :func:`scd2` applies one batch to a stored history.  It is what a monthly
  load runs; a driver loop applies batches strictly in order.
* :func:`scd2_replay` rebuilds the whole history from the first state and
  every batch in one pass.  Because the current version always carries the
  fingerprint of the key's latest input row, a new version opens exactly
  where a key's fingerprint differs from that of its previous input row.  A
  ``lag`` over each key's rows (at most one per batch) finds those points,
  and ``lead`` closes each version at the next one's start.  The result is
  identical to applying the batches one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.functions.keys import row_hash
from lakesmith.operators.frequent import FrequentKeys, join_sliced
from lakesmith.operators.merge import explode_merge, insert_rows, merge_insert, merge_upsert
from lakesmith.operators.quality import drop_null_keys, hint_small, pick_one

IS_CURRENT = "is_current"
START = "start_date"
END = "end_date"


def prepare_batch(
    updates: DataFrame,
    key: str,
    attrs: Sequence[str],
    batch_no: int | None = None,
    batch_col: str = "batch_no",
    time_col: str = "sent_at",
    hash_col: str | None = "row_hash",
) -> DataFrame:
    """One row per non-NULL key: latest ``time_col``, ties to greatest attributes."""
    b = updates if batch_no is None else updates.filter(F.col(batch_col) == batch_no)
    b = drop_null_keys(b.select(key, *attrs, time_col), [key])
    b = pick_one(b, [key], [(time_col, "desc"), *[(a, "desc") for a in attrs]])
    return b.withColumn(hash_col, row_hash(*attrs)) if hash_col else b


def batch_load_ts(updates: DataFrame, batch_no: int, batch_col: str = "batch_no",
                  time_col: str = "sent_at") -> Column:
    """The batch's load time (its greatest ``time_col``) as a literal column.

    Carried as epoch microseconds so that it does not depend on the time
    zone of the Python process.
    """
    micros = (
        updates.filter(F.col(batch_col) == batch_no)
        .agg(F.unix_micros(F.max(time_col)).alias("m"))
        .first()["m"]
    )
    if micros is None:
        raise ValueError(f"batch {batch_no} is empty")
    return F.timestamp_micros(F.lit(micros))


def batch_load_times(updates: DataFrame, batch_col: str = "batch_no",
                     time_col: str = "sent_at") -> DataFrame:
    """(batch, load time) for every batch: its greatest ``time_col``."""
    return updates.groupBy(batch_col).agg(F.max(time_col).alias("load_ts"))


# --------------------------------------------------------------------- compare


def classify_changes(target: DataFrame, batch: DataFrame, key: str, hash_col: str = "row_hash",
                     small: bool | None = None) -> DataFrame:
    """Each batch row as 'new', 'changed' or 'unchanged' against the target's fingerprint."""
    known = target.select(key, F.col(hash_col).alias("old_" + hash_col), F.lit(True).alias("_known")).join(
        hint_small(batch.select(key), small), key, "left_semi"
    )
    joined = batch.join(known, key, "left")
    kind = (
        F.when(F.col("_known").isNull(), F.lit("new"))
        .when(~F.col("old_" + hash_col).eqNullSafe(F.col(hash_col)), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.withColumn("change_kind", kind).drop("_known")


def join_current(batch: DataFrame, history: DataFrame, key: str, prefix: str = "current_",
                 columns: Sequence[str] = (), small: bool | None = None) -> DataFrame:
    """Pair each batch row with its key's current version (inner join)."""
    cur = history.filter(F.col(IS_CURRENT)).join(
        hint_small(batch.select(key), small), key, "left_semi"
    )
    cur = cur.select(key, *[F.col(c).alias(prefix + alias) for c, alias in columns])
    return batch.join(cur, key, "inner")


# ------------------------------------------------------------------ types 0-3


def scd0(target: DataFrame, batch: DataFrame, key: str, small: bool | None = None) -> DataFrame:
    """Type 0: insert unseen keys; changes to known keys are ignored."""
    return merge_insert(target, batch, [key], small=small)


def scd1(target: DataFrame, batch: DataFrame, key: str, attrs: Sequence[str],
         hash_col: str = "row_hash", small: bool | None = None) -> DataFrame:
    """Type 1: overwrite attributes and fingerprint where the fingerprint differs."""
    updates = {a: F.col(f"s_{a}") for a in attrs}
    updates[hash_col] = F.col(f"s_{hash_col}")
    return merge_upsert(target, batch, [key], updates, when=~F.col(f"s_{hash_col}").eqNullSafe(F.col(hash_col)), small=small)


def scd1_always(target: DataFrame, batch: DataFrame, key: str, attrs: Sequence[str],
                hash_col: str = "row_hash", small: bool | None = None) -> DataFrame:
    """Unguarded type 1: every matched key takes the batch values."""
    updates = {a: F.col(f"s_{a}") for a in attrs}
    updates[hash_col] = row_hash(*[F.col(f"s_{a}") for a in attrs])
    return merge_upsert(target, batch, [key], updates, small=small)


def scd3(target: DataFrame, batch: DataFrame, key: str, attrs: Sequence[str], tracked: str,
         previous_col: str | None = None, hash_col: str = "row_hash", small: bool | None = None) -> DataFrame:
    """Type 3 on a fingerprint change: shift ``tracked`` to ``previous_<tracked>``
    only when it changed itself; the other attributes are overwritten."""
    previous_col = previous_col or f"previous_{tracked}"
    moved = ~F.col(tracked).eqNullSafe(F.col(f"s_{tracked}"))
    updates = {a: F.col(f"s_{a}") for a in attrs}
    updates[hash_col] = F.col(f"s_{hash_col}")
    updates[previous_col] = F.when(moved, F.col(tracked)).otherwise(F.col(previous_col))
    return merge_upsert(target, batch, [key], updates, when=~F.col(f"s_{hash_col}").eqNullSafe(F.col(hash_col)),
                        values={previous_col: F.lit(None)}, small=small)


def scd3_by_value(target: DataFrame, batch: DataFrame, key: str, tracked: str,
                  others: Sequence[str] = (), current_col: str | None = None,
                  previous_col: str | None = None, small: bool | None = None) -> DataFrame:
    """Type 3 driven by the tracked value itself (NULL equals only NULL).

    ``others`` are overwritten on every match; no fingerprint is used.
    """
    current_col = current_col or f"current_{tracked}"
    previous_col = previous_col or f"previous_{tracked}"
    moved = ~F.col(current_col).eqNullSafe(F.col(f"s_{tracked}"))
    updates = {a: F.col(f"s_{a}") for a in others}
    updates[current_col] = F.when(moved, F.col(f"s_{tracked}")).otherwise(F.col(current_col))
    updates[previous_col] = F.when(moved, F.col(current_col)).otherwise(F.col(previous_col))
    return merge_upsert(target, batch, [key], updates,
                        values={current_col: F.col(tracked), previous_col: F.lit(None)}, small=small)


# --------------------------------------------------------------------- type 2


def scd2_init(dim: DataFrame, load_ts: Column) -> DataFrame:
    """Every row becomes the open first version of its key."""
    return dim.withColumns(
        {IS_CURRENT: F.lit(True), START: load_ts.cast("timestamp"), END: F.lit(None).cast("timestamp")}
    )


def _changed(attrs: Sequence[str], hash_col: str | None, by_value: bool) -> Column:
    if by_value:
        same = F.lit(True)
        for a in attrs:
            same = same & F.col(a).eqNullSafe(F.col(f"s_{a}"))
        return ~same
    return ~F.col(f"s_{hash_col}").eqNullSafe(F.col(hash_col))


def scd2(history: DataFrame, batch: DataFrame, key: str, attrs: Sequence[str], load_ts: Column,
         hash_col: str | None = "row_hash", by_value: bool = False, small: bool | None = None) -> DataFrame:
    """Type 2: close each changed current version at ``load_ts`` and open a new one.

    New keys get one open version.  Closed versions pass through untouched,
    unchanged keys keep their row, and replaying a batch changes nothing.
    A change is a different fingerprint, or with ``by_value`` any attribute
    that differs (NULL equals only NULL).
    """
    flag = F.coalesce(F.col(IS_CURRENT), F.lit(False))
    closed = history.filter(~flag)
    step = scd2_step(history.filter(flag), batch, key, attrs, load_ts, hash_col, by_value, small)
    return closed.unionByName(step)


def scd2_step(current: DataFrame, batch: DataFrame, key: str, attrs: Sequence[str], load_ts: Column,
              hash_col: str | None = "row_hash", by_value: bool = False, small: bool | None = None,
              unique: bool = False) -> DataFrame:
    """The current versions after a batch, plus the versions the batch closed.

    ``current`` holds only open versions.  The result's closed rows
    (``is_current`` false) are exactly the versions closed at ``load_ts``;
    its open rows are the next current versions.  A store that keeps closed
    versions apart appends the first and replaces its current versions with
    the second, so closed history is never rewritten.
    """
    fields = current.schema.fields
    carried = set(attrs) | ({hash_col} if hash_col else set())

    def version(is_new: bool) -> Column:
        cols = []
        for f in fields:
            if f.name == IS_CURRENT:
                c = F.lit(is_new)
            elif f.name == START:
                c = load_ts if is_new else F.col(START)
            elif f.name == END:
                c = F.lit(None) if is_new else load_ts
            elif is_new and f.name in carried:
                c = F.col(f"s_{f.name}")
            else:
                c = F.col(f.name)
            cols.append(c.cast(f.dataType).alias(f.name))
        return F.struct(*cols)

    unchanged = F.struct(*[F.col(f.name) for f in fields])
    change = _changed(attrs, hash_col, by_value)

    def rows_for(hit: Column) -> Column:
        return F.when(hit & change, F.array(version(False), version(True))).otherwise(F.array(unchanged))

    updated = explode_merge(current, batch, [key], rows_for, small, unique)
    opened = insert_rows(
        current, batch, [key],
        values={IS_CURRENT: F.lit(True), START: load_ts, END: F.lit(None)}, small=small,
    )
    return updated.unionByName(opened)


def scd2_stage(history: DataFrame, batch: DataFrame, key: str, attrs: Sequence[str], load_ts: Column,
               hash_col: str = "row_hash", merge_key: str = "merge_key", small: bool | None = None) -> DataFrame:
    """The type 2 change set of a batch, in the shape of a keyed MERGE source.

    A changed key gives two rows: ``merge_key = key`` (closes the current
    version) and ``merge_key`` NULL (opens the new one).  A new key gives one
    row with ``merge_key = key``.  Unchanged keys give none.  Every row
    carries the batch values as an open version starting at ``load_ts``.
    """
    current = history.filter(F.col(IS_CURRENT)).select(key, F.col(hash_col).alias("_cur_hash"), F.lit(True).alias("_known"))
    current = current.join(hint_small(batch.select(key), small), key, "left_semi")
    j = batch.join(current, key, "left")
    key_type = batch.schema[key].dataType
    keys = (
        F.when(F.col("_known").isNull(), F.array(F.col(key)))
        .when(~F.col("_cur_hash").eqNullSafe(F.col(hash_col)), F.array(F.col(key), F.lit(None).cast(key_type)))
        .otherwise(F.array().cast(f"array<{key_type.simpleString()}>"))
    )
    return j.select(
        F.explode(keys).alias(merge_key),
        key, *attrs, hash_col,
        F.lit(True).alias(IS_CURRENT),
        load_ts.cast("timestamp").alias(START),
        F.lit(None).cast("timestamp").alias(END),
    )


def change_points(seq: DataFrame, keys: Sequence[str], order: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Rows whose ``compare`` values differ (NULL-safe) from the key's previous row.

    The first row of every key is always a change point.  Windows are per
    key and each key holds at most one row per batch, so no task has to
    hold more than a key's short sequence at a time.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    return seq.withColumn("_change", first | ~same).filter("_change").drop("_change")


def scd2_replay(initial: DataFrame, changes: DataFrame, key: str, attrs: Sequence[str],
                order_col: str, ts_col: str, hash_col: str | None = "row_hash",
                by_value: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Whole type 2 history from first states and ordered batches, in one pass.

    ``initial`` and ``changes`` hold one row per key and batch with the key,
    attributes (and fingerprint), ``ts_col`` (the version start if the row
    opens one) and ``order_col`` (0 for the initial state, then the batch
    number).  Equals applying :func:`scd2` batch by batch from
    :func:`scd2_init` of ``initial``.
    """
    seq = initial.unionByName(changes)
    compare = list(attrs) if by_value or not hash_col else [hash_col]
    points = change_points(seq, [key], [order_col], compare)
    w = Window.partitionBy(key).orderBy(order_col)
    out = points.withColumn(END, F.lead(ts_col).over(w)).withColumn(START, F.col(ts_col))
    out = out.withColumn(IS_CURRENT, F.col(END).isNull())
    cols = columns or [key, *attrs, *([hash_col] if hash_col else []), IS_CURRENT, START, END]
    return out.select(*cols)


def last_state(initial: DataFrame, changes: DataFrame, key: str, order_col: str) -> DataFrame:
    """Unguarded upsert of ordered batches: each key's latest row wins."""
    return pick_one(initial.unionByName(changes), [key], [(order_col, "desc")])


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The versions valid at ``instant``: ``start <= instant < end`` (open end)."""
    return history.filter(
        (F.col(START) <= instant) & (F.col(END).isNull() | (instant < F.col(END)))
    )


def interval_audit(history: DataFrame, key: str) -> DataFrame:
    """Broken validity intervals of a type 2 history, one row per (key, problem).

    ``many_current`` / ``no_current``: not exactly one current row;
    ``overlap``: versions that share an instant, as [start, end) with an open
    end lasting for ever; ``gap``: versions where an end differs from the next
    start; ``open_closed``: an open row that is not current, or a current row
    that is closed.  ``rows`` counts the key's rows involved.
    """
    in_order = Window.partitionBy(key).orderBy(START, F.col(END).asc_nulls_last())
    # A version of no length shares no instant with any other.
    lasting = F.col(END).isNull() | (F.col(START) < F.col(END))
    among = Window.partitionBy(key, lasting).orderBy(START, F.col(END).asc_nulls_last())
    before = among.rowsBetween(Window.unboundedPreceding, -1)
    current = F.coalesce(F.col(IS_CURRENT), F.lit(False))
    covered = F.max(F.col(END).isNull()).over(before) | (F.max(END).over(before) > F.col(START))
    covers = F.lead(START).over(among).isNotNull() & (F.col(END).isNull() | (F.lead(START).over(among) < F.col(END)))
    parted = (F.lag(END).over(in_order) != F.col(START)), (F.col(END) != F.lead(START).over(in_order))
    flag = lambda *any_of: F.greatest(*(F.coalesce(c, F.lit(False)) for c in any_of))
    marked = history.select(
        key, current.alias("_cur"), flag(lasting & covered, lasting & covers).alias("_overlap"), flag(*parted).alias("_gap"),
        (F.col(END).isNull() != current).alias("_oc"))
    per_key = marked.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_cur").alias("cur"), F.count_if("_overlap").alias("ov"),
        F.count_if("_gap").alias("gp"), F.count_if("_oc").alias("oc"))
    problems = F.array(
        F.when(F.col("cur") > 1, F.struct(F.lit("many_current").alias("problem"), F.col("cur").alias("rows"))),
        F.when(F.col("cur") == 0, F.struct(F.lit("no_current").alias("problem"), F.col("n").alias("rows"))),
        F.when(F.col("ov") > 0, F.struct(F.lit("overlap").alias("problem"), F.col("ov").alias("rows"))),
        F.when(F.col("gp") > 0, F.struct(F.lit("gap").alias("problem"), F.col("gp").alias("rows"))),
        F.when(F.col("oc") > 0, F.struct(F.lit("open_closed").alias("problem"), F.col("oc").alias("rows"))),
    )
    return (
        per_key.select(key, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
        .select(key, "p.problem", F.col("p.rows").cast("bigint").alias("rows"))
    )


def join_as_of(fact: DataFrame, history: DataFrame, key: str, ts: str,
               columns: Sequence[tuple[str, str]], frequent: FrequentKeys | None = None, by: str | None = None) -> DataFrame:
    """Left join each fact row to its key's version valid at ``fact[ts]``.

    An equi-join on the key with the validity interval as a join condition,
    so Spark plans a sort-merge (or broadcast) join, never a cartesian one.
    Versions of a key do not overlap, so the fact's grain is kept; rows
    without a valid version get NULLs.  Rows of ``frequent`` keys, as found by
    ``frequent_keys``, are spread over several tasks by their value of ``by``.
    """
    h = history.select(
        key,
        F.col(START).alias("_h_start"),
        F.col(END).alias("_h_end"),
        *[F.col(c).alias(alias) for c, alias in columns],
    )
    valid = (F.col("_h_start") <= F.col(ts)) & (F.col("_h_end").isNull() | (F.col(ts) < F.col("_h_end")))
    return join_sliced(fact, h, frequent or FrequentKeys(key), by or ts, "left", valid).drop("_h_start", "_h_end")


__all__ = [
    "as_of",
    "batch_load_times",
    "batch_load_ts",
    "change_points",
    "classify_changes",
    "interval_audit",
    "join_as_of",
    "join_current",
    "last_state",
    "prepare_batch",
    "scd0",
    "scd1",
    "scd1_always",
    "scd2",
    "scd2_init",
    "scd2_replay",
    "scd2_stage",
    "scd2_step",
    "scd3",
    "scd3_by_value",
]
