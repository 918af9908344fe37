"""MERGE without a transaction log: the next state of a table as a DataFrame.

``merge_upsert`` streams the target through one left join with the source
(the change batch).  The batch is normally a small fraction of the target,
so it is broadcast when its measured size allows; the target is then read
once and never shuffled.  Inserts come from the batch rows whose key found
no target row, computed by semi-joining the target's keys to the (small)
batch first and anti-joining against that small result.

Expressions passed in ``updates`` and ``when`` see the target's columns by
their own names and the source's columns as ``s_<name>``.  ``small`` says
whether the source may be broadcast (``None``: measure it first).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.operators.quality import hint_small

_HIT = "_s_hit"


def _prefixed(source: DataFrame, on: Sequence[str], unique: bool = False) -> DataFrame:
    """Source columns as ``s_<name>`` beside the keys, with a match flag.

    Two source rows for one key would double the target's row, so they are an
    error.  Rows with a NULL in the key match nothing and may repeat.  A source
    that is ``unique`` by its making is not checked, which saves a shuffle.
    """
    columns = [*on, *[F.col(c).alias(f"s_{c}") for c in source.columns]]
    if unique:
        return source.select(*columns, F.lit(True).alias(_HIT))
    same_key = F.count(F.lit(1)).over(Window.partitionBy(*on))
    complete = F.lit(True)
    for c in on:
        complete = complete & F.col(c).isNotNull()
    repeated = F.raise_error(F.lit(f"the merge source has several rows for one key ({', '.join(on)})")).cast("boolean")
    return source.select(
        *columns,
        F.when(complete & (same_key > 1), repeated).otherwise(F.lit(True)).alias(_HIT),
    )


def matched_keys(target: DataFrame, source: DataFrame, on: Sequence[str], small: bool | None = None) -> DataFrame:
    """Keys present in both, found without shuffling the target when the batch is small."""
    keys = hint_small(source.select(*on).distinct(), small)
    return target.select(*on).join(keys, list(on), "left_semi")


def merge_insert(target: DataFrame, source: DataFrame, on: Sequence[str],
                 values: Mapping[str, Column] | None = None, small: bool | None = None) -> DataFrame:
    """Target rows unchanged plus source rows whose key is absent from the target.

    Inserted rows take ``values`` (default: the source's same-named
    columns); target columns not given are NULL.
    """
    inserts = insert_rows(target, source, on, values, small)
    return target.unionByName(inserts)


def insert_rows(target: DataFrame, source: DataFrame, on: Sequence[str],
                values: Mapping[str, Column] | None = None, small: bool | None = None) -> DataFrame:
    """The source rows a merge inserts, shaped like the target."""
    found = matched_keys(target, source, on, small)
    new = source.join(found, list(on), "left_anti")
    values = dict(values or {})
    cols = []
    for f in target.schema.fields:
        if f.name in values:
            cols.append(values[f.name].cast(f.dataType).alias(f.name))
        elif f.name in new.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return new.select(*cols)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    updates: Mapping[str, Column],
    when: Column | None = None,
    values: Mapping[str, Column] | None = None,
    small: bool | None = None,
    unique: bool = False,
) -> DataFrame:
    """Update matched rows that pass ``when`` with ``updates``; insert the rest.

    All update expressions see the old values of both sides.  Several
    source rows for one key are an error.
    """
    joined = target.join(hint_small(_prefixed(source, on, unique), small), list(on), "left")
    hit = F.coalesce(F.col(_HIT), F.lit(False))
    guard = hit if when is None else hit & F.coalesce(when, F.lit(False))
    cols = []
    for f in target.schema.fields:
        if f.name in updates:
            cols.append(F.when(guard, updates[f.name].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    updated = joined.select(*cols)
    return updated.unionByName(insert_rows(target, source, on, values, small))


def explode_merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    rows_for: Callable[[Column], Column],
    small: bool | None = None,
    unique: bool = False,
) -> DataFrame:
    """Merge where one matched target row may become several rows.

    ``rows_for(hit)`` returns an ``array<struct>`` shaped like the target for
    every joined row (``hit`` is true where a source row matched); the
    result explodes it.  One pass over the target produces both the updated
    and the newly opened rows.
    """
    joined = target.join(hint_small(_prefixed(source, on, unique), small), list(on), "left")
    hit = F.coalesce(F.col(_HIT), F.lit(False))
    return joined.select(F.explode(rows_for(hit)).alias("_r")).select("_r.*")
