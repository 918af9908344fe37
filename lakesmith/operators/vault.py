"""Data Vault: hubs, links and satellites with insert-only history.

Hash keys let every table load independently, without lookups: a hub row,
its satellites and the links that reference it can all be computed from
the raw source alone.  Loads are insert-only: an existing hub or link row
keeps its load time forever, and a satellite gains a row only when the
key's state changed.

Business keys are hashed as text; a floating-point key is rejected because
its text (``101.0``) would never match the integer key's hash (``101``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.keys import hash_diff as hash_diff_expr
from lakesmith.functions.keys import hash_key, link_hash_key, normalise_key
from lakesmith.operators.quality import hint_small, is_small, pick_one

LOAD_TS = "load_datetime"
SOURCE = "record_source"
HASH_DIFF = "hash_diff"


def check_key_types(df: DataFrame, keys: Sequence[str]) -> None:
    for k in keys:
        dtype = df.schema[k].dataType
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            raise TypeError(f"business key {k!r} is {dtype.simpleString()}; cast it to an exact type first")


def with_audit(df: DataFrame, source: str, load_ts: Column) -> DataFrame:
    """Add ``load_datetime`` and ``record_source``."""
    return df.withColumns({LOAD_TS: load_ts.cast("timestamp"), SOURCE: F.lit(source)})


def hub(df: DataFrame, key: str, hash_col: str, source: str, load_ts: Column) -> DataFrame:
    """One row per hash key; the business key kept is the smallest raw value reaching it.

    NULL keys are skipped.  Values differing only in case or outer spaces
    share one hash key and so one hub row.
    """
    check_key_types(df, [key])
    rows = (
        df.filter(F.col(key).isNotNull())
        .select(hash_key(key).alias(hash_col), F.col(key))
        .groupBy(hash_col)
        .agg(F.min(key).alias(key))
    )
    return with_audit(rows, source, load_ts).select(hash_col, key, LOAD_TS, SOURCE)


def _short(rows: DataFrame, hash_col: str) -> DataFrame:
    """The hash keys of ``rows`` as 8-byte numbers, to be handed to every task.

    Two keys may share a number, so they only choose the stored rows that are then compared by the whole key.
    """
    return rows.select(F.xxhash64(hash_col).alias("_short"))


def new_hub_rows(existing: DataFrame, candidates: DataFrame, hash_col: str, small: bool | None = None) -> DataFrame:
    """Candidate hub rows whose hash key is not stored yet (insert-only).

    A small batch is taken to the stored keys.  Otherwise these are shuffled
    once, as the bytes that their hexadecimal text stands for.
    """
    if is_small(candidates.select(hash_col)) if small is None else small:
        found = existing.select(hash_col).join(F.broadcast(_short(candidates, hash_col).distinct()), F.xxhash64(hash_col) == F.col("_short"), "left_semi")
        return candidates.join(found, hash_col, "left_anti")
    stored = existing.select(F.unhex(hash_col).alias("_stored"))
    return candidates.join(stored, F.unhex(candidates[hash_col]) == stored["_stored"], "left_anti")


def satellite(df: DataFrame, key: str, hash_col: str, attrs: Sequence[str], source: str,
              load_ts: Column, order: Sequence | None = None) -> DataFrame:
    """Descriptive attributes under the hub hash key, one row per hash key.

    ``order`` picks the row when several raw rows reach one hash key
    (default: greatest attribute values, NULL lowest).
    """
    check_key_types(df, [key])
    rows = df.filter(F.col(key).isNotNull()).withColumn(hash_col, hash_key(key))
    keep = [c for c in dict.fromkeys([hash_col, *attrs, *[o[0] if isinstance(o, tuple) else o for o in (order or [])]])]
    rows = pick_one(rows.select(*keep), [hash_col], order or [(a, "desc") for a in attrs])
    return with_audit(rows, source, load_ts).select(hash_col, *attrs, LOAD_TS, SOURCE)


def link_lines(orders: DataFrame, items_col: str = "items") -> DataFrame:
    """Every order line of every raw order (NULL or empty items give none)."""
    return orders.select("*", F.explode(items_col).alias("_item")).select(
        *[c for c in orders.columns if c != items_col],
        F.col("_item.product_id").alias("product_id"),
        F.col("_item.quantity").alias("quantity"),
    )


def with_link_keys(lines: DataFrame, keys: Sequence[str], link_col: str,
                   hub_keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Add the link hash over ``keys`` (never NULL) and the hub hash of each
    ``(business key, hash column)`` pair (NULL for a NULL key)."""
    check_key_types(lines, keys)
    return lines.withColumns(
        {link_col: link_hash_key(*keys), **{h: hash_key(k) for k, h in hub_keys}}
    )


def link(lines: DataFrame, keys: Sequence[str], link_col: str, hub_keys: Sequence[tuple[str, str]],
         carried: Sequence[str], source: str, load_ts: Column) -> DataFrame:
    """One row per distinct link hash, with hub hashes and the ``carried`` keys, texts normalised.

    Lines are grouped by their plain keys, so only one line of each group is
    hashed.  A text key that is NULL in one line and blank in another counts
    as NULL.  Several text keys must not contain the separator of the hash.
    Lines that agree in all keys but the texts, such as those of one order, stay
    side by side, where the hashes they share take little room in a file.
    """
    check_key_types(lines, keys)
    texts = [k for k in keys if isinstance(lines.schema[k].dataType, T.StringType)]
    rows = lines.select(*_plain_keys(lines, keys), *[F.col(k).isNull().alias(f"_no_{k}") for k in texts])
    together = [k for k in keys if k not in texts]
    rows = rows.repartition(*together) if together else rows
    rows = rows.groupBy(*keys).agg(F.count(F.lit(1)), *[F.bool_or(f"_no_{k}").alias(f"_no_{k}") for k in texts])
    rows = rows.withColumns({k: F.when(~F.col(f"_no_{k}"), F.col(k)) for k in texts})
    rows = with_link_keys(rows, keys, link_col, hub_keys)
    return with_audit(rows, source, load_ts).select(link_col, *carried, *[h for _, h in hub_keys], LOAD_TS, SOURCE)


def _plain_keys(lines: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Keys that are equal exactly where their link hashes are: texts normalised, with NULL as blank."""
    text = lambda k: isinstance(lines.schema[k].dataType, T.StringType)
    return [F.coalesce(normalise_key(k), F.lit("")).alias(k) if text(k) else F.col(k) for k in keys]


def link_satellite(lines: DataFrame, link_col: str, attrs: Sequence[str], source: str,
                   load_ts: Column, keys: Sequence[str] = (), carried: Sequence[str] = ()) -> DataFrame:
    """Attributes under the link hash; identical rows collapse, differing ones stay.

    With the link's ``keys``, lines need no hash yet: they collapse by these
    short keys, and only what is left is hashed; ``carried`` names those to
    keep, texts normalised and blank for NULL.
    """
    if keys:
        check_key_types(lines, keys)
        rows = with_link_keys(lines.select(*_plain_keys(lines, keys), *attrs).distinct(), keys, link_col, [])
    else:
        rows = lines.select(link_col, *attrs).distinct()
    return with_audit(rows, source, load_ts).select(link_col, *carried, *attrs, LOAD_TS, SOURCE)


def fill_hash_diff(sat: DataFrame, attrs: Sequence[str], skip_nulls: bool = False) -> DataFrame:
    """Fill NULL ``hash_diff`` values from the attributes; others stay."""
    return sat.withColumn(
        HASH_DIFF, F.coalesce(F.col(HASH_DIFF), hash_diff_expr(*attrs, skip_nulls=skip_nulls))
    )


def latest_rows(sat: DataFrame, hash_col: str) -> DataFrame:
    """Each key's active row: greatest load time, ties to the greatest hash_diff."""
    return pick_one(sat, [hash_col], [(LOAD_TS, "desc"), (HASH_DIFF, "desc")])


def satellite_changes(sat: DataFrame, batch: DataFrame, hash_col: str, compare: str = "latest",
                      small: bool | None = None) -> DataFrame:
    """Batch rows a satellite must append (the batch has one row per key).

    ``compare="latest"`` appends when the key has no row or its latest row
    has another ``hash_diff``, so a return to an earlier state (A, B, A) is
    recorded.  ``compare="any"`` skips a row whose ``hash_diff`` occurred for
    the key at any time before.  Only satellite rows of the batch's keys are
    read past the semi join, so the satellite itself is never shuffled when
    the batch is small.
    """
    relevant = sat.select(hash_col, LOAD_TS, HASH_DIFF).join(
        hint_small(_short(batch, hash_col), small), F.xxhash64(hash_col) == F.col("_short"), "left_semi"
    )
    if compare == "latest":
        seen = latest_rows(relevant, hash_col).select(hash_col, HASH_DIFF)
    elif compare == "any":
        seen = relevant.select(hash_col, HASH_DIFF).distinct()
    else:
        raise ValueError("compare must be 'latest' or 'any'")
    return batch.join(seen, [hash_col, HASH_DIFF], "left_anti")


def point_in_time(sat: DataFrame, hash_col: str, snapshots: Sequence, attrs: Sequence[str]) -> DataFrame:
    """For each key and snapshot instant, the satellite row in force then.

    Each satellite row covers the snapshots from its load time up to the
    next row's load time; the covered snapshots are generated per row from
    the (short, fixed) snapshot list, so no key is ever joined to all
    snapshots and no cartesian product is formed.
    """
    snap = F.array(*[F.lit(s).cast("timestamp") for s in snapshots])
    w = Window.partitionBy(hash_col).orderBy(LOAD_TS, HASH_DIFF)
    nxt = F.lead(LOAD_TS).over(w)
    with_next = sat.select(hash_col, LOAD_TS, *attrs, nxt.alias("_next"))
    covered = F.filter(
        snap, lambda s: (F.col(LOAD_TS) <= s) & (F.col("_next").isNull() | (s < F.col("_next")))
    )
    return with_next.select(
        hash_col,
        F.explode(covered).alias("snapshot_ts"),
        F.col(LOAD_TS).alias("sat_load_datetime"),
        *attrs,
    )


def orphan_links(link_rows: DataFrame, link_col: str, carried: str,
                 checks: Sequence[tuple[str, DataFrame, str, bool]]) -> DataFrame:
    """Link rows whose hub hash has no hub row, one row per (link row, side).

    ``checks`` holds ``(side, hub, hash column, null_is_orphan)``.  The hashes
    without a hub row are found among the distinct ones, so the lines of a
    frequent or missing key never meet in one task; few hashes are then taken
    to the links.
    """
    found = []
    for side, hub_df, hash_col, null_is_orphan in checks:
        used = link_rows.select(hash_col).distinct()
        used = used if null_is_orphan else used.filter(F.col(hash_col).isNotNull())
        missing = hint_small(used.join(hub_df.select(hash_col), hash_col, "left_anti"), None).withColumnRenamed(hash_col, "missing_hash_key")
        orphans = link_rows.join(missing, F.col(hash_col).eqNullSafe(F.col("missing_hash_key")))
        found.append(orphans.select(link_col, carried, F.lit(side).alias("side"), "missing_hash_key"))
    return reduce(DataFrame.unionByName, found)
