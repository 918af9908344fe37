"""Joins in which a few keys hold a large share of the rows.

An equi-join sends all rows of a key to one task, and a best-selling product or
a large reseller may have a tenth of all order lines.  The rows of such keys are
cut into slices, and the one row that they look up is handed to every slice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a key that one slice takes, and the most keys that are cut.
SLICE_ROWS, MOST_KEYS = 100_000, 1000
#: Slices over which rows without a key are spread; they find nothing.
NULL_SLICES = 1000


@dataclass(frozen=True)
class FrequentKeys:
    """Keys whose rows are cut into ``slices``; what a join returns does not depend on them."""

    key: str
    values: tuple = ()
    slices: int = 1

    def _choice(self, frequent: str, other: str) -> str:
        if not self.values:
            return other
        quoted = lambda v: "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" if isinstance(v, str) else str(v)
        return f"CASE WHEN {self.key} IN ({', '.join(map(quoted, self.values))}) THEN {frequent} ELSE {other} END"

    def slice_sql(self, by: str) -> str:
        """The slice of a row, told by its value of ``by``."""
        return self._choice(f"CAST(pmod(xxhash64({by}), {self.slices}) AS INT)", "0")

    def every_slice_sql(self) -> str:
        """All slices of a key, as an array."""
        return self._choice(f"sequence(0, {self.slices - 1})", "array(0)")


def frequent_keys(rows: DataFrame, key: str, count: Column | None = None, slice_rows: int = SLICE_ROWS) -> FrequentKeys:
    """The keys that have more than ``slice_rows`` rows, counted in one pass over ``rows``.

    ``count`` is the number of rows that each of ``rows`` stands for (default 1).
    A cheaper table with about the same keys will do, such as raw rows before cleaning.
    """
    per_key = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum(F.lit(1) if count is None else count).alias("_n"))
    found = per_key.filter(F.col("_n") > slice_rows).orderBy(F.desc("_n")).limit(MOST_KEYS).collect()
    return FrequentKeys(key, tuple(r[0] for r in found), -(-found[0]["_n"] // slice_rows)) if found else FrequentKeys(key)


def join_sliced(rows: DataFrame, lookup: DataFrame, frequent: FrequentKeys, by: str,
                how: str = "inner", on: Column | None = None) -> DataFrame:
    """``rows`` joined to ``lookup`` on their key, and ``on`` if given, with the rows of frequent keys in slices.

    Rows go to the slices of their key by the value of ``by``.
    """
    key, keys = frequent.key, [frequent.key]
    if frequent.values:
        keys.append("_slice")
        own = F.expr(frequent.slice_sql(by))
        rows = rows.withColumn("_slice", F.when(F.col(key).isNull(), F.pmod(F.xxhash64(by), F.lit(NULL_SLICES)).cast("int")).otherwise(own))
        lookup = lookup.withColumn("_slice", F.explode(F.expr(frequent.every_slice_sql())))
    if on is None:
        return rows.join(lookup, keys, how).drop("_slice")
    theirs = lookup.withColumnsRenamed({k: f"_their_{k}" for k in keys})
    for k in keys:
        on = on & (F.col(k) == F.col(f"_their_{k}"))
    return rows.join(theirs, on, how).drop("_slice", *[f"_their_{k}" for k in keys])
