"""Differences of two snapshots, found from summed row hashes before any row is compared.

The keys are divided into many small ranges of their hash.  Each side's row
hashes are added up by range, one with a minus sign, in a single aggregation
that ships one row for each range.  Ranges that add up to zero hold the same
rows on both sides; only rows of the others are shuffled and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.operators.quality import broadcast_if_small

#: Rows of a range, on average: with one row in a thousand changed, about one range in thirty differs.
RANGE_ROWS = 32
_HALF = (1 << 32) - 1


def key_range(key: str, ranges: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ranges))


def differing_ranges(old: DataFrame, new: DataFrame, key: str, fingerprint: str, ranges: int) -> DataFrame:
    """The numbers (``_range``) of those key ranges in which the two sides do not hold the same rows.

    Counts and both halves of 64-bit hashes are summed, so that no sum can
    overflow and unequal ranges pass for equal ones with probability 2**-64.
    """
    def signed(side: DataFrame, sign: int) -> DataFrame:
        h = F.xxhash64(key, fingerprint)
        return side.select(key_range(key, ranges).alias("_range"), F.lit(sign).cast("long").alias("n"),
                           (F.shiftrightunsigned(h, 32) * sign).alias("high"), (h.bitwiseAND(F.lit(_HALF)) * sign).alias("low"))

    sums = signed(old, -1).unionByName(signed(new, 1)).groupBy("_range").agg(*[F.sum(c).alias(c) for c in ("n", "high", "low")])
    return sums.filter("n <> 0 OR high <> 0 OR low <> 0").select("_range")


def snapshot_changes(old: DataFrame, new: DataFrame, key: str, fingerprint: str = "row_hash",
                     ranges: int | None = None) -> DataFrame:
    """Rows of ``new`` whose key is 'new' or 'changed', and keys that are 'missing' from it, by ``change_kind``.

    Both sides hold one row for each key and none without one.  A missing key
    has NULL in the other columns; unchanged keys are left out.
    """
    ranges = ranges or max(1, old.count() // RANGE_ROWS)
    differ = broadcast_if_small(differing_ranges(old, new, key, fingerprint, ranges))
    in_doubt = lambda side: side.withColumn("_range", key_range(key, ranges)).join(differ, "_range", "left_semi").drop("_range")
    before = in_doubt(old.select(key, F.col(fingerprint).alias("_before"), F.lit(True).alias("_known")))
    after = in_doubt(new).withColumn("_sent", F.lit(True))
    kind = (F.when(F.col("_sent").isNull(), "missing").when(F.col("_known").isNull(), "new")
            .when(~F.col("_before").eqNullSafe(F.col(fingerprint)), "changed"))
    both = after.join(before, key, "full").withColumn("change_kind", kind)
    return both.filter(F.col("change_kind").isNotNull()).select(*new.columns, "change_kind")
