"""Samples of a stated size that are the same on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASHES = 1 << 62


def first_by_hash(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The ``rows`` rows whose ``key`` hashes lowest (all, if there are fewer), with that hash as ``_order``.

    Of equal hashes any may stay.  The table is counted first, and a bound on
    the hash lets about twice as many rows through as are wanted.  So the task
    that takes the lowest of them gets no more of a larger table.
    """
    hashed = df.withColumn("_order", F.pmod(F.xxhash64(key), F.lit(_HASHES)))
    share = (2 * rows + 1000) / max(1, df.count())
    if share < 1:
        hashed = hashed.filter(F.col("_order") < F.lit(int(_HASHES * share)))
    last = hashed.select("_order").orderBy("_order").limit(rows).agg(F.max("_order")).first()[0]
    return hashed.filter(F.col("_order") <= F.lit(last)).limit(rows)
