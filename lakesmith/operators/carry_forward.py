"""As-of joins in one ordered pass, with busy keys cut into time slices.

A join on the key compares each fact with every version of its key.  Here facts
and versions form one sequence by time, and the last version is carried forward
to the facts behind it, so the work grows with the rows and not with their
products.  A key with very many facts would still be one task's work.  Such keys
are cut into slices of time, and a version is handed over to every slice that it
reaches into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesmith.operators.quality import hint_small
from lakesmith.operators.scd import END, START

#: Facts from which on a key is cut into slices, and the slices it is cut into.
BUSY_ROWS = 1_000_000
SLICES = 64


def busy_keys(fact: DataFrame, key: str, ts: str, rows: int = BUSY_ROWS) -> DataFrame:
    """Keys of more than ``rows`` facts with the times of their first and last one.

    At most one key for every ``rows`` facts.  A cheaper table with the same
    keys and times will do for ``fact``, such as the raw rows before cleaning.
    """
    per_key = fact.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.unix_micros(ts)).alias("_first"), F.max(F.unix_micros(ts)).alias("_last"))
    return per_key.filter(F.col("_n") > rows).drop("_n")


def join_as_of(fact: DataFrame, history: DataFrame, key: str, ts: str, columns: Sequence[tuple[str, str]],
               busy: DataFrame | None = None, slices: int = SLICES) -> DataFrame:
    """Each fact with the ``columns`` (name, alias) of its key's version valid at ``fact[ts]``, NULL if there is none.

    A version is valid from its start until before its end; versions of a key
    do not overlap.  Facts without a key or time have no version.  ``busy``
    comes from :func:`busy_keys`; the result does not depend on it.
    """
    version = F.struct(F.col(END).alias("_until"), *[F.col(name).alias(alias) for name, alias in columns])
    dated = F.col(key).isNotNull() & F.col(ts).isNotNull()
    facts = fact.filter(dated).select(F.col(key).alias("_key"), F.unix_micros(ts).alias("_at"), F.struct("*").alias("_fact"))
    versions = history.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.unix_micros(START).alias("_at"), F.unix_micros(END).alias("_end"), version.alias("_version"))
    if busy is None:
        facts, versions = facts.withColumn("_slice", F.lit(0)), versions.withColumn("_slice", F.lit(0))
    else:
        spans = hint_small(busy.withColumnRenamed(key, "_key"), None)

        def slice_at(at: Column) -> Column:
            """The slice of a time; times outside the key's span fall into the first or last slice."""
            width = F.greatest(F.col("_last") - F.col("_first"), F.lit(1))
            return F.least(F.greatest(F.floor((at - F.col("_first")) * slices / width), F.lit(0)), F.lit(slices - 1)).cast("int")

        facts = facts.join(spans, "_key", "left").withColumn("_slice", F.when(F.col("_first").isNull(), 0).otherwise(slice_at(F.col("_at"))))
        first, last = slice_at(F.col("_at")), F.when(F.col("_end").isNull(), slices - 1).otherwise(slice_at(F.col("_end")))
        reached = F.when(F.col("_first").isNull(), F.array(F.lit(0))).otherwise(F.sequence(first, F.greatest(first, last)))
        versions = versions.join(spans, "_key", "left").withColumn("_slice", F.explode(reached))
    rows = facts.select("_key", "_slice", "_at", "_fact").unionByName(
        versions.select("_key", "_slice", "_at", "_version"), allowMissingColumns=True)
    # At one instant versions come before facts, and one of no length before the one that follows it.
    in_time = Window.partitionBy("_key", "_slice").orderBy(
        "_at", F.col("_fact").isNotNull(), F.col("_version._until").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = rows.withColumn("_now", F.last("_version", ignorenulls=True).over(in_time)).filter(F.col("_fact").isNotNull())
    valid = F.col("_now._until").isNull() | (F.col("_at") < F.unix_micros("_now._until"))
    found = carried.select("_fact.*", *[F.when(valid, F.col(f"_now.{alias}")).alias(alias) for _, alias in columns])
    return found.unionByName(fact.filter(~dated), allowMissingColumns=True)
