"""Profiling, deduplication and key checks.

Deduplication with a total order (:func:`pick_one`) is ``row_number() = 1``
over the key.  Spark plans it with a partial ``WindowGroupLimit`` before the
shuffle, so a key that holds a large share of the rows is reduced to one row
per input partition before it moves, and no single task ever has to hold a
whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASC = "asc"
DESC = "desc"


def _order_spec(spec) -> tuple[str, str, str]:
    """Normalise ``"col"``, ``("col", "desc")`` or ``("col", "asc", "nulls_last")``."""
    if isinstance(spec, str):
        return spec, ASC, "nulls_first"
    name, direction, *rest = spec
    default_nulls = "nulls_first" if direction == ASC else "nulls_last"
    return name, direction, rest[0] if rest else default_nulls


def pick_one(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep one row per ``keys``: the first row under ``order``.

    ``order`` lists columns as ``name`` (ascending, NULL first) or
    ``(name, "asc"|"desc"[, "nulls_first"|"nulls_last"])``; ``"desc"``
    defaults to NULL lowest, that is NULL last.  Give a total order so the
    choice is repeatable.  NULL keys form one group, as in ``groupBy``.
    """
    cols = []
    for name, direction, nulls in (_order_spec(s) for s in order):
        c = F.col(name)
        if direction == ASC:
            cols.append(c.asc_nulls_first() if nulls == "nulls_first" else c.asc_nulls_last())
        else:
            cols.append(c.desc_nulls_first() if nulls == "nulls_first" else c.desc_nulls_last())
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence | None = None) -> DataFrame:
    """One row per key.  Without ``order_by`` the kept row is arbitrary."""
    if order_by is None:
        return df.dropDuplicates(list(keys))
    return pick_one(df, keys, order_by)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column; NULL equals NULL, arrays element-wise."""
    return df.distinct()


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def enforce_schema(df: DataFrame, schema: T.StructType | str, reason_col: str = "reason") -> DataFrame:
    """Cast every declared field by name and flag rows that break the schema.

    A row is rejected when a declared field is missing from ``df`` or a
    non-NULL value does not convert to the declared type (a NULL stays a
    valid NULL).  ``reason_col`` names the first failing field as
    ``bad_<field>``, NULL for a valid row; values are the converted ones.
    Split with ``filter(reason IS NULL)`` / ``IS NOT NULL``.
    """
    declared = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    casts = {f.name: F.col(f"`{f.name}`").try_cast(f.dataType) for f in declared.fields}
    reason = F.lit(None).cast("string")
    for f in reversed(declared.fields):
        broken = F.col(f"`{f.name}`").isNotNull() & casts[f.name].isNull()
        reason = F.when(broken, F.lit(f"bad_{f.name}")).otherwise(reason)
    return df.select(*[casts[f.name].alias(f.name) for f in declared.fields], reason.alias(reason_col))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Keys held by more than one row, with their row counts.  NULL is a group."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def duplicate_key_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: number of duplicated keys and of surplus rows beyond the first."""
    dups = duplicate_keys(df, keys, "n")
    return dups.agg(
        F.count(F.lit(1)).cast("bigint").alias("duplicated_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


_BLANK_CHARS = " \t\n"


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of every top-level column.

    One aggregation pass per table.  Blank means a non-NULL string that is
    empty after removing outer spaces, tabs and newlines; other types count 0.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(c, F.lit(_BLANK_CHARS)) == "").alias(f"_b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_b{i}"))
        aggs.append(F.count_distinct(c).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
            F.col(f"_b{i}").cast("bigint").alias("blank_count"),
            F.col(f"_d{i}").cast("bigint").alias("distinct_count"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").cast("bigint").alias("row_count"),
        F.explode(F.array(*rows)).alias("p"),
    ).select(
        "table_name",
        "p.column_name",
        "row_count",
        "p.null_count",
        "p.blank_count",
        "p.distinct_count",
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Distinct non-NULL values per column from one pass of theta sketches.

    A sketch keeps every hash up to 65,536 values, so smaller counts are
    exact; larger ones are within about 1%.
    """
    row = df.agg(*[F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c), 16)).alias(f"_e{i}") for i, c in enumerate(columns)]).first()
    return {c: int(row[f"_e{i}"] or 0) for i, c in enumerate(columns)}


def normalised_key_collisions(df: DataFrame, key: str, normalised: Column) -> DataFrame:
    """Normalised keys reached by two or more distinct raw key values."""
    return (
        df.filter(F.col(key).isNotNull())
        .select(F.col(key).alias("raw"), normalised.alias("normalised_key"))
        .groupBy("normalised_key")
        .agg(
            F.count_distinct("raw").alias("raw_variants"),
            F.min("raw").alias("min_raw_id"),
            F.max("raw").alias("max_raw_id"),
        )
        .filter(F.col("raw_variants") > 1)
        .select(
            "normalised_key",
            F.col("raw_variants").cast("bigint").alias("raw_variants"),
            "min_raw_id",
            "max_raw_id",
        )
    )


def row_bytes(df: DataFrame) -> Column:
    """Approximate in-memory bytes of a row: UTF-8 string bytes plus fixed widths."""
    total = F.lit(0).cast("bigint")
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            total = total + F.coalesce(F.octet_length(c), F.lit(0)) + 8
        elif isinstance(field.dataType, T.ArrayType):
            total = total + F.coalesce(F.size(c), F.lit(0)) * 48 + 16
        else:
            total = total + 16
    return total


BROADCAST_LIMIT = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_LIMIT) -> DataFrame:
    """Hint a broadcast of ``df`` only after measuring that it fits ``max_bytes``.

    The measure is one aggregation over ``df`` (:func:`row_bytes`).  Above
    the bound ``df`` is returned as is and Spark shuffles both sides
    (adaptive execution may still convert the join from measured sizes).
    """
    return F.broadcast(df) if is_small(df, max_bytes) else df


def is_small(df: DataFrame, max_bytes: int = BROADCAST_LIMIT) -> bool:
    """Whether the rows of ``df`` take at most ``max_bytes`` in memory, measured in one pass."""
    return df.agg(F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("b")).first()["b"] <= max_bytes


def hint_small(df: DataFrame, small: bool | None) -> DataFrame:
    """Broadcast ``df`` if known small, leave it if known large, else measure it."""
    if small is None:
        return broadcast_if_small(df)
    return F.broadcast(df) if small else df
