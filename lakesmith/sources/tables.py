"""Catalog tables: append, overwrite, evolve, clone, alter and views.

Tables are plain Parquet data-source tables in a :class:`Workspace`
database.  Plain Parquet has no transaction log, so ``MERGE`` and
``UPDATE`` are expressed as "compute the next state with joins, then
replace".  A replace writes the complete new state first (to a fresh
version folder, or to a staging table when the schema changes) and only
then switches the table to it, so a job that dies mid-way leaves the old
state readable.  This assumes one writer per table; it is weaker than a
transactional table format.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.session import Workspace, shuffles_freed

STAGING_SUFFIX = "__staging"
#: Halves hash keys written as hexadecimal text, which Parquet's usual codec leaves as they are.
CODEC = "zstd"
#: Hash keys of hubs repeat in links, but the usual dictionary of 1 MiB holds only 15,000 of them.
FILE_OPTIONS = {"compression": CODEC, "parquet.dictionary.page.size": str(16 << 20)}


def _save(ws: Workspace, name: str, df: DataFrame, mode: str) -> None:
    with shuffles_freed(df.sparkSession):
        df.write.mode(mode).format("parquet").options(**FILE_OPTIONS).saveAsTable(ws.qualified(name))


def append_table(ws: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Append rows by column name, creating the table if absent.

    A rerun on the same input appends the same rows again.
    """
    new = not ws.exists(name)
    _save(ws, name, df, "append")
    if new:
        ws.own_version(_location(ws, name))
    return ws.table(name)


def insert_by_position(ws: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Append rows matching columns by position, as ``INSERT INTO`` does."""
    with shuffles_freed(df.sparkSession):
        df.write.insertInto(ws.qualified(name), overwrite=False)
    return ws.table(name)


def overwrite_table(ws: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Replace a table's rows with ``df``; safe when ``df`` reads the table itself.

    When the columns are unchanged and this workspace wrote the table's folder,
    the new rows go to a fresh folder and the table is repointed to it (one
    write and a metadata switch), and the former folder is removed.  Otherwise
    the rows are staged in a table first and then put in place of the target's
    by ``INSERT OVERWRITE``, so files of an earlier session do not stay behind.
    Columns that the target lacks are added; if it has others, its schema is
    replaced.
    """
    if not ws.exists(name):
        return write_new_table(ws, name, df)
    old = _location(ws, name)
    if _same_columns(ws.table(name), df) and ws.owns(old):
        new = ws.new_version_path(name)
        with shuffles_freed(df.sparkSession):
            df.select(*ws.table(name).columns).write.mode("errorifexists").options(**FILE_OPTIONS).parquet(new)
        ws.spark.sql(f"ALTER TABLE {ws.qualified(name)} SET LOCATION '{new}'")
        ws.spark.catalog.refreshTable(ws.qualified(name))
        ws.forget_version(old)
        return ws.table(name)
    staging = name + STAGING_SUFFIX
    _save(ws, staging, df, "overwrite")
    staged = ws.table(staging)
    have, new = dict(ws.table(name).dtypes), dict(staged.dtypes)
    if have.items() <= new.items():
        columns = add_columns(ws, name, new).columns
        staged.select(*columns).write.insertInto(ws.qualified(name), overwrite=True)
    else:
        _save(ws, name, staged, "overwrite")
    ws.spark.catalog.refreshTable(ws.qualified(name))
    ws.spark.sql(f"DROP TABLE IF EXISTS {ws.qualified(staging)}")
    return ws.table(name)


def _same_columns(table: DataFrame, df: DataFrame) -> bool:
    have = {(f.name.lower(), f.dataType.simpleString()) for f in table.schema.fields}
    new = {(f.name.lower(), f.dataType.simpleString()) for f in df.schema.fields}
    return have == new


def _location(ws: Workspace, name: str) -> str:
    rows = ws.spark.sql(f"DESCRIBE TABLE EXTENDED {ws.qualified(name)}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else ""


def write_new_table(ws: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as table ``name``, replacing it; ``df`` must not read it."""
    _save(ws, name, df, "overwrite")
    ws.own_version(_location(ws, name))
    return ws.table(name)


def table_counts(ws: Workspace, keys: Mapping[str, str], hashed: Collection[str] = ()) -> DataFrame:
    """``row_count`` and exact ``distinct_keys`` (NULLs aside) of each table or view, given with its key column.

    The keys of ``hashed`` tables are SHA-256 hashes in hexadecimal.  Their first 128 bits tell them apart as
    surely as all 256 do in practice, and take a quarter of the room of the text when they are shuffled.
    Tables are counted one after another, so that only one of them is on disk in shuffled form.
    """
    out = []
    for name, key in keys.items():
        value = F.unhex(F.substring(key, 1, 32)) if name in hashed else F.col(key)
        with shuffles_freed(ws.spark):
            out.append((name, *ws.table(name).agg(F.count(F.lit(1)), F.count_distinct(value)).first()))
    return ws.spark.createDataFrame(out, "table_name string, row_count bigint, distinct_keys bigint")


def _padded(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with every column of ``schema`` it lacks added as typed NULL."""
    have = set(df.columns)
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in have]
    return df.select(*df.columns, *extra)


def overwrite_evolve(ws: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Replace rows, keeping columns the table has and ``df`` lacks (as NULL).

    New columns of ``df`` are added to the schema; none are dropped.
    """
    if ws.exists(name):
        old = ws.table(name).schema
        df = _padded(df, old)
        order = [f.name for f in old.fields] + [c for c in df.columns if c not in set(old.fieldNames())]
        df = df.select(*order)
    return overwrite_table(ws, name, df)


def ensure_table(ws: Workspace, name: str, schema: T.StructType | str) -> DataFrame:
    """Create an empty Parquet table with a declared schema, only if absent."""
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
    )
    ws.spark.sql(f"CREATE TABLE IF NOT EXISTS {ws.qualified(name)} ({ddl}) USING parquet")
    return ws.table(name)


def clone_table(ws: Workspace, source: str, dest: str, source_ws: Workspace | None = None) -> DataFrame:
    """Physically copy a table, replacing ``dest``; the copy is independent."""
    src = (source_ws or ws).table(source)
    return write_new_table(ws, dest, src)


def add_columns(ws: Workspace, name: str, columns: Mapping[str, str]) -> DataFrame:
    """``ALTER TABLE ... ADD COLUMNS`` for the columns not yet present.

    Existing rows read NULL in the new columns; running it twice is a no-op.
    """
    have = {c.lower() for c in ws.table(name).columns}
    new = [(c, t) for c, t in columns.items() if c.lower() not in have]
    if new:
        cols = ", ".join(f"`{c}` {t}" for c, t in new)
        ws.spark.sql(f"ALTER TABLE {ws.qualified(name)} ADD COLUMNS ({cols})")
        ws.spark.catalog.refreshTable(ws.qualified(name))
    return ws.table(name)


def update_rows(ws: Workspace, name: str, assignments: Mapping[str, object]) -> DataFrame:
    """Assign column expressions to every row, then rewrite the table once."""
    exprs = {c: (F.expr(v) if isinstance(v, str) else v) for c, v in assignments.items()}
    return overwrite_table(ws, name, ws.table(name).withColumns(exprs))


def append_evolve(ws: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Append ``df``, first adding to the table any column it does not have.

    Rows stored before the new columns existed read NULL in them.
    """
    if not ws.exists(name):
        return append_table(ws, name, df)
    table_schema = ws.table(name).schema
    have = {c.lower() for c in table_schema.fieldNames()}
    new = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name.lower() not in have}
    if new:
        add_columns(ws, name, new)
    full = ws.table(name).schema
    padded = _padded(df, full).select(*[f.name for f in full.fields])
    return append_table(ws, name, padded)


def create_view(ws: Workspace, name: str, query: str, temporary: bool = False) -> DataFrame:
    """``CREATE OR REPLACE VIEW``; the query is evaluated on every read."""
    if temporary:
        ws.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
        return ws.spark.table(f"`{name}`")
    ws.spark.sql(f"CREATE OR REPLACE VIEW {ws.qualified(name)} AS {query}")
    return ws.table(name)
