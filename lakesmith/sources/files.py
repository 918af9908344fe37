"""File sources and sinks: CSV, JSON lines and Parquet, with file lineage.

Readers take declared schemas where the caller has one; inference costs an
extra pass over the input and guesses types (a JSON ``1.0`` key becomes a
double), so it is only the fallback.  Writers are distributed jobs: every
executor writes its own part files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.functions.values import parse_order_time

LINEAGE_COLUMN = "source_file_path"

# Micro-second timestamps with an explicit offset survive a text round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Text a CSV reader maps to NULL.  Unquoted empty fields are NULL and quoted
# empty fields ("") are '' only if the NULL marker differs from ''.
_CSV_NULL_MARKER = "\u0000\u0001null\u0001\u0000"


def read_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Newline-delimited JSON; nested types are inferred when no schema is given."""
    reader = spark.read.option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, infer: bool = False
) -> DataFrame:
    """CSV with a header, bound to ``schema`` by column *name*, not position.

    Spark binds a declared CSV schema by position, so the folder is read as
    text columns named by the header and each declared field is then cast
    from the column of the same name.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _CSV_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if schema is None:
        return reader.option("inferSchema", infer).csv(path)
    return as_declared(reader.option("inferSchema", False).csv(path), schema)


def as_declared(text: DataFrame, schema: T.StructType | str, extra: Sequence[str] = ()) -> DataFrame:
    """Text columns as the declared types, matched by name, followed by the ``extra`` columns as they are.

    Text that is no value of its type gives NULL.  A time without an offset is
    UTC, whatever the session's time zone.
    """
    declared = T.DataType.fromDDL(schema) if isinstance(schema, str) else schema
    missing = [f.name for f in declared.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV header lacks declared columns {missing}")
    value = lambda f: parse_order_time(F.col(f"`{f.name}`")) if f.dataType == T.TimestampType() else F.col(f"`{f.name}`").try_cast(f.dataType)
    return text.select(*[value(f).alias(f.name) for f in declared.fields], *extra)


def read_source(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a source export of format ``csv``, ``json`` or ``parquet``."""
    if fmt == "csv":
        return read_csv(spark, path, schema, infer=schema is None)
    if fmt == "json":
        return read_json(spark, path, schema)
    if fmt == "parquet":
        return read_parquet(spark, path)
    raise ValueError(f"unknown source format {fmt!r}")


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A table or view by short, two- or three-part name."""
    return spark.table(name)


def with_lineage(df: DataFrame, column: str = LINEAGE_COLUMN) -> DataFrame:
    """Stamp every row with the path of the file it was physically read from.

    Must be applied directly on a file scan, before any aggregate or join,
    because the hidden ``_metadata`` column exists only there.
    """
    return df.withColumn(column, F.col("_metadata.file_path"))


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV part files with a header, keeping NULL apart from ''."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def export_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def export_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write nested JSON lines, keeping NULL fields as JSON null."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )
