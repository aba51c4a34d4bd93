"""Table sources.

Tables are read under a *declared* schema.  The stored schema is checked first (a
metadata-only operation), so a missing or mistyped column fails fast instead of
silently turning into NULLs.  Double columns are read with NaN mapped to NULL, because
Spark orders NaN above every number and would otherwise shift quantiles and pass
``>=`` tests that pandas-style code expects to fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.functions.columns import nan_to_null


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name!r}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name!r} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    nan_as_null: bool = True,
    fmt: str = "parquet",
) -> DataFrame:
    """Read ``path`` with ``schema``, failing on missing or mistyped columns.

    Only the declared columns are read, so the scan prunes every other column.
    """
    stored = spark.read.format(fmt).load(path).schema
    check_schema(stored, schema)
    df = spark.read.format(fmt).schema(schema).load(path)
    if nan_as_null:
        df = df.select(
            *[
                nan_to_null(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
                for f in schema.fields
            ]
        )
    return df


#: Column of ``read_csv`` with the text of a line that could not be read.
UNREADABLE = "unreadable_line"


def column_name(header: str) -> str:
    """A CSV heading as a column name: lower case, underscores for blanks."""
    return header.strip().lower().replace(" ", "_")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a heading each, as the columns of ``schema`` and ``unreadable_line``.

    Headings are matched to columns by name; all files must have the same.  Empty fields and NaN are NULL.  A line
    with a field that does not fit its column's type, or with too many or too few fields, has its whole text in
    ``unreadable_line``, which is NULL for all others.
    """
    headings = spark.read.option("header", True).csv(path).columns
    missing = set(schema.names) - {column_name(h) for h in headings}
    if missing:
        raise SchemaMismatch(f"no heading for {', '.join(sorted(missing))}")
    fields = [schema[column_name(h)] if column_name(h) in schema.names else T.StructField(h, T.StringType()) for h in headings]
    stored = T.StructType([T.StructField(h, f.dataType) for h, f in zip(headings, fields)]).add(UNREADABLE, T.StringType())
    reader = spark.read.schema(stored).option("header", True).option("enforceSchema", False)
    lines = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", UNREADABLE).csv(path).toDF(*[column_name(h) for h in headings], UNREADABLE)
    return lines.select(*[nan_to_null(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name) for f in schema.fields], UNREADABLE)
