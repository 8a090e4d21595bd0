"""Readers for the raw delivered tables.

Each table is read with its declared schema; the file's own footer is checked first
so a delivery that lacks a required column fails before any row is read.
Floating-point NaN is turned into SQL NULL on read, because the upstream systems
use NaN for "missing".
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotlens import schemas
from lotlens.functions.columns import parse_naive
from lotlens.sources.files import has_data


class MissingColumnsError(ValueError):
    """A delivered table lacks columns that its contract requires."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def check_required(found: T.StructType, required: list[str], what: str) -> None:
    """Raise when a required column (matched case-insensitively) is absent."""
    have = {f.name.lower() for f in found.fields}
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{what} lacks required column(s): {', '.join(missing)}")


def read_table(spark: SparkSession, base_dir: str, name: str,
               required: list[str] | None = None) -> DataFrame:
    """Read one delivered table with its declared schema.

    ``required`` defaults to every declared column (``lot_details`` needs only its 22
    catalogue columns).  The check reads just the Parquet footer.
    """
    schema = schemas.TABLES[name]
    path = table_path(base_dir, name)
    if required is None:
        required = schemas.LOT_DETAILS_REQUIRED if name == "lot_details" else schema.fieldNames()
    check_required(spark.read.parquet(path).schema, required, f"table {name} at {path}")
    return nan_to_null(spark.read.schema(schema).parquet(path))


def select_required(df: DataFrame, required: list[str]) -> DataFrame:
    """Keep exactly ``required`` columns (case-insensitive names) after checking presence."""
    check_required(df.schema, required, "delivered table")
    lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(*[F.col(lower[c.lower()]).alias(c) for c in required])


def scan_parquet_prefix(spark: SparkSession, prefix: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every Parquet file below ``prefix`` (any depth) as one table.

    Columns are aligned by name across files; a column a file lacks is null for its
    rows.  An empty or missing prefix is an error.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    if not has_data(spark, prefix):
        raise FileNotFoundError(f"no Parquet files under {prefix}")
    return nan_to_null(reader.parquet(prefix))


# CSV text keeps outer white space, doubled quotes and line breaks; an unquoted empty field is null.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_EMPTY = "\u0001"


def scan_dimension(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read the columns of ``schema`` from a dimension or lookup table stored as Parquet or CSV.

    Columns are found by name, in any order; others are left out.  A missing column or a
    format other than ``parquet`` and ``csv`` is an error.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown table format {fmt!r}: use 'parquet' or 'csv'")
    if fmt == "csv":
        # The reader takes "" for null, so quoted empty text comes in under another name first.
        found = spark.read.options(**CSV_OPTIONS, emptyValue=_EMPTY).csv(path)
        found = found.select(*[F.when(F.col(f"`{c}`") != _EMPTY, F.col(f"`{c}`")).when(F.col(f"`{c}`") == _EMPTY, "").alias(c)
                               for c in found.columns])
    else:
        found = spark.read.parquet(path)
    named = select_required(found, schema.fieldNames())
    return nan_to_null(named.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))


def normalize_types(df: DataFrame, schema: T.StructType, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Cast a delivered table's columns to the declared ``schema`` by name.

    Decimal and numeric text become doubles (NaN as null), text dates are parsed
    with ``timestamp_format``; a value that does not parse becomes null.  Columns
    not in the schema are kept as they are.
    """
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for f in df.schema.fields:
        want = declared.get(f.name)
        c = F.col(f.name)
        if want is None or f.dataType == want:
            cols.append(c)
        elif isinstance(want, T.TimestampNTZType) and isinstance(f.dataType, T.StringType):
            cols.append(parse_naive(c, timestamp_format).alias(f.name))
        elif isinstance(want, (T.DoubleType, T.FloatType)):
            d = c.try_cast("double") if isinstance(f.dataType, T.StringType) else c.cast("double")
            cols.append(F.nanvl(d, F.lit(None).cast("double")).alias(f.name))
        else:
            cols.append(c.try_cast(want).alias(f.name))
    return df.select(*cols)
