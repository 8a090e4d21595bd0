"""Small helpers the corpus operators share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters outside this set: space, tab, line feed, vertical
# tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for a null, empty or blank text."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(inner) > 0, F.split(inner, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    # lower() is the same and much faster where every character is ASCII.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def same(left: DataFrame, right: DataFrame, keys: dict[str, str]) -> Column:
    """Null-safe equality of ``left`` columns with the ``right`` columns they map to."""
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in keys.items()])
