"""Stored tables survive stopped jobs, feature batches add up, and readers report what is missing.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lotlens import schemas
from lotlens.operators.quantiles import exact_quantiles
from lotlens.sources import tables
from lotlens.sources.history import scan_offers
from lotlens.streaming.late_rows import LateRowMonitor

ROWS = "id int, date timestamp_ntz, v double"


def day(month: int, d: int) -> dt.datetime:
    return dt.datetime(2024, month, d)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="lotlens-store-")


def test_late_rows_keep_purchases_that_differ_in_quantity_only(spark, folder):
    rows = [(1, day(3, 1), 5.0, 1), (2, day(1, 9), 5.0, 2), (2, day(1, 9), 7.0, 2), (2, day(1, 9), 7.0, 2), (3, None, 1.0, 2),
            (4, day(4, 1), 1.0, 3), (5, day(3, 1), 1.0, 3), (6, day(3, 20), 1.0, 4)]
    frame = spark.createDataFrame(rows, "id int, date timestamp_ntz, quantity double, arrived int")
    late = [(2, day(1, 9), day(3, 1), "late")] * 2 + [(3, None, day(3, 1), "null_date"), (5, day(3, 1), day(3, 1), "late"), (6, day(3, 20), day(4, 1), "late")]
    monitor = LateRowMonitor(spark, os.path.join(folder, "state"))
    # Files arrive in two waves, and the stream starts anew for each.
    for wave in ("arrived < 3", "arrived >= 3"):
        frame.where(wave).write.mode("append").parquet(os.path.join(folder, "files"))
        monitor.watch(os.path.join(folder, "files"), frame.schema, "arrived", ["id", "date"], os.path.join(folder, "checkpoint")).awaitTermination()
    assert sorted(map(tuple, monitor.side_table().collect()), key=str) == sorted(late, key=str)


def test_quantiles_equal_the_built_in_ones(spark):
    # One value makes up a third of the rows.
    rows = spark.range(3000).select((F.col("id") % 2).cast("string").alias("g"), F.when(F.col("id") % 3 == 0, 5.0).otherwise(
        (F.col("id") * 7919 % 1009) / 7.0).alias("v"))
    rows = rows.union(spark.createDataFrame([("one", 4.0), ("none", None)], "g string, v double"))
    got = {r.g: (r.lo, r.mid, r.hi) for r in exact_quantiles(rows, "g", "v", {"lo": 0.01, "mid": 0.5, "hi": 0.99}).collect()}
    want = rows.where("v is not null").groupBy("g").agg(F.percentile("v", F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99))).alias("q"))
    assert got == {r.g: tuple(r.q) for r in want.collect()}


def test_dimensions_read_alike_from_both_formats(spark, folder):
    rows = [(1, ' Vár "north", upper\nslope ', "N"), (2, "", None), (3, None, "Y")]
    table = spark.createDataFrame(rows, schemas.GARDENS).select(F.lit(1).alias("more"), "garden_name", "garden_id", "garden_blocked")
    table.write.parquet(os.path.join(folder, "parquet"))
    table.write.options(**tables.CSV_OPTIONS).csv(os.path.join(folder, "csv"))
    for fmt in ("parquet", "csv"):
        found = tables.scan_dimension(spark, os.path.join(folder, fmt), schemas.GARDENS, fmt)
        assert sorted(tuple(r) for r in found.collect()) == rows
    with pytest.raises(ValueError, match="xlsx"):
        tables.scan_dimension(spark, os.path.join(folder, "csv"), schemas.GARDENS, "xlsx")
    with pytest.raises(tables.MissingColumnsError, match="grade_code"):
        tables.scan_dimension(spark, os.path.join(folder, "csv"), schemas.GRADES, "csv")
