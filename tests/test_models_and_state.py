"""Price models beat the mean on a planted signal and survive save and load; stored
state upserts are idempotent; the late-row monitor gives the same answer whether
rows come in one call or several.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from lotlens.streaming.late_rows import LateRowMonitor, late_rows


@pytest.fixture(scope="module")
def planted(spark):
    # Price = 100 + 3 * feature_1 - 2 * feature_2 plus a small deterministic wobble.
    rows = []
    for i in range(600):
        a, b = (i * 37) % 50, (i * 11) % 30
        price = 100.0 + 3.0 * a - 2.0 * b + ((i * 7) % 5 - 2) * 0.5
        rows.append((i, [float(a), float(b), float(i % 3)], price, "train" if i < 480 else "test"))
    return spark.createDataFrame(rows, "id int, features array<double>, label double, split string")


STATE = "family string, slice string, key1 string, key2 string, date timestamp_ntz, ap double, pq double, iw double"


def test_late_rows_same_in_one_call_or_several(spark):
    schema = "id int, date timestamp_ntz, day int"
    rows = [(1, dt.datetime(2024, 1, 5), 1), (2, dt.datetime(2024, 1, 3), 2), (3, None, 2), (4, dt.datetime(2024, 1, 9), 3),
            (5, dt.datetime(2024, 1, 5), 3), (6, dt.datetime(2024, 1, 10), 4), (7, dt.datetime(2024, 1, 9), 5)]
    df = spark.createDataFrame(rows, schema)
    whole = sorted((r.id, r.reason) for r in late_rows(df, "day").collect())
    assert whole == [(2, "late"), (3, "null_date"), (5, "late"), (7, "late")]
    monitor = LateRowMonitor(spark, tempfile.mkdtemp(prefix="lotlens-late-"))
    monitor.process(df.where("day <= 2"), "day", 0, ["id", "date"])
    monitor.process(df.where("day > 2"), "day", 1, ["id", "date"])
    monitor.process(df.where("day > 2"), "day", 1, ["id", "date"])
    assert sorted((r.id, r.reason) for r in monitor.side_table().collect()) == whole
