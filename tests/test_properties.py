"""Properties of the point-in-time features over the delivered tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotlens.operators import entity as E
from lotlens.operators import market as MK
from lotlens.plans.inputs import stored_master

ROW = ["catalog_item_id", "purchase_flag", "competitor_id", "date"]
CUT = "2023-01-01"


def _rows(df, cols):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, x) for x in t))


def test_later_rows_do_not_change_earlier_features(spark, data_root):
    master = stored_master(spark, os.path.join(data_root, "sf0.001"))
    cut = F.lit(CUT).cast("timestamp_ntz")
    changed = master.withColumn("purchased_price_detail",
                                F.when(F.col("date") >= cut, F.col("purchased_price_detail") * 3 + 7)
                                .otherwise(F.col("purchased_price_detail")))
    cols = ROW + [f.lower() for f in E.GC_FEATURES]
    before = E.family_features(master, "GC").where(F.col("date") <= cut)
    after = E.family_features(changed, "GC").where(F.col("date") <= cut)
    assert _rows(before, cols) == _rows(after, cols)
    m_cols = ROW + [f.lower() for f in MK.MARKET_FEATURES]
    mb = MK.market_features(master, None).where(F.col("date") <= cut)
    ma = MK.market_features(changed, None).where(F.col("date") <= cut)
    assert _rows(mb, m_cols) == _rows(ma, m_cols)


@pytest.mark.parametrize("family", ["GE", "CR"])
def test_features_do_not_depend_on_block_size(spark, data_root, family):
    master = stored_master(spark, os.path.join(data_root, "sf0.001"))
    cols = ROW + [f.lower() for f in E.FAMILY_FEATURES[family]]
    by_day = E.family_features(master, family, unit="day")
    by_year = E.family_features(master, family, unit="year")
    assert _rows(by_day, cols) == _rows(by_year, cols)


def test_recursive_steps_equal_a_plain_loop(spark):
    """Many ties, several lots a day, and days that start from odd and even steps."""
    rng = np.random.default_rng(4)
    rows, expect = [], {}
    for key in range(40):
        at, step = dt.datetime(2024, 1, 1), 0.0
        for _ in range(60):
            at += dt.timedelta(hours=int(rng.integers(1, 20)))
            price = float(rng.integers(0, 12) / rng.choice([1, 2, 4]))
            step = float(np.rint(price - step))
            rows.append(("GC", "A_A", str(key), "c", at, price))
            expect[str(key), at] = step
        rows.append(("GC", "A_A", str(key), "c", at + dt.timedelta(hours=1), None))
    snaps = spark.createDataFrame(rows, "family string, slice string, key1 string, key2 string, date timestamp_ntz, ap double")
    got = E.recursive_price_step(snaps).collect()
    assert len(got) == len(expect) and {(r.key1, r.date): r.pd for r in got} == expect
