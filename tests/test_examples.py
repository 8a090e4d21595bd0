"""Small hand-made cases for operators, each with the answer worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pyspark.sql import types as T
from lotlens.operators import slices
from lotlens.sources.tables import normalize_types
from lotlens.functions import columns as C
from lotlens.operators import entity as E
from lotlens.operators import impute as I
from lotlens.operators import labels as LB
from lotlens.operators import master as M
from lotlens.operators import offers as OF
from lotlens.operators import series
from lotlens.operators.ordering import fold_of, global_sequence


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


SNAP_SCHEMA = "family string, slice string, key1 string, key2 string, date timestamp_ntz, ap double, pq double, iw double"


def snapshots(spark, prices):
    rows = [("GC", "A_A", "g1", "c1", ts(i + 1), p, 1.0, 1.0) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, SNAP_SCHEMA)


def test_price_steps_rounded_and_recursive(spark):
    snaps = snapshots(spark, [100.0, 110.0, 105.0, 120.0])
    keys = ["family", "slice", "key1", "key2"]
    rounded = series.halo_window(snaps, keys, "date", ["ap"], 1, lambda w: [E.rounded_price_step(w).alias("pd")])
    assert [r.pd for r in rounded.orderBy("date").collect()] == [100.0, 10.0, -5.0, 15.0]
    rec = E.recursive_price_step(snaps)
    assert [r.pd for r in rec.orderBy("date").collect()] == [100.0, 10.0, 95.0, 25.0]


def test_recursive_step_rounds_ties_to_even_across_days(spark):
    # Half-way prices make the parity of each step matter; brute force in Python.
    prices = [0.5, 3.5, 2.5, 10.5, 7.0, 1.5, 4.5]
    rows = [("GC", "A_A", "g", "c", dt.datetime(2024, 1, 1 + i // 2, i % 2), p, 1.0, 1.0) for i, p in enumerate(prices)]
    got = [r.pd for r in E.recursive_price_step(spark.createDataFrame(rows, SNAP_SCHEMA)).orderBy("date").collect()]
    want, prev = [], 0.0
    for p in prices:
        prev = float(round(p - prev))
        want.append(prev)
    assert got == want


def test_strict_mean_seen_strictly_before(spark):
    snaps = snapshots(spark, [100.0, 110.0, 105.0, 120.0])
    fs = [E.parse_feature("A_A_G_C_AP_MA2")]
    state = E.strict_state(snaps, fs)
    probes = spark.createDataFrame([("g1", "c1", ts(d)) for d in (1, 2, 3, 4, 9)], "key1 string, key2 string, date timestamp_ntz")
    got = series.blocked_asof(state, probes, ["key1", "key2"], "date", ["a_a_g_c_ap_ma2"]).orderBy("date")
    assert [r.a_a_g_c_ap_ma2 for r in got.collect()] == [None, None, 105.0, 107.5, 112.5]


def test_blocked_asof_crosses_many_blocks(spark):
    # State every 40 days over three years; probes daily; compare with a brute-force scan.
    start = dt.datetime(2021, 1, 1, 12)
    state_rows = [("k", "x", start + dt.timedelta(days=40 * i), float(i)) for i in range(28)]
    state = spark.createDataFrame(state_rows, "key1 string, key2 string, date timestamp_ntz, v double")
    probe_days = [start + dt.timedelta(days=d, hours=h) for d in range(0, 1100, 7) for h in (-1, 0, 1)]
    probes = spark.createDataFrame([("k", "x", d) for d in probe_days], "key1 string, key2 string, date timestamp_ntz")
    got = {r.date: r.v for r in series.blocked_asof(state, probes, ["key1", "key2"], "date", ["v"]).collect()}
    for d in probe_days:
        before = [v for (_, _, sd, v) in state_rows if sd < d]
        assert got[d] == (before[-1] if before else None)


def test_segment_purchase_cases(spark):
    schema = "catalog_item_id bigint, own_quantity double, competitor_id bigint, competitor_quantity double"
    rows = [(1, 10.0, 5, 5.0), (1, 10.0, 7, 7.0), (2, 10.0, None, None), (3, None, 9, 5.0), (4, None, None, None),
            (5, 0.0, 9, 5.0)]
    out = M.segment_purchases(spark.createDataFrame(rows, schema))
    got = sorted((r.catalog_item_id, r.purchase_flag, r.split_flag, r.quantity) for r in out.collect())
    assert got == [(1, "C", "Y", 5.0), (1, "C", "Y", 7.0), (1, "T", "Y", 10.0), (2, "T", "N", 10.0),
                   (3, "C", "N", 5.0), (4, "Not Sold", "N", None)]


def test_iso_week_and_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30),)], "date timestamp_ntz")
    r = df.select(C.iso_week("date").alias("w"), C.iso_year("date").alias("iy"), C.calendar_year("date").alias("y")).first()
    assert (r.w, r.iy, r.y) == (1, 2025, 2024)


def test_round_half_even_on_binary_values(spark):
    df = spark.createDataFrame([(2.5, 1.015), (-0.4, 0.125), (3.5, 2.675)], "a double, b double")
    got = df.select(C.round_half_even("a").alias("a"), C.round_half_even("b", 2).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(2.0, 1.01), (0.0, 0.12), (4.0, 2.67)]
    assert str(got[1].a) == "0.0"


def test_date_filters_and_parsing_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist in New York on this day.
        stamps = ["2024-03-08 12:00:00", "2024-03-10 02:30:00", "2024-03-10 12:00:00", "soon"]
        df = spark.createDataFrame([(s,) for s in stamps], "s string").select("s", C.parse_naive("s", "yyyy-MM-dd HH:mm:ss").alias("date"))
        assert {r.s: str(r.date) for r in df.collect()} == {**{s: s for s in stamps[:3]}, "soon": "None"}
        assert [r.s for r in slices.trailing_period(df, 1).orderBy("s").collect()] == stamps[1:3]
        assert slices.after_high_water(df, df).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_numbers_become_doubles(spark):
    df = spark.createDataFrame([("1.5",), ("none",)], "price string")
    assert [r.price for r in normalize_types(df, T.StructType([T.StructField("price", T.DoubleType())])).collect()] == [1.5, None]


def test_binned_fill_example(spark):
    hist = spark.createDataFrame([("F", v, p) for v, p in ((0.0, 100.0), (10.0, 110.0), (25.0, 120.0), (30.0, 130.0),
                                                          (40.0, 140.0))],
                                 "feature string, value double, purchased_price_detail double")
    batch = spark.createDataFrame([("F", None, 108.0), ("F", None, 170.0)],
                                  "feature string, value double, purchased_price_detail double")
    fill = I.binned_fill_values(hist, batch, num_bins=2).first()
    assert fill.fill == pytest.approx(5.2)


def test_cold_start_estimate(spark):
    hist = spark.createDataFrame([("g1", "c1", 100.0), ("g1", "c2", 140.0), ("g2", "c1", 360.0)],
                                 "garden_name string, full_component_code string, purchased_price_detail double")
    offers = spark.createDataFrame([(1, "g2", "c2"), (2, "new", "c1"), (3, "g1", "new")],
                                   "id int, garden_name string, material_code string")
    last = spark.createDataFrame([], "garden_name string, full_component_code string, last_ap double")
    got = {r.id: r.target_price for r in I.cold_start_estimate(hist, offers, last).collect()}
    assert got[1] == pytest.approx(252.0) and got[2] == pytest.approx(230.0) and got[3] is None


def test_band_fill(spark):
    profile = spark.createDataFrame([("c", 100.0, "A_A_G_C_AP_MA2", 6.0), ("c", 104.0, "A_A_G_C_AP_MA2", 2.0),
                                     ("c", 200.0, "A_A_G_C_AP_MA2", -11.0)],
                                    "full_component_code string, price double, feature string, mean_value double")
    targets = spark.createDataFrame([("c", 101.0), ("c", 200.0), ("c", 150.0)], "material_code string, target_price double")
    band = I.band_join(targets, profile, features=("a_a_g_c_ap_ma2",))
    got = {r.target_price: r.band_mean for r in band.collect()}
    assert got == {101.0: 4.0, 200.0: -11.0, 150.0: None}
    offers = targets.withColumn("catalog_item_id", F.col("target_price").cast("bigint")) \
        .withColumn("feature", F.lit("A_A_G_C_AP_MA2")).withColumn("value", F.lit(None).cast("double"))
    filled = I.impute_price_band(offers, band, I.component_means(profile))
    assert {r.target_price: r.filled for r in filled.collect()} == {101.0: 4.0, 200.0: -1.0, 150.0: -1.0}


def test_flag_trainable(spark):
    master = spark.createDataFrame([("c", "T", ts(1), 200.0), ("c", "T", ts(20), 205.0), ("c", "T", ts(21), 205.01),
                                    ("d", "C", ts(22), 100.0)],
                                   "full_component_code string, purchase_flag string, date timestamp_ntz, "
                                   "purchased_price_detail double")
    start = spark.createDataFrame([(ts(10),)], "first_date timestamp_ntz")
    batch = master.where(F.col("date") >= ts(10))
    got = {r.purchased_price_detail: r.train_flag for r in LB.flag_trainable(batch, LB.price_ceiling(master, start)).collect()}
    assert got == {205.0: True, 205.01: False, 100.0: False}


def test_dense_rank_of_rounded_predictions(spark):
    df = spark.createDataFrame([(1, "c", "+", 101.004), (2, "c", "+", 101.001), (3, "c", "+", 99.5), (4, "c", "+", 120.0)],
                               "id int, material_code string, quality_variance string, prediction double")
    got = {r.id: r["rank"] for r in OF.rank_offers(df, "prediction").collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: 3}


def test_global_sequence_and_folds(spark):
    df = spark.range(0, 1003).select((F.col("id") % 17).alias("d"), F.col("id"))
    seq = global_sequence(df, [F.col("d"), F.col("id")], num_partitions=5)
    rows = seq.collect()
    assert sorted(r.seq for r in rows) == list(range(1, 1004))
    by_order = sorted(rows, key=lambda r: (r.d, r.id))
    assert [r.seq for r in by_order] == list(range(1, 1004))
    sizes = (seq.withColumn("fold", fold_of(F.col("seq"), F.lit(1003), 10)).groupBy("fold").count()
             .orderBy("fold").collect())
    assert [r["count"] for r in sizes] == [101, 101, 101] + [100] * 7


def test_approximate_percentiles_within_rank_tolerance(spark):
    vals = [float((i * 7919) % 10007) for i in range(20000)]
    df = spark.createDataFrame([("F", v) for v in vals], "feature string, value double")
    approx = I.winsorize(df, approx=True).select("p1", "p99").first()
    s = sorted(vals)
    n = len(s)
    tol = max(1, int(0.001 * n + 0.999))
    for p, q in ((approx.p1, 0.01), (approx.p99, 0.99)):
        exact_rank = q * (n - 1)
        lo, hi = s[max(0, int(exact_rank) - tol)], s[min(n - 1, int(exact_rank) + 1 + tol)]
        assert lo <= p <= hi


MASTER_SCHEMA = ("date timestamp_ntz, week_num int, year int, purchase_flag string, channel string, "
                 "buying_center_code string, full_component_code string, invoice_wt double, "
                 "purchased_quantity_detail double, purchases_value double, purchased_price_detail double")


def test_any_market_feature_name(spark):
    # Two centres, one component, prices on a weekly grid over three years; brute force in Python.
    from lotlens.operators import market as MK
    rows = []
    for i in range(150):
        d = dt.datetime(2021, 1, 4, 10) + dt.timedelta(days=7 * i)
        for centre, p in (("K", 100.0 + (i * 13) % 40), ("S", 90.0 + (i * 7) % 30)):
            rows.append((d, int(d.isocalendar()[1]), d.year, "T", "Auction", centre, "c", 10.0, 2.0, 2.0 * p, p))
    master = spark.createDataFrame(rows, MASTER_SCHEMA)
    names = ["A_A_A_C_NL_MA2", "A_U_A_C_AP_SW1", "T_U_B_C_PQ_MA3"]
    got = MK.market_features(master, None, names).where(F.col("buying_center_code") == "K").orderBy("date").collect()
    by_date = {}
    for d, *_rest in rows:
        by_date.setdefault(d, []).append(_rest[-1])
    dates = sorted(by_date)
    ap = {d: sum(v) / len(v) for d, v in by_date.items()}
    for r in got:
        earlier = [d for d in dates if d < r.date]
        assert r.a_a_a_c_nl_ma2 == (None if not earlier else 2.0)
        assert r.t_u_b_c_pq_ma3 == (None if not earlier else 2.0)
        y, w = r.date.isocalendar()[0], r.date.isocalendar()[1]
        back = [ap[d] for d in dates if d.isocalendar()[0] == y - 1 and d.isocalendar()[1] == w]
        want = sum(back) / len(back) if back else None
        assert (r.a_u_a_c_ap_sw1 is None and want is None) or r.a_u_a_c_ap_sw1 == pytest.approx(want)
