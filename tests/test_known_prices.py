"""Price features of every lot, compared with a plain loop over made-up lots."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotlens.operators import entity as E
from lotlens.operators import series

SCHEMA = ("catalog_item_id long, date timestamp_ntz, garden_name string, full_component_code string, quality_variance string, "
          "purchase_flag string, channel string, purchased_price_detail double, purchased_quantity_detail double, invoice_wt double")
NAMES = ["A_A_G_C_AP_MA2", "T_A_G_C_PD_MA3", "O_U_G_C_PD_MA2"]


@pytest.fixture(scope="module")
def lots():
    """Three years of lots with shared timestamps, missing prices and missing keys."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        at = dt.datetime(2021, 1, 1) + dt.timedelta(days=int(rng.integers(0, 1000)), hours=int(rng.integers(0, 2)))
        price = None if rng.random() < 0.1 else float(rng.integers(100, 300)) / 2
        rows.append((i, at, None if rng.random() < 0.05 else f"g{rng.integers(0, 3)}", f"c{rng.integers(0, 2)}", "+",
                     str(rng.choice(["T", "C"])), str(rng.choice(["Auction", "Private"])), price, 1.0, 1.0))
    return rows


def _expected(lots, lot, name):
    f = E.parse_feature(name)
    if lot[2] is None:
        return None
    member = {"A_A": lambda r: True, "T_A": lambda r: r[5] == "T", "O_U": lambda r: r[5] == "C" and r[6] == "Auction"}[f.slice]
    prices = {}
    for r in lots:
        if r[2:4] == lot[2:4] and r[1] < lot[1] and r[7] is not None and member(r):
            prices.setdefault(r[1], []).append(r[7])
    ap = [float(np.mean(prices[d])) for d in sorted(prices)]
    values = ap if f.measure == "AP" else [float(np.rint(p - q)) for p, q in zip(ap, [0.0, *ap])]
    return float(np.mean(values[-f.n:])) if len(values) >= f.n else None


@pytest.mark.parametrize("part", [False, True])
def test_features_equal_a_plain_loop(spark, lots, part):
    """For all lots, and for late ones alone, some in years in which their key sold nothing before."""
    master = spark.createDataFrame(lots, SCHEMA)
    rows = master.where("date >= '2023-03-01'") if part else None
    got = E.family_features(master, "GC", NAMES, rows=rows, probes=rows).collect()
    wanted = [r for r in lots if not part or r[1] >= dt.datetime(2023, 3, 1)]
    assert sorted(r.catalog_item_id for r in got) == [r[0] for r in wanted]
    for r in got:
        for name in NAMES:
            assert r[name.lower()] == pytest.approx(_expected(lots, lots[r.catalog_item_id], name), abs=1e-9), (r, name)


def test_lots_are_shuffled_once_and_never_joined(spark, lots, capsys):
    """Looking up prices moves each lot once by its key, and once more in a narrow form to find what a year starts from."""
    E.family_features(spark.createDataFrame(lots, SCHEMA), "GC").explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") <= 3


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_snapshots_expand_lots_to_slices_after_the_shuffle(spark, lots, capsys):
    plan = _plan(E.entity_snapshots(spark.createDataFrame(lots, SCHEMA), ("GC", "CR")), capsys)
    assert plan.index("Generate explode(") < plan.index("Exchange")  # the last step comes first


def test_windows_use_the_blocks_that_rows_lie_in(spark, lots, capsys):
    snaps = E.block_snapshots(spark.createDataFrame(lots, SCHEMA), "GC", "year")

    def shuffles(rows):
        means = series.halo_window(rows, ["family", "slice", "key1", "key2"], "date", ["ap"], 1,
                                   lambda w: [series.strict_mean("ap", w, 2).alias("mean")], unit="year")
        return _plan(means, capsys).count("Exchange hashpartitioning")

    assert shuffles(snaps) < shuffles(snaps.drop(series.BLOCK))


def test_late_lots_read_only_earlier_ones_besides_themselves(spark, lots):
    """Lots picked by date hold each other's prices, so only sales from before them are added."""
    master = spark.createDataFrame(lots, SCHEMA)
    late = F.col("date") >= dt.datetime(2023, 3, 1)
    rows = E.with_rating_code(master.where(late))
    lookup = E.price_lookup(master, "GC", NAMES, probes=rows, held=late)
    assert {r["date"] >= dt.datetime(2023, 3, 1) for r in lookup.added[1].select("date").collect()} == {False}
    for r in series.look_up(rows, [lookup]).collect():
        for name in NAMES:
            assert r[name.lower()] == pytest.approx(_expected(lots, lots[r.catalog_item_id], name), abs=1e-9), (r, name)
