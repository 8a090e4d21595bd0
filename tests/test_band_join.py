"""Mean of the price points near a target price."""

from __future__ import annotations

import numpy as np
import pytest

from lotlens.operators import impute as I


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up price points and targets, many of them exactly a band apart."""
    rng = np.random.default_rng(3)
    points = {(f"c{c}", float(p) / 4, f): float(rng.integers(-9, 9)) for c in range(2) for f in ("X", "Y")
              for p in rng.choice(400, 60, replace=False)}
    targets = [(f"c{rng.integers(0, 3)}", float(rng.integers(-40, 480)) / 4) for _ in range(150)] + [("c0", None), (None, 50.0)]
    return (points, targets, spark.createDataFrame([(*k, v) for k, v in points.items()] + [("c0", 50.0, "X", None)],
                                                   "full_component_code string, price double, feature string, mean_value double"),
            spark.createDataFrame(targets, "material_code string, target_price double"))


def test_band_means_equal_a_plain_search(tables):
    points, targets, profile, asked = tables
    got = {(r.material_code, r.target_price, r.feature): r.band_mean
           for r in I.band_join(asked, profile, features=("x", "y")).collect()}
    want = {}
    for component, target in targets:
        for f in ("X", "Y") if target is not None else ():
            near = [v for (c, p, g), v in points.items() if c == component and g == f and abs(p - target) <= 5]
            want[component, target, f] = pytest.approx(np.mean(near)) if near else None
    assert got == want


def test_targets_and_price_points_never_meet_in_pairs(tables, capsys):
    _, _, profile, asked = tables
    I.band_join(asked, profile, features=("x", "y")).explain()
    assert "Join" not in capsys.readouterr().out
