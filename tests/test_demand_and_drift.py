"""Demand segments and distribution distances, worked out by hand on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lotlens.operators import offers as OF
from lotlens.operators.demand import derive_segments

MONDAY = dt.datetime(2024, 1, 1)


def segments(spark, purchases, codes):
    """Purchases given as (component, week, quantity), one lot each; the run is on the Monday after ten weeks."""
    rows = [(i, c, "T", MONDAY + dt.timedelta(weeks=w, days=i % 7), q) for i, (c, w, q) in enumerate(purchases)]
    master = spark.createDataFrame(rows, "catalog_item_id long, full_component_code string, purchase_flag string, "
                                         "date timestamp_ntz, purchased_quantity_detail double")
    # A copy of a row is the same lot.
    out = derive_segments(master.union(master), spark.createDataFrame([(c,) for c in codes], "full_component_code string"),
                          "2024-03-11")
    return out, {r["full_component_code"]: r for r in out.collect()}


def test_quadrants_and_segments(spark):
    buys = [("steady", w, 10.0) for w in range(10)] + [("rare", w, 10.0) for w in (0, 5, 9)]
    buys += [(f"wild{k}", w, q * k) for k in range(1, 7) for w, q in ((8, 1.0), (9, 100.0))]
    buys += [("late", 10, 5.0), ("void", 3, 0.0)]
    out, got = segments(spark, buys, ["steady", "rare", "late", "void", "never", *(f"wild{k}" for k in range(1, 7))])
    assert (got["steady"].quadrant, got["steady"].weeks, got["steady"].active_weeks, got["steady"].cv2) == ("Smooth", 10, 10, 0.0)
    assert (got["rare"].segment, got["rare"].avg_interval) == ("Intermittent", pytest.approx(10 / 3))
    assert got["wild1"].cv2 == pytest.approx((49.5 / 50.5) ** 2)
    assert {got[f"wild{k}"].segment for k in range(1, 7)} | {got["void"].segment} == {f"Lumpy_{i}" for i in range(1, 6)}
    for unseen in ("late", "never"):  # bought on the run date, and not at all
        assert tuple(got[unseen])[1:] == (0, 0, None, None, "Lumpy", None)
    # The lists are taken as they are by the routing of offers.
    assert OF.assign_segment(out.select("full_component_code"), out).where("segment = 'Smooth'").count() == 1
