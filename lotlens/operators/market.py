"""Market series: per-date totals by buyer, channel, centre and component, and the
two market features the price models read.

Prices at the market level are means of group means: the master is first rolled
up per date, buyer, channel, centre and component, and a series regroups those
rollup rows.  ``NL`` counts rollup rows, not lots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions import columns as C
from lotlens.operators import series, slices

LEVELS = {
    "centre_component": ("buying_center_code", "full_component_code"),
    "component": ("full_component_code",),
    "centre": ("buying_center_code",),
    "total": (),
}

# The market features the price models read: name -> (buyer, channel, level, lenient window).
MARKET_FEATURES = {
    "A_U_B_C_PD_MA2": ("A", "U", "centre_component", 2),
    "T_P_A_C_PD_MA20": ("T", "P", "component", 20),
}


def market_rollup(master: DataFrame) -> DataFrame:
    """Per date, ISO week, year, buyer, channel, centre and component: totals, mean price, rows."""
    m = master.select("date", "week_num", "year", C.buyer_code("purchase_flag").alias("buyer"),
                      C.channel_code("channel").alias("channel_code"), "buying_center_code",
                      "full_component_code", "invoice_wt", "purchased_quantity_detail", "purchases_value",
                      "purchased_price_detail")
    keys = ["date", "week_num", "year", "buyer", "channel_code", "buying_center_code", "full_component_code"]
    not_null = F.col("date").isNotNull() & F.col("buyer").isNotNull() & F.col("buying_center_code").isNotNull() \
        & F.col("full_component_code").isNotNull()
    return (m.where(not_null).groupBy(*keys)
            .agg(F.coalesce(F.sum("invoice_wt"), F.lit(0.0)).alias("wt"),
                 F.coalesce(F.sum("purchased_quantity_detail"), F.lit(0.0)).alias("qty"),
                 F.coalesce(F.sum("purchases_value"), F.lit(0.0)).alias("value"),
                 F.avg("purchased_price_detail").alias("price"),
                 F.count(F.lit(1)).alias("lots")))


def market_series(rollup: DataFrame, buyer: str = "A", channel: str = "A", level: str = "component") -> DataFrame:
    """A buyer/channel slice of the rollup regrouped per date at one level."""
    r = rollup
    if buyer != "A":
        r = r.where(F.col("buyer") == buyer)
    if channel != "A":
        r = r.where(F.col("channel_code") == channel)
    keys = list(LEVELS[level])
    out = (r.groupBy("date", *keys)
           .agg(F.avg("price").alias("ap"), F.sum("qty").alias("pq"), F.sum("value").alias("pv"),
                F.sum("wt").alias("iw"), F.count(F.lit(1)).alias("nl")))
    for c in ("buying_center_code", "full_component_code"):
        if c not in keys:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.select("date", "buying_center_code", "full_component_code", "ap", "pq", "pv", "iw", "nl")


def series_moving_averages(ser: DataFrame, level: str, n: int,
                           unit: str = series.DEFAULT_BLOCK_UNIT) -> DataFrame:
    """Add pd (change from the key's previous point) and lenient means of the last n ap and pd."""
    keys = list(LEVELS[level])

    def change(w: Window):
        return [(F.col("ap") - F.lag("ap", 1).over(w)).alias("pd")]

    def means(w: Window):
        return [series.lenient_mean("ap", w, n).alias("ma_ap"), series.lenient_mean("pd", w, n).alias("ma_pd")]

    return series.halo_window(ser, keys, "date", ["ap"], max(n, 1), change, means, unit=unit)


def price_change(ser: DataFrame, level: str = "component", unit: str = series.DEFAULT_BLOCK_UNIT) -> DataFrame:
    keys = list(LEVELS[level])
    return series.halo_window(ser, keys, "date", ["ap"], 1,
                              lambda w: [(F.col("ap") - F.lag("ap", 1).over(w)).alias("pd")], unit=unit)


def same_week_prior_year(ser: DataFrame) -> DataFrame:
    """Per component and ISO week: mean price, and the same week one and two ISO years earlier."""
    wk = (ser.where(F.col("full_component_code").isNotNull())
          .groupBy("full_component_code", C.iso_year("date").alias("iso_year"), C.iso_week("date").alias("week"))
          .agg(F.avg("ap").alias("wk_ap")))

    def back(k: int, name: str) -> DataFrame:
        return wk.select("full_component_code", (F.col("iso_year") + k).alias("iso_year"), "week",
                         F.col("wk_ap").alias(name))

    keys = ["full_component_code", "iso_year", "week"]
    return wk.join(back(1, "sw1y"), keys, "left").join(back(2, "sw2y"), keys, "left")


def latest_per_key(ser: DataFrame) -> DataFrame:
    """Per component: its latest series date, the mean price there, and its number of points."""
    return (ser.where(F.col("full_component_code").isNotNull()).groupBy("full_component_code")
            .agg(F.max("date").alias("last_date"), F.max_by("ap", "date").alias("ap"),
                 F.count(F.lit(1)).alias("points")))


_LEVEL_OF = {("B", "C"): "centre_component", ("A", "C"): "component", ("B", "A"): "centre", ("A", "A"): "total"}
_MEASURES = {"AP": "ap", "PD": "pd", "PQ": "pq", "PV": "pv", "IW": "iw", "NL": "nl"}


def parse_market_feature(name: str) -> tuple[str, str, str, str, str, int]:
    """``<buyer>_<channel>_<B|A>_<C|A>_<measure>_<MAn|SWn>`` -> (buyer, channel, level, measure, kind, n).

    ``B``/``C`` key the series by centre/component, ``A`` aggregates over them; MAn is the
    lenient mean of the last n points, SWn the mean over the same ISO week n years back.
    """
    b, c, k1, k2, measure, window = name.upper().split("_")
    kind, n = window[:2], int(window[2:])
    if kind not in ("MA", "SW") or measure not in _MEASURES:
        raise ValueError(f"unsupported market feature {name}")
    return b, c, _LEVEL_OF[(k1, k2)], _MEASURES[measure], kind, n


def _feature_state(rollup: DataFrame, name: str, unit: str) -> tuple[list[str], DataFrame, str]:
    buyer, channel, level, measure, kind, n = parse_market_feature(name)
    keys = list(LEVELS[level])
    ser = market_series(rollup, buyer, channel, level)
    col = name.lower()
    if kind == "MA":
        def change(w: Window):
            return [(F.col("ap") - F.lag("ap", 1).over(w)).alias("pd")]

        def mean(w: Window):
            return [series.lenient_mean(measure, w, n).alias(col)]

        state = series.halo_window(ser, keys, "date", ["ap", "pq", "pv", "iw", "nl"], max(n, 1), change, mean,
                                   unit=unit)
        return keys, state.select(*keys, "date", col), "asof"
    if measure == "pd":
        ser = series.halo_window(ser, keys, "date", ["ap"], 1,
                                 lambda w: [(F.col("ap") - F.lag("ap", 1).over(w)).alias("pd")], unit=unit)
    weeks = (ser.groupBy(*keys, C.iso_year("date").alias("_iso_year"), C.iso_week("date").alias("_week"))
             .agg(F.avg(measure).alias(col))
             .withColumn("_iso_year", F.col("_iso_year") + n))
    return keys, weeks, "week"


def market_features(master: DataFrame, lookback_days: int | None = 365, features=None,
                    unit: str = series.DEFAULT_BLOCK_UNIT, rows: DataFrame | None = None,
                    probes: DataFrame | None = None, lookups: Sequence[series.Lookup] = ()) -> DataFrame:
    """Every dated master row with the named market features as known before its sale.

    MAn features take the series value at the latest series date strictly before the
    row's date; SWn features the mean over the row's ISO week n years earlier.
    Series are built from rows within ``lookback_days`` of the master's latest date
    (all rows when ``None``); every dated row still receives features.  Other ``lookups`` are
    made along with them, sharing shuffles where they can.
    """
    base = master if lookback_days is None else slices.trailing_period(master, lookback_days)
    rollup = market_rollup(base)
    out = (master if rows is None else rows).where(F.col("date").isNotNull())
    lookups = list(lookups)
    for name in (features or MARKET_FEATURES):
        keys, state, how = _feature_state(rollup, name, unit)
        if how == "asof":
            lookups.append(series.latest_lookup(state, keys, [name.lower()], master if probes is None else probes, unit))
        else:
            wk = out.withColumn("_iso_year", C.iso_year("date")).withColumn("_week", C.iso_week("date"))
            out = wk.join(state, keys + ["_iso_year", "_week"], "left").drop("_iso_year", "_week")
    return series.look_up(out, lookups)


def market_features_at_cutoff(history: DataFrame, features=None,
                              unit: str = series.DEFAULT_BLOCK_UNIT) -> dict[str, DataFrame]:
    """Per moving-mean market feature: its level keys and the value at each key's latest series point."""
    rollup = market_rollup(history)
    out = {}
    for name in (features or MARKET_FEATURES):
        keys, state, how = _feature_state(rollup, name, unit)
        if how != "asof":
            raise ValueError(f"{name} is not a moving-mean feature")
        out[name] = state.groupBy(*keys).agg(F.max_by(F.col(name.lower()), F.col("date")).alias(name.lower()))
    return out
