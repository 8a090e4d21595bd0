"""Jobs of the feature stage: snapshots, moving means, price steps and point-in-time features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions import columns as C
from lotlens.operators import delivered as D
from lotlens.operators import entity as E
from lotlens.operators import market as MK
from lotlens.operators import series
from lotlens.plans.inputs import stored_master as master_frame
from lotlens.plans.inputs import table

ROW_ID = ["catalog_item_id", "purchase_flag", "competitor_id", "date"]


def entity_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.entity_snapshots(master_frame(spark, base_dir))


def _gc_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.entity_snapshots(master_frame(spark, base_dir), ("GC",))


def moving_avg_strict(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Strict mean of the last n non-null snapshot prices; snapshots without a price keep the previous mean."""
    # Most garden+component keys have few lots a month; a year's block needs fewer rows of the blocks before.
    unit = E.LOOKUP_BLOCKS["GC"]
    snaps = E.block_snapshots(master_frame(spark, base_dir), "GC", unit)
    f = E.Feature(f"MA{n}", "", "GC", "AP", n)
    keys = ["family", "slice", "key1", "key2"]
    priced = series.halo_window(snaps.where(F.col("ap").isNotNull()), keys, "date", ["ap"], n - 1,
                                lambda w: [series.strict_mean("ap", w, f.n).alias("ma_ap")], unit=unit)
    unpriced = snaps.where(F.col("ap").isNull()).select(*keys, "date")
    carried = series.blocked_asof(priced.select(*keys, "date", "ma_ap"), unpriced, keys, "date", ["ma_ap"],
                                  latest_row=True)
    return (priced.select(*keys, "date", "ma_ap").unionByName(carried)
            .select("slice", "key1", "key2", "date", "ma_ap"))


def rounded_price_step(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps = _gc_snapshots(spark, base_dir).where(F.col("ap").isNotNull())
    keys = ["family", "slice", "key1", "key2"]
    out = series.halo_window(snaps, keys, "date", ["ap"], 1, lambda w: [E.rounded_price_step(w).alias("pd")])
    return out.select("slice", "key1", "key2", "date", "pd")


def recursive_price_step(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.recursive_price_step(_gc_snapshots(spark, base_dir)).select("slice", "key1", "key2", "date", "pd")


def asof_join(spark: SparkSession, base_dir: str) -> DataFrame:
    out = E.family_features(master_frame(spark, base_dir), "GC", ["A_A_G_C_AP_MA2"])
    return out.select(*ROW_ID, "a_a_g_c_ap_ma2")


def _family(spark: SparkSession, base_dir: str, family: str, price_step: str = "rounded") -> DataFrame:
    out = E.family_features(master_frame(spark, base_dir), family, price_step=price_step)
    return out.select(*ROW_ID, *[f.lower() for f in E.FAMILY_FEATURES[family]])


def garden_component_features(spark: SparkSession, base_dir: str, price_step: str = "rounded") -> DataFrame:
    return _family(spark, base_dir, "GC", price_step)


def garden_grade_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _family(spark, base_dir, "GE")


def component_rating_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _family(spark, base_dir, "CR")


# One mean price of each family, whose stored and known values are compared.
COMPARED_FEATURES = {"gc": "A_A_G_C_AP_MA2", "ge": "A_A_G_E_AP_MA3", "cr": "A_A_C_R_AP_MA3"}


def delivered_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Beside each row's stored mean prices, what they would have been from the lots delivered before its date.

    Where the two differ, a model is trained on prices that it will not have when it scores.
    """
    master = master_frame(spark, base_dir)
    delivered = table(spark, base_dir, "lot_details").groupBy("catalog_item_id").agg(F.min("updated_at").alias("delivered_at"))
    rows = D.with_known_means(master.join(delivered, "catalog_item_id", "left"),
                              {f"known_{k}": name for k, name in COMPARED_FEATURES.items()})
    rows = series.look_up(rows, [E.price_lookup(master, family, [name], complete=True)
                                 for family, name in zip(("GC", "GE", "CR"), COMPARED_FEATURES.values())])
    compared = [c for k, name in COMPARED_FEATURES.items() for c in (F.col(name.lower()).alias(f"stored_{k}"), f"known_{k}")]
    return rows.select(*ROW_ID, *compared)


def _default_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return MK.market_series(MK.market_rollup(master_frame(spark, base_dir)))


def market_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return MK.market_rollup(master_frame(spark, base_dir))


def market_series(spark: SparkSession, base_dir: str, buyer: str = "A", channel: str = "A",
                  level: str = "component") -> DataFrame:
    return MK.market_series(MK.market_rollup(master_frame(spark, base_dir)), buyer, channel, level)


def price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return MK.price_change(_default_series(spark, base_dir)).select("date", "full_component_code", "ap", "pd")


def moving_avg_lenient(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    out = MK.series_moving_averages(_default_series(spark, base_dir), "component", n)
    return out.select("date", "full_component_code", "ma_ap", "ma_pd")


def round_half_even(spark: SparkSession, base_dir: str) -> DataFrame:
    pc = price_change(spark, base_dir).where(F.col("pd").isNotNull())
    return pc.select("date", "full_component_code", C.round_half_even("pd", 0).alias("pd0"),
                     C.round_half_even("ap", 2).alias("ap2"))


def same_week_prior_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return MK.same_week_prior_year(_default_series(spark, base_dir))


def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return MK.latest_per_key(_default_series(spark, base_dir))


def market_features(spark: SparkSession, base_dir: str, lookback_days: int = 365) -> DataFrame:
    out = MK.market_features(master_frame(spark, base_dir), lookback_days)
    return out.select(*ROW_ID, "a_u_b_c_pd_ma2", "t_p_a_c_pd_ma20")
