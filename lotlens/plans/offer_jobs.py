"""Jobs of the scoring stage: validate offered lots, give them features as of the run
date, fill gaps, route them to a segment model and rank them.

Every job takes ``(spark, base_dir)``; ``base_dir`` holds the delivered tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions import columns as C
from lotlens.operators import entity as E
from lotlens.operators import impute as I
from lotlens.operators import labels as LB
from lotlens.operators import market as MK
from lotlens.operators import offers as OF
from lotlens.plans import training_jobs as TJ
from lotlens.plans.inputs import stored_master, table
from lotlens.sources import history as H
from lotlens.workspace import materialize, work_dir

RUN_DATE = "2024-07-01"
RUN_STAMP = "2024-07-01 06:00:00"
ENTITY_FEATURES = (*E.GC_FEATURES, *E.GE_FEATURES, *E.CR_FEATURES)

# Offer columns that carry each family's key parts.
OFFER_KEYS = {
    "GC": ("garden_name", "material_code"),
    "GE": ("garden_name", "grade_code"),
    "CR": ("material_code", "rating_code"),
}


def _offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "offers")


def checked_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every offer with its rejection reason, garden name, rating code, channel and date."""
    q = OF.quarantine_invalid(_offers(spark, base_dir), table(spark, base_dir, "garden_aliases"))
    return (q.withColumn("rating_code", C.rating_code("quality_variance").cast("string"))
            .withColumn("channel", C.channel_of("buying_type_id"))
            .withColumn("date", F.when(F.col("buying_type_id") == 1, F.col("sale_date")).otherwise(F.col("offer_date"))))


def valid_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return checked_offers(spark, base_dir).where(F.col("valid"))


def before(master: DataFrame, run_date: str) -> DataFrame:
    """Purchase history strictly before the run date."""
    return master.where(F.col("date") < C.naive_timestamp(run_date))


def history(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """The purchase history before the run date, built and stored once; jobs hand it on to their stages."""
    return before(stored_master(spark, base_dir), run_date)


def scan_offers(spark: SparkSession, base_dir: str, channel: str = C.AUCTION) -> DataFrame:
    """One channel's offers, all columns, with their ``date``; an error when there are none."""
    return H.scan_offers(_offers(spark, base_dir), channel)


def quarantine_invalid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every offer with its reason; the rejected ones are also written to a reject table."""
    q = checked_offers(spark, base_dir)
    rejects = os.path.join(work_dir(spark, "rejects"), "rejected_offers")
    q.where(~F.col("valid")).select("catalog_item_id", "catalog_header_id", "buying_type_id", "reason") \
        .write.mode("overwrite").parquet(rejects)
    return q.select("catalog_item_id", "reason", "valid", "garden_name")


def conform_offer_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return OF.conform_offer_columns(_offers(spark, base_dir))


def assign_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    comps = table(spark, base_dir, "components")
    segs = OF.default_segments(comps)
    return OF.assign_segment(comps.select("full_component_code"), segs).select("full_component_code", "quadrant", "segment")


def route_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    segs = OF.default_segments(table(spark, base_dir, "components"))
    return OF.route_fallback(valid_offers(spark, base_dir), segs).select(
        "catalog_item_id", "listed_segment", "used_segment", "model_version")


def unscored_components(spark: SparkSession, base_dir: str) -> DataFrame:
    segs = OF.default_segments(table(spark, base_dir, "components"))
    return OF.unscored_components(OF.route_fallback(valid_offers(spark, base_dir), segs))


def offer_entity_features(offers: DataFrame, hist: DataFrame, features=ENTITY_FEATURES) -> DataFrame:
    """Offers with each requested entity feature as of the end of ``hist`` (null for unseen keys)."""
    out = offers
    for family, keys in OFFER_KEYS.items():
        names = [f for f in features if E.parse_feature(f).family == family]
        if not names:
            continue
        state = E.features_at_cutoff(hist, family, names).withColumnsRenamed({"key1": keys[0], "key2": keys[1]})
        out = out.join(state, list(keys), "left")
    return out


def _long(df: DataFrame, names) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n.upper()).alias("feature"), F.col(n.lower()).cast("double").alias("value"))
                      for n in names])
    return df.select("catalog_item_id", F.inline(pairs))


def snapshot_at_cutoff(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    offers = valid_offers(spark, base_dir)
    return _long(offer_entity_features(offers, history(spark, base_dir, run_date)), ENTITY_FEATURES)


def scoring_component_features(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    names = E.scoring_gc_features()
    offers = valid_offers(spark, base_dir)
    return _long(offer_entity_features(offers, history(spark, base_dir, run_date), names), names)


def cold_start_targets(offers: DataFrame, hist: DataFrame) -> DataFrame:
    """Offers with their target price.

    The last price comes from the snapshots of all history rows, the means from distinct rows.
    """
    last = (E.features_at_cutoff(hist, "GC", ["A_A_G_C_AP_MA1"])
            .select(F.col("key1").alias("garden_name"), F.col("key2").alias("full_component_code"),
                    F.col("a_a_g_c_ap_ma1").alias("last_ap")))
    used = ["garden_name", "full_component_code", "purchased_price_detail"]
    rest = C.row_hash(*[c for c in hist.columns if c not in used])  # tells rows apart that differ only elsewhere
    priced = hist.where(F.col("purchased_price_detail").isNotNull()).select(*used, rest.alias("_rest")).distinct()
    return materialize(I.cold_start_estimate(priced, offers, last), "targets")


def _targets(spark: SparkSession, base_dir: str, run_date: str) -> DataFrame:
    return cold_start_targets(valid_offers(spark, base_dir), history(spark, base_dir, run_date))


def impute_cold_start(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    return _targets(spark, base_dir, run_date).select("catalog_item_id", "target_price")


def band_join(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    hist = history(spark, base_dir, run_date)
    targets = cold_start_targets(valid_offers(spark, base_dir), hist)
    return I.band_join(targets, TJ.price_points(hist, run_date))


def offer_market_features(offers: DataFrame, hist: DataFrame) -> DataFrame:
    """Offers with the market features at the latest series point of all history."""
    out = offers
    for name, state in MK.market_features_at_cutoff(hist).items():
        level = MK.LEVELS[MK.parse_market_feature(name)[2]]
        rename = {"buying_center_code": "buying_center", "full_component_code": "material_code"}
        out = out.join(state.withColumnsRenamed({k: rename[k] for k in level}), [rename[k] for k in level], "left")
    return out


def market_features_scoring(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Every valid offer's two market features at the run date, from all history."""
    out = offer_market_features(valid_offers(spark, base_dir), history(spark, base_dir, run_date))
    return out.select("catalog_item_id", *[f.lower() for f in MK.MARKET_FEATURES])


def _with_features(offers: DataFrame, hist: DataFrame, run_date: str, features,
                   positive_only: bool = True) -> tuple[DataFrame, DataFrame]:
    """Offers with target price and features, and the imputed ones filled, one row per offer and feature."""
    offers = cold_start_targets(offers, hist)
    offers = materialize(offer_market_features(offer_entity_features(offers, hist, features), hist), "offer_features")
    profile = materialize(TJ.price_points(hist, run_date), "price_points")
    lng = I.long_features(offers, ["catalog_item_id", "material_code", "target_price"])
    return offers, I.impute_price_band(lng, I.band_join(offers, profile), I.component_means(profile), positive_only)


def imputed_offer_features(offers: DataFrame, hist: DataFrame, run_date: str = RUN_DATE,
                           positive_only: bool = True) -> DataFrame:
    """Offers with all 19 features at the run date, the nine GC and BC ones filled."""
    offers, filled = _with_features(offers, hist, run_date, ENTITY_FEATURES, positive_only)
    wide = (filled.groupBy("catalog_item_id")
            .pivot("feature", [f.upper() for f in I.IMPUTED_FEATURES]).agg(F.first("filled")))
    wide = wide.select("catalog_item_id", *[F.col(f.upper()).alias(f) for f in I.IMPUTED_FEATURES])
    return offers.drop(*I.IMPUTED_FEATURES).join(wide, "catalog_item_id", "left")


def impute_price_band(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    hist = history(spark, base_dir, run_date)
    _, filled = _with_features(valid_offers(spark, base_dir), hist, run_date, E.GC_FEATURES)
    return filled.select("catalog_item_id", "feature", "filled")


def prepare_offers(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE, hist: DataFrame | None = None,
                   segments: DataFrame | None = None) -> DataFrame:
    """Null-free model inputs of every valid offer at the run date, with its model segment.

    ``hist`` is the purchase history before the run date, when the caller has built it already;
    ``segments`` (full_component_code, segment) replaces the default segment lists.
    """
    hist = history(spark, base_dir, run_date) if hist is None else hist
    rows = imputed_offer_features(valid_offers(spark, base_dir), hist, run_date)
    rows = rows.withColumnsRenamed({"material_code": "full_component_code"})
    rows = LB.lookup_codes(rows, table(spark, base_dir, "component_clusters"), table(spark, base_dir, "grade_codes"))
    segs = OF.default_segments(table(spark, base_dir, "components")) if segments is None else segments
    rows = OF.route_fallback(rows.withColumnRenamed("full_component_code", "material_code"), segs)
    rows = rows.withColumn("rating_code", C.rating_code("quality_variance"))
    out = LB.fill_defaults(rows, list(TJ.ALL_FEATURES) + ["invoice_wt"])
    return out.select("catalog_item_id", "catalog_header_id", "buying_type_id", "channel", "material_code",
                      "quality_variance", "rating_code", "listed_segment", "used_segment", "model_version",
                      "target_price", "invoice_wt", "cluster", "code", *TJ.ALL_FEATURES)


def rank_offers(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    t = _targets(spark, base_dir, run_date)
    return OF.rank_offers(t, "target_price").select("catalog_item_id", F.col("_p").alias("p"), "rank")


def _stand_in_feed(spark: SparkSession, base_dir: str, run_date: str, stamp: str) -> DataFrame:
    t = _targets(spark, base_dir, run_date)
    segs = OF.default_segments(table(spark, base_dir, "components"))
    ranked = OF.rank_offers(OF.route_fallback(t, segs), "target_price", rank_col="model_rank_cr")
    return OF.feed_columns(ranked.withColumn("model_prediction", F.col("_p")), stamp)


def sink_prediction_feed(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE,
                         stamp: str = RUN_STAMP) -> DataFrame:
    """Stand-in predictions (the cold-start target price) written as the feed and read back."""
    path = os.path.join(work_dir(spark, "feed"), "prediction_feed")
    OF.write_feed(_stand_in_feed(spark, base_dir, run_date, stamp), path)
    return spark.read.parquet(path)


def sink_prediction_backup(spark: SparkSession, base_dir: str, run_date: str = RUN_DATE,
                           stamp: str = RUN_STAMP) -> DataFrame:
    path = os.path.join(work_dir(spark, "backup"), "prediction_backup")
    OF.write_backup(_stand_in_feed(spark, base_dir, run_date, stamp), path, stamp)
    return OF.read_backup(spark, path).select("catalog_item_id", "model_prediction", "model_rank_cr",
                                              "channel", "run_date")
