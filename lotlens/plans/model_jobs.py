"""Jobs of the model stage: split the feature table by time, build model inputs,
fit boosted-tree price models per segment and channel, validate them on
date-ordered blocks, keep them in a registry, and score offered lots.

Fits use the model settings of the price models: 100 trees of depth 4, learning
rate 0.07, every row in every tree.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions import columns as C
from lotlens.ml import models as ML
from lotlens.operators import drift
from lotlens.operators import labels as LB
from lotlens.operators import offers as OF
from lotlens.operators.ordering import fold_of, global_sequence
from lotlens.plans import offer_jobs as OJ
from lotlens.plans import training_jobs as TJ
from lotlens.plans.inputs import stored_master, table
from lotlens.workspace import materialize, work_dir

ROW_ID = ["catalog_item_id", "purchase_flag", "competitor_id"]
CUTOFF = "2024-03-01"
DEFAULT_SEGMENT = "Intermittent"
FOLDS = 10


def feature_table(spark: SparkSession, base_dir: str, split_date: str = TJ.SPLIT_DATE,
                  master: DataFrame | None = None, segments: DataFrame | None = None) -> DataFrame:
    """The new batch's feature-table rows of components we have bought, stored once per job."""
    m = stored_master(spark, base_dir) if master is None else master
    if segments is None:
        segments = OF.default_segments(table(spark, base_dir, "components"))
    rows = TJ.feature_rows(m, table(spark, base_dir, "component_clusters"), table(spark, base_dir, "grade_codes"),
                           segments, split_date)
    rows = LB.keep_own_components(rows, m).withColumn("rating_code", F.col("quality_variance"))
    return materialize(rows)


def split_rows(spark: SparkSession, base_dir: str, channel: str = C.AUCTION, cutoff: str = CUTOFF,
               test_all: bool = False, trailing_days: int | None = None) -> DataFrame:
    return ML.split_by_time(feature_table(spark, base_dir), channel, cutoff, TJ.SPLIT_DATE, test_all, trailing_days)


def split_by_time(spark: SparkSession, base_dir: str, channel: str = C.AUCTION, cutoff: str = CUTOFF) -> DataFrame:
    """The split needs no features, only dates and the price guardrail."""
    m = stored_master(spark, base_dir)
    rows = LB.keep_own_components(TJ.flagged_batch(m, TJ.SPLIT_DATE), m)
    return ML.split_by_time(rows, channel, cutoff, TJ.SPLIT_DATE).select(*ROW_ID, "date", "split")


def channel_feature_matrix(spark: SparkSession, base_dir: str, channel: str = C.AUCTION) -> DataFrame:
    return ML.channel_feature_matrix(split_rows(spark, base_dir, channel), channel).select(
        *ROW_ID, "split", "features", "label")


def _segment_matrix(spark: SparkSession, base_dir: str, segment: str, channel: str) -> DataFrame:
    rows = ML.channel_feature_matrix(split_rows(spark, base_dir, channel), channel)
    return rows.where(F.col("segment") == segment)


def _fit_and_predict(spark: SparkSession, base_dir: str, segment: str, channel: str) -> DataFrame:
    rows = _segment_matrix(spark, base_dir, segment, channel)
    model = ML.fit(rows.where(F.col("split") == "train"))
    return ML.predict(model, rows.where(F.col("split") == "test"))


def train_price_model(spark: SparkSession, base_dir: str, segment: str = DEFAULT_SEGMENT,
                      channel: str = C.AUCTION) -> DataFrame:
    """Fit on the segment's training rows and predict its test rows."""
    return _fit_and_predict(spark, base_dir, segment, channel).select(*ROW_ID, "label", "prediction")


def score_holdout(spark: SparkSession, base_dir: str, segment: str = DEFAULT_SEGMENT,
                  channel: str = C.AUCTION) -> DataFrame:
    out = _fit_and_predict(spark, base_dir, segment, channel)
    return out.select(*ROW_ID, "date", "full_component_code", F.col("label").alias("actual"), "prediction")


def cross_validate_blocks(spark: SparkSession, base_dir: str, segment: str = DEFAULT_SEGMENT,
                          channel: str = C.AUCTION, folds: int = FOLDS, max_parallel: int = 4) -> DataFrame:
    """Ten contiguous date-ordered folds; each is predicted by a model fitted on the other nine."""
    rows = _segment_matrix(spark, base_dir, segment, channel).where(F.col("split") == "train")
    order = [F.col(c).asc_nulls_first() for c in ("date", *ROW_ID)]
    seq = global_sequence(rows, order)
    n = seq.count()
    numbered = materialize(seq.withColumn("fold", fold_of(F.col("seq"), F.lit(n), folds)))

    def one(k: int):
        model = ML.fit(numbered.where(F.col("fold") != k))
        pred = ML.predict(model, numbered.where(F.col("fold") == k))
        m = ML.regression_metrics(pred.select(F.col("label").alias("actual"), F.col("prediction").alias("predicted")))
        return m.select(F.lit(k).alias("fold"), F.col("n").alias("n_rows"), "r2", "mape")

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        parts = [p.first() for p in pool.map(one, range(folds))]
    result = spark.createDataFrame([p.asDict() for p in parts], "fold int, n_rows bigint, r2 double, mape double")
    scores = [p["r2"] for p in parts if p["r2"] is not None]
    mean_r2 = round(sum(scores) / len(scores), 3) if scores else None
    return result.withColumn("mean_r2", F.lit(mean_r2).cast("double"))


def train_models(feature_rows: DataFrame, registry: ML.ModelRegistry, split_date: str = TJ.SPLIT_DATE,
                 cutoff: str = CUTOFF, trailing_days: int | None = None, estimator: Estimator | None = None,
                 max_parallel: int = 4, **fit_kw) -> list[dict]:
    """Fit and store one model per segment and channel; returns each fit's status.

    Rows dated from ``split_date`` to ``cutoff`` train (with ``trailing_days``, only the last days
    before the cutoff), later ones test.  ``estimator`` replaces the boosted trees.
    """
    keyed = {}
    for channel in (C.AUCTION, C.PRIVATE):
        split = ML.split_by_time(feature_rows, channel, cutoff, split_date, trailing_days=trailing_days)
        rows = ML.channel_feature_matrix(split, channel)
        for segment in OF.SEGMENTS:
            seg = rows.where(F.col("segment") == segment)
            keyed[(segment, channel)] = (seg.where(F.col("split") == "train"), seg.where(F.col("split") == "test"))
    return ML.train_segments(keyed, registry, max_parallel=max_parallel, estimator=estimator, **fit_kw)


def _registry(spark: SparkSession, models: str | None) -> ML.ModelRegistry:
    return ML.ModelRegistry(spark, models or work_dir(spark, "models"))


STATUS_SCHEMA = ("segment string, channel string, status string, n_train bigint, n_test bigint, r2 double, "
                 "mape double, model_version string")


def train_segment_models(spark: SparkSession, base_dir: str, models: str | None = None,
                         segments: DataFrame | None = None, split_date: str = TJ.SPLIT_DATE, cutoff: str = CUTOFF,
                         trailing_days: int | None = None, estimator: Estimator | None = None, **fit_kw) -> DataFrame:
    """One fit per segment and channel; returns each fit's status and test accuracy.

    Models go to the registry folder ``models`` (default: a new one under the checkpoint folder).
    """
    rows = feature_table(spark, base_dir, split_date, segments=segments)
    status = train_models(rows, _registry(spark, models), split_date, cutoff, trailing_days, estimator, **fit_kw)
    cols = [c.split()[0] for c in STATUS_SCHEMA.split(", ")]
    return spark.createDataFrame([{c: s.get(c) for c in cols} for s in status], STATUS_SCHEMA)


def model_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train every segment model, then list the registry's latest entry per segment and channel."""
    registry = _registry(spark, None)
    train_models(feature_table(spark, base_dir), registry)
    return registry.latest().select("segment", "channel", "algorithm", "version", "location", "trained_at")


def score_offers(inputs: DataFrame, registry: ML.ModelRegistry, segments: DataFrame) -> DataFrame:
    """Prepared offers priced by the stored model of their segment and channel.

    An offer whose segment has no model for its channel takes the fallback segment's.
    """
    have = {(r["segment"], r["channel"]) for r in registry.latest().collect()}
    parts = []
    for channel in (C.AUCTION, C.PRIVATE):
        with_model = [s for s in OF.SEGMENTS if (s, channel) in have]
        rows = inputs.where(F.col("channel") == channel).drop("listed_segment", "used_segment", "model_version")
        routed = materialize(OF.route_fallback(rows, segments, with_model))
        matrix = ML.channel_feature_matrix(routed, channel)
        for segment in sorted(r["used_segment"] for r in routed.select("used_segment").distinct().collect()):
            model = registry.lookup(segment, channel)
            parts.append(ML.predict(model, matrix.where(F.col("used_segment") == segment)))
    if not parts:
        return inputs.withColumn("prediction", F.lit(None).cast("double"))
    return materialize(reduce(DataFrame.unionByName, parts), "scored_offers")


def _scored(spark: SparkSession, base_dir: str, hist: DataFrame, run_date: str, models: str | None,
            segments: DataFrame | None) -> DataFrame:
    """Every valid offer scored with the models stored at ``models``; without it they are trained first."""
    if segments is None:
        segments = OF.default_segments(table(spark, base_dir, "components"))
    registry = _registry(spark, models)
    if models is None:
        train_models(feature_table(spark, base_dir, master=hist, segments=segments), registry)
    return score_offers(OJ.prepare_offers(spark, base_dir, run_date, hist, segments), registry, segments)


def score_segments(spark: SparkSession, base_dir: str, run_date: str = OJ.RUN_DATE, models: str | None = None,
                   segments: DataFrame | None = None) -> DataFrame:
    hist = OJ.history(spark, base_dir, run_date)
    return _scored(spark, base_dir, hist, run_date, models, segments).select("catalog_item_id", "prediction",
                                                                             "model_version")


def _feed(spark: SparkSession, base_dir: str, hist: DataFrame, run_date: str, stamp: str, models: str | None,
          segments: DataFrame | None, output: str | None) -> DataFrame:
    ranked = OF.rank_offers(_scored(spark, base_dir, hist, run_date, models, segments), "prediction",
                            rank_col="model_rank_cr")
    feed = OF.feed_columns(ranked.withColumn("model_prediction", F.col("_p")), stamp)
    out = output or work_dir(spark, "scoring")
    OJ.checked_offers(spark, base_dir).where(~F.col("valid")) \
        .select("catalog_item_id", "catalog_header_id", "buying_type_id", "reason") \
        .write.mode("overwrite").parquet(os.path.join(out, "rejected_offers"))
    OF.write_backup(feed, os.path.join(out, "prediction_backup"), stamp)
    OF.write_feed(feed, os.path.join(out, "prediction_feed"))
    return spark.read.parquet(os.path.join(out, "prediction_feed"))


def score_and_rank_offers(spark: SparkSession, base_dir: str, run_date: str = OJ.RUN_DATE, stamp: str = OJ.RUN_STAMP,
                          models: str | None = None, segments: DataFrame | None = None,
                          output: str | None = None) -> DataFrame:
    """Score every valid offer, rank within component and rating, and write ``rejected_offers``,
    ``prediction_backup`` (CSV) and ``prediction_feed`` under ``output``; returns the feed as written.

    ``models`` is the registry folder of an earlier training run; without it models are trained first.
    """
    hist = OJ.history(spark, base_dir, run_date)
    return _feed(spark, base_dir, hist, run_date, stamp, models, segments, output)


def score_and_rank_offers_quality(spark: SparkSession, base_dir: str, run_date: str = OJ.RUN_DATE,
                                  models: str | None = None) -> DataFrame:
    """How far the prices given to offered lots were from what the lots fetched, per channel and for all.

    Two plain predictors are measured beside the models: the key's last known price and the
    component's mean price.
    """
    hist = OJ.history(spark, base_dir, run_date)
    feed = _feed(spark, base_dir, hist, run_date, OJ.RUN_STAMP, models, None, None)
    sold = (table(spark, base_dir, "offer_results").distinct()
            .where((F.col("sold_indicator") == "Y") & (F.col("sold_price") > 0)).select("catalog_item_id", "sold_price"))
    targets = OJ.cold_start_targets(OJ.valid_offers(spark, base_dir), hist)
    means = hist.groupBy(F.col("full_component_code").alias("material_code")).agg(
        F.avg("purchased_price_detail").alias("component_mean"))
    plain = targets.join(means, "material_code", "left").select("catalog_item_id", "target_price", "component_mean")
    lots = (feed.select("catalog_item_id", C.channel_of("buying_type_id").alias("channel"), "model_prediction")
            .join(sold, "catalog_item_id").join(plain, "catalog_item_id", "left"))
    return ML.prediction_errors(lots, "sold_price", "channel", {
        "mape": "model_prediction", "last_price_mape": "target_price", "component_mape": "component_mean"})


def _model_inputs(rows: DataFrame, offered: bool) -> DataFrame:
    """One row per lot and input of its channel's model, as they are before nulls are filled."""
    def inputs(channel: str):
        return F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("value"))
                         for c in ML.CHANNEL_INPUTS[channel]])

    per_channel = F.when(F.col("channel") == C.AUCTION, inputs(C.AUCTION)).otherwise(inputs(C.PRIVATE))
    return rows.select("channel", F.lit(offered).alias("offered"), F.inline(per_channel))


def feature_drift(spark: SparkSession, base_dir: str, run_date: str = OJ.RUN_DATE) -> DataFrame:
    """Per channel and model input: how unlike past sales the offered lots are.

    A large distance, or many more nulls than in the past, means that the model is asked about lots of a kind it has
    not learned from.
    """
    master = stored_master(spark, base_dir)
    hist = OJ.before(master, run_date)
    offers = OJ.offer_entity_features(OJ.valid_offers(spark, base_dir), hist)
    offers = OJ.offer_market_features(offers, hist).withColumnRenamed("material_code", "full_component_code")
    clusters, codes = table(spark, base_dir, "component_clusters"), table(spark, base_dir, "grade_codes")
    past = _model_inputs(LB.lookup_codes(TJ.assemble(master, rows=hist, complete=True), clusters, codes), False)
    found = drift.distribution_drift(past.union(_model_inputs(LB.lookup_codes(offers, clusters, codes), True)),
                                     ["channel", "feature"])
    every_input = spark.createDataFrame([(channel, c) for channel, names in ML.CHANNEL_INPUTS.items() for c in names],
                                        "channel string, feature string")
    return (every_input.join(found, ["channel", "feature"], "left").fillna(0, ["past_rows", "offer_rows"])
            .select("channel", "feature", "past_rows", "offer_rows", "past_null", "offer_null", "distance"))
