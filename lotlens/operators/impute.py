"""Gap filling for the garden+component and market features.

Training fills each feature with one constant: the value of the price bin nearest
the lowest price among the batch rows that lack it.  Scoring fills each offered
lot from the same component's recent price points within a +/-5 price band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.operators.entity import GC_FEATURES
from lotlens.operators.market import MARKET_FEATURES
from lotlens.operators.quantiles import exact_quantiles

# The features that are imputed: the seven garden+component and the two market features.
IMPUTED_FEATURES = tuple(f.lower() for f in (*GC_FEATURES, *MARKET_FEATURES))
NUM_BINS = 30
BAND = 5.0


def long_features(df: DataFrame, id_cols: list[str], features=IMPUTED_FEATURES,
                  extra: list[str] = ()) -> DataFrame:
    """One row per input row and feature: (ids..., extra..., feature, value).

    ``feature`` holds the feature's name as the models know it (upper case), the
    columns are its lower-case form.
    """
    pairs = F.array(*[F.struct(F.lit(f.upper()).alias("feature"), F.col(f).cast("double").alias("value"))
                      for f in features])
    return df.select(*id_cols, *extra, F.inline(pairs))


def winsorize(long_rows: DataFrame, approx: bool = False, accuracy: int = 100_000) -> DataFrame:
    """Clip each feature's values to its 1st and 99th percentiles (nulls stay null).

    The exact form interpolates linearly between closest ranks; ``approx`` uses
    Spark's quantile sketch, one pass whose memory does not grow with the data.
    """
    v = F.col("value")
    if approx:
        bounds = (long_rows.where(v.isNotNull()).groupBy("feature")
                  .agg(F.percentile_approx(v, [0.01, 0.99], accuracy).alias("_q"))
                  .select("feature", F.col("_q")[0].alias("p1"), F.col("_q")[1].alias("p99")))
    else:
        bounds = exact_quantiles(long_rows, "feature", "value", {"p1": 0.01, "p99": 0.99})
    bounds = F.broadcast(bounds)  # one row per feature
    clipped = F.when(v.isNotNull(), F.least(F.greatest(v, F.col("p1")), F.col("p99")))
    return long_rows.join(bounds, "feature", "left").withColumn("clipped", clipped)


def assign_bins(clipped_rows: DataFrame, num_bins: int = NUM_BINS) -> DataFrame:
    """Bin i is [lo + i*width, lo + (i+1)*width); the greatest clipped value lands in the last bin."""
    rows = clipped_rows.where(F.col("clipped").isNotNull())
    rng = F.broadcast(rows.groupBy("feature").agg(F.min("clipped").alias("_lo"), F.max("clipped").alias("_hi")))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(num_bins))
    edges = F.sequence(F.lit(0), F.lit(num_bins - 1))
    bin_ = F.size(F.filter(edges, lambda i: F.col("_lo") + i.cast("double") * width <= F.col("clipped"))) - 1
    return rows.join(rng, "feature").withColumn("bin", bin_.cast("int")).drop("_lo", "_hi")


def bin_profile(binned: DataFrame, price_col: str = "purchased_price_detail") -> DataFrame:
    """Per feature and bin: mean of per-value mean prices, and mean of the distinct values."""
    per_value = (binned.groupBy("feature", "bin", "clipped").agg(F.avg(price_col).alias("_vp")))
    return (per_value.groupBy("feature", "bin")
            .agg(F.avg("_vp").alias("bin_price"), F.avg("clipped").alias("bin_value")))


def nearest_bin(profile: DataFrame, targets: DataFrame) -> DataFrame:
    """Per feature: the bin whose mean price is nearest the feature's target (lowest bin on ties).

    ``targets`` has columns (feature, target).
    """
    p = profile.where(F.col("bin_price").isNotNull()).join(targets, "feature")
    order = F.struct(F.abs(F.col("bin_price") - F.col("target")).alias("d"), F.col("bin").alias("b"))
    return (p.groupBy("feature")
            .agg(F.min_by(F.struct("bin", "bin_value"), order).alias("_best"))
            .select("feature", "_best.bin", "_best.bin_value"))


def binned_fill_values(history_long: DataFrame, batch_long: DataFrame, num_bins: int = NUM_BINS,
                       price_col: str = "purchased_price_detail") -> DataFrame:
    """One fill constant per feature from history bins, aimed at the lowest price of the batch
    rows that miss the feature."""
    profile = bin_profile(assign_bins(winsorize(history_long), num_bins), price_col)
    targets = (batch_long.where(F.col("value").isNull()).groupBy("feature")
               .agg(F.min(price_col).alias("target")).where(F.col("target").isNotNull()))
    return nearest_bin(profile, targets).select("feature", F.col("bin_value").alias("fill"))


def impute_binned(batch_long: DataFrame, fills: DataFrame) -> DataFrame:
    return (batch_long.join(F.broadcast(fills), "feature", "left")
            .withColumn("filled", F.coalesce(F.col("value"), F.col("fill"))))


def price_point_profile(long_rows: DataFrame, price_col: str = "purchased_price_detail") -> DataFrame:
    """Mean of each feature per component and exact price."""
    return (long_rows.where(F.col("full_component_code").isNotNull() & F.col(price_col).isNotNull())
            .groupBy("full_component_code", F.col(price_col).alias("price"), "feature")
            .agg(F.avg("value").alias("mean_value")))


def band_join(targets: DataFrame, profile: DataFrame, band: float = BAND,
              features=IMPUTED_FEATURES) -> DataFrame:
    """Mean profile value of the component's price points within +/-band of each target.

    Prices are cut into buckets of width ``band``.  A target's band holds the end of the bucket below
    its own, all of its own, and the start of the bucket above.  Each of the three is a running total
    that the target reads at its place in the bucket, so the work does not grow with the number of
    price points near a target.
    """
    names = [f.upper() for f in features]
    totals = [f"{kind}_{n}" for n in names for kind in ("sum", "count")]

    def bucket(price: Column) -> Column:
        return F.floor(price / F.lit(band)).cast("bigint")

    def value(n: str) -> Column:
        return F.when(F.col("feature") == n, F.col("mean_value"))

    # Totals run upwards from a bucket's lowest price and downwards from its highest.
    points = (profile.where(F.col("full_component_code").isNotNull() & F.col("mean_value").isNotNull())
              .groupBy(F.col("full_component_code").alias("material_code"), "price")
              .agg(*[f(value(n)).alias(f"{kind}_{n}") for n in names for kind, f in (("sum", F.sum), ("count", F.count))])
              .select("material_code", bucket(F.col("price")).alias("_b"), F.lit(False).alias("_target"), *totals,
                      F.inline(F.array(F.struct(F.lit(True).alias("_up"), F.col("price").alias("_at")),
                                       F.struct(F.lit(False).alias("_up"), (-F.col("price")).alias("_at"))))))
    at, own = F.col("target_price"), bucket(F.col("target_price"))
    places = [(own - 1, False, band - at), (own, True, F.lit(float("inf"))), (own + 1, True, at + band)]
    asked = (targets.select("material_code", "target_price").where(at.isNotNull()).distinct()
             .select("material_code", "target_price", F.lit(True).alias("_target"),
                     F.inline(F.array(*[F.struct(b.alias("_b"), F.lit(up).alias("_up"), x.alias("_at")) for b, up, x in places]))))
    so_far = (Window.partitionBy("material_code", "_b", "_up").orderBy("_at", "_target")
              .rowsBetween(Window.unboundedPreceding, 0))
    read = (points.unionByName(asked, allowMissingColumns=True)
            .select("material_code", "target_price", "_target", *[F.sum(c).over(so_far).alias(c) for c in totals])
            .where(F.col("_target")).groupBy("material_code", "target_price").agg(*[F.sum(c).alias(c) for c in totals]))
    means = F.array(*[F.struct(F.lit(n).alias("feature"), F.when(F.col(f"count_{n}") > 0, F.col(f"sum_{n}") / F.col(f"count_{n}"))
                               .alias("band_mean")) for n in names])
    return read.select("material_code", "target_price", F.inline(means))


def component_means(profile: DataFrame) -> DataFrame:
    return (profile.groupBy(F.col("full_component_code").alias("material_code"), "feature")
            .agg(F.avg("mean_value").alias("component_mean")))


def impute_price_band(offer_long: DataFrame, band_means: DataFrame, comp_means: DataFrame,
                      positive_only: bool = True) -> DataFrame:
    """Fill a missing feature with the band mean (if positive), else the component mean."""
    o = (offer_long.join(band_means, ["material_code", "target_price", "feature"], "left")
         .join(comp_means, ["material_code", "feature"], "left"))
    band = F.when(F.col("band_mean") > 0, F.col("band_mean")) if positive_only else F.col("band_mean")
    return o.withColumn("filled", F.coalesce(F.col("value"), band, F.col("component_mean")))


def cold_start_estimate(history: DataFrame, offers: DataFrame, last_price: DataFrame) -> DataFrame:
    """Target price per offer: the key's last garden+component price, else
    component mean x garden mean / overall mean; component mean for an unknown garden.

    ``history`` has garden_name, full_component_code and purchased_price_detail;
    ``offers`` has garden_name and material_code; ``last_price`` has
    (garden_name, full_component_code, last_ap).
    """
    h = history.where(F.col("purchased_price_detail").isNotNull())
    comp = h.groupBy(F.col("full_component_code").alias("material_code")).agg(
        F.avg("purchased_price_detail").alias("_cm"))
    gard = h.groupBy("garden_name").agg(F.avg("purchased_price_detail").alias("_gm"))
    overall = F.broadcast(h.agg(F.avg("purchased_price_detail").alias("_all")).withColumn("_one", F.lit(1)))
    lp = last_price.withColumnRenamed("full_component_code", "material_code")
    o = (offers.join(lp, ["garden_name", "material_code"], "left")
         .join(comp, "material_code", "left").join(gard, "garden_name", "left")
         .withColumn("_one", F.lit(1)).join(overall, "_one", "left"))
    estimate = F.when(F.col("_gm").isNull(), F.col("_cm")).otherwise(
        F.try_divide(F.col("_cm") * F.col("_gm"), F.col("_all")))
    return o.withColumn("target_price", F.coalesce(F.col("last_ap"), estimate)).drop("_cm", "_gm", "_all", "_one")
