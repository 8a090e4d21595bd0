"""Training guardrail, lookup codes and default fills of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions import columns as C
from lotlens.operators.joins import small

CEILING_MARGIN = 5.0
CEILING_LOOKBACK_DAYS = 366
NO_CLUSTER = "No Cluster Mapping"


def price_ceiling(master: DataFrame, batch_start: DataFrame) -> DataFrame:
    """Per component: highest own price in the year before the batch's first date, plus a margin.

    ``batch_start`` is a one-row frame with column ``first_date``; that date is read
    first, so the prior-year filter is a range on literals that reaches the scan.
    """
    d = F.col("date")
    first_date = batch_start.first()["first_date"]
    if first_date is None:
        return master.where(F.lit(False)).select("full_component_code", F.lit(None).cast("double").alias("ceiling"))
    first = C.naive_timestamp(first_date)
    lower = first - F.make_dt_interval(F.lit(CEILING_LOOKBACK_DAYS))
    prior = master.where((F.col("purchase_flag") == "T") & (d >= lower) & (d < first))
    return (prior.where(F.col("purchased_price_detail").isNotNull() & F.col("full_component_code").isNotNull())
            .groupBy("full_component_code")
            .agg((F.max("purchased_price_detail") + F.lit(CEILING_MARGIN)).alias("ceiling")))


def flag_trainable(rows: DataFrame, ceilings: DataFrame) -> DataFrame:
    """train_flag: price within the component's ceiling; false when either is missing."""
    return (rows.join(ceilings, "full_component_code", "left")
            .withColumn("train_flag", F.coalesce(F.col("purchased_price_detail") <= F.col("ceiling"), F.lit(False)))
            .drop("ceiling"))


def lookup_grade_codes(rows: DataFrame, grade_codes: DataFrame) -> DataFrame:
    """Attach code (by exact component_grade key)."""
    gc = small(grade_codes.groupBy(F.col("key").alias("_key")).agg(F.min("code").alias("code")))
    return (rows.withColumn("_key", C.joined_key("full_component_code", "grade_code"))
            .join(gc, "_key", "left").drop("_key"))


def lookup_codes(rows: DataFrame, clusters: DataFrame, grade_codes: DataFrame) -> DataFrame:
    """Attach cluster (by exact component code) and code (by exact component_grade key)."""
    cl = small(clusters.groupBy("full_component_code").agg(F.min("cluster").alias("cluster")))
    return lookup_grade_codes(rows.join(cl, "full_component_code", "left"), grade_codes)


def keep_own_components(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Rows of components we bought at least once (any channel, any date)."""
    own = master.where(F.col("purchase_flag") == "T").select("full_component_code").distinct()
    return rows.join(own, "full_component_code", "left_semi")


def fill_defaults(rows: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Null cluster -> 'No Cluster Mapping', null code and numeric features -> 0."""
    fills = {"cluster": NO_CLUSTER, "code": 0.0}
    fills.update({c: 0.0 for c in feature_cols})
    return rows.fillna(fills)
