"""Demand segments of components, from how regularly and how evenly we buy them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.columns import naive_timestamp

# Components bought in longer intervals (weeks per week with a purchase) are intermittent ...
MAX_INTERVAL = 1.32
# ... and those whose weekly quantities vary more (squared coefficient of variation) are lumpy.
MAX_VARIATION = 0.49
LUMPY_SEGMENTS = 5


def _week(date: str | Column) -> Column:
    """Monday of a date's week."""
    return F.trunc(F.to_date(date), "week")


def derive_segments(master: DataFrame, components: DataFrame, run_date: str, max_interval: float = MAX_INTERVAL,
                    max_variation: float = MAX_VARIATION) -> DataFrame:
    """Per component code: its demand before ``run_date``, its quadrant and its model segment.

    A lot counts once, in the week we bought it.  Lumpy components are dealt into five segments of
    equal size by the quantity bought, so each model sees components of like volume.  Components that we never
    bought are lumpy and have no segment.  The result can be passed on as the segment lists of training and scoring.
    """
    lots = (master.where((F.col("purchase_flag") == "T") & (F.col("date") < naive_timestamp(run_date)))
            .groupBy("full_component_code", "catalog_item_id")
            .agg(F.min("date").alias("date"), F.max("purchased_quantity_detail").alias("quantity")))
    weekly = lots.groupBy("full_component_code", _week("date").alias("week")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"))
    last_week = _week(F.date_sub(naive_timestamp(run_date).cast("date"), 1))
    mean, spread = F.avg("quantity"), F.stddev_pop("quantity")
    demand = (weekly.groupBy("full_component_code")
              .agg((F.datediff(last_week, F.min("week")) / 7 + 1).cast("bigint").alias("weeks"),
                   F.count(F.lit(1)).alias("active_weeks"), F.sum("quantity").alias("_volume"),
                   F.pow(F.try_divide(spread, mean), F.lit(2.0)).alias("cv2"))
              .withColumn("avg_interval", F.col("weeks") / F.col("active_weeks")))
    even = F.col("cv2") < max_variation
    quadrant = (F.when(even & (F.col("avg_interval") < max_interval), "Smooth").when(even, "Intermittent")
                .otherwise("Lumpy"))
    bought = F.col("active_weeks") > 0
    # One row per component from here on.
    by_volume = Window.partitionBy("quadrant", bought).orderBy(F.col("_volume").desc(), "full_component_code")
    lumpy = F.concat(F.lit("Lumpy_"), F.ntile(LUMPY_SEGMENTS).over(by_volume).cast("string"))
    return (components.select("full_component_code").distinct().join(demand, "full_component_code", "left")
            .fillna(0, ["weeks", "active_weeks"]).withColumn("quadrant", quadrant)
            .select("full_component_code", "weeks", "active_weeks", "avg_interval", "cv2", "quadrant",
                    F.when(F.col("quadrant") != "Lumpy", F.col("quadrant")).when(bought, lumpy).alias("segment")))
